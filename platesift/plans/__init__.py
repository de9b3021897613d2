"""Built-in jobs that run on a :class:`~platesift.sources.warehouse.Warehouse` directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that depend on the current time
or on thresholds also take ``policy``. Jobs that write output also take ``workspace``, by default a
new directory under ``spark.checkpoint.dir``, and return the data read back from it. When rerun in
the same workspace, a job keeps completed output and runs only the remaining steps.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL over the same tables.
"""

MODULES = (
    "runs",
    "feeds",
    "publishing",
    "updates",
    "corrections",
    "history",
    "moderation",
    "restaurants",
    "streams",
    "models",
    "steps",
)
