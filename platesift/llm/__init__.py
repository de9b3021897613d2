"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to a directory
of tables. Intermediate results are written under ``spark.checkpoint.dir`` to survive executor loss.
"""
