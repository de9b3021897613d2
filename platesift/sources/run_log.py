"""A log of started runs, used to resume an interrupted run."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from platesift.policy import Policy
from platesift.sources import files
from platesift.sources.outputs import Outputs, RunKey

STATES = ("finished", "withdrawn")


@dataclass(frozen=True)
class Run:
    """One run of the whole job. Resubmitting the same ``name`` refers to the same run.

    ``inputs`` is a fingerprint of the input files' names, sizes and modification times. A run
    without a ``feed`` path either read its lines from a stream or rolled back another run.
    """

    name: str
    run_id: int
    feed: str | None
    schema: str | None
    word_list: str | None
    output: str
    aggregations: str
    policy: Policy
    inputs: str = ""
    compressed: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]+", self.name):
            raise ValueError(
                f"a run's name may hold letters, digits and _.- only: {self.name!r}"
            )

    @property
    def key(self) -> RunKey:
        return RunKey(self.policy.stamp, self.run_id)

    @property
    def paths(self) -> tuple[str | None, ...]:
        return self.feed, self.schema, self.word_list, self.output, self.aggregations

    def outputs(self, spark: SparkSession) -> Outputs:
        return Outputs(
            spark, self.output, self.aggregations, compressed=self.compressed
        )


class RunLog:
    """Stores one small file per run, ``<run_id>_<name>``, written before the run changes data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def ids(self) -> dict[str, int]:
        """Return a mapping from run name to run ID."""
        name_parts = (
            name.split("_", 1) for name in files.children(self.spark, self.path)
        )
        return {name: int(run_id) for run_id, name in name_parts}

    def add(self, run: Run) -> None:
        run_json = json.dumps(asdict(run), default=datetime.isoformat, indent=2)
        files.write_text(self.spark, f"{self.path}/{run.run_id}_{run.name}", run_json)

    def mark(self, run_id: int, state: str) -> None:
        """Write a permanent marker for one of ``STATES``, independent of the run's outputs."""
        files.write_text(self.spark, f"{self.path}/_{state}/{run_id}", "")

    def is_marked(self, run_id: int, state: str) -> bool:
        return files.exists(self.spark, f"{self.path}/_{state}/{run_id}")

    def copy_to(self, target_log: RunLog) -> None:
        for name, run_id in self.ids().items():
            target_log.add(self.find(name))
            for state in STATES:
                if self.is_marked(run_id, state):
                    target_log.mark(run_id, state)

    def last(self) -> Run | None:
        """Return the run with the highest ID, or ``None`` if the log is empty."""
        ids = self.ids()
        return self.find(max(ids, key=ids.get)) if ids else None

    def find(self, name: str) -> Run | None:
        run_id = self.ids().get(name)
        if run_id is None:
            return None
        run_fields = json.loads(
            files.read_text(self.spark, f"{self.path}/{run_id}_{name}")
        )
        policy_fields = run_fields.pop("policy")
        policy_fields["now"] = datetime.fromisoformat(policy_fields["now"])
        return Run(**run_fields, policy=Policy(**policy_fields))
