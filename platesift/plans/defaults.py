"""Default policy and output locations for the built-in jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from platesift.policy import Policy
from platesift.sources.outputs import Outputs, RunKey

# Reports use a fixed reference time so that results are reproducible for the same tables.
REPORTING_POLICY = Policy(now=datetime(2024, 4, 1, tzinfo=timezone.utc))


def output_paths(workspace: str) -> tuple[str, str]:
    """Return the output and aggregations directories of a workspace."""
    return f"{workspace}/output", f"{workspace}/aggregations"


def workspace_outputs(spark: SparkSession, workspace: str) -> Outputs:
    """Return the gzip-compressed outputs of a workspace."""
    return Outputs(spark, *output_paths(workspace), compressed=True)


def report_outputs(
    spark: SparkSession, workspace: str, policy: Policy
) -> tuple[Outputs, RunKey]:
    """Return the outputs and run key (run 0) for a job that publishes outside a pipeline run."""
    return workspace_outputs(spark, workspace), RunKey(policy.stamp, 0)
