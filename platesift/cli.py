"""The command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from platesift.batch.corrections import withdraw_run
from platesift.batch.runs import process_reviews, resume_run
from platesift.plans import MODULES
from platesift.policy import Policy
from platesift.runtime import build_session
from platesift.sources.lines import stream_lines
from platesift.sources.store import ReviewStore
from platesift.streaming.feeds import ContinuousRuns


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Carry out one command. An unusable schema, input or run name ends with status 1."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("platesift").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except (AnalysisException, FileNotFoundError, LookupError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {type(error).__name__}: {error}\n")


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs of :mod:`platesift.plans` by name."""
    modules = (importlib.import_module(f"platesift.plans.{name}") for name in MODULES)
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and "data_dir" in inspect.signature(job).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    reading = argparse.ArgumentParser(add_help=False)
    option = reading.add_argument
    option("--input", required=True, help="JSON Lines file, folder or glob")
    option(
        "--schema", help="JSON Schema file for one line (default: the standard schema)"
    )

    publishing = argparse.ArgumentParser(add_help=False)
    option = publishing.add_argument
    option(
        "--output",
        required=True,
        help="folder for valid, invalid, processed and discarded",
    )
    option(
        "--aggregations", required=True, help="folder for the per-restaurant summaries"
    )
    option(
        "--store",
        help="folder where reviews and words accumulate (default: OUTPUT/store)",
    )
    option(
        "--now",
        type=_instant,
        help="the clock, in ISO 8601 (default: the current time)",
    )
    option(
        "--offensive-pct",
        type=int,
        default=Policy.offensive_pct,
        help="masked words, in %%",
    )
    option(
        "--max-age-years", type=int, default=Policy.max_age_years, help="the age limit"
    )
    option(
        "--strict", action="store_true", help="publish only reviews without any fault"
    )
    option(
        "--gzip",
        action="store_true",
        help="compress the outputs (advisable for large stores)",
    )

    parser = argparse.ArgumentParser(prog="platesift")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = command.__name__.lstrip("_")
        added = commands.add_parser(name, parents=list(parents), help=command.__doc__)
        added.set_defaults(command=command)
        return added.add_argument

    option = add(_run, reading, publishing)
    option("--words", "--inappropriate_words", help="text file with one entry per line")
    option(
        "--name",
        help="identifies the run (default: made from its number and its files)",
    )

    option = add(_watch, reading, publishing)
    option("--state", required=True, help="folder for the stream's checkpoint")
    option("--every", help="such as '10 minutes' (default: catch up once and end)")

    option = add(_resume)
    option("--store", required=True)
    option("--name", help="the run to complete (default: the last)")

    add(_withdraw, publishing)(
        "run_id", type=int, help="the number of the run to take back"
    )

    option = add(_unlist)
    option("--store", required=True)
    option("entries", nargs="+", help="the entries to take off the word list")

    add(_compact)("--store", required=True)

    option = add(_job)
    option(
        "name",
        choices=sorted(get_builtin_jobs()),
        metavar="name",
        help="one of: %(choices)s",
    )
    option("--tables", required=True, help="folder of Parquet tables")
    option(
        "--to",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    return parser


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _policy(options: argparse.Namespace) -> Policy:
    now = options.now or datetime.now(timezone.utc)
    return Policy(now, options.offensive_pct, options.max_age_years, options.strict)


def _store(spark: SparkSession, options: argparse.Namespace) -> ReviewStore:
    return ReviewStore(spark, options.store or f"{options.output}/store")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate a feed, store it, and publish results over the whole history."""
    paths = (
        options.input,
        options.schema,
        options.words,
        options.output,
        options.aggregations,
    )
    process_reviews(
        spark,
        *paths,
        store=options.store,
        policy=_policy(options),
        name=options.name,
        compressed=options.gzip,
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Do a run whenever new files land in the input folder."""
    job = ContinuousRuns(
        _store(spark, options),
        options.state,
        options.output,
        options.aggregations,
        schema=options.schema,
        policy=_policy(options),
        fixed_clock=options.now is not None,
        compressed=options.gzip,
    )
    job.start(stream_lines(spark, options.input), options.every).awaitTermination()


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Complete a run that was interrupted."""
    resume_run(spark, options.store, options.name)


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete a run's reviews and words, and publish corrected results."""
    store = _store(spark, options)
    folders = (options.output, options.aggregations)
    withdraw_run(
        store, options.run_id, *folders, _policy(options), compressed=options.gzip
    )


def _unlist(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take entries off the word list, so that later results no longer mask them."""
    ReviewStore(spark, options.store).remove_words(options.entries)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive superseded versions and drop resent copies."""
    ReviewStore(spark, options.store).compact()


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made jobs over a folder of tables."""
    result = get_builtin_jobs()[options.name](spark, options.tables)
    if options.to:
        result.write.parquet(options.to)
    else:
        result.show(truncate=60)
