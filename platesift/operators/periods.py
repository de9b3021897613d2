"""Range filters on the days, hours or arrivals in a batch, for Parquet predicate pushdown.

If a table's files are sorted by time, a micro-batch reads only the pages for those periods,
regardless of the number of keys in the batch or the length of the table's history.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platesift.functions.arithmetic import truncated_quotient

MOST_RANGES = 32
MOST_STEPS = 4_096


@dataclass(frozen=True)
class Periods:
    """Inclusive integer ranges, such as days or hours since the Unix epoch."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, batch: DataFrame, period: Column) -> Periods:
        """Cover the batch's periods with at most ``MOST_RANGES`` ranges, split at the widest gaps.

        The global window sorts only distinct periods, whose count is bounded by the calendar.
        """
        window = Window.orderBy("period")
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        range_starts = sorted(
            batch.select(period.alias("period"))
            .dropna()
            .distinct()
            .withColumn("before", F.lag("period").over(window))
            .withColumn("last", F.max("period").over(unbounded_window))
            .filter("before IS NULL OR period - before > 1")
            .orderBy(F.expr("period - before").desc_nulls_first(), "period")
            .take(MOST_RANGES)
        )
        range_ends = [row.before for row in range_starts[1:]] + [
            row.last for row in range_starts[-1:]
        ]
        return cls(tuple(zip((row.period for row in range_starts), range_ends)))

    @classmethod
    def around(cls, batch: DataFrame, value: Column) -> Periods:
        """Like :meth:`of`, but for values of unbounded cardinality, which are bucketed first."""
        low, high = batch.select(F.min(value), F.max(value)).first()
        if low is None:
            return cls(())
        width = (high - low) // MOST_STEPS + 1
        buckets = cls.of(
            batch, truncated_quotient(value.cast("decimal(20)") - low, F.lit(width))
        )
        bounds = (
            (low + first * width, low + (last + 1) * width)
            for first, last in buckets.ranges
        )
        return cls(tuple((start, min(stop - 1, high)) for start, stop in bounds))

    def widened(self, margin: int) -> Periods:
        return Periods(
            tuple((low - margin, high + margin) for low, high in self.ranges)
        )

    def hold(
        self, column: str, convert: Callable[[Column], Column] = lambda x: x
    ) -> Column:
        """Test whether ``column`` is in any range. ``convert`` maps a period to the column type."""
        predicates = (
            F.col(column).between(*(convert(F.lit(n)) for n in bounds))
            for bounds in self.ranges
        )
        return reduce(operator.or_, predicates, F.lit(False))
