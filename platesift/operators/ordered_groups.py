"""Running aggregates within groups, with handling for data skew.

A window processes each group in a single task, so skewed groups are split into slices of
consecutive rows. Each slice is windowed independently, seeded with a carry-in row that holds the
aggregate of the preceding slices. Slice boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platesift.runtime import checkpoint

MIN_SLICE_ROWS = 20_000
MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows in a group; null if there are none.

    Attributes:
        combine: The aggregate function: ``F.sum``, ``F.min`` or ``F.max``.
        value: The expression to aggregate.
        same: Additional columns to partition the window by.
        later: If true, aggregate the following rows instead of the preceding ones.
    """

    combine: Callable[[str], Column]
    value: Column
    same: tuple[str, ...] = ()
    later: bool = False

    def window(self, keys: Sequence[str], order_by: str) -> WindowSpec:
        sort_order = (
            F.desc_nulls_first(order_by) if self.later else F.asc_nulls_first(order_by)
        )
        window_spec = Window.partitionBy(*keys, *self.same).orderBy(sort_order)
        return window_spec.rowsBetween(Window.unboundedPreceding, -1)


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order_by``. None of these columns may be null.

    The constructor detects skewed groups by sampling ``reference_df``, which may be the input
    itself or any superset of it that is cheaper to scan.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order_by: str
    ) -> None:
        self._keys = list(keys)
        self._order = order_by
        self._cuts = self._find_cuts(reference_df)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by key if there is no skew, so earlier steps share the window's shuffle."""
        return df.repartition(*self._keys) if self._cuts is None else df

    def with_running(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Add one column per running aggregate. The sort column must be unique within a group."""
        df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
        if self._cuts is None:
            return self._windowed(df, self._keys, aggregates)

        sliced = self._with_slice(df)
        extra_keys = sorted({name for agg in aggregates.values() for name in agg.same})
        slice_aggregates = checkpoint(
            sliced.filter(F.col("_slice").isNotNull())
            .groupBy(*self._keys, "_slice", *extra_keys)
            .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
        )
        seeded = sliced
        for name, agg in aggregates.items():
            carry_in = self._carried(slice_aggregates, name, agg)
            seeded = seeded.unionByName(carry_in, allowMissingColumns=True)
        windowed = self._windowed(seeded, [*self._keys, "_slice"], aggregates)
        return windowed.filter(F.col(self._order).isNotNull()).select(df.columns)

    def _windowed(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        return df.withColumns(
            {
                name: agg.combine(name).over(agg.window(keys, self._order))
                for name, agg in aggregates.items()
            }
        )

    def _find_cuts(self, reference_df: DataFrame) -> DataFrame | None:
        """Return one row per skewed group with its sorted slice boundaries, or None if no skew."""
        row_count = reference_df.count()
        num_partitions = int(
            reference_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_slices = min(4 * num_partitions, MAX_SLICES, row_count // MIN_SLICE_ROWS)
        if num_slices < 2:
            return None
        sample_size = num_slices * _SAMPLES_PER_SLICE
        boundaries = F.filter(
            F.sort_array(F.collect_list(self._order)),
            lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0,
        )
        skewed_groups = checkpoint(
            reference_df.select(*self._keys, self._order)
            .sample(min(1.0, sample_size / row_count), seed=0)
            .limit(2 * sample_size)
            .groupBy(*self._keys)
            .agg(boundaries.alias("_cuts"))
            .filter(F.size("_cuts") > 0)
        )
        return None if skewed_groups.isEmpty() else skewed_groups

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign slice ids to rows in skewed groups by binary search; other rows get null."""
        strides = [2**power for power in reversed(range(MAX_SLICES.bit_length() + 1))]

        def advance(offset: Column, stride: Column) -> Column:
            boundary_reached = F.get("_cuts", offset + stride - 1) <= F.col(self._order)
            return F.when(boundary_reached, offset + stride).otherwise(offset)

        slice_id = F.when(
            F.col("_cuts").isNotNull(), F.aggregate(F.lit(strides), F.lit(0), advance)
        )
        # Safe to broadcast: there are at most 2 * MAX_SLICES boundaries, regardless of row count.
        joined = df.join(F.broadcast(self._cuts), self._keys, "left")
        return joined.withColumn("_slice", slice_id).drop("_cuts")

    def _carried(
        self, slice_aggregates: DataFrame, name: str, agg: RunningAggregate
    ) -> DataFrame:
        """Build the carry-in rows for each slice. Their sort column is null, so they sort first."""
        return (
            slice_aggregates.groupBy(*self._keys, "_slice", *agg.same)
            .agg(agg.combine(name).alias(name))
            .withColumn(name, agg.combine(name).over(agg.window(self._keys, "_slice")))
            .filter(F.col(name).isNotNull())
        )
