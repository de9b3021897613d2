"""The moderation policy: the reference time and thresholds used to route reviews."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from platesift.functions.instants import instant

STAMP_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class Policy:
    """Settings that, together with the input data, fully determine a run's results.

    The predicates require the derived review columns ``ratio_pct`` and ``published_ts``.

    Attributes:
        now: Reference time for ages and the age limit. Captured once to keep outputs consistent.
        offensive_pct: A review is offensive at or above this percentage of masked words.
        max_age_years: A review is outdated once it is more than this many calendar years old.
        strict: By default a review with exactly one violation is both processed and discarded, and
            summaries cover all reviews. If strict, any violation excludes a review from the
            processed output and the summaries.
    """

    now: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    offensive_pct: int = 20
    max_age_years: int = 1
    strict: bool = False

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("now needs a time zone")

    @property
    def stamp(self) -> str:
        """The reference time in UTC, formatted for output directory names."""
        return self.now.astimezone(timezone.utc).strftime(STAMP_FORMAT)

    @property
    def cutoff(self) -> datetime:
        """The earliest timestamp that is not outdated. 29 February becomes 1 March in non-leap years."""
        now = self.now.astimezone(timezone.utc)
        month_start = now.replace(
            year=now.year - self.max_age_years, day=1, microsecond=0
        )
        return month_start + timedelta(days=now.day - 1)

    def is_offensive(self, pct_col: str = "ratio_pct") -> Column:
        return F.col(pct_col) >= self.offensive_pct

    def is_outdated(self) -> Column:
        return F.col("published_ts") < instant(self.cutoff)

    def is_discarded(self) -> Column:
        return self.is_offensive() | self.is_outdated()

    def is_processed(self) -> Column:
        if self.strict:
            return ~self.is_discarded()
        return ~(self.is_offensive() & self.is_outdated())

    def faults(self) -> Column:
        """Classify a review by its violations: 'clean', 'offensive', 'outdated' or 'both'."""
        offensive = self.is_offensive()
        outdated = self.is_outdated()
        return (
            F.when(offensive & outdated, "both")
            .when(offensive, "offensive")
            .when(outdated, "outdated")
            .otherwise("clean")
        )
