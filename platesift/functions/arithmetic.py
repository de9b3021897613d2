"""Exact division and means, so that results never depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-row terms of the sums used to compute the mean rating. A scale of 16 preserves every printed
# digit of a double >= 1. Ratings too large for this decimal type are summed as doubles, scaled down
# to prevent overflow.
_DECIMAL_CAST_SQL = "try_cast({0} AS decimal(22,16))"
_RATING_TERMS = {
    "rated": "bigint({0} IS NOT NULL)",
    "rating_sum": f"zeroifnull({_DECIMAL_CAST_SQL})",
    "huge": "bigint(coalesce(abs({0}) >= 1e6, false))",
    "huge_sum": "if(abs({0}) >= 1e6, {0} / pow(2, 64), 0)",
}
RATING_SUM_COLUMNS = tuple(_RATING_TERMS)
RATING_SUMS_SCHEMA = (
    "rated bigint, rating_sum decimal(32,16), huge bigint, huge_sum double"
)


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor`` truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def floored_quotient(dividend: Column, divisor: int) -> Column:
    """Return ``dividend / divisor`` rounded toward negative infinity."""
    return truncated_quotient(
        dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def quotient_in_hundredths(dividend: Column, divisor: Column) -> Column:
    """Return the quotient of two non-negative numbers in integer hundredths, rounded half up."""
    return truncated_quotient(dividend * 200 + divisor, divisor * 2)


def rating_terms(rating_col: str = "rating") -> dict[str, Column]:
    """Return a rating's terms for :data:`RATING_SUM_COLUMNS`. Subtract them to retract it."""
    return {
        name: F.expr(term.format(rating_col)) for name, term in _RATING_TERMS.items()
    }


def mean_from_sums() -> Column:
    """Compute the mean from :data:`RATING_SUM_COLUMNS`, matching :func:`average_rating`."""
    return F.expr(_mean_sql(*RATING_SUM_COLUMNS))


def unrounded_mean_from_sums() -> Column:
    return F.expr(_approximate_mean_sql("rated", "rating_sum", "huge_sum"))


def average_rating(rating_col: str = "rating") -> Column:
    """Aggregate non-null ratings into a mean, rounded half away from zero to two decimal places.

    Ratings are summed using their printed decimal values, so the mean is exact. If any rating is a
    million or more, the mean falls back to double precision.
    """
    return F.expr(average_rating_sql(rating_col))


def average_rating_sql(rating_col: str = "rating") -> str:
    return _mean_sql(
        *(f"sum({term.format(rating_col)})" for term in _RATING_TERMS.values())
    )


def _mean_sql(count: str, total: str, large_count: str, large_total: str) -> str:
    approx = f"round({_approximate_mean_sql(count, total, large_total)}, 2)"
    exact = (
        f"signum({total}) * ((abs({total}) * 200 + {count}) div ({count} * 2)) / 100"
    )
    return (
        f"CASE WHEN {large_count} > 0 THEN {approx} WHEN {count} > 0 THEN {exact} END"
    )


def _approximate_mean_sql(count: str, total: str, large_total: str) -> str:
    return f"try_divide(double({total}), {count}) + try_divide({large_total}, {count}) * pow(2, 64)"
