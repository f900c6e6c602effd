"""Column helpers for numeric values: NaN handling, sums and the value ordering used by every sort."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c: Column | str) -> Column:
    """A floating column with NaN turned into NULL, so that aggregates skip it and sorts put it last."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def mean_of(c: Column | str) -> Column:
    """Arithmetic mean of the non-null, non-NaN values; NULL when there are none."""
    return F.avg(nan_as_null(c))


def sum_or_zero(c: Column | str) -> Column:
    """Sum of the non-null, non-NaN values; 0 (not NULL) when there are none."""
    return F.coalesce(F.sum(nan_as_null(c)), F.lit(0.0))


def steady_sum_or_zero(c: Column | str) -> Column:
    """As :func:`sum_or_zero`, but the same to the last bit in whatever order the rows come, for values of up
    to nine decimals below 10^18. Those are added as decimals, and what these can't hold as doubles."""
    value = nan_as_null(c)
    exact = F.when(F.abs(value) < 1e18, value).cast("decimal(28,9)")
    rest = value - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(rest), F.lit(0.0))


def count_values(c: Column | str) -> Column:
    """Number of non-null, non-NaN values."""
    return F.count(nan_as_null(c))


def value_desc(value: str, tie_break: str = "row_no") -> list[Column]:
    """Sort keys for "highest value first, NULL and NaN last, ties by ``tie_break`` ascending"."""
    return [nan_as_null(value).desc_nulls_last(), F.col(tie_break).asc_nulls_last()]


def value_desc_multi(value: str, tie_breaks: list[str]) -> list[Column]:
    """As :func:`value_desc`, with a compound tie-break such as a file position."""
    return [nan_as_null(value).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tie_breaks]
