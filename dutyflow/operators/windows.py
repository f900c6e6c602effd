"""Time since the previous event of the same key, without a per-key window.

A ``lag`` over ``Window.partitionBy(key)`` sends every event of a key to one task, so one busy
key would run as a single task. Here the events are numbered once in (key, time, tie) order by
a range-partitioned sort (:func:`dense_ordinal`); the previous event of row i is row i - 1, met
by an equi-join on the ordinal, whose keys are unique and therefore spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyflow.operators.ordinal import dense_ordinal


def seconds_between(earlier: str, later: str) -> F.Column:
    """Seconds from ``earlier`` to ``later`` (timestamps, microsecond exact, no time zone)."""
    return F.expr(f"timestampdiff(MICROSECOND, `{earlier}`, `{later}`)") / F.lit(1_000_000.0)


def step_durations(
    df: DataFrame, key: str | list[str], ts: str, tie_break: str, name: str = "seconds"
) -> DataFrame:
    """``df`` plus ``name``: seconds since the previous row with the same ``key`` (one column
    or several) in (``ts``, ``tie_break``) order; NULL for a key's first row, 0 for equal times."""
    keys = [key] if isinstance(key, str) else key
    order = [F.col(k).asc_nulls_last() for k in keys] + [F.col(ts).asc_nulls_last(), F.col(tie_break).asc_nulls_last()]
    numbered = dense_ordinal(df, order, "_ord")
    previous = numbered.select(
        (F.col("_ord") + 1).alias("_ord"),
        *[F.col(k).alias(f"_prev_{k}") for k in keys],
        F.col(ts).alias("_prev_ts"),
    )
    joined = numbered.join(previous, "_ord", "left")
    same_key = None
    for k in keys:
        cond = F.col(f"_prev_{k}").eqNullSafe(F.col(k))
        same_key = cond if same_key is None else same_key & cond
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(same_key, seconds_between("_prev_ts", ts)).alias(name),
    )
