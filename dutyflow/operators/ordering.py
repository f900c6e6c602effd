"""Sorts, positions and top-k.

* Full orders with a position column use :func:`dense_ordinal` (range-partitioned sort, no
  single-partition window); :func:`sort_positions` sorts only the key and joins positions back.
* Top-k uses ``orderBy().limit(k)``, which plans as ``TakeOrderedAndProject``: every partition
  keeps its own k best rows and only those are merged.
* Top-k per group filters ``row_number() <= k``; Spark then inserts a partial
  ``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows per input
  partition to its reducer instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyflow.functions.values import value_desc_multi
from dutyflow.operators.ordinal import counted_dense_ordinal, dense_ordinal

# Positions of at most this many rows (a few bytes each) are broadcast to the full rows instead
# of shuffling both sides of the join.
POSITIONS_BROADCAST_ROWS = 1_000_000


def sort_desc(df: DataFrame, value: str, tie_break: str | list[str] = "row_no", name: str = "position") -> DataFrame:
    """Every row plus ``name``: its 0-based place by ``value`` descending, NULL and NaN last,
    ties broken by ``tie_break`` ascending. Positions are dense 0..n-1."""
    ties = [tie_break] if isinstance(tie_break, str) else tie_break
    return dense_ordinal(df, value_desc_multi(value, ties), name)


def sort_positions(
    df: DataFrame, value: str, tie_break: str | list[str] = "row_no", name: str = "position"
) -> DataFrame:
    """Every row plus ``name`` as :func:`sort_desc` numbers it, for rows identified by
    ``tie_break`` (unique, never NULL).

    Only the sort key (value and tie-break) is sorted and checkpointed; the positions are then
    joined back to the whole rows on the tie-break. Unlike :func:`sort_desc` the result is not
    laid out in sorted order, but the checkpoint holds a few columns instead of every column,
    and the full rows cross the network at most once. When the counted positions are at most
    POSITIONS_BROADCAST_ROWS, they are broadcast and the full rows do not move at all."""
    ties = [tie_break] if isinstance(tie_break, str) else tie_break
    keys = df.select(*ties, value)
    ranked, rows = counted_dense_ordinal(keys, value_desc_multi(value, ties), name)
    ranked = ranked.select(*ties, name)
    if rows <= POSITIONS_BROADCAST_ROWS:
        ranked = F.broadcast(ranked)
    return df.join(ranked, ties)


def top_k(
    df: DataFrame,
    value: str,
    k: int = 5,
    tie_break: str | list[str] = "row_no",
    name: str = "rank",
    first: int = 1,
) -> DataFrame:
    """The ``k`` highest-valued rows (NULL and NaN last, ties by ``tie_break``), numbered
    ``first``, ``first + 1``, ... in ``name``."""
    ties = [tie_break] if isinstance(tie_break, str) else tie_break
    order = value_desc_multi(value, ties)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + (first - 1)).cast("int"))


def first_k(df: DataFrame, order: list[Column], k: int, name: str = "position", first: int = 0) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from ``first`` (a top-k, no full sort)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + (first - 1)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: str | list[str],
    value: str,
    k: int = 5,
    tie_break: str | list[str] = "row_no",
    name: str = "rank",
) -> DataFrame:
    """The ``k`` highest-valued rows of each group with their rank 1..k."""
    groups = [group] if isinstance(group, str) else group
    ties = [tie_break] if isinstance(tie_break, str) else tie_break
    w = Window.partitionBy(*groups).orderBy(*value_desc_multi(value, ties))
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def sort_within_batches(
    df: DataFrame, value: str, batch: str = "batch", tie_break: str = "row_no", name: str = "position"
) -> DataFrame:
    """Every row plus ``name``: its 0-based place inside its own batch by ``value`` descending,
    NULL and NaN last, ties by ``tie_break``.

    One global sort by (batch, value, tie) numbers all rows; since each batch is a contiguous
    run of that order, the place inside the batch is the global ordinal minus the batch's first
    ordinal, taken from a one-row-per-batch aggregate. A batch is never gathered into one task.
    """
    order = [F.col(batch).asc_nulls_last()] + value_desc_multi(value, [tie_break])
    numbered = dense_ordinal(df, order, "_global")
    starts = numbered.groupBy(batch).agg(F.min("_global").alias("_start"))
    return numbered.join(F.broadcast(starts), batch).select(
        *[F.col(c) for c in df.columns], (F.col("_global") - F.col("_start")).alias(name)
    )
