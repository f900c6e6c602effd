"""Aggregations: counts, means, per-batch means and their unweighted merge, totals and TOTAL rows.

All of them are partial (map-side) aggregations followed by one hash exchange of the partial
results, so a hot key costs one row per input partition in the shuffle, not its row count.
NaN is read as a missing value everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyflow.functions.values import mean_of, sum_or_zero


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of rows, NULLs and repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_counts(df: DataFrame, keys: list[str], name: str = "lines") -> DataFrame:
    """Rows per distinct key combination; a NULL key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Mean of ``value`` per non-null ``key`` (exact key comparison), NaN read as NULL, NULL
    for a group without values. The mean keeps the value column's name unless ``name`` is given."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(mean_of(value).alias(name or value))


def batch_group_mean(df: DataFrame, key: str, value: str, batch: str = "batch", name: str = "batch_mean") -> DataFrame:
    """Mean of ``value`` per batch and non-null ``key``, as each worker of a split computes it."""
    return df.where(F.col(key).isNotNull()).groupBy(batch, key).agg(mean_of(value).alias(name))


def mean_of_batch_means(
    df: DataFrame, key: str, value: str, batch: str = "batch", name: str | None = None, with_batches: bool = False
) -> DataFrame:
    """Unweighted mean, over the batches where the key has a non-null batch mean, of the batch
    means: every batch weighs the same whatever its row count, which is what merging per-worker
    means gives. NULL when no batch has a value. ``with_batches`` adds how many batches counted."""
    per_batch = batch_group_mean(df, key, value, batch, "_batch_mean")
    cols = [F.avg("_batch_mean").alias(name or value)]
    if with_batches:
        cols.append(F.count("_batch_mean").cast("int").alias("batches"))
    return per_batch.groupBy(key).agg(*cols)


def column_totals(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Sums of numeric columns (NaN as NULL, 0 when there is nothing to add), overall or per ``by``."""
    sums = [sum_or_zero(c).alias(c) for c in columns]
    return df.groupBy(*by).agg(*sums) if by else df.agg(*sums)


def with_total_row(
    grouped: DataFrame,
    label: str,
    order: list[Column],
    sum_columns: list[str],
    list_null_group: bool = True,
    label_value: str = "TOTAL",
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Grouped rows in ``order``, numbered from 0 in ``position``, then one row labelled
    ``label_value`` whose ``sum_columns`` are the sums over all groups.

    ``grouped`` holds one row per key, the NULL key included; ``list_null_group`` says whether
    that group is shown as a row of its own (it always counts toward the total). The total row
    is a one-row aggregate of the grouped rows that also counts them for its position, so it is
    always last and a group whose label happens to be 'TOTAL' stays a group row. ``order`` must
    put the NULL key last. Both parts read the one checkpointed, numbered aggregate. ``derive``
    adds columns computed from the sums (a mean from a total and a count) to both parts.
    """
    from dutyflow.operators.ordinal import dense_ordinal

    numbered = dense_ordinal(grouped, order, "position")
    listed_count = F.count(F.lit(1)) if list_null_group else F.count(F.col(label))
    totals = numbered.agg(
        listed_count.alias("position"),
        *[F.coalesce(F.sum(c), F.lit(0).cast(grouped.schema[c].dataType)).alias(c) for c in sum_columns],
    ).withColumn(label, F.lit(label_value))
    if not list_null_group:
        numbered = numbered.where(F.col(label).isNotNull())
    if derive is not None:
        numbered, totals = derive(numbered), derive(totals)
    cols = ["position", label] + [c for c in numbered.columns if c not in ("position", label)]
    return (
        numbered.select(*cols)
        .unionByName(totals.select(*cols))
        .withColumn("position", F.col("position").cast("int"))
    )


def value_total_by(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per ``key`` (NULL keys form a group), 0 when a group has no values."""
    return df.groupBy(key).agg(sum_or_zero(value).alias(name or value))
