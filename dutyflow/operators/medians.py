"""Exact medians that never gather a group in one task.

Rows are numbered over the whole table in group order. A group's median then lies at a known position,
and the rows before a row are those with the numbers before its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyflow.operators.ordinal import dense_ordinal

BLOCK_ROWS = 100_000


def group_medians(df: DataFrame, key: str, value: str, name: str = "median") -> DataFrame:
    """(key, name): the lower median of each group's non-null values. A NULL key is a group of its own,
    and a group without values has no row."""
    values = df.select(key, value).where(F.col(value).isNotNull())
    numbered = dense_ordinal(values, [F.col(key).asc_nulls_first(), F.col(value).asc()], "ordinal")
    middle = numbered.groupBy(key).agg((F.min("ordinal") + F.floor((F.count("*") - 1) / 2)).alias("ordinal"))
    return numbered.select("ordinal", F.col(value).alias(name)).join(middle, "ordinal").select(key, name)


def median(values: Column) -> Column:
    """The median of an array's values: the middle one, or the mean of the middle two; NULL if empty."""
    ordered = F.array_sort(values)
    last = F.size(values) - 1
    lower, upper = (F.get(ordered, F.floor(place / 2).cast("int")) for place in (last, last + 1))
    return F.when(last >= 0, (lower + upper) / 2)


def values_before(df: DataFrame, key: str, order: list[str], value: str, rows: int, name: str = "before") -> DataFrame:
    """``df`` with ``name``: the values of the up to ``rows`` rows right before each row within its key.

    The numbered rows are worked on in blocks, each with the last few rows of the block before it, so a
    key with very many rows is spread over many tasks. ``order`` must tell the rows of a key apart."""
    numbered = dense_ordinal(df, [F.col(c).asc_nulls_first() for c in (key, *order)], "ordinal")
    own = F.floor(F.col("ordinal") / BLOCK_ROWS)
    blocks = F.sequence(own, F.floor((F.col("ordinal") + rows) / BLOCK_ROWS))
    dealt = numbered.select("*", own.alias("own"), F.explode(blocks).alias("block"))
    earlier = Window.partitionBy("block", key).orderBy("ordinal").rowsBetween(-rows, -1)
    listed = dealt.withColumn(name, F.collect_list(value).over(earlier))
    return listed.where("block = own").select(*df.columns, name)
