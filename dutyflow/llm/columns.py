"""Column and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it.

    Inside a higher-order function a plain expression would be evaluated again for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_totals(values: Column) -> Column:
    """The inclusive running sums of an integer array.

    Sums are taken in blocks, then shifted by the blocks before them, because appending to one
    long array copies it each time."""

    def sums(block: Column) -> Column:
        grown = F.aggregate(
            block,
            F.array(F.lit(0).cast("long")),
            lambda seen, x: F.concat(seen, F.array(F.element_at(seen, -1) + x)),
        )
        return F.slice(grown, 2, SUM_BLOCK)

    def joined(parts: Column) -> Column:
        offsets = F.aggregate(
            parts,
            F.array(F.lit(0).cast("long")),
            lambda seen, part: F.concat(seen, F.array(F.element_at(seen, -1) + F.element_at(part, -1))),
        )
        shifted = let(offsets, lambda shift: F.transform(parts, lambda part, b: F.transform(part, lambda x: x + F.get(shift, b))))
        return F.flatten(shifted)

    def blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(SUM_BLOCK))
        return F.transform(starts, lambda start: sums(F.slice(array, start, SUM_BLOCK)))

    return F.when(F.size(values) > 0, let(values, lambda array: let(blocks(array), joined))).otherwise(
        F.array().cast("array<bigint>")
    )


def with_row(df: DataFrame, **derived: Column) -> DataFrame:
    """Each row as one struct column ``row`` beside the derived columns, so that no column of the
    caller can clash with a working column. ``select("row.*")`` gives the rows back."""
    return df.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in derived.items()))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def computed(df: DataFrame, *keep: str, **values: Column) -> DataFrame:
    """The kept columns and the values, each evaluated exactly once per row.

    A plain projection may be merged into later ones, which then evaluate it again for every use,
    even for every element of an array. The rows of a generator are never merged."""
    named = F.struct(*(value.alias(name) for name, value in values.items()))
    return df.select(*keep, F.inline(F.array(named)))
