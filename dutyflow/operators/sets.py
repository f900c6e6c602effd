"""Stacking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: dict[str, DataFrame], source_column: str | None = "source") -> DataFrame:
    """Stack tables by column name, keeping duplicates; a column missing from an input is NULL.

    ``frames`` maps a source label to its table; with ``source_column`` each row carries the
    label of the table it came from. No shuffle: the inputs' partitions are simply concatenated.
    """
    out = None
    for label, frame in frames.items():
        tagged = frame.withColumn(source_column, F.lit(label)) if source_column else frame
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_all needs at least one table")
    return out
