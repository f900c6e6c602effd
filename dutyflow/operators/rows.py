"""Row-level operators: projection, equality filter, file-order cuts and contiguous batches.

File order is the order of a unique integral position column (``row_no`` for the extract).
Cuts and batches are expressed as range filters on that column, with the boundary values
found by :func:`dutyflow.operators.ordinal.order_statistics`, so they push down to the scan and
never move rows between partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyflow.operators.ordinal import dense_ordinal, order_statistics, ranked_order_statistics


def project_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select columns by name and give them new names: ``{output_name: input_name}``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in columns.items()])


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Whole rows whose ``column`` equals ``value`` exactly: case-sensitive, untrimmed, and a
    NULL never matches. A plain comparison, so it is pushed into the parquet scan."""
    return df.where(F.col(column) == F.lit(value))


def head_n(df: DataFrame, n: int = 5, order: str = "row_no") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value (a top-k, no full sort)."""
    return df.orderBy(F.col(order).asc()).limit(n)


def first_n(df: DataFrame, n: int, order: str = "row_no") -> DataFrame:
    """All rows among the ``n`` smallest ``order`` values (all rows if fewer).

    Unlike ``limit``, which would gather the kept rows into one partition, this finds the
    value at position ``n`` and keeps ``order < cut`` as a pushed-down filter.
    """
    rows, cut = order_statistics(df, order, lambda total: [n] if total > n else [], unique=True)
    if n in cut:
        return df.where(F.col(order) < F.lit(cut[n]))
    return df


def first_n_by(df: DataFrame, n: int, major: str, minor: str) -> DataFrame:
    """All rows among the first ``n`` in (``major``, ``minor``) order, for a unique pair of
    integral columns such as (file_id, record_no), ``minor`` unique within each ``major``
    value. The cut is found on ``major`` first and then,
    inside the one ``major`` value that straddles it, on ``minor``; the result is a filter."""
    total, ranked = ranked_order_statistics(df, major, lambda t: [n] if t > n else [])
    if n not in ranked:
        return df
    value, below = ranked[n]
    need = n - below
    _, inner = order_statistics(df.where(F.col(major) == F.lit(value)), minor, lambda t: [need], unique=True)
    straddling = F.col(major) == F.lit(value)
    if need in inner:
        straddling = straddling & (F.col(minor) < F.lit(inner[need]))
    return df.where((F.col(major) < F.lit(value)) | straddling)


def row_range(
    df: DataFrame,
    bounds: Callable[[int], tuple[int, int]],
    order: str = "row_no",
) -> DataFrame:
    """Rows whose 0-based position p in ``order`` lies in ``[start, stop)``, where
    ``(start, stop) = bounds(n)`` for the row count n (so a range can depend on n, as the
    chunks of a contiguous split do)."""
    spans: dict[int, tuple[int, int]] = {}

    def positions(total: int) -> list[int]:
        start, stop = bounds(total)
        spans[total] = (max(0, start), min(total, stop))
        return list(spans[total])

    n, cut = order_statistics(df, order, positions, unique=True)
    start, stop = spans[n]
    if start >= stop:
        return df.where(F.lit(False))
    cond = F.col(order) >= F.lit(cut[start])
    if stop < n:
        cond = cond & (F.col(order) < F.lit(cut[stop]))
    return df.where(cond)


def chunk_rows(df: DataFrame, chunk: int, chunks: int = 4, order: str = "row_no") -> DataFrame:
    """The ``chunk``-th (0-based) of ``chunks`` contiguous chunks of q = n div chunks rows,
    the last chunk taking the remainder; empty when q = 0 and ``chunk`` is not the last."""

    def bounds(total: int) -> tuple[int, int]:
        q = total // chunks
        if q == 0:
            return (0, total) if chunk == chunks - 1 else (0, 0)
        return chunk * q, (total if chunk == chunks - 1 else (chunk + 1) * q)

    return row_range(df, bounds, order)


def batch_column(df: DataFrame, batches: int = 4, order: str = "row_no") -> Column:
    """The batch (1..W) of each row when the rows, in ``order``, are cut into W contiguous
    batches: with n rows and q = n div W the first W-1 batches take q rows and the last takes
    the remainder (all rows when q = 0)."""
    if batches < 1:
        raise ValueError("batches must be at least 1")
    n, cut = order_statistics(
        df, order, lambda total: [i * (total // batches) for i in range(1, batches)], unique=True
    )
    q = n // batches
    if q == 0:
        return F.lit(batches).cast("int")
    batch = F.lit(1)
    for i in range(1, batches):
        batch = batch + F.when(F.col(order) >= F.lit(cut[i * q]), 1).otherwise(0)
    return batch.cast("int")


def assign_batches(df: DataFrame, batches: int = 4, order: str = "row_no", name: str = "batch") -> DataFrame:
    """``df`` plus its contiguous batch number (see :func:`batch_column`)."""
    return df.withColumn(name, batch_column(df, batches, order))


def row_ordinal(df: DataFrame, order: str = "row_no", name: str = "ordinal") -> DataFrame:
    """``df`` renumbered densely from 0 in ``order`` (a unique column)."""
    return dense_ordinal(df, [F.col(order).asc()], name)


def align_by_position(
    df: DataFrame, label: str, labels: list[str], arrays: dict[str, Column], keep: list[str] | None = None
) -> DataFrame:
    """One row per input row and list position: ``position`` (0-based), ``label`` (the i-th of
    ``labels``) and, for each output name in ``arrays``, the i-th element of that array. Every
    array must have exactly ``len(labels)`` elements; otherwise the job fails with an error
    naming the array, since pairing lists of different lengths has no answer."""
    n = len(labels)
    checked = {}
    for name, values in arrays.items():
        checked[name] = F.when(
            F.size(values) == F.lit(n), values
        ).otherwise(F.raise_error(F.concat(F.lit(f"{name} does not have {n} elements: "), F.to_json(values))))
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(text).alias(label),
            *[F.get(values, i).alias(name) for name, values in checked.items()],
        )
        for i, text in enumerate(labels)
    ]
    return df.select(*(keep or []), F.inline(F.array(*rows)))
