"""Row positions without a single-partition window.

Two building blocks:

* :func:`dense_ordinal` numbers every row 0..n-1 in a total order. The table is range-sorted
  across all partitions, checkpointed, and each row's ordinal is the number of rows in earlier
  partitions (a running sum over one count per partition, broadcast back) plus its index inside
  its own partition.
* :func:`order_statistics` finds the exact values at given positions of an integral column
  (the row_no at position q, 2q, ... for batches; the cut for "first n rows"). It narrows the
  value range with histogram passes over that one column, so the table is never sorted or
  shuffled; only a few thousand bucket counts reach the driver per pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyflow.operators.lineage import reliable_checkpoint

# Broadcast the per-partition offsets while they stay this small (one row per partition).
OFFSETS_BROADCAST_LIMIT = 2_000_000
# Bucket count of each histogram pass of order_statistics.
HISTOGRAM_BUCKETS = 4096
# A value range holding at most this many rows is fetched and resolved directly.
LEAF_ROWS = 100_000


def dense_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> DataFrame:
    """``df`` plus a bigint column ``name``: the 0-based place of each row in ``order``.

    ``order`` must be a total order (end it with a unique column) for the numbering to be
    deterministic. Ordinals are dense and independent of the input's partitioning.
    """
    return counted_dense_ordinal(df, order, name)[0]


def counted_dense_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> tuple[DataFrame, int]:
    """As :func:`dense_ordinal`, also returning the row count.

    The rows are range-sorted and checkpointed; their per-partition counts (one row per
    partition, so bounded by the partition count, not the data) are read on the driver, turned
    into running offsets and broadcast back to the partitions.
    """
    ordered = reliable_checkpoint(df.orderBy(*order))
    part = F.spark_partition_id()
    tagged = ordered.select(
        "*",
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_index"),
    )
    sizes = sorted(ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).collect())
    offsets, total = [], 0
    for row in sizes:
        offsets.append((row["_part"], total))
        total += row["_rows"]
    spark = df.sparkSession
    table = spark.createDataFrame(offsets, "_part int, _offset long")
    if len(offsets) <= OFFSETS_BROADCAST_LIMIT:
        table = F.broadcast(table)
    numbered = tagged.join(table, "_part").select(
        *[F.col(c) for c in ordered.columns],
        (F.col("_offset") + F.col("_index")).alias(name),
    )
    return numbered, total


def _bucket_of(key: str, low: int, width: int) -> Column:
    return F.expr(f"(`{key}` - {low}L) div {width}L")


def order_statistics(
    df: DataFrame, key: str, positions: Callable[[int], Iterable[int]], unique: bool = False
) -> tuple[int, dict[int, int]]:
    """Row count ``n`` and the exact value of integral column ``key`` at each 0-based position
    ``positions(n)`` in ascending order (rows with a NULL key are not counted). ``unique`` says
    that no key value repeats, which lets a dense key be answered from its minimum alone."""
    n, ranked = ranked_order_statistics(df, key, positions, unique)
    return n, {p: v for p, (v, _) in ranked.items()}


def ranked_order_statistics(
    df: DataFrame, key: str, positions: Callable[[int], Iterable[int]], unique: bool = False
) -> tuple[int, dict[int, tuple[int, int]]]:
    """As :func:`order_statistics`, each value paired with the number of rows whose key is
    smaller than it.

    Each pass groups the rows of the still-open value ranges into HISTOGRAM_BUCKETS equal-width
    buckets and keeps the bucket that holds the wanted position; a range of at most LEAF_ROWS
    rows is fetched and read off directly. Only ``key`` is read, filters on it reach the scan,
    and what reaches the driver is bounded by the bucket count and LEAF_ROWS.

    When the caller knows the key is unique and its range holds exactly n values, the keys are
    every integer from the minimum to the maximum, so position p holds minimum + p and no
    further pass is needed.
    """
    col = F.col(key)
    low, high, n = df.agg(F.min(col), F.max(col), F.count(col)).first()
    wanted = sorted({int(p) for p in positions(n) if 0 <= p < n})
    if unique and n and int(high) - int(low) + 1 == n:
        return n, {p: (int(low) + p, p) for p in wanted}
    found: dict[int, tuple[int, int]] = {}
    # open searches: position -> (range low, range high, rows below range low)
    open_ranges = {p: (int(low), int(high), 0) for p in wanted}
    while open_ranges:
        leaves = {p: r for p, r in open_ranges.items() if r[0] == r[1]}
        for p, (lo, _, below) in leaves.items():
            found[p] = (lo, below)
            del open_ranges[p]
        if not open_ranges:
            break
        ranges = sorted({(lo, hi) for lo, hi, _ in open_ranges.values()})
        widths = {r: max(1, math.ceil((r[1] - r[0] + 1) / HISTOGRAM_BUCKETS)) for r in ranges}
        entries = [
            F.when(col.between(lo, hi), F.struct(F.lit(i).alias("r"), _bucket_of(key, lo, widths[(lo, hi)]).alias("b")))
            for i, (lo, hi) in enumerate(ranges)
        ]
        in_any = None
        for lo, hi in ranges:
            cond = col.between(lo, hi)
            in_any = cond if in_any is None else in_any | cond
        histogram = (
            df.select(col)
            .where(in_any)
            .select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
            .groupBy("e.r", "e.b")
            .count()
            .collect()
        )
        counts: dict[int, list[tuple[int, int]]] = {}
        for row in histogram:
            counts.setdefault(row["r"], []).append((row["b"], row["count"]))
        small: dict[int, tuple[int, int, int]] = {}
        for p, (lo, hi, below) in list(open_ranges.items()):
            i = ranges.index((lo, hi))
            width = widths[(lo, hi)]
            seen = below
            for bucket, cnt in sorted(counts.get(i, [])):
                if seen + cnt > p:
                    b_lo = lo + bucket * width
                    b_hi = min(hi, b_lo + width - 1)
                    open_ranges[p] = (b_lo, b_hi, seen)
                    if b_lo != b_hi and cnt <= LEAF_ROWS:
                        small[p] = (b_lo, b_hi, seen)
                    break
                seen += cnt
        if small:
            found.update(_resolve_small(df, key, small))
            for p in small:
                del open_ranges[p]
    return n, found


def _resolve_small(
    df: DataFrame, key: str, small: dict[int, tuple[int, int, int]]
) -> dict[int, tuple[int, int]]:
    """Positions whose value range holds at most LEAF_ROWS rows: fetch those keys and count."""
    col = F.col(key)
    spans = sorted({(lo, hi) for lo, hi, _ in small.values()})
    cond = None
    for lo, hi in spans:
        c = col.between(lo, hi)
        cond = c if cond is None else cond | c
    values = sorted(r[0] for r in df.select(col).where(cond).collect())
    out = {}
    for p, (lo, hi, below) in small.items():
        inside = [v for v in values if lo <= v <= hi]
        value = inside[p - below]
        out[p] = (value, below + inside.index(value))
    return out
