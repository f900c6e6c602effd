"""Cuts a corpus into shards of nearly equal size in bytes, moving each document once.

The shards are ranges of one key order. Their boundaries are found by counting: the exact bytes below a
set of candidate keys are added up over all partitions, and new candidates are drawn from the ranges
that still hold a boundary, until each is near enough to its target. Only then are the documents
exchanged.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dutyflow.llm.columns import text_or_empty, with_row
from dutyflow.operators.lineage import materialize
from dutyflow.sources.tables import read_table

SHARDS = 24
OVERHEAD_BYTES = 8
TOLERANCE = 0.004  # of a shard, by which a boundary may miss its target
CANDIDATES = 4096
CELL_BYTES = 64 << 20
KEY_BYTES, HALF = 16, 1 << 64
LAST_KEY = HALF * HALF - 1


def _half_key(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value)), 16, "0")


def _key_bytes(key: int) -> bytes:
    return key.to_bytes(KEY_BYTES, "big")


def _bytes_between(keys: DataFrame, candidates: list[int]) -> list[int]:
    """For each candidate, the exact bytes of the rows from the one before it up to it, itself left out."""
    probes = np.array([_key_bytes(key) for key in candidates], f"S{KEY_BYTES}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            found = np.array(batch.column(0).to_pylist(), f"S{KEY_BYTES}")
            np.add.at(sums, np.searchsorted(probes, found, side="right"), batch.column(1).to_numpy())
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], ["cell", "bytes"])

    counted = keys.select("key", "size").mapInArrow(count, "cell long, bytes long").groupBy("cell").agg(F.sum("bytes"))
    by_cell = dict(map(tuple, counted.collect()))  # at most one row per candidate
    return [by_cell.get(cell, 0) for cell in range(len(candidates))]


def boundaries(keys: DataFrame, shards: int) -> list[bytes]:
    """The first key of each shard but the first, for rows of (key, size).

    A boundary between two different texts is taken if one is near enough, else it cuts a group of
    copies. Where single rows are too large for that, the nearest boundary is taken."""
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = [total * i // shards for i in range(1, shards)]
    below = {0: 0, LAST_KEY: total}  # exact bytes below each key counted so far
    chosen: dict[int, int] = {}
    near = TOLERANCE * total / shards
    while len(chosen) < len(targets):
        known = sorted(below)
        sums = [below[key] for key in known]
        open_ranges = set()
        for target in targets:
            if target in chosen:
                continue
            at = max(1, bisect_left(sums, target))
            reached = slice(bisect_left(sums, target - near), bisect_right(sums, target + near))
            close = [(key % HALF > 0, abs(below[key] - target), key) for key in known[reached]]
            if close:  # between two texts rather than between copies of one
                chosen[target] = min(close)[2]
            else:
                open_ranges.add((known[at - 1], known[at], target))
        if not open_ranges:
            break
        inside = F.lit(False)
        for low, high in {(low, high) for low, high, _ in open_ranges}:
            inside |= (F.col("key") > F.lit(_key_bytes(low))) & (F.col("key") < F.lit(_key_bytes(high)))
        drawn = keys.where(inside).select("key").orderBy(F.xxhash64("key", F.lit(len(below)))).limit(CANDIDATES)
        new = {int.from_bytes(row.key, "big") for row in drawn.collect()}
        # with the first key of its own text and of the next one
        new |= {edge for key in new for edge in (key // HALF * HALF, min((key // HALF + 1) * HALF, LAST_KEY))}
        new = sorted(key for key in new if key not in below)
        if not new:
            for low, high, target in open_ranges:
                chosen[target] = min((low, high), key=lambda key: abs(below[key] - target))
            break
        below |= zip(new, accumulate(_bytes_between(keys, new)))
    return [_key_bytes(chosen[target]) for target in targets]


def shard_documents(docs: DataFrame, shards: int = SHARDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``size`` (the bytes of its text in UTF-8 and OVERHEAD_BYTES), ``shard`` (from 0) and
    ``slot``, a gapless place in the shard from 0; columns of these names are replaced.

    Shards are nearly equal in bytes: apart from texts that are large against a shard, they differ by
    less than one part in a hundred. Copies of a text stay together unless a boundary must cut through
    them; rows equal in id and text always do. A null text counts as an empty one."""
    key = F.unhex(F.concat(_half_key(text_or_empty(text)), _half_key(F.col(id))))
    sized = with_row(docs, key=key, size=F.octet_length(text_or_empty(text)).cast("long") + OVERHEAD_BYTES)
    keys = materialize(sized.select("key", "size"), "shard-keys")
    firsts = F.array(*map(F.lit, boundaries(keys, shards))) if shards > 1 else F.array().cast("array<binary>")
    # slots are counted in cells of a shard, which are small enough for one task
    cells = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // (shards * CELL_BYTES) + 1

    def placed(rows: DataFrame) -> DataFrame:
        shard = F.size(F.filter(firsts, lambda first: first <= F.col("key")))
        return rows.withColumn("shard", shard).withColumn("cell", F.pmod(F.xxhash64("key", F.lit(7)), F.lit(cells)))

    counts = placed(keys).groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    starts = counts.select("shard", "cell", before.alias("start"))
    in_cell = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key")) - 1
    exchanged = placed(sized).withColumn("in_cell", in_cell).join(starts, ["shard", "cell"])
    kept = [F.col("row").getField(name).alias(name) for name in docs.columns if name.lower() not in ("size", "shard", "slot")]
    return exchanged.select(*kept, "size", "shard", (F.col("start") + F.col("in_cell")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, id: str = "doc_id", text: str = "text") -> None:
    """Writes the documents as one folder ``shard=<n>`` per shard; ``folder`` must not exist yet."""
    shard_documents(docs, shards, id, text).write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies when all are cut into shards of nearly equal size in bytes."""
    placed = shard_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
