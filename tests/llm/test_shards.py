"""Shards of nearly equal size, on generated documents and on large groups of copies."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dutyflow.llm.shards import OVERHEAD_BYTES, shard_documents
from dutyflow.sources.tables import read_table


def check(docs, got, shards, spread):
    """Every row once, gapless slots, and sizes within ``spread`` of their mean."""
    rows = got.collect()
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + OVERHEAD_BYTES
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    mean = sum(sizes.values()) / shards
    assert set(sizes) <= set(range(shards))
    assert all(abs(sizes[shard] - mean) <= spread * mean for shard in range(shards)), sizes
    return rows


def test_generated_documents(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (None, "no id"), (-2, "")], docs.schema))
    longest = docs.agg(F.max(F.octet_length("text")), F.sum(F.octet_length("text"))).first()
    check(docs, shard_documents(docs, 5), 5, 0.01 + longest[0] / longest[1] * 5)


def test_copies_stay_together_unless_they_are_too_many(spark):
    third = F.when(F.col("id") % 3 == 0, F.lit("the same text again")).otherwise(
        F.concat(F.lit("one of three copies "), (F.col("id") / 9).cast("int").cast("string"))
    )
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), third.alias("text"), F.lit(1).alias("Slot"))
    rows = check(docs, shard_documents(docs), 24, 0.01)
    held = defaultdict(set)
    for row in rows:
        held[row.text].add(row.shard)
    assert sum(len(shards) > 1 for shards in held.values()) == 1
    assert len(held["the same text again"]) in (7, 8, 9)


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_fewer_documents_than_shards(spark, rows):
    docs = spark.range(rows).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    got = shard_documents(docs, 24).collect()
    assert sorted(row.doc_id for row in got) == list(range(rows))
    assert len({row.shard for row in got}) == rows and all(row.slot == 0 for row in got)
    assert shard_documents(docs, 1).count() == rows
