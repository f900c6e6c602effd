"""Near-duplicate documents: a similarity join on word shingles along chosen paths.

Each set of shingles follows random paths: from every point it moves on along some of its MinHash
tokens, drawn by a rule that all sets share. Sets that are similar take the same path to its end with
a known probability, dissimilar ones hardly ever, so the sets at the end of a path form a small
bucket. Enough runs are made for the wanted recall. What the buckets link is then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dutyflow.llm.clusters import connected_components, exact_links, star_links
from dutyflow.llm.columns import text_or_empty, with_row
from dutyflow.operators.lineage import reliable_checkpoint
from dutyflow.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
TOKENS = 64  # MinHash values per set
DEPTH = 6  # shared tokens from the root to a bucket
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_grams(text: str, words: int = WORDS) -> np.ndarray:
    """Hashes of the word n-grams of a text; of all its words together if it has fewer than n."""
    hashes = np.fromiter(map(xxh3_64_intdigest, text.encode().split()), np.uint64)
    count = max(1, len(hashes) - words + 1) if len(hashes) else 0
    grams = np.zeros(count, np.uint64)
    for i in range(min(words, len(hashes))):
        grams = grams * MIX + hashes[i : i + count]
    return _mixed(grams)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """The distinct word n-grams of a text, as sorted hashes."""
    return np.unique(word_grams(text, words))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which two sets of this similarity have met with probability ``recall``.

    Per step a set moves on along 1 / SIMILARITY tokens on average, two such sets along
    similarity / SIMILARITY common ones."""
    meet = 1.0
    for _ in range(DEPTH):
        meet = 1 - (1 - meet * similarity / (SIMILARITY * TOKENS)) ** TOKENS
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


class Paths:
    """Leads sets of hashes to the ends of their paths, over several runs."""

    def __init__(self, runs: int) -> None:
        odd = np.random.default_rng(7)
        self.factors = odd.integers(0, 2**31, (TOKENS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.roots = _mixed(np.arange(1, runs + 1, dtype=np.uint64))
        self.places = _mixed(np.arange(1, TOKENS + 1, dtype=np.uint64) * MIX)
        self.taken = np.uint32(int(2**32 / (SIMILARITY * TOKENS)))

    def tokens(self, grams: np.ndarray) -> np.ndarray:
        """The MinHash values of a set. Grams may repeat."""
        short, least = (grams >> np.uint64(32)).astype(np.uint32), np.full(TOKENS, np.iinfo(np.uint32).max)
        for at in range(0, len(short), 1024):
            least = np.minimum(least, (short[at : at + 1024] * self.factors).min(1))
        return least

    def ends(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The places in the list and the buckets of all sets that aren't empty."""
        filled = np.array([i for i, grams in enumerate(sets) if len(grams)], np.int64)
        if not len(filled):
            return filled, filled
        least = np.array([self.tokens(sets[i]) for i in filled]).astype(np.uint64) * MIX
        owner, nodes = np.repeat(np.arange(len(filled)), len(self.roots)), np.tile(self.roots, len(filled))
        for _ in range(DEPTH):
            # whether a token is taken depends on the point and its place alone, so it is the same for all sets
            drawn = (nodes.astype(np.uint32)[:, None] ^ self.places.astype(np.uint32)) * np.uint32(0x9E3779B1)
            at, place = np.nonzero(drawn < self.taken)
            owner = owner[at]
            nodes = _mixed(_mixed(nodes[at] * MIX + (least[owner, place] ^ self.places[place])))
        return filled[owner], nodes.view(np.int64)


def similar_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every id (a unique long) with its ``group`` (the smallest id of the documents connected by
    similarity), the number of different texts it is similar to (``n_links``) and of other documents
    with its very text (``n_copies``).

    Similar means a Jaccard similarity of 0.8 or more between sets of five-word shingles. A null text
    or one without words is similar to nothing and is a group of its own."""
    runs = runs_needed(SIMILARITY, RECALL)

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = Paths(runs)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start in range(0, len(ids), 32):
                at, buckets = paths.ends([word_grams(value.as_py()) for value in batch.column(1)[start : start + 32]])
                yield pa.RecordBatch.from_arrays([pa.array(ids[start + at]), pa.array(buckets)], ["id", "bucket"])

    named = docs.select(F.col(id).cast("long").alias("id"), text_or_empty(text).alias("text"))
    keyed = named.where(F.col("text").rlike(r"[^\s]")).select("id", F.unhex(F.md5("text")).alias("same"))
    copies = reliable_checkpoint(keyed.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    distinct = named.join(copies.select(F.col("first").alias("id")), "id", "left_semi")
    buckets = distinct.mapInArrow(walk, "id long, bucket long")
    clusters = connected_components(star_links(reliable_checkpoint(buckets)))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(value.as_py()).view(np.int64) for value in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sets, pa.list_(pa.int64()))], ["id", "cluster", "items"]
            )

    members = named.join(clusters.withColumnRenamed("component", "cluster"), "id").select("id", "cluster", "text").dropDuplicates(["id"])
    sets = members.mapInArrow(gather, "id long, cluster long, items array<long>")
    links = reliable_checkpoint(exact_links(sets, SIMILARITY))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("leads_to").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("n_links")).join(groups, "id")
    texts = copies.join(counted.withColumnRenamed("id", "first"), "first", "left")
    return (
        named.select("id", F.unhex(F.md5("text")).alias("same"))
        .join(texts, "same", "left")
        .select(
            F.col("id").alias(id),
            F.coalesce("component", "first", "id").alias("group"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce(F.col("copies") - 1, F.lit(0)).cast("long").alias("n_copies"),
        )
    )


def keep_one_per_group(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are the first of their group of similar documents, with all columns. Rows
    without an id stay."""
    later = similar_groups(docs, id, text).where(F.col("group") != F.col(id)).select(F.col(id).alias("later"))
    rows = with_row(docs, id=F.col(id).cast("long"))
    return rows.join(later, F.col("id") == F.col("later"), "left_anti").select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and its number of links and copies."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
