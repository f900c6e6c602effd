"""Approximate nearest neighbours by inner product, over balanced posting lists.

A bounded sample fixes the centres of the lists; every vector is then filed under its nearest centre
and, near a border, under others that are about as near. The centres are kept in memory with a graph of
their neighbours, which is walked instead of comparing with all of them when vectors are filed.

A query searches the lists with the nearest centres. How many is measured on the table itself: a
sample of the queries is compared with every vector, and as many lists are searched as hold the
wanted share of the neighbours found that way.

Equal vectors are searched as one. Lists are cut into blocks, so no task holds a whole list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dutyflow.operators.lineage import reliable_checkpoint
from dutyflow.sources.tables import read_table

SAMPLE_ROWS = 50_000  # vectors that the centres are fitted on
LIST_ROWS = 128  # vectors per list aimed at
MOST_LISTS = 8192
GRAPH_NEIGHBOURS = 16
BEAM = 64  # centres kept while walking the graph
COPIES = 4
COPY_RATIO = 1.15  # a vector is also filed under centres up to this many times its nearest distance
RECALL = 0.98  # share of the true neighbours that the searched lists hold, measured on a sample
SAMPLE_QUERIES = 256
LEAST_CANDIDATES = 1000  # vectors that a query is compared with at least, if there are as many
BLOCK_ROWS = 4096
FIT_BLOCK = 1024  # points compared with all centres at a time while fitting


@dataclass
class Lists:
    """Centres of the posting lists, and for each its nearest other centres."""

    centres: np.ndarray
    neighbours: np.ndarray
    longest: float  # largest length of a vector
    rows: np.ndarray | None = None  # vectors filed per list

    def lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors with one more dimension, whose distances follow the inner products."""
        if query:
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            return np.column_stack([unit, np.zeros(len(unit))])
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The BEAM nearest centres found per point, nearest first, and their distances."""
        width, rows = min(BEAM, len(self.centres)), np.arange(len(points))
        norms = (self.centres**2).sum(1)

        def distance(ids: np.ndarray) -> np.ndarray:
            near = np.einsum("pd,pkd->pk", points, self.centres[ids])
            return (points**2).sum(1)[:, None] - 2 * near + norms[ids]

        if width == len(self.centres):
            beam = np.tile(np.arange(width), (len(points), 1))
            found = distance(beam)
        else:
            beam = np.tile(np.linspace(0, len(self.centres) - 1, width).astype(int), (len(points), 1))
            found, walked = distance(beam), np.zeros(beam.shape, bool)
            while not walked.all():
                # step on from the nearest centre that hasn't been left yet, for all points at once
                at = np.where(walked, np.inf, found).argmin(1)
                ahead = self.neighbours[beam[rows, at]]
                walked[rows, at] = True
                gap = distance(ahead)
                gap[(ahead[:, :, None] == beam[:, None, :]).any(2)] = np.inf
                ids, gaps = np.hstack([beam, ahead]), np.hstack([found, gap])
                seen = np.hstack([walked, np.zeros(ahead.shape, bool)])
                best = np.argpartition(gaps, width - 1, 1)[:, :width]
                beam, found, walked = (np.take_along_axis(x, best, 1) for x in (ids, gaps, seen))
                if (np.where(walked, np.inf, found).min(1) > np.partition(found, width // 2, 1)[:, width // 2]).all():
                    break
        order = np.argsort(found, 1, kind="stable")
        return np.take_along_axis(beam, order, 1), np.sqrt(np.maximum(0, np.take_along_axis(found, order, 1)))

    def ordered(self, points: np.ndarray) -> np.ndarray:
        """All centres per point, nearest first."""
        return np.argsort((self.centres**2).sum(1) - 2 * points @ self.centres.T, 1, kind="stable")


def _gaps(points: np.ndarray, centres: np.ndarray) -> Iterator[np.ndarray]:
    """Squared distances to all centres, less each point's own square, for a bounded block of points
    at a time."""
    norms = (centres**2).sum(1)
    for at in range(0, len(points), FIT_BLOCK):
        yield norms - 2 * points[at : at + FIT_BLOCK] @ centres.T


def balanced_centres(points: np.ndarray, lists: int, rounds: int = 6) -> np.ndarray:
    """Centres of about equally large clusters: halves of halves, then moved by k-means in which a
    large cluster is penalised."""
    parts = [points]
    while len(parts) < lists:
        halves = []
        for part in parts:
            axis = part - part.mean(0)
            way = axis[np.argmax((axis**2).sum(1))]
            for _ in range(4):
                way = axis.T @ (axis @ way)
                way /= max(np.linalg.norm(way), 1e-12)
            order = np.argsort(axis @ way, kind="stable")
            halves += [part[half] for half in np.array_split(order, 2) if len(half)]
        if len(halves) == len(parts):
            break
        parts = halves
    centres = np.array([part.mean(0) for part in parts])
    penalty = np.zeros(len(centres))
    for _ in range(rounds):
        home = np.concatenate([(gaps + penalty).argmin(1) for gaps in _gaps(points, centres)])
        sizes = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        penalty = 0.05 * np.log(np.maximum(sizes, 1) * len(centres) / len(points)).clip(0)
    return centres


def fit_lists(vectors: DataFrame, count: int, longest: float) -> tuple[Lists, np.ndarray]:
    """Fits the lists on the SAMPLE_ROWS vectors that come first by hash, and returns these too."""
    sample = vectors.orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    fitted = Lists(np.zeros((0, 0)), np.zeros((0, 0), int), longest)
    points = fitted.lifted(np.stack(sample).astype(float), query=False)
    fitted.centres = balanced_centres(points, min(MOST_LISTS, max(1, count // LIST_ROWS), max(1, len(points) // 4)))
    width, near = min(GRAPH_NEIGHBOURS, max(1, len(fitted.centres) - 1)), []
    for block, gaps in enumerate(_gaps(fitted.centres, fitted.centres)):
        own = np.arange(len(gaps))
        gaps[own, block * FIT_BLOCK + own] = np.inf
        near.append(np.argsort(gaps, 1, kind="stable")[:, :width].copy())
    fitted.neighbours = np.concatenate(near)
    return fitted, points


def usable(vector: str, size: int | None = None) -> Column:
    """Whether a vector has only finite components, not all of them zero, and the given size."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    return F.coalesce(fits if size is None else fits & (F.size(vector) == size), F.lit(False))


def _filed(vectors: DataFrame, lists: Lists) -> DataFrame:
    """One row per vector and list to file it under."""
    shared = vectors.sparkSession.sparkContext.broadcast(lists)

    def file(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.iloc[at : at + 512]
                ids, gaps = shared.value.nearest(shared.value.lifted(np.stack(batch["vector"]).astype(float), query=False))
                row, place = np.nonzero((gaps <= COPY_RATIO * gaps[:, :1] + 1e-9)[:, :COPIES])
                yield batch.iloc[row].assign(list=ids[row, place])

    return vectors.mapInPandas(file, StructType([*vectors.schema, StructField("list", LongType())]))


def _asked(queries: DataFrame, lists: Lists, searched: int) -> DataFrame:
    """One row per query and list to search: the ``searched`` nearest ones, and more until there are
    LEAST_CANDIDATES to choose from."""
    shared = queries.sparkSession.sparkContext.broadcast(lists)

    def ask(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.iloc[at : at + 512]
                ids = shared.value.ordered(shared.value.lifted(np.stack(batch["vector"]).astype(float), query=True))
                rows = shared.value.rows[ids]
                taken = rows.cumsum(1) - rows < LEAST_CANDIDATES
                taken[:, :searched] = True
                row, place = np.nonzero(taken)
                yield batch.iloc[row].assign(list=ids[row, place])

    return queries.mapInPandas(ask, StructType([*queries.schema, StructField("list", LongType())]))


def lists_needed(queries: DataFrame, filed: DataFrame, lists: Lists, points: np.ndarray, k: int) -> int:
    """The number of nearest lists that hold RECALL of the k nearest vectors of a sample of queries,
    which is compared with all filed vectors.

    The k + 1 nearest of ``points``, a part of the vectors, bound the scores that matter."""
    sample = queries.orderBy("key").limit(SAMPLE_QUERIES).toPandas()
    if sample.empty:
        return 1
    keys, asked = sample["key"].to_numpy(), lists.lifted(np.stack(sample["vector"]).astype(float), query=True)
    floor = np.full(len(asked), -np.inf)
    if len(points) > k:
        for i, query in enumerate(asked):
            floor[i] = np.partition(points @ query, -k - 1)[-k - 1] - 1e-9
    most = COPIES * (k + 1)  # rows that hold k + 1 different vectors for certain
    shared = filed.sparkSession.sparkContext.broadcast((lists, keys, asked, floor))

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists, keys, asked, least = shared.value
        for batch in batches:
            if batch.empty:
                continue
            scores = asked @ lists.lifted(np.stack(batch["vector"]).astype(float), query=False).T
            if len(batch) > most:
                least = np.maximum(least, np.partition(scores, -most, 1)[:, -most])
            query, row = np.nonzero(scores >= least[:, None])
            held = batch[["same", "list"]].iloc[row]
            yield held.assign(key=keys[query], score=scores[query, row])

    compared = filed.select("vector", F.xxhash64("vector").alias("same"), "list").mapInPandas(
        compare, "same long, list long, key long, score double"
    )
    best = Window.partitionBy("key").orderBy(F.desc("score"), "same")
    near = compared.withColumn("n", F.row_number().over(best)).where(F.col("n") <= most).toPandas()
    near = near[near["same"] != near["key"]]
    if near.empty:
        return 1
    places = np.argsort(lists.ordered(asked), 1)
    near["place"] = places[pd.Index(keys).get_indexer(near["key"]), near["list"]]
    vectors = near.groupby(["key", "same"], as_index=False).agg(score=("score", "max"), place=("place", "min"))
    nearest = vectors.sort_values("score", ascending=False).groupby("key").head(k)
    return int(np.quantile(nearest["place"], RECALL, method="higher")) + 1


def _blocks(filed: DataFrame, name: str) -> DataFrame:
    """Per list, the number of blocks that its rows need."""
    return filed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k nearest other vectors found for each query: query_id, rank, the neighbour's id, score.

    The score is the inner product in double precision; ties go to the smaller id. Vectors that are
    null, all zero, of a rare length or with a component that is null or not finite take no part.
    An id should occur once."""
    given = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query"))
    sizes = given.where(usable("vector")).groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    result = f"query_id long, rank int, `{id}` long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], result)
    given = given.where(usable("vector", common["size"]))
    # k + 1 ids of equal vectors suffice, since a query only leaves out itself
    first = given.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    distinct = reliable_checkpoint(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    totals = distinct.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    lists, points = fit_lists(distinct, totals["n"], totals["longest"])

    wanted = given.where("is_query").select("id", "vector")
    searched = wanted.select("vector").distinct().select(F.xxhash64("vector").alias("key"), "vector")
    filed = reliable_checkpoint(_filed(distinct, lists))
    lists.rows = np.zeros(len(lists.centres), int)
    for row in filed.groupBy("list").count().collect():  # a row per list, MOST_LISTS at most
        lists.rows[row["list"]] = row["count"]
    asked = _asked(searched, lists, lists_needed(searched, filed, lists, points, k))
    sizes = F.broadcast(_blocks(filed, "vector_blocks").join(_blocks(asked, "query_blocks"), "list"))  # a row per list

    def block(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows go to one block of their own side, once for each block of the other side."""
        placed = rows.join(sizes, "list").withColumn(own, F.pmod(F.xxhash64("vector", F.lit(7)), F.col(f"{own}s")).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop(f"{own}s", f"{other}s")

    def search(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or held.empty:
            return pd.DataFrame({"key": [], "ids": [], "score": []})
        scores = np.stack(queries["vector"]).astype(float) @ np.stack(held["vector"]).astype(float).T
        if scores.shape[1] > k + 1:
            least = np.partition(scores, -k - 1, 1)[:, -k - 1]
            row, column = np.nonzero(scores >= least[:, None])
        else:
            row, column = np.indices(scores.shape).reshape(2, -1)
        return pd.DataFrame(
            {"key": queries["key"].to_numpy()[row], "ids": held["ids"].to_numpy()[column], "score": scores[row, column]}
        )

    keys = ["list", "vector_block", "query_block"]
    found = (
        block(asked, "query_block", "vector_block")
        .groupBy(*keys)
        .cogroup(block(filed, "vector_block", "query_block").groupBy(*keys))
        .applyInPandas(search, "key long, ids array<long>, score double")
    )
    # a vector filed under several lists is found several times
    best = found.groupBy("key", F.get("ids", F.lit(0)).alias("first")).agg(F.first("ids").alias("ids"), F.max("score").alias("score"))
    order = [F.desc("score"), "id"]
    # each vector has an id of its own, so the ids of the k + 1 nearest vectors suffice
    foremost = Window.partitionBy("key").orderBy(F.desc("score"), "first")
    best = best.withColumn("n", F.row_number().over(foremost)).where(F.col("n") <= k + 1)
    near = best.select("key", "score", F.explode("ids").alias("id"))
    near = near.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(*order))).where(F.col("n") <= k + 1)
    pairs = near.groupBy("key").agg(F.collect_list(F.struct("score", "id")).alias("near"))
    answers = wanted.select(F.col("id").alias("query_id"), F.xxhash64("vector").alias("key")).join(pairs, "key")
    others = F.filter("near", lambda x: x["id"] != F.col("query_id"))
    ordered = F.array_sort(F.transform(others, lambda x: F.struct((-x["score"]).alias("order"), x["id"].alias("id"), x["score"].alias("score"))))
    return answers.select("query_id", F.posexplode(F.slice(ordered, 1, k))).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.id").alias(id), "col.score"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
