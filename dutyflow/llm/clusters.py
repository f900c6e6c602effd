"""Groups of similar sets: exact links inside candidate groups, and connected components of links."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyflow.operators.lineage import reliable_checkpoint

BLOCK_SETS = 1024
PACK_SETS = 256  # of small clusters compared in one call
FEW_SETS = 8  # are compared pair by pair, without a table of their items
TASK_LINKS = 50_000


def star_links(buckets: DataFrame, bucket: str = "bucket", id: str = "id") -> DataFrame:
    """Links every member of a bucket to its smallest one: (a, b) with a > b, each once.

    The smallest is found by partial aggregation, so a bucket of any size may be joined piece by piece."""
    least = buckets.groupBy(bucket).agg(F.min(id).alias("b"), F.max(id).alias("most")).where("b < most")
    return buckets.join(least, bucket).where(F.col(id) > F.col("b")).select(F.col(id).alias("a"), "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); a component is named by its smallest id.

    Alternates two steps until nothing moves: the larger neighbours of each node are linked to its
    smallest neighbour, then so are the smaller ones. The number of rounds grows with the logarithm
    of the longest chain, and no round holds more links than there were at first.

    Each step takes as many tasks as there are links for. A round shuffles several times, and each task
    of a shuffle leaves files, which would outweigh the links of a small graph."""

    def to_least(pairs: DataFrame) -> DataFrame:
        """Pairs (node, near): each near linked to the least of its node's neighbourhood."""
        least = pairs.groupBy("node").agg(F.min("near").alias("least")).select(
            "node", F.least("node", "least").alias("least")
        )
        return pairs.join(least, "node").coalesce(tasks)

    links = reliable_checkpoint(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    tasks = links.count() // TASK_LINKS + 1
    links, state = links.coalesce(tasks), None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
        larger = to_least(both).where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()
        down = to_least(larger.coalesce(tasks).select(F.col("a").alias("node"), F.col("b").alias("near")))
        smaller = (
            down.select(F.col("near").alias("a"), F.col("least").alias("b"))
            .union(down.select("node", "least"))
            .where("a != b")
            .distinct()
        )
        links = reliable_checkpoint(smaller.coalesce(tasks))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _item_bits(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits per set that tells which of the shared items it holds."""
    owner = np.repeat(np.arange(len(sets)), [len(items) for items in sets])
    _, item, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[item] > 1  # an item of one set adds to no intersection
    _, item = np.unique(item[shared], return_inverse=True)
    width = (int(item.max()) if len(item) else 0) // 64 + 1
    bits = np.zeros((len(sets), width), np.uint64)
    np.bitwise_or.at(bits, (owner[shared], item // 64), np.uint64(1) << (item % 64).astype(np.uint64))
    return bits


def _n_common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate([a, b]))
    return np.count_nonzero(both[1:] == both[:-1])


def _local_links(ids: np.ndarray, sets: list[np.ndarray], split: int, similarity: float) -> np.ndarray:
    """Rows of an id, the smallest id that its similar sets lead to, and their number. The first ``split``
    sets are compared with the others, or all with each other if ``split`` is 0."""
    sizes = np.array([len(items) for items in sets])
    bits = _item_bits(sets) if len(ids) > FEW_SETS else None
    label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for i in range(split or len(ids) - 1):
        near = np.arange(max(split, i + 1), len(ids))
        near = near[np.minimum(sizes[i], sizes[near]) >= similarity * np.maximum(sizes[i], sizes[near])]
        if bits is None:
            common = np.array([_n_common(sets[i], sets[other]) for other in near], np.int64)
        else:
            common = np.bitwise_count(bits[near] & bits[i]).sum(1, dtype=np.int64)
        near = near[common >= similarity * (sizes[i] + sizes[near] - common) - 1e-9]
        if len(near):
            links[i] += len(near)
            links[near] += 1
            joined = np.append(label[near], label[i])
            label[np.isin(label, joined)] = joined.min()
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return np.column_stack([ids, least[label], links])[links > 0]


def _list_items(lists: pa.ChunkedArray) -> list[np.ndarray]:
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())
    return np.split(pc.list_flatten(lists).to_numpy(), ends[:-1])


def exact_links(
    sets: DataFrame,
    similarity: float,
    clusters: DataFrame | None = None,
    read_items: Callable[[pa.ChunkedArray], list[np.ndarray]] = _list_items,
) -> DataFrame:
    """For sets (id, cluster, items) the ones that have similar sets in their cluster: (id, leads_to,
    links), with possibly several rows per id whose links add up.

    The Jaccard similarity is exact. Clusters are compared block by block, so that a large one is
    spread over many tasks; a row leads to one other id only, however many links it has.

    ``clusters`` (id, cluster) spares counting ``sets``, and lets many small clusters share a call.
    ``read_items`` turns the column ``items`` into arrays of distinct items, by default from lists."""
    packs = None if clusters is None else clusters.count() // PACK_SETS + 1
    blocks = (sets if clusters is None else clusters).groupBy("cluster").agg(
        F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"), F.count("*").alias("n")
    )
    placed = sets.join(blocks.where("n > 1"), "cluster").withColumn(
        "block", F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks")).cast("int")
    )
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")),
    )

    def compare(group: pa.Table) -> pa.Table:
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        group = group.sort_by([("cluster", "ascending"), ("block", "ascending")])
        ids, cluster, sets = group["id"].to_numpy(), group["cluster"].to_numpy(), read_items(group["items"])
        if i == j:
            starts = np.flatnonzero(np.append(True, cluster[1:] != cluster[:-1])).tolist()
            found = [_local_links(ids[a:b], sets[a:b], 0, similarity) for a, b in zip(starts, starts[1:] + [len(ids)])]
        else:
            split = np.count_nonzero(group["block"].to_numpy() == i)
            found = [_local_links(ids, sets, split, similarity)] if 0 < split < len(ids) else []
        links = np.concatenate([np.empty((0, 3), np.int64), *found])
        return pa.table(dict(zip(("id", "leads_to", "links"), links.T.copy())))

    pack = F.col("cluster") if packs is None else F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(
        F.pmod(F.xxhash64("cluster"), F.lit(packs))
    )
    pairs = placed.select(pack.alias("pack"), "cluster", "id", "items", "block", F.inline(others))
    return pairs.groupBy("pack", "i", "j").applyInArrow(compare, "id long, leads_to long, links long")
