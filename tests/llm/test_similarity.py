"""The similarity operators against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dutyflow.llm import clusters, nearest, repeated_lines, similar_documents
from dutyflow.sources.tables import read_table


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def jaccard_links(sets, least=0.8):
    """All pairs of similar sets, found over the items that they share."""
    holders, common = {}, {}
    for i, items in sets.items():
        for item in items:
            for other in holders.setdefault(item, []):
                common[other, i] = common.get((other, i), 0) + 1
            holders[item].append(i)
    return [p for p, n in common.items() if n >= least * (len(sets[p[0]]) + len(sets[p[1]]) - n) - 1e-9]


def test_groups_of_similar_documents(spark, mid_dir):
    words = " ".join(f"w{i}" for i in range(200))
    odd = [(-1, None), (-2, ""), (-3, " "), (-4, "two words"), (-5, "two  words"), (-6, words), (-7, words + " end"), (-8, words[5:])]
    docs = read_table(spark, mid_dir, "documents").select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    first = {}
    for i in sorted(texts):
        first.setdefault(texts[i], i)

    def grams(text):
        found = text.encode().split()
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    links = jaccard_links({i: grams(text) for text, i in first.items()})
    degree = {i: sum(i in pair for pair in links) for i in first.values()}
    group = components(texts, links + [(first[text], i) for i, text in texts.items() if text.split()])
    got = {r.doc_id: r for r in similar_documents.similar_groups(docs).collect()}
    assert {i: r.group for i, r in got.items()} == group
    assert {i: r.n_links for i, r in got.items()} == {i: degree[first[text]] for i, text in texts.items()}


def test_repeated_lines(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    line = "This line is long enough to be alike after one small change."
    odd = [(-9, None), (-8, ""), (-7, f"{line}\n\n {line}\nnew"), (-6, f"a\n{line[:-1]}!\n\n"), (-5, "a")]
    docs = docs.union(spark.createDataFrame(odd, "doc_id long, text string"))
    lines = [(r.doc_id, n, x.strip()) for r in docs.orderBy("doc_id").collect() for n, x in enumerate((r.text or "").split("\n")) if x.strip()]
    distinct = sorted({x for _, _, x in lines})
    sets = {i: {x[k : k + 5] for k in range(max(1, len(x) - 4))} for i, x in enumerate(distinct)}
    group = components(sets, jaccard_links(sets))
    number, seen, want = {x: i for i, x in enumerate(distinct)}, set(), set()
    for doc, n, x in lines:
        if group[number[x]] in seen:
            want.add((doc, n))
        seen.add(group[number[x]])
    got = {(r.doc_id, n) for r in repeated_lines.repeated_lines(docs).collect() for n in r.repeated}
    assert got <= want and len(got) >= 0.97 * len(want)
    left = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert (left[-9], left[-8], left[-7], left[-6], left[-5]) == (None, "", f"{line}\n\nnew", "a\n\n", "")


def test_signatures_agree_as_often_as_lines_are_similar():
    letters = np.random.default_rng(3).integers(97, 123, (400, 300)).astype(np.uint8)
    for length in (12, 60, 300):
        lines = [bytes(row[:length]).decode() for row in letters]
        changed = [line[: length // 2] + "?" + line[length // 2 + 1 :] for line in lines]
        sets = [[set(repeated_lines.char_shingles(x)) for x in side] for side in (lines, changed)]
        similarity = np.mean([len(a & b) / len(a | b) for a, b in zip(*sets)])
        a, b = (repeated_lines.Signatures().least(side) for side in (lines, changed))
        assert (a == b).mean() == pytest.approx(similarity, abs=0.02)
    short = repeated_lines.Signatures().least(["a", "b" * 70_000, "ab", "a"])
    assert (short[0] == short[3]).all() and not (short[0] == short[2]).all()


def test_nearest_neighbours(spark, mid_dir):
    given = read_table(spark, mid_dir, "embeddings")
    odd = spark.createDataFrame([(-20, None), (-40, [0.0] * 3), (-60, [float("nan")] * 3), (-80, [])], "vec_id long, embedding array<float>")
    table = given.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).unionByName(odd)
    rows = [r for r in given.collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all() and np.any(r.embedding)]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = total = 0
    for at in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:20]
        own = got[got.query_id == ids[at]].sort_values("rank")
        assert list(own["rank"]) == list(range(1, len(order) + 1))
        assert own.score.to_numpy() == pytest.approx(scores[[int(np.flatnonzero(ids == i)[0]) for i in own.vec_id]], rel=1e-9)
        hits, total = hits + len(set(own.vec_id) & set(ids[order])), total + len(order)
    assert hits >= 0.9 * total


def test_neighbours_are_found_where_few_rows_are_compared(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 16)  # many lists from a small table
    vectors = np.random.default_rng(5).normal(size=(20_000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for at in range(0, len(vectors), 100):
        scores = vectors @ vectors[at]
        scores[at] = -2
        hits += len(got[at] & set(np.argsort(-scores)[:20]))
    assert hits >= 0.95 * 20 * len(got) and len(got) == 200


def test_rows_without_an_id_stay_and_repeated_rows_count_once(spark):
    words = [f"word{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join(words[1:])), (None, " ".join(words)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    links = {r.doc_id: r.n_links for r in similar_documents.similar_groups(docs).collect()}
    assert links[1] == links[2] == 1
    assert sorted(r.doc_id or 0 for r in similar_documents.keep_one_per_group(docs).collect()) == [0, 0, 1, 1]


def test_a_small_graph_takes_few_tasks(spark, monkeypatch):
    kept, checkpoint = [], clusters.reliable_checkpoint
    monkeypatch.setattr(clusters, "reliable_checkpoint", lambda df: kept.append(checkpoint(df)) or kept[-1])
    options = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in options}
    links = [(i, i + 1) for i in range(0, 60) if i % 20 != 19]
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        found = clusters.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.id: r.component for r in found} == components({i for pair in links for i in pair}, links)
    assert {df.rdd.getNumPartitions() for df in kept[1:]} == {1}


def test_lines_are_linked_to_the_first_of_their_band():
    rng = np.random.default_rng(5)
    entries = rng.integers(-(2**63), 2**63, (600, 4))
    entries[:, 0] = rng.integers(-40, 40, 600)
    entries[::2, 2:] = [-1, 5]  # the bits of every second line agree
    links = set()
    for band in set(entries[:, 0].tolist()):
        rows = sorted(entries[entries[:, 0] == band].tolist(), key=lambda row: row[1])
        for _, id, *bits in rows[1:]:
            if sum(((x ^ y) & 2**64 - 1).bit_count() for x, y in zip(bits, rows[0][2:])) <= repeated_lines.MOST_DIFFERENT_BITS:
                links.add((id, rows[0][1]))
    parcels = pa.table({"group": [0, 0], "entries": [entries[:250].tobytes(), entries[250:].tobytes()]})
    got = repeated_lines._band_links(parcels)
    assert set(zip(got["a"].to_pylist(), got["b"].to_pylist())) == links and links


def test_small_clusters_share_a_call_and_large_ones_are_split(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK_SETS", 20)
    rng, sets, cluster = np.random.default_rng(2), {}, {}
    for name, size in enumerate([1, 2, 3, 12, 50] * 3 + [2] * 40):
        items = rng.choice(10_000, 30, replace=False)
        for _ in range(size):
            cluster[len(sets)] = name
            sets[len(sets)] = set(np.delete(items, rng.choice(30, rng.integers(0, 5), replace=False)).tolist())
    links = [(a, b) for a, b in jaccard_links(sets) if cluster[a] == cluster[b]]
    rows = [(i, cluster[i], " ".join(map(str, items))) for i, items in sets.items()]
    given, calls = spark.createDataFrame(rows, "id long, cluster long, items string"), spark.sparkContext.accumulator(0)

    def read_items(column):
        calls.add(1)
        return [np.array(text.split(), np.int64) for text in column.to_pylist()]

    found = clusters.exact_links(given, 0.8, given.select("id", "cluster"), read_items).collect()
    assert calls.value <= len(sets) // clusters.PACK_SETS + 1 + 3 * 6  # three clusters of three blocks
    lists = given.withColumn("items", F.split("items", " ").cast("array<long>"))
    for got in found, clusters.exact_links(lists, 0.8).collect():
        assert components(sets, [(r.id, r.leads_to) for r in got]) == components(sets, links)
        assert {i: sum(r.links for r in got if r.id == i) for i in sets} == {i: sum(i in pair for pair in links) for i in sets}
