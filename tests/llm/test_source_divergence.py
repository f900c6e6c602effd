"""The divergence of sources against plain-Python counts with exact integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dutyflow.llm import source_divergence
from dutyflow.sources.tables import read_table

# Documents made up for this test.
ODD = [
    (None, None, None), (None, "", "x"), ("the Émile THE émile", "xx", "a"), ("the émile\x00THE", "xx", "b"), ("émile the the", "xx", None),
    ("one of a kind", "lonely", "s1"), ("nothing shared", "lonely", "s2"), ("the_the the", "xx", "a"), ("tie tie top", "tt", "a"),
    ("tie top top", "tt", "a"), ("top tie", "tt", "a"), ("tie top", "tt", "b"), ("", "tt", "c"), ("tie top", "tt", "b"),
]


def plain(rows: list[tuple]) -> set[tuple]:
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(found: Counter) -> dict[str, int]:
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("shard", [source_divergence.SHARD_COUNTS, 300])
def test_divergence_matches_plain_counts(spark, mid_dir, monkeypatch, shard):
    monkeypatch.setattr(source_divergence, "SHARD_COUNTS", shard)
    odd = spark.createDataFrame(ODD, "text string, lang string, source string")
    docs = read_table(spark, mid_dir, "documents").select("text", "lang", "source").union(odd)
    want = plain([tuple(row) for row in docs.collect()])
    got = [tuple(row) for row in source_divergence.source_divergence(docs).collect()]
    assert len(got) == len(want) and set(got) == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).count() == 0


def test_shares_stay_exact_beyond_floating_point():
    part, whole = np.array([3 * 10**14 + 7, 1, 10**15]), np.array([10**15 + 9, 10**15, 10**15])
    assert source_divergence.billionths(part, whole).tolist() == [10**9 * int(a) // int(b) for a, b in zip(part, whole)]
