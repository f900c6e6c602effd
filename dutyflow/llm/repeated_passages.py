"""Removes passages that an earlier document already holds, byte for byte.

Two documents share a passage if a suffix of each starts with the same PASSAGE bytes. The suffixes are
sorted in buckets, one bucket at a time, so no task ever holds more than a small part of them:

* A sample of positions covers every passage: of the strings of SAMPLE_BYTES inside a passage, the one
  with the smallest hash is its sample. Equal passages have equal samples at equal distances, wherever
  they lie. A difference cover of fixed positions promises the same with three times as many samples.
* Suffixes whose sample occurs in one document only can't share a passage and are left out.
* A bucket holds the suffixes of some samples. Its samples are ranked by their bytes, and the suffixes
  are sorted by the rank of their sample, its distance and the bytes around it. The rank decides the long
  ties, so the SAMPLE_BYTES that the suffixes have in common are never compared again.

Hashes only choose samples and buckets. Whether passages are equal is decided by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.llm.columns import text_or_empty
from dutyflow.sources.tables import read_table

PASSAGE = 50
SAMPLE_BYTES = 26
REACH = PASSAGE - SAMPLE_BYTES + 1  # a passage holds this many strings of SAMPLE_BYTES
# Documents are searched in groups of about this many bytes, and a bucket has room for as many suffixes.
GROUP_BYTES = 1 << 21
# Suffixes around a sample that more documents hold are dealt into buckets by their whole passage.
COMMON = 10_000
SEED = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection in which each bit of a number bears on all bits of the result."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each string of ``length`` bytes (8 or more) in the data, by its start."""
    held = data.astype(np.uint64)
    for width in (1, 2, 4):
        held = held[:-width] | held[width:] << np.uint64(8 * width)
    held, width = _mixed(held ^ SEED), 8
    while width < length:
        step = min(width, length - width)  # the two halves may overlap
        held = _mixed(held[:-step] * SEED + held[step:])
        width += step
    return held


def leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of the first of its smallest ones."""
    at, seen = np.arange(len(values), dtype=np.int32), 1
    while seen < width:
        step = min(seen, width - seen)
        at = np.where(values[step:] < values[:-step], at[step:], at[:-step])
        values = np.minimum(values[step:], values[:-step])
        seen += step
    return at


class Texts:
    """The documents of one group, joined into one array of bytes in the order of their ids."""

    def __init__(self, rows: pa.Table):
        copies = {(id, same) for id, same in zip(*(rows[c].to_pylist() for c in ("id", "copy"))) if same is not None}
        copied = {id for id, _ in copies}
        texts = [(id, data) for id, data in zip(*(rows[c].to_pylist() for c in ("id", "data"))) if data is not None]
        texts.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
        self.ids = [id for id, _ in texts]
        self.copy = [id in copied and (id, hashlib.sha256(data).digest()) in copies for id, data in texts]
        self.data = np.frombuffer(b"".join(data for _, data in texts), np.uint8)
        self.bounds = np.cumsum([0, *(len(data) for _, data in texts)])

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The id of the document at each place; only searched documents have one."""
        known = np.array([0 if id is None else id for id in self.ids], np.int64)
        return known[np.searchsorted(self.bounds, places, "right") - 1]

    def suffixes(self) -> tuple[np.ndarray, ...]:
        """(name, sample, start, count): runs of neighbouring suffixes with the same sample. Copies of
        other documents, documents without an id and ends shorter than a passage have none."""
        searched = np.zeros(len(self.data), bool)
        for id, copy, start, end in zip(self.ids, self.copy, self.bounds, self.bounds[1:]):
            searched[start : max(start, end - PASSAGE + 1)] = id is not None and not copy
        found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
        for first in range(0, len(self.data) - PASSAGE + 1, GROUP_BYTES // 4):
            held = hashes(self.data[first : first + GROUP_BYTES // 4 + PASSAGE - 1], SAMPLE_BYTES)
            samples = leftmost_smallest(held, REACH)
            inside = searched[first : first + len(samples)]
            changes = (samples[1:] != samples[:-1]) | (inside[1:] != inside[:-1])
            starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
            counts = np.diff(starts, append=len(samples))
            starts, counts = starts[inside[starts]], counts[inside[starts]]
            # the smallest hashes were chosen, so they are mixed again to fill all buckets alike
            found.append((_mixed(held[samples[starts]]), samples[starts] + first, starts + first, counts))
        return tuple(np.concatenate(part) for part in zip(*found))


def _spans(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _dealt(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The columns as bytes, cut up by key."""
    order = np.argsort(keys, kind="stable")
    keys, columns = keys[order], [column[order] for column in columns]
    cuts = np.flatnonzero(np.diff(keys, prepend=-1)) if len(keys) else []
    for start, end in zip(cuts, [*cuts[1:], len(keys)]):
        yield int(keys[start]), [column[start:end].tobytes() for column in columns]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array([row[i] for row in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _packed(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), kind)


def _parts(rows: pa.Table, column: str, width: int) -> np.ndarray:
    """The group of documents that each item of a packed column came from."""
    return np.repeat(rows["part"].to_numpy(), [len(x) // width for x in rows[column].to_pylist()])


def _schema(longs: str, packed: str) -> pa.Schema:
    return pa.schema([(name, pa.int64()) for name in longs.split()] + [(name, pa.binary()) for name in packed.split()])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'long' if field.type == pa.int64() else 'binary'}" for field in schema)


# Between tasks, the items of a group of documents travel as packed arrays, one row per bucket.
SAMPLES = _schema("bucket part", "names holders")
SHARED = _schema("part", "names common")
PIECES = _schema("bucket part", "starts counts distances ids text copied_starts copied_counts")
REPEATED = _schema("part", "starts marks")
LEFT = _schema("id n_bytes n_removed n_spans", "left")


def samples_of(rows: pa.Table, buckets: int) -> pa.Table:
    """The distinct samples of a group of documents, with the number of documents that hold each."""
    texts = Texts(rows)
    names, _, starts, _ = texts.suffixes()
    if not len(names):
        return SAMPLES.empty_table()
    order = np.argsort(names, kind="stable")
    names, owners = names[order], texts.owners(starts)[order]
    new = np.concatenate([[True], names[1:] != names[:-1]])
    another = new | np.concatenate([[True], owners[1:] != owners[:-1]])
    firsts = np.flatnonzero(new)
    holders = np.add.reduceat(another, firsts, dtype=np.int32)
    names, part = names[firsts], rows["part"][0].as_py()
    return _table([(b, part, *held) for b, held in _dealt((names % np.uint64(buckets)).astype(np.int64), names, holders)], SAMPLES)


def shared_samples(rows: pa.Table, common: int) -> pa.Table:
    """Per group of documents, those of its samples that two or more documents hold."""
    names, parts = _packed(rows, "names", np.uint64), _parts(rows, "names", 8)
    _, which = np.unique(names, return_inverse=True)
    holders = np.bincount(which, _packed(rows, "holders", np.int32))[which]
    kept = holders > 1
    return _table([(part, *held) for part, held in _dealt(parts[kept], names[kept], holders[kept] > common)], SHARED)


def pieces_of(rows: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """The text around each shared sample of a group of documents, dealt into buckets.

    Of equal pieces in several documents only those of the first document are sent with their text. The
    suffixes in the others are repeated in any case."""
    wanted, common = _packed(shared, "names", np.uint64), _packed(shared, "common", bool)
    if not len(wanted):
        return PIECES.empty_table()
    order = np.argsort(wanted)
    wanted, common = wanted[order], common[order]
    texts = Texts(rows)
    names, samples, starts, counts = texts.suffixes()
    at = np.minimum(np.searchsorted(wanted, names), len(wanted) - 1)
    hit = wanted[at] == names
    names, samples, starts, counts, common = names[hit], samples[hit], starts[hit], counts[hit], common[at[hit]]
    # around a common sample every suffix is a piece of its own
    times = np.where(common, counts, 1)
    starts = np.repeat(starts, times) + _spans(times)
    names, samples, counts, common = (np.repeat(x, times) for x in (names, samples, np.where(common, 1, counts), common))
    distances = samples - starts

    longest = PASSAGE + REACH - 1
    places = np.arange(longest)
    inside = places < (counts + PASSAGE - 1)[:, None]
    pieces = np.zeros((len(starts), 2 + longest), np.uint8)
    pieces[:, 0], pieces[:, 1] = counts, distances + 1
    pieces[:, 2:] = np.where(inside, texts.data[np.minimum(starts[:, None] + places, len(texts.data) - 1)], 0)
    _, first, which = np.unique(pieces.view(f"S{2 + longest}").ravel(), return_index=True, return_inverse=True)
    ids = texts.owners(starts)
    copied = ids > ids[first][which]
    for word in np.ascontiguousarray(pieces[common, 2 : 2 + PASSAGE + 6]).view(np.uint64).T:
        names[common] = _mixed(names[common] * SEED + word)

    bucket, part, found = (names % np.uint64(buckets)).astype(np.int64), rows["part"][0].as_py(), []
    order = np.argsort(bucket, kind="stable")
    for here in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        sent, told = here[~copied[here]], here[copied[here]]
        numbers = starts[sent].astype(np.int32), counts[sent].astype(np.uint8), distances[sent].astype(np.uint8), ids[sent]
        text = pieces[sent, 2:][inside[sent]]
        known = starts[told].astype(np.int32), counts[told].astype(np.uint8)
        found.append((int(bucket[here[0]]), part, *(x.tobytes() for x in (*numbers, text, *known))))
    return _table(found, PIECES)


def repeated_suffixes(rows: pa.Table) -> pa.Table:
    """Sorts the suffixes of one bucket and finds those that also start in a smaller document.

    Per piece of text, the bits of ``marks`` stand for its suffixes."""
    starts, counts = _packed(rows, "starts", np.int32), _packed(rows, "counts", np.uint8).astype(np.int64)
    distances, ids, text = _packed(rows, "distances", np.uint8), _packed(rows, "ids", np.int64), _packed(rows, "text", np.uint8)
    marks = np.zeros(len(starts), np.uint32)
    if len(starts):
        begins = np.cumsum(counts + PASSAGE - 1) - (counts + PASSAGE - 1)
        samples = text[(begins + distances)[:, None] + np.arange(SAMPLE_BYTES)]
        _, rank = np.unique(samples.view(f"S{SAMPLE_BYTES}").ravel(), return_inverse=True)
        nth, piece = _spans(counts), np.repeat(np.arange(len(starts)), counts)
        distance, around = distances[piece] - nth, np.arange(PASSAGE - SAMPLE_BYTES)
        places = (begins[piece] + nth)[:, None] + around + SAMPLE_BYTES * (around >= distance[:, None])
        keys = [rank[piece] * REACH + distance, *text[places].view(np.uint64).T]
        owners = ids[piece]
        order = np.lexsort([owners, *keys])
        new = np.concatenate([[True], np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)])
        repeated = np.zeros(len(order), np.uint32)
        repeated[order] = owners[order] > owners[order][new][np.cumsum(new) - 1]
        marks = np.bitwise_or.reduceat(repeated << nth.astype(np.uint32), np.cumsum(counts) - counts)
    told = (np.uint32(1) << _packed(rows, "copied_counts", np.uint8).astype(np.uint32)) - np.uint32(1)
    parts = np.concatenate([_parts(rows, "starts", 4)[marks > 0], _parts(rows, "copied_starts", 4)])
    starts = np.concatenate([starts[marks > 0], _packed(rows, "copied_starts", np.int32)])
    return _table([(part, *held) for part, held in _dealt(parts, starts, np.concatenate([marks[marks > 0], told]))], REPEATED)


def without_repeated(rows: pa.Table, repeated: pa.Table) -> pa.Table:
    """What is left of each document of a group without its repeated suffixes' passages."""
    texts = Texts(rows)
    starts, marks = _packed(repeated, "starts", np.int32), _packed(repeated, "marks", np.uint32)
    edges = np.zeros(len(texts.data) + 1, np.int32)
    for nth in range(REACH):
        passages = starts[(marks >> np.uint32(nth) & np.uint32(1)) > 0] + nth
        edges[passages] += 1
        edges[passages + PASSAGE] -= 1
    removed, found = np.cumsum(edges[:-1]) > 0, []
    for id, copy, start, end in zip(texts.ids, texts.copy, texts.bounds, texts.bounds[1:]):
        gone = removed[start:end] | copy
        spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
        found.append((id, len(gone), int(gone.sum()), spans, texts.data[start:end][~gone].tobytes()))
    return _table(found, LEFT)


def drop_repeated_passages(
    docs: DataFrame, id: str = "doc_id", text: str = "text", group_bytes: int = GROUP_BYTES, common: int = COMMON
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` of its text in UTF-8, how many of them were removed
    (``n_removed``) in how many runs (``n_spans``), and what is ``left`` as bytes.

    A byte is removed if it lies in a string of 50 bytes that also starts in a document with a smaller
    id. Overlapping strings all count, and all are judged on the texts as given. A null text is empty.
    A text equal to that of a smaller document goes entirely if it has 50 bytes or more. Rows that share
    an id count as one document; rows without an id stay whole and take nothing from others.

    ``group_bytes`` and ``common`` bound the memory of a task and don't change the result."""
    data = text_or_empty(text).cast("binary")
    given = docs.select(F.col(id).cast("long").alias("id"), data.alias("data"))
    size = given.agg(F.sum(F.length("data"))).first()[0] or 0
    groups = size // group_bytes + 1

    # equal texts are searched once: the later ones are only named
    whole = given.where(F.col("id").isNotNull() & (F.length("data") >= PASSAGE))
    keys = whole.select("id", F.unhex(F.sha2("data", 256)).alias("copy")).distinct()
    later = keys.join(keys.groupBy("copy").agg(F.min("id").alias("first")), "copy").where("id > first")
    rows = given.withColumn("copy", F.lit(None).cast("binary")).union(later.select("id", F.lit(None).cast("binary"), "copy"))
    part = F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("data"))), F.lit(groups))
    texts = rows.select(part.alias("part"), "id", "data", "copy").groupBy("part")

    samples = texts.applyInArrow(lambda rows: samples_of(rows, groups), _ddl(SAMPLES))
    shared = samples.groupBy("bucket").applyInArrow(lambda rows: shared_samples(rows, common), _ddl(SHARED))
    pieces = texts.cogroup(shared.groupBy("part")).applyInArrow(lambda rows, known: pieces_of(rows, known, groups), _ddl(PIECES))
    repeated = pieces.groupBy("bucket").applyInArrow(repeated_suffixes, _ddl(REPEATED))
    return texts.cogroup(repeated.groupBy("part")).applyInArrow(without_repeated, _ddl(LEFT)).withColumnRenamed("id", id)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the extent of the passages removed from it and a digest of what is left."""
    cut = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
