"""Aligns the tokens of two tokenizers, document by document.

Both token sequences of a document spell the same bytes. Where a token of each ends at the same byte
they can be cut into groups, and two tokens are linked if they share a byte. Between two neighbouring
token ends of either kind lies exactly one link, so an outer join of the ends gives all of them.

Documents are aligned in chunks of bounded size. A chunk counts its own id pairs, Spark adds these
counts up, and each chunk gets back the totals of its own pairs only. So no link is shuffled, a
frequent pair has one row per chunk, and nothing that grows with the corpus is broadcast.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dutyflow.llm.byte_pairs import byte_of_char
from dutyflow.llm.columns import text_or_empty
from dutyflow.operators.lineage import materialize
from dutyflow.sources.tables import read_table

CHUNK_BYTES = 2 << 20
LONG_SPACE = 50_000  # the faster encoder can't split longer runs of white space
# The split of the byte-level vocabulary: contractions, letters, digits, other characters, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """Encodes texts, and knows the bytes that each token id spells."""

    def __init__(self, encode: Callable[[str], list[int]], spelled: list[bytes]) -> None:
        self.encode, self.spelled = encode, pa.array(spelled, pa.large_binary())

    def lists(self, texts: list[str]) -> pa.ListArray:
        return pa.array([np.array(self.encode(text), np.int32) for text in texts], pa.list_(pa.int32()))


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary whose ids follow its merges. Texts are encoded with a space before them."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    to_byte, special = byte_of_char(), {token["id"] for token in saved["added_tokens"]}
    ids = {bytes(map(to_byte.get, name)): id for name, id in saved["model"]["vocab"].items() if id not in special}
    fast = tiktoken.Encoding("ids", pat_str=PIECES, mergeable_ranks=ids, special_tokens={})
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return tokenizer.encode(f" {text}", add_special_tokens=False).ids
        return fast.encode_ordinary(f" {text}")

    return Vocabulary(encode, sorted(ids, key=ids.get))


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model that puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def spelled(id: int) -> bytes:
        piece = model.id_to_piece(id)
        return bytes.fromhex(piece[3:5]) if model.is_byte(id) else piece.replace("▁", " ").encode()

    return Vocabulary(model.encode, [spelled(i) for i in range(model.get_piece_size())])


def _spells(vocabulary: Vocabulary, ids: pa.ListArray, texts: list[bytes]) -> list[bool]:
    """For each list of ids, whether its tokens spell the text."""
    tokens = vocabulary.spelled.take(pc.list_flatten(ids))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False))])
    joined = tokens.buffers()[2].to_pybytes() if len(tokens) else b""
    at = ends[ids.offsets.to_numpy()]
    return [joined[start:end] == text for start, end, text in zip(at, at[1:], texts)]


def _joined(parts: pa.Array, sizes: np.ndarray, separator: str) -> pa.Array:
    """Neighbouring texts joined, ``sizes`` of them at a time."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), parts), separator)


def align(left: Vocabulary, right: Vocabulary, texts: list[str]) -> pa.Table:
    """Per text: ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``, its distinct id pairs as
    ``pairs`` and how many ``times`` it links each. A text that its tokens don't spell has no tokens."""
    given = [f" {text}".encode() for text in texts]
    a, b = (side.lists(texts) for side in (left, right))
    sound = [bool(text) and x and y for text, x, y in zip(texts, _spells(left, a, given), _spells(right, b, given))]
    a, b = (pc.if_else(pa.array(sound, pa.bool_()), side, pa.scalar([], side.type)) for side in (a, b))

    def ends(side: Vocabulary, ids: pa.ListArray, name: str) -> pa.Table:
        # both sides spell the same bytes, so a running sum over all texts tells the text and the place in it
        lengths = pc.binary_length(side.spelled.take(pc.list_flatten(ids)))
        return pa.table({"end": pc.cumulative_sum(lengths), name: np.arange(len(lengths))})

    cuts = ends(left, a, "a").join(ends(right, b, "b"), "end", join_type="full outer", use_threads=False)
    cuts = cuts.sort_by("end").combine_chunks()
    ends_a, ends_b = (cuts[name].is_valid().to_numpy() for name in "ab")
    shared = ends_a & ends_b
    group = np.cumsum(shared) - shared
    # a link lies in the next token of either side to end
    at_a, at_b = (pc.fill_null_backward(cuts[name]).to_numpy() for name in "ab")
    flat_a, flat_b = pc.list_flatten(a).to_numpy(), pc.list_flatten(b).to_numpy()
    text_of = pc.list_parent_indices(a).to_numpy()[at_a] if len(at_a) else np.zeros(0, np.int64)

    n_groups = np.bincount(text_of[shared], minlength=len(texts))
    sides = [
        _joined(pa.array(flat).cast(pa.string()), np.bincount(group[ended], minlength=n_groups.sum()), ",")
        for flat, ended in ((flat_a, ends_a), (flat_b, ends_b))
    ]
    written = _joined(pc.binary_join_element_wise(*sides, "|"), n_groups, ";")

    links = pa.table({"text": text_of, "pair": flat_a[at_a].astype(np.int64) << 32 | flat_b[at_b]})
    held = links.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    offsets = np.searchsorted(held["text"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
    pairs, times = (pa.ListArray.from_arrays(offsets, held[name].combine_chunks()) for name in ("pair", "count_all"))
    return pa.table(
        {
            "n_a": pc.list_value_length(a).cast(pa.int64()),
            "n_b": pc.list_value_length(b).cast(pa.int64()),
            "n_groups": n_groups,
            "n_links": np.bincount(text_of, minlength=len(texts)),
            "groups_sha256": [sha256(x.as_buffer()).hexdigest() if ok else "" for x, ok in zip(written, sound)],
            "pairs": pairs,
            "times": times,
        }
    )


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about CHUNK_BYTES of text, or a single longer text."""
    part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


MEASURES = {name: "long" for name in ("n_a", "n_b", "n_groups", "n_links")} | {"groups_sha256": "string"}


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``, with its id and:

    * ``n_a``, ``n_b``: tokens by the byte-level vocabulary and by the SentencePiece model,
    * ``n_groups``: the smallest groups of neighbouring tokens that spell the same bytes on both sides,
      written out as ``a1,a2|b1;a3|b2,b3`` (ids) for ``groups_sha256``,
    * ``n_links``: pairs of tokens that share a byte,
    * ``count_sum``: summed over the links, how many documents hold their id pair linked,
    * ``n_best``: links whose id pair no other pair with the same first id exceeds in that number.

    Texts that are null or empty, or that the tokens of one side don't spell exactly (the SentencePiece
    model writes a space and U+2581 alike), have zeros and an empty ``groups_sha256``. Rows that share
    an id count as documents of their own."""
    kind = docs.schema[id].dataType.simpleString()
    measured = ", ".join(f"{name} {type}" for name, type in MEASURES.items())

    def align_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = byte_vocabulary(byte_tokenizer), piece_vocabulary(piece_model)
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in _chunks(batch):
                found = align(left, right, part.column(1).to_pylist())
                # the texts refer to the chunk's own list of pairs, which its first row carries
                pairs = pc.list_flatten(found["pairs"]).combine_chunks().dictionary_encode()
                holders = np.bincount(pairs.indices.to_numpy(), minlength=len(pairs.dictionary))
                offsets = found["pairs"].combine_chunks().offsets
                first = pa.array([0, *[len(holders)] * len(part)], pa.int32())
                columns = {
                    "id": part.column(0),
                    "chunk": np.full(len(part), chunk),
                    **{name: found[name] for name in MEASURES},
                    "places": pa.ListArray.from_arrays(offsets, pairs.indices),
                    "times": found["times"],
                    "pairs": pa.ListArray.from_arrays(first, pairs.dictionary),
                    "holders": pa.ListArray.from_arrays(first, pa.array(holders)),
                }
                chunk += 1
                yield from pa.table(columns).combine_chunks().to_batches()

    aligned = materialize(
        docs.select(F.col(id).alias("id"), text_or_empty(text).alias("text")).mapInArrow(
            align_chunks,
            f"id {kind}, chunk long, {measured}, places array<int>, times array<long>, pairs array<long>, holders array<long>",
        ),
        "aligned-tokens",
    )
    listed = aligned.where(F.size("pairs") > 0).select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held"))
    known = listed.select("chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("n"))
    counts = known.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("first", F.shiftright("pair", 32))
    best = counts.groupBy("first").agg(F.max("n").alias("most"))
    judged = counts.join(best, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))
    totals = known.drop("n").join(judged, "pair").select(F.col("chunk").alias("of_chunk"), "place", "n", "is_best")

    def add_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("place")
        places, times = (texts[name].combine_chunks() for name in ("places", "times"))
        at, many = pc.list_flatten(places), pc.list_flatten(times).to_numpy()
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(places).to_numpy())])

        def per_text(values: pa.ChunkedArray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values.take(at).to_numpy() * many)])
            return sums[edges[1:]] - sums[edges[:-1]]

        kept = texts.select(["id", *MEASURES])
        return kept.append_column("n_best", [per_text(totals["is_best"].cast(pa.int64()))]).append_column(
            "count_sum", [per_text(totals["n"])]
        )

    texts = aligned.select("id", "chunk", *MEASURES, "places", "times")
    summed = texts.groupBy("chunk").cogroup(totals.groupBy("of_chunk")).applyInArrow(
        add_up, f"id {kind}, {measured}, n_best long, count_sum long"
    )
    return summed.withColumnRenamed("id", id)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment between the byte-level vocabulary and the SentencePiece model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(
        read_table(spark, tables_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
