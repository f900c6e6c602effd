"""The alignment of two tokenizers against a plain comparison of all their tokens."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dutyflow.llm import token_alignment
from dutyflow.llm.byte_pairs import load_codec
from dutyflow.sources.tables import read_table

# Texts made up for this test.
ODD = [
    (1, None), (2, ""), (3, " "), (4, "  two  spaces \n\n\t x"), (5, "▁a block"), (6, "<|endoftext|> <s> </s> <0x41> <unk>"),
    (7, "你好 \U0001f600\U0001f600 \x85\x1c z"), (8, "it's " * 3000), (9, "a" * 4000), (10, " " * 3000), (1, "the same id again"),
    (11, "\x00 nul and \r\n ends"), (12, "^" * 3000 + " " * 60_000 + "x"), (13, "é ﬁne   　 wide"),
]


def links(a: list[bytes], b: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[list[int], list[int]]]]:
    """All pairs of tokens that share a byte, and the groups, by their places."""
    owner_a, owner_b = ([i for i, token in enumerate(side) for _ in token] for side in (a, b))
    groups, last = [([], [])], (0, 0)
    pairs = sorted(set(zip(owner_a, owner_b)))
    for at, (i, j) in enumerate(zip(owner_a, owner_b)):
        if at and i != last[0] and j != last[1]:
            groups.append(([], []))
        for side, token in zip(groups[-1], (i, j)):
            if token not in side[-1:]:
                side.append(token)
        last = i, j
    return pairs, groups


def test_alignment_matches_a_plain_comparison(spark, small_dir):
    folder = os.environ["TOKENIZER_DIR"]
    odd = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("doc_id", F.col("doc_id") + 10_000_000)
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text").union(odd).withColumn("n_a", F.lit("clash"))

    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer, spelled_a = Tokenizer.from_file(path), load_codec(path).token_bytes
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(id):
        return bytes([int(model.id_to_piece(id)[3:5], 16)]) if model.is_byte(id) else model.id_to_piece(id).replace("▁", " ").encode()

    plain, holders = [], Counter()
    for row in docs.collect():
        text = row.text or ""
        a, b = tokenizer.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)
        bytes_a, bytes_b = [spelled_a[i] for i in a], [piece(i) for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            plain.append((row.doc_id, 0, 0, 0, [], ""))
            continue
        pairs, groups = links(bytes_a, bytes_b)
        written = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups)
        linked = [(a[i], b[j]) for i, j in pairs]
        holders.update(set(linked))
        plain.append((row.doc_id, len(a), len(b), len(groups), linked, sha256(written.encode()).hexdigest()))
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    want = sorted(
        (doc, n_a, n_b, n_groups, len(linked), digest, sum(holders[x] == most[x[0]] for x in linked), sum(holders[x] for x in linked))
        for doc, n_a, n_b, n_groups, linked, digest in plain
    )
    got = token_alignment.align_tokens(
        docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    assert sorted(map(tuple, got.collect())) == want
    assert sum(row[1] == 0 for row in want) == 3 + 1 - 1  # null, empty and the one with U+2581


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id string, text string")
    got = token_alignment.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert got.columns[0] == "doc_id" and got.count() == 0
