"""Byte-pair encoding and decoding of whole texts, without applying merges one by one.

The encoding of a text ends in exactly one token, whatever follows, so each prefix of a piece has a
unique last token. It is found from left to right: of the tokens that end the prefix, it is the one
that may stand after the last token of what comes before it. Following these last tokens back from
the end gives the encoding. Whether two tokens may be neighbours is decided by undoing merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from dutyflow.llm.columns import text_or_empty
from dutyflow.sources.tables import read_table

# The split of byte-level vocabularies: contractions, then runs of letters, digits or other
# characters with one space before them, then white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_PIECES = 400_000
CACHED_CHARS = 32


def byte_of_char() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Pieces(dict):
    """What a function makes of a piece of text, kept for short pieces until there are too many."""

    def __init__(self, make: Callable[[str], str | bytes]) -> None:
        self.make = make

    def __missing__(self, piece: str) -> str | bytes:
        made = self.make(piece)
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = made
        return made


class Codec:
    """Encodes and decodes with the vocabulary and merges of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        to_byte = byte_of_char()
        names = {name: id for name, id in saved["model"]["vocab"].items()}
        self.token_bytes = {id: bytes(to_byte[c] for c in name) for name, id in names.items()}
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(saved["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            made = names[left + right]
            self.merged[names[left], names[right]] = (rank, made)
            self.parts.setdefault(made, (names[left], names[right]))
        self.rank = {self.merged[pair][1]: self.merged[pair][0] for pair in self.parts.values()}
        self.matcher = ahocorasick.Automaton()
        reached = {id for id in self.token_bytes if len(self.token_bytes[id]) == 1 or self._stands(id)}
        for id in reached:
            self.matcher.add_word(self.token_bytes[id].decode("latin-1"), (len(self.token_bytes[id]), id))
        self.matcher.make_automaton()
        added = {token["content"]: token["id"] for token in saved.get("added_tokens", [])}
        self.added = added
        self.token_bytes |= {id: content.encode() for content, id in added.items()}
        self.added_pattern = regex.compile("|".join(regex.escape(x) for x in sorted(added, key=len, reverse=True))) if added else None
        self.fits_cache: dict[tuple[int, int], bool] = {}
        self.ids_of = _Pieces(lambda piece: ",".join(map(str, self.encode_piece(piece.encode()))))
        self.bytes_of = _Pieces(self.decode)
        # the same for a word with the space before it
        self.word_ids = _Pieces(lambda word: ",".join(map(self.ids_of.__getitem__, PIECES.findall(f" {word}"))))
        self.word_bytes = _Pieces(lambda word: self.decode(self.word_ids[word]))

    def _stands(self, id: int) -> bool:
        """Whether the token encodes its own text; a merge that another one always forestalls doesn't."""
        return id in self.parts and self._fits(*self.parts[id], self.rank[id])

    def _fits(self, left: int, right: int, limit: int) -> bool:
        """Whether two tokens stay apart, seen by undoing their merges, the latest first.

        They don't if, on the way, the two tokens at the border could have merged before the merge
        just undone. Of equal merges the one further left is done first."""
        while True:
            made = self.merged.get((left, right))
            if made is not None and made[0] < limit:
                return False
            left_rank, right_rank = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_rank > right_rank:
                limit, left = left_rank, self.parts[left][1]
            elif right_rank >= 0:
                limit, right = right_rank + 1, self.parts[right][0]
            else:
                return True

    def fits(self, left: int, right: int) -> bool:
        known = self.fits_cache.get((left, right))
        if known is None:
            if len(self.fits_cache) >= CACHED_PIECES:
                self.fits_cache.clear()
            known = self.fits_cache[left, right] = self._fits(left, right, len(self.merged))
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """The token ids of one piece of text."""
        lengths, ids, found = [0] * (len(data) + 1), [-1] * (len(data) + 1), 0
        for end, (length, id) in self.matcher.iter(data.decode("latin-1")):  # by end, then longest first
            end += 1
            if end > found and (end == length or self.fits(ids[end - length], id)):
                lengths[end], ids[end], found = length, id, end
        out, at = [], len(data)
        while at:
            out.append(ids[at])
            at -= lengths[at]
        return out[::-1]

    def decode(self, ids: str) -> bytes:
        """The bytes that ids, as decimal text joined by commas, stand for."""
        return b"".join([self.token_bytes[int(id)] for id in ids.split(",") if id])

    def round_trip(self, text: str) -> tuple[str, str]:
        """The ids of a whole text, as decimal text joined by commas, and the text decoded from them.

        Added tokens written out in the text are single tokens."""
        ids, decoded, at = [], [], 0
        for match in self.added_pattern.finditer(text) if self.added_pattern else ():
            self._append(text[at : match.start()], ids, decoded)
            ids.append(str(self.added[match[0]]))
            decoded.append(self.decode(ids[-1]))
            at = match.end()
        self._append(text[at:] if at else text, ids, decoded)
        return ",".join(ids), b"".join(decoded).decode("utf-8", "replace")

    def _append(self, text: str, ids: list[str], decoded: list[bytes]) -> None:
        """A single space always opens a new piece, so words can be looked up whole where no two
        spaces meet."""
        first, *words = text.split(" ")
        if "" in words:
            first, words = text, []
        if first:
            found = [self.ids_of[piece] for piece in PIECES.findall(first)]
            ids += found
            decoded += map(self.bytes_of.__getitem__, found)
        ids += map(self.word_ids.__getitem__, words)
        decoded += map(self.word_bytes.__getitem__, words)


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    """The codec of a tokenizer file, loaded once per Python worker."""
    return Codec(path)


def token_digests(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number of tokens, a SHA-256 of its ids (decimal, joined by commas) and one of
    the text decoded from them.

    A null text counts as empty. Texts are encoded whole; memory grows with the longest text only."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for value in batch.column(1):
                joined, text_again = codec.round_trip(value.as_py())
                counts.append(joined.count(",") + 1 if joined else 0)
                ids.append(sha256(joined.encode()).hexdigest())
                decoded.append(sha256(text_again.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                [id, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text_or_empty(text)).mapInArrow(
        encode, f"`{id}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count with digests of its ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
