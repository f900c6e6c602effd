"""Packs tokenised documents into training sequences of one length, with next to no padding.

Documents are placed online by the sum-of-squares rule: each goes to the fill level that leaves the
smallest sum of squared counts of open sequences per level. That keeps the levels varied, so that
later documents find a gap that they close. Only the end of a document longer than a sequence is
placed so; its first parts fill whole sequences.

Each partition of the input is packed on its own, in one pass and in bounded memory. What is still
open at its end is joined up by cutting pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from dutyflow.llm.byte_pairs import byte_of_char
from dutyflow.llm.columns import text_or_empty
from dutyflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
MAX_OPEN = 1024
CACHED_WORDS = 600_000
CACHED_BYTES = 32
ID_BYTES = 4
# Words of ASCII and Latin-1 letters. Apostrophes may begin a part, and <| begins special tokens.
PLAIN_WORD = re.compile(r"(?!.*<\|)[!-&(-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
PROBE = "Ab42,--x|Thé.OÙ(7)ß"
COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class WordIds(dict):
    """The ids of words as little-endian 32-bit numbers. The tokenizer must drop white space, so that
    the ids of a text are those of its words.

    If it lower-cases words and splits them into letters, digits and other characters, as PROBE shows,
    plain words are put together from these parts, most of which are known from other words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model, self.parts = tokenizer, tokenizer.model, {}
        written = {byte: char for char, byte in byte_of_char().items()}
        self.letters = {code: "".join(written[byte] for byte in chr(code).encode()) for code in range(0xC0, 0x100)}
        self.has_parts = self._from_parts(PROBE) == self._whole(PROBE)

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _from_parts(self, word: str) -> bytes:
        found = PARTS.findall(word.lower())
        for part in found:
            if part not in self.parts:
                tokens = self.model.tokenize(part.translate(self.letters))
                self.parts[part] = np.array([token.id for token in tokens], "<u4").tobytes()
        return b"".join([self.parts[part] for part in found])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if len(word) > CACHED_BYTES:
            return self._whole(text)
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.parts.clear()
        ids = self[word] = self._from_parts(text) if self.has_parts and PLAIN_WORD.fullmatch(text) else self._whole(text)
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def load_words(path: str) -> WordIds:
    """The word ids of a tokenizer file, loaded once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordIds(tokenizer)


class Packer:
    """Fills sequences of ``size`` tokens. ``done`` holds the placed pieces of closed sequences.

    A piece is (document, first token, ids, tokens of the document)."""

    def __init__(self, size: int, first_sequence: int) -> None:
        self.size, self.next_id = size, first_sequence
        self.counts = np.zeros(size + 1, np.int64)  # open sequences per fill level; 0 and size stay at 0
        self.open: list[list[list[tuple]]] = [[] for _ in range(size + 1)]
        self.done: list[tuple] = []

    def add(self, doc: object, ids: bytes) -> None:
        tokens, whole = len(ids) // ID_BYTES, self.size * ID_BYTES
        for at in range(0, len(ids), whole):
            piece = (doc, at // ID_BYTES, ids[at : at + whole], tokens)
            self._close([piece]) if len(piece[2]) == whole else self._place(piece)
        if self.counts.sum() > MAX_OPEN:
            self.settle(keep_rest=True)

    def _place(self, piece: tuple) -> None:
        length = len(piece[2]) // ID_BYTES
        # moving a sequence from level h to h + length changes the sum of squares by
        # 2 * (counts[h + length] - counts[h]) + 2; a closed one leaves -2 * counts[h] + 1
        gain = self.counts[length:] - self.counts[: self.size + 1 - length]
        gain = 2 * gain + 2
        gain[-1] -= 1
        gain[1:][self.counts[1 : self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        gain[0] = 2 * self.counts[length] + 1  # a new sequence
        best = len(gain) - 1 - int(np.argmin(gain[::-1]))  # of equal levels the fullest
        held = self.open[best].pop() if best else []
        self.counts[best] -= best > 0
        held.append(piece)
        if best + length == self.size:
            self._close(held)
        else:
            self.open[best + length].append(held)
            self.counts[best + length] += 1

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, tokens in pieces:
            length = len(ids) // ID_BYTES
            self.done.append((doc, start, length, crc32(ids), tokens, self.next_id, offset))
            offset += length
        self.next_id += 1

    def settle(self, keep_rest: bool = False) -> None:
        """Closes all open sequences: the emptiest ones are cut up to fill the others.

        The last one stays open if more documents follow. Else it is cut into lengths that are powers
        of two, which need no padding."""
        held = [pieces for level in self.open for pieces in level]  # emptiest first
        self.open = [[] for _ in range(self.size + 1)]
        self.counts[:] = 0
        spare: list[tuple] = []
        while held or spare:
            target = held.pop() if held else []
            room = self.size * ID_BYTES - sum(len(piece[2]) for piece in target)
            while room and (spare or held):
                if not spare:
                    spare = held.pop(0)
                doc, start, ids, tokens = spare.pop()
                target.append((doc, start, ids[:room], tokens))
                if ids[room:]:
                    spare.append((doc, start + room // ID_BYTES, ids[room:], tokens))
                room -= len(target[-1][2])
            if not room:
                self._close(target)
            elif keep_rest:
                level = self.size - room // ID_BYTES
                self.open[level].append(target)
                self.counts[level] += 1
            else:
                self._close_in_powers(target)

    def _close_in_powers(self, pieces: list[tuple]) -> None:
        left = sum(len(piece[2]) for piece in pieces) // ID_BYTES
        rest = pieces[::-1]
        while left:
            room = (1 << (left.bit_length() - 1)) * ID_BYTES
            left -= room // ID_BYTES
            part = []
            while room:
                doc, start, ids, tokens = rest.pop()
                part.append((doc, start, ids[:room], tokens))
                if ids[room:]:
                    rest.append((doc, start + room // ID_BYTES, ids[room:], tokens))
                room -= len(part[-1][2])
            self._close(part)


def pack_documents(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece: the document, its first token and length there, the CRC-32 of its ids, the
    document's tokens, and the sequence and offset it is placed at.

    Each document ends with END_OF_DOCUMENT, so an empty or null text has one token. Pieces of a
    sequence follow each other without gaps. A sequence is full, or its length is a power of two."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_words(tokenizer)
        packer = Packer(size, TaskContext.get().partitionId() << 33)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

        def placed() -> pa.RecordBatch:
            columns = list(zip(*packer.done)) or [[]] * (1 + len(COLUMNS))
            packer.done = []
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], [id, *COLUMNS]
            )

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
            for doc, value in zip(ids, texts):
                packer.add(doc, words.encode(value.as_py()) + end)
            yield placed()
        if id_type is not None:
            packer.settle()
            yield placed()

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text_or_empty(text)).mapInArrow(pack, f"`{id}` {kind}, " + ", ".join(f"{c} long" for c in COLUMNS))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
