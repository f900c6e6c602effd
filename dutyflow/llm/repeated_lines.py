"""Drops lines that repeat, or nearly repeat, an earlier line of the corpus.

Distinct lines get MinHash signatures of their five-character shingles. Bands of a signature bring
likely partners together, their exact Jaccard similarity decides, and connected lines form a group of
which the first line is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.llm.clusters import connected_components, exact_links
from dutyflow.llm.columns import text_or_empty, with_row
from dutyflow.operators.joins import broadcast_if_small
from dutyflow.operators.lineage import materialize, reliable_checkpoint
from dutyflow.sources.tables import read_table

CHARS = 5
SIMILARITY = 0.8
PLACE_BITS = 7
VALUES = 1 << PLACE_BITS  # of a signature
BANDS, BAND_ROWS = 16, 7  # lines of similarity 0.8 share a band with probability 0.98, of 0.9 always
BAND_GROUPS = 1024  # each is compared in memory: about 70 MB of every 30 GB of text
MOST_DIFFERENT_BITS = 24  # of 128 that keep one bit of a MinHash value each: under 1 in 10,000 at 0.8
MIX = np.uint32(0x9E3779B1)
PASSES = 16
HASH_BITS = np.uint32((1 << 32 - PLACE_BITS) - 1)  # the others of a value tell its pass
EMPTY = np.uint32(2**32 - 1)


def char_grams(line: str) -> np.ndarray:
    """Hashes of the five-character strings of a line, or of the whole of a shorter one."""
    chars = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32)
    count = max(1, len(chars) - CHARS + 1) if len(chars) else 0
    grams = np.zeros(count, np.uint32)
    for i in range(min(CHARS, len(chars))):
        grams = (grams ^ chars[i : i + count]) * MIX
        grams ^= grams >> np.uint32(15)
    return grams


def char_shingles(line: str) -> np.ndarray:
    """The distinct five-character strings of a line, as sorted hashes."""
    grams = np.sort(char_grams(line))
    return grams[np.append(True, grams[1:] != grams[:-1])[: len(grams)]]


class Signatures:
    """MinHash signatures that read most shingles only once.

    In each pass one hash deals the shingles of a line into the VALUES places of its signature, and the
    least hash stays in each. Lines with empty places take another pass, whose values lose against all
    earlier ones. After the last pass each empty place gets the least hash of all shingles. Two lines
    agree in a place with a probability equal to their similarity."""

    def __init__(self) -> None:
        odd = np.random.default_rng(11)
        self.factors = odd.integers(0, 2**31, PASSES + VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
        self.bands = odd.integers(0, 2**63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)

    def least(self, lines: list[str]) -> np.ndarray:
        grams, owner = _grams_of_all(lines)
        least = np.full(len(lines) * VALUES, EMPTY)
        for at, factor in enumerate(self.factors[:PASSES]):
            hashes = _mixed(grams, factor)
            place = (owner << PLACE_BITS) + (hashes >> np.uint32(32 - PLACE_BITS))
            np.minimum.at(least, place, (hashes & HASH_BITS) | np.uint32(at << 32 - PLACE_BITS))
            unfilled = (least.reshape(-1, VALUES) == EMPTY).any(1)[owner]
            grams, owner = grams[unfilled], owner[unfilled]
            if not len(grams):
                break
        least = least.reshape(-1, VALUES)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        for line, own in zip(owner[starts], np.split(grams, starts[1:])):
            places = np.flatnonzero(least[line] == EMPTY)
            hashes = _mixed(own[:, None], self.factors[PASSES + places]) & HASH_BITS
            least[line, places] = hashes.min(0) | np.uint32(PASSES << 32 - PLACE_BITS)
        return least

    def of(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The band keys of each line, and 128 bits that agree between lines the more similar they are."""
        least = self.least(lines)
        rows = least[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
        bands = (rows.astype(np.uint64) * self.bands).sum(2, dtype=np.uint64)
        bits = (_mixed(least, MIX) & np.uint32(1)).astype(np.uint8)
        return bands.view(np.int64), np.packbits(bits, axis=1).view(np.int64)


def _mixed(x: np.ndarray, factor: np.ndarray) -> np.ndarray:
    x = (x ^ factor >> np.uint32(7)) * factor
    x = (x ^ x >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return x ^ x >> np.uint32(13)


def _grams_of_all(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-character strings of all lines, with the place of their line in the list."""
    lines = [line.ljust(CHARS, "\0") for line in lines]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    grams = char_grams("".join(lines))
    whole = np.full(sizes.sum(), True)
    for over in range(1, CHARS):  # strings that run into the next line
        whole[np.cumsum(sizes) - over] = False
    return grams[whole[: len(grams)]], np.repeat(np.arange(len(lines)), sizes - CHARS + 1)


def _chunks(lines: dict[int, str], chars: int = 500_000) -> Iterator[dict[int, str]]:
    """The lines in parts of about so many characters, or of one longer line."""
    part, held = {}, 0
    for id, line in lines.items():
        if part and held + len(line) > chars:
            yield part
            part, held = {}, 0
        part[id] = line
        held += len(line)
    if part:
        yield part


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\f\r"))


def _lines(texts: DataFrame) -> DataFrame:
    """(id, line_no, line, line_id) for every line that isn't blank. Equal lines have one line_id, a
    64-bit hash."""
    lines = texts.select("id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    trimmed = lines.select("id", "line_no", _trimmed(F.col("line")).alias("line")).where("line != ''")
    return trimmed.withColumn("line_id", F.xxhash64("line"))


def _candidates(lines: DataFrame) -> DataFrame:
    """Links (a, b) between distinct lines that share a band and most signature bits.

    Bands travel in parcels of many (band, id, 128 bits), which takes far less room and time than a row
    for each. All entries of a band meet in one of BAND_GROUPS groups."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, done = Signatures(), set()
        for batch in batches:
            new = {id: line for id, line in zip(*(column.to_pylist() for column in batch.columns)) if id not in done}
            done.update(new)
            if len(done) > 500_000:  # only spares work, so it may start afresh
                done.clear()
            for part in _chunks(new):
                keys, bits = signatures.of(list(part.values()))
                entries = np.column_stack([keys.ravel(), np.repeat(list(part), BANDS), np.repeat(bits, BANDS, 0)])
                group = entries[:, 0] % BAND_GROUPS
                order = np.argsort(group, kind="stable")
                groups, starts = np.unique(group[order], return_index=True)
                parcels = [parcel.tobytes() for parcel in np.split(entries[order], starts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(parcels)], ["group", "entries"])

    signed = lines.select("line_id", "line").mapInArrow(sign, "group long, entries binary")
    return signed.groupBy("group").applyInArrow(_band_links, "a long, b long").distinct()


def _band_links(group: pa.Table) -> pa.Table:
    """Links each line to the one of smallest id in its band, if most of their bits agree."""
    entries = np.frombuffer(b"".join(group["entries"].to_pylist()), np.int64).reshape(-1, 4)
    order = np.argsort(entries[:, 0])
    band = entries[order, 0]
    same = band[1:] == band[:-1]
    entries = entries[order[np.append(same, False) | np.append(False, same)]]  # most bands hold one line
    band, id, *_ = entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))].T
    starts = np.flatnonzero(np.append(True, band[1:] != band[:-1]))
    first = np.repeat(starts, np.diff(starts, append=len(band)))
    at = np.flatnonzero(id != id[first])
    first = first[at]
    different = np.bitwise_count((entries[2:, at] ^ entries[2:, first]).view(np.uint64)).sum(0)
    near = different <= MOST_DIFFERENT_BITS
    return pa.table({"a": id[at[near]], "b": id[first[near]]})


def _line_groups(lines: DataFrame) -> DataFrame:
    """(line_id, group) for the lines that have similar other lines."""

    def read_items(column: pa.ChunkedArray) -> list[np.ndarray]:
        return [char_shingles(line) for line in column.to_pylist()]

    clusters = connected_components(_candidates(lines)).withColumnRenamed("component", "cluster")
    named = lines.select(F.col("line_id").alias("id"), "line").join(broadcast_if_small(clusters), "id")
    members = named.groupBy("id", "cluster").agg(F.first("line").alias("items"))
    links = exact_links(members, SIMILARITY, clusters, read_items)
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("leads_to").alias("b")))
    return groups.select(F.col("id").alias("line_id"), F.col("component").alias("group"))


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with repeated lines: its id and ``repeated``, the sorted numbers (from 0) of lines
    that are equal or similar to an earlier one, by document id and line number.

    White space around a line doesn't count, and blank lines never repeat. Ids must be unique."""
    lines = _lines(docs.select(F.col(id).alias("id"), text_or_empty(text).alias("text")))
    placed = lines.select("id", "line_no", "line_id").join(broadcast_if_small(_line_groups(lines)), "line_id", "left")
    placed = materialize(placed.select("id", "line_no", F.coalesce("group", "line_id").alias("group")), "lines")
    first = placed.groupBy("group").agg(F.min(F.struct("id", "line_no")).alias("first"), F.count("*").alias("n"))
    # written first, so that adaptive execution can split the join where one line is very common
    repeating = reliable_checkpoint(first.where("n > 1").drop("n"))
    again = placed.join(broadcast_if_small(repeating), "group").where(F.struct("id", "line_no") != F.col("first"))
    return again.groupBy("id").agg(F.sort_array(F.collect_list("line_no")).alias("repeated")).withColumnRenamed("id", id)


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one. All rows and columns stay; a text whose
    lines all repeat others becomes empty, a null text stays null."""
    found = repeated_lines(docs, id, text).select(F.col(id).alias("id"), "repeated")
    rows = with_row(docs, id=F.col(id)).join(found, "id", "left")
    given = F.col("row").getField(text)
    lines = F.split(given, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated"))
    left = F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    cut = rows.withColumn("lines", lines).withColumn("left", F.when(F.col("repeated").isNull(), given).otherwise(left))
    return cut.select(F.col("row").withField(f"`{text}`", F.col("left")).alias("row")).select("row.*")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of lines and the numbers of those that repeat earlier lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = docs.select("doc_id", F.size(F.split(text_or_empty(), "\n", -1)).cast("long").alias("n_lines"))
    repeated = F.coalesce("repeated", F.array().cast("array<int>"))
    return counts.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id", "n_lines", F.size(repeated).cast("long").alias("n_repeated"), repeated.alias("repeated_lines")
    )
