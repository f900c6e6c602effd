"""Audits how the sources of a corpus differ in their words, language by language.

Terms are counted with Arrow inside the tasks that read the texts, and Spark merges these partial
counts. The merged counts of a language are then cut into shards by term. A shard holds every count of
its terms, so it adds up its own part of each divergence; only these sums and the leading terms move on.

All arithmetic is on integers: a probability is a whole number of billionths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dutyflow.llm.columns import text_or_empty
from dutyflow.operators.lineage import materialize
from dutyflow.sources.tables import read_table

NOT_A_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1000  # cubed, the billionths that make a whole
BATCH_BYTES = 4 << 20
HELD_COUNTS = 200_000
SHARD_COUNTS = 200_000
BLOCK_CELLS = 1 << 20


def _term_counts(batch: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, docs) for rows of (lang, source, text), with an empty term in each group."""
    terms = pc.split_pattern_regex(pc.ascii_lower(batch.column(2)), NOT_A_TERM)
    coded = pc.list_flatten(terms).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(terms), "code": coded.indices})
    found = found.filter(pc.take(pc.not_equal(coded.dictionary, ""), coded.indices))
    per_row = found.group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    counts = pa.table(
        {
            "lang": batch.column(0).take(per_row["row"]),
            "source": batch.column(1).take(per_row["row"]),
            "term": coded.dictionary.take(per_row["code"]),
            "n": per_row["count_all"],
            "docs": np.ones(len(per_row), np.int64),
        }
    )
    nothing = np.zeros(len(batch), np.int64)
    groups = pa.table({"lang": batch.column(0), "source": batch.column(1), "term": pa.repeat("", len(batch)), "n": nothing, "docs": nothing})
    return _merged([counts, groups])


def _merged(counts: list[pa.Table]) -> pa.Table:
    keys = ["lang", "source", "term"]
    merged = pa.concat_tables(counts).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.select([*keys, "n_sum", "docs_sum"]).rename_columns([*keys, "n", "docs"])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's documents, merged as long as they stay few enough to hold."""
    held: list[pa.Table] = []
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)) // BATCH_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            held.append(_term_counts(batch.slice(start, end - start)))
            if sum(map(len, held)) > HELD_COUNTS:
                held = [_merged(held)]
                if len(held[0]) > HELD_COUNTS // 2:
                    yield from held.pop().combine_chunks().to_batches()
    if held:
        yield from _merged(held).combine_chunks().to_batches()


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term, n, docs): how often each group of documents has a term, and in how many of
    them. Each group also has one row with an empty term."""
    given = docs.select(text_or_empty(lang).alias("lang"), text_or_empty(source).alias("source"), text_or_empty(text).alias("text"))
    partial = given.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # dealt by term, so that all counts of a term are in one place from here on
    return partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """floor(10**9 * part / whole) without leaving 64 bits, digit by digit in base 1000."""
    digits = np.zeros(np.broadcast_shapes(part.shape, whole.shape), np.int64)
    for _ in range(3):
        digit, part = np.divmod(part * UNIT, whole)
        digits = digits * UNIT + digit
    return digits


def _divergences(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """One shard's part of the divergences between the groups of a language, and its leading terms."""
    groups = groups.sort_by("source")
    sources, kept = groups["source"].combine_chunks(), groups["kept_terms"][0].as_py()
    totals = groups["total"].to_numpy()
    terms = counts["term"].combine_chunks().dictionary_encode()
    place = pc.index_in(counts["source"], sources).to_numpy()
    order = np.argsort(terms.indices.to_numpy(), kind="stable")
    term, place, n = terms.indices.to_numpy()[order], place[order], counts["n"].to_numpy()[order]
    between = np.zeros((len(sources), len(sources)), np.int64)
    found = []
    step = max(1, BLOCK_CELLS // len(sources))
    for first in range(0, len(terms.dictionary), step):
        at = slice(*np.searchsorted(term, [first, first + step]))
        block = np.zeros((min(step, len(terms.dictionary) - first), len(sources)), np.int64)
        block[term[at] - first, place[at]] = n[at]
        own = 1 + billionths(block + 1, totals + kept)
        overall = 1 + billionths(block.sum(1) + 1, totals.sum() + kept)
        for i in range(len(sources)):
            between[i] += ((own[:, i, None] - own) ** 2 // own).sum(0)
        typical = (block > 0) & (own > overall[:, None])
        rows, columns = np.nonzero(typical)
        found.append((first + rows, columns, (own[rows, columns] - overall[rows]) ** 2 // overall[rows]))
    i, j = np.nonzero(~np.eye(len(sources), dtype=bool))
    pairs = {"source": sources.take(i), "part": pa.repeat("pair", len(i)), "item": sources.take(j), "value": between[i, j]}
    rows, columns, values = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    typical = pa.table({"column": columns, "item": terms.dictionary.take(rows), "value": values})
    typical = typical.sort_by([("column", "ascending"), ("value", "descending"), ("item", "ascending")])
    column = typical["column"].to_numpy()
    # no term beyond the first ones of its shard can be among the first ones of all
    typical = typical.filter(pa.array(np.arange(len(column)) - np.searchsorted(column, column) < TOP_TERMS))
    leading = {
        "source": sources.take(typical["column"].combine_chunks()),
        "part": pa.repeat("term", len(typical)),
        "item": typical["item"].combine_chunks(),
        "value": typical["value"].combine_chunks(),
    }
    both = pa.concat_tables([pa.table(pairs), pa.table(leading)])
    return both.add_column(0, "lang", pa.repeat(groups["lang"][0], len(both)))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source of a language lies from the others.

    Terms are runs of letters, in which every character beyond ASCII counts as a letter; A to Z are
    lower-cased. A language keeps the terms that at least LEAST_DOCUMENTS of its documents have. With
    ``p`` the smoothed share of a term in a source, in billionths:

    * part ``pair``: ``item`` is another source, ``value`` the chi-squared distance between the two,
      summed over all kept terms; 0 in a language without any.
    * part ``term``: ``item`` is one of the TOP_TERMS terms that the source has more of than its
      language, ``value`` its share of that distance.

    Ranks start at 1; equal values are ranked by item. A null text, language or source counts as an
    empty one, and repeated rows as documents of their own. The result has a row for every two sources
    of a language, so sources should be labels, not single pages."""
    counts = materialize(term_counts(docs, text, lang, source), "term-counts")
    terms = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("in_docs")).where(F.col("in_docs") >= LEAST_DOCUMENTS)
    kept = materialize(counts.where("term != ''").join(terms.drop("in_docs"), ["lang", "term"], "left_semi"), "kept-terms")
    per_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("counts"))
    groups = counts.where("term = ''").select("lang", "source").join(per_source, ["lang", "source"], "left").na.fill(0)
    per_lang = groups.groupBy("lang").agg(F.ceil(F.sum("counts") / SHARD_COUNTS).cast("int").alias("shards")).join(
        kept.groupBy("lang").agg(F.countDistinct("term").alias("kept_terms")), "lang", "left"
    )
    per_lang = per_lang.select("lang", F.greatest("shards", F.lit(1)).alias("shards"), F.coalesce("kept_terms", F.lit(0)).alias("kept_terms"))
    dealt = groups.join(per_lang, "lang").select(
        "lang", "source", "total", "kept_terms", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    )
    placed = kept.join(per_lang, "lang").select(
        F.col("lang").alias("of_lang"), F.pmod(F.xxhash64("term"), "shards").cast("int").alias("of_shard"), "source", "term", "n"
    )
    shards = placed.groupBy("of_lang", "of_shard").cogroup(dealt.groupBy("lang", "shard"))
    partial = materialize(
        shards.applyInArrow(_divergences, "lang string, source string, part string, item string, value long"), "divergences"
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = partial.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    leading = partial.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(order)).union(leading)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources of the documents table, compared by their words within each language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
