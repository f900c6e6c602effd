"""The three questions asked of the import extract, and the jobs built around them.

1. Filter: which declaration lines originate in a given country (CHN)?
2. Aggregate: what is the mean dutiable value per country of origin?
3. Sort: which lines carry the highest dutiable value?

Each question reads the whole extract on its own. ``import_report`` puts the three answers in
one table; ``chunked_import_report`` answers them the way a four-worker split merges partial
results (the mean becomes an unweighted mean of per-batch means); the ``first_n_*`` variants
cut the extract to its first 100,000 lines first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.functions.values import value_desc_multi
from dutyflow.operators.aggregates import group_mean, mean_of_batch_means
from dutyflow.operators.ordering import first_k, sort_desc, sort_positions
from dutyflow.operators.ordinal import dense_ordinal
from dutyflow.operators.rows import assign_batches, filter_equals, first_n
from dutyflow.sources.tables import IMPORT_ENTRY_COLUMNS, ORIGIN, POSITION, VALUE, import_entries

DEFAULT_ORIGIN = "CHN"
PREVIEW_ROWS = 5
FIRST_N_LINES = 100_000
WORKERS = 4


# ---------------------------------------------------------------- the three tasks, on a DataFrame


def origin_matches(entries: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Task 1: every line whose country of origin equals ``origin`` exactly, all columns."""
    return filter_equals(entries, ORIGIN, origin)


def country_means(entries: DataFrame) -> DataFrame:
    """Task 2: the true mean dutiable value per non-null origin code, ordered by code."""
    return group_mean(entries, ORIGIN, VALUE).orderBy(F.col(ORIGIN).asc())


def value_order(entries: DataFrame) -> DataFrame:
    """Task 3: every line with ``position``, its place by value descending (NULL/NaN last,
    ties by row_no). Only (row_no, value) is sorted; see :func:`sort_positions`."""
    ranked = sort_positions(entries, VALUE, POSITION, "position")
    return ranked.select("position", *entries.columns)


def value_order_sorted(entries: DataFrame) -> DataFrame:
    """As :func:`value_order`, laid out in position order across partitions, for writing the
    extract globally sorted."""
    ranked = sort_desc(entries, VALUE, POSITION, "position")
    return ranked.select("position", *entries.columns)


def report_sections(
    entries: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    means: DataFrame | None = None,
    position: list[str] | None = None,
) -> DataFrame:
    """The three answers as one table (section, position, <file position>, origin, value).

    'filter': the first PREVIEW_ROWS matches in file order; 'aggregate': one row per origin
    code in ascending code order (``means`` replaces the true means when given), with a NULL
    file position; 'sort': the PREVIEW_ROWS highest-valued lines, ties in file order.
    ``position`` names the columns that give the file order (``row_no`` by default).
    Positions are 0-based within each section.
    """
    at = position or [POSITION]
    narrow = entries.select(*at, ORIGIN, VALUE)
    matches = first_k(origin_matches(narrow, origin), [F.col(c).asc() for c in at], PREVIEW_ROWS)
    if means is None:
        means = group_mean(narrow, ORIGIN, VALUE)
    aggregate = dense_ordinal(means, [F.col(ORIGIN).asc()], "position")
    for c in at:
        aggregate = aggregate.withColumn(c, F.lit(None).cast(entries.schema[c].dataType))
    best = first_k(narrow, value_desc_multi(VALUE, at), PREVIEW_ROWS)
    columns = ["section", "position", *at, ORIGIN, VALUE]
    parts = [
        matches.withColumn("section", F.lit("filter")),
        aggregate.withColumn("section", F.lit("aggregate")),
        best.withColumn("section", F.lit("sort")),
    ]
    out = parts[0].select(*columns)
    for part in parts[1:]:
        out = out.unionByName(part.select(*columns))
    return out.withColumn("position", F.col("position").cast("int"))


def chunked_sections(entries: DataFrame, origin: str = DEFAULT_ORIGIN, workers: int = WORKERS) -> DataFrame:
    """The report as a ``workers``-way contiguous split computes it: the filter and sort
    answers are unchanged by merging, the mean becomes the unweighted mean of batch means."""
    batched = assign_batches(entries.select(POSITION, ORIGIN, VALUE), workers, POSITION)
    return report_sections(entries, origin, mean_of_batch_means(batched, ORIGIN, VALUE))


# ---------------------------------------------------------------- jobs over the tables folder


def origin_filter_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CHN declaration line, all columns (Task 1)."""
    return origin_matches(import_entries(spark, tables_dir)).select(*IMPORT_ENTRY_COLUMNS)


def country_mean_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dutiable value per country of origin, ordered by code (Task 2)."""
    return country_means(import_entries(spark, tables_dir))


def value_sort_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line ordered by dutiable value, highest first, with its position (Task 3)."""
    return value_order(import_entries(spark, tables_dir))


def import_report(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """First five matches, mean value per origin and five highest-valued lines, as one table."""
    return report_sections(import_entries(spark, tables_dir), origin)


def chunked_import_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as four contiguous batches merge it (mean of batch means)."""
    return chunked_sections(import_entries(spark, tables_dir))


def first_n_import_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the first 100,000 lines of the extract only."""
    return report_sections(first_n(import_entries(spark, tables_dir), FIRST_N_LINES, POSITION))


def first_n_chunked_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chunked report over the first 100,000 lines, batches formed from that cut."""
    return chunked_sections(first_n(import_entries(spark, tables_dir), FIRST_N_LINES, POSITION))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement states what the job of the same name returns, over the tables registered as
# views under their own names. NaN is read as NULL, as the jobs do.

ORIGIN_MATCHES_SQL = """
SELECT * FROM import_entries WHERE countryorigin_iso3 = 'CHN'
"""

COUNTRY_MEANS_SQL = """
SELECT countryorigin_iso3,
       avg(CASE WHEN isnan(dutiablevaluephp) THEN NULL ELSE dutiablevaluephp END) AS dutiablevaluephp
FROM import_entries
WHERE countryorigin_iso3 IS NOT NULL
GROUP BY countryorigin_iso3
"""

VALUE_ORDER_SQL = """
SELECT row_number() OVER (
         ORDER BY CASE WHEN isnan(dutiablevaluephp) THEN NULL ELSE dutiablevaluephp END DESC NULLS LAST,
                  row_no) - 1 AS position,
       *
FROM import_entries
"""

_REPORT_TEMPLATE = """
WITH e AS (
  SELECT row_no, countryorigin_iso3, dutiablevaluephp,
         CASE WHEN isnan(dutiablevaluephp) THEN NULL ELSE dutiablevaluephp END AS v
  FROM {source}
),
{means_cte}
SELECT 'filter' AS section, CAST(row_number() OVER (ORDER BY row_no) - 1 AS INTEGER) AS position,
       row_no, countryorigin_iso3, dutiablevaluephp
FROM (SELECT * FROM e WHERE countryorigin_iso3 = 'CHN' ORDER BY row_no LIMIT 5)
UNION ALL
SELECT 'aggregate', CAST(row_number() OVER (ORDER BY countryorigin_iso3) - 1 AS INTEGER),
       CAST(NULL AS BIGINT), countryorigin_iso3, mean_value
FROM means
UNION ALL
SELECT 'sort', CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, row_no) - 1 AS INTEGER),
       row_no, countryorigin_iso3, dutiablevaluephp
FROM (SELECT * FROM e ORDER BY v DESC NULLS LAST, row_no LIMIT 5)
"""

_TRUE_MEANS_CTE = """means AS (
  SELECT countryorigin_iso3, avg(v) AS mean_value FROM e
  WHERE countryorigin_iso3 IS NOT NULL GROUP BY countryorigin_iso3
)"""

_BATCH_MEANS_CTE = """numbered AS (
  SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS p, count(*) OVER () AS n FROM e
),
batched AS (
  SELECT *, CASE WHEN n // 4 = 0 THEN 4 ELSE least(p // (n // 4) + 1, 4) END AS batch FROM numbered
),
batch_means AS (
  SELECT batch, countryorigin_iso3, avg(v) AS bm FROM batched
  WHERE countryorigin_iso3 IS NOT NULL GROUP BY batch, countryorigin_iso3
),
means AS (
  SELECT countryorigin_iso3, avg(bm) AS mean_value FROM batch_means GROUP BY countryorigin_iso3
)"""

_FIRST_N_SOURCE = "(SELECT * FROM import_entries ORDER BY row_no LIMIT 100000)"

IMPORT_REPORT_SQL = _REPORT_TEMPLATE.format(source="import_entries", means_cte=_TRUE_MEANS_CTE)
CHUNKED_IMPORT_REPORT_SQL = _REPORT_TEMPLATE.format(source="import_entries", means_cte=_BATCH_MEANS_CTE)
FIRST_N_IMPORT_REPORT_SQL = _REPORT_TEMPLATE.format(source=_FIRST_N_SOURCE, means_cte=_TRUE_MEANS_CTE)
FIRST_N_CHUNKED_REPORT_SQL = _REPORT_TEMPLATE.format(source=_FIRST_N_SOURCE, means_cte=_BATCH_MEANS_CTE)
