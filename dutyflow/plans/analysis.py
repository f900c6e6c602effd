"""Further questions about the import extract: counts, totals, summaries, rankings, lookups.

Every aggregate is a partial aggregation plus one exchange of partial rows, and every ranking
is a top-k (no full sort); positions of grouped rows come from :func:`dense_ordinal`. Origin
codes are compared exactly: 'CHN', 'chn' and ' CHN' are different keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.functions.text import format_fixed
from dutyflow.functions.values import count_values, mean_of, nan_as_null, sum_or_zero
from dutyflow.operators.aggregates import column_totals as totals_of
from dutyflow.operators.aggregates import group_counts, group_mean, row_count as count_rows, value_total_by, with_total_row
from dutyflow.operators.joins import broadcast_if_small
from dutyflow.operators.ordering import sort_desc, top_k as top_rows, top_k_per_group
from dutyflow.operators.rows import filter_equals, head_n as first_rows, project_columns as rename
from dutyflow.operators.rows import row_ordinal as renumber
from dutyflow.plans.imports import DEFAULT_ORIGIN, PREVIEW_ROWS
from dutyflow.sources.tables import DUTIES, IMPORT_ENTRY_COLUMNS, ORIGIN, POSITION, VALUE, import_entries, read_table

QUANTILE_ACCURACY = 10_000
TOP_IMPORTERS = 10


def countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "countries")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """row_no, origin and value under the report's names, values unchanged."""
    return rename(import_entries(spark, tables_dir), {"row_no": POSITION, "origin": ORIGIN, "value": VALUE})


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of declaration lines, NULLs and repeated lines included."""
    return count_rows(import_entries(spark, tables_dir))


def column_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total dutiable value and total duties over all lines (0 when there is nothing to add)."""
    return totals_of(import_entries(spark, tables_dir), [VALUE, DUTIES])


def append_total_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dutiable value per port of entry (NULL port last), then a TOTAL row with the sum."""
    per_port = value_total_by(import_entries(spark, tables_dir), "port_code", VALUE).withColumnRenamed(
        "port_code", "label"
    )
    return with_total_row(per_port, "label", [F.col("label").asc_nulls_last()], [VALUE]).select(
        "position", "label", VALUE
    )


def row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CHN lines renumbered densely from 0 in file order."""
    matches = filter_equals(import_entries(spark, tables_dir), ORIGIN, DEFAULT_ORIGIN).select(POSITION)
    return renumber(matches, POSITION, "ordinal")


def head_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five lines of the extract in file order."""
    return first_rows(import_entries(spark, tables_dir), PREVIEW_ROWS, POSITION)


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-valued lines, whole rows, ranked 1..5."""
    best = top_rows(import_entries(spark, tables_dir), VALUE, PREVIEW_ROWS, POSITION, "rank")
    return best.select("rank", *IMPORT_ENTRY_COLUMNS)


def format_fixed_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean dutiable value per origin written with exactly four decimals."""
    means = group_mean(import_entries(spark, tables_dir), ORIGIN, VALUE)
    return means.select(ORIGIN, format_fixed(F.col(VALUE)).alias("mean_text"))


def country_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per origin code, NULL origin included."""
    return group_counts(import_entries(spark, tables_dir), [ORIGIN])


def country_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin code: lines, valued lines, value total and mean, duties total; then TOTAL over
    every line (NULL origins included in the total only)."""
    per_origin = (
        import_entries(spark, tables_dir)
        .groupBy(ORIGIN)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            count_values(VALUE).alias("valued_lines"),
            sum_or_zero(VALUE).alias("value_total"),
            sum_or_zero(DUTIES).alias("duties_total"),
        )
        .withColumnRenamed(ORIGIN, "label")
    )

    def with_mean(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "mean_value", F.when(F.col("valued_lines") > 0, F.col("value_total") / F.col("valued_lines"))
        )

    summary = with_total_row(
        per_origin,
        "label",
        [F.col("label").asc_nulls_last()],
        ["lines", "valued_lines", "value_total", "duties_total"],
        list_null_group=False,
        derive=with_mean,
    )
    return summary.select("position", "label", "lines", "valued_lines", "value_total", "mean_value", "duties_total")


def top_k_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-valued lines of every origin code, ranked 1..5."""
    entries = import_entries(spark, tables_dir).where(F.col(ORIGIN).isNotNull()).select(POSITION, ORIGIN, VALUE)
    best = top_k_per_group(entries, ORIGIN, VALUE, PREVIEW_ROWS, POSITION, "rank")
    return best.select(ORIGIN, "rank", POSITION, VALUE)


def origin_sorted_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CHN lines ordered by value, highest first, with their position."""
    matches = filter_equals(import_entries(spark, tables_dir), ORIGIN, DEFAULT_ORIGIN).select(POSITION, VALUE)
    return sort_desc(matches, VALUE, POSITION, "position").select(POSITION, "position", VALUE)


def port_country_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and mean value per (port, origin), both non-null."""
    entries = import_entries(spark, tables_dir).where(F.col("port_code").isNotNull() & F.col(ORIGIN).isNotNull())
    return entries.groupBy("port_code", ORIGIN).agg(
        F.count(F.lit(1)).alias("lines"), mean_of(VALUE).alias("mean_value")
    )


def entry_value_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declaration: lines, total dutiable value and total duties (repeated lines add again)."""
    return (
        import_entries(spark, tables_dir)
        .groupBy("entry_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum_or_zero(VALUE).alias("value_total"),
            sum_or_zero(DUTIES).alias("duties_total"),
        )
    )


def monthly_country_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and mean value per load month ('YYYY-MM' of loaded_at as stored) and origin."""
    entries = import_entries(spark, tables_dir).where(F.col(ORIGIN).isNotNull())
    month = F.date_format(F.col("loaded_at"), "yyyy-MM").alias("month")
    return entries.groupBy(month, ORIGIN).agg(F.count(F.lit(1)).alias("lines"), mean_of(VALUE).alias("mean_value"))


def importer_value_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten importers with the largest total dutiable value, ranked 1..10."""
    per_importer = (
        import_entries(spark, tables_dir)
        .where(F.col("importer_name").isNotNull())
        .groupBy("importer_name")
        .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero(VALUE).alias("value_total"))
    )
    ranked = top_rows(per_importer, "value_total", TOP_IMPORTERS, "importer_name", "rank")
    return ranked.select("rank", "importer_name", "lines", "value_total")


def approx_country_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin: valued lines, and approximate median and 90th percentile of the value (each an
    actual value of the group, rank error at most valued_lines / QUANTILE_ACCURACY)."""
    entries = import_entries(spark, tables_dir).where(F.col(ORIGIN).isNotNull())
    value = nan_as_null(VALUE)
    q = F.percentile_approx(value, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        entries.groupBy(ORIGIN)
        .agg(count_values(VALUE).alias("valued_lines"), q.alias("_q"))
        .select(ORIGIN, "valued_lines", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))
    )


def country_duties_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and mean duties and taxes per origin code."""
    entries = import_entries(spark, tables_dir).where(F.col(ORIGIN).isNotNull())
    return entries.groupBy(ORIGIN).agg(F.count(F.lit(1)).alias("lines"), mean_of(DUTIES).alias(DUTIES))


def origin_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin codes that match no country code exactly, with the number of lines carrying each."""
    per_code = group_counts(import_entries(spark, tables_dir).where(F.col(ORIGIN).isNotNull()), [ORIGIN])
    known = broadcast_if_small(countries(spark, tables_dir).select(F.col("iso3").alias(ORIGIN)))
    return per_code.join(known, ORIGIN, "left_anti")


def country_mean_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dutiable value per origin code with the country's name and continent (NULL when the
    code matches no country)."""
    means = group_mean(import_entries(spark, tables_dir), ORIGIN, VALUE)
    names = broadcast_if_small(
        countries(spark, tables_dir).select(F.col("iso3").alias(ORIGIN), "country_name", "continent")
    )
    return means.join(names, ORIGIN, "left").select(ORIGIN, "country_name", "continent", VALUE)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declaration lines that appear more than once, equal in every column but row_no: the
    declaration and line number, how many copies there are, and the first and last row_no.
    Repeats count again in every total and mean, so this is the list to review before trusting
    them. Copies are grouped with a partial aggregation, so a line repeated very many times is
    reduced where it is read."""
    entries = import_entries(spark, tables_dir)
    content = [c for c in IMPORT_ENTRY_COLUMNS if c != POSITION]
    types = dict(entries.dtypes)
    # NaN never equals itself, so amounts are compared through their text when grouping
    keys = [
        (F.col(c).cast("string") if types[c] == "double" else F.col(c)).alias(f"_k{i}")
        for i, c in enumerate(content)
    ]
    key_names = [f"_k{i}" for i in range(len(content))]
    grouped = entries.select(*keys, "entry_no", "item_no", POSITION).groupBy(*key_names).agg(
        F.first("entry_no").alias("entry_no"),
        F.first("item_no").alias("item_no"),
        F.count(F.lit(1)).alias("copies"),
        F.min(POSITION).alias("first_row_no"),
        F.max(POSITION).alias("last_row_no"),
    )
    return grouped.where(F.col("copies") > 1).select("entry_no", "item_no", "copies", "first_row_no", "last_row_no")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_V = "CASE WHEN isnan(dutiablevaluephp) THEN NULL ELSE dutiablevaluephp END"
_D = "CASE WHEN isnan(dutiestaxes) THEN NULL ELSE dutiestaxes END"

PROJECT_COLUMNS_SQL = "SELECT row_no, countryorigin_iso3 AS origin, dutiablevaluephp AS value FROM import_entries"

ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM import_entries"

COLUMN_TOTALS_SQL = f"""
SELECT coalesce(sum({_V}), 0) AS dutiablevaluephp, coalesce(sum({_D}), 0) AS dutiestaxes FROM import_entries
"""

APPEND_TOTAL_ROW_SQL = f"""
WITH ports AS (SELECT port_code AS label, coalesce(sum({_V}), 0) AS v FROM import_entries GROUP BY port_code)
SELECT CAST(row_number() OVER (ORDER BY label ASC NULLS LAST) - 1 AS INTEGER) AS position, label,
       v AS dutiablevaluephp FROM ports
UNION ALL
SELECT CAST((SELECT count(*) FROM ports) AS INTEGER), 'TOTAL', coalesce(sum(v), 0) FROM ports
"""

ROW_ORDINAL_SQL = """
SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS ordinal
FROM import_entries WHERE countryorigin_iso3 = 'CHN'
"""

HEAD_N_SQL = "SELECT * FROM import_entries ORDER BY row_no LIMIT 5"

TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_V} DESC NULLS LAST, row_no) AS INTEGER) AS rank, *
FROM import_entries ORDER BY {_V} DESC NULLS LAST, row_no LIMIT 5
"""

FORMAT_FIXED_SQL = f"""
SELECT countryorigin_iso3, printf('%.4f', avg({_V})) AS mean_text
FROM import_entries WHERE countryorigin_iso3 IS NOT NULL GROUP BY countryorigin_iso3
"""

COUNTRY_ROW_COUNTS_SQL = """
SELECT countryorigin_iso3, count(*) AS lines FROM import_entries GROUP BY countryorigin_iso3
"""

COUNTRY_VALUE_SUMMARY_SQL = f"""
WITH g AS (
  SELECT countryorigin_iso3 AS label, count(*) AS lines, count({_V}) AS valued_lines,
         coalesce(sum({_V}), 0) AS value_total, coalesce(sum({_D}), 0) AS duties_total
  FROM import_entries GROUP BY countryorigin_iso3
)
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS position, label, lines, valued_lines,
       value_total, CASE WHEN valued_lines > 0 THEN value_total / valued_lines END AS mean_value, duties_total
FROM g WHERE label IS NOT NULL
UNION ALL
SELECT CAST(count(label) AS INTEGER), 'TOTAL', sum(lines), sum(valued_lines), sum(value_total),
       CASE WHEN sum(valued_lines) > 0 THEN sum(value_total) / sum(valued_lines) END, sum(duties_total)
FROM g
"""

TOP_K_PER_COUNTRY_SQL = f"""
SELECT countryorigin_iso3, CAST(rank AS INTEGER) AS rank, row_no, dutiablevaluephp FROM (
  SELECT *, row_number() OVER (PARTITION BY countryorigin_iso3 ORDER BY {_V} DESC NULLS LAST, row_no) AS rank
  FROM import_entries WHERE countryorigin_iso3 IS NOT NULL
) WHERE rank <= 5
"""

ORIGIN_SORTED_MATCHES_SQL = f"""
SELECT row_no, row_number() OVER (ORDER BY {_V} DESC NULLS LAST, row_no) - 1 AS position, dutiablevaluephp
FROM import_entries WHERE countryorigin_iso3 = 'CHN'
"""

PORT_COUNTRY_MEANS_SQL = f"""
SELECT port_code, countryorigin_iso3, count(*) AS lines, avg({_V}) AS mean_value
FROM import_entries WHERE port_code IS NOT NULL AND countryorigin_iso3 IS NOT NULL
GROUP BY port_code, countryorigin_iso3
"""

ENTRY_VALUE_TOTALS_SQL = f"""
SELECT entry_no, count(*) AS lines, coalesce(sum({_V}), 0) AS value_total, coalesce(sum({_D}), 0) AS duties_total
FROM import_entries GROUP BY entry_no
"""

MONTHLY_COUNTRY_MEANS_SQL = f"""
SELECT strftime(loaded_at, '%Y-%m') AS month, countryorigin_iso3, count(*) AS lines, avg({_V}) AS mean_value
FROM import_entries WHERE countryorigin_iso3 IS NOT NULL GROUP BY 1, 2
"""

IMPORTER_VALUE_TOP_K_SQL = f"""
WITH g AS (SELECT importer_name, count(*) AS lines, coalesce(sum({_V}), 0) AS value_total
           FROM import_entries WHERE importer_name IS NOT NULL GROUP BY importer_name)
SELECT CAST(row_number() OVER (ORDER BY value_total DESC, importer_name) AS INTEGER) AS rank,
       importer_name, lines, value_total
FROM g ORDER BY value_total DESC, importer_name LIMIT 10
"""

COUNTRY_DUTIES_MEAN_SQL = f"""
SELECT countryorigin_iso3, count(*) AS lines, avg({_D}) AS dutiestaxes
FROM import_entries WHERE countryorigin_iso3 IS NOT NULL GROUP BY countryorigin_iso3
"""

ORIGIN_CODE_CHECK_SQL = """
SELECT countryorigin_iso3, count(*) AS lines FROM import_entries
WHERE countryorigin_iso3 IS NOT NULL AND countryorigin_iso3 NOT IN (SELECT iso3 FROM countries)
GROUP BY countryorigin_iso3
"""

COUNTRY_MEAN_NAMED_SQL = f"""
SELECT m.countryorigin_iso3, c.country_name, c.continent, m.dutiablevaluephp FROM (
  SELECT countryorigin_iso3, avg({_V}) AS dutiablevaluephp FROM import_entries
  WHERE countryorigin_iso3 IS NOT NULL GROUP BY countryorigin_iso3
) m LEFT JOIN countries c ON c.iso3 = m.countryorigin_iso3
"""

REPEATED_LINES_SQL = """
SELECT any_value(entry_no) AS entry_no, any_value(item_no) AS item_no, count(*) AS copies,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM import_entries
GROUP BY entry_no, item_no, entry_date, loaded_at, port_code, hs_code, goods_description,
         countryorigin_iso3, countryexport_iso3, importer_name,
         CAST(dutiablevaluephp AS VARCHAR), CAST(dutiestaxes AS VARCHAR), CAST(gross_mass_kg AS VARCHAR),
         currency, CAST(exchange_rate AS VARCHAR)
HAVING count(*) > 1
"""
