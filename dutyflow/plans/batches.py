"""The extract cut into four contiguous batches, as a four-worker split hands them out.

With n lines and q = n div 4, the line at file position p belongs to batch min(p div q + 1, 4)
(batch 4 when q = 0), so the last batch takes the remainder. Batch boundaries are the row_no
values at positions q, 2q and 3q, found without sorting (:func:`order_statistics`); the batch
of a line is then a comparison of its row_no with three numbers, computed where the line is
read. Per-batch answers are grouped on (batch, key), never gathered per batch into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.functions.values import count_values, nan_as_null
from dutyflow.operators.aggregates import batch_group_mean as batch_means
from dutyflow.operators.ordering import sort_within_batches as order_in_batches
from dutyflow.operators.ordering import top_k_per_group
from dutyflow.operators.rows import assign_batches as with_batches
from dutyflow.operators.rows import chunk_rows
from dutyflow.plans.imports import DEFAULT_ORIGIN, PREVIEW_ROWS, WORKERS
from dutyflow.sources.tables import IMPORT_ENTRY_COLUMNS, ORIGIN, POSITION, VALUE, import_entries


def batched(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    entries = import_entries(spark, tables_dir)
    if columns:
        entries = entries.select(*columns)
    return with_batches(entries, WORKERS, POSITION)


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its batch 1..4."""
    return batched(spark, tables_dir, [POSITION]).select(POSITION, "batch")


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per batch (only batches that hold rows)."""
    return batched(spark, tables_dir, [POSITION]).groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))


def batch_origin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CHN lines per batch, 0 for a batch without any."""
    rows = batched(spark, tables_dir, [POSITION, ORIGIN])
    is_match = F.when(F.col(ORIGIN) == F.lit(DEFAULT_ORIGIN), F.lit(1)).otherwise(F.lit(0))
    return rows.groupBy("batch").agg(F.sum(is_match).cast("long").alias("matches"))


def batch_group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per batch and origin code, as each worker computes it."""
    return batch_means(batched(spark, tables_dir, [POSITION, ORIGIN, VALUE]), ORIGIN, VALUE)


def mean_drift_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin code: the true mean, the mean of batch means, their difference, and the number
    of batches with a value. One grouping on (batch, code) gives both means."""
    rows = batched(spark, tables_dir, [POSITION, ORIGIN, VALUE]).where(F.col(ORIGIN).isNotNull())
    per_batch = rows.groupBy("batch", ORIGIN).agg(
        F.sum(nan_as_null(VALUE)).alias("_sum"), count_values(VALUE).alias("_n")
    )
    batch_mean = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
    merged = per_batch.groupBy(ORIGIN).agg(
        F.when(F.sum("_n") > 0, F.sum("_sum") / F.sum("_n")).alias("true_mean"),
        F.avg(batch_mean).alias("batch_mean"),
        F.count(batch_mean).cast("int").alias("batches"),
    )
    return merged.select(
        ORIGIN, "true_mean", "batch_mean", (F.col("batch_mean") - F.col("true_mean")).alias("difference"), "batches"
    )


def sort_within_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its batch and its place inside the batch by value, highest first."""
    rows = batched(spark, tables_dir, [POSITION, VALUE])
    return order_in_batches(rows, VALUE, "batch", POSITION, "position").select(POSITION, "batch", "position")


def write_sorted_batches(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Write each batch as its own folder (batch=1..4) of files that, read in part order, list
    its lines by value, highest first: one range-partitioned sort over (batch, value, row_no)."""
    rows = batched(spark, tables_dir)
    order = [F.col("batch").asc(), nan_as_null(VALUE).desc_nulls_last(), F.col(POSITION).asc()]
    rows.orderBy(*order).write.partitionBy("batch").parquet(output_dir)


def batch_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-valued lines of each batch, ranked 1..5."""
    rows = batched(spark, tables_dir, [POSITION, VALUE])
    best = top_k_per_group(rows, "batch", VALUE, PREVIEW_ROWS, POSITION, "rank")
    return best.select("batch", "rank", POSITION, VALUE)


def row_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second of four contiguous chunks: file positions [q, 2q)."""
    return chunk_rows(import_entries(spark, tables_dir), 1, WORKERS, POSITION).select(*IMPORT_ENTRY_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_V = "CASE WHEN isnan(dutiablevaluephp) THEN NULL ELSE dutiablevaluephp END"

_BATCHED = f"""
WITH numbered AS (
  SELECT *, {_V} AS v, row_number() OVER (ORDER BY row_no) - 1 AS p, count(*) OVER () AS n FROM import_entries
),
b AS (
  SELECT *, CAST(CASE WHEN n // 4 = 0 THEN 4 ELSE least(p // (n // 4) + 1, 4) END AS INTEGER) AS batch
  FROM numbered
)
"""

ASSIGN_BATCHES_SQL = _BATCHED + "SELECT row_no, batch FROM b"

BATCH_ROW_COUNTS_SQL = _BATCHED + "SELECT batch, count(*) AS rows FROM b GROUP BY batch"

BATCH_ORIGIN_COUNTS_SQL = _BATCHED + """
SELECT batch, CAST(sum(CASE WHEN countryorigin_iso3 = 'CHN' THEN 1 ELSE 0 END) AS BIGINT) AS matches
FROM b GROUP BY batch
"""

BATCH_GROUP_MEAN_SQL = _BATCHED + """
SELECT batch, countryorigin_iso3, avg(v) AS batch_mean FROM b
WHERE countryorigin_iso3 IS NOT NULL GROUP BY batch, countryorigin_iso3
"""

MEAN_DRIFT_BY_COUNTRY_SQL = _BATCHED + """,
bm AS (SELECT batch, countryorigin_iso3, avg(v) AS m FROM b WHERE countryorigin_iso3 IS NOT NULL GROUP BY 1, 2),
merged AS (SELECT countryorigin_iso3, avg(m) AS batch_mean, CAST(count(m) AS INTEGER) AS batches FROM bm GROUP BY 1),
truth AS (SELECT countryorigin_iso3, avg(v) AS true_mean FROM b WHERE countryorigin_iso3 IS NOT NULL GROUP BY 1)
SELECT t.countryorigin_iso3, t.true_mean, m.batch_mean, m.batch_mean - t.true_mean AS difference, m.batches
FROM truth t JOIN merged m USING (countryorigin_iso3)
"""

SORT_WITHIN_BATCHES_SQL = _BATCHED + """
SELECT row_no, batch, row_number() OVER (PARTITION BY batch ORDER BY v DESC NULLS LAST, row_no) - 1 AS position
FROM b
"""

BATCH_TOP_K_SQL = _BATCHED + """
SELECT batch, CAST(rank AS INTEGER) AS rank, row_no, dutiablevaluephp FROM (
  SELECT *, row_number() OVER (PARTITION BY batch ORDER BY v DESC NULLS LAST, row_no) AS rank FROM b
) WHERE rank <= 5
"""

ROW_RANGE_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS p, count(*) OVER () AS n FROM import_entries
)
SELECT * EXCLUDE (p, n) FROM numbered WHERE n // 4 > 0 AND p >= n // 4 AND p < 2 * (n // 4)
"""
