"""Runnable jobs that write their results, as a scheduler would call them.

Each job reads the tables under ``tables_dir`` and writes parquet under ``output_dir``; the
ones that show a preview return it as a small DataFrame (at most five rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.plans import batches, checkpoints, imports, timing
from dutyflow.plans.ingest import entry_files
from dutyflow.sources import entry_files as EF
from dutyflow.sources.tables import POSITION

# Jobs that take the origin code to look for.
ORIGIN_JOBS = {"import-report", "origin-matches"}


def write_origin_matches(
    spark: SparkSession, tables_dir: str, output_dir: str, origin: str = imports.DEFAULT_ORIGIN
) -> DataFrame:
    """Task 1: write every line of the given origin; return the first five matches by row_no."""
    entries = imports.import_entries(spark, tables_dir)
    imports.origin_matches(entries, origin).write.parquet(output_dir)
    return spark.read.parquet(output_dir).orderBy(POSITION).limit(imports.PREVIEW_ROWS)


def write_import_report(
    spark: SparkSession, tables_dir: str, output_dir: str, origin: str = imports.DEFAULT_ORIGIN
) -> DataFrame:
    """The three answers for ``origin`` as one table, written and returned in section order."""
    imports.import_report(spark, tables_dir, origin).write.parquet(output_dir)
    return spark.read.parquet(output_dir).orderBy("section", "position")


def write_country_means(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Task 2: write the mean value per origin code, files in code order."""
    imports.country_mean_task(spark, tables_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def write_value_order(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Task 3: write every line with its position, globally sorted: the part files, in name
    order, hold consecutive position ranges (the numbering keeps the sort's partitions). Returns
    the first five rows."""
    imports.value_order_sorted(imports.import_entries(spark, tables_dir)).write.parquet(output_dir)
    return spark.read.parquet(output_dir).where(F.col("position") < imports.PREVIEW_ROWS).orderBy("position")


def write_ingest(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Parse the raw files once into ``rows/outcome=loaded`` and ``rows/outcome=quarantined``
    and write the per-file counts to ``files``; returns the per-file counts."""
    files = entry_files(spark, tables_dir)
    EF.write_ingest(files, f"{output_dir}/rows")
    written = spark.read.parquet(f"{output_dir}/rows")
    per_file = written.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("outcome") == "loaded", 1).otherwise(0)).cast("long").alias("loaded"),
    )
    summary = (
        files.select("file_id", "file_name")
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
        )
        .withColumn("quarantined", F.col("records") - F.col("loaded"))
    )
    summary.write.parquet(f"{output_dir}/files")
    return spark.read.parquet(f"{output_dir}/files")


def write_timing_report(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the timing table (``report``) and the rejected runs with reasons (``rejected``)."""
    timing.timing_report(spark, tables_dir).write.parquet(f"{output_dir}/report")
    timing.run_log_validation(spark, tables_dir).write.parquet(f"{output_dir}/rejected")
    return spark.read.parquet(f"{output_dir}/rejected")


def write_step_durations(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the step durations of every checkpoint event."""
    checkpoints.checkpoint_step_durations(spark, tables_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def write_sorted_batches(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write each of the four batches as its own folder, sorted by value, highest first."""
    batches.write_sorted_batches(spark, tables_dir, output_dir)
    return spark.read.parquet(output_dir).groupBy("batch").count()


JOBS = {
    "import-report": write_import_report,
    "origin-matches": write_origin_matches,
    "country-means": write_country_means,
    "value-order": write_value_order,
    "ingest": write_ingest,
    "timing-report": write_timing_report,
    "step-durations": write_step_durations,
    "sorted-batches": write_sorted_batches,
}
