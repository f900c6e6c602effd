"""What the raw files bring: which of their lines are new or corrected, and which lines never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.operators.lineage import materialize
from dutyflow.operators.medians import values_before
from dutyflow.plans.updates import LINE_KEY
from dutyflow.sources import entry_files as EF
from dutyflow.sources.tables import import_entries, read_table

VALUES = [name for name in EF.ENTRY_FILE_HEADER if name not in LINE_KEY]


def file_changes(file_lines: DataFrame, entry_files: DataFrame) -> DataFrame:
    """Per file: its declaration lines, and how many of them are new, unchanged or changed since the last
    earlier file that holds them.

    Files are ordered by arrival, then id. The last record of a line in a file counts, and records
    without a complete key don't. A file without lines has a row of zeros."""
    files = entry_files.select("file_id", "file_name", "received_at")
    record = F.struct("record_no", F.struct(*VALUES).alias("values"))
    last = file_lines.dropna(subset=LINE_KEY).groupBy("file_id", *LINE_KEY).agg(F.max_by(record, "record_no").alias("record"))
    versions = last.join(files.select("file_id", "received_at"), "file_id").select(
        F.struct(*LINE_KEY).alias("line"), "received_at", "file_id", F.col("record.values").alias("values")
    )
    compared = values_before(versions, "line", ["received_at", "file_id"], "values", 1)
    earlier = F.get("before", F.lit(0))
    is_new = F.size("before") == 0
    counts = compared.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.count_if(is_new).alias("new_lines"),
        F.count_if(~is_new & F.col("values").eqNullSafe(earlier)).alias("unchanged_lines"),
        F.count_if(~is_new & ~F.col("values").eqNullSafe(earlier)).alias("changed_lines"),
    )
    return files.join(counts, "file_id", "left").fillna(0, ["lines", "new_lines", "unchanged_lines", "changed_lines"])


def file_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each raw file would change, before it is merged."""
    files = read_table(spark, tables_dir, "entry_files")
    return file_changes(materialize(EF.ingest_entry_files(files), "ingested-rows"), files)


def missing_items(lines: DataFrame) -> DataFrame:
    """The gaps in the line numbers of each declaration, one row per unbroken run of missing numbers.

    Lines are numbered from 1. Rows without a declaration or a valid number are left out, and numbers
    after the highest one can't be known to be missing."""
    numbered = lines.select("entry_no", F.col("item_no").cast("long").alias("item_no")).where("entry_no IS NOT NULL AND item_no >= 1")
    present = numbered.distinct()
    before = F.coalesce(F.get("before", F.lit(0)), F.lit(0))
    gaps = (
        values_before(present, "entry_no", ["item_no"], "item_no", 1)
        .select("entry_no", (before + 1).alias("first_missing"), (F.col("item_no") - 1).alias("last_missing"))
        .where("first_missing <= last_missing")
    )
    highest = numbered.groupBy("entry_no").agg(F.max("item_no").alias("last_item_no"))
    return gaps.join(highest, "entry_no").select(
        "entry_no",
        "first_missing",
        "last_missing",
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_items"),
        "last_item_no",
    )


def missing_entry_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declaration lines that are neither in the extract nor in a raw file, to be requested again."""
    file_lines = EF.ingest_entry_files(read_table(spark, tables_dir, "entry_files")).select(*LINE_KEY)
    extract = import_entries(spark, tables_dir).select(*LINE_KEY)
    return missing_items(materialize(extract.union(file_lines), "received-lines"))
