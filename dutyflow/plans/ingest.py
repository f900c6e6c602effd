"""Jobs over the raw CSV drops (``entry_files``): scanning, cleaning, typing, loading, and the
import report straight from the files.

Parsing is the expensive part. Jobs that need only the first records stop parsing once they have them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.operators.sets import union_all as stack
from dutyflow.plans.imports import FIRST_N_LINES, report_sections
from dutyflow.sources import entry_files as EF
from dutyflow.sources.first_records import first_records
from dutyflow.sources.tables import import_entries, read_table

FILE_POSITION = ["file_id", "record_no"]

UNION_COLUMNS = [
    "source",
    "row_no",
    "file_id",
    "record_no",
    "loaded_at",
    "entry_no",
    "item_no",
    "entry_date",
    "port_code",
    "hs_code",
    "goods_description",
    "countryorigin_iso3",
    "countryexport_iso3",
    "importer_name",
    "dutiablevaluephp",
    "dutiestaxes",
    "gross_mass_kg",
    "currency",
    "exchange_rate",
]


def entry_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entry_files")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every raw file as 14 text fields, exactly as written."""
    return EF.csv_scan(entry_files(spark, tables_dir))


def normalize_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scanned text fields with the 19 missing-value tokens turned into NULL."""
    return EF.normalize_missing(EF.csv_scan(entry_files(spark, tables_dir)))


def infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type each CSV column's values fit, after missing tokens are NULL."""
    return EF.infer_types(EF.normalize_missing(EF.csv_scan(entry_files(spark, tables_dir))))


def ingest_entry_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed declaration rows of every well-formed record of every raw file."""
    return EF.ingest_entry_files(entry_files(spark, tables_dir))


def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records set aside by the ingest, with their raw text and reason."""
    return EF.quarantined_records(entry_files(spark, tables_dir))


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: records read, rows loaded, records quarantined."""
    return EF.file_ingest_summary(entry_files(spark, tables_dir))


def scan_first_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100,000 well-formed records of the raw files, in file order."""
    return first_records(entry_files(spark, tables_dir), FIRST_N_LINES)


def csv_import_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from the raw files: parse, keep the first 100,000 records, and answer the
    three questions with the file position in place of row_no."""
    return report_sections(scan_first_n(spark, tables_dir), position=FILE_POSITION)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded extract and the newly ingested file rows stacked by column name."""
    entries = import_entries(spark, tables_dir).withColumn("item_no", F.col("item_no").cast("long"))
    files = EF.ingest_entry_files(entry_files(spark, tables_dir))
    return stack({"entries": entries, "files": files}).select(*UNION_COLUMNS)
