"""The parquet tables the jobs read, and their column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of an import declaration line, in table order.
IMPORT_ENTRY_COLUMNS: list[str] = [
    "row_no",
    "entry_no",
    "item_no",
    "entry_date",
    "loaded_at",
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

ORIGIN = "countryorigin_iso3"
VALUE = "dutiablevaluephp"
DUTIES = "dutiestaxes"
POSITION = "row_no"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def import_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declaration lines in load order (``row_no`` is the 0-based file position)."""
    return read_table(spark, tables_dir, "import_entries")
