"""CSV files on storage, read with the same parser as the raw drops of ``entry_files``.

Spark's ``binaryFile`` source loads each file whole, one row per file. The files are numbered
in path order (``file_id`` 0, 1, ...), which makes (file_id, record_no) the file order of every
record. From there the functions of :mod:`dutyflow.sources.entry_files` apply unchanged: scan,
missing tokens, type inference, typed load with quarantine, first-n cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Window

from dutyflow.operators.joins import broadcast_if_small
from dutyflow.operators.ordinal import dense_ordinal
from dutyflow.operators.rows import first_n_by
from dutyflow.sources import entry_files as EF
from dutyflow.sources.first_records import first_records


def read_csv_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """One row per file under ``path`` matching ``glob``: file_id (0-based in path order),
    file_name and body (the bytes).

    Only the paths are sorted to number the files (the source skips the contents when they are
    not selected); the numbers are then attached to the file rows through a broadcast of the
    path table when its size allows, so file bodies are never shuffled."""

    def files() -> DataFrame:
        return (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true")
            .load(path)
        )

    numbered = dense_ordinal(files().select("path"), [F.col("path").asc()], "file_id")
    return files().join(broadcast_if_small(numbered), "path").select(
        "file_id",
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("content").alias("body"),
    )


def read_import_csv(
    spark: SparkSession, path: str, first: int | None = None, encoding: str = "latin-1"
) -> DataFrame:
    """Typed declaration rows of the CSV files under ``path`` (missing tokens NULL, malformed
    records left out), optionally only the ``first`` records in file order. Files after those records are
    not parsed."""
    files = read_csv_files(spark, path)
    return first_records(files, first, encoding) if first is not None else EF.ingest_entry_files(files, encoding)


def csv_scan(spark: SparkSession, path: str, encoding: str = "latin-1") -> DataFrame:
    """The records of the CSV files under ``path`` as text fields, exactly as written."""
    return EF.csv_scan(read_csv_files(spark, path), encoding)


def scan_first_n(spark: SparkSession, path: str, n: int, encoding: str = "latin-1") -> DataFrame:
    """The first ``n`` well-formed records of the CSV files under ``path``, in file order."""
    return read_import_csv(spark, path, first=n, encoding=encoding)


# Options that make Spark's CSV source hand over each line whole: no separator, quote or escape
# character can occur, so the only thing it does is split lines, skip empty ones and decode.
_WHOLE_LINE_OPTIONS = {
    "sep": "\u0000",
    "quote": "\u0000",
    "escape": "\u0000",
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_file_lines(spark: SparkSession, path: str, glob: str = "*.csv", encoding: str = "latin-1") -> DataFrame:
    """Non-empty lines of the files under ``path`` with their place in the file: file_id
    (0-based in path order), line_no (0-based among the file's non-empty lines) and line.

    Files are split like any text input, so one large file is read by many tasks. A line's
    place is the number of lines in the earlier splits of its file plus its index within its
    own split; the per-split counts form a small table (one row per split) that is summed per
    file and joined back."""
    lines = (
        spark.read.format("csv")
        .options(**_WHOLE_LINE_OPTIONS)
        .option("encoding", EF.charset(encoding))
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .schema("line STRING")
        .load(path)
        .select(
            F.coalesce(F.col("line"), F.lit("")).alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    splits = lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "path", "block", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    paths = dense_ordinal(splits.select("path").distinct(), [F.col("path").asc()], "file_id")
    placed = splits.join(broadcast_if_small(paths), "path")
    return lines.join(broadcast_if_small(placed), ["path", "block"]).select(
        "file_id", (F.col("_offset") + F.col("_mono") - F.col("_first")).alias("line_no"), "line"
    )


def read_import_csv_lines(
    spark: SparkSession, path: str, first: int | None = None, encoding: str = "latin-1"
) -> DataFrame:
    """As :func:`read_import_csv`, for files whose quoted fields never hold a line break: the
    files are read split by split, so a single large file is parsed by many tasks."""
    lines = read_file_lines(spark, path, encoding=encoding)
    headers = lines.where(F.col("line_no") == 0).select(
        "file_id", (F.col("line") == F.lit(EF.HEADER_TEXT)).alias("_header_ok")
    )
    records = lines.where(F.col("line_no") > 0).join(broadcast_if_small(headers), "file_id")
    parsed = EF.parsed_lines(
        records.select(
            "file_id", (F.col("line_no") - 1).alias("record_no"), F.col("line").alias("raw_text"), "_header_ok"
        )
    )
    rows = EF.with_outcome(parsed).where(F.col("outcome") == "loaded").select(
        "file_id", "record_no", *EF.ENTRY_FILE_HEADER
    )
    return first_n_by(rows, first, "file_id", "record_no") if first is not None else rows
