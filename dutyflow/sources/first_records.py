"""The first records of many raw files, without parsing the files after them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyflow.operators.lineage import materialize
from dutyflow.operators.rows import first_n_by
from dutyflow.sources.entry_files import ingest_entry_files

FIRST_FILES = 256
MOST_GROWTH = 16


def first_records(entry_files: DataFrame, n: int, encoding: str = "latin-1", files: int = FIRST_FILES) -> DataFrame:
    """The first ``n`` loaded rows in file order (file_id, then record_no), or all if there are fewer.

    Files are parsed in runs of consecutive ids until the runs hold ``n`` rows. The first run has
    ``files`` files, and each later one as many as the rows per file so far suggest. ``file_id`` must be
    unique."""
    parts, rows, read = [], 0, 0
    rest = entry_files
    while True:
        last, found = rest.select("file_id").orderBy("file_id").limit(files).agg(F.max("file_id"), F.count("*")).first()
        parts.append(materialize(ingest_entry_files(rest.where(F.col("file_id") <= F.lit(last)), encoding), "first-records"))
        held = parts[-1].count()
        if rows + held >= n or found < files:
            break
        rows, read = rows + held, read + found
        files = min(int((n - rows) * read / max(rows, 1) * 1.1) + 1, MOST_GROWTH * read)
        rest = entry_files.where(F.col("file_id") > F.lit(last))
    if rows + held > n:
        parts[-1] = first_n_by(parts[-1], n - rows, "file_id", "record_no")
    return reduce(DataFrame.union, parts)
