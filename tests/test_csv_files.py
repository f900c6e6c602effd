"""CSV files read from a folder, Latin-1 and dirty, through the same parser as the raw drops."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from dutyflow.functions.text import cast_double
from dutyflow.sources import entry_files as EF
from dutyflow.sources.csv_files import read_csv_files, read_import_csv

HEADER = ",".join(EF.ENTRY_FILE_HEADER)

# Made-up files for the test.
FILES = {
    "b.csv": HEADER + "\n" + 'E2,1,2019-02-01,P01,1,"x, ""y""",CHN,CHN,I,5,1,1,USD,1\n',
    "a.csv": HEADER + "\r\n" + "E1,1,2019-01-01,P01,1,PI\xd1A,CHN,CHN,I,10.5,1,1,USD,1\r\n\r\nE1,2,2019-01-01,P01,1,x,NA,CHN,I,NaN,,,USD,1\r\n",
    "c.txt": "not a csv file",
}


def _folder():
    root = tempfile.mkdtemp(prefix="csv-files-")
    for name, text in FILES.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(text.encode("latin-1"))
    return root


def test_read_folder_in_path_order(spark):
    root = _folder()
    files = {r.file_name: r.file_id for r in read_csv_files(spark, root).collect()}
    assert files == {"a.csv": 0, "b.csv": 1}
    rows = read_import_csv(spark, root).orderBy("file_id", "record_no").collect()
    assert [(r.file_id, r.record_no) for r in rows] == [(0, 0), (0, 1), (1, 0)]
    assert rows[0].goods_description == "PI\xd1A"
    assert rows[1].countryorigin_iso3 is None and rows[1].dutiablevaluephp is None
    assert rows[2].goods_description == 'x, "y"'
    assert [(r.file_id, r.record_no) for r in read_import_csv(spark, root, first=2).collect()] == [(0, 0), (0, 1)]


def test_inferred_types_applied(spark):
    root = _folder()
    text = EF.normalize_missing(EF.csv_scan(read_csv_files(spark, root)))
    typed = EF.apply_inferred_types(text, EF.infer_types(text))
    types = dict(typed.dtypes)
    assert types["item_no"] == "bigint" and types["dutiablevaluephp"] == "double" and types["entry_date"] == "string"


def test_cast_double(spark):
    df = spark.createDataFrame([("1.5",), ("1.2.3",)], "t string")
    assert [r[0] for r in df.select(cast_double(F.col("t"), strict=False)).collect()] == [1.5, None]


def test_utf8_files(spark):
    root = tempfile.mkdtemp(prefix="csv-utf8-")
    with open(os.path.join(root, "u.csv"), "wb") as f:
        f.write((HEADER + "\nE9,1,2019-01-01,P01,1,CAFÉ €,CHN,CHN,I,1.5,1,1,USD,1\n").encode("utf-8"))
    rows = read_import_csv(spark, root, encoding="UTF-8").collect()
    assert rows[0].goods_description == "CAFÉ €"


def test_path_scan_and_first_n(spark):
    from dutyflow.sources.csv_files import csv_scan, scan_first_n

    root = _folder()
    texts = csv_scan(spark, root).orderBy("file_id", "record_no").collect()
    assert [r.dutiablevaluephp for r in texts] == ["10.5", "NaN", "5"]
    assert [(r.file_id, r.record_no) for r in scan_first_n(spark, root, 1).collect()] == [(0, 0)]


def test_split_line_reader_matches_whole_file_reader(spark):
    from dutyflow.sources.csv_files import read_import_csv_lines

    # made-up files without quoted line breaks, large enough to be cut into several splits
    root = tempfile.mkdtemp(prefix="csv-lines-")
    for name, start in (("b.csv", 100), ("a.csv", 0)):
        body = HEADER + "\r\n"
        for i in range(start, start + 60):
            body += f'E{i},{i % 3 + 1},2019-01-01,P0{i % 4},1,"PI\xd1A, {i}",{"CHN" if i % 2 else "NA"},CHN,I,{i}.5,1,1,USD,1\r\n'
            if i % 7 == 0:
                body += "\r\n"
            if i % 11 == 0:
                body += f"E{i},x,2019,P,1,bad,CHN,CHN,I,1,1,1,USD,1\r\n"
        with open(os.path.join(root, name), "wb") as f:
            f.write(body.encode("latin-1"))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "700")
    try:
        split = sorted(tuple(r) for r in read_import_csv_lines(spark, root).collect())
        assert spark.read.text(root).rdd.getNumPartitions() > 2
    finally:
        spark.conf.set(key, before)
    whole = sorted(tuple(r) for r in read_import_csv(spark, root).collect())
    assert split == whole and len(whole) == 120


def test_files_after_the_first_records_are_not_parsed(spark, mid_dir, monkeypatch):
    from dutyflow.sources import entry_files as EF
    from dutyflow.sources import first_records as FR
    from dutyflow.sources.tables import read_table

    files = read_table(spark, mid_dir, "entry_files")
    order = sorted((r.file_id, r.record_no) for r in EF.ingest_entry_files(files).select("file_id", "record_no").collect())
    ids = sorted(r.file_id for r in files.select("file_id").collect())
    parsed = []

    def ingest(part, encoding):
        parsed.extend(r.file_id for r in part.select("file_id").collect())
        return EF.ingest_entry_files(part, encoding)

    monkeypatch.setattr(FR, "ingest_entry_files", ingest)
    for n, most in ((len(order) // 4, len(ids) - 1), (len(order), len(ids)), (10 * len(order), len(ids)), (0, 1)):
        parsed.clear()
        got = FR.first_records(files, n, files=1)
        assert sorted((r.file_id, r.record_no) for r in got.select("file_id", "record_no").collect()) == order[:n]
        assert len(parsed) == len(set(parsed)) and len(parsed) <= most
    assert FR.first_records(files.limit(0), 5).count() == 0
