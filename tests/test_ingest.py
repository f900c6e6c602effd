"""Raw CSV ingestion checked against a plain-Python reading of the same bytes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dutyflow.plans import ingest as J
from dutyflow.sources import entry_files as EF
from tests.plain_csv import ingest_rows, scan_rows

HEADER = ",".join(EF.ENTRY_FILE_HEADER)


def _files(df):
    return [(r.file_id, bytes(r.body)) for r in df.select("file_id", "body").collect()]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _rows_equal(got, want):
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=lambda r: (r[0], r[1])), sorted(want, key=lambda r: (r[0], r[1]))):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)


# Made-up raw files for the test: line endings, blank lines, quoting, Latin-1 letters, missing
# tokens, long and short records, a thousands separator, header-only, bad header, empty body.
DIRTY_FILES = [
    (
        1,
        (
            HEADER + "\r\n"
            'E1,1,2019-01-02,P01,8471.30.00,PI\xd1A,CHN,CHN,Imp A,10.5,1.25,3,USD,51.2\r\n'
            "\r\n"
            'E1,2,2019-01-03,P01,0101,"12"" pipe, steel",NA,CHN,"Imp, B",NaN,,N/A,USD,51.2\r\n'
            'E2,1,01/04/2019,P02A,0202,"two\nlines", CHN,chn,Imp C,7,-1e3,+.5,EUR,1.\r\n'
            'E3,1,2019-01-05,P03,0303,x,USA,USA,Imp D,"1,234.50",1,1,USD,1\r\n'
            "E4,1,2019-01-06,P03,0303,x,USA,USA,Imp D,5,1,1,USD,1,EXTRA\r\n"
            "E5,1.0,2019-01-06,P03,0303,x,USA,USA,Imp D,5,1,1,USD,1\r\n"
            "E6,2,2019-01-07,P04,0404,short,JPN"
        ).encode("latin-1"),
    ),
    (2, (HEADER + "\n").encode("latin-1")),
    (3, ("wrong,header\nE7,1,2019-01-08,P05,1,x,CHN,CHN,I,1,1,1,USD,1\n").encode("latin-1")),
    (4, b""),
    (5, (HEADER + "\n\n\nE8,1,,,,,,,,,,,,\n\n").encode("latin-1")),
]


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame(
        [(fid, f"f{fid}.csv", body) for fid, body in DIRTY_FILES], "file_id bigint, file_name string, body binary"
    )


def test_dirty_scan_matches_python_csv(dirty):
    got = [tuple(r) for r in EF.csv_scan(dirty).collect()]
    _rows_equal(got, scan_rows(DIRTY_FILES))


def test_dirty_ingest_and_quarantine(dirty):
    rows, summary = ingest_rows(DIRTY_FILES)
    got = [tuple(r) for r in EF.ingest_entry_files(dirty).collect()]
    _rows_equal(got, rows)
    by_id = {r.record_no: r for r in EF.ingest_entry_files(dirty).where("file_id = 1").collect()}
    assert by_id[0].goods_description == "PI\xd1A"
    assert by_id[1].goods_description == '12" pipe, steel' and by_id[1].countryorigin_iso3 is None
    assert by_id[2].goods_description == "two\nlines" and by_id[2].countryorigin_iso3 == " CHN"
    assert by_id[6].countryexport_iso3 is None and by_id[6].countryorigin_iso3 == "JPN"
    reasons = {(r.file_id, r.record_no): r.reason for r in EF.quarantined_records(dirty).collect()}
    assert reasons == {
        (1, 3): "bad_dutiablevaluephp",
        (1, 4): "too_many_fields",
        (1, 5): "bad_item_no",
        (3, -1): "bad_header",
        (3, 0): "bad_header",
    }
    got_summary = {r.file_id: (r.records, r.loaded, r.quarantined) for r in EF.file_ingest_summary(dirty).collect()}
    assert got_summary == {k: (v[0], v[1], v[0] - v[1]) for k, v in summary.items()}
    assert got_summary[2] == (0, 0, 0) and got_summary[4] == (0, 0, 0)


def test_dirty_types(dirty):
    types = {r.column_name: r.inferred_type for r in EF.infer_types(EF.normalize_missing(EF.csv_scan(dirty))).collect()}
    assert types["item_no"] == "double"  # "1.0" is a decimal, not an integer
    assert types["dutiablevaluephp"] == "string"  # '1,234.50'
    assert types["dutiestaxes"] == "double"
    assert types["gross_mass_kg"] == "double"
    assert types["entry_date"] == "string"
    assert len(types) == 14


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_generated_files(spark, folder, request):
    d = request.getfixturevalue(folder)
    files = _files(J.entry_files(spark, d))
    _rows_equal([tuple(r) for r in J.csv_scan(spark, d).collect()], scan_rows(files))
    rows, summary = ingest_rows(files)
    _rows_equal([tuple(r) for r in J.ingest_entry_files(spark, d).collect()], rows)
    got = {r.file_id: (r.records, r.loaded) for r in J.file_ingest_summary(spark, d).collect()}
    assert got == summary


def test_first_n_and_report(spark, mid_dir):
    files = _files(J.entry_files(spark, mid_dir))
    rows, _ = ingest_rows(files)
    rows.sort(key=lambda r: (r[0], r[1]))
    cut = 1000
    got = [tuple(r) for r in J.first_records(J.entry_files(spark, mid_dir), cut).collect()]
    _rows_equal(got, rows[:cut])
    assert J.first_records(J.entry_files(spark, mid_dir), 10**9).count() == len(rows)


def test_union_all(spark, small_dir):
    df = J.union_all(spark, small_dir)
    counts = {r.source: r["count"] for r in df.groupBy("source").count().collect()}
    assert counts["entries"] == J.import_entries(spark, small_dir).count()
    assert counts["files"] == J.ingest_entry_files(spark, small_dir).count()
    assert df.schema["item_no"].dataType.simpleString() == "bigint"
    assert df.where(F.col("source") == "files").where(F.col("row_no").isNotNull()).count() == 0


def _python_type(values):
    import re

    present = [v for v in values if v is not None]
    if not present:
        return "double"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in present):
        return "bigint"
    if all(re.fullmatch(r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))", v) for v in present):
        return "double"
    if all(v.lower() in ("true", "false") for v in present):
        return "boolean"
    return "string"


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_missing_and_types_brute_force(spark, folder, request):
    from dutyflow.functions.missing import MISSING_TOKENS

    d = request.getfixturevalue(folder)
    files = _files(J.entry_files(spark, d))
    rows = scan_rows(files)
    cleaned = [tuple(None if (v is None or v in MISSING_TOKENS) else v for v in r[2:]) for r in rows]
    def order(r):
        return tuple((v is None, v or "") for v in r)

    got = sorted((tuple(r)[2:] for r in J.normalize_missing(spark, d).collect()), key=order)
    assert got == sorted(cleaned, key=order)
    types = {r.column_name: r.inferred_type for r in J.infer_types(spark, d).collect()}
    want = {name: _python_type([r[i] for r in cleaned]) for i, name in enumerate(EF.ENTRY_FILE_HEADER)}
    assert types == want


def test_csv_report_brute_force(spark, mid_dir):
    files = _files(J.entry_files(spark, mid_dir))
    rows, _ = ingest_rows(files)
    rows.sort(key=lambda r: (r[0], r[1]))
    first = rows[:100_000]
    origin_at, value_at = 2 + EF.ENTRY_FILE_HEADER.index("countryorigin_iso3"), 2 + EF.ENTRY_FILE_HEADER.index("dutiablevaluephp")

    def v(r):
        x = r[value_at]
        return None if x is None or math.isnan(x) else x

    want = []
    matches = [r for r in first if r[origin_at] == "CHN"][:5]
    want += [("filter", i, r[0], r[1], r[origin_at]) for i, r in enumerate(matches)]
    codes = sorted({r[origin_at] for r in first if r[origin_at] is not None}, key=lambda s: s.encode("utf-8"))
    want += [("aggregate", i, None, None, c) for i, c in enumerate(codes)]
    best = sorted(first, key=lambda r: (v(r) is None, -(v(r) or 0.0), r[0], r[1]))[:5]
    want += [("sort", i, r[0], r[1], r[origin_at]) for i, r in enumerate(best)]
    got = [
        (r.section, r.position, r.file_id, r.record_no, r.countryorigin_iso3)
        for r in J.csv_import_report(spark, mid_dir).collect()
    ]
    assert sorted(got, key=str) == sorted(want, key=str)
    means = {r.countryorigin_iso3: r.dutiablevaluephp for r in J.csv_import_report(spark, mid_dir).where("section = 'aggregate'").collect()}
    for c in codes:
        vals = [v(r) for r in first if r[origin_at] == c and v(r) is not None]
        if vals:
            assert means[c] == pytest.approx(sum(vals) / len(vals), rel=1e-9)
        else:
            assert means[c] is None


def test_spread_files_only_when_splits_are_few(spark):
    many = spark.createDataFrame([(i, f"f{i}", b"") for i in range(64)], "file_id bigint, file_name string, body binary")
    many = many.repartition(spark.sparkContext.defaultParallelism * 2)
    assert EF.spread_files(many) is many
    one = many.coalesce(1)
    spread = EF.spread_files(one)
    assert spread is not one and spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def _bodies(spark, *texts):
    rows = [(i, f"f{i}.csv", bytearray(text.encode("latin-1"))) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, body binary")


def test_stray_quotes_lose_no_record(spark):
    # made-up records with quotes in the middle of fields
    text = EF.HEADER_TEXT + '\nE1,1,,,,12" pipe\nE2,2,,,,"a ""b"" c"d"e,x\nE3,3,,,,x"y,"p,q\nr"\n'
    files = _bodies(spark, text)
    got = sorted(tuple(r) for r in EF.csv_scan(files).collect())
    assert len(got) == 3 and got == sorted(scan_rows([(0, text.encode("latin-1"))]))


def test_every_line_is_loaded_or_quarantined(spark):
    good = EF.HEADER_TEXT + "\n\nE1,1\n"
    files = _bodies(spark, good, "E2,2\nE3,3\n", "wrong,header", EF.HEADER_TEXT, "", EF.HEADER_TEXT + '\n"E4","4\n"\n')
    assert [(r.file_id, r.record_no) for r in EF.ingest_entry_files(files).collect()] == [(0, 0)]
    aside = {(r.file_id, r.record_no, r.raw_text, r.reason) for r in EF.quarantined_records(files).collect()}
    assert aside == {
        (1, -1, "E2,2", "bad_header"), (1, 0, "E3,3", "bad_header"), (2, -1, "wrong,header", "bad_header"), (5, 0, '"E4","4\n"', "bad_item_no"),
    }
    summary = {r.file_id: (r.records, r.loaded, r.quarantined) for r in EF.file_ingest_summary(files).collect()}
    assert summary == {0: (1, 1, 0), 1: (1, 0, 1), 2: (0, 0, 0), 3: (0, 0, 0), 4: (0, 0, 0), 5: (1, 0, 1)}


def test_a_number_with_a_line_break_is_text(spark):
    rows = spark.createDataFrame([("1\n", "1")], "a string, b string")
    assert {r.column_name: r.inferred_type for r in EF.infer_types(rows, ["a", "b"]).collect()} == {"a": "string", "b": "bigint"}


def test_numbers_too_large_for_bigint_are_kept(spark):
    rows = spark.createDataFrame([("9223372036854775807", "9223372036854775808"), (None, "-1")], "a string, b string")
    typed = EF.apply_inferred_types(rows, EF.infer_types(rows, ["a", "b"]))
    assert dict(typed.dtypes) == {"a": "bigint", "b": "string"}
    assert {tuple(r) for r in typed.collect()} == {(2**63 - 1, "9223372036854775808"), (None, "-1")}


def test_rows_do_not_carry_their_file(spark):
    plan = EF.ingest_entry_files(_bodies(spark, EF.HEADER_TEXT))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate posexplode" in plan
    above = plan[: plan.index("Generate posexplode")]
    assert "body" not in above and "_text" not in above.replace("raw_text", "")
