"""Reports on the extract and the run logs against reference SQL, and on rows with known answers."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dutyflow.operators import medians
from dutyflow.plans import importers, profiling, timing, trade
from tests.compare import assert_same_rows

REPORTS = [
    (trade.continent_share_report, trade.CONTINENT_SHARE_REPORT_SQL, ["level", "continent", "countryorigin_iso3"]),
    (trade.origin_monthly_trend, trade.ORIGIN_MONTHLY_TREND_SQL, ["countryorigin_iso3", "month"]),
    (trade.chapter_duty_rates, trade.CHAPTER_DUTY_RATES_SQL, ["chapter", "countryorigin_iso3"]),
    (trade.chapter_origin_dependence, trade.CHAPTER_ORIGIN_DEPENDENCE_SQL, ["chapter"]),
    (importers.importer_name_groups, importers.IMPORTER_NAME_GROUPS_SQL, ["importer_name"]),
    (importers.importer_duty_audit, importers.IMPORTER_DUTY_AUDIT_SQL, ["importer"]),
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL, ["column_name"]),
    (profiling.suspect_value_lines, profiling.SUSPECT_VALUE_LINES_SQL, ["row_no"]),
    (timing.cast_double, timing.CAST_DOUBLE_SQL, ["run_id", "part", "position"]),
    (timing.run_slowdown_check, timing.RUN_SLOWDOWN_CHECK_SQL, ["run_id"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,key", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, small_dir, folder, job, sql, key):
    tables = os.path.join(os.path.dirname(small_dir), folder)
    assert_same_rows(job(spark, tables), sql, tables, key=key)


def test_shares_of_an_empty_extract(spark):
    lines = spark.createDataFrame([], "countryorigin_iso3 string, dutiablevaluephp double, dutiestaxes double")
    countries = spark.createDataFrame([("CHN", "China", "Asia")], "iso3 string, country_name string, continent string")
    row, = trade.share_report(lines, countries).collect()
    assert (row.level, row.lines, row.value_total, row.value_share) == ("all", 0, 0.0, None)


def test_growth_needs_the_month_before(spark):
    days = [("2018-12-31", 10.0), ("2019-01-05", 20.0), ("2019-01-06", None), ("2019-03-01", 5.0), ("2019-04-01", 0.0), ("2019-05-01", 1.0)]
    lines = spark.createDataFrame([("CHN", day, v) for day, v in days], "countryorigin_iso3 string, day string, dutiablevaluephp double")
    rows = trade.monthly_trend(lines.withColumn("entry_date", F.to_date("day"))).orderBy("month").collect()
    assert [(r.lines, r.growth, r.year_to_date) for r in rows] == [
        (1, None, 10.0), (2, 2.0, 20.0), (1, None, 25.0), (1, 0.0, 25.0), (1, None, 26.0)
    ]


CODED = "hs_code string, countryorigin_iso3 string, dutiablevaluephp double, dutiestaxes double"


def test_duty_rates_are_those_of_the_totals(spark):
    rows = [
        ("0101", "CHN", 100.0, 10.0), ("01", "CHN", 300.0, 70.0), ("0199", None, 400.0, 0.0), ("0102", "USA", 0.0, 4.0),
        ("0102", "USA", None, 5.0), ("1", "CHN", 1.0, 1.0), ("x01", "CHN", 1.0, 1.0), (None, "CHN", 1.0, 1.0), ("02", None, 1.0, 1.0),
    ]
    got = {tuple(r) for r in trade.duty_rates(spark.createDataFrame(rows, CODED)).collect()}
    assert got == {("01", "CHN", 2, 400.0, 80.0, 0.2, 0.105), ("01", "USA", 1, 0.0, 4.0, None, 0.105)}


def test_dependence_on_origins(spark):
    rows = [
        ("0101", "USA", 20.0, None), ("0102", "USA", 30.0, None), ("01", "CHN", 50.0, None), ("01", "XXX", 900.0, None),
        ("01", None, 900.0, None), ("01", "JPN", -5.0, None), ("02", "JPN", 7.0, None), ("03", "XXX", 7.0, None),
    ]
    countries = spark.createDataFrame([("CHN",), ("USA",), ("JPN",)], "iso3 string")
    got = {tuple(r) for r in trade.origin_dependence(spark.createDataFrame(rows, CODED), countries).collect()}
    assert got == {("01", 2, 100.0, "CHN", 0.5, 0.5), ("02", 1, 7.0, "JPN", 1.0, 1.0)}


def test_spellings_of_a_name(spark):
    nan = float("nan")
    rows = [
        ("Acme Corp.", 1.0), ("ACME CORP", 2.0), ("ACME CORP", nan), ("acme-corp", 4.0), ("acme-corp", None), ("Acmé Corp", 8.0),
        ("--", None), ("-", 1.0), ("", 1.0), (None, 1.0),
    ]
    got = {tuple(r) for r in importers.name_groups(spark.createDataFrame(rows, "importer_name string, dutiablevaluephp double")).collect()}
    acme = ("ACME CORP", 3, 5, 7.0)
    assert got == {
        *((name, acme[0], lines, *acme[1:]) for name, lines in (("Acme Corp.", 1), ("ACME CORP", 2), ("acme-corp", 2))),
        ("Acmé Corp", "Acmé Corp", 1, 1, 1, 8.0), ("--", "--", 1, 1, 1, 0.0), ("-", "-", 1, 1, 1, 1.0), ("", "", 1, 1, 1, 1.0),
    }


def test_duties_against_the_usual_rate(spark):
    rows = [("a", "01", 100.0, 10.0), ("A", "0102", 100.0, 20.0), ("b", "01", 200.0, 80.0), ("b", "01", 10.0, 9.0), ("b", "x", 1.0, 1.0), ("c", "02", 5.0, 0.0)]
    lines = spark.createDataFrame(rows, "importer_name string, hs_code string, dutiablevaluephp double, dutiestaxes double")
    got = {r.importer: tuple(r)[1:] for r in importers.duty_audit(lines, importers.name_groups(lines)).collect()}
    assert got["A"] == pytest.approx((2, 200.0, 30.0, 40.0, 0.75))
    assert got["b"] == pytest.approx((2, 210.0, 89.0, 42.0, 89 / 42))
    assert got["c"] == (1, 5.0, 0.0, 0.0, None)


def test_profile_of_odd_values(spark):
    nan = float("nan")
    rows = [("b", 0.0, 1), ("a", -0.0, None), ("b", nan, 1), ("a", None, 3), ("", 2.0, 3), (None, 2.0, 3)]
    found = {r.column_name: r for r in profiling.profile_columns(spark.createDataFrame(rows, "t string, d double, i int")).collect()}
    assert found["t"][1:] == (1, 3, None, None, None, 1, "a", 2)
    assert found["d"][1:] == (2, 2, 0.0, 2.0, 1.0, None, None, None)
    assert found["i"][1:] == (1, 2, 1.0, 3.0, 2.2, None, None, None)


def test_strict_numbers_end_the_job(spark, mid_dir):
    with pytest.raises(PySparkException, match="not a number"):
        timing.cast_double(spark, mid_dir, strict=True).collect()


@pytest.mark.parametrize("block", [1, 7, medians.BLOCK_ROWS])
def test_values_before_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(medians, "BLOCK_ROWS", block)
    rows = spark.range(60).select((F.col("id") % 3).alias("key"), "id", (F.col("id") * 2).alias("value"))
    for row in medians.values_before(rows, "key", ["id"], "value", 4).collect():
        assert row.before == [2 * i for i in range(row.key, row.id, 3)][-4:]


def test_lower_medians(spark):
    rows = spark.createDataFrame([("a", 3.0), ("a", 1.0), ("a", 2.0), ("a", 4.0), (None, 5.0), ("b", None)], "k string, v double")
    assert {tuple(r) for r in medians.group_medians(rows, "k", "v").collect()} == {("a", 2.0), (None, 5.0)}
