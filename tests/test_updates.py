"""Cleaning the extract, merging raw files into it and storing it by month."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dutyflow.plans import cleaning
from dutyflow.sources.tables import import_entries, read_table
from tests.compare import assert_same_rows

DAY = dt.datetime(2019, 3, 5, 12)


def lines(spark, *rows):
    """Declaration lines with the given values, all others NULL."""
    columns = ["row_no", "entry_no", "item_no", "loaded_at", *rows[0][4:][::2]]
    kinds = {"row_no": "bigint", "item_no": "int", "loaded_at": "timestamp_ntz", "dutiablevaluephp": "double"}
    given = spark.createDataFrame(
        [(*row[:4], *row[5::2]) for row in rows], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)
    )
    return given


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clean_lines_match_sql(spark, small_dir, folder):
    tables = os.path.join(os.path.dirname(small_dir), folder)
    assert_same_rows(cleaning.clean_import_lines(spark, tables), cleaning.CLEAN_IMPORT_LINES_SQL, tables, key=["row_no"])


def test_repeats_are_found_before_the_clean_up(spark):
    nan = float("nan")
    given = lines(
        spark,
        (7, "E1", 1, DAY, "countryorigin_iso3", " CHN", "dutiablevaluephp", nan),
        (3, "E1", 1, DAY, "countryorigin_iso3", " CHN", "dutiablevaluephp", nan),
        (5, "E1", 1, DAY, "countryorigin_iso3", "chn", "dutiablevaluephp", nan),
        (6, "E1", 1, DAY, "countryorigin_iso3", None, "dutiablevaluephp", None),
        (9, "E1", 1, DAY, "countryorigin_iso3", None, "dutiablevaluephp", None),
    )
    assert sorted(row.row_no for row in cleaning.distinct_lines(given).collect()) == [3, 5, 6]


@pytest.mark.parametrize(
    "text,day",
    [
        ("2019-02-28", dt.date(2019, 2, 28)), ("02/28/2019", dt.date(2019, 2, 28)), ("2019-02-29", None), ("02/29/2019", None),
        ("00/00/0000", None), ("0000-01-01", None), ("0001-01-01", dt.date(1, 1, 1)), ("2019-2-8", None), ("2019-02-28 ", None),
        ("2019-02-28\n", None), ("28/02/2019", None), ("", None), (None, None), ("٢٠١٩-02-28", None),
    ],
)
def test_declared_dates(spark, text, day):
    given = spark.createDataFrame([(text,)], "text string")
    assert given.select(cleaning.declared_date(F.col("text"))).first()[0] == day


def test_country_codes(spark):
    given = spark.createDataFrame([(" chn",), ("  ",), ("",), (None,), ("XXX",), ("\tusa",), ("ñ a",)], "code string")
    got = [row[0] for row in given.select(cleaning.country_code(F.col("code"))).collect()]
    assert got == ["CHN", None, None, None, "XXX", "\tUSA", "ñ A"]
