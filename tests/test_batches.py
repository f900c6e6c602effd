"""Contiguous batches against the reference SQL, and the edge cases of the split by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dutyflow.operators.aggregates import group_mean, mean_of_batch_means
from dutyflow.operators.ordering import sort_desc
from dutyflow.operators.rows import assign_batches, chunk_rows, filter_equals, first_n
from dutyflow.plans import batches as B
from tests.compare import assert_same_rows

CASES = [
    (B.assign_batches, B.ASSIGN_BATCHES_SQL, ["row_no"]),
    (B.batch_row_counts, B.BATCH_ROW_COUNTS_SQL, ["batch"]),
    (B.batch_origin_counts, B.BATCH_ORIGIN_COUNTS_SQL, ["batch"]),
    (B.batch_group_mean, B.BATCH_GROUP_MEAN_SQL, ["batch", "countryorigin_iso3"]),
    (B.mean_drift_by_country, B.MEAN_DRIFT_BY_COUNTRY_SQL, ["countryorigin_iso3"]),
    (B.sort_within_batches, B.SORT_WITHIN_BATCHES_SQL, ["row_no"]),
    (B.batch_top_k, B.BATCH_TOP_K_SQL, ["batch", "rank"]),
    (B.row_range, B.ROW_RANGE_SQL, ["row_no"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_against_sql(spark, folder, job, sql, key, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d, key=key, rel=1e-7)


# The ten-record example: made-up lines covering a NULL origin, a NULL value, NaN and case.
TEN = [
    (0, "CHN", 10.0),
    (1, "CHN", 30.0),
    (2, "CHN", 100.0),
    (3, "USA", 50.0),
    (4, "JPN", None),
    (5, None, 70.0),
    (6, "chn", 50.0),
    (7, "USA", float("nan")),
    (8, "CHN", 40.0),
    (9, "USA", 20.0),
]


@pytest.fixture(scope="module")
def ten(spark):
    # sparse row numbers, so that file position and row_no differ
    rows = [(r * 7 + 3, o, v) for r, o, v in TEN]
    return spark.createDataFrame(rows, "row_no long, countryorigin_iso3 string, dutiablevaluephp double").repartition(3)


def test_ten_records(ten):
    batches = {r.row_no: r.batch for r in assign_batches(ten).collect()}
    assert [batches[r * 7 + 3] for r in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 4, 4]
    assert sorted(r.row_no for r in filter_equals(ten, "countryorigin_iso3", "CHN").collect()) == [3, 10, 17, 59]
    means = {r[0]: r[1] for r in group_mean(ten, "countryorigin_iso3", "dutiablevaluephp").collect()}
    assert means == {"CHN": 45.0, "JPN": None, "USA": 35.0, "chn": 50.0}
    drift = {r[0]: r[1] for r in mean_of_batch_means(assign_batches(ten), "countryorigin_iso3", "dutiablevaluephp").collect()}
    assert drift["CHN"] == pytest.approx(160.0 / 3) and drift["USA"] == 35.0 and drift["JPN"] is None
    order = [r.row_no for r in sort_desc(ten, "dutiablevaluephp", "row_no").orderBy("position").collect()]
    assert order == [r * 7 + 3 for r in [2, 5, 3, 6, 8, 1, 9, 0, 4, 7]]
    assert sorted(r.row_no for r in chunk_rows(ten, 1).collect()) == [17, 24]
    assert sorted(r.row_no for r in first_n(ten, 4).collect()) == [3, 10, 17, 24]


def test_fewer_rows_than_batches(ten):
    three = ten.where(F.col("row_no") < 20)
    assert {r.batch for r in assign_batches(three).collect()} == {4}
    assert chunk_rows(three, 1).count() == 0
    assert chunk_rows(three, 3).count() == 3


def test_one_batch_mean_is_true_mean(ten):
    one = assign_batches(ten, batches=1)
    a = {r[0]: r[1] for r in mean_of_batch_means(one, "countryorigin_iso3", "dutiablevaluephp").collect()}
    b = {r[0]: r[1] for r in group_mean(ten, "countryorigin_iso3", "dutiablevaluephp").collect()}
    assert a == b
