"""The three tasks and the reports, checked against the reference SQL on the generated tables."""

from __future__ import annotations

import pytest

from dutyflow.plans import imports as P
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_origin_filter(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(P.origin_filter_task(spark, d), P.ORIGIN_MATCHES_SQL, d, key=["row_no"])


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_country_means(spark, folder, request):
    d = request.getfixturevalue(folder)
    df = P.country_mean_task(spark, d)
    assert_same_rows(df, P.COUNTRY_MEANS_SQL, d, key=["countryorigin_iso3"])
    keys = [r[0] for r in df.collect()]
    assert keys == sorted(keys, key=lambda s: s.encode())


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_value_sort(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(P.value_sort_task(spark, d), P.VALUE_ORDER_SQL, d, key=["row_no"])


@pytest.mark.parametrize(
    "job,sql",
    [
        (P.import_report, P.IMPORT_REPORT_SQL),
        (P.chunked_import_report, P.CHUNKED_IMPORT_REPORT_SQL),
        (P.first_n_import_report, P.FIRST_N_IMPORT_REPORT_SQL),
        (P.first_n_chunked_report, P.FIRST_N_CHUNKED_REPORT_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reports(spark, folder, job, sql, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d, key=["section", "position"])
