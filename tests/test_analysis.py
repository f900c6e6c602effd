"""Counts, totals, summaries, rankings and lookups over the extract, against the reference SQL."""

from __future__ import annotations

import math

import pytest

from dutyflow.plans import analysis as A
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (A.project_columns, A.PROJECT_COLUMNS_SQL, ["row_no"]),
    (A.row_count, A.ROW_COUNT_SQL, None),
    (A.column_totals, A.COLUMN_TOTALS_SQL, None),
    (A.append_total_row, A.APPEND_TOTAL_ROW_SQL, ["position"]),
    (A.row_ordinal, A.ROW_ORDINAL_SQL, ["row_no"]),
    (A.head_n, A.HEAD_N_SQL, ["row_no"]),
    (A.top_k, A.TOP_K_SQL, ["rank"]),
    (A.format_fixed_means, A.FORMAT_FIXED_SQL, ["countryorigin_iso3"]),
    (A.country_row_counts, A.COUNTRY_ROW_COUNTS_SQL, ["countryorigin_iso3"]),
    (A.country_value_summary, A.COUNTRY_VALUE_SUMMARY_SQL, ["position"]),
    (A.top_k_per_country, A.TOP_K_PER_COUNTRY_SQL, ["countryorigin_iso3", "rank"]),
    (A.origin_sorted_matches, A.ORIGIN_SORTED_MATCHES_SQL, ["row_no"]),
    (A.port_country_means, A.PORT_COUNTRY_MEANS_SQL, ["port_code", "countryorigin_iso3"]),
    (A.entry_value_totals, A.ENTRY_VALUE_TOTALS_SQL, ["entry_no"]),
    (A.monthly_country_means, A.MONTHLY_COUNTRY_MEANS_SQL, ["month", "countryorigin_iso3"]),
    (A.importer_value_top_k, A.IMPORTER_VALUE_TOP_K_SQL, ["rank"]),
    (A.country_duties_mean, A.COUNTRY_DUTIES_MEAN_SQL, ["countryorigin_iso3"]),
    (A.origin_code_check, A.ORIGIN_CODE_CHECK_SQL, ["countryorigin_iso3"]),
    (A.country_mean_named, A.COUNTRY_MEAN_NAMED_SQL, ["countryorigin_iso3"]),
    (A.repeated_lines, A.REPEATED_LINES_SQL, ["first_row_no"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_against_sql(spark, folder, job, sql, key, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d, key=key)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_quantiles_within_rank_tolerance(spark, folder, request):
    d = request.getfixturevalue(folder)
    _, rows = duckdb_rows(
        "SELECT countryorigin_iso3, list(dutiablevaluephp ORDER BY dutiablevaluephp) FILTER "
        "(WHERE dutiablevaluephp IS NOT NULL AND NOT isnan(dutiablevaluephp)) "
        "FROM import_entries WHERE countryorigin_iso3 IS NOT NULL GROUP BY 1",
        d,
    )
    values = {k: (v or []) for k, v in rows}
    got = A.approx_country_value_quantiles(spark, d).collect()
    assert {r.countryorigin_iso3 for r in got} == set(values)
    for r in got:
        vs = values[r.countryorigin_iso3]
        m = len(vs)
        assert r.valued_lines == m
        if m == 0:
            assert r.p50 is None and r.p90 is None
            continue
        for q, got_value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got_value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * m + 1e-9, (r, q)
