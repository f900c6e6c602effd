"""Timing tables from run logs: the reference SQL on the generated logs, and hand-written logs."""

from __future__ import annotations

import pytest

from dutyflow.plans import timing as T
from tests.compare import assert_same_rows

CASES = [
    (T.log_timing_lists, T.LOG_TIMING_LISTS_SQL, ["run_id"]),
    (T.run_log_validation, T.RUN_LOG_VALIDATION_SQL, ["run_id"]),
    (T.timing_report, T.TIMING_REPORT_SQL, ["run_id", "position"]),
    (T.formatted_timing_report, T.FORMATTED_TIMING_REPORT_SQL, ["run_id", "position"]),
    (T.task_mean_seconds, T.TASK_MEAN_SECONDS_SQL, ["position"]),
    (T.slowest_runs, T.SLOWEST_RUNS_SQL, ["rank"]),
    (T.host_task_means, T.HOST_TASK_MEANS_SQL, ["host", "position"]),
    (T.task_speedups, T.TASK_SPEEDUPS_SQL, ["run_id", "position"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_against_sql(spark, folder, job, sql, key, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d, key=key)


# A run log in the printed format, with the published timings; made up for the test.
PUBLISHED = (
    "DataFrame created in 0.7000 seconds.\n"
    "=== Sequential Processing ===\n"
    "> Task done in 1.4150 seconds.\n"
    "> Task done in 0.0275 seconds.\n"
    "> Task done in 0.0588 seconds.\n"
    "=== Parallel Processing ===\n"
    "Processor 1 has done Task 1\n"
    "> Task done in 0.0939 seconds.\n"
    "> Task done in 0.0030 seconds.\n"
    "> Task done in 0.3165 seconds.\n"
)


def _logs(spark, logs):
    return spark.createDataFrame(
        [(i, "node-t", "2019-01-01 00:00:00", log) for i, log in enumerate(logs)],
        "run_id bigint, host string, started_at string, log string",
    )


def test_published_totals(spark):
    rows = T.timing_rows(_logs(spark, [PUBLISHED, PUBLISHED.replace("\n", "\r\n")])).orderBy("run_id", "position").collect()
    assert [r.task for r in rows[:4]] == ["Filter Data", "Aggregate Data", "Sort Data", "TOTAL"]
    for base in (0, 4):
        assert rows[base + 3].sequential_seconds == pytest.approx(1.5013)
        assert rows[base + 3].parallel_seconds == pytest.approx(0.4134)


def test_invalid_logs(spark):
    logs = [
        PUBLISHED.replace("=== Parallel", "=== Paralel"),
        PUBLISHED.replace("0.0275", "0.0275 seconds.\n> Task done in 0.0001"),
        PUBLISHED.replace("0.0939", "1.2.3"),
        None,
        "",
        PUBLISHED.replace("0.3165", "..."),
    ]
    df = T.classified_runs(_logs(spark, logs))
    reasons = {r.run_id: r.reason for r in df.collect()}
    assert reasons == {
        0: "no_marker",
        1: "timing_count",
        2: "bad_number",
        3: "null_log",
        4: "no_marker",
        5: "bad_number",
    }
    assert T.timing_rows(_logs(spark, logs)).count() == 0
