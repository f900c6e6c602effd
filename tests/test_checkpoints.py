"""Step durations and wall times from checkpoint events, against the reference SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dutyflow.plans import checkpoints as C
from tests.compare import assert_same_rows

CASES = [
    (C.checkpoint_step_durations, C.CHECKPOINT_STEP_DURATIONS_SQL, ["checkpoint_id"]),
    (C.checkpoint_task_stats, C.CHECKPOINT_TASK_STATS_SQL, ["mode", "task"]),
    (C.run_wall_times, C.RUN_WALL_TIMES_SQL, ["run_id"]),
    (C.checkpoint_log_agreement, C.CHECKPOINT_LOG_AGREEMENT_SQL, ["checkpoint_id", "mode", "task"]),
    (C.parallel_merge_overhead, C.PARALLEL_MERGE_OVERHEAD_SQL, ["run_id", "task"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_against_sql(spark, folder, job, sql, key, request):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d, key=key)


def test_hand_events(spark):
    t0 = dt.datetime(2019, 1, 1, 0, 0, 0)
    s = dt.timedelta(seconds=1)
    rows = [
        (1, 10, "sequential", "start", 0, t0, t0),
        (2, 10, "sequential", "load", 0, t0 + 2 * s, t0 + 9 * s),  # recorded late
        (2, 10, "sequential", "load", 0, t0 + 2 * s, t0 + 9 * s),  # repeated
        (3, 10, "sequential", "filter", 0, t0 + 1 * s, t0 + 3 * s),  # earlier event time
        (4, 10, "sequential", "sort", 0, t0 + 2 * s, t0 + 4 * s),  # same ts as id 2
        (5, 10, "sequential", "sort", 0, None, t0 + 5 * s),  # no ts
        (6, 11, "parallel", "start", 0, t0 + 100 * s, t0 + 100 * s),
    ]
    events = spark.createDataFrame(
        rows,
        "checkpoint_id long, run_id long, mode string, task string, worker_rank int, ts timestamp_ntz, logged_at timestamp_ntz",
    )
    got = {r.checkpoint_id: r.seconds for r in C.durations(events).collect()}
    assert got == {1: None, 3: 1.0, 2: 1.0, 4: 0.0, 6: None}


def test_merge_overhead(spark):
    t0 = dt.datetime(2019, 1, 1)
    events = [
        ("sort", 0, 9), ("sort", 1, 4), ("sort", 1, 6), ("sort", 2, 7.5), ("sort", 2, 7.5), ("sort", 3, None),
        ("filter", 0, 1), ("filter", 4, 3), ("aggregate", 0, 5), ("load", 0, 1), ("load", 1, 1),
    ]
    rows = [(10, "parallel", task, rank, s and t0 + dt.timedelta(seconds=s)) for task, rank, s in events]
    rows.append((11, "parallel", "sort", 1, t0))
    given = spark.createDataFrame(rows, "run_id long, mode string, task string, worker_rank int, ts timestamp_ntz")
    got = {r.task: (r.run_id, r.workers, r.worker_spread_seconds, r.merge_seconds) for r in C.merge_overhead(given).collect()}
    assert got == {"sort": (10, 2, 1.5, 1.5), "filter": (10, 1, 0.0, -2.0)}
