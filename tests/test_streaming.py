"""Streaming jobs stop and restart without losing or repeating output."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dutyflow.streaming import jobs as S

SCHEMA = "row_no long, countryorigin_iso3 string, dutiablevaluephp double, loaded_at timestamp_ntz"


def _lines(spark, first, count):
    base = dt.datetime(2019, 1, 1)
    rows = []
    for i in range(first, first + count):
        origin = ["CHN", "USA", "chn", None][i % 4]
        value = None if i % 7 == 0 else float("nan") if i % 11 == 0 else float(i % 13) * 10.0
        rows.append((i, origin, value, base + dt.timedelta(hours=7 * i)))
    return spark.createDataFrame(rows, SCHEMA)


def _arrive(spark, folder, part, first, count):
    _lines(spark, first, count).coalesce(1).write.parquet(f"{folder}/arrival={part:05d}")


def test_restart_resumes(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, out, progress = f"{root}/in", f"{root}/out", f"{root}/progress"
    means_out, means_progress = f"{root}/means", f"{root}/means-progress"
    top_out, top_progress = f"{root}/top", f"{root}/top-progress"
    for part in range(3):
        _arrive(spark, src, part, part * 40, 40)

    def run_all():
        lines = S.file_stream(spark, src, SCHEMA, 1)
        S.run_until_caught_up(S.origin_matches_stream(lines, out, progress))
        S.run_until_caught_up(S.country_means_stream(S.file_stream(spark, src, SCHEMA, 1), means_out, means_progress))
        S.run_until_caught_up(S.top_values_stream(S.file_stream(spark, src, SCHEMA, 1), top_out, top_progress, k=3))

    run_all()
    assert spark.read.parquet(out).count() == 30
    for part in range(3, 5):
        _arrive(spark, src, part, part * 40, 40)
    run_all()
    run_all()  # nothing new arrived: nothing is written again
    everything = _lines(spark, 0, 200)
    got = sorted(r.row_no for r in spark.read.parquet(out).collect())
    want = sorted(r.row_no for r in everything.where(F.col("countryorigin_iso3") == "CHN").collect())
    assert got == want
    means = {r.countryorigin_iso3: (r.lines, r.dutiablevaluephp) for r in S.read_latest_snapshot(spark, means_out).collect()}
    assert means["CHN"][0] == 50 and means["chn"][0] == 50 and None not in means
    top = [r.row_no for r in S.read_latest_snapshot(spark, top_out).orderBy("rank").collect()]
    values = sorted(
        ((r.dutiablevaluephp, r.row_no) for r in everything.collect() if r.dutiablevaluephp == r.dutiablevaluephp and r.dutiablevaluephp is not None),
        key=lambda x: (-x[0], x[1]),
    )
    assert top == [rn for _, rn in values[:3]]


def test_late_event_corrects_next_duration(spark):
    root = tempfile.mkdtemp(prefix="stream-events-")
    src, corrections, progress = f"{root}/in", f"{root}/durations", f"{root}/progress"
    schema = "checkpoint_id long, run_id long, mode string, task string, worker_rank int, ts timestamp_ntz, logged_at timestamp_ntz"
    t0 = dt.datetime(2019, 1, 1)
    s = dt.timedelta(seconds=1)
    first = [(1, 7, "parallel", "start", 0, t0, t0), (3, 7, "parallel", "sort", 0, t0 + 10 * s, t0 + 10 * s)]
    late = [(2, 7, "parallel", "load", 0, t0 + 4 * s, t0 + 99 * s), (2, 7, "parallel", "load", 0, t0 + 4 * s, t0 + 99 * s)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{src}/arrival=00000")
    S.run_until_caught_up(S.checkpoint_durations_stream(S.file_stream(spark, src, schema, 1), corrections, progress))
    before = {r.checkpoint_id: r.seconds for r in S.read_corrected_durations(spark, corrections).collect()}
    assert before == {1: None, 3: 10.0}
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{src}/arrival=00001")
    S.run_until_caught_up(S.checkpoint_durations_stream(S.file_stream(spark, src, schema, 1), corrections, progress))
    after = {r.checkpoint_id: r.seconds for r in S.read_corrected_durations(spark, corrections).collect()}
    assert after == {1: None, 2: 4.0, 3: 6.0}


def _forget_last_commit(progress):
    """Make it look as if the last micro-batch crashed after writing but before committing."""
    import os

    commits = sorted((int(n) for n in os.listdir(f"{progress}/commits") if n.isdigit()))
    last = commits[-1]
    os.remove(f"{progress}/commits/{last}")
    checksum = f"{progress}/commits/.{last}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)
    return last


def test_rerun_after_uncommitted_batch_repeats_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-crash-")
    src = f"{root}/in"
    for part in range(3):
        _arrive(spark, src, part, part * 40, 40)
    jobs = {
        "matches": lambda out, prog: S.origin_matches_stream(S.file_stream(spark, src, SCHEMA, 1), out, prog),
        "top": lambda out, prog: S.top_values_stream(S.file_stream(spark, src, SCHEMA, 1), out, prog, k=3),
        "means": lambda out, prog: S.country_means_stream(S.file_stream(spark, src, SCHEMA, 1), out, prog),
    }
    results = {}
    for name, start in jobs.items():
        out, prog = f"{root}/{name}", f"{root}/{name}-progress"
        S.run_until_caught_up(start(out, prog))
        _forget_last_commit(prog)
        S.run_until_caught_up(start(out, prog))  # the last micro-batch runs again
        results[name] = out
    matches = sorted(r.row_no for r in spark.read.parquet(results["matches"]).collect())
    assert matches == sorted(set(matches)) and len(matches) == 30
    top = [r.row_no for r in S.read_latest_snapshot(spark, results["top"]).orderBy("rank").collect()]
    assert len(top) == 3 and len(set(top)) == 3
    means = {r.countryorigin_iso3: r.lines for r in S.read_latest_snapshot(spark, results["means"]).collect()}
    assert means["CHN"] == 30 and means["USA"] == 30 and means["chn"] == 30


def test_an_unreadable_snapshot_fails_the_batch(spark):
    folder = tempfile.mkdtemp()
    assert S._previous_snapshot(spark, folder, 0) is None
    with pytest.raises(AnalysisException):
        S._previous_snapshot(spark, folder + "/missing", 3)


def test_durations_start_with_an_empty_arrival(spark):
    src, out, progress = (tempfile.mkdtemp() for _ in range(3))
    schema = "checkpoint_id long, run_id long, mode string, task string, worker_rank int, ts timestamp_ntz, logged_at timestamp_ntz"
    at = dt.datetime(2019, 1, 1)
    rows = [(i, 1, "sequential", "load", 0, at + dt.timedelta(seconds=3 * i), at) for i in range(3)]
    for arrived in ([], rows):
        spark.createDataFrame(arrived, schema).coalesce(1).write.mode("append").parquet(src)
        S.run_until_caught_up(S.checkpoint_durations_stream(S.file_stream(spark, src, schema, 1), out, progress))
    assert S.read_corrected_durations(spark, out).count() == 3


def test_durations_after_a_rerun_equal_the_batch_job(spark):
    from dutyflow.plans.checkpoints import durations

    src, out, progress = (tempfile.mkdtemp() for _ in range(3))
    schema = "checkpoint_id long, run_id long, mode string, task string, worker_rank int, ts timestamp_ntz, logged_at timestamp_ntz"
    at = dt.datetime(2019, 1, 1)

    def event(i):
        ts = None if i % 17 == 0 else at + dt.timedelta(microseconds=(i * 7919) % 300 * 250_001)
        return i, i % 5, "parallel", "load", i % 3, ts, at

    for arrived in ([0, 1, 2, 40, 41], [*range(3, 40), 1, 2], [*range(42, 90), 88, 5]):
        spark.createDataFrame(map(event, arrived), schema).coalesce(1).write.mode("append").parquet(src)
        S.run_until_caught_up(S.checkpoint_durations_stream(S.file_stream(spark, src, schema, 1), out, progress))
    _forget_last_commit(progress)
    S.run_until_caught_up(S.checkpoint_durations_stream(S.file_stream(spark, src, schema, 1), out, progress))
    want = durations(spark.createDataFrame(map(event, range(90)), schema))
    got = S.read_corrected_durations(spark, out).select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_durations_need_no_python_call_per_run(spark, capsys):
    src, out, progress = (tempfile.mkdtemp() for _ in range(3))
    schema = "checkpoint_id long, run_id long, mode string, task string, worker_rank int, ts timestamp_ntz, logged_at timestamp_ntz"
    at = dt.datetime(2019, 1, 1)
    rows = [(i, i // 2, "sequential", "load", 0, at + dt.timedelta(seconds=3 * i), at) for i in range(200)]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    query = S.checkpoint_durations_stream(S.file_stream(spark, src, schema, 1), out, progress)
    S.run_until_caught_up(query)
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan
    assert [r.seconds for r in S.read_corrected_durations(spark, out).orderBy("checkpoint_id").collect()] == [None, 3.0] * 100
