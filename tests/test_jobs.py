"""The writing jobs: outputs land where they should and read back as the queries' rows."""

from __future__ import annotations

import glob
import tempfile

import pyarrow.parquet as pq

from dutyflow import jobs
from dutyflow.plans import imports, ingest


def test_writing_jobs(spark, small_dir):
    root = tempfile.mkdtemp(prefix="jobs-test-")
    preview = jobs.write_origin_matches(spark, small_dir, f"{root}/matches").collect()
    assert [r.row_no for r in preview] == sorted(r.row_no for r in preview)
    assert spark.read.parquet(f"{root}/matches").count() == imports.origin_filter_task(spark, small_dir).count()
    first = jobs.write_value_order(spark, small_dir, f"{root}/order").collect()
    assert [r.position for r in first] == [0, 1, 2, 3, 4]
    parts = sorted(glob.glob(f"{root}/order/part-*.parquet"))
    in_file_order = [p for part in parts for p in pq.read_table(part, columns=["position"]).column(0).to_pylist()]
    assert in_file_order == list(range(len(in_file_order)))
    summary = {r.file_id: (r.records, r.loaded, r.quarantined) for r in jobs.write_ingest(spark, small_dir, f"{root}/ingest").collect()}
    want = {r.file_id: (r.records, r.loaded, r.quarantined) for r in ingest.file_ingest_summary(spark, small_dir).collect()}
    assert summary == want
    counts = {r.batch: r["count"] for r in jobs.write_sorted_batches(spark, small_dir, f"{root}/batches").collect()}
    assert sorted(counts) == [1, 2, 3, 4]
    jobs.write_timing_report(spark, small_dir, f"{root}/timing")
    jobs.write_step_durations(spark, small_dir, f"{root}/durations")
    jobs.write_country_means(spark, small_dir, f"{root}/means")
    report = jobs.write_import_report(spark, small_dir, f"{root}/report", origin="USA").collect()
    assert {r.countryorigin_iso3 for r in report if r.section == "filter"} == {"USA"}


def test_command_line(spark, small_dir):
    from dutyflow.__main__ import main

    root = tempfile.mkdtemp(prefix="cli-test-")
    main(["origin-matches", "--tables", small_dir, "--output", f"{root}/m", "--origin", "JPN"])
    assert {r.countryorigin_iso3 for r in spark.read.parquet(f"{root}/m").collect()} == {"JPN"}


def test_sorted_batches_are_in_value_order(spark, small_dir):
    import math
    import os

    root = tempfile.mkdtemp(prefix="batches-test-")
    jobs.write_sorted_batches(spark, small_dir, f"{root}/b")
    seen = 0
    for folder in sorted(glob.glob(f"{root}/b/batch=*")):
        rows = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*.parquet"))):
            t = pq.read_table(part, columns=["row_no", "dutiablevaluephp"]).to_pylist()
            rows.extend((r["dutiablevaluephp"], r["row_no"]) for r in t)
        keys = [(v is None or math.isnan(v), -(v or 0.0) if v is not None and not math.isnan(v) else 0.0, rn) for v, rn in rows]
        assert keys == sorted(keys)
        seen += len(rows)
    assert seen == spark.read.parquet(f"{small_dir}/import_entries.parquet").count()
