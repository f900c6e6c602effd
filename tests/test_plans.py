"""Plan shapes that keep the jobs efficient at scale, and a hot key spread over many tasks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dutyflow.functions.values import value_desc
from dutyflow.operators.windows import step_durations
from dutyflow.plans import analysis, batches, checkpoints, imports, timing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_origin_filter_reaches_the_scan(spark, small_dir):
    text = plan(imports.origin_filter_task(spark, small_dir))
    assert "EqualTo(countryorigin_iso3,CHN)" in text
    assert "Exchange" not in text


def test_mean_reads_two_columns_and_aggregates_partially(spark, small_dir):
    text = plan(imports.country_mean_task(spark, small_dir))
    assert "ReadSchema: struct<countryorigin_iso3:string,dutiablevaluephp:double>" in text
    assert text.count("HashAggregate") >= 2


def test_top_k_takes_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(analysis.top_k(spark, small_dir))
    assert "TakeOrderedAndProject" in plan(analysis.importer_value_top_k(spark, small_dir))


@pytest.mark.parametrize("job", [analysis.top_k_per_country, batches.batch_top_k])
def test_group_top_k_limits_before_the_shuffle(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize(
    "job",
    [
        imports.import_report,
        imports.chunked_import_report,
        imports.value_sort_task,
        timing.timing_report,
        checkpoints.checkpoint_step_durations,
        batches.sort_within_batches,
        analysis.country_value_summary,
    ],
)
def test_no_python_in_query_plans(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


@pytest.fixture
def uncoalesced(spark):
    """Adaptive execution would merge these few thousand rows into one partition; switch that
    off to see how the range sort itself divides the rows."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def test_hot_key_is_spread_by_the_range_sort(uncoalesced):
    spark = uncoalesced
    # one run holds a third of all events
    base = dt.datetime(2019, 1, 1)
    rows = [(i, 0 if i % 3 == 0 else i, base + dt.timedelta(seconds=i)) for i in range(3000)]
    events = spark.createDataFrame(rows, "checkpoint_id long, run_id long, ts timestamp_ntz").repartition(6)
    ordered = events.orderBy("run_id", "ts", "checkpoint_id").checkpoint(eager=True)
    sizes = [r["count"] for r in ordered.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 1000  # the hot run's 1000 events do not land in one task
    got = {r.checkpoint_id: r.seconds for r in step_durations(events, "run_id", "ts", "checkpoint_id").collect()}
    hot = sorted(i for i in range(3000) if i % 3 == 0)
    assert got[hot[0]] is None and all(got[i] == 3.0 for i in hot[1:])
    assert all(got[i] is None for i in range(3000) if i % 3 != 0)


def test_value_order_spreads_equal_values(uncoalesced):
    spark = uncoalesced
    # a third of the lines share one value, a third have none
    rows = [(i, 7.0 if i % 3 == 0 else (None if i % 3 == 1 else float(i))) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_no long, dutiablevaluephp double").repartition(6)
    ordered = df.orderBy(*value_desc("dutiablevaluephp")).checkpoint(eager=True)
    sizes = [r["count"] for r in ordered.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 1000
