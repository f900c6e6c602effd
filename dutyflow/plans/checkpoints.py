"""Timing events of analysis runs (``run_checkpoints``): step durations and per-run wall time.

Events can be recorded late and can repeat (a repeat is an identical row with the same
checkpoint_id). Durations follow event time ``ts``, never the recording order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.operators.windows import seconds_between, step_durations
from dutyflow.plans.timing import TIMING_ROWS_CTE, run_logs, timing_rows
from dutyflow.sources.tables import read_table

EVENT_COLUMNS = ["checkpoint_id", "run_id", "mode", "task", "worker_rank", "ts"]


def run_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_checkpoints")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per checkpoint_id with a known ``ts``. Copies collapse in a partial aggregate
    before the shuffle, so a much-repeated event costs one row per input partition."""
    return events.where(F.col("ts").isNotNull()).dropDuplicates(["checkpoint_id"])


def durations(events: DataFrame) -> DataFrame:
    """Each event with ``seconds`` since the previous event of its run in (ts, checkpoint_id)
    order; NULL for a run's first event."""
    return step_durations(distinct_events(events).select(*EVENT_COLUMNS), "run_id", "ts", "checkpoint_id")


def checkpoint_step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each step took: time since the previous checkpoint of the same run."""
    return durations(run_checkpoints(spark, tables_dir))


def checkpoint_task_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and longest duration per mode and step."""
    timed = durations(run_checkpoints(spark, tables_dir)).where(F.col("seconds").isNotNull())
    return timed.groupBy("mode", "task").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def run_wall_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: checkpoints, first and last event time, and the seconds between them."""
    events = distinct_events(run_checkpoints(spark, tables_dir))
    per_run = events.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("checkpoints"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_run.withColumn("elapsed_seconds", seconds_between("first_ts", "last_ts"))


# The coordinator's steps and the task each one ends in the log's timing table.
STEP_TASKS = {"filter": "Filter Data", "aggregate": "Aggregate Data", "sort": "Sort Data"}
# Logged seconds carry four decimals, so a step agrees when it is this close to its log line.
AGREEMENT_SECONDS = 0.0001


def checkpoint_log_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid run, mode and task: the seconds the run's log reports and the coordinator's
    step duration from the checkpoint events (time since its previous event in the same run and
    mode), their difference, and whether they agree to the log's four decimals. Runs whose
    events and log disagree point at lost, late or misattributed events."""
    coordinator = distinct_events(run_checkpoints(spark, tables_dir)).where(F.col("worker_rank") == 0)
    steps = step_durations(coordinator.select(*EVENT_COLUMNS), ["run_id", "mode"], "ts", "checkpoint_id")
    task_of = F.create_map(*[x for kv in STEP_TASKS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    event_side = steps.where(F.col("task").isin(*STEP_TASKS)).select(
        "run_id", "mode", task_of[F.col("task")].alias("task"), "checkpoint_id", F.col("seconds").alias("event_seconds")
    )
    logged = timing_rows(run_logs(spark, tables_dir)).where(F.col("task").isin(*STEP_TASKS.values()))
    log_side = logged.select(
        "run_id",
        "task",
        F.inline(
            F.array(
                F.struct(F.lit("sequential").alias("mode"), F.col("sequential_seconds").alias("log_seconds")),
                F.struct(F.lit("parallel").alias("mode"), F.col("parallel_seconds").alias("log_seconds")),
            )
        ),
    )
    joined = log_side.join(event_side, ["run_id", "mode", "task"])
    difference = F.col("event_seconds") - F.col("log_seconds")
    return joined.select(
        "run_id",
        "mode",
        "task",
        "checkpoint_id",
        "log_seconds",
        "event_seconds",
        difference.alias("difference"),
        F.coalesce(F.abs(difference) <= F.lit(AGREEMENT_SECONDS), F.lit(False)).alias("agrees"),
    )


def merge_overhead(events: DataFrame) -> DataFrame:
    """Per run and parallel task: the number of workers, when the last one finished, the seconds between
    the first and the last to finish, and the seconds that the coordinator (rank 0) finished after them.

    A rank finishes with its latest event, so repeated events change nothing. Tasks without an event of
    the coordinator or of any worker are left out."""
    parallel = events.where((F.col("mode") == "parallel") & F.col("task").isin(*STEP_TASKS) & F.col("ts").isNotNull())
    finished = parallel.groupBy("run_id", "task", "worker_rank").agg(F.max("ts").alias("ts"))
    worker_ts = F.when(F.col("worker_rank") > 0, F.col("ts"))
    ends = finished.groupBy("run_id", "task").agg(
        F.count(worker_ts).cast("int").alias("workers"),
        F.min(worker_ts).alias("first_worker_ts"),
        F.max(worker_ts).alias("last_worker_ts"),
        F.max(F.when(F.col("worker_rank") == 0, F.col("ts"))).alias("coordinator_ts"),
    )
    return ends.dropna().select(
        "run_id",
        "task",
        "workers",
        "last_worker_ts",
        seconds_between("first_worker_ts", "last_worker_ts").alias("worker_spread_seconds"),
        seconds_between("last_worker_ts", "coordinator_ts").alias("merge_seconds"),
    )


def parallel_merge_overhead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the coordinator still needed after its last worker had finished a step."""
    return merge_overhead(run_checkpoints(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_DISTINCT = """
WITH d AS (SELECT DISTINCT checkpoint_id, run_id, mode, task, worker_rank, ts
           FROM run_checkpoints WHERE ts IS NOT NULL),
durations AS (
  SELECT checkpoint_id, run_id, mode, task, worker_rank, ts,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY run_id ORDER BY ts, checkpoint_id))) / 1e6
           AS seconds
  FROM d
)
"""

CHECKPOINT_STEP_DURATIONS_SQL = _DISTINCT + "SELECT * FROM durations"

CHECKPOINT_TASK_STATS_SQL = _DISTINCT + """
SELECT mode, task, count(*) AS events, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM durations WHERE seconds IS NOT NULL GROUP BY mode, task
"""

RUN_WALL_TIMES_SQL = _DISTINCT + """
SELECT run_id, count(*) AS checkpoints, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS elapsed_seconds
FROM d GROUP BY run_id
"""

CHECKPOINT_LOG_AGREEMENT_SQL = "WITH" + TIMING_ROWS_CTE + """,
coord AS (SELECT DISTINCT checkpoint_id, run_id, mode, task, worker_rank, ts
          FROM run_checkpoints WHERE ts IS NOT NULL AND worker_rank = 0),
steps AS (
  SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY run_id, mode ORDER BY ts, checkpoint_id))) / 1e6
           AS event_seconds
  FROM coord
),
ev AS (
  SELECT run_id, mode,
         CASE task WHEN 'filter' THEN 'Filter Data' WHEN 'aggregate' THEN 'Aggregate Data' ELSE 'Sort Data' END AS task,
         checkpoint_id, event_seconds
  FROM steps WHERE task IN ('filter', 'aggregate', 'sort')
),
lg AS (
  SELECT run_id, task, 'sequential' AS mode, sequential_seconds AS log_seconds FROM timings
  UNION ALL
  SELECT run_id, task, 'parallel', parallel_seconds FROM timings
)
SELECT lg.run_id, lg.mode, lg.task, ev.checkpoint_id, lg.log_seconds, ev.event_seconds,
       ev.event_seconds - lg.log_seconds AS difference,
       coalesce(abs(ev.event_seconds - lg.log_seconds) <= 0.0001, false) AS agrees
FROM lg JOIN ev USING (run_id, mode, task)
"""

PARALLEL_MERGE_OVERHEAD_SQL = """
WITH finished AS (
  SELECT run_id, task, worker_rank, max(ts) AS ts FROM run_checkpoints
  WHERE mode = 'parallel' AND task IN ('filter', 'aggregate', 'sort') AND ts IS NOT NULL GROUP BY ALL
)
SELECT run_id, task, CAST(count(*) AS INTEGER) AS workers, max(w.ts) AS last_worker_ts,
       (epoch_us(max(w.ts)) - epoch_us(min(w.ts))) / 1e6 AS worker_spread_seconds,
       (epoch_us(any_value(c.ts)) - epoch_us(max(w.ts))) / 1e6 AS merge_seconds
FROM finished w JOIN finished c USING (run_id, task) WHERE w.worker_rank > 0 AND c.worker_rank = 0 GROUP BY ALL
"""
