"""Timing tables from the console logs of analysis runs (``run_logs``).

A log has a sequential section and, from the first line holding ``=== Parallel``, a parallel
one. Each section prints ``Task done in <seconds> seconds`` once per task (Filter Data,
Aggregate Data, Sort Data). A run is valid when its log is present, holds the marker, each
section has exactly three timings and each timing is a decimal number; valid runs give one
row per task plus a TOTAL row. Everything per run is computed from its own log row, so the
only shuffles are those of the aggregates over runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.functions.text import cast_double as to_double
from dutyflow.functions.text import extract_all, format_fixed, is_decimal_text, split_before, split_from
from dutyflow.operators.medians import median, values_before
from dutyflow.operators.ordering import top_k
from dutyflow.operators.rows import align_by_position
from dutyflow.sources.tables import read_table

PARALLEL_MARKER = "=== Parallel"
# The timing line printed after each task; the capture is the seconds as written.
TIMING_PATTERN = r"Task done in ([0-9.]+) seconds"
# The tasks, in the order each section runs them.
TASKS = ["Filter Data", "Aggregate Data", "Sort Data"]
TOTAL_TASK = "TOTAL"

REASON_NULL_LOG = "null_log"
REASON_NO_MARKER = "no_marker"
REASON_TIMING_COUNT = "timing_count"
REASON_BAD_NUMBER = "bad_number"


def run_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_logs")


def with_timing_lists(
    logs: DataFrame, log: str = "log", marker: str = PARALLEL_MARKER, pattern: str = TIMING_PATTERN
) -> DataFrame:
    """``logs`` plus has_marker, sequential_timings and parallel_timings (texts, unparsed):
    every capture of ``pattern`` before and from the first ``marker``.

    They come out of a generator, so the log is searched once however often they are used."""
    text = F.col(log)
    found = F.struct(
        (F.instr(text, marker) > 0).alias("has_marker"),
        extract_all(split_before(text, marker), pattern).alias("sequential_timings"),
        extract_all(split_from(text, marker), pattern).alias("parallel_timings"),
    )
    return logs.select("*", F.inline(F.array(found)))


def _all_decimal(timings: Column) -> Column:
    return F.forall(timings, is_decimal_text)


def invalid_reason(lists: DataFrame, log: str = "log", tasks: int = len(TASKS)) -> Column:
    """The first reason a run's log cannot give a timing table, NULL for a valid run."""
    seq, par = F.col("sequential_timings"), F.col("parallel_timings")
    n = tasks
    return (
        F.when(F.col(log).isNull(), F.lit(REASON_NULL_LOG))
        .when(~F.col("has_marker"), F.lit(REASON_NO_MARKER))
        .when((F.size(seq) != n) | (F.size(par) != n), F.lit(REASON_TIMING_COUNT))
        .when(~(_all_decimal(seq) & _all_decimal(par)), F.lit(REASON_BAD_NUMBER))
    )


def classified_runs(
    logs: DataFrame, marker: str = PARALLEL_MARKER, pattern: str = TIMING_PATTERN, tasks: int = len(TASKS)
) -> DataFrame:
    """Every run with its timing lists and ``reason`` (NULL when valid)."""
    lists = with_timing_lists(logs, "log", marker, pattern)
    return lists.withColumn("reason", invalid_reason(lists, "log", tasks))


def timing_rows(
    logs: DataFrame,
    keep: list[str] | None = None,
    tasks: list[str] | None = None,
    marker: str = PARALLEL_MARKER,
    pattern: str = TIMING_PATTERN,
) -> DataFrame:
    """For each valid run, one row per task (position 0.., the i-th timing of each section)
    and a TOTAL row with the sums. ``keep`` names run columns to carry along (such as host);
    ``tasks``, ``marker`` and ``pattern`` describe the log format."""
    names = tasks or TASKS
    valid = classified_runs(logs, marker, pattern, len(names)).where(F.col("reason").isNull())
    seconds = {
        "sequential_seconds": F.transform("sequential_timings", lambda t: t.cast("double")),
        "parallel_seconds": F.transform("parallel_timings", lambda t: t.cast("double")),
    }
    total_label = [*names, TOTAL_TASK]
    with_totals = {
        name: F.concat(values, F.array(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)))
        for name, values in seconds.items()
    }
    rows = align_by_position(valid, "task", total_label, with_totals, ["run_id", *(keep or [])])
    return rows.select("run_id", *(keep or []), F.col("position").cast("int"), "task", *seconds)


# ---------------------------------------------------------------- jobs


def log_timing_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run with a log: whether the marker occurs and the timing texts on each side of it."""
    logs = run_logs(spark, tables_dir).where(F.col("log").isNotNull())
    return with_timing_lists(logs).select("run_id", "has_marker", "sequential_timings", "parallel_timings")


def run_log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs whose logs cannot give a timing table, with the first reason and the counts."""
    runs = classified_runs(run_logs(spark, tables_dir)).where(F.col("reason").isNotNull())
    has_log = F.col("log").isNotNull()
    return runs.select(
        "run_id",
        "reason",
        F.when(has_log, F.size("sequential_timings")).cast("int").alias("sequential_count"),
        F.when(has_log, F.size("parallel_timings")).cast("int").alias("parallel_count"),
    )


def timing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid run: sequential and parallel seconds of each task, then a TOTAL row."""
    return timing_rows(run_logs(spark, tables_dir))


def formatted_timing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timing table as displayed, seconds written with four decimals."""
    rows = timing_rows(run_logs(spark, tables_dir))
    return rows.select(
        "run_id",
        "position",
        "task",
        format_fixed(F.col("sequential_seconds")).alias("sequential_seconds"),
        format_fixed(F.col("parallel_seconds")).alias("parallel_seconds"),
    )


def task_mean_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sequential and parallel seconds per task (and TOTAL) over all valid runs."""
    rows = timing_rows(run_logs(spark, tables_dir))
    return rows.groupBy("position", "task").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("sequential_seconds").alias("mean_sequential_seconds"),
        F.avg("parallel_seconds").alias("mean_parallel_seconds"),
    )


def slowest_runs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` valid runs with the largest total parallel time, ranked 1..k."""
    totals = (
        timing_rows(run_logs(spark, tables_dir), keep=["host"])
        .where(F.col("task") == TOTAL_TASK)
        .select(
            "run_id",
            "host",
            F.col("sequential_seconds").alias("sequential_total"),
            F.col("parallel_seconds").alias("parallel_total"),
        )
    )
    ranked = top_k(totals, "parallel_total", k, "run_id", "rank")
    return ranked.select("rank", "run_id", "host", "sequential_total", "parallel_total")


def host_task_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean parallel seconds per host and task over the host's valid runs."""
    rows = timing_rows(run_logs(spark, tables_dir), keep=["host"])
    return rows.groupBy("host", "position", "task").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("parallel_seconds").alias("mean_parallel_seconds")
    )


def task_speedups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid run and task: sequential seconds over parallel seconds (NULL when the parallel
    time is 0); below 1 means the parallel mode was slower."""
    rows = timing_rows(run_logs(spark, tables_dir))
    speedup = F.when(
        F.col("parallel_seconds") != 0, F.col("sequential_seconds") / F.col("parallel_seconds")
    )
    return rows.select("run_id", "position", "task", speedup.alias("speedup"))


def cast_double(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every timing text of every log with the number it writes, also of runs without a valid timing
    table. A malformed text has no number; in strict mode it ends the job."""
    lists = with_timing_lists(run_logs(spark, tables_dir).where(F.col("log").isNotNull()))
    parts = F.array(
        *(F.struct(F.lit(part).alias("part"), F.col(f"{part}_timings").alias("texts")) for part in ("sequential", "parallel"))
    )
    texts = lists.select("run_id", F.inline(parts)).select("run_id", "part", F.posexplode("texts").alias("position", "timing_text"))
    return texts.withColumn("seconds", to_double(F.col("timing_text"), strict))


def run_slowdown_check(spark: SparkSession, tables_dir: str, runs: int = 10) -> DataFrame:
    """Each valid run's parallel time against the median of the up to ``runs`` valid runs before it on the
    same host, to spot machines that became slower."""
    totals = timing_rows(run_logs(spark, tables_dir), keep=["host", "started_at"]).where(F.col("task") == TOTAL_TASK)
    totals = totals.select("run_id", "host", "started_at", F.col("parallel_seconds").alias("parallel_total"))
    compared = values_before(totals, "host", ["started_at", "run_id"], "parallel_total", runs, "earlier")
    compared = compared.withColumn("earlier_median", median(F.col("earlier")))
    return compared.select(
        *totals.columns,
        F.size("earlier").alias("earlier_runs"),
        "earlier_median",
        F.when(F.col("earlier_median") != 0, F.col("parallel_total") / F.col("earlier_median")).alias("slowdown"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_LISTS = """
lists AS (
  SELECT run_id, host, log,
         strpos(log, '=== Parallel') > 0 AS has_marker,
         regexp_extract_all(CASE WHEN strpos(log, '=== Parallel') > 0
                                 THEN substr(log, 1, strpos(log, '=== Parallel') - 1) ELSE log END,
                            'Task done in ([0-9.]+) seconds', 1) AS s,
         regexp_extract_all(CASE WHEN strpos(log, '=== Parallel') > 0
                                 THEN substr(log, strpos(log, '=== Parallel')) ELSE '' END,
                            'Task done in ([0-9.]+) seconds', 1) AS p
  FROM run_logs
)"""

_CLASSIFIED = """,
classified AS (
  SELECT *,
         CASE WHEN log IS NULL THEN 'null_log'
              WHEN NOT has_marker THEN 'no_marker'
              WHEN len(s) <> 3 OR len(p) <> 3 THEN 'timing_count'
              WHEN NOT (list_bool_and(list_transform(s || p,
                          lambda x: regexp_full_match(x, '[0-9]*\\.?[0-9]*') AND regexp_matches(x, '[0-9]'))))
                   THEN 'bad_number'
         END AS reason
  FROM lists
)"""

_REPORT = """,
timings AS (
  SELECT run_id, host, CAST(t.pos AS INTEGER) AS position, t.task,
         CAST(t.sv AS DOUBLE) AS sequential_seconds, CAST(t.pv AS DOUBLE) AS parallel_seconds
  FROM classified,
       (SELECT 0 AS pos, 'Filter Data' AS task, s[1] AS sv, p[1] AS pv
        UNION ALL SELECT 1, 'Aggregate Data', s[2], p[2]
        UNION ALL SELECT 2, 'Sort Data', s[3], p[3]) AS t
  WHERE reason IS NULL
),
report AS (
  SELECT run_id, host, position, task, sequential_seconds, parallel_seconds FROM timings
  UNION ALL
  SELECT run_id, host, 3, 'TOTAL', sum(sequential_seconds), sum(parallel_seconds)
  FROM timings GROUP BY run_id, host
)
"""

_LISTS_CTE = _LISTS + _CLASSIFIED + _REPORT
# The CTEs lists, classified, timings (the task rows) and report (with TOTAL), for other SQL.
TIMING_ROWS_CTE = _LISTS_CTE

LOG_TIMING_LISTS_SQL = "WITH" + _LISTS + """
SELECT run_id, has_marker, s AS sequential_timings, p AS parallel_timings FROM lists WHERE log IS NOT NULL
"""

RUN_LOG_VALIDATION_SQL = "WITH" + _LISTS_CTE + """
SELECT run_id, reason,
       CASE WHEN log IS NOT NULL THEN CAST(len(s) AS INTEGER) END AS sequential_count,
       CASE WHEN log IS NOT NULL THEN CAST(len(p) AS INTEGER) END AS parallel_count
FROM classified WHERE reason IS NOT NULL
"""

TIMING_REPORT_SQL = "WITH" + _LISTS_CTE + """
SELECT run_id, position, task, sequential_seconds, parallel_seconds FROM report
"""

FORMATTED_TIMING_REPORT_SQL = "WITH" + _LISTS_CTE + """
SELECT run_id, position, task, printf('%.4f', sequential_seconds) AS sequential_seconds,
       printf('%.4f', parallel_seconds) AS parallel_seconds
FROM report
"""

TASK_MEAN_SECONDS_SQL = "WITH" + _LISTS_CTE + """
SELECT position, task, count(*) AS runs, avg(sequential_seconds) AS mean_sequential_seconds,
       avg(parallel_seconds) AS mean_parallel_seconds
FROM report GROUP BY position, task
"""

SLOWEST_RUNS_SQL = "WITH" + _LISTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY parallel_seconds DESC, run_id) AS INTEGER) AS rank,
       run_id, host, sequential_seconds AS sequential_total, parallel_seconds AS parallel_total
FROM report WHERE task = 'TOTAL'
ORDER BY parallel_seconds DESC, run_id LIMIT 10
"""

HOST_TASK_MEANS_SQL = "WITH" + _LISTS_CTE + """
SELECT host, position, task, count(*) AS runs, avg(parallel_seconds) AS mean_parallel_seconds
FROM report GROUP BY host, position, task
"""

TASK_SPEEDUPS_SQL = "WITH" + _LISTS_CTE + """
SELECT run_id, position, task,
       CASE WHEN parallel_seconds <> 0 THEN sequential_seconds / parallel_seconds END AS speedup
FROM report
"""

CAST_DOUBLE_SQL = "WITH" + _LISTS + """,
texts AS (
  SELECT run_id, 'sequential' AS part, s AS list FROM lists UNION ALL SELECT run_id, 'parallel', p FROM lists
),
placed AS (SELECT run_id, part, list, unnest(range(len(list))) AS position FROM texts)
SELECT run_id, part, CAST(position AS INTEGER) AS position, list[position + 1] AS timing_text,
       TRY_CAST(list[position + 1] AS DOUBLE) AS seconds
FROM placed
"""

RUN_SLOWDOWN_CHECK_SQL = "WITH" + _LISTS_CTE + """,
runs AS (
  SELECT run_id, report.host, started_at, parallel_seconds AS parallel_total,
         list(parallel_seconds) OVER (PARTITION BY report.host ORDER BY started_at, run_id
                                      ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS earlier
  FROM report JOIN run_logs USING (run_id) WHERE task = 'TOTAL'
)
SELECT run_id, host, started_at, parallel_total, CAST(coalesce(len(earlier), 0) AS INTEGER) AS earlier_runs,
       list_median(earlier) AS earlier_median, parallel_total / nullif(list_median(earlier), 0) AS slowdown
FROM runs
"""
