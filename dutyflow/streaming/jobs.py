"""Structured Streaming versions of the jobs, restartable with no lost or repeated output.

Every job reads a streaming DataFrame (declaration lines, raw files, run logs or checkpoint
events, in arrival order), keeps its progress in a checkpoint location, and writes to an
output folder in a way that survives a stop and restart:

* stateless jobs append through the file sink, whose commit log makes each micro-batch's
  files appear exactly once;
* jobs with two outputs, or whose result is a snapshot, write each micro-batch under
  ``batch_id=<id>`` with overwrite, so a micro-batch that is run again after a failure replaces
  its own output instead of adding to it; readers take the rows (or the newest snapshot) from
  there.

Result readers turn the output folder back into the table the batch job would give.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dutyflow.functions.values import count_values, nan_as_null, value_desc
from dutyflow.plans.checkpoints import EVENT_COLUMNS
from dutyflow.plans.imports import DEFAULT_ORIGIN, PREVIEW_ROWS
from dutyflow.plans.timing import classified_runs, timing_rows
from dutyflow.sources import entry_files as EF
from dutyflow.sources.tables import ORIGIN, POSITION, VALUE

BATCH_COLUMN = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = 1) -> DataFrame:
    """A parquet folder read as a stream with exactly the columns of ``schema`` (a StructType or
    DDL string); files are taken oldest first, ``files_per_trigger`` per micro-batch, and
    ``key=value`` subfolders are listed too."""
    struct = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema
    reader = spark.readStream.schema(struct)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder).select(*struct.fieldNames())


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _snapshot_writer(output: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that writes each micro-batch's complete table as its snapshot."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, output, batch_id)

    return write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` to process everything that had arrived,
    then stop it, so that its checkpoint location is free for the next run at once."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows written by micro-batches to ``folder``, without the batch column."""
    df = spark.read.parquet(folder)
    return df.drop(BATCH_COLUMN)


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot written by the newest micro-batch of ``folder``."""
    df = spark.read.parquet(folder)
    newest = df.agg(F.max(BATCH_COLUMN)).first()[0]
    return df.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


def _previous_snapshot(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The snapshot of the newest micro-batch before ``batch_id``, or None for the first one.

    A folder that can't be read fails the batch, since going on without it would lose its rows."""
    if batch_id == 0:
        return None
    df = spark.read.parquet(folder)
    earlier = df.where(F.col(BATCH_COLUMN) < F.lit(batch_id))
    newest = earlier.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return None
    return earlier.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


# ---------------------------------------------------------------- declaration lines


def origin_matches_stream(
    lines: DataFrame, output: str, checkpoint: str, origin: str = DEFAULT_ORIGIN, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving line whose origin equals ``origin`` exactly, all of its columns,
    to ``output``."""
    matches = lines.where(F.col(ORIGIN) == F.lit(origin))
    writer = matches.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now)


def country_means_stream(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep lines and mean value per origin code up to date. The running sums live in Spark's
    state store (one entry per code, no watermark, so late lines always count); each
    micro-batch writes the complete table as a new snapshot."""
    sums = lines.where(F.col(ORIGIN).isNotNull()).groupBy(ORIGIN).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(nan_as_null(VALUE)).alias("_sum"),
        count_values(VALUE).alias("_n"),
    )
    result = sums.select(
        ORIGIN, "lines", F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias(VALUE)
    )
    writer = result.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(output))
    return _start(writer, checkpoint, available_now)


def daily_country_means_stream(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Lines and mean value per one-day window of loaded_at and origin code.

    There is no watermark: a line arriving late still counts in its day, state keeps every day and
    origin, and each micro-batch writes the complete table as a snapshot."""
    daily = (
        lines.where(F.col(ORIGIN).isNotNull())
        .groupBy(F.window("loaded_at", "1 day").alias("w"), ORIGIN)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(nan_as_null(VALUE)).alias("_sum"), count_values(VALUE).alias("_n"))
    )
    result = daily.select(
        F.to_date("w.start").alias("day"),
        ORIGIN,
        "lines",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("mean_value"),
    )
    writer = result.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(output))
    return _start(writer, checkpoint, available_now)


def top_values_stream(
    lines: DataFrame, output: str, checkpoint: str, k: int = PREVIEW_ROWS, available_now: bool = True
) -> StreamingQuery:
    """Keep the ``k`` highest-valued lines seen so far. Each micro-batch takes its own top ``k``
    (a per-partition top-k, then a merge), combines them with the previous snapshot and writes
    the new top ``k`` as the next snapshot; a re-run micro-batch reads the same previous one."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        order = value_desc(VALUE, POSITION)
        candidates = batch.select(POSITION, ORIGIN, VALUE).orderBy(*order).limit(k)
        previous = _previous_snapshot(spark, output, batch_id)
        if previous is not None:
            candidates = candidates.unionByName(previous.select(POSITION, ORIGIN, VALUE))
        best = candidates.orderBy(*order).limit(k)
        ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        _write_batch(ranked.select("rank", POSITION, ORIGIN, VALUE), output, batch_id)

    writer = lines.writeStream.foreachBatch(update)
    return _start(writer, checkpoint, available_now)


# ---------------------------------------------------------------- raw files


def entry_file_ingest_stream(files: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving raw files once per micro-batch and write typed rows and quarantined records
    side by side (``outcome=loaded`` / ``outcome=quarantined`` under the micro-batch's folder).
    A file is parsed within one micro-batch, so its records appear together; the source's
    progress log keeps any file from being processed twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
        EF.ingest_with_outcome(batch).write.mode("overwrite").partitionBy("outcome").parquet(target)

    writer = files.writeStream.foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, output: str, outcome: str = "loaded") -> DataFrame:
    """The typed rows (``loaded``) or quarantined records (``quarantined``) written so far."""
    df = spark.read.parquet(output).where(F.col("outcome") == F.lit(outcome))
    if outcome == "loaded":
        return df.select("file_id", "record_no", *EF.ENTRY_FILE_HEADER)
    return df.select("file_id", "record_no", "raw_text", "reason")


# ---------------------------------------------------------------- run logs


def timing_report_stream(
    logs: DataFrame, rows_output: str, rejected_output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Turn arriving run logs into timing rows (``rows_output``) and list malformed ones with
    their reason (``rejected_output``). Each run depends on its own log only."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(timing_rows(batch), rows_output, batch_id)
        runs = classified_runs(batch).where(F.col("reason").isNotNull())
        has_log = F.col("log").isNotNull()
        rejected = runs.select(
            "run_id",
            "reason",
            F.when(has_log, F.size("sequential_timings")).cast("int").alias("sequential_count"),
            F.when(has_log, F.size("parallel_timings")).cast("int").alias("parallel_count"),
        )
        _write_batch(rejected, rejected_output, batch_id)

    writer = logs.writeStream.foreachBatch(write)
    return _start(writer, checkpoint, available_now)


# ---------------------------------------------------------------- checkpoint events


def checkpoint_durations_stream(events: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Step durations from events arriving out of order.

    A running aggregate keeps the events of each run, so a micro-batch touches only the runs it has events
    of and reads nothing back. It writes the durations of these runs anew, since a late event changes the
    one after it. :func:`read_corrected_durations` keeps the newest duration of each event.
    The state never expires, because events may come at any time. A run's state is one row, which suits
    runs of up to some hundred thousand events."""
    kept = F.struct("ts", *(c for c in EVENT_COLUMNS if c not in ("ts", "run_id")))
    runs = events.where(F.col("ts").isNotNull()).groupBy("run_id").agg(F.sort_array(F.collect_set(kept)).alias("events"))
    ids = F.col("events.checkpoint_id")
    once = F.filter("events", lambda event, i: F.array_position(ids, event.checkpoint_id) == i + 1)
    runs = runs.select("run_id", F.when(F.size(F.array_distinct(ids)) < F.size(ids), once).otherwise(F.col("events")).alias("events"))

    def timed(event: Column, i: Column) -> Column:
        before = F.get(F.col("events"), i - 1).ts
        return event.withField("seconds", F.timestamp_diff("MICROSECOND", before, event.ts) / F.lit(1_000_000.0))

    result = runs.select("run_id", F.inline(F.transform("events", timed))).select(*EVENT_COLUMNS, "seconds")
    return _start(result.writeStream.outputMode("update").foreachBatch(_snapshot_writer(output)), checkpoint, available_now)


def read_corrected_durations(spark: SparkSession, durations_output: str) -> DataFrame:
    """Per event, the duration from the newest micro-batch that changed it."""
    written = spark.read.parquet(durations_output)
    newest = written.groupBy("checkpoint_id").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return written.join(newest, ["checkpoint_id", BATCH_COLUMN]).drop(BATCH_COLUMN)
