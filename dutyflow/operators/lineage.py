"""Reliable materialisation and shared scratch folders.

Jobs that must read the same intermediate result twice (a sorted table and its partition
sizes, for example) cut the lineage with ``DataFrame.checkpoint()``, which writes to the
cluster's shared checkpoint folder. Recomputing a sort instead would resample its range
boundaries and could disagree with the first pass, and cached blocks vanish with a lost
executor, so neither caching nor a local checkpoint is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When none is configured and Spark runs in local mode, a fresh folder is created and set;
    on a cluster a missing setting is an error, because a machine-local folder would not be
    visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dutyflow-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame over it.

    Partitions and their order are kept, so a globally sorted input stays globally sorted."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder, for intermediate files."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint folder and read it back, so that the
    several passes of a job over an expensive input (parsed CSV, say) do not recompute it.
    Unlike a checkpoint the copy is columnar: later passes read only the columns they use."""
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
