"""Session helpers: lineage cutting and size-checked broadcasts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived lookup may have to be broadcast.
BROADCAST_MAX_ROWS = 200_000


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder.

    Long chains of aggregate-and-join-back steps repeat their input plan; a
    reliable checkpoint keeps the plan short and survives executor loss.
    Without a configured checkpoint folder the frame is persisted instead
    (memory and disk); lost blocks are then recomputed from the lineage.
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    # Writing a reliable checkpoint runs a second job over the same rows; caching them
    # for its duration keeps that job from recomputing the whole plan.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only when it provably has at most ``max_rows`` rows.

    The rows are counted where they are, so only counts are moved; larger inputs
    are returned as they are and joined by a shuffle (AQE may still convert
    them at run time from measured sizes).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def fitted(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Persist a small fitted statistics table and broadcast it when bounded."""
    df = df.persist()
    return bounded_broadcast(df, max_rows)
