"""Continuous repost deduplication of arriving train listings.

Listings land as files in a folder and are read with Structured Streaming.
Each micro-batch is handled by ``foreachBatch`` in two idempotent writes:

1. The batch is reduced to one row per (start_date, end_date, title,
   description) -- the latest by (start_date, id) -- and written to a
   posting log partitioned by ``(bucket, batch_id)``, where ``bucket`` is a
   hash of the two texts.  A replayed batch id overwrites its own partition,
   so a restart after a failure never counts rows twice.
2. The survivors of every bucket the batch touched are recomputed from the
   whole log of that bucket (partition pruning reads nothing else) and
   written over those bucket partitions of the result table.

All copies of one text share a bucket, so each bucket holds complete text
groups and the result table, read whole, equals the batch deduplication of
everything that has arrived, whatever the arrival order or chunking.  Late
rows (older start dates) are simply more log rows and are counted.  Progress
(which files were read) lives in the streaming checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propval.operators.dedupe import POSTING_COLUMNS, TEXT_KEYS, dedupe_postings
from propval.sources.schema import LISTING_SCHEMA

RESULT_COLUMNS = ("id", "start_date", "title", "description", "price", "n_postings")
POSTING_KEYS = ("start_date", "end_date", *TEXT_KEYS)


def text_bucket(buckets: int) -> F.Column:
    """Bucket of a text group: a hash of title and description (NULLs included)."""
    return F.pmod(F.xxhash64(F.col("title"), F.col("description")), F.lit(buckets)).cast("int")


def reduce_postings(df: DataFrame) -> DataFrame:
    """One row per (start_date, end_date, title, description): the latest by (start_date, id)."""
    others = [c for c in df.columns if c not in POSTING_KEYS]
    latest = df.groupBy(*POSTING_KEYS).agg(F.max_by(F.struct(*others), "id").alias("_r"))
    return latest.select(*POSTING_KEYS, "_r.*").select(*df.columns)


def _overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions present in ``df``, whose rows are dealt by ``partition_by`` already."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


class DedupeSink:
    """``foreachBatch`` handler that maintains the posting log and the survivor table."""

    def __init__(self, log_path: str, result_path: str, buckets: int = 64):
        self.log_path = log_path
        self.result_path = result_path
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reduced = reduce_postings(batch.select(*POSTING_COLUMNS)).withColumns(
            {"bucket": text_bucket(self.buckets), "batch_id": F.lit(batch_id).cast("long")}
        )
        reduced = reduced.persist()
        touched = [r["bucket"] for r in reduced.select("bucket").distinct().collect()]
        if not touched:
            reduced.unpersist()
            return
        _overwrite_partitions(reduced.repartition("bucket", "batch_id"), self.log_path, ("bucket", "batch_id"))
        reduced.unpersist()
        log = spark.read.schema(_log_schema()).parquet(self.log_path).where(F.col("bucket").isin(touched))
        # Dealt by bucket once, texts are compared and written where they are.
        dealt = log.select(*POSTING_COLUMNS, "bucket").repartition("bucket")
        survivors = dedupe_postings(dealt, dealt_by=("bucket",)).select(*RESULT_COLUMNS, "bucket")
        # A row without an id keeps every touched bucket in the write, so one that lost its last text is cleared.
        markers = spark.createDataFrame([(b,) for b in touched], "bucket int")
        rows = survivors.unionByName(markers, allowMissingColumns=True)
        _overwrite_partitions(rows, self.result_path, ("bucket",))


def _log_schema() -> T.StructType:
    return T.StructType(
        [LISTING_SCHEMA[c] for c in POSTING_COLUMNS]
        + [T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())]
    )


def start_dedupe_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
):
    """Start the deduplication stream over listing files arriving in ``landing_dir``.

    ``state_dir`` holds the streaming checkpoint, the posting log and the
    result table; restarting with the same ``state_dir`` resumes where the
    previous run stopped.  Returns the ``StreamingQuery``.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.format(fmt).load(landing_dir)
    sink = DedupeSink(f"{state_dir}/log", f"{state_dir}/result", buckets)
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def survivors(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current survivor table of a deduplication stream."""
    schema = "id long, start_date date, title string, description string, price double, n_postings long, bucket int"
    return spark.read.schema(schema).parquet(f"{state_dir}/result").where("id IS NOT NULL").select(*RESULT_COLUMNS)
