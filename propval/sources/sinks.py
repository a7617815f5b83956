"""Writers of result tables: prediction files, geocode tables and run logs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("logged_at", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("predictors", T.ArrayType(T.StringType())),
        T.StructField("train_rmse", T.DoubleType()),
        T.StructField("holdout_rmse", T.DoubleType()),
    ]
)


def write_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> None:
    """Write ``df`` to ``path``; CSV files get a header row."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def append_run_log(spark: SparkSession, path: str, rows: list[dict]) -> DataFrame:
    """Append run-log rows (one per evaluated configuration) to the Parquet log at ``path``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).isoformat(timespec="seconds")
    records = [
        (
            stamp,
            r.get("model", "random_forest"),
            r["label"],
            {k: str(v) for k, v in r.get("params", {}).items()},
            list(r.get("predictors", [])),
            r.get("train_rmse"),
            r.get("holdout_rmse"),
        )
        for r in rows
    ]
    df = spark.createDataFrame(records, RUN_LOG_SCHEMA)
    df.write.mode("append").parquet(path)
    return df


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    ``propval.output.dir`` when set, else a ``propval-output`` folder under the
    cluster's ``spark.checkpoint.dir``, else under the SQL warehouse folder.
    """
    explicit = spark.conf.get("propval.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/propval-output"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/propval-output"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output of ``name`` (never reused, so nothing is overwritten)."""
    import uuid

    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"
