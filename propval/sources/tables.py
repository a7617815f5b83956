"""Readers of the input tables with declared schemas.

Every reader applies the declared schema, turns floating NaN into NULL (Spark
orders NaN above every number, pandas-style sources use it for missing) and
checks that the stored file agrees with the declared schema before reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propval.session import fitted
from propval.sources.schema import LISTING_SCHEMA, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table disagrees with its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column."""
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def validate_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise when a declared column is missing or has another type in ``stored``."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read ``path`` with ``schema``; Parquet files are validated against it first.

    CSV input is read with a header, quoted multi-line fields and ``nullValue``
    from ``options``; its values are parsed into the declared types.
    """
    if fmt == "parquet":
        validate_schema(spark.read.parquet(path).schema, schema, path)
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        opts = {"header": "true", "multiLine": "true", "escape": '"', "mode": "PERMISSIVE"}
        opts.update(options or {})
        df = spark.read.schema(schema).options(**opts).csv(path)
    elif fmt == "json":
        df = spark.read.schema(schema).options(**(options or {})).json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return nan_to_null(df.select([f.name for f in schema.fields]))


def read_listings(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Listings (train or score) with the declared listing schema."""
    return read_declared(spark, path, LISTING_SCHEMA, fmt, options)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables stored as Parquet under ``base_dir``."""
    return read_declared(spark, table_path(base_dir, name), SCHEMAS[name])


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings")


def score_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_listings")


def fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fx_rates")


def zone_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "zone_shapes")


def geocodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "geocodes")


def listing_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_patches")


def peer_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "peer_predictions")


def load_listings(train: DataFrame, score: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Union train and score listings with a ``role`` column and split off bad ids.

    Returns ``(accepted, quarantined)``.  A row goes to quarantine when its id
    is null or occurs more than once across both tables (all copies go).  The
    repeated ids are found with one aggregate on ``id`` alone, which Spark
    combines map-side, and removed with an anti join.  They are few as a rule and then
    broadcast, so that the wide rows stay where they are.
    """
    both = train.withColumn("role", F.lit("train")).unionByName(score.withColumn("role", F.lit("score")))
    repeated = fitted(both.where(F.col("id").isNotNull()).groupBy("id").count().where("count > 1").select("id"))
    accepted = both.where(F.col("id").isNotNull()).join(repeated, "id", "left_anti")
    quarantined = both.where(F.col("id").isNull()).unionByName(both.join(repeated, "id", "left_semi"))
    cols = ["id", "role"] + [c for c in LISTING_SCHEMA.fieldNames() if c != "id"]
    return accepted.select(cols), quarantined.select(cols)
