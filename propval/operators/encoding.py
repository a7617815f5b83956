"""Neighbourhood price-per-m2 encodings.

Statistics are fitted as one small aggregate per zone (Spark combines it
map-side, so a zone holding a large share of rows costs nothing extra) and
attached back with an equi-join; the fitted table is broadcast only when its
size is checked to be bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval.operators.clean import with_price_m2
from propval.session import fitted


def zone_stats(df: DataFrame, keys=("l3",), value: str = "price_m2") -> DataFrame:
    """Mean, sample std and count of non-NULL ``value`` per non-NULL key."""
    keys = list(keys)
    grouped = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df.na.drop(subset=keys)
    return grouped.groupBy(*keys).agg(
        F.avg(value).alias("zone_price_m2"),
        F.stddev_samp(value).alias("zone_price_m2_std"),
        F.count(value).alias("zone_n"),
    )


def attach_zone_stats(df: DataFrame, stats: DataFrame, keys=("l3",)) -> DataFrame:
    """Left-join fitted zone statistics, replacing any earlier values."""
    stat_cols = [c for c in stats.columns if c not in keys]
    base = df.drop(*[c for c in stat_cols if c in df.columns])
    return base.join(fitted(stats), list(keys), "left")


def zone_price_stats(df: DataFrame, keys=("l3",), fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``price_m2`` and its zone mean, std and count (own row included).

    ``fit_on`` gives the table the statistics are computed from (default: ``df``
    itself, the in-sample encoding).
    """
    df = with_price_m2(df)
    source = with_price_m2(fit_on) if fit_on is not None else df
    out = attach_zone_stats(df, zone_stats(source, keys), keys)
    return out.withColumn("zone_n", F.coalesce(F.col("zone_n"), F.lit(0)).cast("long"))


def apply_zone_price(score: DataFrame, train: DataFrame, keys=("l3",)) -> DataFrame:
    """Attach train zone statistics to score rows; zones with a NULL std give NULL for both."""
    stats = zone_stats(with_price_m2(train), keys).where(F.col("zone_price_m2_std").isNotNull())
    return attach_zone_stats(score, stats.drop("zone_n"), keys)


def zone_price_backoff(df: DataFrame, min_count: int = 3, fit_on: DataFrame | None = None) -> DataFrame:
    """Use ``l4`` statistics when ``l4`` has at least ``min_count`` prices, else ``l3``."""
    df = with_price_m2(df)
    source = with_price_m2(fit_on) if fit_on is not None else df
    l3 = zone_stats(source, ["l3"]).select(
        "l3", F.col("zone_price_m2").alias("_m3"), F.col("zone_price_m2_std").alias("_s3")
    )
    l4 = zone_stats(source, ["l4"]).select(
        "l4", F.col("zone_price_m2").alias("_m4"), F.col("zone_price_m2_std").alias("_s4"), F.col("zone_n").alias("_n4")
    )
    j = df.drop("zone_price_m2", "zone_price_m2_std").join(fitted(l3), "l3", "left").join(fitted(l4), "l4", "left")
    use4 = F.col("l4").isNotNull() & F.coalesce(F.col("_n4") >= min_count, F.lit(False))
    return j.withColumns(
        {
            "zone_price_m2": F.when(use4, F.col("_m4")).otherwise(F.col("_m3")),
            "zone_price_m2_std": F.when(use4, F.col("_s4")).otherwise(F.col("_s3")),
            "level": F.when(use4, F.lit("l4")).otherwise(F.lit("l3")),
        }
    ).drop("_m3", "_s3", "_m4", "_s4", "_n4")


def fold_of(id_col: str = "id", folds: int = 5, seed: int = 42):
    """Seeded fold number in ``[0, folds)`` from a hash of the id (independent of partitioning)."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(folds)).cast("int")


def zone_price_oof(train: DataFrame, score: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Out-of-fold zone price per m2 for train rows, full-train values for score rows.

    Per ``(l3, fold)`` the count, mean and sum of squared deviations are
    aggregated once; the statistics of "all other folds" are merged from those
    few rows per zone (folds x (folds - 1) combinations), never from row pairs.
    NULL results fall back to the mean and std of all train prices.
    """
    t = with_price_m2(train).withColumn("fold", fold_of("id", folds, seed))
    s = with_price_m2(score).withColumn("fold", F.lit(None).cast("int"))
    per_fold = (
        t.where(F.col("l3").isNotNull() & F.col("price_m2").isNotNull())
        .groupBy("l3", "fold")
        .agg(
            F.count("price_m2").alias("n"),
            F.avg("price_m2").alias("mean"),
            (F.var_pop("price_m2") * F.count("price_m2")).alias("m2"),
        )
    )
    per_fold = fitted(per_fold)
    other = per_fold.alias("o")
    # Every fold number of a zone, paired with the other folds of the same zone.
    target_folds = per_fold.select("l3", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("target_fold")).distinct()
    merged = (
        target_folds.join(other, "l3")
        .where(F.col("o.fold") != F.col("target_fold"))
        .groupBy("l3", "target_fold")
        .agg(
            F.sum("n").alias("n"),
            (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
            F.sum("m2").alias("m2"),
            F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("sq"),
        )
        .select(
            "l3",
            F.col("target_fold").alias("fold"),
            F.col("mean").alias("_oof_mean"),
            F.when(
                F.col("n") > 1,
                F.sqrt(F.greatest((F.col("m2") + F.col("sq") - F.col("n") * F.col("mean") * F.col("mean")), F.lit(0.0))
                       / (F.col("n") - 1)),
            ).alias("_oof_std"),
        )
    )
    full = zone_stats(t, ["l3"]).select(
        "l3", F.col("zone_price_m2").alias("_full_mean"), F.col("zone_price_m2_std").alias("_full_std")
    )
    glob = t.agg(F.avg("price_m2").alias("g_mean"), F.stddev_samp("price_m2").alias("g_std")).first()
    g_mean, g_std = glob["g_mean"], glob["g_std"]
    tr = t.join(fitted(merged), ["l3", "fold"], "left").select(
        "id",
        "fold",
        F.coalesce(F.col("_oof_mean"), F.lit(g_mean)).alias("oof_price_m2"),
        F.coalesce(F.col("_oof_std"), F.lit(g_std)).alias("oof_price_m2_std"),
    )
    sc = s.join(fitted(full), "l3", "left").select(
        "id",
        "fold",
        F.coalesce(F.col("_full_mean"), F.lit(g_mean)).alias("oof_price_m2"),
        F.coalesce(F.col("_full_std"), F.lit(g_std)).alias("oof_price_m2_std"),
    )
    return tr.unionByName(sc)


def estimate_price(df: DataFrame, area: str = "surface_covered") -> DataFrame:
    """Naive estimate: zone price per m2 times ``area``."""
    return df.withColumn("estimated_price", F.col("zone_price_m2") * F.col(area))
