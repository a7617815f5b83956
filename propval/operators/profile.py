"""Data profiling: summaries, missing values, ranks, scaling and histograms.

Everything is one or two aggregate passes; where a per-value running count is
needed (percentile ranks) the distinct values are split into value ranges so
no single task sees the whole column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propval.operators.quantiles import _join as quantiles_join
from propval.operators.quantiles import group_quantiles, quantiles_of
from propval.session import bounded_broadcast

# Distinct values handled by one task when computing running counts.
RANK_VALUES_PER_TASK = 2_000_000


def _stack(df: DataFrame, columns, keep=(), value_type: str = "double") -> DataFrame:
    """Long form ``(keep..., column, value)`` of ``columns``."""
    entries = ", ".join(f"'{c}', CAST(`{c}` AS {value_type})" for c in columns)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(columns)}, {entries}) AS (column, value)")


def describe(df: DataFrame, columns, by: str | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column (and group)."""
    keep = [by] if by else []
    long = _stack(df, columns, keep)
    g = long.groupBy(*keep, "column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = group_quantiles(long, [*keep, "column"], "value", [0.25, 0.5, 0.75], out="_q", null_keys=True)
    g = quantiles_join(g, quartiles.drop("n"), [*keep, "column"], "left")
    return g.select(
        *keep, "column", "count", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and percentage (half-even, 2 decimals) of every column, in one pass."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = row.selectExpr("_rows", f"stack({len(cols)}, {entries}) AS (column, n_null)")
    return long.select(
        "column",
        F.col("n_null").cast("long").alias("n_null"),
        F.bround(F.try_divide(F.col("n_null") * 100.0, F.col("_rows")), 2).alias("pct_null"),
    )


def row_null_counts(df: DataFrame, columns=None) -> DataFrame:
    """NULLs per row over ``columns`` (default all), ordered ascending then by id."""
    columns = columns or [c for c in df.columns]
    n = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    return df.select("id", n.cast("int").alias("n_null")).orderBy("n_null", "id")


def rank_table(df: DataFrame, column: str) -> DataFrame:
    """Per distinct non-NULL value: ``(value, pct)`` with pct = (below + (ties + 1) / 2) / n.

    Value counts are split into ranges by approximate quantile edges of the
    distinct values; per-range totals (one small row per range) give each
    range's offset and a window inside each range gives the running count.
    """
    vc = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("ties"))
    vc = vc.persist()
    stats = vc.agg(F.count(F.lit(1)).alias("d"), F.sum("ties").alias("n")).first()
    d, n = stats["d"], stats["n"]
    if not d:
        return vc.select("value", F.lit(None).cast("double").alias("pct"))
    parts = max(1, math.ceil(d / RANK_VALUES_PER_TASK))
    if parts > 1:
        edges = vc.agg(F.percentile_approx("value", [i / parts for i in range(1, parts)], 10_000).alias("e")).first()["e"]
        edges = sorted(set(edges))
        bucket = sum((F.when(F.col("value") > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    else:
        bucket = F.lit(0)
    vb = vc.withColumn("_b", bucket)
    totals = vb.groupBy("_b").agg(F.sum("ties").alias("_t")).orderBy("_b").collect()
    offsets, acc = {}, 0
    for r in totals:
        offsets[r["_b"]] = acc
        acc += r["_t"]
    offset_map = F.create_map(*[x for b, o in offsets.items() for x in (F.lit(b), F.lit(o))])
    w = Window.partitionBy("_b").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("ties").over(w), F.lit(0)) + F.element_at(offset_map, F.col("_b"))
    return vb.select("value", ((below + (F.col("ties") + 1) / 2.0) / F.lit(float(n))).alias("pct"))


def percentile_rank(df: DataFrame, columns, suffix: str = "_q") -> DataFrame:
    """Add ``<column>_q``: the average-tie percentile rank of each value; NULL stays NULL."""
    out = df
    for c in columns:
        ranks = bounded_broadcast(rank_table(df, c).withColumnRenamed("value", "_v").withColumnRenamed("pct", c + suffix))
        out = out.join(ranks, out[c] == ranks["_v"], "left").drop("_v")
    return out


def minmax_scale(train: DataFrame, score: DataFrame, columns) -> DataFrame:
    """Unit-interval scaling per table (``_own``) and on the range of both tables (``_shared``).

    Minima and maxima are one aggregate row per table.  A constant column gives 0.
    """
    def ranges(df):
        return df.agg(*[f(c).alias(f"{n}_{c}") for c in columns for f, n in ((F.min, "min"), (F.max, "max"))]).first()

    rt, rs = ranges(train), ranges(score)

    def scaled(x, lo, hi):
        if lo is None or hi is None:
            return F.lit(None).cast("double")
        if hi == lo:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(lo)) / F.lit(hi - lo)

    def shared(c):
        los = [v for v in (rt[f"min_{c}"], rs[f"min_{c}"]) if v is not None]
        his = [v for v in (rt[f"max_{c}"], rs[f"max_{c}"]) if v is not None]
        return (min(los) if los else None, max(his) if his else None)

    parts = []
    for role, df, r in (("train", train, rt), ("score", score, rs)):
        cols = [F.lit(role).alias("role"), F.col("id")]
        for c in columns:
            cols.append(scaled(F.col(c), r[f"min_{c}"], r[f"max_{c}"]).alias(f"{c}_own"))
            lo, hi = shared(c)
            cols.append(scaled(F.col(c), lo, hi).alias(f"{c}_shared"))
        parts.append(df.select(*cols))
    return parts[0].unionByName(parts[1])


HISTOGRAM_COLUMNS = (
    ("rooms", 0.9995, 1.0),
    ("bedrooms", 0.9995, 1.0),
    ("bathrooms", 0.9995, 1.0),
    ("surface_total", 0.99, 20.0),
    ("surface_covered", 0.99, 20.0),
)


def histogram(df: DataFrame, column: str, upper_q: float, width: float) -> DataFrame:
    """Density histogram on edges 0, w, 2w, ... below the ``upper_q`` quantile; last bin closed."""
    found = quantiles_of(df, column, [upper_q])
    q = found[0] if found else None
    empty = df.sparkSession.createDataFrame([], "bin_start double, count long, density double")
    if q is None:
        return empty
    n_edges = math.ceil(q / width) if q > 0 else 0
    n_bins = n_edges - 1
    if n_bins < 1:
        return empty
    top = (n_edges - 1) * width
    x = F.col(column)
    b = F.when(x == F.lit(top), F.lit(n_bins - 1)).otherwise(F.floor(x / F.lit(width)))
    in_range = df.where(x.isNotNull() & (x >= 0) & (x <= F.lit(top))).select(b.cast("long").alias("_bin"))
    counts = in_range.groupBy("_bin").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        (F.col("_bin") * F.lit(width)).alias("bin_start"),
        "count",
        (F.col("count") / (total * F.lit(width))).alias("density"),
    )


def frequencies(df: DataFrame, column: str) -> DataFrame:
    """Relative frequency of each non-NULL value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = df.where(F.col(column).isNotNull()).count()
    return counts.select("value", "count", (F.col("count") / F.lit(float(total) if total else None)).alias("density"))


def compare_distributions(train: DataFrame, score: DataFrame, numeric=HISTOGRAM_COLUMNS, categorical=("l3",)) -> DataFrame:
    """Train and score histograms side by side: one row per (column, table, bin or value)."""
    parts = []
    for table, df in (("train", train), ("score", score)):
        for col, q, w in numeric:
            h = histogram(df, col, q, w)
            parts.append(h.select(F.lit(col).alias("column"), F.lit(table).alias("table"), "bin_start",
                                  F.lit(None).cast("string").alias("value"), "count", "density"))
        for col in categorical:
            f = frequencies(df, col)
            parts.append(f.select(F.lit(col).alias("column"), F.lit(table).alias("table"),
                                  F.lit(None).cast("double").alias("bin_start"), F.col("value").cast("string"), "count", "density"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
