"""Exact interpolated quantiles per group without holding a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer,
so a group holding a large share of the rows (one neighbourhood, one room
count, or the whole table for a global median) would land in one task.  This
operator computes the same numbers from distributed steps:

1. value counts per (group, value), combined map-side; when no group has
   more than ``VALUES_PER_TASK`` distinct values, ``percentile`` weighted by
   these counts finishes the job (its buffer then holds at most that many);
2. otherwise approximate quantile edges split
   the values into ranges of bounded size (the edges only balance the work;
   they do not affect the result);
3. per-range totals give each range's offset inside its group, and a running
   count inside each range gives every value its first and last position;
4. the rows holding the positions each quantile needs are kept (two per
   quantile and group) and interpolated as ``percentile`` does:
   position ``(n - 1) q``, weights from the distance to its floor and ceiling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propval.session import bounded_broadcast

# Distinct values of one group handled by one task in the running count.
VALUES_PER_TASK = 1_000_000
# Groups x ranges rows above which the offset table is joined by shuffle instead of broadcast.
OFFSETS_MAX_ROWS = 1_000_000


def _join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (groups may have a NULL key)."""
    if not keys:
        raise ValueError("keys required")
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def group_quantiles(
    df: DataFrame, keys, value: str, quantiles, out: str = "q", null_keys: bool = False
) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-NULL values) and ``out``, an array of quantiles.

    Equal to ``percentile(value, quantiles)`` per group (linear interpolation
    between the order statistics around ``(n - 1) q``).  With no ``keys`` the
    result is one row for the whole frame.  Groups without values are absent;
    groups with a NULL key are dropped unless ``null_keys``.
    """
    keys = list(keys)
    qs = [float(q) for q in quantiles]
    cond = F.col(value).isNotNull()
    for k in keys if not null_keys else []:
        cond = cond & F.col(k).isNotNull()
    vc = (
        df.where(cond)
        .groupBy(*keys, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .persist()
    )
    sizes = vc.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d"), F.sum("_c").alias("_n")).persist()
    widest = sizes.agg(F.max("_d")).first()[0] or 0
    if widest <= VALUES_PER_TASK:
        # Every group has few enough distinct values for one buffer: weight them by their counts.
        result = vc.groupBy(*keys).agg(
            F.sum("_c").cast("long").alias("n"), F.percentile("_v", qs, F.col("_c")).alias(out)
        )
        return _finish(result, vc, sizes)
    parts = math.ceil(widest / VALUES_PER_TASK)
    cuts = [i / parts for i in range(1, parts)]
    if keys:
        edges = vc.groupBy(*keys).agg(F.percentile_approx("_v", cuts, 10_000).alias("_e"))
        ranged = _join(vc, bounded_broadcast(edges, OFFSETS_MAX_ROWS), keys, "left")
    else:
        cut_values = vc.agg(F.percentile_approx("_v", cuts, 10_000)).first()[0] or []
        ranged = vc.withColumn("_e", F.array(*[F.lit(float(e)) for e in cut_values]).cast("array<double>"))
    ranged = ranged.withColumn(
        "_r", F.coalesce(F.size(F.filter(F.array_distinct("_e"), lambda e: e < F.col("_v"))), F.lit(0))
    ).drop("_e")
    totals = ranged.groupBy(*keys, "_r").agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_r", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_o"))
    if keys:
        offsets = _join(offsets, sizes.select(*keys, "_n"), keys)
    else:
        offsets = offsets.withColumn("_n", F.lit(sizes.first()["_n"]).cast("long"))
    placed = _join(ranged, bounded_broadcast(offsets, OFFSETS_MAX_ROWS), [*keys, "_r"])
    inside = Window.partitionBy(*keys, "_r").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_first", F.col("_o") + F.coalesce(F.sum("_c").over(inside), F.lit(0)))
    placed = placed.withColumn("_last", F.col("_first") + F.col("_c") - 1)
    pos = [F.col("_n") - 1 for _ in qs]
    lows = [F.floor(p * F.lit(q)) for p, q in zip(pos, qs)]
    highs = [F.ceil(p * F.lit(q)) for p, q in zip(pos, qs)]

    def holds(p):
        return (F.col("_first") <= p) & (p <= F.col("_last"))

    needed = F.lit(False)
    for lo, hi in zip(lows, highs):
        needed = needed | holds(lo) | holds(hi)
    picks = placed.where(needed)
    aggs = []
    for i, (lo, hi) in enumerate(zip(lows, highs)):
        aggs.append(F.max(F.when(holds(lo), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(holds(hi), F.col("_v"))).alias(f"_hi{i}"))
    aggs.append(F.max("_n").alias("n"))
    got = picks.groupBy(*keys).agg(*aggs)
    values = []
    for i, q in enumerate(qs):
        p = (F.col("n") - 1) * F.lit(q)
        lo, hi = F.floor(p), F.ceil(p)
        blend = (hi - p) * F.col(f"_lo{i}") + (p - lo) * F.col(f"_hi{i}")
        values.append(F.when(lo == hi, F.col(f"_lo{i}")).otherwise(blend).cast("double"))
    result = got.select(*keys, F.col("n").cast("long").alias("n"), F.array(*values).alias(out))
    return _finish(result, vc, sizes)


def _finish(result: DataFrame, *inputs: DataFrame) -> DataFrame:
    """Materialise the small per-group result and release the cached inputs it came from."""
    result = result.where(F.col("n").isNotNull()).persist()
    result.count()
    for df in inputs:
        df.unpersist()
    return result


def quantiles_of(df: DataFrame, value: str, quantiles) -> list[float] | None:
    """Exact interpolated quantiles of one column (``None`` when it has no values)."""
    row = group_quantiles(df, [], value, quantiles).first()
    return list(row["q"]) if row else None
