"""Distributed exact quantiles equal Spark's in-memory percentile, per group and overall."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from propval.operators import quantiles as Q


def _rows(n=3000, seed=5):
    """Made-up values: one group holds most rows, ties, NULL keys and NULL values."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c", None])
        v = rnd.choice([None, float(rnd.randint(0, 40)), rnd.uniform(0, 1000)])
        out.append((i, g, v))
    out.append((n, "single", 7.0))
    return out


def _check(spark, small_ranges):
    df = spark.createDataFrame(_rows(), "id long, g string, v double")
    qs = [0.0, 0.025, 0.25, 0.5, 0.75, 0.975, 1.0]
    saved = Q.VALUES_PER_TASK
    Q.VALUES_PER_TASK = 50 if small_ranges else saved
    try:
        got = {r["g"]: (r["n"], r["q"]) for r in Q.group_quantiles(df, ["g"], "v", qs).collect()}
        overall = Q.quantiles_of(df, "v", qs)
    finally:
        Q.VALUES_PER_TASK = saved
    want = {
        r["g"]: (r["n"], r["q"])
        for r in df.where(F.col("g").isNotNull() & F.col("v").isNotNull())
        .groupBy("g")
        .agg(F.count("v").alias("n"), F.percentile("v", qs).alias("q"))
        .collect()
    }
    assert set(got) == set(want)
    for g, (n, q) in want.items():
        assert got[g][0] == n
        assert all(abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(got[g][1], q)), g
    whole = df.agg(F.percentile("v", qs)).first()[0]
    assert all(abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(overall, whole))


def test_one_range_per_group(spark):
    _check(spark, small_ranges=False)


def test_many_ranges_per_group(spark):
    _check(spark, small_ranges=True)


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([(1, "a", None)], "id long, g string, v double")
    assert Q.group_quantiles(df, ["g"], "v", [0.5]).count() == 0
    assert Q.quantiles_of(df, "v", [0.5]) is None
