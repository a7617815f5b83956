"""Pairwise Pearson, Spearman and Kendall (tau-b) correlations over complete pairs.

Pearson is ``covar_samp / (stddev_samp * stddev_samp)`` in one aggregate.
Spearman is Pearson on average-tie percentile ranks computed on the complete
pairs.  Kendall's tau-b needs the number of concordant pairs; it is counted
exactly without forming pairs of rows: the (x, y) frequency table is cut into
value-range buckets along both axes, pairs in different buckets on both axes
come from a small bucket-count matrix, and pairs sharing an x bucket or a y
bucket are counted inside one task per bucket with a Fenwick tree.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval.operators.profile import rank_table
from propval.session import bounded_broadcast

# Distinct (x, y) pairs per bucket task, and the most buckets per axis.
KENDALL_PAIRS_PER_TASK = 200_000
KENDALL_MAX_BUCKETS = 1000


def pearson(df: DataFrame, a: str, b: str) -> tuple[int, float | None]:
    """``(n, r)`` over rows with both values; r is NULL for n < 2 or a constant column."""
    row = (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias("r"),
        )
        .first()
    )
    n = int(row["n"])
    return n, (row["r"] if n >= 2 else None)


def spearman(df: DataFrame, a: str, b: str) -> tuple[int, float | None]:
    """Pearson on average ranks of the complete pairs."""
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("_a"), F.col(b).alias("_b"))
    ra = bounded_broadcast(rank_table(pairs, "_a").select(F.col("value").alias("_a"), F.col("pct").alias("_ra")))
    rb = bounded_broadcast(rank_table(pairs, "_b").select(F.col("value").alias("_b"), F.col("pct").alias("_rb")))
    ranked = pairs.join(ra, "_a").join(rb, "_b")
    return pearson(ranked, "_ra", "_rb")


def _fenwick_dominance(a, y, w) -> float:
    """Sum over i of w_i * (total weight of j with a_j < a_i and y_j < y_i)."""
    if len(a) < 2:
        return 0.0
    order = np.lexsort((y, a))
    a, y, w = a[order], y[order], w[order]
    ranks = (np.searchsorted(np.unique(y), y) + 1).tolist()
    a, w = a.tolist(), w.tolist()
    size = max(ranks)
    tree = [0] * (size + 1)
    total = 0
    n, i = len(a), 0
    while i < n:
        j = i
        while j < n and a[j] == a[i]:
            j += 1
        for k in range(i, j):
            r, s = ranks[k] - 1, 0
            while r > 0:
                s += tree[r]
                r -= r & -r
            total += w[k] * s
        for k in range(i, j):
            r = ranks[k]
            while r <= size:
                tree[r] += w[k]
                r += r & -r
        i = j
    return float(total)


def _dominance_task(key: str, a: str, y: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        v = _fenwick_dominance(pdf[a].to_numpy(), pdf[y].to_numpy(), pdf["w"].to_numpy().astype(np.int64))
        return pd.DataFrame({"g": [int(pdf[key].iloc[0])], "pairs": [v]})

    return run


def _bucket(col: str, edges) -> F.Column:
    """Even buckets lie between edges; odd ones hold exactly the value of an edge, such as a very common one."""
    above = (F.when(F.col(col) > F.lit(e), 2).when(F.col(col) == F.lit(e), 1).otherwise(0) for e in edges)
    return sum(above, F.lit(0)).cast("long")


def concordant_pairs(freq: DataFrame) -> float:
    """Pairs (i, j) with x_j < x_i and y_j < y_i, from a table ``(x, y, w)`` of weighted points."""
    freq = freq.persist()
    d = freq.count()
    if d < 2:
        return 0.0
    parts = min(KENDALL_MAX_BUCKETS, max(1, math.ceil(d / KENDALL_PAIRS_PER_TASK)))
    if parts > 1:
        qs = [i / parts for i in range(1, parts)]
        e = freq.agg(F.percentile_approx("x", qs, 10_000).alias("ex"), F.percentile_approx("y", qs, 10_000).alias("ey")).first()
        ex, ey = sorted(set(e["ex"])), sorted(set(e["ey"]))
    else:
        ex, ey = [], []
    b = freq.withColumns({"bx": _bucket("x", ex), "by": _bucket("y", ey)}).persist()
    cells = b.groupBy("bx", "by").agg(F.sum("w").alias("w")).collect()
    m = np.zeros((2 * len(ex) + 1, 2 * len(ey) + 1), dtype=np.float64)
    for r in cells:
        m[r["bx"], r["by"]] = r["w"]
    below = np.zeros_like(m)
    below[1:, 1:] = m.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
    cross = float((m * below).sum())
    schema = "g long, pairs double"
    # No pair differs inside a bucket of one value, so common values never go to one task.
    within_x = b.where("bx % 2 = 0").groupBy("bx").applyInPandas(_dominance_task("bx", "x", "y"), schema)
    within_y = b.where("by % 2 = 0").groupBy("by").applyInPandas(_dominance_task("by", "bx", "y"), schema)
    tx = within_x.agg(F.sum("pairs")).first()[0] or 0.0
    ty = within_y.agg(F.sum("pairs")).first()[0] or 0.0
    b.unpersist()
    freq.unpersist()
    return cross + tx + ty


def _tied_pairs(c: str) -> F.Column:
    return F.sum(F.col(c) * (F.col(c) - 1) / 2)


def kendall(df: DataFrame, a: str, b: str) -> tuple[int, float | None]:
    """Kendall's tau-b over complete pairs, with tie corrections."""
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("x"), F.col(b).alias("y"))
    freq = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))
    sums = freq.agg(F.sum("w").alias("n"), _tied_pairs("w").alias("n3")).first()
    n = int(sums["n"] or 0)
    if n < 2:
        return n, None
    n1 = freq.groupBy("x").agg(F.sum("w").alias("t")).agg(_tied_pairs("t")).first()[0]
    n2 = freq.groupBy("y").agg(F.sum("w").alias("t")).agg(_tied_pairs("t")).first()[0]
    n3 = sums["n3"]
    n0 = n * (n - 1) / 2
    c = concordant_pairs(freq)
    d = (n0 - n1) - c - (n2 - n3)
    den = math.sqrt((n0 - n1) * (n0 - n2))
    return n, ((c - d) / den if den > 0 else None)


METHODS = {"pearson": pearson, "spearman": spearman, "kendall": kendall}


def pearson_all(df: DataFrame, pairs) -> dict:
    """``{(a, b): (n, r)}`` for every pair in one aggregate over pairwise-complete rows."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs.append(F.count_if(both).alias(f"n{i}"))
        aggs.append(F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"r{i}"))
    row = df.agg(*aggs).first()
    out = {}
    for i, pair in enumerate(pairs):
        n = int(row[f"n{i}"])
        out[pair] = (n, row[f"r{i}"] if n >= 2 else None)
    return out


# Independent per-pair computations submitted to Spark at once (each is a few small jobs).
CONCURRENT_PAIR_JOBS = 8


def correlations(df: DataFrame, columns, methods=("pearson", "spearman", "kendall")) -> DataFrame:
    """Rows ``(a, b, method, n, r)`` for every unordered pair (a < b by name).

    Pearson for all pairs is one aggregate.  The rank-based methods need a
    few jobs per pair; the pairs are independent, so their jobs are submitted
    concurrently and Spark schedules them side by side on the cluster.
    """
    df = df.select(*columns).persist()
    pairs = list(itertools.combinations(sorted(columns), 2))
    results = {}
    if "pearson" in methods:
        for pair, nr in pearson_all(df, pairs).items():
            results[(*pair, "pearson")] = nr
    tasks = [(a, b, m) for a, b in pairs for m in methods if m != "pearson"]
    with ThreadPoolExecutor(max_workers=CONCURRENT_PAIR_JOBS) as pool:
        futures = {t: pool.submit(METHODS[t[2]], df, t[0], t[1]) for t in tasks}
        for t, fut in futures.items():
            results[t] = fut.result()
    rows = []
    for a, b in pairs:
        for m in methods:
            n, r = results[(a, b, m)]
            rows.append((a, b, m, n, None if r is None else float(r)))
    df.unpersist()
    return df.sparkSession.createDataFrame(rows, "a string, b string, method string, n long, r double")
