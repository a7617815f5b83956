"""Pearson, Spearman and Kendall tau-b against brute-force versions on small made-up columns."""

from __future__ import annotations

import itertools
import math
import random

from propval.operators import correlation as C


def _avg_ranks(v):
    order = sorted(range(len(v)), key=lambda i: v[i])
    ranks = [0.0] * len(v)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and v[order[j + 1]] == v[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def _pearson(x, y):
    n = len(x)
    mx, my = sum(x) / n, sum(y) / n
    sxy = sum((a - mx) * (b - my) for a, b in zip(x, y))
    sxx = sum((a - mx) ** 2 for a in x)
    syy = sum((b - my) ** 2 for b in y)
    return sxy / math.sqrt(sxx * syy)


def _kendall_b(x, y):
    c = d = tx = ty = 0
    for i, j in itertools.combinations(range(len(x)), 2):
        dx, dy = x[i] - x[j], y[i] - y[j]
        if dx == 0 and dy == 0:
            continue
        if dx == 0:
            tx += 1
        elif dy == 0:
            ty += 1
        elif dx * dy > 0:
            c += 1
        else:
            d += 1
    return (c - d) / math.sqrt((c + d + tx) * (c + d + ty))


def _data(n=300, seed=11):
    """Made-up columns with ties, NULLs and a monotone but noisy relation."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a = float(rnd.randint(1, 12))
        b = a * 3 + rnd.choice([0.0, 1.0, 2.0, 5.0]) if rnd.random() > 0.1 else None
        c = rnd.choice([None, 1.0, 2.0, 2.0, 3.0, rnd.uniform(0, 10)])
        rows.append((a, b, c))
    return rows


def test_methods_match_brute_force(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "a double, b double, c double")
    C.KENDALL_PAIRS_PER_TASK, saved = 40, C.KENDALL_PAIRS_PER_TASK
    try:
        got = {(r["a"], r["b"], r["method"]): (r["n"], r["r"]) for r in C.correlations(df, ["a", "b", "c"]).collect()}
    finally:
        C.KENDALL_PAIRS_PER_TASK = saved
    for i, j in itertools.combinations(range(3), 2):
        names = "abc"
        pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
        x, y = [p[0] for p in pairs], [p[1] for p in pairs]
        key = (names[i], names[j])
        want = {
            "pearson": _pearson(x, y),
            "spearman": _pearson(_avg_ranks(x), _avg_ranks(y)),
            "kendall": _kendall_b(x, y),
        }
        for m, w in want.items():
            n, r = got[(*key, m)]
            assert n == len(pairs)
            assert abs(r - w) < 1e-9, (key, m, r, w)


def test_concordant_pairs_with_one_very_common_value(spark, monkeypatch):
    rnd = random.Random(5)
    points = [(4.0 if i % 3 else float(rnd.randint(1, 9)), float(i * 37 % 211)) for i in range(200)]
    monkeypatch.setattr(C, "KENDALL_PAIRS_PER_TASK", 25)
    freq = spark.createDataFrame([(x, y, 1) for x, y in points], "x double, y double, w long")
    want = sum(a[0] < b[0] and a[1] < b[1] for a in points for b in points)
    assert C.concordant_pairs(freq) == want
    common = freq.where("x = 4").select(C._bucket("x", [2.0, 4.0]).alias("b")).distinct().collect()
    assert [r.b for r in common] == [3]
