"""Forest operators on small made-up frames, and the split on the listings table."""

from __future__ import annotations

import random

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from propval.operators import model


def _planted(spark, n=600, seed=3):
    """Made-up rows: price depends on `signal` only; `noise` is random."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        s = rnd.uniform(0, 100)
        rows.append((i, s, rnd.uniform(0, 100), 50_000.0 + 2_000.0 * s + rnd.uniform(-500, 500)))
    return spark.createDataFrame(rows, "id long, signal double, noise double, price double")


def test_holdout_flag_depends_only_on_id(spark, sf001):
    from propval.jobs.valuation import holdout_split

    a = holdout_split(spark, sf001)
    b = holdout_split(spark, sf001).repartition(7, "id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n, share = a.agg(F.count("*"), F.avg(F.col("in_holdout").cast("double"))).first()
    assert n >= 10_000
    assert abs(share - 0.1) <= 0.01
    assert a.select("id").distinct().count() == n


def test_holdout_fraction_rule():
    assert model.holdout_fraction(1000, 50) == 0.1
    assert model.holdout_fraction(1000, 230) == 0.23


def test_forest_beats_mean_and_ranks_signal_first(spark):
    df = _planted(spark)
    fitted, holdout, rmse = model.train_forest(df, ["noise", "signal"], 0.2, params={"numTrees": 20, "maxDepth": 6})
    rows = holdout.collect()
    assert len(rows) > 50
    mean = df.join(holdout.select("id"), "id", "left_anti").agg(F.avg("price")).first()[0]
    base = (sum((r["actual"] - mean) ** 2 for r in rows) / len(rows)) ** 0.5
    assert rmse < base / 3
    assert all(r["rmse"] == rmse for r in rows)
    ranked = model.feature_importance(spark, fitted, ["noise", "signal"]).orderBy("rank").collect()
    assert [r["predictor"] for r in ranked] == ["signal", "noise"]
    assert abs(sum(r["importance"] for r in ranked) - 1.0) < 1e-9


def test_fit_predict_prices_every_score_row(spark):
    train = _planted(spark)
    # Made-up score rows, some with missing predictors.
    score = spark.createDataFrame(
        [(10_001, 10.0, None), (10_002, None, None), (10_003, 90.0, 5.0)], "id long, signal double, noise double"
    )
    _, pred = model.fit_predict(train, score, ["signal", "noise"], {"numTrees": 10, "maxDepth": 5})
    got = {r["id"]: r["prediction"] for r in pred.collect()}
    assert set(got) == {10_001, 10_002, 10_003}
    lo, hi = train.agg(F.min("price"), F.max("price")).first()
    assert all(lo <= v <= hi for v in got.values())
    assert got[10_001] < got[10_003]


def test_error_analysis_and_worst_errors(spark):
    hold = spark.createDataFrame(
        [(1, 100.0, 90.0), (2, 0.0, 50.0), (3, 1000.0, 100.0), (4, 200.0, 110.0), (5, 300.0, 300.0)],
        "id long, actual double, predicted double",
    )
    err = model.error_analysis(hold, band=50.0).collect()
    assert [r["id"] for r in err] == [3, 4, 2, 1, 5]
    by_id = {r["id"]: r for r in err}
    assert by_id[2]["rel_error"] is None and by_id[1]["rel_error"] == 0.1
    assert by_id[2]["within_band"] and not by_id[4]["within_band"]
    zones = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None), (5, "a")], "id long, l3 string")
    worst = model.worst_errors(model.error_analysis(hold), zones, k=3).collect()
    assert [(r["id"], r["rank"]) for r in worst] == [(3, 1), (4, 2), (2, 3)]
    assert {(r["top_zone"], r["top_zone_n"]) for r in worst} == {("b", 2)}


def test_prune_features_drops_noise_only_columns(spark):
    df = _planted(spark).withColumn("constant", F.lit(1.0))
    imp, rounds, *_ = model.prune_features(
        df, ["constant", "noise", "signal"], threshold=0.05, params={"numTrees": 10, "maxDepth": 5}
    )
    kept = [p for p, _ in imp]
    assert "signal" in kept and "constant" not in kept
    assert all(v >= 0.05 for _, v in imp)
    assert rounds >= 2


def test_evaluate_configs_scores_each_setting(spark):
    df = _planted(spark)
    grid = model.param_grid(numTrees=[5, 10], maxDepth=[3])
    out = model.evaluate_configs(df, ["signal", "noise"], grid)
    assert sorted(r["label"] for r in out) == ["maxDepth=3,numTrees=10", "maxDepth=3,numTrees=5"]
    for r in out:
        assert r["train_rmse"] >= 0 and r["holdout_rmse"] >= 0
        assert r["predictors"] == ["noise", "signal"]


def test_large_forest_grows_in_parts_and_predicts_the_mean_of_all_trees(spark):
    df = _planted(spark)
    fitted = model.fit_forest(df, ["noise", "signal"], {"numTrees": 60, "maxDepth": 3})
    parts = [s for s in fitted.stages if hasattr(s, "trees")]
    assert [p.getNumTrees for p in parts] == [20, 20, 20]
    assert len({p.trees[0].toDebugString.split("\n", 1)[1] for p in parts}) == 3
    row = fitted.transform(df.where("id = 7")).first()
    trees = [tree.predict(row["features"]) for p in parts for tree in p.trees]
    assert abs(row["prediction"] - sum(trees) / 60) < 1e-6
    assert not [c for c in fitted.transform(df).columns if c.startswith("_")]


def test_fits_keep_the_node_of_each_row_and_grow_the_same_trees(spark):
    rows = VectorAssembler(inputCols=["noise", "signal"], outputCol="features").transform(_planted(spark).coalesce(1))
    forest = model.forest({"numTrees": 3, "maxDepth": 6})
    assert forest.getCacheNodeIds()
    kept, searched = (forest.copy({forest.cacheNodeIds: on}).fit(rows) for on in (True, False))
    assert [t.toDebugString.split("\n", 1)[1] for t in kept.trees] == [t.toDebugString.split("\n", 1)[1] for t in searched.trees]


def test_forest_reads_like_rows_one_after_the_other(spark, monkeypatch):
    read, fit = [], RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, rows: read.append(rows) or fit(self, rows))
    model.fit_forest(_planted(spark), ["noise", "signal"], {"numTrees": 2, "maxDepth": 6})
    rows = read[-1].collect()
    steps = [abs(a["features"][1] - b["features"][1]) for a, b in zip(rows, rows[1:])]
    # Signals from 0 to 100 in random order are 33 apart on average.
    assert len(rows) == 600 and sum(steps) / len(steps) < 5
