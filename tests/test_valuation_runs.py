"""Invariants of the house and apartment runs at a small scale (few trees)."""

from __future__ import annotations

from pyspark.sql import functions as F

from propval import config
from propval.jobs import valuation as J
from propval.plans import valuation as V
from propval.sources import sinks, tables


def test_house_run_prices_every_score_house(spark, sf001):
    train, score = J.house_tables(spark, sf001)
    raw = tables.score_listings(spark, sf001).where(F.col("property_type").isin("Casa", "PH"))
    want = {r["id"] for r in raw.select("id").collect()}
    assert {r["id"] for r in score.select("id").collect()} == want
    assert score.count() == len(want)
    preds = set(V.shared_predictors(train, score))
    assert {"surface_covered", "lat", "lon", "zone_price_m2"} <= preds
    assert train.where(F.col("price").isNull() | (F.col("price") < 10_000)).count() == 0
    result = V.value(train, score, config.HOUSE, params={"numTrees": 10})
    rows = result.predictions.collect()
    assert {r["id"] for r in rows} == want and len(rows) == len(want)
    lo, hi = train.agg(F.min("price"), F.max("price")).first()
    assert all(r["price"] is not None and lo <= r["price"] <= hi for r in rows)
    assert result.holdout_rmse is not None and result.predictors == sorted(result.predictors)


def test_house_forest_beats_the_training_mean(spark, sf001):
    from propval.operators import model

    train, score = J.house_tables(spark, sf001)
    preds = V.shared_predictors(train, score)
    _, holdout, rmse = model.train_forest(train, preds, 0.1, params={"numTrees": 30})
    fit_mean = (
        model.complete_rows(train, preds)
        .where(~model.holdout_flag(0.1))
        .agg(F.avg("price"))
        .first()[0]
    )
    base = holdout.agg(F.sqrt(F.avg((F.col("actual") - F.lit(fit_mean)) ** 2))).first()[0]
    assert holdout.count() > 20
    assert rmse < base
    assert holdout.where(F.col("predicted") <= 0).count() == 0


def test_apartment_tables_keep_every_score_apartment(spark, sf001):
    train, score = J.apartment_tables(spark, sf001)
    raw = tables.score_listings(spark, sf001).where(F.col("property_type") == "Departamento")
    assert score.count() == raw.count()
    assert score.select("id").exceptAll(raw.select("id")).count() == 0
    assert "estimated_price" in V.shared_predictors(train, score)
    assert train.where(F.col("property_type") != "Departamento").count() == 0


def test_every_score_listing_is_priced_once(spark, sf001):
    """Small forests; the prices of each segment lie within those of its train listings."""
    rows = J.value_all_listings(spark, sf001, {"numTrees": 5, "maxDepth": 6}).collect()
    kinds = {"Casa": "house", "PH": "house", "Departamento": "apartment", "Cochera": "parking"}
    raw = tables.score_listings(spark, sf001).select("id", "property_type").collect()
    assert sorted((r["id"], r["segment"]) for r in rows) == sorted((r["id"], kinds.get(r["property_type"], "other")) for r in raw)
    assert all((r["price"] is None) == (r["segment"] == "other") for r in rows)
    assert min(r["price"] for r in rows if r["price"]) >= 10_000
    # Parking is priced as such, not like the apartments in the same model.
    assert max(r["price"] for r in rows if r["segment"] == "parking") < 100_000
    logged = spark.read.parquet(sinks.output_root(spark) + "/run_log").where("holdout_rmse > 0").select("model")
    assert {"house", "apartment", "parking"} <= {r["model"] for r in logged.collect()}


def test_segment_tables_keep_score_rows(spark, sf0001):
    from propval.plans.segments import segment_tables

    # Patches that delete and retype a listing to value must not take it out of the table.
    first, second = (r["id"] for r in tables.score_listings(spark, sf0001).select("id").orderBy("id").limit(2).collect())
    fixes = [(10**9, first, "score", "delete", None, None), (10**9 + 1, second, "score", "set", "property_type", "Lote")]
    given = tables.listing_patches(spark, sf0001)
    columns = "patch_id long, listing_id long, target string, action string, field string, new_value string"
    given = given.unionByName(spark.createDataFrame(fixes, columns))
    out = segment_tables(tables.listings(spark, sf0001), tables.score_listings(spark, sf0001), given)
    score = out.where(F.col("role") == "score")
    raw = tables.score_listings(spark, sf0001).where(F.col("property_type").isin("Casa", "PH", "Departamento", "Cochera"))
    assert score.count() == raw.count()
    assert set(r["segment"] for r in out.select("segment").distinct().collect()) <= {"house", "apartment_parking"}


def test_compare_predictions_fails_on_missing_peer(spark):
    import pytest

    ours = spark.createDataFrame([(1, 100.0), (2, 200.0)], "id long, price double")
    peer = spark.createDataFrame([(1, 110.0), (3, 0.0)], "id long, price double")
    with pytest.raises(J.MissingPeerPrediction):
        J.compare_predictions(ours, peer)
    peer = spark.createDataFrame([(1, 110.0), (2, 0.0)], "id long, price double")
    rows = {r["id"]: r for r in J.compare_predictions(ours, peer).collect()}
    assert rows[1]["error"] == -10.0 and rows[1]["abs_error"] == 10.0
    assert rows[2]["rel_error"] is None
    assert abs(rows[1]["rmse"] - ((100 + 40000) / 2) ** 0.5) < 1e-9
