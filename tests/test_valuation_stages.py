"""Stages of the valuation runs: order, spelling, switches and cross-fitting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propval import config
from propval.jobs import valuation as J
from propval.plans import valuation as V
from propval.sources.schema import LISTING_SCHEMA, SCHEMAS

TINY = {"numTrees": 5, "maxDepth": 4}


@pytest.fixture
def inputs(spark, sf0001):
    found = J._inputs(spark, sf0001)
    found.score = spark.createDataFrame([], LISTING_SCHEMA)
    return found


def test_patched_price_is_not_converted(spark):
    """A made-up peso advert whose price was set by hand, in dollars."""
    day = dt.date(2020, 1, 2)
    values = dict(
        id=1, l1="Argentina", l2="Capital Federal", operation_type="Venta", property_type="Casa", start_date=day,
        end_date=day, created_on=day, title="a", description="b", price=9_000_000.0, currency="ARS",
    )
    rows = [tuple({**values, "id": i, "title": str(i)}.get(f.name) for f in LISTING_SCHEMA.fields) for i in (1, 2)]
    patches = spark.createDataFrame([(1, 1, "train", "set", "price", "87000")], SCHEMAS["listing_patches"])
    rates = spark.createDataFrame([(day, 60.0, None)], SCHEMAS["fx_rates"])
    listings = spark.createDataFrame(rows, LISTING_SCHEMA)
    train, _ = V._scope(V.Inputs(listings, listings.limit(0), rates, patches, None), config.HOUSE)
    assert {r["id"]: r["price"] for r in train.collect()} == {1: 87000.0, 2: 150000.0}


def test_neighbourhoods_have_one_spelling(spark, sf001):
    zones = {r["l3"] for r in J.house_train_table(spark, sf001).select("l3").distinct().collect()}
    assert zones and not any(old in zone for zone in zones for old, _ in config.ZONE_ALIASES)


def test_own_price_does_not_shape_expected_price(spark, inputs):
    def prices():
        found = V.cross_fitted_prices(inputs, config.HOUSE, V.HOUSE_STAGES, params=TINY)
        return {r["id"]: r for r in found.collect()}

    before = prices()
    assert {r["fold"] for r in before.values()} == set(range(5))
    changed = next(i for i, r in sorted(before.items()) if r["price"] > 50_000)
    new = F.when(F.col("id") == changed, F.lit(987_654.0)).otherwise(F.col("price"))
    currency = F.when(F.col("id") == changed, F.lit("USD")).otherwise(F.col("currency"))
    inputs.train = inputs.train.withColumns({"price": new, "currency": currency})
    after = prices()
    assert after.keys() == before.keys() and after[changed]["price"] == 987_654.0
    assert after[changed]["fold"] == before[changed]["fold"]
    assert after[changed]["expected_price"] == pytest.approx(before[changed]["expected_price"], rel=1e-9)
    gaps = sorted(abs(r["gap"]) for r in after.values())
    middle = (gaps[(len(gaps) - 1) // 2] + gaps[len(gaps) // 2]) / 2
    assert after[changed]["median_abs_gap"] == pytest.approx(middle)


def test_switched_stages_change_the_tables(inputs):
    switches = ({}, {"text_features": False}, {"oof_zone_prices": True})
    runs = [V.Configuration(TINY, changed) for changed in switches]
    found = {r["label"]: r for r in V.evaluate_configurations(inputs, config.HOUSE, V.HOUSE_STAGES, runs)}
    base, plain, oof = (found[",".join(f"{k}={v}" for k, v in run.named().items())] for run in runs)
    assert "n_amenities" in base["predictors"] and "n_amenities" not in plain["predictors"]
    assert oof["predictors"] == base["predictors"] and oof["train_rmse"] != base["train_rmse"]
    assert oof["params"] == {"maxDepth": "4", "numTrees": "5", "oof_zone_prices": "on"}
