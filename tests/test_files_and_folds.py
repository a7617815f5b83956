"""Files written and read back, and zone prices learned from the other folds."""

from __future__ import annotations

import csv
import datetime as dt
import statistics

import pytest

from propval.operators.encoding import zone_price_oof
from propval.sources import sinks, tables
from propval.sources.schema import LISTING_SCHEMA


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_written_predictions_read_back(spark, tmp_path, fmt):
    out = str(tmp_path / "prices")
    prices = [(1, 0.1 + 0.2), (2, None), (3, 1e9)]
    sinks.write_table(spark.createDataFrame(prices, "id long, price double"), out, fmt)
    reader = spark.read.schema("id long, price double").option("header", "true")
    assert sorted(tuple(r) for r in reader.format(fmt).load(out).collect()) == prices
    with pytest.raises(ValueError):
        sinks.write_table(spark.range(1), out, "unknown")


def test_run_log_grows(spark, tmp_path):
    log = str(tmp_path / "log")
    for label in ("first", "second"):
        sinks.append_run_log(spark, log, [{"label": label, "params": {"numTrees": 5}, "predictors": ["rooms"], "holdout_rmse": 1.5}])
    rows = spark.read.parquet(log).orderBy("label").collect()
    assert [(r["label"], r["params"], r["predictors"], r["train_rmse"], r["holdout_rmse"]) for r in rows] == [
        (label, {"numTrees": "5"}, ["rooms"], None, 1.5) for label in ("first", "second")
    ]


def test_listings_from_csv(spark, tmp_path):
    """A made-up advert with quotes, commas and line breaks in its text."""
    given = {"id": 7, "start_date": "2020-01-31", "lat": "NaN", "lon": -34.5, "rooms": 3.0, "title": 'El "mejor", sí', "description": "uno\ndos"}
    with open(tmp_path / "listings.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, LISTING_SCHEMA.fieldNames())
        writer.writeheader()
        writer.writerow(given)
    (row,) = tables.read_listings(spark, str(tmp_path / "listings.csv"), "csv").collect()
    expected = {**given, "start_date": dt.date(2020, 1, 31), "lat": None}
    assert row.asDict() == {name: expected.get(name) for name in LISTING_SCHEMA.fieldNames()}


def test_fold_prices_leave_out_the_own_fold(spark):
    """Made-up homes: two zones, one with a single home, some without zone or price."""
    zones = ["a", "b", None]
    homes = [(i, zones[i % 3], 10.0, None if i % 7 == 0 else 1000.0 * (i % 11 + 1)) for i in range(60)] + [(99, "alone", 10.0, 5000.0)]
    schema = "id long, l3 string, surface_covered double, price double"
    score = [(100, "a", 10.0, None), (101, "alone", 10.0, None), (102, "nowhere", 10.0, None), (103, None, 10.0, None)]
    found = {r["id"]: r for r in zone_price_oof(spark.createDataFrame(homes, schema), spark.createDataFrame(score, schema)).collect()}
    assert len(found) == len(homes) + len(score)
    everything = [p / 10 for _, _, _, p in homes if p]
    for i, zone, _, _ in homes + score:
        fold = found[i]["fold"]
        assert (fold is None) == (i >= 100)
        others = [p / 10 for j, z, _, p in homes if p and zone and z == zone and (fold is None or found[j]["fold"] != fold)]
        assert found[i]["oof_price_m2"] == pytest.approx(statistics.mean(others or everything))
        assert found[i]["oof_price_m2_std"] == pytest.approx(statistics.stdev(others if len(others) > 1 else everything))
