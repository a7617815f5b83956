"""Steps that leave wide or many rows where they are, on made-up rows."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from propval.operators.dedupe import dedupe_postings
from propval.operators.neighbors import knn
from propval.plans.locations import repair_locations
from propval.sources.schema import LISTING_SCHEMA
from propval.sources.tables import load_listings


@contextlib.contextmanager
def _only_hinted_broadcasts(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_few_repeated_ids_are_removed_without_moving_the_listings(spark, capsys):
    def listings(ids):
        return spark.createDataFrame([tuple(i if f.name == "id" else None for f in LISTING_SCHEMA) for i in ids], LISTING_SCHEMA)

    with _only_hinted_broadcasts(spark):
        accepted, quarantined = load_listings(listings([1, 2, 2, None]), listings([3, 1, 4]))
        assert "hashpartitioning" not in _plan(accepted, capsys).split("InMemoryTableScan")[0]
        assert sorted(r["id"] for r in accepted.collect()) == [3, 4]
        assert sorted(str(r["id"]) for r in quarantined.collect()) == ["1", "1", "2", "2", "None"]


def test_candidates_of_a_query_are_ranked_where_they_meet(spark, capsys):
    points = spark.range(40).select("id", (F.col("id") % 8).cast("double").alias("x"), (F.col("id") / 8).alias("y"))
    with _only_hinted_broadcasts(spark):
        found = knn(points, points, ["x", "y"], 3, order=["id"], start_width=100.0)
        assert "hashpartitioning(q_x" not in _plan(found, capsys).split("Window", 1)[1].split("Join", 1)[0]
        assert found.count() == 120


def test_postings_dealt_by_bucket_stay_in_their_partitions(spark, capsys):
    # Made-up adverts: two texts, one of them posted three times.
    rows = [(1, 1, 9, "a", "x", 5.0, 0), (2, 2, 9, "a", "x", 6.0, 0), (3, 2, 9, "a", "x", 7.0, 0), (4, 1, 9, "b", None, None, 1)]
    df = spark.createDataFrame(rows, "id long, start_date int, end_date int, title string, description string, price double, bucket int")
    found = dedupe_postings(df.repartition("bucket"), dealt_by=("bucket",))
    assert _plan(found, capsys).count("Exchange") == 1
    assert sorted(tuple(r) for r in found.collect()) == sorted(tuple(r) for r in dedupe_postings(df).collect())


def test_location_repair_checkpoints_positions_but_no_texts(spark, monkeypatch):
    # Made-up adverts with swapped coordinates: two close groups far apart and one unlabelled advert near the second.
    rows = [(i, -58.40 - i % 4 * 1e-5, -34.60 - i % 3 * 1e-5, "a", "text") for i in range(12)]
    rows += [(i, -58.50 - i % 4 * 1e-5, -34.55 - i % 3 * 1e-5, "b", "text") for i in range(12, 24)]
    df = spark.createDataFrame([*rows, (24, -58.49, -34.56, None, "text")], "id long, lat double, lon double, l3 string, description string")
    kept, frame = [], type(df)
    save = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **b: kept.append(self.columns) or save(self, *a, **b))
    found = {r["id"]: (r["l3"], r["description"]) for r in repair_locations(df).collect()}
    assert found == {i: ("a" if i < 12 else "b", "text") for i in range(25)}
    assert kept and not [columns for columns in kept if "description" in columns]
