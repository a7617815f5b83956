"""Location steps on made-up listings in two square neighbourhoods, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propval.operators import geo
from propval.plans.locations import repair_locations

SHAPE = "shape_id long, zone_name string, level string, rings array<array<struct<x: double, y: double>>>"
# Id, latitude, longitude, neighbourhood, sub-zone.  Ids 4 and 5 lie on the shared edge and nowhere.
LISTINGS = [
    (1, 1.0, 1.0, "PALERMO", "Soho"),
    (2, 1.0, 3.0, "Palermo", None),
    (3, 1.0, 1.0, "Las Cañitas", "X"),
    (4, 1.0, 2.0, "Palermo", None),
    (5, None, None, "Boedo", "Y"),
    (6, 1.0, 3.0, None, None),
    (7, None, None, None, None),
]


def _box(low, high):
    return [[(low, 0.0), (high, 0.0), (high, 2.0), (low, 2.0), (low, 0.0)]]


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [(1, "Palermo", "barrio", _box(0.0, 2.0)), (2, "Núñez", "barrio", _box(2.0, 4.0)), (3, "Comuna 1", "comuna", _box(0.0, 4.0))]
    return spark.createDataFrame(rows, SHAPE)


@pytest.fixture(scope="module")
def listings(spark):
    return spark.createDataFrame(LISTINGS, "id long, lat double, lon double, l3 string, l4 string")


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select("id", *columns).collect())


def test_stated_zone_is_checked_against_the_polygon(listings, shapes):
    checked = geo.validate_zone(listings, shapes)
    assert _rows(checked, "zone", "official_zone", "zone_matches") == [
        (1, "palermo", "palermo", True),
        (2, "palermo", "núñez", False),
        (3, "las cañitas", "palermo", False),
        (4, "palermo", None, False),
        (5, "boedo", None, False),
        (6, None, "núñez", False),
        (7, None, None, False),
    ]
    assert {r["zone"] for r in geo.unofficial_zones(checked).collect()} == {"las cañitas", "boedo"}


def test_labels_and_polygons_fill_each_other(listings, shapes):
    filled = geo.fill_zone_labels(geo.assign_zone(listings, shapes))
    assert _rows(filled, "l3", "official_zone") == [
        (1, "palermo", "palermo"),
        (2, "palermo", "núñez"),
        (3, "las cañitas", "palermo"),
        (4, "palermo", "palermo"),
        (5, "boedo", "boedo"),
        (6, "núñez", "núñez"),
        (7, None, None),
    ]


def test_unofficial_labels_become_subzones(listings, shapes):
    promoted = geo.promote_subzones(geo.fill_zone_labels(geo.validate_zone(listings, shapes), zone="zone"))
    assert _rows(promoted, "l3", "l4") == [
        (1, "palermo", "soho"),
        (2, "núñez", None),
        (3, "palermo", "las cañitas"),
        (4, "palermo", None),
        (5, "boedo", "y"),
        (6, "núñez", None),
        (7, None, None),
    ]


def test_geocodes_match_exact_positions(spark, listings, shapes):
    """Of several geocodes of a position the smallest names count, missing ones last."""
    rows = [(1.0, 1.0, "Palermo", "B"), (1.0, 1.0, "Palermo", "A"), (1.0, 1.0, None, "0"), (1.0, 3.0, None, "San Nicolás"), (None, None, "Z", "Z")]
    codes = spark.createDataFrame(rows, "lat double, lon double, l3_OSM string, l4_OSM string")
    listings = listings.withColumn("l4", F.when(F.col("id") != 3, F.col("l4")))
    found = geo.join_geocodes(geo.assign_zone(listings, shapes), codes)
    assert _rows(found, "l3", "l4", "osm_zone") == [
        (1, "palermo", "Soho", "palermo"),
        (2, "núñez", "san nicolas", None),
        (3, "palermo", "a", "palermo"),
        (4, None, None, None),
        (5, None, "Y", None),
        (6, "núñez", "san nicolas", None),
        (7, None, None, None),
    ]


def test_rounded_positions_are_resolved_once(spark, shapes):
    places = [(1.000001, 1.0), (0.999999, 1.0), (1.0, 2.0), (1.0, 9.0), (None, 1.0)]
    found = geo.reverse_geocode(spark.createDataFrame(places, "lat double, lon double"), shapes)
    assert sorted(tuple(r) for r in found.collect()) == [(1.0, 1.0, "Comuna 1", "Palermo"), (1.0, 2.0, "Comuna 1", None), (1.0, 9.0, None, None)]


def test_locations_are_repaired_from_the_neighbourhood(spark):
    """Positions are swapped as in raw listings; 20 is mislabelled, 21 abroad, 22 without latitude, 23 unknown."""
    lat, lon = -34.6, -58.45
    rows = [(i, lon, lat, "Agronomia") for i in range(9)]
    rows += [(20, lon, lat, "Palermo"), (21, lon, 40.0, "Agronomia"), (22, lon, 1.0, "Agronomia"), (23, None, None, None)]
    raw = spark.createDataFrame(rows, "id long, lat double, lon double, l3 string")
    kept = _rows(repair_locations(raw), "l3", "lat", "lon")
    assert kept == [(i, "Agronomia", pytest.approx(lat), pytest.approx(lon)) for i in [*range(9), 20, 21, 22]]
    assert repair_locations(raw, drop_incomplete=False).count() == len(rows)
