"""Jobs for polygon zones, zone-label repair, geocodes, coordinate fills and neighbour relabelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propval.functions.zones import normalize_zone
from propval.operators import clean, geo, neighbors
from propval.sources import sinks, tables

ZONE_BOXES_SQL = """
SELECT shape_id, lower(zone_name) AS name, level, len(rings)::INT AS n_rings,
       list_min([p.x FOR p IN flatten(rings)]) AS min_x, list_max([p.x FOR p IN flatten(rings)]) AS max_x,
       list_min([p.y FOR p IN flatten(rings)]) AS min_y, list_max([p.y FOR p IN flatten(rings)]) AS max_y
FROM zone_shapes
"""


def zone_bounding_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Official zone shapes with normalised names and bounding boxes."""
    return geo.zone_bounding_boxes(tables.zone_shapes(spark, base_dir)).drop("rings")


def _positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.swap_coordinates(tables.listings(spark, base_dir))


def assign_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Official neighbourhood whose polygon strictly contains each listing."""
    return geo.assign_zone(_positions(spark, base_dir), tables.zone_shapes(spark, base_dir)).select("id", "official_zone")


def validate_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stated neighbourhood (normalised) checked against the containing polygon."""
    return geo.validate_zone(_positions(spark, base_dir), tables.zone_shapes(spark, base_dir)).select(
        "id", "zone", "official_zone", "zone_matches"
    )


def fill_zone_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing labels filled from the polygon zone and missing polygon zones from the label."""
    z = geo.assign_zone(_positions(spark, base_dir), tables.zone_shapes(spark, base_dir))
    return geo.fill_zone_labels(z).select("id", "l3", "official_zone")


def unofficial_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised neighbourhood labels that are never an official zone."""
    z = geo.assign_zone(_positions(spark, base_dir), tables.zone_shapes(spark, base_dir))
    return geo.unofficial_zones(z.withColumn("zone", normalize_zone(F.col("l3"))))


def promote_subzones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Never-official labels moved to the sub-zone; the label becomes the official zone."""
    v = geo.validate_zone(_positions(spark, base_dir), tables.zone_shapes(spark, base_dir))
    filled = geo.fill_zone_labels(v, zone="zone")
    return geo.promote_subzones(filled).select("id", "l3", "l4")


def join_geocodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map-service labels matched on exact coordinates; the label becomes the official zone."""
    z = geo.assign_zone(_positions(spark, base_dir), tables.zone_shapes(spark, base_dir))
    return geo.join_geocodes(z, tables.geocodes(spark, base_dir)).select("id", "l3", "l4", "osm_zone")


def reverse_geocode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rounded positions of both listing tables resolved to group and neighbourhood.

    The geocode table is written as CSV files with a header under the output
    folder and read back from there.
    """
    pos = clean.swap_coordinates(tables.listings(spark, base_dir)).select("lat", "lon").unionByName(
        clean.swap_coordinates(tables.score_listings(spark, base_dir)).select("lat", "lon")
    )
    resolved = geo.reverse_geocode(pos, tables.zone_shapes(spark, base_dir))
    out = sinks.new_run_folder(spark, "geocodes")
    sinks.write_table(resolved, out, "csv")
    schema = "lat double, lon double, suburb string, neighbourhood string"
    return spark.read.schema(schema).option("header", "true").csv(out)


FILLED_COORDINATES_SQL = """
WITH s AS (SELECT id, l3, CASE WHEN lon = 1 THEN NULL ELSE lon END AS lat, lat AS lon FROM listings),
m AS (SELECT l3, avg(lat) AS mlat, avg(lon) AS mlon FROM s WHERE l3 IS NOT NULL GROUP BY l3)
SELECT s.id, coalesce(s.lat, m.mlat) AS lat, coalesce(s.lon, m.mlon) AS lon,
       (s.lat IS NULL OR s.lon IS NULL) AS coords_filled
FROM s LEFT JOIN m USING (l3)
"""


def fill_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing coordinates filled with the neighbourhood mean position."""
    return geo.fill_coordinates(_positions(spark, base_dir)).select("id", "lat", "lon", "coords_filled")


def _box_sql(lat: str, lon: str) -> str:
    from propval import config as c

    return (
        f"({lat} > {c.CITY_LAT_MIN!r} AND {lat} < {c.CITY_LAT_MAX!r})",
        f"({lon} > {c.CITY_LON_MIN!r} AND {lon} < {c.CITY_LON_MAX!r})",
    )


def _repaired_sql() -> str:
    lat_in, lon_in = _box_sql("lat", "lon")
    return f"""
WITH s AS (SELECT id, l3, CASE WHEN lon = 1 THEN NULL ELSE lon END AS lat, lat AS lon FROM listings),
f AS (SELECT id, l3, lat, lon,
        l3 IS NOT NULL AND coalesce(NOT {lat_in}, false) AS lat_bad,
        l3 IS NOT NULL AND coalesce(NOT {lon_in}, false) AS lon_bad FROM s),
c AS (SELECT l3, avg(lat) AS clat, avg(lon) AS clon FROM s WHERE l3 IS NOT NULL AND {lat_in} AND {lon_in} GROUP BY l3),
g AS (SELECT id, l3, CASE WHEN lat_bad THEN NULL ELSE lat END AS lat, CASE WHEN lon_bad THEN NULL ELSE lon END AS lon,
             lat_bad OR lon_bad OR lat IS NULL OR lon IS NULL AS coords_repaired FROM f)
SELECT g.id, coalesce(g.lat, c.clat) AS lat, coalesce(g.lon, c.clon) AS lon, g.coords_repaired
FROM g LEFT JOIN c USING (l3)
"""


REPAIRED_COORDINATES_SQL = _repaired_sql()


def repair_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-city coordinates of labelled listings NULLed and refilled from in-city centroids."""
    return geo.repair_coordinates(_positions(spark, base_dir)).select("id", "lat", "lon", "coords_repaired")


def knn_relabel(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-city listings relabelled with the commonest zone of their seven nearest labelled neighbours."""
    return neighbors.knn_relabel(_positions(spark, base_dir)).select("id", "l3", "zone_changed")


def local_outlier_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local outlier factor of each distinct room, bedroom and bathroom combination."""
    return neighbors.local_outlier_factor(tables.listings(spark, base_dir))


def repair_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location repair of train listings: unswap, box repair, neighbour relabel, drop incomplete."""
    from propval.plans.locations import repair_locations as plan

    return plan(tables.listings(spark, base_dir), drop_incomplete=True)
