"""Spatial enrichment: polygon zones, zone-label repair, coordinate fills, geocodes.

Point-in-polygon matching is a grid equi-join: every shape's bounding box is
exploded into grid cells, shapes are collected per cell into a small
candidate table that is broadcast (official zone shapes are a fixed, small
set; the size is checked), and each point is tested against only the
candidates of its cell with the even-odd rule.  Points never multiply and no
cartesian product is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propval import config
from propval.functions.geometry import inside_sql, on_boundary_sql
from propval.functions.text import PREMIUM_ZONE
from propval.functions.zones import normalize_zone, normalize_zone_value
from propval.session import bounded_broadcast, fitted

# Grid cell size in degrees for the polygon index.
ZONE_CELL_DEG = 0.01
# Most grid cells a zone index may have to be broadcast.
ZONE_INDEX_MAX_CELLS = 2_000_000


def zone_bounding_boxes(shapes: DataFrame) -> DataFrame:
    """Shapes with lower-cased names, ring counts and bounding boxes."""
    pts = F.flatten(F.col("rings"))
    return shapes.select(
        "shape_id",
        F.lower("zone_name").alias("name"),
        "level",
        F.size("rings").alias("n_rings"),
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("min_x"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("max_x"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("min_y"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("max_y"),
        "rings",
    )


def zone_index(shapes: DataFrame, level: str | None = "barrio", lower_names: bool = True, cell: float = ZONE_CELL_DEG) -> DataFrame:
    """Grid cell -> candidate shapes ``array<struct<name, rings>>`` for one level."""
    boxes = zone_bounding_boxes(shapes)
    if level is not None:
        boxes = boxes.where(F.col("level") == level)
    name = F.col("name") if lower_names else F.col("_orig_name")
    boxes = boxes.join(shapes.select("shape_id", F.col("zone_name").alias("_orig_name")), "shape_id")
    cells = boxes.select(
        name.alias("name"),
        "rings",
        F.explode(F.sequence(F.floor(F.col("min_x") / cell), F.floor(F.col("max_x") / cell))).alias("cx"),
        F.sequence(F.floor(F.col("min_y") / cell), F.floor(F.col("max_y") / cell)).alias("_cys"),
    ).select("name", "rings", "cx", F.explode("_cys").alias("cy"))
    index = cells.groupBy("cx", "cy").agg(F.collect_list(F.struct("name", "rings")).alias("_cands"))
    return bounded_broadcast(index.persist(), ZONE_INDEX_MAX_CELLS)


def match_zone(df: DataFrame, index: DataFrame, x: str = "lon", y: str = "lat", out: str = "official_zone", cell: float = ZONE_CELL_DEG) -> DataFrame:
    """Name of the shape strictly containing (x, y); NULL outside, on any edge or for NULL points.

    Overlaps resolve to the smallest name.
    """
    keyed = df.withColumns(
        {"_cx": F.floor(F.col(x) / cell), "_cy": F.floor(F.col(y) / cell)}
    )
    j = keyed.join(
        index.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy"), ["_cx", "_cy"], "left"
    )
    px, py = f"`{x}`", f"`{y}`"
    hits = f"filter(_cands, s -> {inside_sql('s.rings', px, py)})"
    touching = f"exists(_cands, s -> {on_boundary_sql('s.rings', px, py)})"
    zone = F.when(F.coalesce(F.expr(touching), F.lit(False)), None).otherwise(
        F.array_min(F.transform(F.expr(hits), lambda s: s["name"]))
    )
    return j.withColumn(out, zone).drop("_cx", "_cy", "_cands")


def assign_zone(df: DataFrame, shapes: DataFrame, level: str = "barrio") -> DataFrame:
    """Add ``official_zone``: the lower-cased name of the containing ``level`` shape."""
    return match_zone(df, zone_index(shapes, level))


def validate_zone(df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add normalised ``zone``, ``official_zone`` and ``zone_matches`` (NULL gives false)."""
    out = assign_zone(df.withColumn("zone", normalize_zone(F.col("l3"))), shapes)
    return out.withColumn("zone_matches", F.coalesce(F.col("zone") == F.col("official_zone"), F.lit(False)))


def fill_zone_labels(df: DataFrame, zone: str = "l3") -> DataFrame:
    """Lower-case ``zone`` and fill it and ``official_zone`` from each other."""
    low = F.lower(F.col(zone))
    return df.withColumns(
        {zone: F.coalesce(low, F.col("official_zone")), "official_zone": F.coalesce(F.col("official_zone"), low)}
    )


def unofficial_zones(df: DataFrame, zone: str = "zone") -> DataFrame:
    """Distinct non-NULL zone labels that equal no non-NULL official zone of the table."""
    labels = df.where(F.col(zone).isNotNull()).select(F.col(zone).alias("zone"))
    official = df.where(F.col("official_zone").isNotNull()).select(F.col("official_zone").alias("zone"))
    return labels.subtract(official)


def promote_subzones(df: DataFrame) -> DataFrame:
    """Move never-official labels into ``l4``; ``l3`` becomes the official zone; ``l4`` lower-cased.

    Expects ``zone`` and ``official_zone`` (after ``fill_zone_labels``).
    """
    unofficial = unofficial_zones(df).withColumn("_unofficial", F.lit(True))
    j = df.join(fitted(unofficial), "zone", "left")
    promote = F.coalesce(F.col("_unofficial"), F.lit(False))
    return j.withColumns(
        {
            "l4": F.lower(F.when(promote, F.col("zone")).otherwise(F.col("l4"))),
            "l3": F.col("official_zone"),
        }
    ).drop("_unofficial")


def geocode_lookup(geocodes: DataFrame) -> DataFrame:
    """One row per exact (lat, lon): smallest l3_OSM, then l4_OSM (NULLs last), names normalised."""
    best = geocodes.groupBy("lat", "lon").agg(
        F.min_by(
            F.struct("l3_OSM", "l4_OSM"),
            F.struct(F.col("l3_OSM").isNull(), "l3_OSM", F.col("l4_OSM").isNull(), "l4_OSM"),
        ).alias("_g")
    )
    return best.select(
        F.col("lat").alias("_g_lat"),
        F.col("lon").alias("_g_lon"),
        normalize_zone_value(F.col("_g.l3_OSM")).alias("osm_zone"),
        normalize_zone_value(F.col("_g.l4_OSM")).alias("osm_subzone"),
    )


def join_geocodes(df: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Add ``osm_zone`` matched on exact coordinates and fill ``l4`` from the sub-zone label.

    Expects ``official_zone``; sets ``l3`` to it on every row.  The lookup
    grows with the data, so it is joined by shuffle unless AQE finds it small.
    """
    look = geocode_lookup(geocodes)
    j = df.join(look, (df["lat"] == look["_g_lat"]) & (df["lon"] == look["_g_lon"]), "left")
    return j.withColumns(
        {"l4": F.coalesce(F.col("l4"), F.col("osm_subzone")), "l3": F.col("official_zone")}
    ).drop("_g_lat", "_g_lon", "osm_subzone")


def reverse_geocode(positions: DataFrame, shapes: DataFrame, decimals: int = 5) -> DataFrame:
    """Resolve each distinct rounded position once to its 'comuna' and 'barrio' names.

    ``positions`` has ``lat`` / ``lon`` (already unswapped).  Names keep their case.
    """
    pts = (
        positions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(F.bround("lat", decimals).alias("lat"), F.bround("lon", decimals).alias("lon"))
        .distinct()
    )
    pts = match_zone(pts, zone_index(shapes, "comuna", lower_names=False), out="suburb")
    pts = match_zone(pts, zone_index(shapes, "barrio", lower_names=False), out="neighbourhood")
    return pts.select("lat", "lon", "suburb", "neighbourhood")


def fill_coordinates(df: DataFrame, zone: str = "l3", fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULL lat / lon with the zone mean of that axis; ``coords_filled`` flags rows lacking either."""
    src = fit_on if fit_on is not None else df
    means = src.where(F.col(zone).isNotNull()).groupBy(zone).agg(
        F.avg("lat").alias("_mlat"), F.avg("lon").alias("_mlon")
    )
    lacking = F.col("lat").isNull() | F.col("lon").isNull()
    j = df.withColumn("coords_filled", lacking).join(fitted(means), zone, "left")
    return j.withColumns(
        {"lat": F.coalesce(F.col("lat"), F.col("_mlat")), "lon": F.coalesce(F.col("lon"), F.col("_mlon"))}
    ).drop("_mlat", "_mlon")


def in_city_lat(c):
    return (c > config.CITY_LAT_MIN) & (c < config.CITY_LAT_MAX)


def in_city_lon(c):
    return (c > config.CITY_LON_MIN) & (c < config.CITY_LON_MAX)


def in_city(lat: str = "lat", lon: str = "lon"):
    """Strictly inside the open city box (NULL gives false)."""
    return F.coalesce(in_city_lat(F.col(lat)) & in_city_lon(F.col(lon)), F.lit(False))


def repair_coordinates(df: DataFrame, zone: str = "l3") -> DataFrame:
    """On labelled rows NULL axes outside the city box; refill NULL axes from in-box zone centroids."""
    labelled = F.col(zone).isNotNull()
    lat_bad = labelled & F.coalesce(~in_city_lat(F.col("lat")), F.lit(False))
    lon_bad = labelled & F.coalesce(~in_city_lon(F.col("lon")), F.lit(False))
    staged = df.withColumns(
        {
            "coords_repaired": lat_bad | lon_bad | F.col("lat").isNull() | F.col("lon").isNull(),
            "lat": F.when(lat_bad, None).otherwise(F.col("lat")),
            "lon": F.when(lon_bad, None).otherwise(F.col("lon")),
        }
    )
    cents = df.where(labelled & in_city()).groupBy(zone).agg(F.avg("lat").alias("_clat"), F.avg("lon").alias("_clon"))
    j = staged.join(fitted(cents), zone, "left")
    return j.withColumns(
        {"lat": F.coalesce(F.col("lat"), F.col("_clat")), "lon": F.coalesce(F.col("lon"), F.col("_clon"))}
    ).drop("_clat", "_clon")


def names_premium_zone() -> Column:
    """Whether either text names the premium district."""
    t = F.coalesce(F.lower(F.col("title")).contains(PREMIUM_ZONE), F.lit(False))
    return t | F.coalesce(F.lower(F.col("description")).contains(PREMIUM_ZONE), F.lit(False))


def flag_premium_zone(df: DataFrame, zone: str = "l3", named: Column | None = None) -> DataFrame:
    """``in_premium_zone``: the zone is, or either text names, the premium district.

    ``named`` tells whether a text names it, where the texts were read before.
    """
    z = F.coalesce(F.lower(F.trim(F.col(zone))) == PREMIUM_ZONE, F.lit(False))
    return df.withColumn("in_premium_zone", z | (names_premium_zone() if named is None else named))
