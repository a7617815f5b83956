"""The nearest comparable adverts of each listing, as an appraiser looks for them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propval.operators.geo import in_city
from propval.session import bounded_broadcast, cut_lineage

# Distances count to this many decimals of a degree (about 0.1 mm).
DECIMALS = 9
# A group with fewer adverts is searched whole at once.
SMALL_GROUP = 500


def _group_widths(points: DataFrame, keys: list[str], k: int) -> DataFrame:
    """For each group the width of its first search cells and the width that covers all of it.

    Cells start with about ``k`` adverts in nine of them, if adverts were spread evenly.
    """
    side = F.greatest(F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon"), F.lit(1e-9))
    groups = points.groupBy(*keys).agg(F.count("*").alias("n"), side.alias("side"))
    even = F.col("side") * F.sqrt(F.lit(float(k)) / F.col("n")) / 3
    return groups.select(*keys, F.when(F.col("n") <= SMALL_GROUP, 1e3).otherwise(even).alias("width"))


def nearest_in_group(places: DataFrame, points: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` nearest ``points`` (id, lat, lon) of each of ``places`` (lat, lon) with equal ``keys``.

    Returns places as q_lat and q_lon, with ``keys``, ``id``, ``distance`` and ``rank``.  Equal
    distances rank by id.  Each group has a grid of its own; a place is done when its k-th
    point is nearer than a cell is wide, and looks in cells twice as wide otherwise, so no
    point is missed and no group is compared as a whole unless it is small.
    """
    keys = list(keys)
    # Of many adverts at one position only the first k can be among the nearest.
    first = Window.partitionBy(*keys, "lat", "lon").orderBy("id")
    points = points.select(*keys, "id", "lat", "lon").withColumn("turn", F.row_number().over(first)).where(F.col("turn") <= k).drop("turn")
    points = cut_lineage(points)
    widths = bounded_broadcast(_group_widths(points, keys, k))
    points = points.join(widths, keys)
    # Groups without any point have no comparable advert.
    pending = places.select(*keys, F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon")).distinct().join(widths, keys)
    around = F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1))))
    best = Window.partitionBy(*keys, "q_lat", "q_lon").orderBy("distance", "id")
    done = None
    scale = 1.0
    while True:
        size = F.col("width") * scale
        cells = points.withColumns({"x": F.floor(F.col("lat") / size), "y": F.floor(F.col("lon") / size)}).drop("width")
        asked = pending.withColumn("step", around)
        asked = asked.withColumns({"x": F.floor(F.col("q_lat") / size) + F.col("step.x"), "y": F.floor(F.col("q_lon") / size) + F.col("step.y")}).drop("step")
        distance = F.round(F.sqrt(F.pow(F.col("lat") - F.col("q_lat"), 2) + F.pow(F.col("lon") - F.col("q_lon"), 2)), DECIMALS)
        found = asked.join(cells, [*keys, "x", "y"]).select(*keys, "q_lat", "q_lon", "width", "id", distance.alias("distance"))
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        # All points within a cell's width were seen; rounding may move one by half a unit.
        surely = (F.col("rank") == k) & (F.col("distance") + 10.0**-DECIMALS <= size)
        whole = F.lit(1.0) <= size
        sure = F.max(surely | whole).over(Window.partitionBy(*keys, "q_lat", "q_lon"))
        found = cut_lineage(found.withColumn("sure", sure).where("sure").drop("sure", "width"))
        done = found if done is None else done.union(found)
        pending = cut_lineage(pending.where(~whole).join(found.select(*keys, "q_lat", "q_lon").distinct(), [*keys, "q_lat", "q_lon"], "left_anti"))
        if pending.isEmpty():
            return done
        scale *= 2


def comparable_listings(score: DataFrame, adverts: DataFrame, k: int = 7, min_area: float = 10.0) -> DataFrame:
    """The ``k`` nearest comparable ``adverts`` of every listing in ``score``, and the price they suggest.

    ``adverts`` have a ``price_m2``; comparable ones agree in property type and rooms, and a
    listing without rooms accepts any.  Positions outside the city, or missing, have no
    neighbours.  ``suggested_price`` is the listing's covered area times the median price per
    m2 of its comparables, null without a plausible area.
    """
    points = adverts.where(in_city() & F.col("price_m2").isNotNull())
    asked = score.where(in_city()).select("id", "property_type", "rooms", "lat", "lon", "surface_covered")
    found = None
    for rows, keys in ((asked.where("rooms IS NOT NULL"), ["property_type", "rooms"]), (asked.where("rooms IS NULL"), ["property_type"])):
        near = nearest_in_group(rows, points.na.drop(subset=keys), keys, k).withColumnRenamed("id", "comparable_id")
        near = near.withColumnsRenamed({"q_lat": "lat", "q_lon": "lon"})
        part = rows.join(near, [*keys, "lat", "lon"]).select("id", "rank", "comparable_id", "distance", "surface_covered")
        found = part if found is None else found.union(part)
    found = found.join(points.select(F.col("id").alias("comparable_id"), "price_m2"), "comparable_id")
    # At most k rows each.
    middle = F.median("price_m2").over(Window.partitionBy("id"))
    area = F.when(F.col("surface_covered") >= min_area, F.col("surface_covered"))
    return found.select("id", F.col("rank").cast("int").alias("rank"), "comparable_id", "distance", "price_m2", (area * middle).alias("suggested_price"))
