"""How long adverts stay published, with those still online counted fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propval.functions.zones import normalize_zone
from propval.session import cut_lineage

# Column of the result -> share of adverts still published after that many days.
SHARES_LEFT = {"q25_days": 0.75, "median_days": 0.5, "q75_days": 0.25}


def advert_lifetimes(postings: DataFrame) -> DataFrame:
    """One row per advert with its ``days`` online and whether it is still ``open``.

    Postings equal in title and description are one advert, from its first start to its last
    end; a posting without either text has no advert.  The export day is the last start of all
    postings: adverts that end later are open, with their days up to then.  Adverts that end
    before they start are left out.  ``zone`` and ``property_type`` are those of the last posting.
    """
    export = postings.agg(F.max("start_date")).first()[0]
    adverts = (
        postings.where("title IS NOT NULL AND description IS NOT NULL")
        .groupBy("title", "description")
        .agg(
            F.min("start_date").alias("start"),
            F.max("end_date").alias("end"),
            F.max_by(F.struct("l3", "property_type"), F.struct("start_date", "id")).alias("last"),
        )
        .where(F.col("end") >= F.col("start"))
    )
    day = F.lit(export).cast("date")
    return adverts.select(
        F.trim(normalize_zone(F.col("last.l3"))).alias("zone"),
        "last.property_type",
        F.date_diff(F.least("end", day), "start").alias("days"),
        (F.col("end") > day).alias("open"),
    )


def days_on_market(postings: DataFrame) -> DataFrame:
    """Days until a quarter, half and three quarters of the adverts are gone, per zone and property type.

    An open advert has lasted at least its days so far, so the share still online is the
    Kaplan-Meier estimate: the product over the days up to then of the share of adverts online
    that long which did not end on that day.  A quantile that the open adverts hide is NULL.
    Adverts without a zone are left out.
    """
    keys = ["zone", "property_type"]
    # At most one row per day count of a group, so the windows below stay small.
    by_days = cut_lineage(
        advert_lifetimes(postings)
        .where("zone IS NOT NULL")
        .groupBy(*keys, "days")
        .agg(F.count("*").alias("adverts"), F.count_if("open").alias("still_open"))
    )
    group = Window.partitionBy(*keys)
    online = F.sum("adverts").over(group.orderBy(F.desc("days")))
    staying = by_days.withColumn("staying", 1 - (F.col("adverts") - F.col("still_open")) / online)
    left = staying.withColumn("left", F.round(F.product("staying").over(group.orderBy("days")), 9))
    quantiles = [F.min(F.when(F.col("left") <= share, F.col("days"))).alias(name) for name, share in SHARES_LEFT.items()]
    return left.groupBy(*keys).agg(F.sum("adverts").alias("n"), F.sum("still_open").alias("n_open"), *quantiles)
