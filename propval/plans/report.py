"""What a square metre costs in each neighbourhood, from raw train listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval.operators.clean import filter_market, null_placeholder_prices
from propval.operators.currency import convert_currency
from propval.operators.dedupe import dedupe_postings
from propval.functions.numeric import ratio
from propval.operators.quantiles import group_quantiles
from propval.session import cut_lineage


REPORT_COLUMNS = ("id", "start_date", "end_date", "title", "description", "l3", "property_type", "surface_covered", "price", "currency")


def price_per_m2(postings: DataFrame, rates: DataFrame, min_area: float = 10.0) -> DataFrame:
    """Postings with the price in dollars and ``price_m2`` (bad areas and prices NULLed)."""
    usd = convert_currency(postings, rates)
    cleaned = null_placeholder_prices(
        usd.withColumn("surface_covered", F.when(F.col("surface_covered") < min_area, None).otherwise(F.col("surface_covered")))
    )
    return cleaned.withColumn("price_m2", ratio("price", "surface_covered"))


def zone_price_table(listings: DataFrame, rates: DataFrame, keep: tuple = ()) -> DataFrame:
    """Scoped, deduplicated, converted listings with ``price_m2``; ``keep`` names further columns to carry."""
    return price_per_m2(dedupe_postings(filter_market(listings).select(*REPORT_COLUMNS, *keep)), rates)


def rank_zones(priced: DataFrame, zone: str = "l3", by: str | None = None) -> DataFrame:
    """Per zone (and ``by`` value) with a price per m2: count, mean, std, min, exact quartiles, max.

    Ordered by mean descending, then the keys.  Rows with a NULL zone or
    ``by`` value are left out.
    """
    extra = [by] if by else []
    cond = F.col(zone).isNotNull() & F.col("price_m2").isNotNull()
    for c in extra:
        cond = cond & F.col(c).isNotNull()
    # Two aggregates read these columns; materialise them once.
    kept = cut_lineage(priced.where(cond).select(F.col(zone).alias("zone"), *extra, "price_m2"))
    keys = ["zone", *extra]
    stats = kept.groupBy(*keys).agg(
        F.count("price_m2").alias("n"),
        F.avg("price_m2").alias("mean"),
        F.stddev_samp("price_m2").alias("std"),
        F.min("price_m2").alias("min"),
        F.max("price_m2").alias("max"),
    )
    # Quartiles come from the distributed exact quantiles, so a zone holding a large
    # share of the listings is never gathered into one task.
    quartiles = group_quantiles(kept, keys, "price_m2", [0.25, 0.5, 0.75], out="_q").drop("n")
    stats = stats.join(quartiles, keys, "left")
    return stats.select(
        *keys, "n", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max",
    ).orderBy(F.desc("mean"), *[F.asc(k) for k in keys])


def zone_price_report(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Zones ranked by mean price per m2 after scoping, dedup, conversion and cleanup."""
    return rank_zones(zone_price_table(listings, rates))


def zone_type_price_report(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """The same report per neighbourhood and property type (a house and a flat in one zone differ)."""
    return rank_zones(zone_price_table(listings, rates), by="property_type")
