"""Adverts over time and adverts worth a second look: price changes of reposts, suspicious values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propval.config import AREA_COLUMNS, COUNT_COLUMNS
from propval.functions.zones import normalize_zone
from propval.operators import clean
from propval.operators.dedupe import TEXT_KEYS
from propval.operators.geo import assign_zone, in_city
from propval.operators.neighbors import local_outlier_factor
from propval.session import fitted


def last_of_day_pairs(postings: DataFrame) -> DataFrame:
    """Of postings equal in texts and dates the one with the highest id."""
    keys = ("start_date", "end_date", *TEXT_KEYS)
    rest = F.struct(*(c for c in postings.columns if c not in keys))
    return postings.groupBy(*keys).agg(F.max_by(rest, "id").alias("last")).select(*keys, "last.*")


def repost_price_changes(postings: DataFrame) -> DataFrame:
    """First and last price of every advert posted more than once, and how often it was cut or raised.

    ``postings`` have a ``price`` in one currency; those without one, or without a text, don't
    count.  An advert is all postings of one text, in the order of start date and id.

    Neighbouring postings are compared within months first, then the ends of the months.  A
    month of one text has at most as many rows as its dates allow, so that an advert posted
    again and again is spread over tasks.
    """
    rows = last_of_day_pairs(postings.na.drop(subset=list(TEXT_KEYS))).where("price IS NOT NULL")
    # A checksum of both texts stands for them, so that long texts are shuffled once.
    text = F.sha2(F.concat(F.length("title"), F.lit(" "), "title", "description"), 256)
    rows = rows.select(text.alias("text"), F.trunc("start_date", "month").alias("month"), "start_date", "id", "price")
    order = F.struct("start_date", "id")

    def steps(before: Column, now: Column) -> dict:
        return {"cut": F.coalesce((now < before).cast("long"), F.lit(0)), "raised": F.coalesce((now > before).cast("long"), F.lit(0))}

    within = F.lag("price").over(Window.partitionBy("text", "month").orderBy("start_date", "id"))
    months = (
        rows.withColumns(steps(within, F.col("price")))
        .groupBy("text", "month")
        .agg(
            F.count("*").alias("n"),
            F.sum("cut").alias("cuts"),
            F.sum("raised").alias("raises"),
            F.min(F.struct("start_date", "id", "price")).alias("first"),
            F.max(F.struct("start_date", "id", "price")).alias("last"),
        )
    )
    between = F.lag("last.price").over(Window.partitionBy("text").orderBy("month"))
    found = (
        months.withColumns(steps(between, F.col("first.price")))
        .groupBy("text")
        .agg(
            F.sum("n").alias("n_postings"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum(F.col("cuts") + F.col("cut")).alias("n_cuts"),
            F.sum(F.col("raises") + F.col("raised")).alias("n_raises"),
        )
        .where("n_postings > 1")
    )
    return found.select(
        "last.id",
        "n_postings",
        F.col("first.start_date").alias("first_date"),
        F.col("last.start_date").alias("last_date"),
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
        (F.col("last.price") / F.col("first.price") - 1).alias("change"),
        "n_cuts",
        "n_raises",
    )


def _nulled(columns) -> Column:
    """Whether a cleaning step turned any of ``columns`` (kept as ``old``) to NULL."""
    found = F.lit(False)
    for c in columns:
        found = found | (F.col(f"old.{c}").isNotNull() & F.col(c).isNull())
    return found


def review_worklist(listings: DataFrame, shapes: DataFrame, min_lof: float = 1.5) -> DataFrame:
    """One row per listing and problem, the listings with most problems first.

    ``listings`` have prices in dollars and raw, swapped positions.  Besides broken rules and
    values that cleaning would remove, a listing is suspicious if it lies outside the city,
    names another neighbourhood than the one at its position, or has a combination of counts
    whose local outlier factor is above ``min_lof``.
    """
    counts, areas = COUNT_COLUMNS, AREA_COLUMNS
    kept = F.struct(*counts, *areas, "price").alias("old")
    placed = assign_zone(clean.swap_coordinates(listings), shapes).select("*", kept)
    cleaned = clean.null_placeholder_prices(clean.null_invalid_areas(clean.null_invalid_counts(placed)))
    old = {c: F.col(f"old.{c}") for c in (*counts, *areas)}
    rare = local_outlier_factor(listings, counts).where(F.col("lof") > min_lof)
    rare = rare.select(*(F.col(c).alias(f"rare_{c}") for c in counts))
    same = [old[c] == F.col(f"rare_{c}") for c in counts]
    cleaned = cleaned.join(fitted(rare), same[0] & same[1] & same[2], "left")
    named, official = (F.trim(normalize_zone(F.col(c))) for c in ("l3", "official_zone"))
    problems = {
        "invalid_count": _nulled(counts),
        "invalid_area": _nulled(areas),
        "placeholder_price": _nulled(["price"]),
        "outside_city": F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~in_city(),
        "wrong_zone": named != official,
        "rare_counts": F.col("rare_rooms").isNotNull(),
    }
    listed = F.array_compact(F.array(*(F.when(found, F.lit(name)) for name, found in problems.items())))
    rules = clean.broken_rules(old)
    found = cleaned.select("id", F.concat(rules, listed).alias("problems"))
    rows = found.select("id", F.explode("problems").alias("problem"), F.size("problems").cast("long").alias("n_problems"))
    return rows.orderBy(F.desc("n_problems"), "id", "problem")
