"""Monthly price index of homes of equal size, kind and neighbourhood."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval.functions.zones import normalize_zone
from propval.operators.quantiles import group_quantiles
from propval.plans.report import zone_price_table
from propval.session import cut_lineage

# Prices per square metre outside this range are taken for errors.
PRICE_M2_RANGE = (500, 10_000)
CATEGORIES = ("month", "property_type", "zone")
# Share of a column's variation below which it counts as none.
NO_VARIATION = 1e-9


def month_effects(cells: pd.DataFrame) -> dict:
    """What each month adds to the log price against the month with the most listings.

    ``cells`` has one row per combination of ``CATEGORIES``, with the number of listings ``n``,
    the means of log area and log price, and the sums of squares and products around them.
    These hold all that least squares needs from the listings.  A month whose effect the other
    categories or the area could explain as well gets None.
    """
    levels = {c: pd.factorize(cells[c], use_na_sentinel=False) for c in CATEGORIES}
    design = np.hstack([np.eye(len(names))[codes] for codes, names in levels.values()])
    codes, months = levels["month"]
    sizes = np.bincount(codes, cells["n"])
    base = min(range(len(months)), key=lambda m: (-sizes[m], months[m]))

    # Area and price are first explained by the categories alone; what remains gives the slope.
    weight = np.sqrt(cells["n"].to_numpy(float))[:, None]
    means = cells[["area", "price"]].to_numpy(float)
    centre = np.average(means, axis=0, weights=cells["n"])
    around = (means - centre) * weight
    effects = np.linalg.lstsq(design * weight, around, rcond=None)[0]
    rest = around - design @ effects * weight
    squares = cells["area_squares"].sum() + rest[:, 0] @ rest[:, 0]
    products = cells["area_price"].sum() + rest[:, 0] @ rest[:, 1]
    spread = cells["area_squares"].sum() + around[:, 0] @ around[:, 0]
    has_slope = squares > NO_VARIATION * spread
    slope = products / squares if has_slope else 0.0

    # Directions that no listing can tell apart: a separable difference has no part in them.
    _, strength, directions = np.linalg.svd(design.T @ design)
    hidden = directions[strength <= NO_VARIATION * strength[0]]
    found = {}
    for m, month in enumerate(months):
        difference = np.zeros(design.shape[1])
        difference[m] += 1
        difference[base] -= 1
        by_area, by_price = difference @ effects
        separable = np.abs(hidden @ difference).max(initial=0) < 1e-6 and (has_slope or abs(by_area) < 1e-6)
        found[month] = float(by_price - slope * by_area) if separable else None
    return found


def monthly_price_index(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Listings, median price per square metre and price index of every month, in order.

    The index compares homes of equal covered area, property type and neighbourhood: 100 times
    the factor between the month's prices and those of the month with the most listings, which
    has 100.  It is NULL where the listings can't separate the month from the other effects.
    """
    priced = zone_price_table(listings, rates).where(F.col("price_m2").between(*PRICE_M2_RANGE))
    rows = cut_lineage(
        priced.select(
            F.trunc("start_date", "month").alias("month"),
            "property_type",
            F.trim(normalize_zone(F.col("l3"))).alias("zone"),
            "price_m2",
            F.ln("surface_covered").alias("area"),
            F.ln("price").alias("price"),
        )
    )
    # One row per combination of categories reaches the driver, however many listings there are.
    cells = rows.groupBy(*CATEGORIES).agg(
        F.count("*").alias("n"),
        F.avg("area").alias("area"),
        F.avg("price").alias("price"),
        (F.var_pop("area") * F.count("*")).alias("area_squares"),
        (F.covar_pop("area", "price") * F.count("*")).alias("area_price"),
    )
    cells = cells.toPandas()
    effects = month_effects(cells) if len(cells) else {}
    index = listings.sparkSession.createDataFrame(list(effects.items()), "month date, effect double")
    months = group_quantiles(rows, ["month"], "price_m2", [0.5]).join(F.broadcast(index), "month")
    return months.select(
        "month", "n", F.col("q")[0].alias("median_price_m2"), (100 * F.exp("effect")).alias("index")
    ).orderBy("month")
