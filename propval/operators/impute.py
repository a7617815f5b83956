"""Imputation and repair of counts, areas, prices and zone statistics.

Group statistics (modes, means, medians) are fitted as small aggregates and
attached with size-checked broadcast joins; rows never pass through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propval import config
from propval.functions.text import BEDROOMS_PATTERN, ROOMS_PATTERN, extract_count
from propval.operators.clean import order_areas
from propval.operators.features import quantile_bins
from propval.operators.quantiles import group_quantiles
from propval.session import fitted


def extract_rooms(df: DataFrame) -> DataFrame:
    """Room counts stated in the title and in the description (first match each)."""
    return df.withColumns(
        {
            "rooms_from_title": extract_count(F.col("title"), ROOMS_PATTERN),
            "rooms_from_description": extract_count(F.col("description"), ROOMS_PATTERN),
        }
    )


def extract_bedrooms(df: DataFrame) -> DataFrame:
    """Bedroom counts stated in the title and in the description (first match each)."""
    return df.withColumns(
        {
            "bedrooms_from_title": extract_count(F.col("title"), BEDROOMS_PATTERN),
            "bedrooms_from_description": extract_count(F.col("description"), BEDROOMS_PATTERN),
        }
    )


def stated_count(pattern: str) -> Column:
    """The larger of the counts stated in title and description."""
    return F.greatest(extract_count(F.col("title"), pattern), extract_count(F.col("description"), pattern))


def impute_rooms(df: DataFrame, drop_missing: bool = True, stated: Column | None = None) -> DataFrame:
    """Fill NULL rooms from the text (the larger value), else bedrooms + 1.

    ``stated`` is the count read from the texts, where that was done before.
    A text value not above the bedrooms is rejected.  ``rooms_imputed`` flags
    every row whose rooms was NULL; with ``drop_missing`` (train) rows still
    NULL are dropped.
    """
    t = stated_count(ROOMS_PATTERN) if stated is None else stated
    missing = F.col("rooms").isNull()
    usable = t.isNotNull() & ~F.coalesce(t <= F.col("bedrooms"), F.lit(False))
    filled = F.when(usable, t).otherwise(F.col("bedrooms") + 1)
    out = df.withColumns({"rooms": F.when(missing, filled).otherwise(F.col("rooms")), "rooms_imputed": missing})
    return out.where(F.col("rooms").isNotNull()) if drop_missing else out


def impute_bedrooms(
    df: DataFrame, drop_missing: bool = True, studio_rule: bool = True, stated: Column | None = None
) -> DataFrame:
    """Fill NULL bedrooms from the text, else rooms - 1; apartments with one room get 0.

    ``stated`` is the count read from the texts, where that was done before.
    A text value not below the rooms is rejected.  The studio rule overrides
    any value and sets no flag.
    """
    t = stated_count(BEDROOMS_PATTERN) if stated is None else stated
    missing = F.col("bedrooms").isNull()
    usable = t.isNotNull() & ~F.coalesce(t >= F.col("rooms"), F.lit(False))
    filled = F.when(usable, t).otherwise(F.col("rooms") - 1)
    beds = F.when(missing, filled).otherwise(F.col("bedrooms"))
    if studio_rule:
        studio = F.coalesce((F.col("property_type") == "Departamento") & (F.col("rooms") == 1), F.lit(False))
        beds = F.when(studio, F.lit(0.0)).otherwise(beds)
    out = df.withColumns({"bedrooms": beds, "bedrooms_imputed": missing})
    return out.where(F.col("bedrooms").isNotNull()) if drop_missing else out


def mode_by(df: DataFrame, keys, value: str, out: str) -> DataFrame:
    """Most frequent non-NULL ``value`` per non-NULL ``keys`` (smallest on ties)."""
    keys = list(keys)
    return (
        df.na.drop(subset=keys + [value])
        .groupBy(*keys)
        .agg(F.mode(value, True).alias(out))
    )


def impute_bathrooms(df: DataFrame, fit_on: DataFrame | None = None, default: float = 1.0) -> DataFrame:
    """Fill NULL bathrooms with the mode for the same (rooms, bedrooms), else ``default``."""
    modes = mode_by(fit_on if fit_on is not None else df, ["rooms", "bedrooms"], "bathrooms", "_bath_mode")
    j = df.join(fitted(modes), ["rooms", "bedrooms"], "left")
    missing = F.col("bathrooms").isNull()
    return j.withColumns(
        {
            "bathrooms": F.coalesce(F.col("bathrooms"), F.col("_bath_mode"), F.lit(default)),
            "bathrooms_imputed": missing,
        }
    ).drop("_bath_mode")


def repair_rooms_by_bin_median(df: DataFrame, fit_on: DataFrame | None = None, quantiles=config.AREA_DECILES) -> DataFrame:
    """Rows with one room take the median rooms of their covered-area decile."""
    source = fit_on if fit_on is not None else df
    from propval.operators.features import quantile_edges, bin_by_edges

    edges = quantile_edges(source, "surface_covered", quantiles)
    binned_src = source.withColumn("_bin", bin_by_edges(F.col("surface_covered"), edges))
    medians = (
        binned_src.where(F.col("_bin").isNotNull() & F.col("rooms").isNotNull())
        .groupBy("_bin")
        .agg(F.median("rooms").alias("_bin_rooms"))
    )
    binned = df.withColumn("_bin", bin_by_edges(F.col("surface_covered"), edges))
    j = binned.join(fitted(medians), "_bin", "left")
    one = F.coalesce(F.col("rooms") == 1, F.lit(False)) & F.col("_bin").isNotNull() & F.col("_bin_rooms").isNotNull()
    return j.withColumn("rooms", F.when(one, F.col("_bin_rooms")).otherwise(F.col("rooms"))).drop("_bin", "_bin_rooms")


def impute_by_mode(df: DataFrame, donors: DataFrame, house_rule: bool = False, fit_on: DataFrame | None = None) -> DataFrame:
    """Donor-mode imputation of counts (rooms by bedrooms, bedrooms by rooms, baths by bedrooms).

    Donors are complete rows (e.g. train and score together).  Order: rooms,
    the one-room repair for houses, bedrooms, the swap / +1 rules, bathrooms,
    the studio rule; missing modes fall back to 1.  The one-room repair takes
    its area deciles and their medians from ``fit_on`` with rooms filled likewise, by default
    from ``df``.
    """
    from propval.operators.clean import order_counts, set_fixed_counts

    complete = donors.na.drop(subset=list(config.COUNT_COLUMNS))
    rooms_by_beds = mode_by(complete, ["bedrooms"], "rooms", "_m_rooms")
    beds_by_rooms = mode_by(complete, ["rooms"], "bedrooms", "_m_beds")
    baths_by_beds = mode_by(complete, ["bedrooms"], "bathrooms", "_m_baths")
    flags = {f"{c}_imputed": F.col(c).isNull() for c in config.COUNT_COLUMNS}
    out = df.withColumns(flags)
    lookup = fitted(rooms_by_beds)

    def with_rooms(rows: DataFrame) -> DataFrame:
        rooms = F.coalesce(F.col("rooms"), F.col("_m_rooms"), F.lit(1.0))
        return rows.join(lookup, "bedrooms", "left").withColumn("rooms", rooms).drop("_m_rooms")

    out = with_rooms(out)
    if house_rule:
        out = repair_rooms_by_bin_median(out, fit_on if fit_on is None else with_rooms(fit_on))
    out = out.join(fitted(beds_by_rooms), "rooms", "left").withColumn(
        "bedrooms", F.coalesce(F.col("bedrooms"), F.col("_m_beds"), F.lit(1.0))
    ).drop("_m_beds")
    out = order_counts(out)
    out = out.join(fitted(baths_by_beds), "bedrooms", "left").withColumn(
        "bathrooms", F.coalesce(F.col("bathrooms"), F.col("_m_baths"), F.lit(1.0))
    ).drop("_m_baths")
    return set_fixed_counts(out)


def impute_areas(df: DataFrame, drop_missing: bool = True, fit_on: DataFrame | None = None, use_means: bool = True) -> DataFrame:
    """Fill areas from each other, then from the mean per rooms, then order them.

    (1) NULL total takes covered; (2) still NULL: mean total per rooms (after
    step 1); (3) NULL covered takes total; (4) still NULL: mean covered per
    rooms.  Train rows still NULL are dropped; then ``order_areas``.
    """
    st, sc = F.col("surface_total"), F.col("surface_covered")
    out = df.withColumns({"total_imputed": st.isNull(), "covered_imputed": sc.isNull()})
    out = out.withColumn("surface_total", F.coalesce(st, sc))
    if use_means:
        src = fit_on.withColumn("surface_total", F.coalesce(st, sc)) if fit_on is not None else out
        means_t = src.where(F.col("rooms").isNotNull()).groupBy("rooms").agg(F.avg("surface_total").alias("_mt"))
        out = out.join(fitted(means_t), "rooms", "left").withColumn(
            "surface_total", F.coalesce(F.col("surface_total"), F.col("_mt"))
        ).drop("_mt")
    out = out.withColumn("surface_covered", F.coalesce(F.col("surface_covered"), F.col("surface_total")))
    if use_means:
        src = fit_on.withColumn("surface_covered", F.coalesce(sc, st)) if fit_on is not None else out
        means_c = src.where(F.col("rooms").isNotNull()).groupBy("rooms").agg(F.avg("surface_covered").alias("_mc"))
        out = out.join(fitted(means_c), "rooms", "left").withColumn(
            "surface_covered", F.coalesce(F.col("surface_covered"), F.col("_mc"))
        ).drop("_mc")
    if drop_missing:
        out = out.na.drop(subset=["surface_total", "surface_covered"])
    return order_areas(out)


def impute_price(df: DataFrame, area: str = "surface_covered") -> DataFrame:
    """NULL prices become ``area * zone_price_m2``; ``price_imputed`` flags them."""
    missing = F.col("price").isNull()
    return df.withColumns(
        {
            "price": F.when(missing, F.col(area) * F.col("zone_price_m2")).otherwise(F.col("price")),
            "price_imputed": missing,
        }
    )


def impute_median(df: DataFrame, columns, fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of each column with the interpolated median of its non-NULL values.

    The medians (exact, computed without gathering a column in one task) are a
    few numbers, used as literals.
    """
    columns = list(columns)
    src = fit_on if fit_on is not None else df
    entries = ", ".join(f"'{c}', CAST(`{c}` AS double)" for c in columns)
    long = src.selectExpr(f"stack({len(columns)}, {entries}) AS (column, value)")
    med = {r["column"]: r["q"][0] for r in group_quantiles(long, ["column"], "value", [0.5]).collect()}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(med.get(c))) for c in columns})
