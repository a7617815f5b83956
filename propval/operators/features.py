"""Derived predictors: ratios, quantile classes, area bands and area rescaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propval import config
from propval.functions.numeric import ratio
from propval.operators.quantiles import group_quantiles, quantiles_of
from propval.session import fitted

DIVISORS = (1000.0, 100.0, 10.0)


def count_and_area_ratios(df: DataFrame) -> DataFrame:
    """Area and count ratios; any NULL input or zero divisor gives NULL."""
    return df.withColumns(
        {
            "area_per_room": ratio("surface_covered", "rooms"),
            "non_bedrooms": F.col("rooms") - F.col("bedrooms"),
            "uncovered_area": F.col("surface_total") - F.col("surface_covered"),
            "area_per_bath": ratio("surface_total", "bathrooms"),
            "area_ratio": ratio("surface_total", "surface_covered"),
            "rooms_per_bedroom": ratio("rooms", "bedrooms"),
        }
    )


def ratio_features(df: DataFrame) -> DataFrame:
    """The ratios and the length of the description."""
    return count_and_area_ratios(df).withColumn("description_length", F.length("description"))


def quantile_edges(df: DataFrame, column: str, quantiles=config.AREA_QUANTILES) -> list[float]:
    """Exact interpolated quantiles of the non-NULL values, repeated edges dropped.

    The result is a handful of numbers (one per quantile), so it is returned
    to the driver and used as a literal in later expressions.
    """
    values = quantiles_of(df, column, list(quantiles)) or []
    edges = []
    for v in values:
        if not edges or v != edges[-1]:
            edges.append(v)
    return edges


def bin_by_edges(value: Column, edges: list[float]) -> Column:
    """Number of interior edges strictly below ``value`` (right-closed bins from 0); NULL stays NULL."""
    interior = edges[1:-1]
    if not interior:
        return F.when(value.isNotNull(), F.lit(0))
    count = sum((F.when(value > F.lit(e), 1).otherwise(0) for e in interior), F.lit(0))
    return F.when(value.isNotNull(), count).cast("int")


def quantile_bins(
    df: DataFrame,
    column: str = "surface_covered",
    quantiles=config.AREA_QUANTILES,
    out: str = "area_bin",
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the quantile class of ``column`` (edges fitted on ``fit_on``, default ``df``)."""
    edges = quantile_edges(fit_on if fit_on is not None else df, column, quantiles)
    return df.withColumn(out, bin_by_edges(F.col(column), edges))


def derive_features(df: DataFrame, fit_on: DataFrame | None = None, edges: list[float] | None = None) -> DataFrame:
    """Recompute the area class and the four basic ratios from current values.

    ``edges`` are area class edges already fitted (see ``quantile_edges``);
    without them they are fitted on ``fit_on`` (default ``df``).
    """
    from propval.operators.clean import with_ratios

    if edges is None:
        return with_ratios(quantile_bins(df, fit_on=fit_on))
    return with_ratios(df.withColumn("area_bin", bin_by_edges(F.col("surface_covered"), edges)))


BAND_QUANTILES = (0.025, 0.5, 0.975)


def area_bands(df: DataFrame) -> DataFrame:
    """Per non-NULL (rooms, bedrooms): 2.5 / 50 / 97.5 % interpolated quantiles of both areas."""
    q = list(BAND_QUANTILES)
    keys = ["rooms", "bedrooms"]
    counted = df.na.drop(subset=keys)
    g = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    for col, out in (("surface_total", "_t"), ("surface_covered", "_c")):
        g = g.join(group_quantiles(counted, keys, col, q, out=out).drop("n"), keys, "left")
    return g.select(
        "rooms",
        "bedrooms",
        "n",
        F.col("_t")[0].alias("total_low"),
        F.col("_t")[1].alias("total_median"),
        F.col("_t")[2].alias("total_high"),
        F.col("_c")[0].alias("covered_low"),
        F.col("_c")[1].alias("covered_median"),
        F.col("_c")[2].alias("covered_high"),
    )


def rescale_both_areas(
    df: DataFrame, tol: float = 0.5, candidates: Column | None = None, bands: DataFrame | None = None
) -> DataFrame:
    """Divide both areas by 1000, 100 or 10 when the quotient falls in its (rooms, bedrooms) band.

    Candidates have both areas, covered > 0 and a band (optionally narrowed by
    ``candidates``).  Divisors are tried in order; the first that fits either
    area is applied to each area that fits.  ``areas_rescaled`` marks changes.
    """
    bands = bands if bands is not None else area_bands(df)
    b = bands.select("rooms", "bedrooms", "total_low", "total_high", "covered_low", "covered_high")
    j = df.join(fitted(b), ["rooms", "bedrooms"], "left")
    st, sc = F.col("surface_total"), F.col("surface_covered")
    cand = st.isNotNull() & sc.isNotNull() & (sc > 0) & F.col("total_low").isNotNull() & F.col("covered_low").isNotNull()
    if candidates is not None:
        cand = cand & candidates
    cand = F.coalesce(cand, F.lit(False))

    def fits(area: Column, low: str, high: str, f: float) -> Column:
        q = area / F.lit(f)
        return F.coalesce((q > F.col(low) * (1 - tol)) & (q < F.col(high) * (1 + tol)), F.lit(False))

    new_t, new_c, changed = st, sc, F.lit(False)
    for f in reversed(DIVISORS):
        ft, fc = fits(st, "total_low", "total_high", f), fits(sc, "covered_low", "covered_high", f)
        hit = cand & (ft | fc)
        new_t = F.when(hit, F.when(ft, st / f).otherwise(st)).otherwise(new_t)
        new_c = F.when(hit, F.when(fc, sc / f).otherwise(sc)).otherwise(new_c)
        changed = hit | changed
    return j.withColumns({"surface_total": new_t, "surface_covered": new_c, "areas_rescaled": changed}).drop(
        "total_low", "total_high", "covered_low", "covered_high"
    )


def rescale_one_area(
    df: DataFrame, area: str = "surface_total", tol: float = 0.5, candidates: Column | None = None, flag: str = "area_rescaled"
) -> DataFrame:
    """Divide ``area`` by the first of 1000, 100, 10 it exceeds the other area by.

    The ratio ``area / other`` must lie strictly inside ``((1 - tol) f, (1 + tol) f)``
    and after dividing, total must stay strictly above covered.
    """
    other = "surface_covered" if area == "surface_total" else "surface_total"
    a, o = F.col(area), F.col(other)
    st, sc = F.col("surface_total"), F.col("surface_covered")
    cand = st.isNotNull() & sc.isNotNull() & (sc > 0) & (o != 0)
    if candidates is not None:
        cand = cand & candidates
    cand = F.coalesce(cand, F.lit(False))
    r = F.try_divide(a, o)
    new, changed = a, F.lit(False)
    for f in reversed(DIVISORS):
        divided = a / F.lit(f)
        t_after, c_after = (divided, sc) if area == "surface_total" else (st, divided)
        ok = cand & F.coalesce((r > (1 - tol) * f) & (r < (1 + tol) * f) & (t_after > c_after), F.lit(False))
        new = F.when(ok, divided).otherwise(new)
        changed = ok | changed
    return df.withColumns({area: new, flag: changed})


def repair_area_scale(train: DataFrame, score: DataFrame) -> DataFrame:
    """Scale back train areas that exceed anything in the score table.

    Score maxima (total, covered and ``m`` = max(total - covered)) are one
    aggregate row.  On train, from current areas at each step: both areas above
    the maxima -> ``rescale_both_areas(tol=0)``; total - covered > m ->
    ``rescale_one_area`` on total; total - covered < -m -> on covered.
    """
    mx = score.agg(
        F.max("surface_total").alias("t"),
        F.max("surface_covered").alias("c"),
        F.max(F.col("surface_total") - F.col("surface_covered")).alias("m"),
    ).first()
    st, sc = F.col("surface_total"), F.col("surface_covered")
    out = train
    flags = []
    if mx["t"] is not None and mx["c"] is not None:
        out = rescale_both_areas(out, tol=0.0, candidates=(st > mx["t"]) & (sc > mx["c"]))
        out = out.withColumnRenamed("areas_rescaled", "_r1")
        flags.append("_r1")
    if mx["m"] is not None:
        m = float(mx["m"])
        out = rescale_one_area(out, "surface_total", candidates=(st - sc) > m, flag="_r2")
        out = rescale_one_area(out, "surface_covered", candidates=(st - sc) < -m, flag="_r3")
        flags += ["_r2", "_r3"]
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f)
    return out.withColumn("areas_rescaled", any_flag).drop(*flags)
