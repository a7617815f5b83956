"""Outlier rules: range bounds, zone deviation, score envelope and trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval.config import ENVELOPE_MINIMUMS, SPAN_MINIMUMS, Preset
from propval.operators.clean import filter_ranges, in_bounds, with_price_m2, with_ratios
from propval.operators.encoding import zone_price_stats
from propval.session import fitted


def filter_zone_deviation(
    df: DataFrame, sigma: float | None = 1.5, gap: float | None = 4000.0, with_stats: bool = True
) -> DataFrame:
    """Keep rows whose price per m2 is within ``sigma`` std and ``gap`` of the zone mean.

    With ``with_stats`` the zone statistics are computed in-sample on ``df``;
    otherwise ``zone_price_m2`` / ``zone_price_m2_std`` must already be present.
    A NULL std, zone or price fails; a sigma or gap of 0 / None disables that test.
    """
    if with_stats:
        df = zone_price_stats(df)
    dev = F.abs(F.col("price_m2") - F.col("zone_price_m2"))
    cond = F.col("price_m2").isNotNull() & F.col("zone_price_m2").isNotNull()
    if sigma:
        cond = cond & (dev < F.lit(sigma) * F.col("zone_price_m2_std"))
    if gap:
        cond = cond & (dev < F.lit(gap))
    return df.where(F.coalesce(cond, F.lit(False)))


def count_violations(df: DataFrame, bounds: dict) -> DataFrame:
    """Per bounded column: values strictly below the low bound and strictly above the high bound."""
    aggs, names = [], []
    for col, (low, high) in bounds.items():
        c = F.col(col)
        aggs.append(F.count_if(c < low) if low is not None else F.lit(0))
        aggs.append(F.count_if(c > high) if high is not None else F.lit(0))
        names.append(col)
    row = df.agg(*[a.cast("long").alias(f"_{i}") for i, a in enumerate(aggs)])
    stack = ", ".join(f"'{n}', _{2 * i}, _{2 * i + 1}" for i, n in enumerate(names))
    return row.selectExpr(f"stack({len(names)}, {stack}) as (column, n_below, n_above)")


def filter_envelope(train: DataFrame, score: DataFrame, minimums: dict = ENVELOPE_MINIMUMS) -> DataFrame:
    """Keep train rows with every column in ``[minimum, score maximum]`` (NULL fails).

    The score maxima are one aggregate row, used as literals.
    """
    mx = score.agg(*[F.max(c).alias(c) for c in minimums]).first()
    bounds = {c: (lo, mx[c]) for c, lo in minimums.items()}
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        cond = cond & (in_bounds(c, lo, hi) if hi is not None else F.lit(False))
    return train.where(cond)


def trim_to_span(train: DataFrame, score: DataFrame, segment: str = "segment", minimums: dict = SPAN_MINIMUMS) -> DataFrame:
    """Keep train rows that lie, in every column, between its minimum and the segment's score maximum.

    The maximums are one row per segment, joined as a table.  A NULL value fails, and so does
    a column for which the segment has no score value.
    """
    spans = with_ratios(score).groupBy(segment).agg(*(F.max(c).alias(f"_max_{c}") for c in minimums))
    inside = F.lit(True)
    for c, low in minimums.items():
        inside = inside & (F.col(c) >= low) & (F.col(c) <= F.col(f"_max_{c}"))
    return with_ratios(train).join(fitted(spans), segment).where(inside).drop(*(f"_max_{c}" for c in minimums))


def trim_and_refit(df: DataFrame, preset: Preset) -> DataFrame:
    """Range and zone-deviation trimming, then zone statistics refitted on the survivors.

    ``df`` is one segment.  In-sample zone statistics are attached, rows outside
    the preset's bounds (including the zone price bounds) are dropped, then the
    deviation test, and finally mean and std per zone are recomputed on what
    is left.
    """
    staged = zone_price_stats(with_ratios(with_price_m2(df)))
    bounds = dict(preset.bounds)
    bounds["zone_price_m2"] = preset.zone_bounds
    kept = filter_ranges(staged, bounds)
    kept = filter_zone_deviation(kept, preset.sigma, preset.gap, with_stats=False)
    return zone_price_stats(kept.drop("zone_price_m2", "zone_price_m2_std", "zone_n"))
