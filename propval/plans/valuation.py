"""End-to-end valuation runs: house and apartment feature tables, forests and predictions.

A run takes the raw train and score listings with their side tables and
returns the feature tables the model sees.  Each stage is a DataFrame
transformation; statistics (zone prices, modes, means, bins, medians) are
fitted on train and applied to score, so one advert is encoded the same way
whichever table it is in.  Train rows may be dropped by cleaning; score rows
never are, since every advert to value must get a price.

Stage boundaries are materialised with ``cut_lineage`` (a reliable checkpoint
in the shared checkpoint folder), which keeps the plans short and lets a lost
executor recompute from the last boundary instead of from the raw scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval import config
from propval.config import Preset
from propval.functions.zones import normalize_zone
from propval.operators import clean, currency, dedupe, encoding, features, geo, impute, model, patches, text
from propval.operators.outliers import filter_zone_deviation
from propval.operators.quantiles import quantiles_of
from propval.session import cut_lineage

# The predictors a valuation run may use, when present in both tables.
CANDIDATE_PREDICTORS = (
    "surface_covered",
    "surface_total",
    "rooms",
    "bedrooms",
    "bathrooms",
    "lat",
    "lon",
    "n_postings",
    "was_converted",
    "zone_matches",
    "is_ph",
    "area_per_bath",
    "area_per_room",
    "uncovered_area",
    "non_bedrooms",
    "rooms_imputed",
    "bedrooms_imputed",
    "bathrooms_imputed",
    "area_bin",
    "total_imputed",
    "covered_imputed",
    "areas_swapped",
    "zone_price_m2",
    "zone_price_m2_std",
    "estimated_price",
    "needs_work",
    "like_new",
    "is_duplex",
    "n_amenities",
    "in_premium_zone",
)


@dataclass(frozen=True)
class Stages:
    """Switches of the optional stages of a valuation run."""

    impute_counts: bool = True
    impute_areas: bool = True
    impute_price: bool = True
    estimated_price: bool = False
    text_features: bool = True
    subzones: bool = True
    geocodes: bool = True
    fill_coordinates: bool = True
    zone_price_cap: bool = True
    repair_area_scale: bool = False
    repair_coordinates: bool = False
    oof_zone_prices: bool = False


# The switches that each part of a run reads, besides those of the parts before it.
LOCATION_SWITCHES = ("subzones", "geocodes", "fill_coordinates", "repair_coordinates")
COUNT_SWITCHES = ("impute_counts", "impute_areas", "repair_area_scale")


HOUSE_STAGES = Stages()
APARTMENT_STAGES = Stages(subzones=False, geocodes=False, fill_coordinates=False, estimated_price=True, repair_area_scale=True)
# A neighbourhood has few parking spaces, so a space's own price must not be in its zone price.
PARKING_STAGES = replace(
    APARTMENT_STAGES, impute_counts=False, impute_price=False, zone_price_cap=False, repair_area_scale=False, oof_zone_prices=True
)


@dataclass
class Inputs:
    """The tables a valuation run reads; ``geocodes`` is optional."""

    train: DataFrame
    score: DataFrame
    rates: DataFrame
    patches: DataFrame
    shapes: DataFrame
    geocodes: DataFrame | None = None


def _scope(inp: Inputs, preset: Preset) -> tuple[DataFrame, DataFrame]:
    """Market scope, repost collapse, currency conversion and patches; texts end here.

    Patched prices are in dollars, so they are set after the conversion.
    """
    train = dedupe.dedupe_postings(clean.filter_market(inp.train))
    score = dedupe.count_postings(clean.drop_scope_columns(inp.score))
    train = currency.convert_currency(train, inp.rates)
    score = score.drop("currency").withColumn("was_converted", F.lit(False))
    train = patches.apply_patches(train, inp.patches, "train")
    # Every score listing is priced in the segment of its own type, so patches neither delete nor retype it.
    score = patches.apply_patches(score, patches.without_loss(inp.patches), "score")
    in_segment = F.col("property_type").isin(*preset.types)
    return text.read_texts(train, in_segment), text.read_texts(score, in_segment)


def _place(df: DataFrame, shapes: DataFrame, stages: Stages) -> DataFrame:
    """``zone`` and ``official_zone`` in one spelling, so that no neighbourhood has two names."""
    df = clean.swap_coordinates(df)
    if stages.repair_coordinates:
        df = geo.repair_coordinates(df).drop("coords_repaired")
    df = geo.validate_zone(df, shapes)
    df = df.withColumn("official_zone", normalize_zone(F.col("official_zone")))
    return df.withColumn("zone_matches", F.coalesce(F.col("zone") == F.col("official_zone"), F.lit(False)))


def _locate(train: DataFrame, score: DataFrame, inp: Inputs, stages: Stages) -> tuple[DataFrame, DataFrame]:
    """Unswap coordinates, match polygons, fill labels and coordinates, sub-zones and geocodes."""
    train, score = _place(train, inp.shapes, stages), _place(score, inp.shapes, stages)
    # Train rows without a position or a label cannot be placed and are dropped before any fill.
    train = clean.require_complete(train, ["lat", "lon", "l3"])
    # The polygon match is the costly step; the fills below each read it twice (fit and apply).
    train = cut_lineage(geo.fill_zone_labels(train, zone="zone"))
    score = cut_lineage(geo.fill_zone_labels(score, zone="zone"))
    if stages.fill_coordinates:
        score = geo.fill_coordinates(score, zone="zone", fit_on=train)
        train = geo.fill_coordinates(train, zone="zone")
    else:
        train = train.withColumn("coords_filled", F.lit(False))
        score = score.withColumn("coords_filled", F.col("lat").isNull() | F.col("lon").isNull())
    if stages.subzones:
        train, score = geo.promote_subzones(train), geo.promote_subzones(score)
    else:
        train = train.withColumn("l3", F.col("zone"))
        score = score.withColumn("l3", F.col("zone"))
    if stages.geocodes and inp.geocodes is not None:
        train = geo.join_geocodes(train, inp.geocodes).drop("osm_zone")
        score = geo.join_geocodes(score, inp.geocodes).drop("osm_zone")
    return cut_lineage(train), cut_lineage(score)


def _segment(df: DataFrame, preset: Preset) -> DataFrame:
    """Keep the preset's property types; PH is relabelled to the preset's target type."""
    if preset.ph_target:
        df = clean.recode_ph(df, preset.ph_target)
        kept = tuple(t for t in preset.types if t != "PH")
    else:
        df = df.withColumn("is_ph", F.lit(False))
        kept = preset.types
    return clean.filter_types(df, kept)


def _counts_and_areas(train: DataFrame, score: DataFrame, preset: Preset, stages: Stages) -> tuple[DataFrame, DataFrame]:
    """Invalid counts and areas to NULL, text and rule based count imputation, area fills."""
    train, score = clean.null_invalid_counts(train), clean.null_invalid_counts(score)
    studio = preset.name == "apartment"
    if stages.impute_counts:
        rooms, bedrooms = F.col("facts.rooms"), F.col("facts.bedrooms")
        train = impute.impute_bedrooms(impute.impute_rooms(train, True, rooms), True, studio, bedrooms)
        score = impute.impute_bedrooms(impute.impute_rooms(score, False, rooms), False, studio, bedrooms)
        score = impute.impute_bathrooms(score, fit_on=train)
        train = impute.impute_bathrooms(train)
    else:
        flags = {f"{c}_imputed": F.lit(False) for c in config.COUNT_COLUMNS}
        train, score = train.withColumns(flags), score.withColumns(flags)
    train, score = clean.null_invalid_areas(train), clean.null_invalid_areas(score)
    if stages.impute_areas:
        score = impute.impute_areas(score, drop_missing=False, fit_on=train)
        train = impute.impute_areas(train, drop_missing=True)
    else:
        train, score = clean.order_areas(train), clean.order_areas(score)
        flags = {"total_imputed": F.lit(False), "covered_imputed": F.lit(False)}
        train, score = train.withColumns(flags), score.withColumns(flags)
    if stages.repair_area_scale:
        train = features.repair_area_scale(train, score)
    train = cut_lineage(train)
    edges = features.quantile_edges(train, "surface_covered")
    train = features.derive_features(train, edges=edges)
    score = features.derive_features(score, edges=edges)
    return cut_lineage(train), cut_lineage(score)


def _trim(train: DataFrame, preset: Preset, stages: Stages) -> DataFrame:
    """Range bounds and zone deviation on the current encoding, then zone statistics refitted.

    Imputed prices get no price per m2, so the range rule drops them: an
    estimated target must not teach the model.
    """
    staged = clean.with_ratios(clean.with_price_m2(train))
    staged = staged.withColumn("price_m2", F.when(~F.col("price_imputed"), F.col("price_m2")))
    bounds = dict(preset.bounds)
    if stages.zone_price_cap:
        bounds["zone_price_m2"] = preset.zone_bounds
    kept = clean.filter_ranges(staged, bounds)
    kept = filter_zone_deviation(kept, preset.sigma, preset.gap, with_stats=False)
    return encoding.zone_price_stats(kept.drop("zone_price_m2", "zone_price_m2_std", "zone_n", "level"))


def _with_oof_prices(train: DataFrame) -> DataFrame:
    """Zone prices of train rows from the other folds, so that no row's own price is in its encoding."""
    found = encoding.zone_price_oof(train, train.limit(0)).select(
        "id", F.col("oof_price_m2").alias("zone_price_m2"), F.col("oof_price_m2_std").alias("zone_price_m2_std")
    )
    return cut_lineage(train.drop("zone_price_m2", "zone_price_m2_std").join(found, "id"))


def _price(train: DataFrame, score: DataFrame, preset: Preset, stages: Stages) -> tuple[DataFrame, DataFrame]:
    """Placeholder prices out, zone encoding, price imputation, trimming and the final score encoding."""
    train = clean.null_placeholder_prices(train)
    if stages.subzones:
        train = encoding.zone_price_backoff(train)
    else:
        train = encoding.zone_price_stats(train)
    if stages.impute_price:
        train = impute.impute_price(train)
    else:
        train = train.withColumn("price_imputed", F.lit(False))
    train = cut_lineage(_trim(train, preset, stages))
    score = encoding.apply_zone_price(score, train)
    if stages.oof_zone_prices:
        train = _with_oof_prices(train)
    if stages.estimated_price:
        train, score = encoding.estimate_price(train), encoding.estimate_price(score)
    return train, score


def feature_tables(inp: Inputs, preset: Preset, stages: Stages, shared: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """The cleaned, imputed and encoded train and score tables of one segment.

    Runs over the same inputs and preset may pass one ``shared`` dict: what their stages have
    in common is then computed once, up to the first switch in which they differ.
    """
    shared = {} if shared is None else shared
    place = tuple(getattr(stages, name) for name in LOCATION_SWITCHES)
    counts = place + tuple(getattr(stages, name) for name in COUNT_SWITCHES)
    if counts not in shared:
        if place not in shared:
            train, score = _scope(inp, preset)
            train, score = _locate(train, score, inp, stages)
            shared[place] = _segment(train, preset), _segment(score, preset)
        shared[counts] = _counts_and_areas(*shared[place], preset, stages)
    train, score = shared[counts]
    train, score = _price(train, score, preset, stages)
    if stages.text_features:
        train, score = text.features_from_facts(train), text.features_from_facts(score)
    return cut_lineage(train.drop("facts")), cut_lineage(score.drop("facts"))


def cross_fitted_prices(inp: Inputs, preset: Preset, stages: Stages, folds: int = 5, params: dict | None = None) -> DataFrame:
    """Every priced train listing of a segment with the price that the other folds suggest.

    Folds depend on ids alone.  For each fold a forest learns from the clean listings of the
    others; zone prices and trimming come from these as well, so a listing's own price never
    shapes its ``expected_price``.  Listings to judge take the way of score listings through
    the run, which drops none.  ``gap`` is price / expected_price - 1 and
    ``median_abs_gap`` the median of its size; the lowest gap comes first.
    """
    listings, _ = _scope(inp, preset)
    listings = cut_lineage(listings)
    train, judged = _locate(listings, listings, inp, stages)
    train, judged = _segment(train, preset), _segment(judged, preset)
    priced = clean.null_placeholder_prices(judged).where("price IS NOT NULL")
    train, judged = _counts_and_areas(train, priced, preset, stages)
    fold = encoding.fold_of("id", folds)

    def judge(k: int) -> DataFrame:
        known, own = _price(train.where(fold != k), judged.where(fold == k), preset, stages)
        if stages.text_features:
            known, own = text.features_from_facts(known), text.features_from_facts(own)
        known = cut_lineage(known)
        _, found = model.fit_predict(known, own, shared_predictors(known, own), params)
        prices = own.select("id", F.lit(k).alias("fold"), "price")
        return cut_lineage(prices.join(found.withColumnRenamed("prediction", "expected_price"), "id"))

    # While the forest of one fold grows, the tables of the next are made.
    with ThreadPoolExecutor(2) as pool:
        parts = [pool.submit(inheritable_thread_target(inp.train.sparkSession)(judge), k) for k in range(folds)]
        result = reduce(DataFrame.unionByName, [part.result() for part in parts])
    result = result.withColumn("gap", F.col("price") / F.col("expected_price") - 1)
    middle = quantiles_of(result.select(F.abs("gap").alias("size")), "size", [0.5])
    return result.withColumn("median_abs_gap", F.lit(middle[0] if middle else None).cast("double")).orderBy("gap", "id")


def shared_predictors(train: DataFrame, score: DataFrame, candidates=CANDIDATE_PREDICTORS) -> list[str]:
    """Candidates present in both tables, sorted by name."""
    return sorted(set(candidates) & set(train.columns) & set(score.columns))


@dataclass
class Valuation:
    """Result of a valuation run."""

    predictions: DataFrame
    predictors: list
    holdout_rmse: float | None
    importances: list
    rounds: int
    params: dict


def value(
    train: DataFrame,
    score: DataFrame,
    preset: Preset,
    params: dict | None = None,
    fraction: float | None = None,
) -> Valuation:
    """Prune predictors on a seeded holdout, then fit on all complete rows and price every score row."""
    predictors = shared_predictors(train, score)
    if fraction is None:
        n_train, n_score = train.count(), score.count()
        fraction = model.holdout_fraction(n_train, n_score)
    imp, rounds, _, _, rmse = model.prune_features(
        train, predictors, preset.importance_threshold, fraction=fraction, params=params
    )
    kept = sorted(p for p, _ in imp)
    _, pred = model.fit_predict(train, score, kept, params)
    p = dict(config.FOREST_PARAMS)
    p.update(params or {})
    p["holdout_fraction"] = fraction
    predictions = pred.select("id", F.col("prediction").alias("price"))
    return Valuation(predictions, kept, rmse, imp, rounds, p)


def value_parking(parking: DataFrame, apartments: DataFrame, score: DataFrame, params: dict | None = None, fraction: float = 0.1) -> Valuation:
    """Price parking spaces with a forest that learns from apartments as well.

    ``parking`` and ``apartments`` are train feature tables, ``score`` that of the spaces to
    price.  Values that a space lacks take the median of the train spaces.  The error is that
    of held-out parking spaces alone.
    """
    parking, score = (clean.with_ratios(clean.set_fixed_counts(df)).na.fill(0.0, ["area_per_bath"]) for df in (parking, score))
    known = [c for c in shared_predictors(parking, score) if c in apartments.columns]
    spaces = cut_lineage(model.as_features(parking, known))
    score = impute.impute_median(model.as_features(score, known, target=None), known, fit_on=spaces)
    spaces = impute.impute_median(spaces, known)
    pooled = spaces.withColumn("is_parking", F.lit(1.0)).unionByName(
        model.as_features(apartments, known).withColumn("is_parking", F.lit(0.0))
    )
    predictors = sorted([*known, "is_parking"])
    pooled = cut_lineage(model.complete_rows(pooled, predictors))
    forest, holdout, _ = model.train_forest(pooled, predictors, fraction, params=params)
    rmse = model.rmse_of(holdout.join(spaces.select("id"), "id", "left_semi"))
    _, found = model.fit_predict(pooled, score.withColumn("is_parking", F.lit(1.0)), predictors, params)
    settings = {**config.FOREST_PARAMS, **(params or {}), "holdout_fraction": fraction}
    prices = found.withColumnRenamed("prediction", "price")
    return Valuation(prices, predictors, rmse, model.importances(forest, predictors), 1, settings)


def stages_dict(stages: Stages) -> dict:
    return {k: str(v) for k, v in asdict(stages).items()}


@dataclass(frozen=True)
class Configuration:
    """Forest settings and changed stage switches of one run to compare."""

    params: dict = field(default_factory=dict)
    stages: dict = field(default_factory=dict)

    def named(self) -> dict[str, str]:
        switches = {name: "on" if on else "off" for name, on in self.stages.items()}
        return {name: str(value) for name, value in sorted({**self.params, **switches}.items())}


def evaluate_configurations(inp: Inputs, preset: Preset, stages: Stages, configurations: Sequence[Configuration]) -> list[dict]:
    """Train and holdout RMSE of every configuration, each on the feature tables that its stages give.

    Configurations that switch the same stages share their tables; others share the stages
    before the first difference.
    """
    groups: dict[Stages, list[Configuration]] = {}
    for c in configurations:
        groups.setdefault(replace(stages, **c.stages), []).append(c)
    shared, results = {}, []
    for changed, members in groups.items():
        train, score = feature_tables(inp, preset, changed, shared)
        scored = model.evaluate_configs(train, shared_predictors(train, score), [c.params for c in members])
        for c, row in zip(members, scored, strict=True):
            named = c.named()
            results.append(dict(row, label=",".join(f"{k}={v}" for k, v in named.items()), params=named))
    return results
