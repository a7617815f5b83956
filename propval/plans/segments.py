"""Segment run: houses, apartments and parking cleaned apart, apartments and parking pooled.

This is the donor-based variant of the valuation cleaning.  Counts are filled
from the modes of complete rows of train and score together, houses listed
with one room take the median of their covered-area decile, train rows are
kept inside the score table's envelope, and the zone price per m2 is
encoded per (zone, property type).  The result holds the house table and the
pooled apartment and parking table, marked by ``segment`` and ``role``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval import config
from propval.operators import clean, currency, encoding, features, impute, outliers, patches, text
from propval.plans.locations import repair_locations
from propval.session import cut_lineage

# Count rules of this run, per property type.
COUNT_RULES = {"Departamento": "segment_apartment", "Cochera": "parking", "*": "segment_house"}

# Which property types each segment holds.
SEGMENT_TYPES = {"house": ("Casa",), "apartment": ("Departamento",), "parking": ("Cochera",)}

ZONE_KEYS = ("l3", "property_type")


def _typed(df: DataFrame) -> DataFrame:
    """Type indicators, with PH units still flagged although they count as houses."""
    return clean.one_hot(df.withColumnRenamed("is_ph", "was_ph")).withColumn("is_ph", F.col("was_ph")).drop("was_ph")


def _without_texts(df: DataFrame) -> DataFrame:
    """What the run needs to know of the texts, in their place."""
    return text.read_texts(df.withColumn("description_length", F.length("description")), F.lit(True))


def _prepare(train: DataFrame, score: DataFrame, patch_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scope, fixed-rate conversion, location repair, type indicators, patches, invalid values."""
    train = _without_texts(currency.convert_fixed_rate(clean.filter_market(train)))
    score = _without_texts(clean.drop_scope_columns(score).drop("currency").withColumn("was_converted", F.lit(False)))
    # Reading texts is costly, and the location repair reads its input several times.
    train = repair_locations(cut_lineage(clean.recode_ph(train, "Casa")), drop_incomplete=True)
    score = repair_locations(cut_lineage(clean.recode_ph(score, "Casa")), drop_incomplete=False)
    train = patches.apply_patches(_typed(train), patch_table, "train")
    score = patches.apply_patches(_typed(score), patches.without_loss(patch_table), "score")

    def invalidate(df: DataFrame, drop: bool) -> DataFrame:
        df = clean.null_placeholder_prices(clean.null_invalid_areas(clean.null_invalid_counts(df, COUNT_RULES)), None)
        return clean.drop_sparse_rows(df) if drop else df.withColumn("n_nulls", F.lit(None).cast("int"))

    return cut_lineage(invalidate(train, True)), cut_lineage(invalidate(score, False))


def _segment(train: DataFrame, score: DataFrame, segment: str) -> tuple[DataFrame, DataFrame]:
    """Rescale, donor-mode imputation, area fills, envelope and zone encoding of one segment."""
    types = SEGMENT_TYPES[segment]
    tr, sc = clean.filter_types(train, types), clean.filter_types(score, types)
    if segment != "parking":
        tr = cut_lineage(features.repair_area_scale(tr, sc))
    donors = tr.unionByName(sc, allowMissingColumns=True)
    if segment == "parking":
        fixed = {"rooms": F.lit(1.0), "bedrooms": F.lit(0.0), "bathrooms": F.lit(0.0)}
        flags = {f"{c}_imputed": F.col(c).isNull() for c in config.COUNT_COLUMNS}
        tr, sc = tr.withColumns(flags).withColumns(fixed), sc.withColumns(flags).withColumns(fixed)
    else:
        house = segment == "house"
        donors = cut_lineage(donors)
        sc = cut_lineage(impute.impute_by_mode(sc, donors, house_rule=house, fit_on=tr))
        tr = cut_lineage(impute.impute_by_mode(tr, donors, house_rule=house))
    sc = impute.impute_areas(sc, drop_missing=False, use_means=False)
    tr = impute.impute_areas(tr, drop_missing=True, use_means=False)
    if segment != "parking":
        tr = outliers.filter_envelope(tr, sc)
    tr = cut_lineage(tr)
    positive = tr.where(F.col("surface_covered") > 0)
    tr = impute.impute_price(encoding.zone_price_stats(tr, ZONE_KEYS, fit_on=positive))
    sc = encoding.apply_zone_price(sc, positive, ZONE_KEYS)
    if segment != "parking":
        preset = config.HOUSE if segment == "house" else config.APARTMENT
        bounds = {k: v for k, v in preset.bounds.items() if k != "price_m2"}
        tr = clean.filter_ranges(clean.with_ratios(tr), bounds)
        tr = outliers.filter_zone_deviation(tr, preset.sigma, preset.gap, with_stats=False)
    tr, sc = encoding.estimate_price(tr), encoding.estimate_price(sc)
    return tr, sc


def _finish(df: DataFrame) -> DataFrame:
    """Text features, ratios and the last clean-up before modelling."""
    flags = ["needs_work", "like_new", "is_duplex", "in_premium_zone", "was_converted"]
    df = features.count_and_area_ratios(text.features_from_facts(df).drop("facts"))
    numeric = [c for c in ("area_per_room", "area_per_bath", "area_ratio", "rooms_per_bedroom", "price_m2") if c in df.columns]
    return clean.sanitize_features(df, flags=flags, zero_fill=("rooms_per_bedroom",), numeric=numeric)


def segment_tables(train: DataFrame, score: DataFrame, patch_table: DataFrame) -> DataFrame:
    """House rows and pooled apartment and parking rows of both tables, with ``segment`` and ``role``."""
    train, score = _prepare(train, score, patch_table)
    out = []
    for segment in ("house", "apartment", "parking"):
        tr, sc = _segment(train, score, segment)
        pooled = "house" if segment == "house" else "apartment_parking"
        for role, df in (("train", tr), ("score", sc)):
            out.append(df.withColumns({"segment": F.lit(pooled), "role": F.lit(role)}))
    both = out[0]
    for df in out[1:]:
        both = both.unionByName(df, allowMissingColumns=True)
    both = _finish(both)
    first = ["segment", "role", "id"]
    return both.select(*first, *[c for c in both.columns if c not in first])
