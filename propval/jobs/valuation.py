"""Named model and valuation jobs: splits, forests, importances, errors and full runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propval import config
from propval.operators import clean, currency, model, text
from propval.plans import valuation as V
from propval.session import cut_lineage
from propval.sources import sinks, tables
from propval.sources.schema import LISTING_SCHEMA

# Runs that are compared by default: forest settings on the usual stages, then one stage switched at a time.
SMALL_FOREST = {"numTrees": 100, "maxDepth": 10, "minInstancesPerNode": 2}
CONFIGURATIONS = (
    V.Configuration({"numTrees": 500, "maxDepth": 10, "minInstancesPerNode": 2}),
    V.Configuration({"numTrees": 100, "maxDepth": 6, "minInstancesPerNode": 2}),
    V.Configuration(SMALL_FOREST),
    V.Configuration(SMALL_FOREST, {"text_features": False}),
    V.Configuration(SMALL_FOREST, {"oof_zone_prices": True}),
    V.Configuration(SMALL_FOREST, {"impute_price": False}),
    V.Configuration(SMALL_FOREST, {"impute_areas": False}),
    V.Configuration(SMALL_FOREST, {"impute_counts": False}),
    V.Configuration(SMALL_FOREST, {"repair_coordinates": True}),
)

# Predictors of the quick valuation, which needs only the two listing tables.
QUICK_PREDICTORS = (
    "rooms",
    "bedrooms",
    "bathrooms",
    "surface_total",
    "surface_covered",
    "lat",
    "lon",
    "area_per_room",
    "non_bedrooms",
    "uncovered_area",
    "area_per_bath",
    "areas_swapped",
    "needs_work",
    "like_new",
    "is_duplex",
    "n_amenities",
    "in_premium_zone",
    "is_casa",
    "is_departamento",
    "is_ph",
    "is_cochera",
)


def _inputs(spark: SparkSession, base_dir: str, with_geocodes: bool = True) -> V.Inputs:
    return V.Inputs(
        train=tables.listings(spark, base_dir),
        score=tables.score_listings(spark, base_dir),
        rates=tables.fx_rates(spark, base_dir),
        patches=tables.listing_patches(spark, base_dir),
        shapes=tables.zone_shapes(spark, base_dir),
        geocodes=tables.geocodes(spark, base_dir) if with_geocodes else None,
    )


def house_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and score feature tables of the house run."""
    return V.feature_tables(_inputs(spark, base_dir), config.HOUSE, V.HOUSE_STAGES)


def apartment_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and score feature tables of the apartment run (no geocodes)."""
    return V.feature_tables(_inputs(spark, base_dir, with_geocodes=False), config.APARTMENT, V.APARTMENT_STAGES)


def house_train_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The train feature table of the house run alone; no score listing is read."""
    inputs = _inputs(spark, base_dir)
    inputs.score = spark.createDataFrame([], LISTING_SCHEMA)
    return V.feature_tables(inputs, config.HOUSE, V.HOUSE_STAGES)[0]


def _both(train: DataFrame, score: DataFrame) -> DataFrame:
    t = train.withColumn("role", F.lit("train"))
    s = score.withColumn("role", F.lit("score"))
    both = t.unionByName(s, allowMissingColumns=True)
    return both.select("role", "id", *[c for c in both.columns if c not in ("role", "id")])


def house_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """House train and score feature tables in one frame, marked by ``role``."""
    return _both(*house_tables(spark, base_dir))


def apartment_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apartment train and score feature tables in one frame, marked by ``role``."""
    return _both(*apartment_tables(spark, base_dir))


# ---------------------------------------------------------------- split and forest

def holdout_split(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Every train listing id with its seeded holdout membership."""
    return tables.listings(spark, base_dir).select("id", model.holdout_flag(fraction, seed).alias("in_holdout"))


def _house_forest(spark: SparkSession, base_dir: str, fraction: float = 0.1):
    train = house_train_table(spark, base_dir)
    predictors = V.shared_predictors(train, train)
    fitted, holdout, rmse = model.train_forest(train, predictors, fraction)
    return train, predictors, fitted, holdout, rmse


def train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout predictions and RMSE of the house forest fitted on the rest of the clean train houses."""
    return _house_forest(spark, base_dir)[3]


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictors of the house forest ranked by impurity importance."""
    _, predictors, fitted, _, _ = _house_forest(spark, base_dir)
    return model.feature_importance(spark, fitted, predictors)


def error_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-row holdout errors of the house forest, largest first, with the tolerance band flag."""
    return model.error_analysis(_house_forest(spark, base_dir)[3])


def worst_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 worst holdout predictions with their neighbourhood and the commonest one among them."""
    train, _, _, holdout, _ = _house_forest(spark, base_dir)
    return model.worst_errors(model.error_analysis(holdout), train.select("id", "l3"), k=30)


def valuation_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout error of the house forest in each neighbourhood, the weakest first."""
    train, _, _, holdout, _ = _house_forest(spark, base_dir)
    return model.errors_by_zone(holdout, train.select("id", F.col("l3").alias("zone")))


def apartment_train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout predictions and RMSE of the apartment forest, to compare with the house forest."""
    train, score = apartment_tables(spark, base_dir)
    return model.train_forest(train, V.shared_predictors(train, score))[1]


def quick_tables(train_raw: DataFrame, score_raw: DataFrame, rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Light cleaning from the two listing tables and the daily rates (rule-based repairs).

    Train keeps market rows of the four valued property types with a price;
    score keeps every row.
    """

    def common(df: DataFrame) -> DataFrame:
        df = clean.null_invalid_areas(clean.null_invalid_counts(clean.swap_coordinates(df)))
        df = clean.with_ratios(clean.order_areas(df))
        return clean.one_hot(text.text_features(df))

    train = currency.convert_currency(clean.filter_market(train_raw), rates)
    train = clean.filter_types(clean.null_placeholder_prices(train), ("Casa", "Departamento", "PH", "Cochera"))
    return cut_lineage(common(train)), common(score_raw)


def fit_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """A forest fitted on all complete cleaned train rows prices every score listing."""
    raw = tables.listings(spark, base_dir), tables.score_listings(spark, base_dir)
    train, score = quick_tables(*raw, tables.fx_rates(spark, base_dir))
    _, pred = model.fit_predict(train, score, QUICK_PREDICTORS)
    return pred


def prune_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """House predictors kept by importance pruning, with their final importance and the round count."""
    train, score = house_tables(spark, base_dir)
    imp, rounds, *_ = model.prune_features(train, V.shared_predictors(train, score), config.HOUSE.importance_threshold)
    rows = [(p, v, rounds) for p, v in sorted(imp)]
    return spark.createDataFrame(rows, "predictor string, importance double, rounds int").orderBy("predictor")


def evaluate_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and holdout RMSE of house runs with other forest settings or stages; every row is appended to the run log."""
    inputs = _inputs(spark, base_dir)
    # No house stage learns from score listings.
    inputs.score = spark.createDataFrame([], LISTING_SCHEMA)
    results = V.evaluate_configurations(inputs, config.HOUSE, V.HOUSE_STAGES, CONFIGURATIONS)
    sinks.append_run_log(spark, sinks.output_root(spark) + "/run_log", [dict(r, model="house_grid") for r in results])
    rows = [(r["label"], r["params"], r["predictors"], r["train_rmse"], r["holdout_rmse"]) for r in results]
    schema = "label string, params map<string,string>, predictors array<string>, train_rmse double, holdout_rmse double"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- full runs

def _publish(spark: SparkSession, name: str, result: V.Valuation, stages: V.Stages) -> DataFrame:
    """Write ``(id, price)`` as CSV with a header, log the run and read the file back."""
    out = sinks.new_run_folder(spark, f"{name}_predictions")
    sinks.write_table(result.predictions, out, "csv")
    params = dict(result.params)
    params.update({f"stage_{k}": v for k, v in V.stages_dict(stages).items()})
    params["rounds"] = result.rounds
    sinks.append_run_log(
        spark,
        sinks.output_root(spark) + "/run_log",
        [{"model": name, "label": name, "params": params, "predictors": result.predictors,
          "train_rmse": None, "holdout_rmse": result.holdout_rmse}],
    )
    return _read_prices(spark, out)


def _read_prices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("id long, price double").option("header", "true").csv(path)


def house_valuation(spark: SparkSession, base_dir: str, params: dict | None = None) -> DataFrame:
    """Price every score house (PH included) with a forest trained on clean train houses."""
    train, score = house_tables(spark, base_dir)
    return _publish(spark, "house", V.value(train, score, config.HOUSE, params), V.HOUSE_STAGES)


def apartment_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price every score apartment with a forest trained on clean train apartments."""
    train, score = apartment_tables(spark, base_dir)
    return _publish(spark, "apartment", V.value(train, score, config.APARTMENT), V.APARTMENT_STAGES)


# Segment in which a listing is valued, by its property type as advertised.
SEGMENTS = {kind: preset.name for preset in (config.HOUSE, config.APARTMENT, config.PARKING) for kind in preset.types}


def value_all_listings(spark: SparkSession, base_dir: str, params: dict | None = None) -> DataFrame:
    """Price every score listing with the model of its segment; types without a model get a NULL price.

    Each model's error is added to the run log, and the prices of all segments are written
    together as CSV.  Parking spaces are few, so their forest learns from apartments as well.
    """
    houses = house_valuation(spark, base_dir, params)
    train, score = apartment_tables(spark, base_dir)
    apartments = _publish(spark, "apartment", V.value(train, score, config.APARTMENT, params), V.APARTMENT_STAGES)
    parking, spaces = V.feature_tables(_inputs(spark, base_dir, with_geocodes=False), config.PARKING, V.PARKING_STAGES)
    spaces = _publish(spark, "parking", V.value_parking(parking, train, spaces, params), V.PARKING_STAGES)

    segment = F.create_map(*(F.lit(x) for pair in SEGMENTS.items() for x in pair))[F.col("property_type")]
    listed = tables.score_listings(spark, base_dir).select("id", F.coalesce(segment, F.lit("other")).alias("segment"))
    out = sinks.new_run_folder(spark, "all_predictions")
    sinks.write_table(listed.select("id").join(houses.union(apartments).union(spaces), "id", "left"), out, "csv")
    return listed.join(_read_prices(spark, out), "id").select("id", "segment", "price")


class MissingPeerPrediction(ValueError):
    """A valued id has no peer prediction to compare with."""


def compare_predictions(ours: DataFrame, peer: DataFrame) -> DataFrame:
    """Per-row signed, absolute and relative gap to another prediction set, and the overall RMSE.

    Fails when an id of ``ours`` has no peer prediction.
    """
    peer = peer.select("id", F.col("price").alias("peer"))
    missing = ours.join(peer, "id", "left_anti").limit(5).collect()
    if missing:
        raise MissingPeerPrediction(f"no peer prediction for ids {[r['id'] for r in missing]}")
    j = ours.select("id", F.col("price").alias("ours")).join(peer, "id", "inner")
    j = cut_lineage(j.withColumn("error", F.col("ours") - F.col("peer")))
    rmse = j.agg(F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("r")).first()["r"]
    return j.select(
        "id",
        "ours",
        "peer",
        "error",
        F.abs("error").alias("abs_error"),
        F.try_divide(F.col("error"), F.nullif(F.col("peer"), F.lit(0.0))).alias("rel_error"),
        F.lit(rmse).cast("double").alias("rmse"),
    )


def compare_with_peer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The house run's predictions against the peer predictions, per id and overall."""
    return compare_predictions(house_valuation(spark, base_dir), tables.peer_predictions(spark, base_dir))


def segment_feature_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """House table and pooled apartment and parking table of the donor-based segment run."""
    from propval.plans.segments import segment_tables

    return segment_tables(
        tables.listings(spark, base_dir), tables.score_listings(spark, base_dir), tables.listing_patches(spark, base_dir)
    )


def mispriced_houses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every train house's asking price against that of a forest that never saw it, bargains first."""
    inputs = _inputs(spark, base_dir)
    inputs.score = spark.createDataFrame([], LISTING_SCHEMA)
    return V.cross_fitted_prices(inputs, config.HOUSE, V.HOUSE_STAGES)
