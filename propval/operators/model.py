"""Price forests: seeded split, fit, predict, importances, errors, pruning, grids.

Rows never leave the cluster: the split is a hash of the id, fitting and
prediction are Spark jobs, and only model metadata (importances, one RMSE per
model) reaches the driver.  Inputs to fitting are materialised once
(``cut_lineage``) because the forest scans them many times.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propval import config
from propval.operators.forests import BinnedForestRegressor
from propval.operators.impute import impute_median
from propval.operators.quantiles import group_quantiles
from propval.session import cut_lineage

# Resolution of the hash used for the holdout split.
_SPLIT_BUCKETS = 1 << 30

# Bins per feature, between which a tree may split.
DEFAULT_MAX_BINS = 32

# Trees that one fit grows, unless the forest needs more than ``MOST_FITS`` of them.  Fits side by
# side keep all cores busy, but each makes a model of its own, which takes time too.
TREES_PER_FIT = 25
MOST_FITS = 10

# Rows that one task of a fit handles.  Several tasks exchange the sums of all nodes, whatever
# their number of rows, so few large tasks save most of what is shuffled.
ROWS_PER_TASK = 500_000

# Distance between the seeds of fits.
_SEED_STEP = 100_003


def holdout_flag(fraction: float = 0.1, seed: int = 42, id_col: str = "id") -> Column:
    """True for ids in the holdout part: a seeded hash of the id below ``fraction``.

    Membership depends only on the id and the seed, never on partitioning or
    row order, so reruns and repartitioned inputs give the same split.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(_SPLIT_BUCKETS)) / F.lit(float(_SPLIT_BUCKETS))
    return h < F.lit(fraction)


def holdout_fraction(n_train: int, n_score: int, floor: float = 0.1) -> float:
    """Holdout share of a valuation run: score rows / train rows to 2 decimals, at least ``floor``."""
    if n_train <= 0:
        return floor
    return max(floor, round(n_score / n_train, 2))


def as_features(df: DataFrame, predictors, keep=("id",), target: str | None = "price") -> DataFrame:
    """``keep`` columns, the predictors cast to double and the target (when present)."""
    cols = [F.col(k) for k in keep if k in df.columns]
    cols += [F.col(p).cast("double").alias(p) for p in predictors]
    if target and target in df.columns:
        cols.append(F.col(target).cast("double").alias(target))
    return df.select(*cols)


def forest(params: dict | None = None, target: str = "price") -> BinnedForestRegressor:
    """Random forest regressor with the run's settings; every feature is considered at each split."""
    p = dict(config.FOREST_PARAMS)
    p.update(params or {})
    return BinnedForestRegressor(
        featuresCol="features",
        labelCol=target,
        predictionCol="prediction",
        numTrees=int(p["numTrees"]),
        maxDepth=int(p["maxDepth"]),
        minInstancesPerNode=int(p["minInstancesPerNode"]),
        seed=int(p["seed"]),
        featureSubsetStrategy="all",
        maxBins=int(p.get("maxBins", DEFAULT_MAX_BINS)),
        cacheNodeIds=True,
    )


def complete_rows(df: DataFrame, predictors, target: str = "price") -> DataFrame:
    """Rows with every predictor and the target present (what the forest may learn from)."""
    return df.na.drop(subset=list(predictors) + [target])


def grow_forest(rows: DataFrame, predictors, params: dict | None = None, target: str = "price") -> PipelineModel:
    """Assembler and forest, fitted on ``rows``, as one model that is saved and loaded as a unit.

    A large forest is grown in parts of ``TREES_PER_FIT`` trees with seeds of their own, side by
    side, so that few rows keep all cores busy too.  Its prediction is the mean over all trees.
    Rows are dealt by id and sorted by target, then id: rows of like price reach the same nodes
    in most trees, whose sums then stay in the processor's cache, and equal rows give equal
    forests on any cluster.
    """
    settings = {**config.FOREST_PARAMS, **(params or {})}
    trees = int(settings["numTrees"])
    n_parts = min(-(-trees // TREES_PER_FIT), MOST_FITS)
    assembler = VectorAssembler(inputCols=list(predictors), outputCol="features", handleInvalid="error")
    n_tasks = rows.count() // ROWS_PER_TASK + 1
    dealt = rows.repartition(n_tasks, "id").sortWithinPartitions(target, "id")
    vectors = cut_lineage(assembler.transform(dealt).select("features", target))

    def grow(i: int):
        own = {"numTrees": trees * (i + 1) // n_parts - trees * i // n_parts, "seed": int(settings["seed"]) + i * _SEED_STEP}
        return forest({**settings, **own}, target).setPredictionCol(f"_trees_{i}").fit(vectors)

    session = rows.sparkSession
    at_once = max(1, 2 * session.sparkContext.defaultParallelism // n_tasks)
    with ThreadPoolExecutor(min(n_parts, at_once)) as pool:
        parts = [pool.submit(inheritable_thread_target(session)(grow), i) for i in range(n_parts)]
        parts = [part.result() for part in parts]
    names = [part.getPredictionCol() for part in parts]
    total = " + ".join(f"{part.getNumTrees} * {name}" for part, name in zip(parts, names, strict=True))
    mean = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(names)}), ({total}) / {trees} AS prediction FROM __THIS__")
    return PipelineModel([assembler, *parts, mean])


def fit_forest(train: DataFrame, predictors, params: dict | None = None, target: str = "price") -> PipelineModel:
    """Fit assembler and forest on the complete rows of ``train``."""
    rows = cut_lineage(as_features(complete_rows(train, predictors, target), predictors, target=target))
    return grow_forest(rows, predictors, params, target)


def rmse_of(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> float | None:
    """Root mean squared error over all rows (one aggregate row)."""
    return pred.agg(F.sqrt(F.avg(F.pow(F.col(actual) - F.col(predicted), 2))).alias("r")).first()["r"]


def train_forest(
    df: DataFrame,
    predictors,
    fraction: float = 0.1,
    seed: int = 42,
    params: dict | None = None,
    target: str = "price",
):
    """Split complete rows by ``holdout_flag``, fit on the fitting part, predict the holdout.

    Returns ``(model, holdout, rmse)`` where ``holdout`` has
    ``(id, actual, predicted, rmse)``.
    """
    rows = cut_lineage(
        as_features(complete_rows(df, predictors, target), predictors, target=target).withColumn(
            "_holdout", holdout_flag(fraction, seed)
        )
    )
    model = grow_forest(rows.where(~F.col("_holdout")), predictors, params, target)
    scored = model.transform(rows.where(F.col("_holdout"))).select(
        "id", F.col(target).alias("actual"), F.col("prediction").alias("predicted")
    )
    scored = cut_lineage(scored)
    rmse = rmse_of(scored)
    return model, scored.withColumn("rmse", F.lit(rmse).cast("double")), rmse


def fill_for_scoring(score: DataFrame, train: DataFrame, predictors) -> DataFrame:
    """Cast predictors to double and fill score NULLs with the train medians of complete rows."""
    s = as_features(score, predictors, target=None)
    t = as_features(train, predictors, target=None)
    return impute_median(s, predictors, fit_on=t)


def fit_predict(
    train: DataFrame, score: DataFrame, predictors, params: dict | None = None, target: str = "price"
) -> tuple[PipelineModel, DataFrame]:
    """Fit on all complete train rows and predict every score row: ``(model, (id, prediction))``.

    Predictors are sorted by name so the feature vector layout is stable.
    Score NULLs take the train medians, so no score row is left without a
    prediction.
    """
    predictors = sorted(predictors)
    complete = complete_rows(train, predictors, target)
    model = fit_forest(complete, predictors, params, target)
    filled = fill_for_scoring(score, complete, predictors)
    return model, model.transform(filled).select("id", "prediction")


def importances(model: PipelineModel, predictors) -> list[tuple[str, float]]:
    """Impurity importances of the fitted forest, paired with predictor names."""
    parts = [s for s in model.stages if isinstance(s, RandomForestRegressionModel)]
    sums = sum(part.getNumTrees * part.featureImportances.toArray() for part in parts)
    return [(p, float(v)) for p, v in zip(predictors, sums / (sums.sum() or 1.0), strict=True)]


def feature_importance(spark, model: PipelineModel, predictors) -> DataFrame:
    """``(predictor, importance, rank)``: rank 1 is the largest, ties by name."""
    pairs = importances(model, predictors)
    df = spark.createDataFrame(pairs, "predictor string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("predictor"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def error_analysis(holdout: DataFrame, band: float = config.ERROR_BAND_USD) -> DataFrame:
    """Absolute and relative error per holdout row, largest first; ``within_band`` inside +-band."""
    abs_err = F.abs(F.col("actual") - F.col("predicted"))
    return (
        holdout.select(
            "id",
            abs_err.alias("abs_error"),
            F.try_divide(abs_err, F.nullif(F.col("actual"), F.lit(0.0))).alias("rel_error"),
            (abs_err <= F.lit(band)).alias("within_band"),
        )
        .orderBy(F.desc("abs_error"), F.asc("id"))
    )


def worst_errors(errors: DataFrame, zones: DataFrame, k: int = 30, zone: str = "l3") -> DataFrame:
    """The ``k`` largest errors (ties by id) with their zone, and the commonest zone among them.

    ``zones`` maps ``id`` to ``zone``.  The top-k is a limit after a global
    sort, which Spark runs as a per-partition top-k plus one small merge.
    """
    top = errors.orderBy(F.desc("abs_error"), F.asc("id")).limit(k)
    top = top.join(zones.select("id", F.col(zone).alias("l3")), "id", "left")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("abs_error"), F.asc("id"))).cast("int"))
    ranked = cut_lineage(ranked)
    counts = ranked.where(F.col("l3").isNotNull()).groupBy("l3").count()
    best = counts.orderBy(F.desc("count"), F.asc("l3")).first()
    top_zone, top_n = (best["l3"], best["count"]) if best else (None, 0)
    return ranked.select(
        "id",
        "rank",
        "l3",
        "abs_error",
        F.lit(top_zone).cast("string").alias("top_zone"),
        F.lit(top_n).cast("long").alias("top_zone_n"),
    ).orderBy("rank")


def errors_by_zone(holdout: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows, RMSE and median relative error of each ``zone`` in the holdout, the largest RMSE first.

    ``zones`` maps ``id`` to ``zone``.
    """
    error = F.abs(F.col("actual") - F.col("predicted"))
    rows = holdout.join(zones, "id").select("zone", error.alias("error"), (error / F.col("actual")).alias("rel_error"))
    rows = cut_lineage(rows)
    totals = rows.groupBy("zone").agg(F.count("*").alias("n"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    middle = group_quantiles(rows, ["zone"], "rel_error", [0.5]).select("zone", F.col("q")[0].alias("median_rel_error"))
    return totals.join(middle, "zone").select("zone", "n", "rmse", "median_rel_error").orderBy(F.desc("rmse"), "zone")


def prune_features(
    df: DataFrame,
    candidates,
    threshold: float,
    fraction: float = 0.1,
    seed: int = 42,
    params: dict | None = None,
    target: str = "price",
):
    """Refit and drop every predictor with importance below ``threshold`` until none drops.

    Each round reselects the complete rows for the current predictors (fewer
    predictors can only add rows), fits on the fitting part of the seeded
    split and reads the importances.  Each round removes at least one predictor,
    so the loop ends after at most ``len(candidates)`` rounds.  Returns ``(kept, rounds, model, holdout, rmse)``.
    """
    predictors = sorted(candidates)
    rounds = 0
    while True:
        rounds += 1
        model, holdout, rmse = train_forest(df, predictors, fraction, seed, params, target)
        imp = importances(model, predictors)
        weak = [p for p, v in imp if v < threshold]
        if not weak or len(weak) == len(predictors):
            return imp, rounds, model, holdout, rmse
        predictors = sorted(p for p in predictors if p not in weak)


def evaluate_configs(df: DataFrame, predictors, grid: list[dict], fraction: float = 0.1, seed: int = 42, target: str = "price"):
    """Train and holdout RMSE of each forest setting in ``grid`` on one seeded split.

    The split is materialised once.  Returns, in the order of ``grid`` (see ``param_grid``), dicts
    ``(label, params, predictors, train_rmse, holdout_rmse)``.
    """
    predictors = sorted(predictors)
    rows = cut_lineage(
        as_features(complete_rows(df, predictors, target), predictors, target=target).withColumn(
            "_holdout", holdout_flag(fraction, seed)
        )
    )
    fit_part, hold_part = rows.where(~F.col("_holdout")), rows.where(F.col("_holdout"))
    evaluator = RegressionEvaluator(labelCol=target, predictionCol="prediction", metricName="rmse")
    out = []
    for g in grid:
        model = grow_forest(fit_part, predictors, g, target)
        out.append({
            "label": ",".join(f"{k}={v}" for k, v in sorted(g.items())),
            "params": {k: str(v) for k, v in sorted(g.items())},
            "predictors": predictors,
            "train_rmse": float(evaluator.evaluate(model.transform(fit_part))),
            "holdout_rmse": float(evaluator.evaluate(model.transform(hold_part))),
        })
    return out


def param_grid(**axes) -> list[dict]:
    """Every combination of the given forest settings, e.g. ``param_grid(numTrees=[100, 500])``."""
    names = sorted(axes)
    return [dict(zip(names, values)) for values in itertools.product(*(axes[n] for n in names))]
