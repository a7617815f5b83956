"""Forests grown on binned rows, on small made-up frames."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from propval.operators import model


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the price has steps in `a` and in the flag `b`; `c` is the same everywhere."""
    data = [(i * 37 % 800 / 8, float(i % 5 == 0), 1.0) for i in range(800)]
    data = [(a, b, c, 100.0 * (a > 30) + 40.0 * b + 900.0) for a, b, c in data]
    df = spark.createDataFrame(data, "a double, b double, c double, price double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)


def _grown(rows, **params):
    return model.forest({"numTrees": 4, "maxDepth": 4, **params}).fit(rows)


def test_deeper_trees_take_no_more_jobs_while_the_rows_fit_in_one_task(spark, rows):
    one, jobs = rows.coalesce(1), []
    for depth in (2, 8):
        group = f"forest of depth {depth}"
        spark.sparkContext.setJobGroup(group, group)
        _grown(one, maxDepth=depth)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


@pytest.mark.parametrize("partitions", [1, 3])
def test_trees_find_the_steps_of_the_price(rows, partitions):
    fitted = _grown(rows.repartition(partitions))
    worst = max(abs(r["prediction"] - r["price"]) for r in fitted.transform(rows.where("abs(a - 30) > 4")).collect())
    assert worst < 1e-6
    importances = fitted.featureImportances.toArray()
    assert importances[0] > importances[1] > importances[2] == 0 and abs(importances.sum() - 1) < 1e-9


@pytest.mark.parametrize("partitions", [1, 3])
def test_both_sides_of_a_split_keep_the_least_number_of_rows(rows, partitions):
    fitted = _grown(rows.repartition(partitions), minInstancesPerNode=300)
    assert all(tree.depth == 1 for tree in fitted.trees)
