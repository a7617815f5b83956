"""Exact k-nearest-neighbour search on a grid, neighbour relabelling and local outlier factor.

The search never forms all pairs.  Points are hashed to grid cells of width
``w``; each point is sent to its 3^D neighbouring cells, where each query of a
cell keeps its k best candidates.  All candidates of a query meet in its own
cell, so no candidate is shuffled again.  A query is final once its k-th candidate
lies within ``w``: every point within ``w`` of it is in those cells, so no
better neighbour can exist.  Unresolved queries retry with ``2w`` until the
width covers the whole extent.  Dense areas resolve at fine widths, sparse
ones at coarse widths, so the candidate count per query stays near k.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propval.operators.geo import in_city
from propval.session import cut_lineage


def _extent(queries: DataFrame, points: DataFrame, dims) -> tuple[list[float], int]:
    aggs = [f(d).alias(f"{n}{i}") for i, d in enumerate(dims) for f, n in ((F.min, "lo"), (F.max, "hi"))]
    q = queries.agg(*aggs).first()
    p = points.agg(*aggs, F.count(F.lit(1)).alias("n")).first()
    ext = []
    for i in range(len(dims)):
        los = [v for v in (q[f"lo{i}"], p[f"lo{i}"]) if v is not None]
        his = [v for v in (q[f"hi{i}"], p[f"hi{i}"]) if v is not None]
        ext.append((max(his) - min(los)) if los and his else 0.0)
    return ext, int(p["n"])


def knn(
    queries: DataFrame,
    points: DataFrame,
    dims,
    k: int,
    order=(),
    exclude_self: bool = False,
    start_width: float | None = None,
) -> DataFrame:
    """The ``k`` nearest ``points`` of every distinct query position (Euclidean over ``dims``).

    ``queries`` holds the ``dims`` columns; ``points`` holds ``dims`` plus any
    payload.  Distance ties are broken by ``order`` (point columns).  With
    ``exclude_self`` a point at the query's own position is skipped.  Returns
    the query position as ``q_<dim>``, the point columns, ``_d2`` (squared
    distance) and ``_rank`` (1 = nearest).
    """
    dims = list(dims)
    qcols = [f"q_{d}" for d in dims]
    # Every pass reads both again.
    q = cut_lineage(queries.select(*[F.col(d).alias(f"q_{d}") for d in dims]).na.drop().distinct())
    p = cut_lineage(points.na.drop(subset=dims))
    if k <= 0:
        return p.limit(0).select(*[F.lit(None).cast("double").alias(c) for c in qcols], *p.columns,
                                 F.lit(None).cast("double").alias("_d2"), F.lit(None).cast("int").alias("_rank"))
    ext, n_points = _extent(q.select(*[F.col(c).alias(d) for c, d in zip(qcols, dims)]), p, dims)
    span = max(ext) if ext else 0.0
    if start_width is None:
        volume = math.prod(max(e, 1e-12) for e in ext) if ext else 1.0
        # About k / 3^D points per cell on average: dense areas resolve in the first pass with
        # few candidates, sparse ones after a few doublings.
        start_width = (volume * k / max(n_points, 1)) ** (1.0 / len(dims)) / 3.0
    w = max(start_width, 1e-12)
    offsets = F.array(*[F.array(*[F.lit(o) for o in off]) for off in itertools.product((-1, 0, 1), repeat=len(dims))])
    d2 = sum(((F.col(c) - F.col(d)) ** 2 for c, d in zip(qcols, dims)), F.lit(0.0))
    cell_cols = [f"_c{i}" for i in range(len(dims))]
    # The cell is a function of the position; naming it tells Spark that the join has dealt the rows already.
    rank_w = Window.partitionBy(*cell_cols, *qcols).orderBy("_d2", *order)

    def to_neighbours(df: DataFrame) -> DataFrame:
        moved = {c: F.col(c) + F.col("_off")[i] for i, c in enumerate(cell_cols)}
        return df.withColumn("_off", F.explode(offsets)).withColumns(moved).drop("_off")

    pending = q
    done = []
    while True:
        final = w >= span
        qc = pending.withColumns({c: F.floor(F.col(q) / F.lit(w)) for c, q in zip(cell_cols, qcols)})
        near = p.withColumns({c: F.floor(F.col(d) / F.lit(w)) for c, d in zip(cell_cols, dims)})
        if done:
            # Points far from every unresolved query need not be sent to their neighbouring cells.
            around = to_neighbours(qc.select(*cell_cols).distinct()).distinct()
            near = near.join(around, cell_cols, "left_semi")
        pc = to_neighbours(near)
        cand = qc.join(pc, cell_cols)
        if exclude_self:
            same = F.lit(True)
            for c, d in zip(qcols, dims):
                same = same & (F.col(c) == F.col(d))
            cand = cand.where(~same)
        top = cand.withColumn("_d2", d2).withColumn("_rank", F.row_number().over(rank_w)).where(F.col("_rank") <= k).drop(*cell_cols)
        if final:
            done.append(top)
            break
        top = cut_lineage(top.persist())
        ok = (
            top.groupBy(*qcols)
            .agg(F.count(F.lit(1)).alias("_m"), F.max("_d2").alias("_kd2"))
            .where((F.col("_m") >= k) & (F.col("_kd2") <= F.lit(w * w)))
            .select(*qcols)
        )
        ok = cut_lineage(ok.persist())
        done.append(top.join(ok, qcols, "left_semi"))
        pending = cut_lineage(pending.join(ok, qcols, "left_anti").persist())
        if pending.isEmpty():
            break
        w *= 2.0
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def knn_relabel(df: DataFrame, k: int = 7, zone: str = "l3") -> DataFrame:
    """Relabel in-city rows with the most common zone of their k nearest labelled in-city rows.

    Distance ties go to the smaller id, vote ties to the smallest label.  A
    position stacked with many labelled rows contributes only its k smallest
    ids (the only ones that can be chosen), so stacked points cost at most k
    candidates.  ``zone_changed`` is true where the label was NULL or changed.
    """
    inbox = in_city()
    labelled = df.where(inbox & F.col(zone).isNotNull()).select("id", "lat", "lon", F.col(zone).alias("_label"))
    per_position = Window.partitionBy("lat", "lon").orderBy("id")
    reduced = labelled.withColumn("_pos_rank", F.row_number().over(per_position)).where(F.col("_pos_rank") <= k).drop("_pos_rank")
    queries = df.where(inbox).select("lat", "lon")
    nb = knn(queries, reduced, ["lat", "lon"], k, order=["id"])
    votes = nb.groupBy("q_lat", "q_lon").agg(F.mode("_label", True).alias("_new_zone"))
    j = df.withColumn("_inbox", inbox).join(
        votes, (F.col("lat") == F.col("q_lat")) & (F.col("lon") == F.col("q_lon")) & F.col("_inbox"), "left"
    )
    new = F.when(F.col("_inbox"), F.col("_new_zone")).otherwise(F.col(zone))
    changed = F.col(zone).isNull() | (F.col("_inbox") & ~F.col(zone).eqNullSafe(F.col("_new_zone")))
    return j.withColumns({"zone_changed": F.coalesce(changed, F.lit(False)), zone: new}).drop(
        "q_lat", "q_lon", "_new_zone", "_inbox"
    )


def _mean(column: str) -> Column:
    """Mean of up to ``max_k`` neighbours that is the same in whatever order they come, so that ties stay ties."""
    values = F.array_sort(F.collect_list(column))
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)


def local_outlier_factor(df: DataFrame, columns=("rooms", "bedrooms", "bathrooms"), share: float = 0.05, max_k: int = 1000) -> DataFrame:
    """LOF (Breunig et al., 2000) of each distinct complete point, with percentile ranks.

    ``k = min(max(5, floor(share * n)), max_k, n - 1)``.  Neighbours are the k
    nearest other points, ties broken by the coordinates.  k-distance,
    reachability distance and local reachability density are joins and
    aggregates over the n x k neighbour table.
    """
    from propval.operators.profile import percentile_rank

    cols = list(columns)
    pts = df.na.drop(subset=cols).select(*[F.col(c).cast("double").alias(c) for c in cols]).distinct().persist()
    n = pts.count()
    k = min(max(5, int(math.floor(share * n))), max_k, n - 1)
    qcols = [f"q_{c}" for c in cols]
    nb = knn(pts, pts, cols, k, order=cols, exclude_self=True).withColumn("_d", F.sqrt("_d2"))
    nb = cut_lineage(nb.persist())
    kdist = nb.groupBy(*qcols).agg(F.max("_d").alias("_kd"))
    kd_of_p = kdist.select(*[F.col(q).alias(c) for q, c in zip(qcols, cols)], F.col("_kd").alias("_pkd"))
    reach = nb.join(kd_of_p, cols).withColumn("_reach", F.greatest("_pkd", "_d"))
    lrd = reach.groupBy(*qcols).agg((1.0 / _mean("_reach")).alias("_lrd"))
    lrd_of_p = lrd.select(*[F.col(q).alias(c) for q, c in zip(qcols, cols)], F.col("_lrd").alias("_plrd"))
    ratio = nb.join(lrd_of_p, cols).groupBy(*qcols).agg(_mean("_plrd").alias("_mean_plrd"))
    lof = ratio.join(lrd, qcols).select(
        *[F.col(q).alias(c) for q, c in zip(qcols, cols)], (F.col("_mean_plrd") / F.col("_lrd")).alias("lof")
    )
    scored = pts.join(lof, cols, "left")
    ranked = percentile_rank(scored, cols + ["lof"])
    out = ranked.select(*cols, "lof", *[f"{c}_q" for c in cols + ["lof"]])
    return out.orderBy(F.desc_nulls_last("lof"), *cols)
