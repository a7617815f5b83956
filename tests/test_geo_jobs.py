"""Spatial jobs: SQL oracles where SQL can state them, brute force elsewhere."""

from __future__ import annotations

import numpy as np
import pytest

from propval.jobs import geo as J
from propval.operators import geo, neighbors
from oracle import assert_same, duck

CASES = [
    (J.zone_bounding_boxes, J.ZONE_BOXES_SQL),
    (J.fill_coordinates, J.FILLED_COORDINATES_SQL),
    (J.repair_coordinates, J.REPAIRED_COORDINATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def _inside_ring(px, py, ring):
    n, crossings = len(ring), 0
    for i in range(n - 1):
        (ax, ay), (bx, by) = ring[i], ring[i + 1]
        if (ay > py) != (by > py):
            xi = ax + (bx - ax) * (py - ay) / (by - ay)
            if px < xi:
                crossings += 1
    return crossings % 2 == 1


def _on_ring(px, py, ring):
    for i in range(len(ring) - 1):
        (ax, ay), (bx, by) = ring[i], ring[i + 1]
        if (bx - ax) * (py - ay) - (by - ay) * (px - ax) == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
            return True
    return False


def brute_zone(px, py, shapes):
    if px is None or py is None:
        return None
    hits = []
    for name, rings in shapes:
        rs = [[(p["x"], p["y"]) for p in r] for r in rings]
        if any(_on_ring(px, py, r) for r in rs):
            return None
        if sum(_inside_ring(px, py, r) for r in rs) % 2 == 1:
            hits.append(name)
    return min(hits) if hits else None


def test_assign_zone_matches_brute_force(spark, sf001):
    con = duck(sf001)
    shapes = [(n.lower(), r) for n, r in con.execute("SELECT zone_name, rings FROM zone_shapes WHERE level = 'barrio'").fetchall()]
    pts = con.execute("SELECT id, CASE WHEN lon = 1 THEN NULL ELSE lon END, lat FROM listings").fetchall()
    expected = {i: brute_zone(lo, la, shapes) for i, la, lo in pts}
    got = {r.id: r.official_zone for r in J.assign_zone(spark, sf001).collect()}
    assert got == expected
    assert sum(v is not None for v in got.values()) > 0.5 * len(got)


def test_polygon_with_hole_and_edges(spark):
    # A concave square with a square hole; points inside, in the hole, on an edge and missing.
    outer = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 2.5), (0.0, 4.0), (0.0, 0.0)]
    hole = [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0)]
    rings = [[{"x": x, "y": y} for x, y in outer], [{"x": x, "y": y} for x, y in hole]]
    shapes = spark.createDataFrame(
        [(1, "Zona A", "barrio", rings)], "shape_id long, zone_name string, level string, rings array<array<struct<x double, y double>>>"
    )
    pts = spark.createDataFrame(
        [(1, 3.0, 1.0), (2, 1.5, 1.5), (3, 4.0, 2.0), (4, None, None), (5, 2.0, 3.5), (6, 0.5, 3.0)],
        "id long, lon double, lat double",
    )
    got = {r.id: r.official_zone for r in geo.assign_zone(pts, shapes).collect()}
    assert got == {1: "zona a", 2: None, 3: None, 4: None, 5: None, 6: "zona a"}


def _brute_knn_labels(pos, lab_pos, lab_ids, labels, k):
    out = []
    for x in pos:
        d2 = ((lab_pos - x) ** 2).sum(axis=1)
        order = np.lexsort((lab_ids, d2))[:k]
        vals, counts = np.unique(labels[order], return_counts=True)
        best = counts.max()
        out.append(min(v for v, c in zip(vals, counts) if c == best))
    return out


def test_knn_relabel_matches_brute_force(spark, sf0001):
    rows = J._positions(spark, sf0001).select("id", "lat", "lon", "l3").collect()
    inbox = [r for r in rows if r.lat is not None and r.lon is not None and geo_in_box(r.lat, r.lon)]
    lab = [r for r in inbox if r.l3 is not None]
    got = {r.id: (r.l3, r.zone_changed) for r in J.knn_relabel(spark, sf0001).collect()}
    lab_pos = np.array([[r.lat, r.lon] for r in lab])
    exp = _brute_knn_labels(np.array([[r.lat, r.lon] for r in inbox]), lab_pos,
                            np.array([r.id for r in lab]), np.array([r.l3 for r in lab], dtype=object), 7)
    for r, e in zip(inbox, exp):
        assert got[r.id][0] == e
        assert got[r.id][1] == (r.l3 is None or r.l3 != e)
    for r in rows:
        if r not in inbox:
            assert got[r.id] == (r.l3, r.l3 is None)


def geo_in_box(lat, lon):
    from propval import config as c

    return c.CITY_LAT_MIN < lat < c.CITY_LAT_MAX and c.CITY_LON_MIN < lon < c.CITY_LON_MAX


def test_knn_stacked_points_and_vote_ties(spark):
    # Three labelled 'b' rows and three 'a' rows stacked near the query, one 'c'; the vote tie goes to 'a'.
    base = (-34.6, -58.4)
    rows = [(i, base[0], base[1], "b") for i in range(1, 4)] + [(i, base[0] + 1e-4, base[1], "a") for i in range(4, 7)]
    rows += [(7, base[0] + 2e-4, base[1], "c"), (8, base[0], base[1] + 1e-5, None)]
    df = spark.createDataFrame(rows, "id long, lat double, lon double, l3 string")
    got = {r.id: r.l3 for r in neighbors.knn_relabel(df).collect()}
    assert got[8] == "a"


def test_lof_matches_brute_force(spark, sf0001):
    got = J.local_outlier_factor(spark, sf0001).collect()
    pts = np.array([[r.rooms, r.bedrooms, r.bathrooms] for r in got])
    n = len(pts)
    k = min(max(5, int(0.05 * n)), 1000, n - 1)
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    nbrs = []
    for i in range(n):
        cand = [j for j in range(n) if j != i]
        cand.sort(key=lambda j: (d[i, j], tuple(pts[j])))
        nbrs.append(cand[:k])
    kd = np.array([d[i, nbrs[i][-1]] for i in range(n)])
    lrd = np.array([1.0 / np.mean([max(kd[j], d[i, j]) for j in nbrs[i]]) for i in range(n)])
    lof = np.array([np.mean([lrd[j] for j in nbrs[i]]) / lrd[i] for i in range(n)])
    assert np.allclose([r.lof for r in got], lof, rtol=1e-9)
    assert all(a.lof >= b.lof for a, b in zip(got, got[1:]))
