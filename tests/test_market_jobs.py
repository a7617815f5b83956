"""Market jobs against reference SQL, brute force and hand-made listings."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from oracle import assert_same

from propval.jobs import market as J
from propval.operators.comparables import comparable_listings
from propval.operators.outliers import trim_to_span
from propval.operators.review import repost_price_changes, review_worklist

# Inside the city box, and just outside it.
LAT, LON = -34.6, -58.45

MATCHED = [
    (J.repost_price_changes, J.REPOST_CHANGES_SQL),
    (J.trim_to_score_span, J.SCORE_SPAN_KEPT_SQL),
    (J.days_on_market, J.DAYS_ON_MARKET_SQL),
]


@pytest.mark.parametrize("job,sql", MATCHED)
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001, rel=1e-7) > 0


@pytest.mark.parametrize("spread", [0.02, 0.0])
def test_comparables_match_brute_force(spark, spread):
    """Made-up adverts: a dense group, a sparse one, stacked positions, missing rooms and positions."""
    pick = random.Random(1)

    def place():
        return round(LAT + pick.uniform(-spread, spread), 4), round(LON + pick.uniform(-spread, spread) ** 3, 4)

    kinds = ["Casa"] * 30 + ["PH"]
    adverts = [(i, *place(), pick.choice(kinds), pick.choice([1.0, 2.0, 2.0, None]), float(i % 97 + 1)) for i in range(1500)]
    adverts += [(5000, 0.0, 0.0, "Casa", 2.0, 1.0), (5001, LAT, LON, "Casa", 2.0, None)]
    score = [(10000 + i, *place(), pick.choice(kinds), pick.choice([1.0, 2.0, 3.0, None]), pick.choice([50.0, 9.0, None])) for i in range(60)]
    score += [(20000, None, LON, "Casa", 2.0, 50.0), (20001, LAT, LON, "Lote", 2.0, 50.0), (20002, LAT + 0.07, LON + 0.1, "Casa", None, 20.0)]
    found = comparable_listings(
        spark.createDataFrame(score, "id long, lat double, lon double, property_type string, rooms double, surface_covered double"),
        spark.createDataFrame(adverts, "id long, lat double, lon double, property_type string, rooms double, price_m2 double"),
    )
    expected = []
    for key, lat, lon, kind, rooms, area in score[:-3] + score[-1:]:
        near = sorted(
            (round(math.sqrt((lat - a[1]) ** 2 + (lon - a[2]) ** 2), 9), a[0], a[5])
            for a in adverts[:1500]
            if a[3] == kind and (rooms is None or a[4] == rooms)
        )[:7]
        price = area * statistics.median(n[2] for n in near) if near and area and area >= 10 else None
        expected += [(key, rank, n[1], n[0], n[2], price) for rank, n in enumerate(near, 1)]

    def rounded(rows):
        return sorted((*r[:3], round(r[3], 8), r[4], r[5] and round(r[5], 6)) for r in rows)

    assert rounded(found.collect()) == rounded(expected)


def test_price_cuts_and_raises_of_reposts(spark):
    """Made-up postings of one text over two months, one without a price, one replaced on its dates."""

    def day(month, d):
        return dt.date(2020, month, d)

    spec = [(1, 1, 3, 100.0), (2, 1, 5, 90.0), (3, 1, 5, 80.0), (4, 1, 9, None), (5, 2, 1, 80.0), (6, 2, 2, 95.0), (7, 2, 2, 94.0)]
    rows = [(i, day(m, d), day(6, 7) if i == 7 else day(6, 1), "a", "b", p) for i, m, d, p in spec]
    rows += [(8, day(1, 1), day(6, 1), "a", None, 1.0), (9, day(1, 2), day(6, 1), "a", None, 2.0), (10, day(1, 1), day(6, 1), "ab", "", 5.0)]
    found = repost_price_changes(spark.createDataFrame(rows, "id long, start_date date, end_date date, title string, description string, price double"))
    (row,) = found.collect()
    # In order: 100, 80 (id 3 replaces id 2), 80, 95, 94.
    assert tuple(row) == (7, 5, day(1, 3), day(2, 2), 100.0, 94.0, pytest.approx(-0.06), 2, 1)


def test_every_problem_is_listed_once(spark):
    """Made-up listings in one square neighbourhood; positions are swapped as in raw listings."""
    square = [[(LON - 0.02, LAT - 0.02), (LON + 0.02, LAT - 0.02), (LON + 0.02, LAT + 0.02), (LON - 0.02, LAT + 0.02), (LON - 0.02, LAT - 0.02)]]
    shapes = spark.createDataFrame([(1, "Agronomía", "barrio", square)], "shape_id long, zone_name string, level string, rings array<array<struct<x: double, y: double>>>")
    good = ("Casa", LON, LAT, " AGRONOMIA ", 3.0, 2.0, 1.0, 100.0, 80.0, 150000.0)
    columns = "property_type lat lon l3 rooms bedrooms bathrooms surface_total surface_covered price".split()

    def changed(**values):
        return tuple(values.get(c, v) for c, v in zip(columns, good, strict=True))

    # Ordinary counts in many combinations, so that one far off stands out.
    plain = [changed(rooms=float(r), bedrooms=float(b), bathrooms=1.0) for r in range(3, 7) for b in range(1, 4) if b <= r]
    bad = {
        100: (changed(bathrooms=3.0, rooms=4.0), {"baths_over_beds"}),
        101: (changed(surface_covered=120.0), {"covered_over_total"}),
        102: (changed(surface_covered=2.0, surface_total=5.0), {"invalid_area"}),
        103: (changed(price=111111.0), {"placeholder_price"}),
        104: (changed(lat=0.0, lon=0.0), {"outside_city"}),
        105: (changed(l3="Palermo"), {"wrong_zone"}),
        106: (changed(rooms=60.0, bedrooms=70.0), {"rare_counts", "beds_over_rooms"}),
        107: (changed(rooms=0.0, bedrooms=-1.0, bathrooms=None), {"invalid_count"}),
        108: (changed(l3=None, price=None, lat=None), set()),
    }
    rows = [(i, *r) for i, r in enumerate(plain)] + [(i, *r) for i, (r, _) in bad.items()]
    schema = "id long, property_type string, " + ", ".join(f"{c} {'string' if c == 'l3' else 'double'}" for c in columns[1:])
    found = review_worklist(spark.createDataFrame(rows, schema), shapes).collect()
    listed = {i: {r["problem"] for r in found if r["id"] == i} for i in bad}
    for i, (_, problems) in bad.items():
        assert problems <= listed[i] <= problems | {"rare_counts"}
    assert all(r["n_problems"] == sum(o["id"] == r["id"] for o in found) for r in found)
    assert len({(r["id"], r["problem"]) for r in found}) == len(found)
    assert [(-r["n_problems"], r["id"], r["problem"]) for r in found] == sorted((-r["n_problems"], r["id"], r["problem"]) for r in found)


def test_segment_without_score_values_keeps_nothing(spark):
    schema = "id long, segment string, rooms double, bedrooms double, bathrooms double, surface_total double, surface_covered double"
    train = spark.createDataFrame([(1, "a", 4.0, 2.0, 1.0, 100.0, 80.0), (2, "b", 4.0, 2.0, 1.0, 100.0, 80.0), (3, "a", None, 2.0, 1.0, 100.0, 80.0)], schema)
    score = spark.createDataFrame([(4, "a", 5.0, 2.0, 1.0, 130.0, 100.0), (5, "b", 5.0, 2.0, None, 130.0, 100.0)], schema)
    assert [r["id"] for r in trim_to_span(train, score).collect()] == [1]
