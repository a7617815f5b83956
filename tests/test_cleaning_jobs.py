"""Cleaning, conversion, patch and dedup jobs against their reference SQL."""

from __future__ import annotations

import pytest

from propval.jobs import cleaning as J
from oracle import assert_same

CASES = [
    (J.filter_market, J.MARKET_LISTINGS_SQL),
    (J.recode_ph, J.PH_RECODED_SQL),
    (J.split_by_type, J.SEGMENTS_SQL),
    (J.drop_incomplete_rows, J.COMPLETE_ROWS_SQL),
    (J.drop_sparse_rows, J.SPARSE_ROWS_KEPT_SQL),
    (J.filter_ranges, J.HOUSE_RANGE_KEPT_SQL),
    (J.swap_coordinates, J.SWAPPED_COORDINATES_SQL),
    (J.null_invalid_counts, J.VALID_COUNTS_SQL),
    (J.null_invalid_areas, J.VALID_AREAS_SQL),
    (J.null_placeholder_prices, J.VALID_PRICES_SQL),
    (J.flag_inconsistent_counts, J.INCONSISTENT_COUNTS_SQL),
    (J.order_areas, J.ORDERED_AREAS_SQL),
    (J.reconcile_counts, J.RECONCILED_COUNTS_SQL),
    (J.one_hot_types, J.ONE_HOT_TYPES_SQL),
    (J.ratio_features, J.RATIO_FEATURES_SQL),
    (J.convert_currency, J.CONVERTED_PRICES_SQL),
    (J.convert_fixed_rate, J.FIXED_RATE_PRICES_SQL),
    (J.apply_patches, J.PATCHED_LISTINGS_SQL),
    (J.dedupe_postings, J.DEDUPED_POSTINGS_SQL),
    (J.count_score_postings, J.SCORE_POSTING_COUNTS_SQL),
    (J.load_listings, J.LOADED_LISTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def test_zone_price_report_ordered(spark, sf001):
    assert assert_same(J.zone_price_report(spark, sf001), J.ZONE_PRICE_REPORT_SQL, sf001, ordered=True) > 0


def test_zone_type_price_report_ordered(spark, sf001):
    assert assert_same(J.zone_type_price_report(spark, sf001), J.ZONE_TYPE_PRICE_REPORT_SQL, sf001, ordered=True) > 0


def test_zone_deviation_matches_sql_up_to_float_ties(spark, sf001):
    """Rows exactly at the sigma boundary may fall either way with another summation order."""
    from oracle import duck

    ours = {r.id: r for r in J.filter_zone_deviation(spark, sf001).collect()}
    ref = {r[0]: r for r in duck(sf001).execute(J.ZONE_DEVIATION_KEPT_SQL).fetchall()}
    assert len(ref) > 0
    for i in set(ours) ^ set(ref):
        r = ref.get(i) or tuple(ours[i])
        dev, bound = abs(r[1] - r[2]), 1.5 * r[3]
        assert abs(dev - bound) <= 1e-9 * bound, r


def test_set_patch_without_field_is_ignored(spark):
    from propval.operators.patches import apply_patches

    base = spark.createDataFrame([(1, 5.0, "x"), (2, 6.0, "y")], "id long, rooms double, l3 string")
    # Made-up patch rows: one set without a field, one deletion, one real set.
    p = spark.createDataFrame(
        [(1, 1, "train", "set", None, "9"), (2, 2, "train", "delete", None, None), (3, 1, "train", "set", "rooms", None)],
        "patch_id long, listing_id long, target string, action string, field string, new_value string",
    )
    rows = {r["id"]: r for r in apply_patches(base, p, "train").collect()}
    assert set(rows) == {1}
    assert rows[1]["rooms"] is None and rows[1]["l3"] == "x"
