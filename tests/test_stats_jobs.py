"""Encoding, imputation, area and profiling jobs against reference SQL."""

from __future__ import annotations

import pytest

from propval.jobs import stats as J
from oracle import assert_same

CASES = [
    (J.zone_price_stats, J.ZONE_PRICE_STATS_SQL),
    (J.zone_price_backoff, J.ZONE_PRICE_BACKOFF_SQL),
    (J.apply_zone_price, J.SCORE_ZONE_PRICE_SQL),
    (J.estimate_price, J.ESTIMATED_PRICES_SQL),
    (J.impute_price, J.IMPUTED_PRICES_SQL),
    (J.impute_median, J.MEDIAN_FILLED_SQL),
    (J.area_quantile_bins, J.AREA_BINS_SQL),
    (J.area_bands_by_counts, J.AREA_BANDS_SQL),
    (J.repair_rooms_by_area_decile, J.ROOMS_BY_DECILE_SQL),
    (J.rescale_both_areas, J.RESCALED_BOTH_AREAS_SQL),
    (J.rescale_one_area, J.RESCALED_TOTAL_AREA_SQL),
    (J.extract_and_impute_rooms, J.IMPUTED_ROOMS_SQL),
    (J.impute_bedrooms, J.IMPUTED_BEDROOMS_SQL),
    (J.impute_bathrooms, J.IMPUTED_BATHROOMS_SQL),
    (J.impute_areas, J.IMPUTED_AREAS_SQL),
    (J.describe_columns, J.DESCRIBED_COLUMNS_SQL),
    (J.null_profile, J.NULL_PROFILE_SQL),
    (J.percentile_rank, J.PERCENTILE_RANKS_SQL),
    (J.minmax_scale, J.MINMAX_SCALED_SQL),
    (J.compare_distributions, J.DISTRIBUTIONS_SQL),
    (J.count_violations, J.RANGE_VIOLATIONS_SQL),
    (J.filter_envelope, J.ENVELOPE_KEPT_SQL),
    (J.trim_and_refit, J.TRIMMED_REFIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001, rel=1e-7) > 0


def test_row_null_counts_ordered(spark, sf001):
    assert assert_same(J.row_null_counts(spark, sf001), J.ROW_NULL_COUNTS_SQL, sf001, ordered=True) > 0
