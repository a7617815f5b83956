"""Jobs for zone price encodings, imputation, area classes and bands, profiling and trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propval import config
from propval.operators import clean, correlation, encoding, features, impute, outliers, profile
from propval.sources import tables

NUMERIC_COLUMNS = ("lat", "lon", "rooms", "bedrooms", "bathrooms", "surface_total", "surface_covered", "price")
_PRICE_M2 = "CASE WHEN surface_covered > 0 THEN price / surface_covered END"

# ---------------------------------------------------------------- zone price encodings

ZONE_PRICE_STATS_SQL = f"""
WITH p AS (SELECT id, l3, {_PRICE_M2} AS price_m2 FROM listings),
s AS (SELECT l3, avg(price_m2) AS m, stddev_samp(price_m2) AS sd, count(price_m2) AS n
      FROM p WHERE l3 IS NOT NULL GROUP BY l3)
SELECT p.id, p.price_m2, s.m AS zone_price_m2, s.sd AS zone_price_m2_std, coalesce(s.n, 0) AS zone_n
FROM p LEFT JOIN s USING (l3)
"""


def zone_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price per m2 with its neighbourhood mean, spread and count on every listing."""
    return encoding.zone_price_stats(tables.listings(spark, base_dir)).select(
        "id", "price_m2", "zone_price_m2", "zone_price_m2_std", "zone_n"
    )


ZONE_PRICE_BACKOFF_SQL = f"""
WITH p AS (SELECT id, l3, l4, {_PRICE_M2} AS price_m2 FROM listings),
s3 AS (SELECT l3, avg(price_m2) AS m, stddev_samp(price_m2) AS sd FROM p WHERE l3 IS NOT NULL GROUP BY l3),
s4 AS (SELECT l4, avg(price_m2) AS m, stddev_samp(price_m2) AS sd, count(price_m2) AS n
       FROM p WHERE l4 IS NOT NULL GROUP BY l4)
SELECT p.id,
  CASE WHEN s4.n >= 3 THEN s4.m ELSE s3.m END AS zone_price_m2,
  CASE WHEN s4.n >= 3 THEN s4.sd ELSE s3.sd END AS zone_price_m2_std,
  CASE WHEN s4.n >= 3 THEN 'l4' ELSE 'l3' END AS level
FROM p LEFT JOIN s3 USING (l3) LEFT JOIN s4 USING (l4)
"""


def zone_price_backoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbourhood price per m2 that backs off from sub-zone to zone below 3 prices."""
    return encoding.zone_price_backoff(tables.listings(spark, base_dir)).select(
        "id", "zone_price_m2", "zone_price_m2_std", "level"
    )


def zone_price_oof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold zone price per m2 for train rows and full-train values for score rows."""
    return encoding.zone_price_oof(tables.listings(spark, base_dir), tables.score_listings(spark, base_dir))


SCORE_ZONE_PRICE_SQL = f"""
WITH p AS (SELECT l3, {_PRICE_M2} AS price_m2 FROM listings),
s AS (SELECT l3, avg(price_m2) AS m, stddev_samp(price_m2) AS sd FROM p WHERE l3 IS NOT NULL GROUP BY l3
      HAVING stddev_samp(price_m2) IS NOT NULL)
SELECT sc.id, s.m AS zone_price_m2, s.sd AS zone_price_m2_std FROM score_listings sc LEFT JOIN s USING (l3)
"""


def apply_zone_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train neighbourhood price per m2 and spread attached to score listings."""
    return encoding.apply_zone_price(tables.score_listings(spark, base_dir), tables.listings(spark, base_dir)).select(
        "id", "zone_price_m2", "zone_price_m2_std"
    )


ESTIMATED_PRICES_SQL = f"""
WITH z AS ({ZONE_PRICE_STATS_SQL})
SELECT l.id, z.zone_price_m2 * l.surface_covered AS estimated_price FROM listings l JOIN z USING (id)
"""


def estimate_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone price per m2 times covered area."""
    return encoding.estimate_price(encoding.zone_price_stats(tables.listings(spark, base_dir))).select(
        "id", "estimated_price"
    )


IMPUTED_PRICES_SQL = f"""
WITH z AS ({ZONE_PRICE_STATS_SQL})
SELECT l.id, coalesce(l.price, l.surface_covered * z.zone_price_m2) AS price, l.price IS NULL AS price_imputed
FROM listings l JOIN z USING (id)
"""


def impute_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing prices filled with covered area times zone price per m2."""
    return impute.impute_price(encoding.zone_price_stats(tables.listings(spark, base_dir))).select(
        "id", "price", "price_imputed"
    )


MEDIAN_FILLED_SQL = f"""
WITH z AS ({ZONE_PRICE_STATS_SQL}),
t AS (SELECT l.id, z.zone_price_m2, z.zone_price_m2_std, CASE WHEN l.lon = 1 THEN NULL ELSE l.lon END AS lat,
             l.lat AS lon FROM listings l JOIN z USING (id)),
m AS (SELECT median(zone_price_m2) AS a, median(zone_price_m2_std) AS b, median(lat) AS c, median(lon) AS d FROM t)
SELECT id, coalesce(zone_price_m2, m.a) AS zone_price_m2, coalesce(zone_price_m2_std, m.b) AS zone_price_m2_std,
       coalesce(lat, m.c) AS lat, coalesce(lon, m.d) AS lon
FROM t, m
"""


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remaining gaps in zone statistics and coordinates filled with the table medians."""
    df = clean.swap_coordinates(encoding.zone_price_stats(tables.listings(spark, base_dir)))
    cols = ["zone_price_m2", "zone_price_m2_std", "lat", "lon"]
    return impute.impute_median(df, cols).select("id", *cols)


# ---------------------------------------------------------------- area classes and bands

def _bins_sql(edges_expr: str, value: str) -> str:
    return f"CASE WHEN {value} IS NULL THEN NULL ELSE len(list_filter(list_slice({edges_expr}, 2, len({edges_expr}) - 1), lambda e: e < {value})) END"


_Q_LIST = "[" + ", ".join(str(q) for q in config.AREA_QUANTILES) + "]"

AREA_BINS_SQL = f"""
WITH e AS (SELECT list_sort(list_distinct(quantile_cont(surface_covered, {_Q_LIST}))) AS edges FROM listings)
SELECT id, ({_bins_sql('e.edges', 'surface_covered')})::INT AS area_bin FROM listings, e
"""


def area_quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantile class of each listing's covered area."""
    return features.quantile_bins(tables.listings(spark, base_dir)).select("id", "area_bin")


AREA_BANDS_SQL = """
SELECT rooms, bedrooms, count(*) AS n,
  quantile_cont(surface_total, 0.025) AS total_low, quantile_cont(surface_total, 0.5) AS total_median,
  quantile_cont(surface_total, 0.975) AS total_high, quantile_cont(surface_covered, 0.025) AS covered_low,
  quantile_cont(surface_covered, 0.5) AS covered_median, quantile_cont(surface_covered, 0.975) AS covered_high
FROM listings WHERE rooms IS NOT NULL AND bedrooms IS NOT NULL GROUP BY rooms, bedrooms
"""


def area_bands_by_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plausible area bands per room and bedroom combination."""
    return features.area_bands(tables.listings(spark, base_dir))


_DECILES = "[" + ", ".join(str(q) for q in config.AREA_DECILES) + "]"

ROOMS_BY_DECILE_SQL = f"""
WITH h AS (SELECT * FROM listings WHERE property_type IN ('Casa', 'PH')),
e AS (SELECT list_sort(list_distinct(quantile_cont(surface_covered, {_DECILES}))) AS edges FROM h),
b AS (SELECT h.id, h.rooms, {_bins_sql('e.edges', 'h.surface_covered')} AS bin FROM h, e),
m AS (SELECT bin, median(rooms) AS mr FROM b WHERE bin IS NOT NULL AND rooms IS NOT NULL GROUP BY bin)
SELECT b.id, CASE WHEN b.rooms = 1 AND m.mr IS NOT NULL THEN m.mr ELSE b.rooms END AS rooms
FROM b LEFT JOIN m USING (bin)
"""


def repair_rooms_by_area_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-room houses take the median rooms of their covered-area decile."""
    houses = clean.filter_types(tables.listings(spark, base_dir), config.HOUSE.types)
    return impute.repair_rooms_by_bin_median(houses).select("id", "rooms")


def _rescale_both_sql(tol: float) -> str:
    def fits(area, lo, hi, f):
        return f"coalesce(({area} / {f} > {lo} * {1 - tol}) AND ({area} / {f} < {hi} * {1 + tol}), false)"

    chain_t, chain_c, flag = "surface_total", "surface_covered", "false"
    for f in (10.0, 100.0, 1000.0):
        ft = fits("surface_total", "total_low", "total_high", f)
        fc = fits("surface_covered", "covered_low", "covered_high", f)
        hit = f"(cand AND ({ft} OR {fc}))"
        chain_t = f"CASE WHEN {hit} THEN CASE WHEN {ft} THEN surface_total / {f} ELSE surface_total END ELSE {chain_t} END"
        chain_c = f"CASE WHEN {hit} THEN CASE WHEN {fc} THEN surface_covered / {f} ELSE surface_covered END ELSE {chain_c} END"
        flag = f"({hit} OR {flag})"
    return f"""
WITH b AS ({AREA_BANDS_SQL}),
j AS (
  SELECT l.id, l.surface_total, l.surface_covered, b.total_low, b.total_high, b.covered_low, b.covered_high,
    coalesce(l.surface_total IS NOT NULL AND l.surface_covered > 0 AND b.total_low IS NOT NULL
             AND b.covered_low IS NOT NULL, false) AS cand
  FROM listings l LEFT JOIN b ON b.rooms = l.rooms AND b.bedrooms = l.bedrooms)
SELECT id, {chain_t} AS surface_total, {chain_c} AS surface_covered, {flag} AS areas_rescaled FROM j
"""


RESCALED_BOTH_AREAS_SQL = _rescale_both_sql(0.5)


def rescale_both_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both areas divided by 10, 100 or 1000 where that brings them inside their band."""
    return features.rescale_both_areas(tables.listings(spark, base_dir)).select(
        "id", "surface_total", "surface_covered", "areas_rescaled"
    )


def _rescale_one_sql(tol: float = 0.5) -> str:
    new, flag = "surface_total", "false"
    for f in (10.0, 100.0, 1000.0):
        ok = (
            f"coalesce(cand AND surface_total / surface_covered > {(1 - tol) * f} AND "
            f"surface_total / surface_covered < {(1 + tol) * f} AND surface_total / {f} > surface_covered, false)"
        )
        new = f"CASE WHEN {ok} THEN surface_total / {f} ELSE {new} END"
        flag = f"({ok} OR {flag})"
    return f"""
WITH j AS (SELECT id, surface_total, surface_covered,
                  coalesce(surface_total IS NOT NULL AND surface_covered > 0, false) AS cand FROM listings)
SELECT id, {new} AS surface_total, surface_covered, {flag} AS area_rescaled FROM j
"""


RESCALED_TOTAL_AREA_SQL = _rescale_one_sql()


def rescale_one_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total area divided by 10, 100 or 1000 where it is that many times the covered area."""
    return features.rescale_one_area(tables.listings(spark, base_dir)).select(
        "id", "surface_total", "surface_covered", "area_rescaled"
    )


def repair_area_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train apartments with areas beyond anything in the score table, scaled back."""
    apt = config.APARTMENT.types
    train = clean.filter_types(tables.listings(spark, base_dir), apt)
    score = clean.filter_types(tables.score_listings(spark, base_dir), apt)
    return features.repair_area_scale(train, score).select("id", "surface_total", "surface_covered", "areas_rescaled")


# ---------------------------------------------------------------- count and area imputation

def _greatest_sql(a: str, b: str) -> str:
    return f"CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} WHEN {a} >= {b} THEN {a} ELSE {b} END"


def _rooms_step_sql() -> str:
    from propval.jobs.text import _extract_sql

    t = _greatest_sql(_extract_sql("title", "amb"), _extract_sql("description", "amb"))
    return f"""
SELECT *, rooms IS NULL AS rooms_imputed,
  CASE WHEN rooms IS NOT NULL THEN rooms
       WHEN t IS NOT NULL AND NOT coalesce(t <= bedrooms, false) THEN t ELSE bedrooms + 1 END AS new_rooms
FROM (SELECT *, {t} AS t FROM listings)
"""


IMPUTED_ROOMS_SQL = f"""
SELECT id, new_rooms AS rooms, rooms_imputed FROM ({_rooms_step_sql()}) WHERE new_rooms IS NOT NULL
"""


def extract_and_impute_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing room counts filled from the advert text, else bedrooms + 1 (train rows left NULL dropped)."""
    return impute.impute_rooms(tables.listings(spark, base_dir)).select("id", "rooms", "rooms_imputed")


def _bedrooms_sql() -> str:
    from propval.jobs.text import _extract_sql

    suffix = "(?:hab|dormitorio)"
    t = _greatest_sql(_extract_sql("title", suffix), _extract_sql("description", suffix))
    return f"""
WITH r AS (SELECT * EXCLUDE (rooms, t), new_rooms AS rooms
           FROM ({_rooms_step_sql()}) WHERE new_rooms IS NOT NULL),
b AS (SELECT *, {t} AS tb FROM r),
c AS (SELECT id, bedrooms IS NULL AS bedrooms_imputed,
        CASE WHEN property_type = 'Departamento' AND rooms = 1 THEN 0.0
             WHEN bedrooms IS NOT NULL THEN bedrooms
             WHEN tb IS NOT NULL AND NOT coalesce(tb >= rooms, false) THEN tb ELSE rooms - 1 END AS bedrooms
      FROM b)
SELECT id, bedrooms, bedrooms_imputed FROM c WHERE bedrooms IS NOT NULL
"""


IMPUTED_BEDROOMS_SQL = _bedrooms_sql()


def impute_bedrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing bedroom counts filled after the room step, with the studio rule for apartments."""
    rooms = impute.impute_rooms(tables.listings(spark, base_dir))
    return impute.impute_bedrooms(rooms).select("id", "bedrooms", "bedrooms_imputed")


IMPUTED_BATHROOMS_SQL = """
WITH c AS (SELECT rooms, bedrooms, bathrooms, count(*) AS n FROM listings
           WHERE rooms IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL GROUP BY ALL),
m AS (SELECT rooms, bedrooms, bathrooms AS mode_b FROM (
        SELECT *, row_number() OVER (PARTITION BY rooms, bedrooms ORDER BY n DESC, bathrooms ASC) AS rn FROM c)
      WHERE rn = 1)
SELECT l.id, coalesce(l.bathrooms, m.mode_b, 1.0) AS bathrooms, l.bathrooms IS NULL AS bathrooms_imputed
FROM listings l LEFT JOIN m ON m.rooms = l.rooms AND m.bedrooms = l.bedrooms
"""


def impute_bathrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing bathroom counts filled with the mode for the same rooms and bedrooms."""
    return impute.impute_bathrooms(tables.listings(spark, base_dir)).select("id", "bathrooms", "bathrooms_imputed")


IMPUTED_AREAS_SQL = """
WITH s1 AS (SELECT id, rooms, surface_total IS NULL AS total_imputed, surface_covered IS NULL AS covered_imputed,
                   coalesce(surface_total, surface_covered) AS st, surface_covered AS sc FROM listings),
mt AS (SELECT rooms, avg(st) AS m FROM s1 WHERE rooms IS NOT NULL GROUP BY rooms),
s2 AS (SELECT s1.*, coalesce(st, mt.m) AS st2 FROM s1 LEFT JOIN mt USING (rooms)),
s3 AS (SELECT *, coalesce(sc, st2) AS sc3 FROM s2),
mc AS (SELECT rooms, avg(sc3) AS m FROM s3 WHERE rooms IS NOT NULL GROUP BY rooms),
s4 AS (SELECT s3.*, coalesce(sc3, mc.m) AS sc4 FROM s3 LEFT JOIN mc USING (rooms)),
k AS (SELECT * FROM s4 WHERE st2 IS NOT NULL AND sc4 IS NOT NULL)
SELECT id, CASE WHEN st2 < sc4 THEN sc4 ELSE st2 END AS surface_total,
       CASE WHEN st2 < sc4 THEN st2 ELSE sc4 END AS surface_covered,
       total_imputed, covered_imputed, st2 < sc4 AS areas_swapped
FROM k
"""


def impute_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing areas filled from each other and from means per room count, then ordered."""
    return impute.impute_areas(tables.listings(spark, base_dir)).select(
        "id", "surface_total", "surface_covered", "total_imputed", "covered_imputed", "areas_swapped"
    )


def impute_counts_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of train and score rows filled from the modes of complete donor rows of both tables."""
    train = clean.null_invalid_counts(tables.listings(spark, base_dir))
    score = clean.null_invalid_counts(tables.score_listings(spark, base_dir))
    donors = train.unionByName(score)
    both = train.withColumn("role", F.lit("train")).unionByName(score.withColumn("role", F.lit("score")))
    out = impute.impute_by_mode(both, donors)
    return out.select(
        "role", "id", "rooms", "bedrooms", "bathrooms", "rooms_imputed", "bedrooms_imputed", "bathrooms_imputed",
        "counts_swapped", "rooms_bumped", "studio_set",
    )


# ---------------------------------------------------------------- profiling

def _describe_sql() -> str:
    parts = [
        f"SELECT property_type, '{c}' AS \"column\", {c} AS value FROM listings" for c in NUMERIC_COLUMNS
    ]
    return f"""
WITH u AS ({' UNION ALL '.join(parts)})
SELECT property_type, "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM u GROUP BY property_type, "column"
"""


DESCRIBED_COLUMNS_SQL = _describe_sql()


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of each numeric column per property type."""
    return profile.describe(tables.listings(spark, base_dir), NUMERIC_COLUMNS, by="property_type")


def _null_profile_sql() -> str:
    from propval.sources.schema import LISTING_COLUMNS

    parts = [
        f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS n_null, count(*) AS n FROM listings" for c in LISTING_COLUMNS
    ]
    return f"SELECT \"column\", n_null, round_even(100.0 * n_null / n, 2) AS pct_null FROM ({' UNION ALL '.join(parts)})"


NULL_PROFILE_SQL = _null_profile_sql()


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of missing values in every listing column."""
    return profile.null_profile(tables.listings(spark, base_dir))


def _row_nulls_sql() -> str:
    from propval.sources.schema import LISTING_COLUMNS

    n = " + ".join(f"({c} IS NULL)::INT" for c in LISTING_COLUMNS)
    return f"SELECT id, ({n})::INT AS n_null FROM listings ORDER BY n_null, id"


ROW_NULL_COUNTS_SQL = _row_nulls_sql()


def row_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per listing, emptiest last."""
    return profile.row_null_counts(tables.listings(spark, base_dir))


def _pct_rank_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY {c} IS NULL ORDER BY {c}) - 1 "
        f"+ (count(*) OVER (PARTITION BY {c}) + 1) / 2.0) / count({c}) OVER () END"
    )


PERCENTILE_RANKS_SQL = f"""
SELECT id, {_pct_rank_sql('price')} AS price_q, {_pct_rank_sql('surface_total')} AS surface_total_q,
       {_pct_rank_sql('surface_covered')} AS surface_covered_q
FROM listings
"""


def percentile_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average-tie percentile ranks of price and both areas."""
    cols = ["price", "surface_total", "surface_covered"]
    return profile.percentile_rank(tables.listings(spark, base_dir), cols).select("id", *[c + "_q" for c in cols])


SCALE_COLUMNS = ("surface_total", "surface_covered", "rooms")


def _minmax_sql() -> str:
    def scaled(c, lo, hi):
        return f"CASE WHEN {c} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.0 ELSE ({c} - {lo}) / ({hi} - {lo}) END"

    rng = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SCALE_COLUMNS)
    sel = ", ".join(
        f"{scaled('b.' + c, 'o.lo_' + c, 'o.hi_' + c)} AS {c}_own, {scaled('b.' + c, 'a.lo_' + c, 'a.hi_' + c)} AS {c}_shared"
        for c in SCALE_COLUMNS
    )
    return f"""
WITH b AS (SELECT 'train' AS role, * FROM listings UNION ALL SELECT 'score' AS role, * FROM score_listings),
o AS (SELECT role, {rng} FROM b GROUP BY role),
a AS (SELECT {rng} FROM b)
SELECT b.role, b.id, {sel} FROM b JOIN o USING (role), a
"""


MINMAX_SCALED_SQL = _minmax_sql()


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas and rooms scaled to [0, 1] per table and on the range shared by both tables."""
    return profile.minmax_scale(tables.listings(spark, base_dir), tables.score_listings(spark, base_dir), SCALE_COLUMNS)


def _histogram_sql() -> str:
    parts = []
    for table, src in (("train", "listings"), ("score", "score_listings")):
        for col, q, w in profile.HISTOGRAM_COLUMNS:
            parts.append(f"""
SELECT * FROM (
  WITH qq AS (SELECT quantile_cont({col}, {q}) AS q FROM {src}),
  e AS (SELECT CAST(ceil(q / {w}) AS BIGINT) - 1 AS nb FROM qq WHERE q > 0),
  v AS (SELECT CASE WHEN x = nb * {w} THEN nb - 1 ELSE CAST(floor(x / {w}) AS BIGINT) END AS bin
        FROM (SELECT {col} AS x FROM {src}) s, e
        WHERE nb >= 1 AND x IS NOT NULL AND x >= 0 AND x <= nb * {w}),
  c AS (SELECT bin, count(*) AS cnt FROM v GROUP BY bin)
  SELECT '{col}' AS column, '{table}' AS "table", bin * {w} AS bin_start, NULL::VARCHAR AS value, cnt AS count,
         cnt / (sum(cnt) OVER () * {w}) AS density FROM c)""")
        parts.append(f"""
SELECT 'l3' AS column, '{table}' AS "table", NULL::DOUBLE AS bin_start, l3 AS value, count(*) AS count,
       count(*) / (SELECT count(l3) FROM {src}) AS density FROM {src} WHERE l3 IS NOT NULL GROUP BY l3""")
    return " UNION ALL ".join(parts)


DISTRIBUTIONS_SQL = _histogram_sql()


def compare_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and score density histograms of the main columns side by side."""
    return profile.compare_distributions(tables.listings(spark, base_dir), tables.score_listings(spark, base_dir))


def _house_derived_sql() -> str:
    return """
SELECT *, surface_covered / nullif(rooms, 0) AS area_per_room, rooms - bedrooms AS non_bedrooms,
       surface_total / nullif(bathrooms, 0) AS area_per_bath, price / nullif(surface_covered, 0) AS price_m2
FROM listings WHERE property_type IN ('Casa', 'PH')
"""


def _violations_sql() -> str:
    parts = []
    for col, (lo, hi) in config.HOUSE.bounds.items():
        below = f"count_if({col} < {lo})" if lo is not None else "0"
        above = f"count_if({col} > {hi})" if hi is not None else "0"
        parts.append(f"SELECT '{col}' AS column, ({below})::BIGINT AS n_below, ({above})::BIGINT AS n_above FROM h")
    return f"WITH h AS ({_house_derived_sql()}) " + " UNION ALL ".join(parts)


RANGE_VIOLATIONS_SQL = _violations_sql()


def _house_derived(df: DataFrame) -> DataFrame:
    h = clean.with_ratios(clean.filter_types(df, config.HOUSE.types))
    return h.withColumn("price_m2", F.try_divide(F.col("price"), F.col("surface_covered")))


def count_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings breaking each bound of the house preset."""
    return outliers.count_violations(_house_derived(tables.listings(spark, base_dir)), config.HOUSE.bounds)


ENVELOPE_KEPT_SQL = """
WITH m AS (SELECT max(rooms) AS r, max(bedrooms) AS b, max(surface_total) AS t FROM score_listings
           WHERE property_type IN ('Casa', 'PH'))
SELECT id FROM listings, m WHERE property_type IN ('Casa', 'PH')
  AND rooms BETWEEN 2 AND m.r AND bedrooms BETWEEN 1 AND m.b AND surface_total BETWEEN 30 AND m.t
"""


def filter_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train houses between the fixed minimums and the score houses' maximums."""
    t = config.HOUSE.types
    train = clean.filter_types(tables.listings(spark, base_dir), t)
    score = clean.filter_types(tables.score_listings(spark, base_dir), t)
    return outliers.filter_envelope(train, score).select("id")


TRIMMED_REFIT_SQL = f"""
WITH h AS ({_house_derived_sql().replace('price / nullif(surface_covered, 0)', _PRICE_M2)}),
s AS (SELECT l3, avg(price_m2) AS m, stddev_samp(price_m2) AS sd FROM h WHERE l3 IS NOT NULL GROUP BY l3),
j AS (SELECT h.*, s.m, s.sd FROM h LEFT JOIN s USING (l3)),
k AS (SELECT * FROM j
  WHERE rooms BETWEEN 1 AND 16 AND bedrooms BETWEEN 0 AND 12 AND bathrooms BETWEEN 1 AND 8
    AND surface_total BETWEEN 10 AND 1200 AND surface_covered BETWEEN 10 AND 800 AND price >= 10000
    AND area_per_room BETWEEN 15 AND 100 AND non_bedrooms BETWEEN 1 AND 10 AND area_per_bath BETWEEN 10 AND 300
    AND price_m2 BETWEEN 500 AND 10000 AND m BETWEEN 1000 AND 3500
    AND abs(price_m2 - m) < 1.5 * sd AND abs(price_m2 - m) < 4000),
r AS (SELECT l3, avg(price_m2) AS m2, stddev_samp(price_m2) AS sd2 FROM k WHERE l3 IS NOT NULL GROUP BY l3)
SELECT k.id, k.price_m2, r.m2 AS zone_price_m2, r.sd2 AS zone_price_m2_std FROM k LEFT JOIN r USING (l3)
"""


def trim_and_refit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train houses trimmed by range and deviation rules, with zone statistics refitted on survivors."""
    houses = clean.filter_types(tables.listings(spark, base_dir), config.HOUSE.types)
    return outliers.trim_and_refit(houses, config.HOUSE).select("id", "price_m2", "zone_price_m2", "zone_price_m2_std")


CORRELATION_COLUMNS = ("rooms", "bedrooms", "bathrooms", "surface_total", "surface_covered", "price")


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson, Spearman and Kendall correlations between numeric listing columns."""
    return correlation.correlations(tables.listings(spark, base_dir), CORRELATION_COLUMNS)
