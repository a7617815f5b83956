"""Jobs for scoping, validity rules, row repairs, conversion, patches and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propval import config
from propval.functions.numeric import ratio
from propval.operators import clean, currency, dedupe, patches
from propval.operators.outliers import filter_zone_deviation as _zone_deviation
from propval.operators.features import ratio_features as _ratio_features
from propval.plans.report import zone_price_report as _zone_price_report
from propval.plans.report import zone_type_price_report as _zone_type_price_report
from propval.sources import sinks, tables

# ---------------------------------------------------------------- scoping

MARKET_LISTINGS_SQL = """
SELECT id, start_date, end_date, created_on, lat, lon, l3, l4, rooms, bedrooms, bathrooms,
       surface_total, surface_covered, price, currency, title, description, property_type
FROM listings
WHERE l1 = 'Argentina' AND l2 = 'Capital Federal' AND operation_type = 'Venta'
"""


def filter_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train listings of the target market without the scope columns."""
    return clean.filter_market(tables.listings(spark, base_dir))


PH_RECODED_SQL = """
SELECT id, CASE WHEN property_type = 'PH' THEN 'Casa' ELSE property_type END AS property_type,
       coalesce(property_type = 'PH', false) AS is_ph
FROM listings
"""


def recode_ph(spark: SparkSession, base_dir: str) -> DataFrame:
    """PH units relabelled as houses, flagged in ``is_ph``."""
    return clean.recode_ph(tables.listings(spark, base_dir)).select("id", "property_type", "is_ph")


SEGMENTS_SQL = """
SELECT id, CASE WHEN property_type IN ('Casa', 'PH') THEN 'house'
                WHEN property_type = 'Departamento' THEN 'apartment' ELSE 'parking' END AS segment
FROM listings WHERE property_type IN ('Casa', 'PH', 'Departamento', 'Cochera')
"""


def split_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """House, apartment and parking segment of each listing of those types."""
    return clean.split_by_type(tables.listings(spark, base_dir)).select("id", "segment")


COMPLETE_ROWS_SQL = """
SELECT id FROM listings WHERE lat IS NOT NULL AND lon IS NOT NULL AND l3 IS NOT NULL AND price IS NOT NULL
"""


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of listings with location, zone and price all present."""
    return clean.require_complete(tables.listings(spark, base_dir)).select("id")


SPARSE_ROWS_KEPT_SQL = """
WITH c AS (
  SELECT id, property_type,
         (rooms IS NULL)::INT + (bedrooms IS NULL)::INT + (bathrooms IS NULL)::INT
         + (surface_total IS NULL)::INT + (surface_covered IS NULL)::INT AS n5,
         (surface_total IS NULL)::INT + (surface_covered IS NULL)::INT AS n2
  FROM listings)
SELECT id, CASE WHEN property_type = 'Cochera' THEN n2 ELSE n5 END AS n_nulls
FROM c WHERE (property_type = 'Cochera' AND n2 <= 1) OR (property_type IS DISTINCT FROM 'Cochera' AND n5 <= 3)
"""


def drop_sparse_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings with few missing counts and areas, with their NULL count."""
    return clean.drop_sparse_rows(tables.listings(spark, base_dir)).select("id", "n_nulls")


HOUSE_RANGE_KEPT_SQL = """
WITH h AS (
  SELECT id, rooms, bedrooms, bathrooms, surface_total, surface_covered, price,
         surface_covered / nullif(rooms, 0) AS area_per_room, rooms - bedrooms AS non_bedrooms,
         surface_total / nullif(bathrooms, 0) AS area_per_bath, price / nullif(surface_covered, 0) AS price_m2
  FROM listings WHERE property_type IN ('Casa', 'PH'))
SELECT id, price_m2 FROM h
WHERE rooms BETWEEN 1 AND 16 AND bedrooms BETWEEN 0 AND 12 AND bathrooms BETWEEN 1 AND 8
  AND surface_total BETWEEN 10 AND 1200 AND surface_covered BETWEEN 10 AND 800 AND price >= 10000
  AND area_per_room BETWEEN 15 AND 100 AND non_bedrooms BETWEEN 1 AND 10 AND area_per_bath BETWEEN 10 AND 300
  AND price_m2 BETWEEN 500 AND 10000
"""


def filter_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """House and PH listings inside the house preset's inclusive bounds."""
    df = clean.filter_types(tables.listings(spark, base_dir), config.HOUSE.types)
    staged = clean.with_price_m2(clean.with_ratios(df)).withColumn(
        "price_m2", F.try_divide(F.col("price"), F.col("surface_covered"))
    )
    return clean.filter_ranges(staged, config.HOUSE.bounds).select("id", "price_m2")


ZONE_DEVIATION_KEPT_SQL = """
WITH p AS (
  SELECT id, l3, CASE WHEN surface_covered > 0 THEN price / surface_covered END AS price_m2 FROM listings),
s AS (SELECT l3, avg(price_m2) AS m, stddev_samp(price_m2) AS sd FROM p WHERE l3 IS NOT NULL GROUP BY l3)
SELECT p.id, p.price_m2, s.m AS zone_mean, s.sd AS zone_std
FROM p JOIN s USING (l3)
WHERE p.price_m2 IS NOT NULL AND abs(p.price_m2 - s.m) < 1.5 * s.sd AND abs(p.price_m2 - s.m) < 4000
"""


def filter_zone_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings whose price per m2 is near their zone's mean (sigma 1.5, gap 4000)."""
    kept = _zone_deviation(tables.listings(spark, base_dir), 1.5, 4000.0)
    return kept.select(
        "id", "price_m2", F.col("zone_price_m2").alias("zone_mean"), F.col("zone_price_m2_std").alias("zone_std")
    )


# ---------------------------------------------------------------- validity rules

SWAPPED_COORDINATES_SQL = """
SELECT id, CASE WHEN lon = 1 THEN NULL ELSE lon END AS lat, lat AS lon FROM listings
"""


def swap_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latitude and longitude put back in place, with the missing marker NULLed."""
    return clean.swap_coordinates(tables.listings(spark, base_dir)).select("id", "lat", "lon")


VALID_COUNTS_SQL = """
SELECT id,
  CASE WHEN property_type = 'Cochera' THEN CASE WHEN rooms <> 1 THEN NULL ELSE rooms END
       ELSE CASE WHEN rooms < 1 THEN NULL ELSE rooms END END AS rooms,
  CASE WHEN property_type = 'Cochera' THEN CASE WHEN bedrooms <> 0 THEN NULL ELSE bedrooms END
       ELSE CASE WHEN bedrooms < 0 THEN NULL ELSE bedrooms END END AS bedrooms,
  CASE WHEN property_type = 'Cochera' THEN CASE WHEN bathrooms <> 0 THEN NULL ELSE bathrooms END
       WHEN property_type = 'Departamento' THEN CASE WHEN bathrooms < 1 THEN NULL ELSE bathrooms END
       ELSE CASE WHEN bathrooms <= 0 THEN NULL ELSE bathrooms END END AS bathrooms
FROM listings
"""


def null_invalid_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts with impossible values NULLed by the preset of each row's type."""
    return clean.null_invalid_counts(tables.listings(spark, base_dir)).select("id", "rooms", "bedrooms", "bathrooms")


VALID_AREAS_SQL = """
SELECT id,
  CASE WHEN property_type = 'Cochera' THEN CASE WHEN surface_total < 5 OR surface_total > 50 THEN NULL ELSE surface_total END
       ELSE CASE WHEN surface_total < 10 THEN NULL ELSE surface_total END END AS surface_total,
  CASE WHEN property_type = 'Cochera' THEN CASE WHEN surface_covered < 5 OR surface_covered > 50 THEN NULL ELSE surface_covered END
       ELSE CASE WHEN surface_covered < 10 THEN NULL ELSE surface_covered END END AS surface_covered
FROM listings
"""


def null_invalid_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas with implausible values NULLed."""
    return clean.null_invalid_areas(tables.listings(spark, base_dir)).select("id", "surface_total", "surface_covered")


def _placeholder_list() -> str:
    from propval.functions.numeric import SEQUENCE_PLACEHOLDERS, repdigits

    return ", ".join(str(v) for v in repdigits() + list(SEQUENCE_PLACEHOLDERS))


VALID_PRICES_SQL = f"""
SELECT id,
  CASE WHEN price < 10000 THEN NULL
       WHEN round(price, 1) = price AND floor(price) IN ({_placeholder_list()}) THEN NULL
       ELSE price END AS price
FROM listings
"""


def null_placeholder_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices with placeholders and implausibly small values NULLed."""
    return clean.null_placeholder_prices(tables.listings(spark, base_dir)).select("id", "price")


INCONSISTENT_COUNTS_SQL = """
SELECT id, 'baths_over_beds' AS rule FROM listings
 WHERE bathrooms > bedrooms AND (property_type IS DISTINCT FROM 'Departamento' OR bedrooms > 0)
UNION ALL SELECT id, 'beds_over_rooms' FROM listings WHERE bedrooms > rooms
UNION ALL SELECT id, 'covered_over_total' FROM listings WHERE surface_covered > surface_total
"""


def flag_inconsistent_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listing and broken consistency rule."""
    return clean.flag_inconsistent(tables.listings(spark, base_dir))


ORDERED_AREAS_SQL = """
SELECT id,
  CASE WHEN surface_total < surface_covered THEN surface_covered ELSE surface_total END AS surface_total,
  CASE WHEN surface_total < surface_covered THEN surface_total ELSE surface_covered END AS surface_covered,
  coalesce(surface_total < surface_covered, false) AS areas_swapped
FROM listings
"""


def order_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas with total and covered swapped where the total was smaller."""
    return clean.order_areas(tables.listings(spark, base_dir)).select(
        "id", "surface_total", "surface_covered", "areas_swapped"
    )


RECONCILED_COUNTS_SQL = """
WITH a AS (
  SELECT id, property_type, bathrooms,
         coalesce(bedrooms > rooms, false) AND property_type IS DISTINCT FROM 'Cochera' AS sw,
         CASE WHEN bedrooms > rooms THEN bedrooms ELSE rooms END AS r1,
         CASE WHEN bedrooms > rooms THEN rooms ELSE bedrooms END AS b1
  FROM listings),
b AS (
  SELECT *, coalesce(b1 = r1, false) AND property_type IS DISTINCT FROM 'Cochera' AS bump,
         CASE WHEN b1 = r1 THEN b1 + 1 ELSE r1 END AS r2
  FROM a),
c AS (
  SELECT *, coalesce(property_type = 'Departamento' AND r2 = 1, false) AS studio FROM b)
SELECT id,
  CASE WHEN property_type = 'Cochera' THEN 1.0 WHEN studio THEN 1.0 ELSE r2 END AS rooms,
  CASE WHEN property_type = 'Cochera' THEN 0.0 WHEN studio THEN 0.0 ELSE b1 END AS bedrooms,
  CASE WHEN property_type = 'Cochera' THEN 0.0 WHEN studio THEN 1.0 ELSE bathrooms END AS bathrooms,
  sw AS counts_swapped, bump AS rooms_bumped,
  studio AND NOT (b1 IS NOT DISTINCT FROM 0.0 AND bathrooms IS NOT DISTINCT FROM 1.0) AS studio_set
FROM c
"""


def reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts made consistent by the swap, bump, studio and parking rules."""
    return clean.reconcile_counts(tables.listings(spark, base_dir)).select(
        "id", "rooms", "bedrooms", "bathrooms", "counts_swapped", "rooms_bumped", "studio_set"
    )


def sanitize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratio predictors with infinities NULLed, text flags defaulted and count gaps zero-filled."""
    from propval.operators.text import text_features

    df = _ratio_features(text_features(tables.listings(spark, base_dir)))
    df = df.withColumns({"price_m2": ratio("price", "surface_covered")})
    flags = ["needs_work", "like_new", "is_duplex", "in_premium_zone"]
    return clean.sanitize_features(
        df.select("id", "rooms", "bedrooms", "bathrooms", "surface_total", "surface_covered", "price_m2",
                  "area_per_room", "area_per_bath", "area_ratio", "rooms_per_bedroom", *flags),
        flags=flags,
        zero_fill=["rooms_per_bedroom"],
    )


ONE_HOT_TYPES_SQL = """
SELECT id, coalesce(property_type = 'Casa', false) AS is_casa,
       coalesce(property_type = 'Departamento', false) AS is_departamento,
       coalesce(property_type = 'PH', false) AS is_ph, coalesce(property_type = 'Cochera', false) AS is_cochera
FROM listings
"""


def one_hot_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """One indicator column per property type."""
    return clean.one_hot(tables.listings(spark, base_dir)).select(
        "id", "is_casa", "is_departamento", "is_ph", "is_cochera"
    )


RATIO_FEATURES_SQL = """
SELECT id, surface_covered / nullif(rooms, 0) AS area_per_room, rooms - bedrooms AS non_bedrooms,
       surface_total - surface_covered AS uncovered_area, surface_total / nullif(bathrooms, 0) AS area_per_bath,
       surface_total / nullif(surface_covered, 0) AS area_ratio, rooms / nullif(bedrooms, 0) AS rooms_per_bedroom,
       length(description)::INT AS description_length
FROM listings
"""


def ratio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area and count ratios used as predictors."""
    return _ratio_features(tables.listings(spark, base_dir)).select(
        "id", "area_per_room", "non_bedrooms", "uncovered_area", "area_per_bath", "area_ratio",
        "rooms_per_bedroom", "description_length",
    )


# ---------------------------------------------------------------- conversion

CONVERTED_PRICES_SQL = """
SELECT l.id, CASE WHEN l.currency = 'ARS' THEN l.price / nullif(f.dolar_estadounidense, 0) ELSE l.price END AS price,
       coalesce(l.currency = 'ARS', false) AS was_converted
FROM listings l LEFT JOIN fx_rates f ON f.indice_tiempo = l.start_date
"""


def convert_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices in USD at the start-date exchange rate."""
    return currency.convert_currency(tables.listings(spark, base_dir), tables.fx_rates(spark, base_dir)).select(
        "id", "price", "was_converted"
    )


FIXED_RATE_PRICES_SQL = """
SELECT id, CASE WHEN currency = 'ARS' THEN price / 78.5 ELSE price END AS price, currency = 'ARS' AS was_converted
FROM listings WHERE currency IN ('ARS', 'USD')
"""


def convert_fixed_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices in USD at a constant peso rate, dollar and peso rows only."""
    return currency.convert_fixed_rate(tables.listings(spark, base_dir)).select("id", "price", "was_converted")


# ---------------------------------------------------------------- patches

PATCHABLE = ("price", "rooms", "bedrooms", "bathrooms", "surface_total", "surface_covered", "l3", "property_type")
_PATCH_TYPES = {c: ("VARCHAR" if c in ("l3", "property_type") else "DOUBLE") for c in PATCHABLE}


def _patched_sql() -> str:
    sets = ",\n    ".join(
        f"bool_or(field = '{c}') AS has_{c}, max(CASE WHEN field = '{c}' THEN new_value END) AS v_{c}" for c in PATCHABLE
    )
    cols = ",\n  ".join(
        f"CASE WHEN coalesce(s.has_{c}, false) THEN s.v_{c}::{_PATCH_TYPES[c]} ELSE b.{c} END AS {c}" for c in PATCHABLE
    )
    return f"""
WITH latest AS (
  SELECT target, listing_id, field, new_value FROM (
    SELECT *, row_number() OVER (PARTITION BY target, listing_id, field ORDER BY patch_id DESC) AS rn
    FROM listing_patches WHERE action = 'set') WHERE rn = 1),
s AS (
  SELECT target, listing_id,
    {sets}
  FROM latest GROUP BY target, listing_id),
b AS (
  SELECT 'train' AS role, * FROM listings UNION ALL SELECT 'score' AS role, * FROM score_listings)
SELECT b.role, b.id,
  {cols}
FROM b LEFT JOIN s ON s.target = b.role AND s.listing_id = b.id
WHERE NOT EXISTS (
  SELECT 1 FROM listing_patches d WHERE d.action = 'delete' AND d.target = b.role AND d.listing_id = b.id)
"""


PATCHED_LISTINGS_SQL = _patched_sql()


def patched_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and score listings with the patch table applied."""
    p = tables.listing_patches(spark, base_dir)
    return (
        patches.apply_patches(tables.listings(spark, base_dir), p, "train"),
        patches.apply_patches(tables.score_listings(spark, base_dir), p, "score"),
    )


def apply_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patched train and score listings; the patched tables are written as a new table set.

    The tables are written under the output folder (``listings.parquet`` and
    ``score_listings.parquet``) and the result is read back from there, so later
    jobs can point at that folder in place of the originals.
    """
    train, score = patched_tables(spark, base_dir)
    out = sinks.new_run_folder(spark, "patched")
    train.write.parquet(tables.table_path(out, "listings"))
    score.write.parquet(tables.table_path(out, "score_listings"))
    t2, s2 = tables.listings(spark, out), tables.score_listings(spark, out)
    both = t2.withColumn("role", F.lit("train")).unionByName(s2.withColumn("role", F.lit("score")))
    return both.select("role", "id", *PATCHABLE)


# ---------------------------------------------------------------- deduplication

DEDUPED_POSTINGS_SQL = """
WITH s1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY start_date, end_date, title, description ORDER BY id DESC) AS rn
    FROM listings) WHERE rn = 1),
g AS (
  SELECT *, count(*) OVER (PARTITION BY title, description) AS n_all,
         count(price) OVER (PARTITION BY title, description) AS n_priced
  FROM s1),
s2 AS (SELECT * FROM g WHERE n_all = 1 OR price IS NOT NULL),
s3 AS (
  SELECT *, row_number() OVER (PARTITION BY title, description ORDER BY start_date DESC, id DESC) AS rn2 FROM s2)
SELECT id, start_date, title, description, price,
       CASE WHEN title IS NULL OR description IS NULL THEN NULL WHEN n_all = 1 THEN 1 ELSE n_priced END AS n_postings
FROM s3 WHERE rn2 = 1
"""


def dedupe_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reposted train adverts collapsed to their latest posting with a posting count."""
    return dedupe.dedupe_postings(tables.listings(spark, base_dir).select(*dedupe.POSTING_COLUMNS)).select(
        "id", "start_date", "title", "description", "price", "n_postings"
    )


SCORE_POSTING_COUNTS_SQL = """
SELECT id, CASE WHEN title IS NULL OR description IS NULL THEN NULL
                ELSE count(*) OVER (PARTITION BY title, description) END AS n_postings
FROM score_listings
"""


def count_score_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each score advert's text was posted; every score row kept."""
    return dedupe.count_postings(tables.score_listings(spark, base_dir)).select("id", "n_postings")


# ---------------------------------------------------------------- loading

LOADED_LISTINGS_SQL = """
WITH b AS (SELECT *, 'train' AS role FROM listings UNION ALL SELECT *, 'score' AS role FROM score_listings),
d AS (SELECT id FROM b GROUP BY id HAVING count(*) > 1)
SELECT b.id, b.role, b.* EXCLUDE (id, role) FROM b WHERE b.id IS NOT NULL AND b.id NOT IN (SELECT id FROM d)
"""


def load_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and score listings in one typed table with a ``role``; bad ids are quarantined.

    The quarantined rows (NULL or repeated ids) are written to their own folder
    under the output root.
    """
    accepted, quarantined = tables.load_listings(tables.listings(spark, base_dir), tables.score_listings(spark, base_dir))
    quarantined.write.parquet(sinks.new_run_folder(spark, "quarantine"))
    return accepted


# ---------------------------------------------------------------- report

ZONE_PRICE_REPORT_SQL = f"""
WITH m AS (
  SELECT * FROM listings WHERE l1 = 'Argentina' AND l2 = 'Capital Federal' AND operation_type = 'Venta'),
s1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY start_date, end_date, title, description ORDER BY id DESC) AS rn
    FROM m) WHERE rn = 1),
g AS (
  SELECT *, count(*) OVER (PARTITION BY title, description) AS n_all FROM s1),
s2 AS (SELECT * FROM g WHERE n_all = 1 OR price IS NOT NULL),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title, description ORDER BY start_date DESC, id DESC) AS rn2 FROM s2)
  WHERE rn2 = 1),
c AS (
  SELECT d.l3, CASE WHEN d.surface_covered < 10 THEN NULL ELSE d.surface_covered END AS area,
         CASE WHEN d.currency = 'ARS' THEN d.price / nullif(f.dolar_estadounidense, 0) ELSE d.price END AS usd
  FROM d LEFT JOIN fx_rates f ON f.indice_tiempo = d.start_date),
p AS (
  SELECT l3, area,
         CASE WHEN usd < 10000 THEN NULL
              WHEN round(usd, 1) = usd AND floor(usd) IN ({_placeholder_list()}) THEN NULL ELSE usd END AS usd
  FROM c),
q AS (SELECT l3 AS zone, usd / nullif(area, 0) AS price_m2 FROM p WHERE l3 IS NOT NULL)
SELECT zone, count(price_m2) AS n, avg(price_m2) AS mean, stddev_samp(price_m2) AS std, min(price_m2) AS min,
       quantile_cont(price_m2, 0.25) AS q25, quantile_cont(price_m2, 0.5) AS median,
       quantile_cont(price_m2, 0.75) AS q75, max(price_m2) AS max
FROM q WHERE price_m2 IS NOT NULL GROUP BY zone ORDER BY mean DESC, zone ASC
"""


ZONE_TYPE_PRICE_REPORT_SQL = ZONE_PRICE_REPORT_SQL.replace(
    "SELECT d.l3, CASE", "SELECT d.l3, d.property_type, CASE"
).replace(
    "SELECT l3, area,", "SELECT l3, property_type, area,"
).replace(
    "q AS (SELECT l3 AS zone, usd / nullif(area, 0) AS price_m2 FROM p WHERE l3 IS NOT NULL)",
    "q AS (SELECT l3 AS zone, property_type, usd / nullif(area, 0) AS price_m2 FROM p "
    "WHERE l3 IS NOT NULL AND property_type IS NOT NULL)",
).replace(
    "SELECT zone, count(price_m2)", "SELECT zone, property_type, count(price_m2)"
).replace(
    "GROUP BY zone ORDER BY mean DESC, zone ASC", "GROUP BY zone, property_type ORDER BY mean DESC, zone ASC, property_type ASC"
)


def zone_price_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbourhoods ranked by mean price per m2 from raw train listings."""
    return _zone_price_report(tables.listings(spark, base_dir), tables.fx_rates(spark, base_dir))


def zone_type_price_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbourhood and property type pairs ranked by mean price per m2 from raw train listings."""
    return _zone_type_price_report(tables.listings(spark, base_dir), tables.fx_rates(spark, base_dir))
