"""Named market jobs: price changes, time online, price index, listings to review, homes comparable to those to value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propval import config
from propval.functions.numeric import SEQUENCE_PLACEHOLDERS, repdigits
from propval.jobs.cleaning import CONVERTED_PRICES_SQL
from propval.operators import clean, comparables, currency, lifetimes, outliers, review
from propval.plans import price_index
from propval.plans.report import zone_price_table
from propval.session import cut_lineage
from propval.sources import tables


def comparable_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven nearest comparable priced adverts of every score listing, and the price they suggest."""
    train = clean.swap_coordinates(tables.listings(spark, base_dir))
    adverts = cut_lineage(zone_price_table(train, tables.fx_rates(spark, base_dir), keep=("lat", "lon", "rooms")))
    return comparables.comparable_listings(clean.swap_coordinates(tables.score_listings(spark, base_dir)), adverts)


def _market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market listings with prices in dollars."""
    return currency.convert_currency(clean.filter_market(tables.listings(spark, base_dir)), tables.fx_rates(spark, base_dir))


# Postings of one text in order; each is compared with the one just before.
REPOST_CHANGES_SQL = f"""
WITH usd AS ({CONVERTED_PRICES_SQL}),
p AS (SELECT l.id, l.start_date, l.title, l.description, usd.price FROM listings l JOIN usd USING (id)
      WHERE l1 = 'Argentina' AND l2 = 'Capital Federal' AND operation_type = 'Venta'
        AND title IS NOT NULL AND description IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY start_date, end_date, title, description ORDER BY l.id DESC) = 1),
v AS (SELECT *, row_number() OVER w AS k, lag(price) OVER w AS before FROM p
      WHERE price >= 10000 AND NOT (round(price, 1) = price
        AND floor(price) IN ({", ".join(map(str, repdigits() + list(SEQUENCE_PLACEHOLDERS)))}))
      WINDOW w AS (PARTITION BY title, description ORDER BY start_date, id))
SELECT max_by(id, k) AS id, count(*) AS n_postings, min(start_date) AS first_date, max(start_date) AS last_date,
  min_by(price, k) AS first_price, max_by(price, k) AS last_price, max_by(price, k) / min_by(price, k) - 1 AS change,
  count(*) FILTER (price < before) AS n_cuts, count(*) FILTER (price > before) AS n_raises
FROM v GROUP BY title, description HAVING count(*) > 1
"""


def repost_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How sellers move the asking price when they post the same advert again."""
    postings = _market(spark, base_dir).select("id", "start_date", "end_date", "title", "description", "price")
    return review.repost_price_changes(clean.null_placeholder_prices(postings))


def review_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market listings with suspicious values, worst first, for someone to check and patch."""
    return review.review_worklist(cut_lineage(_market(spark, base_dir).drop("title", "description")), tables.zone_shapes(spark, base_dir))


# Largest values among the score listings of each segment bound the train listings that are kept.
SCORE_SPAN_KEPT_SQL = """
WITH homes AS (
  SELECT 'train' AS role, id, property_type, rooms, bedrooms, bathrooms, surface_total, surface_covered FROM listings
  UNION ALL
  SELECT 'score', id, property_type, rooms, bedrooms, bathrooms, surface_total, surface_covered FROM score_listings),
h AS (SELECT *, CASE WHEN property_type = 'Departamento' THEN 'apartment' ELSE 'house' END AS segment,
        surface_covered / nullif(rooms, 0) AS apr, surface_total - surface_covered AS unc,
        rooms - bedrooms AS nb, surface_total / nullif(bathrooms, 0) AS apb
      FROM homes WHERE property_type IN ('Casa', 'PH', 'Departamento')),
m AS (SELECT segment, max(rooms) r, max(bedrooms) b, max(bathrooms) t, max(surface_total) st, max(surface_covered) sc,
        max(apr) apr, max(unc) unc, max(nb) nb, max(apb) apb FROM h WHERE role = 'score' GROUP BY segment)
SELECT h.id, h.segment FROM h JOIN m USING (segment) WHERE role = 'train'
  AND rooms BETWEEN 2 AND m.r AND bedrooms BETWEEN 1 AND m.b AND bathrooms BETWEEN 1 AND m.t
  AND surface_total BETWEEN 30 AND m.st AND surface_covered BETWEEN 20 AND m.sc AND h.apr BETWEEN 15 AND m.apr
  AND h.unc BETWEEN 0 AND m.unc AND h.nb BETWEEN 1 AND m.nb AND h.apb BETWEEN 20 AND m.apb
"""


def trim_to_score_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train houses and apartments within what the score listings of their segment span."""
    kinds = {kind: preset.name for preset in (config.HOUSE, config.APARTMENT) for kind in preset.types}
    segment = F.create_map(*(F.lit(x) for pair in kinds.items() for x in pair))[F.col("property_type")]
    train, score = (
        clean.filter_types(table(spark, base_dir), tuple(kinds)).withColumn("segment", segment)
        for table in (tables.listings, tables.score_listings)
    )
    return outliers.trim_to_span(train, score).select("id", "segment")


# Shares of adverts still online are multiplied up day by day.
DAYS_ON_MARKET_SQL = """
WITH m AS (SELECT * FROM listings WHERE l1 = 'Argentina' AND l2 = 'Capital Federal' AND operation_type = 'Venta'),
day AS (SELECT max(start_date) AS export FROM m),
a AS (SELECT min(start_date) AS s, max(end_date) AS e, arg_max(struct_pack(z := l3, t := property_type), (start_date, id)) AS last
      FROM m WHERE title IS NOT NULL AND description IS NOT NULL GROUP BY title, description),
l AS (SELECT trim(replace(replace(replace(replace(replace(lower(last.z), 'agronomía', 'agronomia'), 'constitución', 'constitucion'),
               'villa pueyrredón', 'villa pueyrredon'), 'san nicolás', 'san nicolas'), 'villa general mitre', 'villa gral. mitre')) AS zone,
             last.t AS property_type, date_diff('day', s, least(e, export)) AS days, e > export AS open
      FROM a, day WHERE e >= s AND last.z IS NOT NULL),
c AS (SELECT zone, property_type, days, count(*) AS n, count(*) FILTER (open) AS n_open FROM l GROUP BY ALL),
r AS (SELECT *, 1 - (n - n_open) / sum(n) OVER (PARTITION BY zone, property_type ORDER BY days DESC) AS stay FROM c),
k AS (SELECT *, round(product(stay) OVER (PARTITION BY zone, property_type ORDER BY days), 9) AS share FROM r)
SELECT zone, property_type, sum(n)::BIGINT AS n, sum(n_open)::BIGINT AS n_open, min(days) FILTER (share <= 0.75)::INT AS q25_days,
  min(days) FILTER (share <= 0.5)::INT AS median_days, min(days) FILTER (share <= 0.25)::INT AS q75_days
FROM k GROUP BY zone, property_type
"""


def days_on_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long homes stay advertised in each neighbourhood, per property type."""
    postings = clean.filter_market(tables.listings(spark, base_dir))
    return lifetimes.days_on_market(postings.select("id", "start_date", "end_date", "title", "description", "l3", "property_type"))


def monthly_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """How prices moved from month to month for homes of equal size, type and neighbourhood."""
    return price_index.monthly_price_index(tables.listings(spark, base_dir), tables.fx_rates(spark, base_dir))
