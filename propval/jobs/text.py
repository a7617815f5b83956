"""Jobs reading counts and features from advert texts, and zone-name normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propval.functions import text as T
from propval.functions.zones import normalize_zone
from propval.operators import impute, text
from propval.operators.geo import flag_premium_zone as _premium
from propval.sources import tables

# DuckDB (RE2) spellings of the Unicode white space and word characters used by the Spark patterns.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"
_WORDCH = r"[\p{L}\p{M}\p{N}_]"
_NONWORD = r"[^\p{L}\p{M}\p{N}_]"
_NUM = "([0-9]+|" + "|".join(T.NUMBER_WORDS) + ")"


def _number_sql(token: str) -> str:
    cases = " ".join(f"WHEN '{w}' THEN {float(v)}" for w, v in T.NUMBER_WORDS.items())
    return f"CASE WHEN {token} = '' THEN NULL ELSE coalesce(CASE lower({token}) {cases} END, TRY_CAST({token} AS DOUBLE)) END"


def _extract_sql(col: str, suffix: str) -> str:
    return _number_sql(f"regexp_extract({col}, '(?i){_NUM}{_WS}*{suffix}', 1)")


def _has_words_sql(col: str, words) -> str:
    alt = "|".join(words)
    return f"coalesce(regexp_matches(lower({col}), '(^|{_NONWORD})({alt})($|{_NONWORD})'), false)"


def _count_words_sql(col: str, words) -> str:
    inlist = ", ".join(f"'{w}'" for w in words)
    return (
        f"coalesce(len(list_filter(regexp_split_to_array(lower({col}), '{_NONWORD}+'), lambda t: t IN ({inlist}))), 0)"
    )


ROOMS_FROM_TEXT_SQL = f"""
SELECT id, {_extract_sql('title', 'amb')} AS rooms_from_title,
       {_extract_sql('description', 'amb')} AS rooms_from_description
FROM listings
"""


def extract_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room counts stated in each advert's title and description."""
    return impute.extract_rooms(tables.listings(spark, base_dir)).select(
        "id", "rooms_from_title", "rooms_from_description"
    )


BEDROOMS_FROM_TEXT_SQL = f"""
SELECT id, {_extract_sql('title', '(?:hab|dormitorio)')} AS bedrooms_from_title,
       {_extract_sql('description', '(?:hab|dormitorio)')} AS bedrooms_from_description
FROM listings
"""


def extract_bedrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bedroom counts stated in each advert's title and description."""
    return impute.extract_bedrooms(tables.listings(spark, base_dir)).select(
        "id", "bedrooms_from_title", "bedrooms_from_description"
    )


def _either(words) -> str:
    return f"({_has_words_sql('title', words)} OR {_has_words_sql('description', words)})"


KEYWORD_FLAGS_SQL = f"""
SELECT id, {_either(T.NEEDS_WORK_PHRASES)} AS needs_work, {_either(T.LIKE_NEW_PHRASES)} AS like_new,
       {_either(T.DUPLEX_PHRASES)} AS is_duplex
FROM listings
"""


def keyword_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition and layout flags from advert phrases."""
    return text.keyword_flags(tables.listings(spark, base_dir)).select("id", "needs_work", "like_new", "is_duplex")


_HALF_BATH_SQL = (
    f"CASE WHEN {_either(T.HALF_BATH_WORDS)} THEN coalesce(bathrooms, 0) + 0.5 ELSE bathrooms END"
)

HALF_BATHS_SQL = f"SELECT id, {_HALF_BATH_SQL} AS bathrooms FROM listings"


def add_half_bath(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bathroom counts with half a bathroom added for a guest toilet."""
    return text.add_half_bath(tables.listings(spark, base_dir)).select("id", "bathrooms")


_AMENITIES_SQL = (
    f"({_count_words_sql('title', T.AMENITY_WORDS)} + {_count_words_sql('description', T.AMENITY_WORDS)})::INT"
)

AMENITY_COUNTS_SQL = f"SELECT id, {_AMENITIES_SQL} AS n_amenities FROM listings"


def count_amenities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amenity words per advert, repeats included."""
    return text.count_amenities(tables.listings(spark, base_dir)).select("id", "n_amenities")


_PREMIUM_SQL = (
    "(coalesce(lower(trim(l3)) = 'puerto madero', false) OR coalesce(contains(lower(title), 'puerto madero'), false)"
    " OR coalesce(contains(lower(description), 'puerto madero'), false))"
)

PREMIUM_ZONE_FLAGS_SQL = f"SELECT id, {_PREMIUM_SQL} AS in_premium_zone FROM listings"


def flag_premium_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverts in or naming the premium waterfront district."""
    return _premium(tables.listings(spark, base_dir)).select("id", "in_premium_zone")


HOUSE_MENTIONS_SQL = f"SELECT id, {_either(T.HOUSE_WORDS)} AS mentions_house FROM listings"


def mentions_house(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverts whose text calls the property a house, PH or chalet."""
    return text.mentions_house(tables.listings(spark, base_dir)).select("id", "mentions_house")


TEXT_FEATURES_SQL = f"""
SELECT id, {_either(T.NEEDS_WORK_PHRASES)} AS needs_work, {_either(T.LIKE_NEW_PHRASES)} AS like_new,
       {_either(T.DUPLEX_PHRASES)} AS is_duplex, {_HALF_BATH_SQL} AS bathrooms,
       {_AMENITIES_SQL} AS n_amenities, {_PREMIUM_SQL} AS in_premium_zone
FROM listings
"""


def text_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All text-derived features of each advert."""
    return text.text_features(tables.listings(spark, base_dir)).select(
        "id", "needs_work", "like_new", "is_duplex", "bathrooms", "n_amenities", "in_premium_zone"
    )


def _normalized_sql(col: str) -> str:
    from propval.config import ZONE_ALIASES

    out = f"lower({col})"
    for old, new in ZONE_ALIASES:
        out = f"replace({out}, '{old}', '{new}')"
    return out


NORMALIZED_ZONES_SQL = f"SELECT id, {_normalized_sql('l3')} AS zone FROM listings"


def normalize_zone_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbourhood labels in one spelling."""
    return tables.listings(spark, base_dir).select("id", normalize_zone(F.col("l3")).alias("zone"))
