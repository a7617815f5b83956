"""Text-derived features of adverts (keywords, half baths, amenities, premium zone)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propval.functions import text as T
from propval.operators.geo import flag_premium_zone, names_premium_zone
from propval.operators.impute import stated_count

KEYWORDS = {"needs_work": T.NEEDS_WORK_PHRASES, "like_new": T.LIKE_NEW_PHRASES, "is_duplex": T.DUPLEX_PHRASES}


def _either(words) -> Column:
    return T.mentions(F.col("title"), words) | T.mentions(F.col("description"), words)


def _amenities() -> Column:
    n = T.count_words(F.col("title"), T.AMENITY_WORDS) + T.count_words(F.col("description"), T.AMENITY_WORDS)
    return n.cast("int")


def keyword_flags(df: DataFrame) -> DataFrame:
    """``needs_work``, ``like_new`` and ``is_duplex`` from whole-word phrases in either text."""
    return df.withColumns({name: _either(words) for name, words in KEYWORDS.items()})


def add_half_bath(df: DataFrame, mentioned: Column | None = None) -> DataFrame:
    """Add 0.5 bathrooms (NULL counts as 0) when either text mentions a guest toilet.

    ``mentioned`` tells whether one does, where the texts were read before.
    """
    hit = _either(T.HALF_BATH_WORDS) if mentioned is None else mentioned
    return df.withColumn(
        "bathrooms", F.when(hit, F.coalesce(F.col("bathrooms"), F.lit(0.0)) + 0.5).otherwise(F.col("bathrooms"))
    )


def count_amenities(df: DataFrame) -> DataFrame:
    """``n_amenities``: amenity word occurrences in title plus description."""
    return df.withColumn("n_amenities", _amenities())


def mentions_house(df: DataFrame) -> DataFrame:
    """``mentions_house``: either text names a house, PH or chalet (whole word, any case)."""
    return df.withColumn("mentions_house", _either(T.HOUSE_WORDS))


def text_features(df: DataFrame) -> DataFrame:
    """All text features together, computed on the row as given."""
    return flag_premium_zone(count_amenities(add_half_bath(keyword_flags(df))))


def read_texts(df: DataFrame, wanted: Column) -> DataFrame:
    """Replace title and description by ``facts``, all that later steps need to know of them.

    Adverts are wide because of their texts; a run that reads them once and first moves
    only a few numbers through its joins and checkpoints.  Rows that are not ``wanted``
    get no facts, and their texts are not searched.
    """
    facts = F.struct(
        stated_count(T.ROOMS_PATTERN).alias("rooms"),
        stated_count(T.BEDROOMS_PATTERN).alias("bedrooms"),
        *(_either(words).alias(name) for name, words in KEYWORDS.items()),
        _amenities().alias("n_amenities"),
        _either(T.HALF_BATH_WORDS).alias("guest_toilet"),
        names_premium_zone().alias("premium_zone"),
    )
    return df.withColumn("facts", F.when(wanted, facts)).drop("title", "description")


def features_from_facts(df: DataFrame) -> DataFrame:
    """The columns of ``text_features``, from what ``read_texts`` found."""
    df = df.withColumns({name: F.col(f"facts.{name}") for name in (*KEYWORDS, "n_amenities")})
    return flag_premium_zone(add_half_bath(df, F.col("facts.guest_toilet")), named=F.col("facts.premium_zone"))
