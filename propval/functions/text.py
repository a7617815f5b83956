"""Text patterns over advert titles and descriptions.

All patterns are Java regular expressions evaluated by Spark's built-in
``regexp_extract`` / ``rlike`` / ``regexp_count``; ``(?U)`` makes ``\\b``, ``\\w``
and ``\\s`` Unicode-aware, so accented letters are word characters and
non-breaking spaces count as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish number words read as counts.
NUMBER_WORDS = {
    "uno": 1,
    "una": 1,
    "dos": 2,
    "tres": 3,
    "cuatro": 4,
    "cinco": 5,
    "seis": 6,
    "siete": 7,
    "ocho": 8,
    "nueve": 9,
    "diez": 10,
}

_NUMBER = "([0-9]+|" + "|".join(NUMBER_WORDS) + ")"

# A number followed by optional white space and a room / bedroom word (prefix match).
ROOMS_PATTERN = "(?iU)" + _NUMBER + r"\s*amb"
BEDROOMS_PATTERN = "(?iU)" + _NUMBER + r"\s*(?:hab|dormitorio)"

# Phrases flagging condition and layout, matched as whole words.
NEEDS_WORK_PHRASES = ("a refaccionar", "a reciclar", "a remodelar", "a restaurar", "oportunidad lote", "a mejorar")
LIKE_NEW_PHRASES = ("a nuevo", "a estrenar", "refaccionado")
DUPLEX_PHRASES = ("duplex", "dúplex", "triplex", "tríplex")
# Spellings of a guest toilet.
HALF_BATH_WORDS = ("toilette", "toilet", "toillet", "toallet", "toillett", "toalete", "toalet")
# Amenity words counted with repeats.
AMENITY_WORDS = ("piscina", "parrilla", "dependencia", "quincho", "terraza", "patio", "pileta", "sauna", "gym", "gimnasio")
# Words naming a house.
HOUSE_WORDS = ("casa", "ph", "chalet")
PREMIUM_ZONE = "puerto madero"


def whole_words(words) -> str:
    """Pattern matching any of ``words`` as whole words (Unicode word boundaries)."""
    return r"(?U)\b(?:" + "|".join(words) + r")\b"


def number_value(token: Column) -> Column:
    """Value of a matched number token: digits, or a number word; NULL for ''."""
    words = F.create_map(*[x for w, v in NUMBER_WORDS.items() for x in (F.lit(w), F.lit(float(v)))])
    return F.when(token == "", None).otherwise(
        F.coalesce(F.try_element_at(words, F.lower(token)), token.try_cast("double"))
    )


def extract_count(text: Column, pattern: str) -> Column:
    """First count stated in ``text`` by ``pattern``; NULL when none or text NULL."""
    return number_value(F.regexp_extract(text, pattern, 1))


def mentions(text: Column, words) -> Column:
    """True when lower-cased ``text`` contains one of ``words`` as whole words; NULL text gives false."""
    return F.coalesce(F.lower(text).rlike(whole_words(words)), F.lit(False))


def count_words(text: Column, words) -> Column:
    """Non-overlapping whole-word occurrences of ``words`` in lower-cased ``text``; NULL gives 0."""
    return F.coalesce(F.regexp_count(F.lower(text), F.lit(whole_words(words))), F.lit(0))
