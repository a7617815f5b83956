"""Constants of the cleaning presets: market scope, city box, range bounds."""

from __future__ import annotations

from dataclasses import dataclass, field

# Target market: country, city and operation kept by the market filter.
MARKET_COUNTRY = "Argentina"
MARKET_CITY = "Capital Federal"
MARKET_OPERATION = "Venta"

# Columns that carry no information once the market is fixed.
SCOPE_DROPPED_COLUMNS = ("l1", "l2", "operation_type", "ad_type", "l5", "l6", "price_period")

# Open bounding box of the city, in degrees (latitude, longitude).
CITY_LAT_MIN = -34.705152858356506
CITY_LAT_MAX = -34.52472083449454
CITY_LON_MIN = -58.53499698292211
CITY_LON_MAX = -58.336457508528376

# The five fixed spelling aliases of zone names (lower case).
ZONE_ALIASES = (
    ("agronomía", "agronomia"),
    ("constitución", "constitucion"),
    ("villa pueyrredón", "villa pueyrredon"),
    ("san nicolás", "san nicolas"),
    ("villa general mitre", "villa gral. mitre"),
)

# Quantiles of covered area used for the area classes.
AREA_QUANTILES = (0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0)
AREA_DECILES = tuple(i / 10 for i in range(11))

# Count columns and area columns.
COUNT_COLUMNS = ("rooms", "bedrooms", "bathrooms")
AREA_COLUMNS = ("surface_total", "surface_covered")

PRICE_FLOOR = 10_000.0
FIXED_PESO_RATE = 78.5
ERROR_BAND_USD = 39528.46


@dataclass(frozen=True)
class Preset:
    """Bounds and switches of one property segment.

    ``bounds`` maps a column to an inclusive ``(low, high)`` range; ``None``
    leaves a side open.  ``zone_bounds`` bounds the zone price per m2 when
    trimming, ``sigma`` and ``gap`` drive the zone-deviation filter.
    """

    name: str
    types: tuple[str, ...]
    bounds: dict = field(default_factory=dict)
    zone_bounds: tuple = (None, None)
    sigma: float | None = None
    gap: float | None = None
    importance_threshold: float = 5e-4
    ph_target: str | None = None


HOUSE = Preset(
    name="house",
    types=("Casa", "PH"),
    bounds={
        "rooms": (1, 16),
        "bedrooms": (0, 12),
        "bathrooms": (1, 8),
        "surface_total": (10, 1200),
        "surface_covered": (10, 800),
        "price": (10_000, None),
        "area_per_room": (15, 100),
        "non_bedrooms": (1, 10),
        "area_per_bath": (10, 300),
        "price_m2": (500, 10_000),
    },
    zone_bounds=(1000, 3500),
    sigma=1.5,
    gap=4000,
    importance_threshold=5e-4,
    ph_target="Casa",
)

APARTMENT = Preset(
    name="apartment",
    types=("Departamento",),
    bounds={
        "rooms": (1, 10),
        "bedrooms": (0, 10),
        "bathrooms": (1, 7),
        "surface_total": (10, 700),
        "surface_covered": (10, 700),
        "price": (10_000, None),
        "area_per_room": (15, 300),
        "non_bedrooms": (0, 10),
        "area_per_bath": (10, 300),
        "price_m2": (500, 10_000),
    },
    zone_bounds=(500, None),
    sigma=1.0,
    gap=4000,
    importance_threshold=2e-4,
    ph_target=None,
)

PARKING = Preset(
    name="parking",
    types=("Cochera",),
    bounds={"surface_covered": (5, 50), "price": (10_000, None), "price_m2": (None, 10_000)},
)

# Fixed minimums of the envelope filter, shared by all segments.
ENVELOPE_MINIMUMS = {"rooms": 2, "bedrooms": 1, "surface_total": 30}

# Minimums of homes comparable to the score listings, which set the maximums.
SPAN_MINIMUMS = {
    "rooms": 2,
    "bedrooms": 1,
    "bathrooms": 1,
    "surface_total": 30,
    "surface_covered": 20,
    "area_per_room": 15,
    "uncovered_area": 0,
    "non_bedrooms": 1,
    "area_per_bath": 20,
}

# Random forest settings of the valuation runs.
FOREST_PARAMS = {"numTrees": 500, "maxDepth": 10, "minInstancesPerNode": 2, "seed": 42}
