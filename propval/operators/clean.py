"""Row-level scoping, validity rules and repairs.

Every function here is a projection or a filter, so the whole module compiles
into one whole-stage-codegen span per scan; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propval import config
from propval.functions.numeric import is_placeholder_price, ratio

SEGMENTS = {"Casa": "house", "PH": "house", "Departamento": "apartment", "Cochera": "parking"}


def filter_market(
    df: DataFrame,
    country: str = config.MARKET_COUNTRY,
    city: str = config.MARKET_CITY,
    operation: str = config.MARKET_OPERATION,
    drop: tuple[str, ...] = config.SCOPE_DROPPED_COLUMNS,
) -> DataFrame:
    """Keep rows of one country, city and operation (exact text) and drop the scope columns."""
    kept = df.where((F.col("l1") == country) & (F.col("l2") == city) & (F.col("operation_type") == operation))
    return kept.drop(*drop)


def drop_scope_columns(df: DataFrame, drop: tuple[str, ...] = config.SCOPE_DROPPED_COLUMNS) -> DataFrame:
    """Drop the scope columns without filtering (score rows are all in scope)."""
    return df.drop(*drop)


def recode_ph(df: DataFrame, target: str = "Casa") -> DataFrame:
    """Relabel ``PH`` as ``target`` ('Casa' or 'Departamento') and flag it in ``is_ph``."""
    if target not in ("Casa", "Departamento"):
        raise ValueError(f"PH can be recoded to 'Casa' or 'Departamento', not {target!r}")
    is_ph = F.coalesce(F.col("property_type") == "PH", F.lit(False))
    return df.withColumns(
        {"is_ph": is_ph, "property_type": F.when(is_ph, F.lit(target)).otherwise(F.col("property_type"))}
    )


def segment_of(property_type: Column) -> Column:
    """Segment name ('house', 'apartment', 'parking') of a property type; NULL for others."""
    mapping = F.create_map(*[x for k, v in SEGMENTS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, property_type)


def split_by_type(df: DataFrame) -> DataFrame:
    """Add ``segment`` and keep only rows of a known segment."""
    return df.withColumn("segment", segment_of(F.col("property_type"))).where(F.col("segment").isNotNull())


def filter_types(df: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Keep rows whose property type is one of ``types``."""
    return df.where(F.col("property_type").isin(list(types)))


def require_complete(df: DataFrame, columns=("lat", "lon", "l3", "price")) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def null_count(columns) -> Column:
    """Number of NULLs among ``columns`` in a row."""
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def drop_sparse_rows(
    df: DataFrame,
    columns=config.COUNT_COLUMNS + config.AREA_COLUMNS,
    tolerance: int = 3,
    parking_columns=config.AREA_COLUMNS,
    parking_tolerance: int = 1,
) -> DataFrame:
    """Keep rows with at most ``tolerance`` NULLs among ``columns`` (parking: its own rule)."""
    parking = F.coalesce(F.col("property_type") == "Cochera", F.lit(False))
    n = F.when(parking, null_count(parking_columns)).otherwise(null_count(columns))
    limit = F.when(parking, F.lit(parking_tolerance)).otherwise(F.lit(tolerance))
    return df.withColumn("n_nulls", n).where(F.col("n_nulls") <= limit)


def with_ratios(df: DataFrame) -> DataFrame:
    """Area and count ratios used as predictors and in range rules."""
    return df.withColumns(
        {
            "area_per_room": ratio("surface_covered", "rooms"),
            "non_bedrooms": F.col("rooms") - F.col("bedrooms"),
            "uncovered_area": F.col("surface_total") - F.col("surface_covered"),
            "area_per_bath": ratio("surface_total", "bathrooms"),
        }
    )


def with_price_m2(df: DataFrame) -> DataFrame:
    """``price_m2 = price / surface_covered`` where the area is positive, else NULL."""
    return df.withColumn(
        "price_m2", F.when(F.col("surface_covered") > 0, ratio("price", "surface_covered"))
    )


def in_bounds(column: str, low, high) -> Column:
    """Inclusive bound test; NULL fails."""
    c = F.col(column)
    cond = F.lit(True)
    if low is not None:
        cond = cond & (c >= low)
    if high is not None:
        cond = cond & (c <= high)
    return F.coalesce(cond & c.isNotNull(), F.lit(False))


def filter_ranges(df: DataFrame, bounds: dict) -> DataFrame:
    """Keep rows whose every bounded column lies inside its inclusive range."""
    cond = F.lit(True)
    for col, (low, high) in bounds.items():
        cond = cond & in_bounds(col, low, high)
    return df.where(cond)


def swap_coordinates(df: DataFrame) -> DataFrame:
    """Swap ``lat`` and ``lon`` (one simultaneous projection), then NULL ``lat == 1``."""
    return df.withColumns({"lat": F.nullif(F.col("lon"), F.lit(1.0)), "lon": F.col("lat")})


# Values nulled per preset: a predicate that marks a count as invalid.
def _invalid_counts(preset: str) -> dict[str, Column]:
    r, b, t = F.col("rooms"), F.col("bedrooms"), F.col("bathrooms")
    if preset == "house":
        return {"rooms": r < 1, "bedrooms": b < 0, "bathrooms": t <= 0}
    if preset == "apartment":
        return {"rooms": r < 1, "bedrooms": b < 0, "bathrooms": t < 1}
    if preset == "parking":
        return {"rooms": r != 1, "bedrooms": b != 0, "bathrooms": t != 0}
    if preset == "segment_house":
        return {"rooms": r <= 0, "bedrooms": b <= 0, "bathrooms": t <= 0}
    if preset == "segment_apartment":
        return {"rooms": r <= 0, "bedrooms": b < 0, "bathrooms": t <= 0}
    raise ValueError(f"unknown count preset {preset!r}")


def null_invalid_counts(df: DataFrame, presets: dict | None = None) -> DataFrame:
    """NULL impossible counts, choosing the rule set per row by property type.

    ``presets`` maps a property type to a rule set name; other types use the
    ``"*"`` entry.  Default: apartments, parking and houses for everything else.
    """
    presets = presets or {"Departamento": "apartment", "Cochera": "parking", "*": "house"}
    default = presets.get("*", "house")
    out = {}
    for col in config.COUNT_COLUMNS:
        invalid = _invalid_counts(default)[col]
        for ptype, preset in presets.items():
            if ptype == "*":
                continue
            invalid = F.when(F.col("property_type") == ptype, _invalid_counts(preset)[col]).otherwise(invalid)
        out[col] = F.when(F.coalesce(invalid, F.lit(False)), None).otherwise(F.col(col))
    return df.withColumns(out)


def null_invalid_areas(df: DataFrame, minimum: float = 10.0, parking_range=(5.0, 50.0)) -> DataFrame:
    """NULL areas under ``minimum``; parking areas outside ``parking_range`` instead."""
    parking = F.coalesce(F.col("property_type") == "Cochera", F.lit(False))
    out = {}
    for col in config.AREA_COLUMNS:
        c = F.col(col)
        bad = F.when(parking, (c < parking_range[0]) | (c > parking_range[1])).otherwise(c < minimum)
        out[col] = F.when(F.coalesce(bad, F.lit(False)), None).otherwise(c)
    return df.withColumns(out)


def null_placeholder_prices(df: DataFrame, floor: float | None = config.PRICE_FLOOR) -> DataFrame:
    """NULL placeholder prices (repeated digits, digit sequences) and prices under ``floor``."""
    p = F.col("price")
    bad = is_placeholder_price(p)
    if floor is not None:
        bad = bad | F.coalesce(p < floor, F.lit(False))
    return df.withColumn("price", F.when(bad, None).otherwise(p))


INCONSISTENCY_RULES = ("baths_over_beds", "beds_over_rooms", "covered_over_total")


def broken_rules(values: dict[str, Column] | None = None) -> Column:
    """Names of the consistency rules that a listing breaks; ``values`` replaces its counts and areas."""
    v = values or {c: F.col(c) for c in (*config.COUNT_COLUMNS, *config.AREA_COLUMNS)}
    apartment = F.coalesce(F.col("property_type") == "Departamento", F.lit(False))
    broken = (
        (v["bathrooms"] > v["bedrooms"]) & (~apartment | (v["bedrooms"] > 0)),
        v["bedrooms"] > v["rooms"],
        v["surface_covered"] > v["surface_total"],
    )
    return F.array_compact(F.array(*(F.when(b, F.lit(name)) for name, b in zip(INCONSISTENCY_RULES, broken, strict=True))))


def flag_inconsistent(df: DataFrame) -> DataFrame:
    """One ``(id, rule)`` row per broken consistency rule of a listing."""
    return df.select("id", F.explode(broken_rules()).alias("rule"))


def order_areas(df: DataFrame) -> DataFrame:
    """Swap total and covered area where total < covered, flagging ``areas_swapped``."""
    swap = F.coalesce(F.col("surface_total") < F.col("surface_covered"), F.lit(False))
    return df.withColumns(
        {
            "surface_total": F.when(swap, F.col("surface_covered")).otherwise(F.col("surface_total")),
            "surface_covered": F.when(swap, F.col("surface_total")).otherwise(F.col("surface_covered")),
            "areas_swapped": swap,
        }
    )


def reconcile_counts(df: DataFrame) -> DataFrame:
    """Make counts consistent: swap beds over rooms, bump equal rooms, studio and parking rules."""
    return set_fixed_counts(order_counts(df))


def order_counts(df: DataFrame) -> DataFrame:
    """Swap more bedrooms than rooms, and add a room where both are equal; parking stays as it is."""
    parking = F.coalesce(F.col("property_type") == "Cochera", F.lit(False))
    swap = ~parking & F.coalesce(F.col("bedrooms") > F.col("rooms"), F.lit(False))
    df = df.withColumns(
        {
            "rooms": F.when(swap, F.col("bedrooms")).otherwise(F.col("rooms")),
            "bedrooms": F.when(swap, F.col("rooms")).otherwise(F.col("bedrooms")),
            "counts_swapped": swap,
        }
    )
    bump = ~parking & F.coalesce(F.col("bedrooms") == F.col("rooms"), F.lit(False))
    return df.withColumns(
        {"rooms": F.when(bump, F.col("bedrooms") + 1).otherwise(F.col("rooms")), "rooms_bumped": bump}
    )


def set_fixed_counts(df: DataFrame) -> DataFrame:
    """Counts of one-room apartments and of parking spaces, which are always the same."""
    t = F.col("property_type")
    parking = F.coalesce(t == "Cochera", F.lit(False))
    apartment = F.coalesce(t == "Departamento", F.lit(False))
    studio = ~parking & apartment & F.coalesce(F.col("rooms") == 1, F.lit(False))
    studio_changed = studio & ~(
        F.col("bedrooms").eqNullSafe(0.0) & F.col("bathrooms").eqNullSafe(1.0)
    )
    park_values = {"rooms": 1.0, "bedrooms": 0.0, "bathrooms": 0.0}
    studio_values = {"rooms": 1.0, "bedrooms": 0.0, "bathrooms": 1.0}
    out = {}
    for c in config.COUNT_COLUMNS:
        out[c] = (
            F.when(parking, F.lit(park_values[c]))
            .when(studio, F.lit(studio_values[c]))
            .otherwise(F.col(c))
        )
    out["studio_set"] = studio_changed
    return df.withColumns(out)


def sanitize_features(df: DataFrame, flags=(), zero_fill=(), numeric=None) -> DataFrame:
    """Infinities to NULL in ``numeric`` columns, NULL ``flags`` to false, ``zero_fill`` NULLs to 0."""
    numeric = numeric if numeric is not None else [
        f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")
    ]
    inf, ninf = float("inf"), float("-inf")
    out = {c: F.when(F.col(c).isin(inf, ninf), None).otherwise(F.col(c)) for c in numeric}
    df = df.withColumns(out) if out else df
    if flags:
        df = df.na.fill(False, subset=list(flags))
    if zero_fill:
        df = df.na.fill(0, subset=list(zero_fill))
    return df


def one_hot(df: DataFrame, column: str = "property_type", vocabulary=("Casa", "Departamento", "PH", "Cochera")) -> DataFrame:
    """One boolean ``is_<value>`` column per vocabulary value (exact match; NULL gives false)."""
    return df.withColumns(
        {f"is_{v.lower()}": F.coalesce(F.col(column) == v, F.lit(False)) for v in vocabulary}
    )
