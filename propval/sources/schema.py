"""Declared schemas of every input table."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _DT = T.StringType(), T.DoubleType(), T.LongType(), T.DateType()

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("ad_type", _S),
        T.StructField("start_date", _DT),
        T.StructField("end_date", _DT),
        T.StructField("created_on", _DT),
        T.StructField("lat", _D),
        T.StructField("lon", _D),
        T.StructField("l1", _S),
        T.StructField("l2", _S),
        T.StructField("l3", _S),
        T.StructField("l4", _S),
        T.StructField("l5", _S),
        T.StructField("l6", _S),
        T.StructField("rooms", _D),
        T.StructField("bedrooms", _D),
        T.StructField("bathrooms", _D),
        T.StructField("surface_total", _D),
        T.StructField("surface_covered", _D),
        T.StructField("price", _D),
        T.StructField("currency", _S),
        T.StructField("price_period", _S),
        T.StructField("title", _S),
        T.StructField("description", _S),
        T.StructField("property_type", _S),
        T.StructField("operation_type", _S),
    ]
)

LISTING_COLUMNS = tuple(f.name for f in LISTING_SCHEMA.fields)

FX_SCHEMA = T.StructType(
    [
        T.StructField("indice_tiempo", _DT),
        T.StructField("dolar_estadounidense", _D),
        T.StructField("dolar_referencia_com_3500", _D),
    ]
)

POINT = T.StructType([T.StructField("x", _D), T.StructField("y", _D)])

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("shape_id", _L),
        T.StructField("zone_name", _S),
        T.StructField("level", _S),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
    ]
)

GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("lat", _D),
        T.StructField("lon", _D),
        T.StructField("l3_OSM", _S),
        T.StructField("l4_OSM", _S),
    ]
)

PATCH_SCHEMA = T.StructType(
    [
        T.StructField("patch_id", _L),
        T.StructField("listing_id", _L),
        T.StructField("target", _S),
        T.StructField("action", _S),
        T.StructField("field", _S),
        T.StructField("new_value", _S),
    ]
)

PREDICTION_SCHEMA = T.StructType([T.StructField("id", _L), T.StructField("price", _D)])

SCHEMAS = {
    "listings": LISTING_SCHEMA,
    "score_listings": LISTING_SCHEMA,
    "fx_rates": FX_SCHEMA,
    "zone_shapes": ZONE_SCHEMA,
    "geocodes": GEOCODE_SCHEMA,
    "listing_patches": PATCH_SCHEMA,
    "peer_predictions": PREDICTION_SCHEMA,
}
