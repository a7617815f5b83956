"""Rules on counts, type flags and infinities, on hand-computed rows."""

from __future__ import annotations

from propval.functions.numeric import ratio
from propval.operators import clean, impute
from propval.plans.segments import _typed

COUNTS = "id long, property_type string, rooms double, bedrooms double, bathrooms double, surface_covered double"


def test_bathrooms_are_filled_after_the_swap(spark):
    donors = spark.createDataFrame([(1, "Casa", 3.0, 2.0, 1.0, 50.0), (2, "Casa", 6.0, 5.0, 4.0, 90.0)], COUNTS)
    gap = spark.createDataFrame([(3, "Casa", 2.0, 5.0, None, 60.0)], COUNTS)
    row = impute.impute_by_mode(gap, donors).first()
    assert (row["rooms"], row["bedrooms"], row["bathrooms"]) == (5.0, 2.0, 1.0)


def test_ph_keeps_its_flag_as_a_house(spark):
    rows = spark.createDataFrame([(1, "PH"), (2, "Casa")], "id long, property_type string")
    found = {r["id"]: r for r in _typed(clean.recode_ph(rows, "Casa")).collect()}
    assert found[1]["is_ph"] and found[1]["is_casa"] and not found[2]["is_ph"]


def test_infinities_and_zero_areas_become_null(spark):
    rows = spark.createDataFrame([(1, 10.0, 0.0), (2, float("inf"), 2.0), (3, 10.0, 2.0)], "id long, price double, area double")
    found = clean.sanitize_features(rows.withColumn("price_m2", ratio("price", "area"))).orderBy("id").collect()
    assert [r["price_m2"] for r in found] == [None, None, 5.0]


def test_one_room_repair_uses_the_same_medians_for_both_tables(spark):
    """Made-up houses: large ones have five rooms, unless they are listed with one."""
    schema = "id long, property_type string, rooms double, bedrooms double, bathrooms double, surface_covered double"
    rows = [(i, "Casa", 5.0 if i % 3 else 1.0, 1.0, 1.0, 100.0 + i) for i in range(60)] + [(100, "Casa", None, 1.0, 1.0, 130.0)]
    train = spark.createDataFrame(rows, schema)
    own = {r["id"]: r["rooms"] for r in impute.impute_by_mode(train, train, house_rule=True).collect()}
    other = {r["id"]: r["rooms"] for r in impute.impute_by_mode(train, train, house_rule=True, fit_on=train).collect()}
    assert own == other
    assert own[30] == 5.0 and own[100] == 5.0
