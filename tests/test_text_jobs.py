"""Text jobs against reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propval.jobs import text as J
from propval.operators import impute, text
from oracle import assert_same

CASES = [
    (J.extract_rooms, J.ROOMS_FROM_TEXT_SQL),
    (J.extract_bedrooms, J.BEDROOMS_FROM_TEXT_SQL),
    (J.keyword_flags, J.KEYWORD_FLAGS_SQL),
    (J.add_half_bath, J.HALF_BATHS_SQL),
    (J.count_amenities, J.AMENITY_COUNTS_SQL),
    (J.flag_premium_zone, J.PREMIUM_ZONE_FLAGS_SQL),
    (J.mentions_house, J.HOUSE_MENTIONS_SQL),
    (J.text_features, J.TEXT_FEATURES_SQL),
    (J.normalize_zone_names, J.NORMALIZED_ZONES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def _one_col(spark, values, name="title"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, {name} string")


def test_room_extraction_edge_cases(spark):
    df = _one_col(spark, ["3 amb", "DOS AMBIENTES", "monoambiente", None, "todos ambientes", "3amb", "4 ambientes", "un ambiente"])
    df = df.withColumn("description", F.lit(None).cast("string"))
    got = [r.rooms_from_title for r in impute.extract_rooms(df).orderBy("id").collect()]
    assert got == [3.0, 2.0, None, None, 2.0, 3.0, 4.0, None]


def test_bedroom_extraction_edge_cases(spark):
    df = _one_col(spark, ["con 2 dormitorios", "TRES hab", "habitaciones", "1 habitación"])
    df = df.withColumn("description", F.lit(None).cast("string"))
    got = [r.bedrooms_from_title for r in impute.extract_bedrooms(df).orderBy("id").collect()]
    assert got == [2.0, 3.0, None, 1.0]


def test_half_bath_and_amenities(spark):
    df = spark.createDataFrame(
        [(1, "Con toilette", None, None), (2, "patio y patio con pileta", None, 2.0), (3, None, "sin nada", 1.0)],
        "id long, title string, description string, bathrooms double",
    )
    once = text.add_half_bath(df)
    twice = text.add_half_bath(once)
    b1 = {r.id: r.bathrooms for r in once.collect()}
    b2 = {r.id: r.bathrooms for r in twice.collect()}
    assert b1 == {1: 0.5, 2: 2.0, 3: 1.0}
    assert b2[1] == 1.0
    n = {r.id: r.n_amenities for r in text.count_amenities(df).collect()}
    assert n == {1: 0, 2: 3, 3: 0}


def test_whole_words_use_unicode_letters(spark):
    df = spark.createDataFrame(
        [(1, "Dúplex a estrenar", None), (2, "superduplex", None), (3, "casa", None), (4, "casamiento", None),
         (5, "PH al frente", None), (6, None, None)],
        "id long, title string, description string",
    )
    flags = {r.id: (r.is_duplex, r.like_new) for r in text.keyword_flags(df).collect()}
    assert flags[1] == (True, True) and flags[2] == (False, False) and flags[6] == (False, False)
    house = {r.id: r.mentions_house for r in text.mentions_house(df).collect()}
    assert house == {1: False, 2: False, 3: True, 4: False, 5: True, 6: False}


def test_texts_read_first_give_the_same_features(spark):
    # Adverts made up for this test.
    df = spark.createDataFrame(
        [
            (1, "PH 3 amb a estrenar", "2 dormitorios, toilette, patio y parrilla", 1.0, "palermo", "PH"),
            (2, None, "Torre en Puerto Madero, 4 ambientes", None, "retiro", "Casa"),
            (3, "Casa con toilet", None, None, "Puerto Madero", "Casa"),
            (4, None, None, 2.0, None, "Casa"),
            (5, "Local con toilette", None, 1.0, None, "Local"),
        ],
        "id long, title string, description string, bathrooms double, l3 string, property_type string",
    )
    read = text.read_texts(df, F.col("property_type").isin("Casa", "PH"))
    assert not {"title", "description"} & set(read.columns)
    facts = {r.id: r.facts for r in read.collect()}
    assert (facts[1].rooms, facts[1].bedrooms, facts[2].rooms, facts[4].rooms) == (3.0, 2.0, 4.0, None)
    assert facts[5] is None
    columns = ["id", "bathrooms", "needs_work", "like_new", "is_duplex", "n_amenities", "in_premium_zone"]
    got = text.features_from_facts(read.where("id < 5")).select(columns).orderBy("id").collect()
    assert got == text.text_features(df.where("id < 5")).select(columns).orderBy("id").collect()
