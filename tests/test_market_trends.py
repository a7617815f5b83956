"""Time online and the monthly price index on made-up listings, and the index against least squares over all rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from propval.jobs import market
from propval.operators.lifetimes import days_on_market
from propval.plans.price_index import monthly_price_index
from propval.plans.report import zone_price_table
from propval.sources import tables
from propval.sources.schema import LISTING_SCHEMA


def test_open_adverts_count_up_to_the_export_day(spark):
    """Made-up postings of six adverts; the last start, 31 January, is the export day."""

    def day(d):
        return dt.date(2020, 1, d)

    never = dt.date(9999, 12, 31)
    rows = [
        (1, day(1), day(3), "a", "x", "Palermo", "Casa"),
        (2, day(5), day(11), "a", "x", " AGRONOMÍA ", "PH"),
        (3, day(1), never, "b", "x", "agronomia", "PH"),
        (4, day(11), day(31), "c", "x", "agronomia", "PH"),
        (5, day(11), day(10), "d", "x", "agronomia", "PH"),
        (6, day(31), never, None, "x", "agronomia", "PH"),
        (7, day(1), day(2), "e", "x", None, "PH"),
        (8, day(30), never, "f", "", "palermo", "Lote"),
    ]
    schema = "id long, start_date date, end_date date, title string, description string, l3 string, property_type string"
    found = {tuple(r) for r in days_on_market(spark.createDataFrame(rows, schema)).collect()}
    # Ended after 10 and 20 days, open after 30: 2/3 and then 1/3 are left.
    assert found == {("agronomia", "PH", 3, 1, 10, 20, None), ("palermo", "Lote", 1, 1, None, None, None)}
    assert days_on_market(spark.createDataFrame([], schema)).collect() == []


def test_index_equals_least_squares_over_all_listings(spark, sf001):
    rates = tables.fx_rates(spark, sf001)
    rows = zone_price_table(tables.listings(spark, sf001), rates).where("price_m2 BETWEEN 500 AND 10000").toPandas()
    aliases = {"agronomía": "agronomia", "constitución": "constitucion", "villa pueyrredón": "villa pueyrredon"}
    aliases |= {"san nicolás": "san nicolas", "villa general mitre": "villa gral. mitre"}
    zones = rows["l3"].str.lower().replace(aliases, regex=True).str.strip(" ").fillna("no zone")
    months = [d.replace(day=1) for d in rows["start_date"]]
    columns = [np.ones(len(rows)), np.log(rows["surface_covered"])]
    columns += [(zones == z).astype(float) for z in sorted(set(zones))]
    columns += [(rows["property_type"] == t).astype(float) for t in sorted(set(rows["property_type"]))]
    names = sorted(set(months))
    columns += [np.array([m == name for m in months], float) for name in names]
    effects = np.linalg.lstsq(np.column_stack(columns), np.log(rows["price"]), rcond=None)[0][-len(names) :]
    base = max(names, key=lambda m: (months.count(m), -m.toordinal()))
    found = market.monthly_price_index(spark, sf001).collect()
    assert [r["month"] for r in found] == names and [r["n"] for r in found] == [months.count(m) for m in names]
    for r, effect in zip(found, effects, strict=True):
        assert r["index"] == pytest.approx(100 * np.exp(effect - effects[names.index(base)]), rel=1e-6)


def test_inseparable_months_have_no_index(spark):
    """Made-up listings; those of March share neither zone nor type with another month."""

    def home(i, month, zone, kind, area, price):
        given = {"id": i, "start_date": dt.date(2020, month, 5), "end_date": dt.date(2020, 12, 1), "l3": zone, "property_type": kind}
        given |= {"surface_covered": area, "price": price, "currency": "USD", "title": str(i), "description": "x"}
        given |= {"l1": "Argentina", "l2": "Capital Federal", "operation_type": "Venta"}
        return tuple(given.get(name) for name in LISTING_SCHEMA.fieldNames())

    rows = [home(1, 1, "Palermo", "Casa", 50.0, 100_000.0), home(2, 1, "palermo ", "Casa", 100.0, 200_000.0)]
    rows += [home(3, 2, "PALERMO", "Casa", 50.0, 110_000.0), home(4, 3, "Boedo", "PH", 70.0, 90_000.0), home(5, 3, None, "Lote", 70.0, 20.0)]
    rates = spark.createDataFrame([], "indice_tiempo date, dolar_estadounidense double")
    found = [tuple(r) for r in monthly_price_index(spark.createDataFrame(rows, LISTING_SCHEMA), rates).collect()]
    january, february, march = found
    assert january == (dt.date(2020, 1, 1), 2, 2000.0, 100.0)
    assert february[1:] == (1, 2200.0, pytest.approx(110.0))
    assert march[1:3] == (1, pytest.approx(90_000 / 70)) and march[3] is None
    assert monthly_price_index(spark.createDataFrame([], LISTING_SCHEMA), rates).collect() == []
