"""The deduplication stream ends where the batch deduplication does, whatever the arrival order."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from propval.operators.dedupe import dedupe_postings
from propval.sources.schema import LISTING_SCHEMA
from propval.streaming.dedupe import RESULT_COLUMNS, DedupeSink, start_dedupe_stream, survivors


def _rows():
    """Made-up adverts: reposts, same-day copies, NULL prices and texts, and a late older copy."""
    d = dt.date
    base = dict((f.name, None) for f in LISTING_SCHEMA.fields)
    spec = [
        (1, d(2020, 1, 1), d(2020, 2, 1), "Casa linda", "tres ambientes", 100_000.0),
        (2, d(2020, 1, 5), d(2020, 2, 1), "Casa linda", "tres ambientes", None),
        (3, d(2020, 1, 5), d(2020, 2, 1), "Casa linda", "tres ambientes", 120_000.0),
        (4, d(2020, 3, 1), d(2020, 4, 1), "Casa linda", "tres ambientes", 130_000.0),
        (5, d(2020, 1, 1), d(2020, 1, 9), "Depto", None, 90_000.0),
        (6, d(2020, 1, 2), d(2020, 1, 9), "Depto", None, 95_000.0),
        (7, d(2020, 1, 1), d(2020, 1, 9), None, None, None),
        (8, d(2020, 1, 1), d(2020, 1, 9), "PH", "solo nulos", None),
        (9, d(2020, 1, 3), d(2020, 1, 9), "PH", "solo nulos", None),
        (10, d(2020, 5, 1), d(2020, 6, 1), "Lote", "unico", None),
        (11, d(2019, 12, 1), d(2020, 1, 1), "Casa linda", "tres ambientes", 99_000.0),
    ]
    out = []
    for i, start, end, title, desc, price in spec:
        r = dict(base, id=i, start_date=start, end_date=end, created_on=start, title=title, description=desc, price=price)
        out.append(tuple(r[f.name] for f in LISTING_SCHEMA.fields))
    return out


def _land(spark, landing, rows, name):
    spark.createDataFrame(rows, LISTING_SCHEMA).repartition(2).write.parquet(f"{landing}/{name}")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_with_restart_equals_batch(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing, state = os.path.join(run, "landing"), os.path.join(run, "state")
    rows = _rows()
    # Newest rows first, the older copy of a text last.
    order = sorted(rows, key=lambda r: -r[0])
    _land(spark, landing, order[:4], "a")
    start_dedupe_stream(spark, f"{landing}/*/", state, buckets=4, max_files_per_trigger=1).awaitTermination()
    _land(spark, landing, order[4:8], "b")
    _land(spark, landing, order[8:], "c")
    start_dedupe_stream(spark, f"{landing}/*/", state, buckets=4, max_files_per_trigger=1).awaitTermination()
    expected = dedupe_postings(spark.createDataFrame(rows, LISTING_SCHEMA)).select(*RESULT_COLUMNS)
    got = survivors(spark, state)
    assert _same(got, expected)
    by_id = {r["id"]: r for r in got.collect()}
    assert by_id[4]["n_postings"] == 4
    assert 9 not in by_id and 8 not in by_id
    assert by_id[6]["n_postings"] is None


def test_replayed_batch_is_not_counted_twice(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    sink = DedupeSink(os.path.join(run, "log"), os.path.join(run, "result"), buckets=3)
    rows = _rows()
    first, second = spark.createDataFrame(rows[:6], LISTING_SCHEMA), spark.createDataFrame(rows[6:], LISTING_SCHEMA)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    got = survivors(spark, run)
    expected = dedupe_postings(spark.createDataFrame(rows, LISTING_SCHEMA)).select(*RESULT_COLUMNS)
    assert _same(got, expected)
    assert got.where(F.col("id") == 4).first()["n_postings"] == 4


def test_text_whose_only_survivor_vanishes_is_cleared(spark):
    """Two made-up copies without a price: alone the first survives, together none does."""
    fields = [f.name for f in LISTING_SCHEMA.fields]
    day = dt.date(2020, 1, 1)
    rows = [
        tuple(dict(id=i, start_date=day, end_date=day, created_on=day, title="PH", description="solo").get(f) for f in fields)
        for i in (1, 2)
    ]
    expected = dedupe_postings(spark.createDataFrame(rows, LISTING_SCHEMA)).select(*RESULT_COLUMNS)
    for buckets in (1, 64):
        run = tempfile.mkdtemp(prefix="stream-")
        sink = DedupeSink(os.path.join(run, "log"), os.path.join(run, "result"), buckets=buckets)
        for batch, row in enumerate(rows):
            sink(spark.createDataFrame([row], LISTING_SCHEMA), batch)
        assert _same(survivors(spark, run), expected)
