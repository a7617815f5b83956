"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("listings", "score_listings", "fx_rates", "zone_shapes", "geocodes", "listing_patches", "peer_predictions")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    cols = list(pdf.columns)
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in rec))
    return cols, out


def assert_same(spark_df, sql: str, base_dir: str, digits: int = 6, ordered: bool = False, rel: float = 1e-9):
    """Spark rows equal DuckDB rows (as multisets unless ``ordered``), floats to ``digits`` / ``rel``."""
    con = duck(base_dir)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = [tuple(r) for r in res.fetchall()]
    scols, srows = rows_of(spark_df)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}"

    def key(r):
        exact = tuple((x is None, str(x)) for x in r if not isinstance(x, float))
        floats = tuple((x is None, x if x is not None else 0.0) for x in r if isinstance(x, float))
        return exact + floats

    if not ordered:
        srows, drows = sorted(srows, key=key), sorted(drows, key=key)
    for a, b in zip(srows, drows):
        for x, y, c in zip(a, b, scols):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {a} / {b}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=10 ** (-digits)), f"{c}: {x} vs {y}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {a} / {b}"
    return len(srows)
