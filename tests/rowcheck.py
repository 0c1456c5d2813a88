"""Row comparison helpers shared by the tests: DuckDB views and tolerant multiset equality."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("stays", "stay_outcomes", "severity_vars", "lab_results", "vital_signs",
          "case_notes", "content_topics", "prediction_replies", "filter_requests")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return round(float(v), places)
    except ImportError:
        pass
    return v


def normalised(rows, places: int = 6) -> list:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_rows, places: int = 6):
    got = normalised(spark_df.collect(), places)
    want = normalised(duck_rows, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
