"""Compare Spark rows with DuckDB rows as multisets, with a tolerance on doubles."""

from __future__ import annotations

import datetime
import math

import duckdb

SOURCE_TABLES = [
    "payments_old",
    "payments_new",
    "payments_bpc",
    "payment_arrivals",
    "employment",
    "gdp",
    "population",
    "gini",
    "proficiency",
    "literacy",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _exact_part(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append("nan" if math.isnan(v) else None)
        elif isinstance(v, datetime.datetime):
            out.append(v.replace(tzinfo=None))
        else:
            out.append(v)
    return tuple(out)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(left_rows, right_rows):
    left = sorted((tuple(r) for r in left_rows), key=lambda r: repr((_exact_part(r), r)))
    right = sorted((tuple(r) for r in right_rows), key=lambda r: repr((_exact_part(r), r)))
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
