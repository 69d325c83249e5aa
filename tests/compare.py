"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("game_catalog", "invoice_lines", "catalog_feed")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    """Comparable form of a value; floats stay floats (compared with tolerance later)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        return "nan" if math.isnan(f) else f
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def _key(row: tuple) -> tuple:
    """Sort key: exact values as they are, floats coarsely rounded, NULLs first."""
    out = []
    for v in row:
        if isinstance(v, float):
            v = float(f"{v:.4g}")
        out.append((v is not None, str(type(v).__name__), v if v is not None else 0))
    return tuple(out)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    got_rows = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    cols, want = duck_rows(data_dir, sql)
    want_rows = [tuple(norm(v) for v in r) for r in want]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    assert len(got_rows) == len(want_rows), f"{len(got_rows)} rows, expected {len(want_rows)}"
    if not ordered:
        got_rows, want_rows = sorted(got_rows, key=_key), sorted(want_rows, key=_key)
    for g, w in zip(got_rows, want_rows):
        assert len(g) == len(w) and all(close(a, b) for a, b in zip(g, w)), f"got {g}, expected {w}"
