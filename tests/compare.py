"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "posts", "raw_posts", "votes", "places", "states", "countries", "map_regions",
    "county_indicators", "titles", "stopwords", "overrides", "county_fixes",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    return ("v", v)


def _key(row):
    return tuple(repr(x) if x[0] != "f" else repr(round(x[1], 6) if x[1] is not None else None) for x in row)


def _close(a, b, tol):
    if a[0] == "f" and b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(df, sql: str, base_dir: str, tol: float = 1e-9, ordered: bool = False):
    """Spark rows equal the statement's rows as a multiset (or in order),
    matching columns by position; floats within a relative tolerance."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    con = duck(base_dir)
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, tol) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
