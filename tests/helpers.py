"""Comparison helpers: run a reference query in DuckDB over the same Parquet files."""

from __future__ import annotations

import decimal
import os
from collections import Counter

import duckdb

from shopwindow.sources.schemas import SCHEMAS


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def canon(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_matches_sql(df, root: str, sql: str) -> int:
    """The DataFrame and the reference query return the same multiset of rows (and columns)."""
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    actual = [tuple(r) for r in df.collect()]
    a, e = canon(actual), canon(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"rows differ: {len(actual)} vs {len(expected)}; missing {missing}; extra {extra}")
    return len(actual)
