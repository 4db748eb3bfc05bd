"""Helpers to compare a DataFrame with reference SQL run on DuckDB."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with every Parquet table in ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_matches_sql(df, folder: str, sql: str, digits: int = 9) -> int:
    """Assert ``df`` equals the SQL result as a multiset, columns by name."""
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g, e = as_bag(got, digits), as_bag(expected, digits)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(
            f"rows differ: {len(got)} vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}"
        )
    return len(got)
