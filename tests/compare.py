"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("regions", "customer_nodes", "mobile_customer_nodes", "customer_transactions")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def _close_enough(got, expected) -> bool:
    """Rows equal after sorting, with floats compared to a relative tolerance."""
    if len(got) != len(expected):
        return False
    for a, b in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif _norm(x) != _norm(y):
                return False
    return True


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, source_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
        return
    g, e = normalized(got), normalized(expected)
    if g != e and _close_enough(got, expected):
        return
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; unexpected {extra}")
