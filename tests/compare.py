"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from valorem.sources.schemas import TABLE_NAMES


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    if v is None:
        return ("n", "")
    return ("v", v)


def _key(row):
    return tuple((k, "" if k == "f" else x) if k == "f" else (k, x) for k, x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        if isinstance(a[1], str) or isinstance(b[1], str):
            return a[1] == b[1]
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a[1] == b[1]


def rows_match(spark_rows, duck_rows, rel=1e-9) -> tuple[bool, str]:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} duckdb {len(right)}"

    def order(r):
        return tuple((k, str(round(x, 6)) if k == "f" and not isinstance(x, str) else str(x))
                     for k, x in r)

    left.sort(key=order)
    right.sort(key=order)
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first differing row: spark {a} duckdb {b}"
    return True, ""


def assert_matches_sql(df, sql: str, con, rel: float = 1e-9) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = con.execute(sql).fetchall()
    ok, why = rows_match(spark_rows, duck_rows, rel)
    assert ok, why
