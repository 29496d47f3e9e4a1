"""Compare a Spark job's rows with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        return ("n", f"{v:.6f}")
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("n", f"{Decimal(repr(v)):.6f}")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", f"{Decimal(v):.6f}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("x", bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm_value(x) for x in v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return norm_rows(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, float_tol: float = 1e-6):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if g == w:
            continue
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if a == b:
                continue
            if a[0] == "n" and b[0] == "n":
                x, y = float(a[1]), float(b[1])
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (g, w)
            else:
                raise AssertionError(f"{g} != {w}")
