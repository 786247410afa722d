"""Compare a Spark result with a DuckDB restatement over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("crimes_early", "crimes_recent", "geocodes", "income_2015", "stations")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else (str(x) if x is not None else "")) for x in row)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
