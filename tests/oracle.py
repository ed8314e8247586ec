"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["transactions", "partners", "programs", "edl_load_log", "edl_transactions",
          "reporting_transactions", "cases", "manual_payments", "reporting_arrivals"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    return v


def normalize(rows, digits: int = 6):
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, con, sql: str, digits: int = 6, ordered_by: list[int] | None = None):
    """Multiset equality after rounding doubles; ``ordered_by`` also checks the order of those columns."""
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = Counter(normalize(got, digits)), Counter(normalize(want, digits))
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
    if ordered_by:
        gk = [tuple(_norm(r[i], digits) for i in ordered_by) for r in got]
        wk = [tuple(_norm(r[i], digits) for i in ordered_by) for r in want]
        assert gk == wk, "order differs"
    return got
