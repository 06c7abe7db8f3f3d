"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("order_exports", "dim_customer", "dim_product", "dim_warehouse", "dim_date", "fact_orders",
          "fact_order_items")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str):
    expected_cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
