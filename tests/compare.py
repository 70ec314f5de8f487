"""Helpers to compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "feedback_landing", "feedback_fact", "customer_dim", "product_dim", "order_dim", "review_dim",
    "date_dim", "date_dim_daily", "category_dim", "stop_words", "lemma_forms", "noun_lexicon", "review_comments",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__ if not isinstance(v, (int, float)) else "n"),
                  round(v, 6) if isinstance(v, float) else (v if isinstance(v, int) else str(v)))
                 for v in row)


def assert_same_rows(spark_df, expected_names, expected_rows, rel_tol=1e-9, abs_tol=1e-9, ordered=False):
    got_names = spark_df.columns
    assert [n.lower() for n in got_names] == [n.lower() for n in expected_names], (got_names, expected_names)
    got = [tuple(_canon(v) for v in row) for row in spark_df.collect()]
    exp = [tuple(_canon(v) for v in row) for row in expected_rows]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)}, reference {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (g, e)
            else:
                assert a == b, (g, e)
