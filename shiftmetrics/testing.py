"""Helpers for checking a job's result against reference SQL run in DuckDB.

Used by the test suite: the raw Parquet tables of a folder are registered in
DuckDB under their names, the reference SQL is run, and both results are
compared as multisets of rows, with a small relative tolerance on floats.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLE_NAMES = ("hourly_counts", "shift_rosters", "teams", "workbook_files")


def run_reference_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in TABLE_NAMES:
            path = f"{folder.rstrip('/')}/{name}.parquet"
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare_with_sql(df: DataFrame, folder: str, sql: str, digits: int = 6) -> list[str]:
    """Differences between a job's rows and the reference SQL's; empty when equal."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    sql_cols, sql_rows = run_reference_sql(folder, sql)
    problems = []
    if spark_cols != sql_cols:
        problems.append(f"columns differ: {spark_cols} vs {sql_cols}")
        return problems
    a = normalized_rows(spark_rows, digits)
    b = normalized_rows(sql_rows, digits)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        problems.append(f"{sum((a - b).values())} rows only in job, e.g. {only_a}")
        problems.append(f"{sum((b - a).values())} rows only in SQL, e.g. {only_b}")
    return problems
