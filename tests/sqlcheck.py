"""Run a plain-SQL statement with DuckDB over the Parquet tables of a folder and compare
its rows with a Spark result, order-insensitively and with numbers rounded to 6 places."""

from __future__ import annotations

import decimal
import os

import duckdb

from claimsmith.plans import reference_sql
from claimsmith.sources.schemas import TABLES


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def duckdb_rows(name: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(tables_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return normalised(con.sql(reference_sql(name)).fetchall())


def assert_same_rows(spark_rows, sql_rows, label: str) -> None:
    a = normalised(spark_rows)
    if a != sql_rows:
        only_spark = [r for r in a if r not in sql_rows][:5]
        only_sql = [r for r in sql_rows if r not in a][:5]
        raise AssertionError(f"{label}: {len(a)} Spark rows vs {len(sql_rows)} SQL rows; "
                             f"Spark only {only_spark}; SQL only {only_sql}")
