"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from careerlens.sources.tables import table_path


def duckdb_rows(sql: str, data_dir: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    try:
        for name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df: DataFrame, sql: str, data_dir: str, tables: list[str]) -> None:
    got = normalized(df.collect())
    want = normalized(duckdb_rows(sql, data_dir, tables))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}"
    )
