"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ["transactions", "text_lines", "topic_records", "people", "triples", "item_feed", "payment_merchants"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [
        F.unix_micros(F.col(f"`{n}`")).alias(n) if t.startswith("timestamp") else F.col(f"`{n}`")
        for n, t in df.dtypes
    ]
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = [
        f'epoch_us("{n}")' if t.startswith("TIMESTAMP") else f'"{n}"' for n, t in zip(names, types)
    ]
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, [tuple(_norm(x) for x in r) for r in rows]


def assert_same(df: DataFrame, con, sql: str) -> int:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
    return len(got)
