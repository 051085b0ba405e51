"""Write small hand-built tables to a folder so jobs can read them by name."""

from __future__ import annotations

import datetime as dt
import tempfile

from ledgerlens.sources.schemas import SCHEMAS

EPOCH = dt.datetime(2026, 3, 1)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def write_tables(spark, **tables: list[tuple]) -> str:
    """Each keyword is a table name with its rows; returns the folder."""
    root = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{root}/{name}.parquet"
        )
    return root
