"""Cleaning of the landed transaction feed.

The feed is at-least-once: a replay repeats an earlier row exactly, so any
copy of a ``txn_id`` serves. Rows without an account or an event time cannot
be ordered per account and are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["txn_id", "account_id", "ts", "amount", "arrived_at"]


def dedupe(df: DataFrame) -> DataFrame:
    """One row per ``txn_id``.

    Copies are identical, so grouping on every column removes them exactly
    while letting the partial aggregate drop most copies before the shuffle.
    """
    return df.select(*COLUMNS).dropDuplicates(["txn_id"])


def clean(df: DataFrame) -> DataFrame:
    """Distinct transactions that have both an account and an event time."""
    kept = df.filter(F.col("account_id").isNotNull() & F.col("ts").isNotNull())
    return dedupe(kept)


def quarantine(df: DataFrame) -> DataFrame:
    """Distinct transactions lacking an account or an event time, with why."""
    bad = df.filter(F.col("account_id").isNull() | F.col("ts").isNull())
    return dedupe(bad).withColumn(
        "reason",
        F.when(F.col("account_id").isNull(), F.lit("null_account_id")).otherwise(F.lit("null_ts")),
    )


def clean_by_account(df: DataFrame, bucket, time_col: str = "ts",
                     columns: list[str] | None = None) -> DataFrame:
    """``clean`` laid out for per-account scans in one shuffle.

    Rows are hash-partitioned on ``(account_id, bucket)``; copies of a
    ``txn_id`` are identical, so they share that partition and are removed
    there. Ordered scans over ``(account_id, bucket)`` then need no further
    exchange. ``time_col`` is the column that must be present (``ts`` for
    event-time rules, ``arrived_at`` for arrival-order rules). ``columns``
    narrows the kept columns (all five by default).
    """
    from ledgerlens.operators.ordered import BUCKET, bucketed

    kept = df.filter(F.col("account_id").isNotNull() & F.col(time_col).isNotNull())
    parted = bucketed(kept.select(*(columns or COLUMNS)), ["account_id"], bucket)
    return parted.dropDuplicates(["account_id", BUCKET, "txn_id"])


def merge_new(df: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not yet in ``existing`` (a rerun adds nothing)."""
    if existing is None:
        return df
    return df.join(existing.select(*keys), on=keys, how="left_anti")
