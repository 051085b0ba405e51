"""Per-key ordered scans that do not put a whole key into one task.

A running aggregate "over the key's rows up to this one" is naturally a window
``partitionBy(key).orderBy(order)``. That window runs each key in one task, so
one key holding a third of all rows would stall the job. Here each key is cut
into buckets of its order column (a time span or a range of sequence numbers)
and the scan runs in two levels:

1. Rows are hash-partitioned on ``(key, bucket)``; a window inside each bucket
   gives the bucket-local running value.
2. A summary with one row per ``(key, bucket)`` (built with map-side partial
   aggregation) gets, by a window over buckets, the value of everything before
   the bucket. It is joined back on ``(key, bucket)``; the rows are already
   partitioned that way, and AQE broadcasts the summary when it is small.

The result is exact for any associative aggregate: sums, counts, maxima and
minima, including maxima of structs (which give "last row" and "argmax").
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Default bucket sizes. A bucket should hold far fewer rows than a task can
# sort in memory even for the hottest key; cold keys cost one summary row per
# (key, bucket) either way.
DEFAULT_TIME_BUCKET_SECONDS = 600
DEFAULT_SEQ_BUCKET = 1 << 14


def time_bucket(ts: Column, seconds: float = DEFAULT_TIME_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp: whole spans of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds * 1_000_000))).cast("bigint")


def range_bucket(value: Column, width: int = DEFAULT_SEQ_BUCKET) -> Column:
    """Bucket number of an integer position: ``floor(value / width)``."""
    return F.floor(value / F.lit(int(width))).cast("bigint")


#: A task sorts or sums about so many rows, so its memory doesn't grow with the table.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """``df``, of about ``rows`` rows, hash-partitioned on ``by`` over as many tasks as they need.

    The number is set here because Spark would otherwise merge shuffle partitions
    by their compressed bytes, and short rows compress to a small part of what
    they take in memory.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *by)


@dataclass(frozen=True)
class Prefix:
    """One running aggregate.

    ``kind`` is ``sum``, ``count``, ``max`` or ``min``. With ``inclusive`` the
    current row takes part; without it only earlier rows do.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, before: Column, local: Column) -> Column:
    if kind in ("sum", "count"):
        return (
            F.when(before.isNull() & local.isNull(), F.lit(None))
            .otherwise(F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0)))
        )
    if kind == "max":
        return F.greatest(before, local)
    return F.least(before, local)


def bucketed(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Add the bucket column and hash-partition on ``(keys, bucket)``.

    Later steps that group or window on ``(keys, bucket)`` reuse this one
    exchange instead of shuffling again.
    """
    d = df.withColumn(BUCKET, bucket)
    # Keys and bucket are never null here; saying so up front keeps Catalyst
    # from inferring the filter later on one side of the summary join only,
    # which would stop both sides from sharing this exchange.
    not_null = F.col(BUCKET).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return d.filter(not_null).repartition(*[F.col(k) for k in keys], F.col(BUCKET))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    prefixes: Sequence[Prefix],
    distinct_on: Sequence[str] | None = None,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add one column per ``Prefix``: its aggregate over the key's rows so far.

    ``bucket`` must never decrease along ``order`` within a key (for instance
    ``time_bucket`` of the first order column). With ``bucket=None`` the frame
    already carries it (see ``bucketed``). Rows with a null key are dropped.
    ``distinct_on`` names columns identifying a row whose copies are exact
    duplicates; copies share a partition, so they are dropped there without
    a shuffle of their own. With ``keep_bucket`` the result keeps the bucket
    column and its partitioning, so a further scan with ``bucket=None`` needs
    no new shuffle of the rows.
    """
    keys = list(keys)
    part = keys + [BUCKET]
    d = df if bucket is None else bucketed(df, keys, bucket)
    if distinct_on:
        d = d.dropDuplicates([*part, *distinct_on])

    w_local = Window.partitionBy(*part).orderBy(*order)
    upto = w_local.rowsBetween(Window.unboundedPreceding, 0)
    local_cols = []
    for i, p in enumerate(prefixes):
        frame = w_local.rowsBetween(Window.unboundedPreceding, 0 if p.inclusive else -1)
        local_cols.append(_AGG[p.kind](p.expr).over(frame).alias(f"_loc{i}"))
        if not p.inclusive:
            local_cols.append(_AGG[p.kind](p.expr).over(upto).alias(f"_inc{i}"))
    rows = d.select("*", *local_cols)

    # The summary is built from the same windowed rows, so both sides of the
    # join below read one shuffle of the rows (Spark reuses the exchange).
    # A bucket's total is the inclusive running value at its last row, which
    # keeps the window, and so the shared exchange, in use on both sides.
    last = F.struct(*[F.col(c) for c in order])
    totals = [
        F.max_by(F.col(f"_loc{i}" if p.inclusive else f"_inc{i}"), last).alias(f"_tot{i}")
        for i, p in enumerate(prefixes)
    ]
    summary = rows.groupBy(*part).agg(*totals)
    w_before = (
        Window.partitionBy(*keys).orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = summary.select(
        *part,
        *[_MERGE[p.kind](F.col(f"_tot{i}")).over(w_before).alias(f"_pre{i}")
          for i, p in enumerate(prefixes)],
    )

    out = rows.join(summary, on=part, how="inner")
    kept = [c for c in df.columns if c != BUCKET] + ([BUCKET] if keep_bucket else [])
    out = out.select(
        *[F.col(c) for c in kept],
        *[_combine(p.kind, F.col(f"_pre{i}"), F.col(f"_loc{i}")).alias(p.name)
          for i, p in enumerate(prefixes)],
    )
    return out
