"""Time-window aggregation, tumbling or sliding, on batch tables and streams.

Windows are aligned to the Unix epoch and half-open, ``[start, start + size)``;
a row falls in ``size / slide`` sliding windows and empty windows give no row.
Spark's ``window`` expands each row into its windows before the partial
aggregate, so the shuffle carries at most one partial row per window and key
per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import spread


def window_aggregate(
    df: DataFrame,
    time_col: str,
    size: str,
    slide: str | None,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate per window and key; adds ``window_start`` and ``window_end``."""
    win = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    grouped = df.groupBy(win.alias("window"), *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c != "window"]
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def _micros(interval: str) -> int:
    """Length of a duration such as ``"5 seconds"`` in microseconds."""
    amount, unit = interval.split()
    scale = {
        "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
        "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
    }[unit.rstrip("s")]
    return int(float(amount) * scale)


def window_measures(
    df: DataFrame,
    time_col: str,
    size: str,
    slide: str | None,
    keys: Sequence[str],
    measures: dict[str, tuple[str, Column | None]],
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Counts and sums per key over epoch-aligned windows, via panes.

    ``measures`` maps an output name to ``("count", None)`` or
    ``("sum", expr)``. When the window size is a whole number of slides, rows
    are first summed into slide-long panes per key (one shuffle, combined
    map-side), and each pane row, not each input row, is copied into the
    ``size / slide`` windows that contain it. Sums are null when no value was
    summed. ``distinct_on`` names columns identifying a row whose copies are
    exact duplicates: copies share a (key, pane) partition, so rows are
    shuffled once on it, deduplicated there and summed without a further
    shuffle. That trades map-side partial sums for one shuffle less, so it
    suits short panes only: a long pane of a busy key would sit in one task.
    """
    size_us = _micros(size)
    slide_us = _micros(slide) if slide else size_us
    if size_us % slide_us:
        aggs = [F.count(F.lit(1)).alias(n) if k == "count" else F.sum(e).alias(n)
                for n, (k, e) in measures.items()]
        return window_aggregate(df, time_col, size, slide, keys, aggs)
    panes_per_window = size_us // slide_us
    pane = F.floor(F.unix_micros(F.col(time_col)) / F.lit(slide_us)).cast("bigint")
    pane_aggs = [F.count(F.lit(1)).alias(n) if k == "count" else F.sum(e).alias(n)
                 for n, (k, e) in measures.items()]
    rows = df.filter(F.col(time_col).isNotNull()).withColumn("_pane", pane)
    if distinct_on:
        rows = rows.repartition(*[F.col(k) for k in keys], F.col("_pane")).dropDuplicates(
            [*keys, "_pane", *distinct_on]
        )
    panes = rows.groupBy(*keys, "_pane").agg(*pane_aggs)
    if panes_per_window > 1:
        first = F.col("_pane") - F.lit(panes_per_window - 1)
        panes = panes.select("*", F.explode(F.sequence(first, F.col("_pane"))).alias("_start"))
        # Panes of a key lie in different tasks, so summing before this shuffle would save nothing.
        panes = spread(panes, df.count() * panes_per_window, "_start", *keys)
        wins = panes.groupBy("_start", *keys).agg(
            *[F.sum(n).alias(n) for n in measures]
        )
    else:
        wins = panes.withColumnRenamed("_pane", "_start")
    start_us = F.col("_start") * F.lit(slide_us)
    return wins.select(
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(size_us)).alias("window_end"),
        *keys,
        *[F.col(n).cast("bigint").alias(n) if k == "count" else F.col(n)
          for n, (k, _) in measures.items()],
    )
