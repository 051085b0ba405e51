"""Generic operators over any DataFrame, with columns and keys as arguments.

These compose the building blocks of this package for tables other than the
landed ones: name the key, order, time and value columns and the operator
does the rest. Keys may be column names; orders must be unique per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import usable
from ledgerlens.functions.text import first_token as _first_token
from ledgerlens.functions.text import words, ws_tokens
from ledgerlens.operators import alerts as _alerts
from ledgerlens.operators.keyed_process import KeyedFunction
from ledgerlens.operators.keyed_process import keyed_process as _keyed_process
from ledgerlens.operators.ordered import (
    DEFAULT_SEQ_BUCKET,
    DEFAULT_TIME_BUCKET_SECONDS,
    Prefix,
    range_bucket,
    running,
    time_bucket,
)
from ledgerlens.operators.windows import window_aggregate


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is true (null counts as false)."""
    return df.filter(F.coalesce(condition, F.lit(False)))


def map_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """One row out per row in: the given expressions, by output name."""
    return df.select(*[c.alias(n) for n, c in columns.items()])


def explode_words(df: DataFrame, text: str | Column, out: str = "word") -> DataFrame:
    """One row per lower-case ASCII word run of ``text``, with ``count`` 1."""
    return df.select(F.explode(words(_col(text))).alias(out), F.lit(1).cast("bigint").alias("count"))


def explode_whitespace(df: DataFrame, text: str | Column, out: str = "word") -> DataFrame:
    """One row per single-whitespace-split token of ``text``, with ``count`` 1."""
    return df.select(F.explode(ws_tokens(_col(text))).alias(out), F.lit(1).cast("bigint").alias("count"))


def first_token(df: DataFrame, text: str | Column, out: str = "token") -> DataFrame:
    """The text before the first space of each non-null, not-all-space value."""
    t = _col(text)
    kept = df.filter(t.isNotNull() & ~t.rlike("\\A +\\z"))
    return kept.select(_first_token(t).alias(out), F.lit(1).cast("bigint").alias("count"))


def grouped_sum(df: DataFrame, keys: Sequence[str], value: str | Column, out: str = "count") -> DataFrame:
    """One final sum per key (partial sums are combined before the shuffle)."""
    return df.groupBy(*keys).agg(F.sum(_col(value)).alias(out))


def _bucket(df: DataFrame, order: Sequence[str], seconds: float, width: int) -> Column:
    first = df.schema[order[0]].dataType.typeName()
    if first.startswith("timestamp"):
        return time_bucket(F.col(order[0]), seconds)
    return range_bucket(F.col(order[0]), width)


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str | Column,
    out: str = "running_total", bucket_seconds: float = DEFAULT_TIME_BUCKET_SECONDS,
    bucket_width: int = DEFAULT_SEQ_BUCKET,
) -> DataFrame:
    """Each row with the sum of ``value`` over its key's rows up to it.

    Null and NaN values add nothing. A hot key is scanned in buckets of its
    first order column (time spans or integer ranges), not in one task.
    """
    b = _bucket(df, order, bucket_seconds, bucket_width)
    return running(df, keys, order, b, [Prefix(out, "sum", usable(_col(value)))])


def running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
    carry: Sequence[str] = (), carry_from: str = "first", out: str | None = None,
    bucket_seconds: float = DEFAULT_TIME_BUCKET_SECONDS, bucket_width: int = DEFAULT_SEQ_BUCKET,
) -> DataFrame:
    """Each row with the largest ``value`` of its key so far.

    ``carry`` columns are replaced by those of the key's first row
    (``carry_from="first"``) or of the earliest row holding the maximum
    (``carry_from="max_row"``). Rows with a null ``value`` are skipped.
    """
    out = out or value
    b = _bucket(df, order, bucket_seconds, bucket_width)
    rows = df.filter(F.col(value).isNotNull())
    carried = F.struct(*[F.col(c).alias(c) for c in carry]) if carry else F.lit(None)
    ordkey = F.struct(*[F.col(c) for c in order])
    if carry_from == "first":
        prefixes = [Prefix("_mx", "max", F.col(value)),
                    Prefix("_first", "min", F.struct(ordkey.alias("o"), carried.alias("c")))]
    elif carry_from == "max_row":
        neg = F.struct(*[(-F.col(c)).alias(c) for c in order])
        prefixes = [Prefix("_best", "max", F.struct(F.col(value).alias("v"), neg.alias("o"),
                                                    carried.alias("c")))]
    else:
        raise ValueError(f"unknown carry_from {carry_from!r}")
    r = running(rows, keys, order, b, prefixes)
    if carry_from == "first":
        best, extra = F.col("_mx"), F.col("_first")["c"]
    else:
        best, extra = F.col("_best")["v"], F.col("_best")["c"]
    cols = []
    for c in df.columns:
        if c in carry:
            cols.append(extra[c].alias(c))
        elif c == value and out == value:
            cols.append(best.alias(out))
        else:
            cols.append(F.col(c))
    if out != value:
        cols.append(best.alias(out))
    return r.select(*cols)


def sliding_window_reduce(
    df: DataFrame, time_col: str, keys: Sequence[str], aggs: Sequence[Column],
    size: str = "5 seconds", slide: str = "1 second",
) -> DataFrame:
    """Aggregates per key over epoch-aligned windows of ``size`` every ``slide``."""
    return window_aggregate(df, time_col, size, slide, keys, aggs)


def tumbling_window_count(df: DataFrame, time_col: str, keys: Sequence[str], size: str) -> DataFrame:
    """Row count per key in non-overlapping windows of ``size``."""
    return window_aggregate(df, time_col, size, None, keys, [F.count(F.lit(1)).alias("count")])


def as_transactions(
    df: DataFrame, account: str, amount: str, ts: str, seq: str, arrived_at: str | None = None,
) -> DataFrame:
    """Present any table as account transactions for the alert rules."""
    return df.select(
        F.col(seq).cast("bigint").alias("txn_id"),
        F.col(account).cast("bigint").alias("account_id"),
        F.col(ts).cast("timestamp").alias("ts"),
        F.col(amount).cast("double").alias("amount"),
        F.col(arrived_at or ts).cast("timestamp").alias("arrived_at"),
    )


def alerts_strict(df: DataFrame, rule: _alerts.Thresholds = _alerts.STRICT,
                  stale_deadlines: bool = False) -> DataFrame:
    """Strict-rule alerts over a frame shaped by ``as_transactions``."""
    return _alerts.strict_alerts(df, rule, stale_deadlines)


def alerts_toggle(df: DataFrame, rule: _alerts.Thresholds = _alerts.DEFAULTS,
                  time_col: str = "ts") -> DataFrame:
    """Toggle-rule alerts over a frame shaped by ``as_transactions``."""
    return _alerts.toggle_alerts(df, rule, time_col)


def keyed_process(df: DataFrame, key: str, order: Sequence[str], time_col: str,
                  fn: KeyedFunction) -> DataFrame:
    """Run a caller-supplied keyed function over each key's ordered rows."""
    return _keyed_process(df, key, order, time_col, fn)
