"""Analytics jobs over the transaction feed.

Every job reads the landed feed with its declared schema, counts a replayed
``txn_id`` once and ignores rows without an account or event time (those go
to the quarantine job instead). Per-account order is ``(ts, txn_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import usable
from ledgerlens.operators import alerts as A
from ledgerlens.operators import transactions as tx
from ledgerlens.operators.ordered import (
    Prefix,
    running,
    time_bucket,
)
from ledgerlens.operators.rules import toggle_by_row
from ledgerlens.operators.windows import window_aggregate, window_measures
from ledgerlens.sources.tables import read_existing, read_table

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transactions")


def transactions_clean(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction id with an account and an event time."""
    return tx.clean(_raw(spark, root))


def transactions_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Transactions no alert job can use, with the reason."""
    return tx.quarantine(_raw(spark, root))


def account_totals(spark: SparkSession, root: str) -> DataFrame:
    """Transaction count and usable amount per account."""
    c = tx.clean(_raw(spark, root))
    return c.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(usable(F.col("amount"))), F.lit(0.0)).alias("total_amount"),
    )


def _account_windows(spark: SparkSession, root: str, size: str, slide: str | None) -> DataFrame:
    measures = {"txn_count": ("count", None), "total_amount": ("sum", usable(F.col("amount")))}
    if slide:
        # One-second panes: copies of a txn_id are identical, so they are
        # dropped inside the (account, pane) partitioning the sums use anyway;
        # a pane of one second holds little even of the busiest account.
        raw = _raw(spark, root).filter(F.col("account_id").isNotNull() & F.col("ts").isNotNull())
        return window_measures(raw.select(*tx.COLUMNS), "ts", size, slide, ["account_id"],
                               measures, distinct_on=["txn_id"])
    # Long windows: dedupe by id first, so the window sums receive only
    # map-side partial sums and a busy account's day never sits in one task.
    return window_measures(tx.clean(_raw(spark, root)), "ts", size, slide, ["account_id"], measures)


def daily_account_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count and usable amount per account per UTC day of ``ts``."""
    w = _account_windows(spark, root, "1 day", None)
    return w.select(
        "account_id", "window_start", "window_end", "txn_count",
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"),
    )


def sliding_account_amount(spark: SparkSession, root: str) -> DataFrame:
    """Count and usable amount per account in 5 s windows sliding by 1 s."""
    w = _account_windows(spark, root, "5 seconds", "1 second")
    return w.select(
        "account_id", "window_start", "window_end", "txn_count",
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"),
    )


def _account_scan(raw: DataFrame, prefixes: list[Prefix]) -> DataFrame:
    rows = tx.clean_by_account(raw, time_bucket(F.col("ts")))
    return running(rows, ["account_id"], ["ts", "txn_id"], None, prefixes)


def account_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction, the account's usable amount and row count so far."""
    out = _account_scan(_raw(spark, root), [
        Prefix("running_total", "sum", usable(F.col("amount"))),
        Prefix("running_count", "count", F.lit(1)),
    ])
    return out.select(
        "txn_id", "account_id", "ts", "amount",
        F.coalesce(F.col("running_total"), F.lit(0.0)).alias("running_total"),
        F.col("running_count").cast("bigint").alias("running_count"),
    )


def account_running_max(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction, the account's largest usable amount so far."""
    out = _account_scan(_raw(spark, root), [
        Prefix("running_max", "max", usable(F.col("amount"))),
    ])
    return out.select("txn_id", "account_id", "ts", "running_max")


def alerts_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict rule: previous row below 1.00, this row above 500.00, under 60 s."""
    return A.strict_alerts(_raw(spark, root))


def alerts_strict_stale_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """Strict rule where every small row's deadline fires, even after re-arming."""
    return A.strict_alerts(_raw(spark, root), stale_deadlines=True)


def small_large_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each strict alert with the small row that armed it and the gap."""
    p = A.strict_pairs(_raw(spark, root))
    gap = F.floor(
        (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("small_ts"))) / F.lit(1000)
    ).cast("bigint")
    return p.select(
        "account_id", "small_txn_id", "small_amount", "txn_id", "amount", gap.alias("gap_ms")
    )


def transaction_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Toggle rule: an arming row at most 1.00, then at least 500.00 within 60 s."""
    return A.toggle_alerts(_raw(spark, root))


def transaction_alerts_arrival_time(spark: SparkSession, root: str) -> DataFrame:
    """Toggle rule in arrival order, with the deadline on arrival time."""
    return A.toggle_alerts(_raw(spark, root), time_col="arrived_at")


def alert_counts_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Toggle alerts per account: how many, how much, first and last."""
    a = A.toggle_alerts(_raw(spark, root))
    return a.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum("amount").alias("alerted_amount"),
        F.min("ts").alias("first_alert_ts"),
        F.max("ts").alias("last_alert_ts"),
    )


def alert_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Toggle alerts and distinct alerted accounts per hour of ``ts``."""
    a = A.toggle_alerts(_raw(spark, root))
    return window_aggregate(
        a, "ts", "1 hour", None, [],
        [F.count(F.lit(1)).alias("alerts"), F.count_distinct("account_id").alias("accounts")],
    ).select("window_start", "window_end", "alerts", "accounts")


def alert_rule_state(spark: SparkSession, root: str) -> DataFrame:
    """Accounts left armed by their last row, with the arming row and deadline."""
    a = A.annotate(_raw(spark, root))
    return a.filter(F.col("is_last") & F.col("arms")).select(
        "account_id",
        F.col("txn_id").alias("armed_txn_id"),
        F.col("ts").alias("armed_ts"),
        (F.col("ts") + F.expr("INTERVAL 60 SECONDS")).alias("deadline"),
    )


def alert_rule_diff(spark: SparkSession, root: str) -> DataFrame:
    """Transactions flagged by exactly one of the strict and toggle rules."""
    a = A.annotate(_raw(spark, root))
    return a.filter(F.col("strict_alert") != F.col("toggle_alert")).select(
        "account_id", "txn_id", "ts", "amount",
        F.when(F.col("strict_alert"), F.lit("strict_only")).otherwise(F.lit("toggle_only")).alias("rule"),
    )



def alerts_toggle_stale_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """Toggle rule whose scheduled disarms are never cancelled."""
    return toggle_by_row(_raw(spark, root), cancel_timers=False)


def transaction_alerts_literal(spark: SparkSession, root: str) -> DataFrame:
    """Toggle rule in arrival order on arrival time, disarms never cancelled."""
    return toggle_by_row(_raw(spark, root), time_col="arrived_at", cancel_timers=False)


def keyed_state_processor(spark: SparkSession, root: str) -> DataFrame:
    """The toggle rule run through the generic keyed state processor.

    The function keeps an armed flag and a deadline timer per account and
    cancels the timer on disarm; its alerts equal ``transaction_alerts``.
    """
    return toggle_by_row(_raw(spark, root), cancel_timers=True)



def load_clean_tables(spark: SparkSession, root: str, clean_path: str, quarantine_path: str) -> None:
    """Merge the landed feed into the clean table and the quarantine table.

    Each table keeps one row per ``txn_id``: rows whose id is already there
    are skipped, so loading the same input again, or after a stop, adds
    nothing. Both are Parquet tables appended to in place.
    """
    raw = _raw(spark, root)
    for rows, path in ((tx.clean(raw), clean_path), (tx.quarantine(raw), quarantine_path)):
        tx.merge_new(rows, read_existing(spark, path), ["txn_id"]).write.mode("append").parquet(path)


# Reference SQL (DuckDB dialect) over the raw ``transactions`` table, stating
# what the jobs above return. Tests run these and compare.

_CLEAN_SQL = """
clean AS (
    SELECT DISTINCT txn_id, account_id, ts, amount, arrived_at
    FROM transactions WHERE account_id IS NOT NULL AND ts IS NOT NULL
)"""

_USABLE = "CASE WHEN NOT isnan(amount) THEN amount END"

TRANSACTIONS_CLEAN_SQL = f"WITH {_CLEAN_SQL} SELECT * FROM clean"

TRANSACTIONS_QUARANTINE_SQL = """
SELECT DISTINCT txn_id, account_id, ts, amount, arrived_at,
       CASE WHEN account_id IS NULL THEN 'null_account_id' ELSE 'null_ts' END AS reason
FROM transactions WHERE account_id IS NULL OR ts IS NULL
"""

ACCOUNT_TOTALS_SQL = f"""
WITH {_CLEAN_SQL}
SELECT account_id, count(*)::BIGINT AS txn_count,
       coalesce(sum({_USABLE}), 0)::DOUBLE AS total_amount
FROM clean GROUP BY account_id
"""

DAILY_ACCOUNT_TOTALS_SQL = f"""
WITH {_CLEAN_SQL}, d AS (
    SELECT *, (epoch_us(ts) // 86400000000) * 86400000000 AS start_us FROM clean
)
SELECT account_id, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 86400000000) AS window_end,
       count(*)::BIGINT AS txn_count, coalesce(sum({_USABLE}), 0)::DOUBLE AS total_amount
FROM d GROUP BY account_id, start_us
"""

SLIDING_ACCOUNT_AMOUNT_SQL = f"""
WITH {_CLEAN_SQL}, d AS (
    SELECT c.*, ((epoch_us(ts) // 1000000) - k) * 1000000 AS start_us
    FROM clean c, range(5) r(k)
)
SELECT account_id, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 5000000) AS window_end,
       count(*)::BIGINT AS txn_count, coalesce(sum({_USABLE}), 0)::DOUBLE AS total_amount
FROM d GROUP BY account_id, start_us
"""

ACCOUNT_RUNNING_TOTAL_SQL = f"""
WITH {_CLEAN_SQL}
SELECT txn_id, account_id, ts, amount,
       coalesce(sum({_USABLE}) OVER w, 0)::DOUBLE AS running_total,
       count(*) OVER w AS running_count
FROM clean
WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id ROWS UNBOUNDED PRECEDING)
"""

ACCOUNT_RUNNING_MAX_SQL = f"""
WITH {_CLEAN_SQL}
SELECT txn_id, account_id, ts, max({_USABLE}) OVER w AS running_max
FROM clean
WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id ROWS UNBOUNDED PRECEDING)
"""

_STRICT_SQL = f"""
WITH {_CLEAN_SQL}, p AS (
    SELECT *, lag(amount) OVER w AS pa, lag(ts) OVER w AS pt, lag(txn_id) OVER w AS pid
    FROM clean WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id)
), strict AS (
    SELECT * FROM p
    WHERE pa < 1.0 AND NOT isnan(pa) AND amount > 500.0 AND NOT isnan(amount)
      AND epoch_us(ts) < epoch_us(pt) + 60000000
)"""

ALERTS_STRICT_SQL = _STRICT_SQL + " SELECT account_id, txn_id, ts, amount FROM strict"

ALERTS_STRICT_STALE_DEADLINES_SQL = f"""
WITH {_CLEAN_SQL}, d AS (
    SELECT *, min(CASE WHEN amount < 1.0 AND NOT isnan(amount) THEN epoch_us(ts) END) OVER (
               PARTITION BY account_id ORDER BY ts
               RANGE BETWEEN INTERVAL 59999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS dl
    FROM clean
), p AS (
    SELECT *, lag(amount) OVER w AS pa, lag(dl) OVER w AS pd
    FROM d WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id)
)
SELECT account_id, txn_id, ts, amount FROM p
WHERE pa < 1.0 AND NOT isnan(pa) AND amount > 500.0 AND NOT isnan(amount)
  AND epoch_us(ts) < pd + 60000000
"""

SMALL_LARGE_PAIRS_SQL = _STRICT_SQL + """
SELECT account_id, pid AS small_txn_id, pa AS small_amount, txn_id, amount,
       (epoch_us(ts) - epoch_us(pt)) // 1000 AS gap_ms
FROM strict
"""


def _toggle_sql(time_col: str, keep_null_ts: bool) -> str:
    where = "account_id IS NOT NULL" + ("" if keep_null_ts else " AND ts IS NOT NULL")
    return f"""
WITH c AS (
    SELECT DISTINCT txn_id, account_id, ts, amount, arrived_at FROM transactions WHERE {where}
), l AS (
    SELECT *, row_number() OVER w AS rn,
           coalesce(lag(amount) OVER w <= 1.0 AND NOT isnan(lag(amount) OVER w)
                    AND epoch_us({time_col}) < epoch_us(lag({time_col}) OVER w) + 60000000,
                    false) AS linked,
           count(*) OVER (PARTITION BY account_id) AS n
    FROM c WINDOW w AS (PARTITION BY account_id ORDER BY {time_col}, txn_id)
), h AS (
    SELECT *, max(CASE WHEN NOT linked THEN rn END) OVER (
               PARTITION BY account_id ORDER BY {time_col}, txn_id ROWS UNBOUNDED PRECEDING) AS head
    FROM l
), toggle AS (
    SELECT *, (rn - head) % 2 = 1 AS armed,
           (rn - head) % 2 = 1 AND amount >= 500.0 AND NOT isnan(amount) AS alert
    FROM h
)"""


TRANSACTION_ALERTS_SQL = _toggle_sql("ts", False) + (
    " SELECT account_id, txn_id, ts, amount FROM toggle WHERE alert"
)

TRANSACTION_ALERTS_ARRIVAL_TIME_SQL = _toggle_sql("arrived_at", True) + (
    " SELECT account_id, txn_id, arrived_at, amount FROM toggle WHERE alert"
)

ALERT_COUNTS_PER_ACCOUNT_SQL = _toggle_sql("ts", False) + """
SELECT account_id, count(*)::BIGINT AS alerts, sum(amount) AS alerted_amount,
       min(ts) AS first_alert_ts, max(ts) AS last_alert_ts
FROM toggle WHERE alert GROUP BY account_id
"""

ALERT_COUNTS_HOURLY_SQL = _toggle_sql("ts", False) + """
, a AS (SELECT *, (epoch_us(ts) // 3600000000) * 3600000000 AS start_us FROM toggle WHERE alert)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 3600000000) AS window_end,
       count(*)::BIGINT AS alerts, count(DISTINCT account_id)::BIGINT AS accounts
FROM a GROUP BY start_us
"""

ALERT_RULE_STATE_SQL = _toggle_sql("ts", False) + """
SELECT account_id, txn_id AS armed_txn_id, ts AS armed_ts, ts + INTERVAL 60 SECOND AS deadline
FROM toggle WHERE rn = n AND NOT armed AND amount <= 1.0 AND NOT isnan(amount)
"""

ALERT_RULE_DIFF_SQL = _toggle_sql("ts", False) + """
, s AS (
    SELECT txn_id FROM (
        SELECT txn_id, amount, ts, lag(amount) OVER w AS pa, lag(ts) OVER w AS pt
        FROM c WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id))
    WHERE pa < 1.0 AND NOT isnan(pa) AND amount > 500.0 AND NOT isnan(amount)
      AND epoch_us(ts) < epoch_us(pt) + 60000000
)
SELECT account_id, txn_id, ts, amount,
       CASE WHEN alert THEN 'toggle_only' ELSE 'strict_only' END AS rule
FROM toggle
WHERE alert <> (txn_id IN (SELECT txn_id FROM s))
"""
