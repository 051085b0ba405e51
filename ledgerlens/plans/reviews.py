"""Jobs that review the toggle alert rule: its settings, its costs and what follows an alert.

Alerts are those of ``transactions.transaction_alerts``. Copies of a ``txn_id``
count once, and rows without an account or event time are ignored.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.functions.amounts import below, usable
from ledgerlens.operators import alerts as A
from ledgerlens.operators.ordered import Prefix, running, time_bucket
from ledgerlens.operators.revisions import alert_changes
from ledgerlens.operators.settings import Setting, alerts_under
from ledgerlens.operators.transactions import merge_new
from ledgerlens.plans.transactions import _CLEAN_SQL, _toggle_sql
from ledgerlens.sources.tables import read_existing, read_table

SMALL = (0.50, 1.00, 5.00)
LARGE = (250.00, 500.00, 1000.00)
TIMEOUTS = (30, 60, 300)
DELAYS = (0, 60, 600, 3600, 21600, 86400, 172800)
FOLLOW_UP_HOURS = 24
#: Small payments at one merchant belong to one run if each comes within so many hours of the one before.
RUN_GAP_HOURS = 24
RUN_ACCOUNTS = 3


def alert_threshold_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, alerted accounts and their amounts under every combination of thresholds and timeout."""
    grid = list(product(SMALL, LARGE, TIMEOUTS))
    judged = alerts_under(read_table(spark, root, "transactions"), [Setting(A.Thresholds(*g)) for g in grid])
    hits = judged.select("account_id", "amount", F.posexplode("alerts").alias("setting", "is_alert")).where("is_alert")
    counts = hits.groupBy("setting").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("account_id").alias("accounts"), F.sum("amount").alias("alerted_amount")
    )
    settings = spark.createDataFrame(
        [(i, *g) for i, g in enumerate(grid)], "setting INT, small DOUBLE, large DOUBLE, timeout_s BIGINT"
    )
    return settings.join(counts, "setting", "left").select(
        "small", "large", "timeout_s", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("alerts", "accounts")),
        F.coalesce("alerted_amount", F.lit(0.0)).alias("alerted_amount"),
    )


def watermark_delay_costs(spark: SparkSession, root: str) -> DataFrame:
    """What dropping late rows costs the alert rule, per watermark delay in seconds.

    A row is late by how far its time lies behind the greatest time that came
    before it, on any account. That running maximum has no key to split by, so it
    is taken over spans of arrival time.
    """
    raw = read_table(spark, root, "transactions").where("account_id IS NOT NULL AND ts IS NOT NULL")
    arrived = running(
        raw, [], ["arrived_at", "txn_id"], time_bucket(F.col("arrived_at")),
        [Prefix("newest", "max", F.col("ts"), inclusive=False)], distinct_on=["txn_id"],
    )
    behind = F.coalesce(F.unix_micros("newest") - F.unix_micros("ts"), F.lit(0))
    marked = arrived.select("*", *((behind <= d * 1_000_000).alias(f"within_{d}") for d in DELAYS))
    names = [f"within_{d}" for d in DELAYS]
    judged = alerts_under(marked, [Setting(), *(Setting(kept=n) for n in names)], names)
    full = F.col("alerts")[0]
    per_delay = F.array(*(
        F.struct(
            F.lit(d).cast("bigint").alias("delay_s"), (~F.col(n)).alias("dropped"),
            (full & ~F.col("alerts")[i]).alias("missed"), (~full & F.col("alerts")[i]).alias("false"),
        )
        for i, (d, n) in enumerate(zip(DELAYS, names), start=1)
    ))
    costs = judged.select(F.explode(F.filter(per_delay, lambda x: x["dropped"] | x["missed"] | x["false"])).alias("x")).select("x.*")
    costs = costs.groupBy("delay_s").agg(
        F.count_if("dropped").alias("dropped_txns"), F.count_if("missed").alias("missed_alerts"),
        F.count_if("false").alias("false_alerts"),
    )
    return spark.createDataFrame([(d,) for d in DELAYS], "delay_s BIGINT").join(costs, "delay_s", "left").fillna(0)


def alert_followup_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per alert, number and sum of the account's payments in the following day.

    Each alert adds a mark a day later to its account. Payments between the two are
    the difference of the running totals there, so no alert is paired with its
    payments, and a busy account is scanned in spans of time.
    """
    judged = alerts_under(read_table(spark, root, "transactions"), [Setting()])
    paid = usable(F.col("amount"))
    a_day_later = F.col("ts") + F.expr(f"INTERVAL {FOLLOW_UP_HOURS} HOURS")
    row = F.struct(F.lit(1).alias("is_row"), "ts", F.when(paid > 0, paid).alias("paid"))
    # A mark comes before rows of its own time.
    mark = F.struct(F.lit(0).alias("is_row"), a_day_later.alias("ts"), F.lit(None).cast("double").alias("paid"))
    is_alert = F.col("alerts")[0]
    rows = judged.select(
        "account_id", "txn_id", "amount", is_alert.alias("is_alert"),
        F.explode(F.when(is_alert, F.array(row, mark)).otherwise(F.array(row))).alias("x"),
    ).select("account_id", "txn_id", "amount", "is_alert", "x.*")
    totals = running(
        rows, ["account_id"], ["ts", "is_row", "txn_id"], time_bucket(F.col("ts")),
        [Prefix("payments", "count", F.col("paid")), Prefix("spent", "sum", F.col("paid"))],
    ).where("is_alert")
    at, later = (F.col("is_row") == 1), (F.col("is_row") == 0)
    spent = F.coalesce("spent", F.lit(0.0))
    ends = totals.groupBy("account_id", "txn_id").agg(
        F.max(F.when(at, F.col("ts"))).alias("ts"), F.max("amount").alias("amount"),
        (F.max(F.when(later, F.col("payments"))) - F.max(F.when(at, F.col("payments")))).alias("payments_after"),
        (F.max(F.when(later, spent)) - F.max(F.when(at, spent))).alias("amount_after"),
    )
    return ends.withColumn("amount_after", F.when(F.col("payments_after") > 0, F.col("amount_after")).otherwise(0.0))


def account_alert_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per thousand transactions of each account and UTC day, and the account's rank that day.

    Accounts are ranked by way of the distinct rates of a day, which are few.
    """
    judged = alerts_under(read_table(spark, root, "transactions"), [Setting()])
    rates = judged.groupBy("account_id", F.window("ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_if(F.col("alerts")[0]).alias("alerts")
    ).select(
        "account_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "txn_count", "alerts",
        (F.lit(1000.0) * F.col("alerts") / F.col("txn_count")).alias("alerts_per_thousand"),
    )
    higher = Window.partitionBy("window_start").orderBy(F.desc("alerts_per_thousand")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rates.groupBy("window_start", "alerts_per_thousand").agg(F.count(F.lit(1)).alias("n")).select(
        "window_start", "alerts_per_thousand", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("review_rank")
    )
    return rates.join(ranks, ["window_start", "alerts_per_thousand"]).select(
        "account_id", "window_start", "window_end", "txn_count", "alerts", "alerts_per_thousand", "review_rank"
    )


def _by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Clean transactions with their merchant (null if unknown), and whether they alert or armed an alert.

    An alert's arming payment is the row before it, so it is found without
    pairing the two: it goes through the join to merchants as a row of its own id.
    """
    judged = A.annotate(read_table(spark, root, "transactions"))
    armed = judged.where("toggle_alert").select(F.col("prev_txn_id").alias("txn_id"), F.lit(True).alias("armed_alert"))
    merchants = read_table(spark, root, "payment_merchants").where("merchant_id IS NOT NULL").dropDuplicates(["txn_id"])
    return judged.join(armed, "txn_id", "left").join(merchants, "txn_id", "left").select(
        "txn_id", "account_id", "ts", "amount", "merchant_id", F.col("toggle_alert").alias("is_alert"),
        F.coalesce("armed_alert", F.lit(False)).alias("armed_alert"),
    )


def merchant_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant its payments, customers, alerts and the small payments that armed one.

    Accounts are counted by way of one row per merchant and account, so a merchant
    that takes a large part of all payments is summed in parts.
    """
    per_account = _by_merchant(spark, root).groupBy("merchant_id", "account_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_if("is_alert").alias("alerts"),
        F.sum(F.when(F.col("is_alert"), F.col("amount"))).alias("alerted_amount"), F.count_if("armed_alert").alias("arming_payments"),
    )
    return per_account.groupBy("merchant_id").agg(
        F.sum("txn_count").alias("txn_count"), F.count(F.lit(1)).alias("accounts"), F.sum("alerts").alias("alerts"),
        F.coalesce(F.sum("alerted_amount"), F.lit(0.0)).alias("alerted_amount"), F.sum("arming_payments").alias("arming_payments"),
    )


def stolen_card_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants whose customers had alerts after paying there, against the average merchant.

    A customer alerted later if the first payment at the merchant comes before the
    last small payment that armed any alert of the account.
    """
    place = F.struct("ts", "txn_id")
    payments = _by_merchant(spark, root)
    last_armed = payments.where("armed_alert").groupBy("account_id").agg(F.max(place).alias("last_armed"))
    customers = payments.where("merchant_id IS NOT NULL").groupBy("merchant_id", "account_id").agg(F.min(place).alias("first_paid"))
    merchants = customers.join(last_armed, "account_id", "left").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("first_paid") < F.col("last_armed")).alias("alerted_later")
    )
    merchants = session.stored(merchants, "merchants")
    total = merchants.agg(F.sum("customers").alias("customers"), F.sum("alerted_later").alias("alerted_later")).first()
    average = total.alerted_later / total.customers if total.alerted_later else None
    share = F.col("alerted_later") / F.col("customers")
    return merchants.select(
        "merchant_id", "customers", "alerted_later", share.alias("share"), (share / F.lit(average).cast("double")).alias("lift")
    )


def card_testing_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of small payments by several accounts at one merchant, as when stolen cards are tested.

    A run is a longest sequence of a merchant's payments that are all small, with less
    than ``RUN_GAP_HOURS`` between neighbours. Accounts that alerted are those for
    which a payment of the run armed an alert, wherever that was.
    """
    order, place = ["ts", "txn_id"], F.struct("ts", "txn_id")
    small = below(F.col("amount"), A.DEFAULTS.small, True)
    payments = _by_merchant(spark, root).select("merchant_id", "account_id", *order, "amount", "armed_alert")
    payments = running(
        payments, ["merchant_id"], order, time_bucket(F.col("ts")),
        [Prefix("before", "max", F.struct(*order, "amount"), inclusive=False)], keep_bucket=True,
    )
    before = F.col("before")
    follows = below(before["amount"], A.DEFAULTS.small, True) & (
        F.unix_micros("ts") < F.unix_micros(before["ts"]) + RUN_GAP_HOURS * 3_600_000_000
    )
    starts = small & ~F.coalesce(follows, F.lit(False))
    runs = running(payments, ["merchant_id"], order, None, [Prefix("run", "max", F.when(starts, place))]).where(small)
    per_account = runs.groupBy("merchant_id", "run", "account_id").agg(
        F.max("ts").alias("run_end"), F.count(F.lit(1)).alias("payments"), F.max("armed_alert").alias("alerted")
    )
    return per_account.groupBy("merchant_id", "run").agg(
        F.max("run_end").alias("run_end"), F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("accounts"),
        F.count_if("alerted").alias("alerted_accounts"),
    ).where(F.col("accounts") >= RUN_ACCOUNTS).select(
        F.col("run.txn_id").alias("first_txn_id"), "merchant_id", F.col("run.ts").alias("run_start"), "run_end",
        "payments", "accounts", "alerted_accounts",
    )


def log_alert_changes(spark: SparkSession, root: str, log: str) -> DataFrame:
    """Append the alerts raised or withdrawn at each midnight to the table at ``log``, and return that table.

    Changes that the log has already are skipped, so a repeated run adds nothing.
    """
    changes = alert_changes(read_table(spark, root, "transactions"))
    merge_new(changes, read_existing(spark, log), ["run_at", "txn_id"]).write.mode("append").parquet(log)
    return spark.read.schema(changes.schema).parquet(log)


def alert_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every alert raised or withdrawn at a midnight by the rows that arrived the day before, in a new log."""
    return log_alert_changes(spark, root, f"{session.work_dir(spark, 'alert-changes')}/log")


# Reference SQL (DuckDB dialect) over the raw ``transactions`` and ``payment_merchants`` tables.


def _judged_sql(rows: str, settings: str) -> str:
    """Alerts of ``rows`` (setting, txn_id, account_id, ts, amount) under ``settings`` (setting, small, large, timeout_s)."""
    return f"""
linked AS (
    SELECT r.*, s.small, s.large, s.timeout_s, row_number() OVER w AS place,
           coalesce(lag(amount) OVER w <= small AND NOT isnan(lag(amount) OVER w)
                    AND epoch_us(ts) < epoch_us(lag(ts) OVER w) + timeout_s * 1000000, false) AS is_linked
    FROM {rows} r JOIN {settings} s USING (setting)
    WINDOW w AS (PARTITION BY setting, account_id ORDER BY ts, txn_id)
), headed AS (
    SELECT *, max(CASE WHEN NOT is_linked THEN place END) OVER (
               PARTITION BY setting, account_id ORDER BY ts, txn_id ROWS UNBOUNDED PRECEDING) AS head
    FROM linked
), hits AS (
    SELECT * FROM headed WHERE (place - head) % 2 = 1 AND amount >= large AND NOT isnan(amount)
)"""


def _values(numbers) -> str:
    return ", ".join(f"({n})" for n in numbers)


ALERT_THRESHOLD_BACKTEST_SQL = f"""
WITH {_CLEAN_SQL}, settings AS (
    SELECT row_number() OVER () AS setting, small::DOUBLE AS small, large::DOUBLE AS large, timeout_s::BIGINT AS timeout_s
    FROM (VALUES {_values(SMALL)}) a(small), (VALUES {_values(LARGE)}) b(large), (VALUES {_values(TIMEOUTS)}) c(timeout_s)
), tried AS (SELECT setting, clean.* FROM clean, settings), {_judged_sql("tried", "settings")}
SELECT s.small, s.large, s.timeout_s, count(txn_id)::BIGINT AS alerts, count(DISTINCT account_id)::BIGINT AS accounts,
       coalesce(sum(amount), 0)::DOUBLE AS alerted_amount
FROM settings s LEFT JOIN hits USING (setting) GROUP BY ALL
"""

WATERMARK_DELAY_COSTS_SQL = f"""
WITH {_CLEAN_SQL}, late AS (
    SELECT *, coalesce(max(epoch_us(ts)) OVER (ORDER BY arrived_at, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - epoch_us(ts), 0) AS behind
    FROM clean
), settings AS (
    SELECT setting::BIGINT AS setting, 1.0 AS small, 500.0 AS large, 60 AS timeout_s
    FROM (VALUES {_values(DELAYS)}, (-1)) d(setting)
), tried AS (
    SELECT setting, txn_id, account_id, ts, amount FROM late, settings WHERE setting = -1 OR behind <= setting * 1000000
), {_judged_sql("tried", "settings")}, delays AS (SELECT setting AS delay_s FROM settings WHERE setting >= 0)
SELECT delay_s,
       (SELECT count(*) FROM late WHERE behind > delay_s * 1000000)::BIGINT AS dropped_txns,
       (SELECT count(*) FROM hits a WHERE setting = -1 AND NOT EXISTS (
            FROM hits b WHERE b.setting = delay_s AND b.txn_id = a.txn_id))::BIGINT AS missed_alerts,
       (SELECT count(*) FROM hits a WHERE setting = delay_s AND NOT EXISTS (
            FROM hits b WHERE b.setting = -1 AND b.txn_id = a.txn_id))::BIGINT AS false_alerts
FROM delays
"""

ALERT_FOLLOWUP_SPEND_SQL = _toggle_sql("ts", False) + f"""
SELECT a.account_id, a.txn_id, a.ts, a.amount, count(p.txn_id)::BIGINT AS payments_after,
       coalesce(sum(p.amount), 0)::DOUBLE AS amount_after
FROM toggle a LEFT JOIN c p ON p.account_id = a.account_id AND (p.ts, p.txn_id) > (a.ts, a.txn_id)
     AND epoch_us(p.ts) < epoch_us(a.ts) + {FOLLOW_UP_HOURS} * 3600000000 AND p.amount > 0 AND NOT isnan(p.amount)
WHERE a.alert GROUP BY ALL
"""

ACCOUNT_ALERT_RATE_DAILY_SQL = _toggle_sql("ts", False) + """
, d AS (
    SELECT account_id, (epoch_us(ts) // 86400000000) * 86400000000 AS start_us, count(*)::BIGINT AS txn_count,
           count(*) FILTER (alert)::BIGINT AS alerts
    FROM toggle GROUP BY ALL
)
SELECT account_id, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 86400000000) AS window_end,
       txn_count, alerts, 1000.0::DOUBLE * alerts / txn_count AS alerts_per_thousand,
       rank() OVER (PARTITION BY start_us ORDER BY 1000.0::DOUBLE * alerts / txn_count DESC) AS review_rank
FROM d
"""

_BY_MERCHANT_SQL = _toggle_sql("ts", False) + """
, m AS (SELECT DISTINCT txn_id, merchant_id FROM payment_merchants WHERE merchant_id IS NOT NULL), armers AS (
    SELECT prev FROM (SELECT alert, lag(txn_id) OVER (PARTITION BY account_id ORDER BY ts, txn_id) AS prev FROM toggle) WHERE alert
), p AS (
    SELECT toggle.*, merchant_id, txn_id IN (SELECT prev FROM armers) AS armed_alert FROM toggle LEFT JOIN m USING (txn_id)
)"""

MERCHANT_ALERT_SUMMARY_SQL = _BY_MERCHANT_SQL + """
SELECT merchant_id, count(*)::BIGINT AS txn_count, count(DISTINCT account_id)::BIGINT AS accounts,
       count(*) FILTER (alert)::BIGINT AS alerts, coalesce(sum(amount) FILTER (alert), 0)::DOUBLE AS alerted_amount,
       count(*) FILTER (armed_alert)::BIGINT AS arming_payments
FROM p GROUP BY merchant_id
"""

STOLEN_CARD_MERCHANTS_SQL = _BY_MERCHANT_SQL + """
, customers AS (SELECT DISTINCT merchant_id, account_id FROM p WHERE merchant_id IS NOT NULL), later AS (
    SELECT DISTINCT a.merchant_id, a.account_id FROM p a JOIN p b ON a.account_id = b.account_id
    WHERE a.merchant_id IS NOT NULL AND b.armed_alert AND (a.ts, a.txn_id) < (b.ts, b.txn_id)
), s AS (
    SELECT c.merchant_id, count(*)::BIGINT AS customers, count(l.account_id)::BIGINT AS alerted_later
    FROM customers c LEFT JOIN later l ON l.merchant_id = c.merchant_id AND l.account_id = c.account_id GROUP BY c.merchant_id
)
SELECT *, alerted_later / customers AS share,
       (alerted_later / customers) / nullif((SELECT sum(alerted_later) / sum(customers) FROM s), 0) AS lift
FROM s
"""

CARD_TESTING_RUNS_SQL = _BY_MERCHANT_SQL + f"""
, s AS (
    SELECT *, coalesce(amount <= 1.0 AND NOT isnan(amount), false) AS is_small FROM p WHERE merchant_id IS NOT NULL
), f AS (
    SELECT *, is_small AND coalesce(lag(is_small) OVER w AND epoch_us(ts) < epoch_us(lag(ts) OVER w) + {RUN_GAP_HOURS} * 3600000000, false) AS follows
    FROM s WINDOW w AS (PARTITION BY merchant_id ORDER BY ts, txn_id)
), r AS (
    SELECT *, count(*) FILTER (NOT follows) OVER (PARTITION BY merchant_id ORDER BY ts, txn_id ROWS UNBOUNDED PRECEDING) AS run FROM f
)
SELECT arg_min(txn_id, (ts, txn_id)) AS first_txn_id, merchant_id, min(ts) AS run_start, max(ts) AS run_end, count(*)::BIGINT AS payments,
       count(DISTINCT account_id)::BIGINT AS accounts, count(DISTINCT account_id) FILTER (armed_alert)::BIGINT AS alerted_accounts
FROM r WHERE is_small GROUP BY merchant_id, run HAVING count(DISTINCT account_id) >= {RUN_ACCOUNTS}
"""

ALERT_CHANGE_LOG_SQL = f"""
WITH {_CLEAN_SQL}, arrived AS (SELECT *, epoch_us(arrived_at) // 86400000000 + 1 AS run FROM clean), settings AS (
    SELECT unnest(range(min(run), max(run) + 1)) AS setting, 1.0 AS small, 500.0 AS large, 60 AS timeout_s FROM arrived
), tried AS (
    SELECT setting, txn_id, account_id, ts, amount FROM arrived JOIN settings ON run <= setting
), {_judged_sql("tried", "settings")}, changes AS (
    SELECT setting AS run, account_id, txn_id, ts, amount, 'raised' AS change FROM hits a
    WHERE NOT EXISTS (FROM hits b WHERE b.txn_id = a.txn_id AND b.setting = a.setting - 1)
    UNION ALL
    SELECT setting + 1, account_id, txn_id, ts, amount, 'withdrawn' FROM hits a
    WHERE setting < (SELECT max(setting) FROM settings)
      AND NOT EXISTS (FROM hits b WHERE b.txn_id = a.txn_id AND b.setting = a.setting + 1)
)
SELECT make_timestamp(run * 86400000000) AS run_at, account_id, txn_id, ts, amount, change FROM changes
"""
