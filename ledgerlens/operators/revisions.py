"""How late rows change the alerts of earlier days.

Every midnight the toggle rule judges all rows that have arrived by then, so a late
row can raise an alert on an old payment or withdraw one. Judging all rows again
each day would cost days times rows. But a row's state only depends on the rows that
lead up to it without a pause, so each account is cut into pieces that can't
influence each other on any day. A piece is judged only at the midnights at which
rows of it arrived, mostly one, and only if it has both a small and a large payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import above, below
from ledgerlens.operators.alerts import DEFAULTS, Thresholds
from ledgerlens.operators.ordered import Prefix, running, time_bucket
from ledgerlens.operators.settings import Setting, alerts_under
from ledgerlens.operators.transactions import clean_by_account

DAY_US = 86_400_000_000


def pieces(raw: DataFrame, rule: Thresholds = DEFAULTS) -> DataFrame:
    """Clean transactions with ``run``, the day from whose start on they are known, and ``piece``.

    ``piece`` is the txn_id of the row that starts it. A row starts a piece if no
    small payment lies within the timeout before it. In an account that never pauses,
    a row also does if it follows another that doesn't arm, and both are known on
    every day on which a later row is. That holds for rows that arrive on the day
    of their own time, unless some row arrives before that day.
    """
    day, arrival = F.floor(F.unix_micros("ts") / DAY_US), F.floor(F.unix_micros("arrived_at") / DAY_US)
    ahead = raw.where("account_id IS NOT NULL").agg(F.coalesce(F.max(arrival < day), F.lit(False))).first()[0]
    rows = clean_by_account(raw, time_bucket(F.col("ts"))).withColumn("run", arrival + 1)
    order, small = ["ts", "txn_id"], below(F.col("amount"), rule.small, True)
    rows = running(rows, ["account_id"], order, None, [
        Prefix("_before", "max", F.struct(*order, "amount", "run"), inclusive=False),
        Prefix("_small", "max", F.when(small, F.col("ts")), inclusive=False),
    ], keep_bucket=True)

    def over(ts):
        return F.unix_micros("ts") >= F.unix_micros(ts) + rule.timeout_us

    before = F.col("_before")
    unlinked = ~below(before["amount"], rule.small, True) | over(before["ts"])
    in_time = F.lit(not ahead) & (F.col("run") <= day + 1) & (before["run"] <= F.col("run"))
    starts = F.coalesce(over(F.col("_small")), F.lit(True)) | F.coalesce(unlinked & in_time, F.lit(False))
    rows = running(rows, ["account_id"], order, None, [Prefix("_start", "max", F.when(starts, F.struct(*order)))])
    return rows.select("txn_id", "account_id", "ts", "amount", "run", F.col("_start.txn_id").alias("piece"))


def alert_changes(raw: DataFrame, rule: Thresholds = DEFAULTS) -> DataFrame:
    """Alerts raised or withdrawn at each midnight UTC, judging all rows that arrived before it.

    Columns: run_at, account_id, txn_id, ts, amount and change (``raised`` or
    ``withdrawn``). ``raw`` is the landed feed: copies of a ``txn_id`` count once,
    rows without an account or ``ts`` are ignored.
    """
    rows = pieces(raw, rule)
    has_small, has_large = below(F.col("amount"), rule.small, True), above(F.col("amount"), rule.large, True)
    runs = rows.groupBy("piece").agg(
        F.collect_set("run").alias("runs"), F.max(has_small).alias("has_small"), F.max(has_large).alias("has_large")
    ).where("has_small AND has_large").select("piece", "runs")
    tried = rows.join(runs, "piece").withColumn("run", F.explode(F.filter("runs", lambda x: x >= F.col("run"))))
    # The rule takes each piece at each midnight for an account of its own.
    apart = tried.withColumn("account_id", F.struct("account_id", "piece", "run"))
    judged = alerts_under(apart, [Setting(rule)]).where(has_large).select(
        "txn_id", "account_id.account_id", "account_id.run", "ts", "amount", F.col("alerts")[0].alias("is_alert")
    )
    # A transaction is judged at most once a day, so its states fit in one row.
    states = judged.groupBy("txn_id", "account_id", "ts", "amount").agg(F.sort_array(F.collect_list(F.struct("run", "is_alert"))).alias("states"))
    changed = F.filter("states", lambda x, i: x["is_alert"] != F.coalesce(F.get("states", i - 1)["is_alert"], F.lit(False)))
    return states.select("*", F.explode(changed).alias("x")).select(
        F.timestamp_micros(F.col("x.run") * DAY_US).alias("run_at"), "account_id", "txn_id", "ts", "amount",
        F.when(F.col("x.is_alert"), "raised").otherwise("withdrawn").alias("change"),
    )
