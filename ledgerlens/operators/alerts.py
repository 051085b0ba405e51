"""Small-then-large transaction alerts, as window functions.

Two rules flag a large transaction that directly follows a small one on the
same account within a timeout (defaults 1.00, 500.00 and 60 s):

* **strict**: previous row ``< small``, this row ``> large``, gap under the
  timeout. Every small row arms, so small, small, large alerts.
* **toggle**: a flag per account. A row first expires the flag if the arming
  row is a timeout or more ago; then an unarmed small (``<= small``) row arms,
  while an armed row alerts if large (``>= large``) and always disarms. So
  small, small, large does not alert, but small, small, small, large does.

Neither needs Python on the data path. Call a row *linked* when its previous
row is small and less than a timeout earlier. Along a run of linked rows the
toggle flag alternates, so a row is armed on arrival exactly when the number
of rows since the last unlinked row is odd. That count is a running maximum
of row numbers, which the bucketed scan of ``ordered`` computes without
putting a hot account into one task.

The *stale deadline* variant of the strict rule reproduces timers that are
never cancelled: each small row's deadline fires even after re-arming. Its
effect is the earliest small row in the timeout before the previous row, a
range window. Rows near a bucket start see the previous buckets through a
halo of copied rows, two timeouts wide, so one shuffle suffices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import above, below
from ledgerlens.operators.ordered import BUCKET, DEFAULT_TIME_BUCKET_SECONDS, spread
from ledgerlens.operators.transactions import clean_by_account


@dataclass(frozen=True)
class Thresholds:
    small: float = 1.00
    large: float = 500.00
    timeout_seconds: float = 60.0

    @property
    def timeout_us(self) -> int:
        return int(round(self.timeout_seconds * 1_000_000))


DEFAULTS = Thresholds()


def _bucket_of(time_col: str, seconds: float) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(int(seconds * 1_000_000))).cast("bigint")


def annotate(
    raw: DataFrame,
    rule: Thresholds = DEFAULTS,
    time_col: str = "ts",
    strict_rule: Thresholds | None = None,
    bucket_seconds: float = DEFAULT_TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Clean transactions with both rules evaluated on every row.

    ``raw`` is the landed feed; copies of a ``txn_id`` count once and rows
    without an account or ``time_col`` are ignored. Rows are taken per account
    in ``(time_col, txn_id)`` order. Added columns:

    ``prev_txn_id``, ``prev_amount``, ``prev_time``  the previous row
    ``strict_alert``   the strict rule flags this row (thresholds ``strict_rule``)
    ``armed``          the toggle flag is set when this row arrives (after expiry)
    ``toggle_alert``   the toggle rule flags this row
    ``arms``           this row sets the toggle flag
    ``is_last``        this is the account's last row
    """
    strict_rule = strict_rule or rule
    t_us = rule.timeout_us
    rows = clean_by_account(raw, _bucket_of(time_col, bucket_seconds), time_col)
    part = ["account_id", BUCKET]
    w = Window.partitionBy(*part).orderBy(time_col, "txn_id")
    run = w.rowsBetween(Window.unboundedPreceding, 0)

    rec = F.struct(
        F.col(time_col).alias("t"), F.col("txn_id").alias("id"), F.col("amount").alias("amt")
    )
    tmic = F.unix_micros(F.col(time_col))

    def linked(prev: Column, this_us: Column) -> Column:
        return below(prev["amt"], rule.small, True) & F.coalesce(
            this_us < F.unix_micros(prev["t"]) + F.lit(t_us), F.lit(False)
        )

    local = rows.select("*", F.row_number().over(w).alias("_l"), F.lag(rec).over(w).alias("_pl"))
    local = local.withColumn(
        "_unl", F.when((F.col("_l") > 1) & ~linked(F.col("_pl"), tmic), F.col("_l"))
    ).withColumn("_hl", F.max("_unl").over(run))

    w_k = Window.partitionBy("account_id").orderBy(BUCKET)
    before = w_k.rowsBetween(Window.unboundedPreceding, -1)
    summary = local.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(F.col("_l") == 1, rec)).alias("_first"),
        F.max(rec).alias("_last"),
        F.max("_unl").alias("_hb"),
    )
    summary = summary.select(
        *part, "_n", "_first", "_hb",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_c"),
        F.lag("_last").over(w_k).alias("_pb"),
        F.max(BUCKET).over(Window.partitionBy("account_id")).alias("_bmax"),
    )
    summary = summary.withColumn(
        "_fl", linked(F.col("_pb"), F.unix_micros(F.col("_first")["t"]))
    ).withColumn(
        "_head_before",
        F.max(F.col("_c") + F.coalesce(F.col("_hb"), F.when(~F.col("_fl"), F.lit(1)))).over(before),
    ).drop("_first", "_hb")

    j = local.join(summary, on=part, how="inner")
    first = F.col("_l") == 1
    prev = F.when(first, F.col("_pb")).otherwise(F.col("_pl"))
    rn = F.col("_c") + F.col("_l")
    head = F.greatest(
        F.col("_head_before"),
        F.when(~F.col("_fl"), F.col("_c") + F.lit(1)),
        F.col("_c") + F.col("_hl"),
    )
    armed = F.pmod(rn - head, F.lit(2)) == 1
    strict = (
        below(prev["amt"], strict_rule.small, False)
        & above(F.col("amount"), strict_rule.large, False)
        & F.coalesce(tmic < F.unix_micros(prev["t"]) + F.lit(strict_rule.timeout_us), F.lit(False))
    )
    out = j.select(
        "txn_id", "account_id", "ts", "amount", "arrived_at",
        prev["id"].alias("prev_txn_id"),
        prev["amt"].alias("prev_amount"),
        prev["t"].alias("prev_time"),
        strict.alias("strict_alert"),
        armed.alias("armed"),
        (armed & above(F.col("amount"), rule.large, True)).alias("toggle_alert"),
        (~armed & below(F.col("amount"), rule.small, True)).alias("arms"),
        ((F.col(BUCKET) == F.col("_bmax")) & (F.col("_l") == F.col("_n"))).alias("is_last"),
    )
    return out


def toggle_alerts(raw: DataFrame, rule: Thresholds = DEFAULTS, time_col: str = "ts",
                  bucket_seconds: float = DEFAULT_TIME_BUCKET_SECONDS) -> DataFrame:
    """Rows flagged by the toggle rule: account_id, txn_id, time, amount."""
    a = annotate(raw, rule, time_col, bucket_seconds=bucket_seconds)
    return a.filter("toggle_alert").select("account_id", "txn_id", time_col, "amount")


STRICT = Thresholds()


def strict_pairs(
    raw: DataFrame,
    rule: Thresholds = STRICT,
    stale_deadlines: bool = False,
    bucket_seconds: float = DEFAULT_TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Strict-rule alerts with the small row that armed each.

    Columns: account_id, txn_id, ts, amount of the alerting row and
    small_txn_id, small_ts, small_amount of the previous row.

    With ``stale_deadlines`` a deadline is that of the earliest small row less
    than a timeout before the previous row, as when deadline timers are never
    cancelled; a deadline equal to the alerting time has already fired.

    Each row is copied into every later bucket that starts within two
    timeouts after it, so a bucket sees every row its windows can reach.
    Only a bucket's own rows are reported.
    """
    t_us = rule.timeout_us
    halo_us = 2 * t_us
    width = int(bucket_seconds * 1_000_000)
    tm = F.unix_micros(F.col("ts"))
    home = F.floor(tm / F.lit(width)).cast("bigint")
    reach = F.floor((tm + F.lit(halo_us)) / F.lit(width)).cast("bigint")

    kept = raw.filter(F.col("account_id").isNotNull() & F.col("ts").isNotNull())
    part = ["account_id", BUCKET]
    # Copies of a txn_id are identical, so they land in the same buckets and
    # the dedupe shares the window's exchange.
    copied = kept.select(
        "txn_id", "account_id", "ts", "amount",
        home.alias("_home"), F.explode(F.sequence(home, reach)).alias(BUCKET),
    )
    rows = (
        spread(copied, raw.count(), *part)
        .dropDuplicates([*part, "txn_id"])
        .withColumn("_tm", tm)
        # One sort serves both windows below: the range window needs only a
        # prefix of this order.
        .sortWithinPartitions(*part, "_tm", "txn_id")
    )

    w = Window.partitionBy(*part).orderBy("_tm", "txn_id")
    rec = F.struct(
        F.col("ts").alias("t"), F.col("_tm").alias("tm"),
        F.col("txn_id").alias("id"), F.col("amount").alias("amt"),
    )
    small = below(F.col("amount"), rule.small, False)
    cols = [F.lag(rec).over(w).alias("_p")]
    if stale_deadlines:
        w_range = Window.partitionBy(*part).orderBy("_tm").rangeBetween(-(t_us - 1), 0)
        d = F.min(F.when(small, F.col("_tm"))).over(w_range)
        scanned = rows.select("*", d.alias("_d")).select("*", *cols, F.lag("_d").over(w).alias("_pd"))
        deadline = F.col("_pd") + F.lit(t_us)
    else:
        scanned = rows.select("*", *cols)
        deadline = F.col("_p")["tm"] + F.lit(t_us)
    p = F.col("_p")
    alert = (
        (F.col(BUCKET) == F.col("_home"))
        & below(p["amt"], rule.small, False)
        & above(F.col("amount"), rule.large, False)
        & F.coalesce(F.col("_tm") < deadline, F.lit(False))
    )
    return scanned.filter(alert).select(
        "account_id", "txn_id", "ts", "amount",
        p["id"].alias("small_txn_id"), p["t"].alias("small_ts"), p["amt"].alias("small_amount"),
    )


def strict_alerts(raw: DataFrame, rule: Thresholds = STRICT, stale_deadlines: bool = False,
                  bucket_seconds: float = DEFAULT_TIME_BUCKET_SECONDS) -> DataFrame:
    """Rows flagged by the strict rule: account_id, txn_id, ts, amount."""
    return strict_pairs(raw, rule, stale_deadlines, bucket_seconds).select(
        "account_id", "txn_id", "ts", "amount"
    )
