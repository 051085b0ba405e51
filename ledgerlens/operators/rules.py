"""Alert rules written as keyed functions, one row at a time.

These state machines run on ``keyed_process`` in batch and on the streaming
keyed processor. ``ToggleRule`` with ``cancel_timers=False`` reproduces disarm
timers that are never cancelled: every arming schedules a disarm a timeout
later, and any due disarm resets the flag before a row is judged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import below
from ledgerlens.operators.alerts import DEFAULTS, Thresholds
from ledgerlens.operators.chained import PIECE_SECONDS, ChainedFunction, chained_process
from ledgerlens.operators.keyed_process import Context, KeyedFunction
from ledgerlens.operators.ordered import DEFAULT_TIME_BUCKET_SECONDS, Prefix, running, time_bucket
from ledgerlens.operators.transactions import clean_by_account


def _usable(a) -> bool:
    return a is not None and not (isinstance(a, float) and math.isnan(a))


class ToggleRule(ChainedFunction):
    """Arm on a small row when unarmed; when armed, alert on a large row, disarm.

    With ``cancel_timers`` a disarm leaves no pending deadline and expiry is
    the arming time plus the timeout. Without it every scheduled deadline
    fires, even one set by an earlier arming.
    """

    def __init__(self, rule: Thresholds = DEFAULTS, time_col: str = "ts",
                 cancel_timers: bool = True):
        self.rule = rule
        self.time_col = time_col
        self.cancel = cancel_timers
        self.output_schema = (
            f"account_id BIGINT, txn_id BIGINT, {time_col} TIMESTAMP, amount DOUBLE"
        )

    def process(self, row, ctx: Context) -> Iterable[tuple]:
        amount = row.amount
        if not ctx.state.get("armed"):
            if _usable(amount) and amount <= self.rule.small:
                deadline = ctx.time + self.rule.timeout_us
                ctx.state["armed"] = True
                ctx.state["deadline"] = deadline
                ctx.register_timer(deadline)
            return
        if _usable(amount) and amount >= self.rule.large:
            yield (row.account_id, row.txn_id, getattr(row, self.time_col), amount)
        if self.cancel:
            ctx.delete_timer(ctx.state["deadline"])
        ctx.state["armed"] = False

    def on_timer(self, when: int, ctx: Context) -> Iterable[tuple]:
        ctx.state["armed"] = False
        return ()

    def state_after(self, ctx: Context, boundary: int) -> str:
        # An armed flag always has a timer: the latest, set when it was armed.
        left = [when for when in ctx.pending_timers() if when > boundary]
        armed = ctx.state.get("armed") and ctx.pending_timers()[0] > boundary
        return " ".join(map(str, [int(armed), *left])) if left else ""

    def restore(self, ctx: Context, state: str) -> None:
        armed, *timers = map(int, state.split())
        ctx.state.update(armed=bool(armed), deadline=timers[-1])
        for when in timers:
            ctx.register_timer(when)


def quiet_segments(raw: DataFrame, rule: Thresholds, time_col: str,
                   bucket_seconds: float = DEFAULT_TIME_BUCKET_SECONDS) -> DataFrame:
    """Add ``segment``: where each account's rule state starts afresh.

    A row with no small row (``<= small``) in the timeout before it finds the
    toggle flag unarmed and no disarm timer pending that could still fire,
    cancelled or not: any arming is a small row, and every timer of an
    arming a timeout or more ago has fired. So each run of rows from such a
    row up to the next one is judged independently of what came before; the
    run is named by its first row's time. A busy account is thereby split
    wherever it pauses from small payments, and the pieces go to different
    tasks. ``raw`` is the landed feed: copies of a ``txn_id`` count once and
    rows without an account or ``time_col`` are dropped. Cleaning and both
    bucketed scans share one shuffle of the rows.
    """
    order = [time_col, "txn_id"]
    tm = F.unix_micros(F.col(time_col))
    small_at = F.when(below(F.col("amount"), rule.small, True), tm)
    needed = ["txn_id", "account_id", time_col, "amount"]
    rows = clean_by_account(raw, time_bucket(F.col(time_col), bucket_seconds), time_col, needed)
    r = running(rows, ["account_id"], order, None,
                [Prefix("_prev_small", "max", small_at, inclusive=False)], keep_bucket=True)
    fresh = F.col("_prev_small").isNull() | (tm - F.col("_prev_small") >= F.lit(rule.timeout_us))
    r = r.withColumn("_start", F.when(fresh, tm))
    r = running(r, ["account_id"], order, None, [Prefix("segment", "max", F.col("_start"))])
    return r.drop("_prev_small", "_start")


def toggle_by_row(raw: DataFrame, rule: Thresholds = DEFAULTS, time_col: str = "ts",
                  cancel_timers: bool = True, piece_seconds: float = PIECE_SECONDS) -> DataFrame:
    """Toggle-rule alerts computed by the keyed state machine.

    Rows need an account and ``time_col``; copies of a ``txn_id`` count once.
    Each account is cut at quiet points (see ``quiet_segments``), where the rule
    starts afresh. An account that never pauses from small payments is cut every
    ``piece_seconds`` as well, and the state is handed from piece to piece.
    """
    segments = quiet_segments(raw, rule, time_col)
    fn = ToggleRule(rule, time_col, cancel_timers)
    return chained_process(segments, ["account_id", "segment"], [time_col, "txn_id"], time_col, fn, "segment", piece_seconds)


class StrictRule(KeyedFunction):
    """Alert when the previous row was below ``small`` within the timeout and
    this row is above ``large``; every small row arms."""

    output_schema = "account_id BIGINT, txn_id BIGINT, ts TIMESTAMP, amount DOUBLE"

    def __init__(self, rule: Thresholds = DEFAULTS):
        self.rule = rule

    def process(self, row, ctx: Context) -> Iterable[tuple]:
        amount = row.amount
        prev_small_at = ctx.state.get("small_at")
        if (prev_small_at is not None and ctx.time < prev_small_at + self.rule.timeout_us
                and _usable(amount) and amount > self.rule.large):
            yield (row.account_id, row.txn_id, row.ts, amount)
        small = _usable(amount) and amount < self.rule.small
        ctx.state["small_at"] = ctx.time if small else None


class RunningTotal(KeyedFunction):
    """Each row with the key's usable amount total and row count so far."""

    output_schema = (
        "txn_id BIGINT, account_id BIGINT, ts TIMESTAMP, amount DOUBLE, "
        "running_total DOUBLE, running_count BIGINT"
    )

    def process(self, row, ctx: Context) -> Iterable[tuple]:
        total = ctx.state.get("total", 0.0)
        count = ctx.state.get("count", 0) + 1
        if _usable(row.amount):
            total += row.amount
        ctx.state["total"], ctx.state["count"] = total, count
        yield (row.txn_id, row.account_id, row.ts, row.amount, total, count)


