"""The toggle alert rule under many settings at once.

Choosing thresholds, or a watermark delay, means judging the same transactions
again and again. Here all settings are judged in one ordered scan of each account
after one shuffle: a row is armed under a setting if the number of kept rows since
the last unlinked one is odd (see ``ledgerlens.operators.alerts``), so a setting
costs a few more columns in the windows, not another pass over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import above, below
from ledgerlens.operators.alerts import DEFAULTS, Thresholds
from ledgerlens.operators.ordered import Prefix, running, time_bucket
from ledgerlens.operators.transactions import clean_by_account


@dataclass(frozen=True)
class Setting:
    """Thresholds, and a boolean column naming the rows that the rule gets to see (all without one)."""

    rule: Thresholds = DEFAULTS
    kept: str | None = None


def alerts_under(raw: DataFrame, settings: Sequence[Setting], columns: Sequence[str] = ()) -> DataFrame:
    """Clean transactions with ``alerts``, an array of whether each setting flags the row.

    ``raw`` is the landed feed: copies of a ``txn_id`` count once, rows without an
    account or ``ts`` are ignored. The result has txn_id, account_id, ts, amount,
    ``columns`` and ``alerts``.
    """
    kept_by = list(dict.fromkeys(s.kept for s in settings))
    arming = list(dict.fromkeys((s.kept, s.rule.small, s.rule.timeout_us) for s in settings))
    basic = ["txn_id", "account_id", "ts", "amount", *columns]
    flags = [k for k in kept_by if k and k not in basic]
    rows = clean_by_account(raw, time_bucket(F.col("ts")), "ts", [*basic, *flags])
    order = ["ts", "txn_id"]
    row = F.struct("ts", "txn_id", "amount")

    def kept(name: str | None, value):
        return F.when(F.col(name), value) if name else value

    before = [Prefix(f"_before{i}", "max", kept(k, row), inclusive=False) for i, k in enumerate(kept_by)]
    places = [Prefix(f"_place{i}", "count", kept(k, F.lit(1))) for i, k in enumerate(kept_by)]
    rows = running(rows, ["account_id"], order, None, [*before, *places], keep_bucket=True)

    heads = []
    for j, (k, small, timeout_us) in enumerate(arming):
        i = kept_by.index(k)
        previous = F.col(f"_before{i}")
        linked = below(previous["amount"], small, True) & (
            F.unix_micros("ts") < F.unix_micros(previous["ts"]) + F.lit(timeout_us)
        )
        heads.append(Prefix(f"_head{j}", "max", kept(k, F.when(~F.coalesce(linked, F.lit(False)), F.col(f"_place{i}")))))
    rows = running(rows, ["account_id"], order, None, heads)

    alerts = []
    for s in settings:
        i, j = kept_by.index(s.kept), arming.index((s.kept, s.rule.small, s.rule.timeout_us))
        armed = F.pmod(F.col(f"_place{i}") - F.col(f"_head{j}"), F.lit(2)) == 1
        seen = F.col(s.kept) if s.kept else F.lit(True)
        alerts.append(F.coalesce(seen & armed & above(F.col("amount"), s.rule.large, True), F.lit(False)))
    return rows.select(*basic, F.array(*alerts).alias("alerts"))
