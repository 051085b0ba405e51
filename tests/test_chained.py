"""Alert rules on accounts that never pause from small payments, against the rules stated row by row.

All payments are made up.
"""

from __future__ import annotations

import random

import pytest
import rules_by_row as R
from tables import at

from ledgerlens.operators.rules import toggle_by_row
from ledgerlens.sources.schemas import SCHEMAS


def busy_payments():
    rng = random.Random(8)
    rows, txn = [], 0
    for account, gap in ((1, None), (2, 7.0), (3, 20.0), (4, 45.0), (5, 59.0)):
        t = 0.0
        while t < 4 * 3600:
            amount = rng.choice([0.5, 0.5, 0.5, 1.0, 800.0]) if account == 1 or rng.random() < 0.2 else 0.75
            rows.append((txn, account, at(t), amount, at(t)))
            txn += 1
            t += gap or rng.choice([1, 3, 8, 20, 30])
    return rows + [(txn, 6, at(5), 0.5, at(5)), (txn + 1, 6, at(9), 900.0, at(9)), (txn + 2, 6, at(9000), 900.0, at(9000))]


@pytest.mark.parametrize("cancel", [False, True])
@pytest.mark.parametrize("piece_seconds", [600, 130])
def test_busy_accounts_are_cut_without_changing_alerts(spark, cancel, piece_seconds):
    rows = busy_payments()
    raw = spark.createDataFrame(rows, SCHEMAS["transactions"]).repartition(4)
    per = R.clean_rows([r.asDict() for r in raw.collect()])
    got = [r.txn_id for r in toggle_by_row(raw, cancel_timers=cancel, piece_seconds=piece_seconds).collect()]
    want = R.toggle(per) if cancel else R.toggle_stale(per)
    assert len(got) > 100 and sorted(got) == sorted(want)
