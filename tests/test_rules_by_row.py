"""The window-function rules equal row-by-row statements of the same rules."""

from __future__ import annotations

import pytest
import rules_by_row as R
from folders import roots

from ledgerlens.plans import transactions as P


@pytest.fixture(scope="module", params=roots("sf0.01", "odd"), ids=lambda r: r.rsplit("/", 1)[-1])
def landed(request, spark):
    root = request.param
    raw = [r.asDict() for r in spark.read.parquet(f"{root}/transactions.parquet").collect()]
    return root, R.clean_rows(raw), R.clean_rows(raw, "arrived_at")


def _ids(df):
    return {r.txn_id for r in df.collect()}


def test_toggle(spark, landed):
    root, per, _ = landed
    assert _ids(P.transaction_alerts(spark, root)) == R.toggle(per)


def test_strict(spark, landed):
    root, per, _ = landed
    assert _ids(P.alerts_strict(spark, root)) == R.strict(per)


def test_strict_stale(spark, landed):
    root, per, _ = landed
    assert _ids(P.alerts_strict_stale_deadlines(spark, root)) == R.strict(per, stale=True)


def test_toggle_stale(spark, landed):
    root, per, _ = landed
    assert _ids(P.alerts_toggle_stale_deadlines(spark, root)) == R.toggle_stale(per)


def test_arrival_rules(spark, landed):
    root, _, per_arrival = landed
    assert _ids(P.transaction_alerts_arrival_time(spark, root)) == R.toggle(per_arrival, "arrived_at")
    assert _ids(P.transaction_alerts_literal(spark, root)) == R.toggle_stale(per_arrival, "arrived_at")


def test_state(spark, landed):
    root, per, _ = landed
    got = {r.account_id: r.armed_txn_id for r in P.alert_rule_state(spark, root).collect()}
    assert got == R.toggle_state(per)
