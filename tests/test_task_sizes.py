"""The rows of a task stay bounded as tables grow."""

from __future__ import annotations

from tables import at

from ledgerlens.operators import alerts, ordered
from ledgerlens.operators.windows import window_measures
from ledgerlens.sources.schemas import SCHEMAS


def _transactions(spark, n):
    return spark.createDataFrame([(i, i % 7, at(i), 5.0, at(i)) for i in range(n)], SCHEMAS["transactions"])


def test_strict_alerts_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    assert alerts.strict_alerts(_transactions(spark, 400)).rdd.getNumPartitions() >= 40


def test_sliding_windows_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 50)
    counts = window_measures(_transactions(spark, 400), "ts", "5 seconds", "1 second", ["account_id"], {"n": ("count", None)})
    assert counts.rdd.getNumPartitions() >= 40
    assert counts.groupBy().sum("n").first()[0] == 5 * 400
