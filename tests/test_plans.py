"""Physical plans: JVM-side jobs, no single-partition exchange, one row shuffle."""

from __future__ import annotations

import re

import pytest
from folders import roots

from ledgerlens.plans import records, text, topics, transactions

ROOT = roots("sf0.01")[0]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

JVM_JOBS = {
    "alerts_strict": transactions.alerts_strict,
    "alerts_strict_stale_deadlines": transactions.alerts_strict_stale_deadlines,
    "transaction_alerts": transactions.transaction_alerts,
    "account_running_total": transactions.account_running_total,
    "account_running_max": transactions.account_running_max,
    "word_count": text.word_count,
    "whitespace_word_count": text.whitespace_word_count,
    "sliding_word_count": text.sliding_word_count,
    "running_word_count": text.running_word_count,
    "first_tokens": topics.first_tokens,
    "running_max": records.running_max,
    "adults": records.adults,
}


def _plan(spark, df) -> str:
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("name", sorted(JVM_JOBS))
def test_no_python_and_no_single_partition(spark, name):
    plan = _plan(spark, JVM_JOBS[name](spark, ROOT))
    assert not any(p in plan for p in PYTHON_NODES), plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["transaction_alerts", "account_running_total", "running_word_count"])
def test_rows_are_shuffled_once(spark, name):
    plan = _plan(spark, JVM_JOBS[name](spark, ROOT))
    row_exchanges = re.findall(r"Exchange hashpartitioning\([^)]*_bucket", plan)
    fresh = [line for line in plan.splitlines()
             if "Exchange hashpartitioning" in line and "_bucket" in line and "Reused" not in line]
    assert len(row_exchanges) >= 1 and len(fresh) == 1, plan
    assert "ReusedExchange" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(spark, transactions.transaction_alerts(spark, ROOT))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("arrived_at" not in s for s in schemas)
    plan = _plan(spark, records.adults(spark, ROOT))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,18)]" in plan
