"""Alerts raised or withdrawn by late rows, on busy accounts and for rows that arrive out of order."""

from __future__ import annotations

import random
import tempfile

import duckdb
import pytest
from compare import assert_same
from folders import roots
from pyspark.sql import functions as F

from ledgerlens.operators.revisions import alert_changes, pieces
from ledgerlens.plans import reviews, transactions

DAY = 86_400
SCHEMA = "txn_id long, account_id long, ts_s double, amount double, arrived_s double"


def busy_feed(spark, early: bool):
    """Made up for the test: two accounts that pay every few seconds around two midnights, some rows late or early."""
    draw, rows = random.Random(7), []
    for n in range(3000):
        ts = DAY * (1 + n % 2) - 3000 + n // 2 * 4 + draw.choice([0, 0, 1, 30])
        delay = draw.choice([1] * 17 + [DAY, 2 * DAY, -DAY if early else 2])
        rows.append((n, draw.choice([1, 1, 2]), float(ts), draw.choice([0.5, 1.0, 20.0, 500.0, None, float("nan")]), float(ts + delay)))
    feed = spark.createDataFrame(rows + rows[::50], SCHEMA)
    return feed.select("txn_id", "account_id", F.timestamp_seconds("ts_s").alias("ts"), "amount", F.timestamp_seconds("arrived_s").alias("arrived_at"))


@pytest.mark.parametrize("early", [False, True])
def test_busy_accounts_equal_judging_all_rows_every_day(spark, early):
    path = f"{tempfile.mkdtemp(prefix='feed-')}/transactions.parquet"
    busy_feed(spark, early).write.parquet(path)
    feed = spark.read.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW transactions AS SELECT * FROM read_parquet('{path}/*.parquet')")
    changes = alert_changes(feed)
    assert assert_same(changes, con, reviews.ALERT_CHANGE_LOG_SQL) > 50
    assert changes.where("change = 'withdrawn'").count() > 5
    if not early:
        assert pieces(feed).groupBy("piece").count().agg(F.max("count")).first()[0] < 100


def test_no_rows(spark):
    assert alert_changes(busy_feed(spark, False).limit(0)).count() == 0


def test_the_log_ends_at_the_current_alerts_and_a_repeated_run_adds_nothing(spark):
    root = roots("odd", "sf0.01")[0]
    log = f"{tempfile.mkdtemp(prefix='log-')}/changes"
    first = reviews.log_alert_changes(spark, root, log).count()
    again = reviews.log_alert_changes(spark, root, log)
    assert first == again.count() > 0
    net = again.groupBy("txn_id").agg(F.sum(F.when(F.col("change") == "raised", 1).otherwise(-1)).alias("n"))
    assert {tuple(r) for r in net.where("n <> 0").collect()} == {
        (r.txn_id, 1) for r in transactions.transaction_alerts(spark, root).select("txn_id").collect()
    }
