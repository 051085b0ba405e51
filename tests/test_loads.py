"""Loading jobs merge by key, so running them again adds nothing."""

from __future__ import annotations

import tempfile

from folders import roots

from ledgerlens.plans import records, transactions

ROOT = roots("odd", "sf0.01")[0]


def test_clean_and_quarantine_tables_are_idempotent(spark):
    out = tempfile.mkdtemp(prefix="load-")
    for _ in range(2):
        transactions.load_clean_tables(spark, ROOT, f"{out}/clean", f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean")
    assert clean.count() == clean.select("txn_id").distinct().count()
    assert clean.count() == transactions.transactions_clean(spark, ROOT).count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert sorted(q.collect()) == sorted(transactions.transactions_quarantine(spark, ROOT).collect())


def test_item_feed_split(spark):
    out = tempfile.mkdtemp(prefix="items-")
    for _ in range(2):
        records.split_item_feed(spark, ROOT, f"{out}/valid", f"{out}/quarantine")
    valid = spark.read.parquet(f"{out}/valid")
    bad = spark.read.parquet(f"{out}/quarantine")
    feed = spark.read.parquet(f"{ROOT}/item_feed.parquet")
    assert valid.count() + bad.count() == feed.count()
    assert sorted(bad.collect()) == sorted(records.item_feed_validate(spark, ROOT).collect())
