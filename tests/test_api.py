"""The generic operators on tables other than the landed ones."""

from __future__ import annotations

from folders import roots
from tables import at

from ledgerlens.operators import api
from ledgerlens.plans import records, transactions

ROOT = roots("sf0.01")[0]


def test_running_max_matches_triples_jobs(spark):
    t = spark.read.parquet(f"{ROOT}/triples.parquet").filter("f0 IS NOT NULL AND f2 IS NOT NULL")
    first = api.running_max(t, ["f0"], ["seq"], "f2", carry=["f1"])
    assert sorted(first.collect()) == sorted(records.running_max(spark, ROOT).drop("text").collect())
    best = api.running_max(t, ["f0"], ["seq"], "f2", carry=["f1"], carry_from="max_row")
    assert sorted(best.collect()) == sorted(records.running_max_max_row(spark, ROOT).collect())


def test_running_sum_matches_account_totals(spark):
    clean = transactions.transactions_clean(spark, ROOT)
    got = api.running_sum(clean, ["account_id"], ["ts", "txn_id"], "amount")
    want = {r.txn_id: r.running_total for r in transactions.account_running_total(spark, ROOT).collect()}
    for r in got.collect():
        assert abs((r.running_total or 0.0) - want[r.txn_id]) < 1e-6


def test_alerts_on_another_table(spark):
    rows = [("u1", 1, at(0), 0.5), ("u1", 2, at(10), 600.0), ("u2", 3, at(0), 600.0)]
    df = spark.createDataFrame(rows, "user string, n long, t timestamp, v double")
    df = df.withColumn("acct", api.F.when(df.user == "u1", 1).otherwise(2))
    tx = api.as_transactions(df, account="acct", amount="v", ts="t", seq="n")
    assert [r.txn_id for r in api.alerts_toggle(tx).collect()] == [2]
    assert [r.txn_id for r in api.alerts_strict(tx).collect()] == [2]


def test_tokenizers_and_sums(spark):
    df = spark.createDataFrame([("Alder Birch",), ("alder  x",), (None,), ("   ",)], "value string")
    words = {r.word: r["count"] for r in api.grouped_sum(api.explode_words(df, "value"), ["word"], "count").collect()}
    assert words == {"alder": 2, "birch": 1, "x": 1}
    ws = [r.word for r in api.explode_whitespace(df, "value").collect()]
    assert ws.count("") == 1 and "Alder" in ws and "alder" in ws
    toks = sorted(r.token for r in api.first_token(df, "value").collect())
    assert toks == ["Alder", "alder"]
