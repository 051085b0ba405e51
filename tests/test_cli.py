"""The command-line runner writes each job's result where asked."""

from __future__ import annotations

import tempfile

from folders import roots

from ledgerlens.__main__ import main
from ledgerlens.plans import records, transactions

ROOT = roots("sf0.01")[0]


def test_append_merge_text_and_loaders(spark):
    out = tempfile.mkdtemp(prefix="cli-")
    alerts = transactions.transaction_alerts(spark, ROOT).count()
    for _ in range(2):
        main(["transaction_alerts", "--root", ROOT, "--out", f"{out}/alerts", "--mode", "append"])
        main(["transactions_clean", "--root", ROOT, "--out", f"{out}/clean", "--merge-key", "txn_id"])
        main(["load_clean_tables", "--root", ROOT, "--out", f"{out}/c2", "--quarantine", f"{out}/q2"])
    assert spark.read.parquet(f"{out}/alerts").count() == 2 * alerts
    clean = transactions.transactions_clean(spark, ROOT).count()
    assert spark.read.parquet(f"{out}/clean").count() == clean
    assert spark.read.parquet(f"{out}/c2").count() == clean
    main(["adults", "--root", ROOT, "--out", f"{out}/adults", "--text"])
    lines = sorted(r.value for r in spark.read.text(f"{out}/adults").collect())
    assert lines == sorted(r.text for r in records.adults(spark, ROOT).collect())


def test_alert_changes_are_merged_by_run_and_transaction(spark):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/changes"
    sizes = []
    for _ in range(2):
        main(["alert_change_log", "--root", roots("sf0.001")[0], "--out", out, "--merge-key", "run_at,txn_id"])
        sizes.append(spark.read.parquet(out).count())
    assert sizes[0] == sizes[1] > 0
