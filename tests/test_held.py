"""Rows held until the watermark passes them are judged once, with what earlier batches left."""

from __future__ import annotations

import pytest
from tables import at
from test_landed import run_with_restart
from test_streaming import Feed, _tx

from ledgerlens.streaming import jobs, sinks


@pytest.mark.parametrize("job, columns, want", [
    (jobs.transaction_alerts_stream, ["txn_id"], [(2,)]),
    (jobs.alerts_strict_stream, ["txn_id"], [(2,)]),
    (jobs.account_running_total_stream, ["txn_id", "running_total", "running_count"], [(1, 0.5, 1), (2, 600.5, 2), (3, 9.0, 1)]),
], ids=["toggle", "strict", "totals"])
def test_an_account_is_followed_from_batch_to_batch(spark, job, columns, want):
    feed = Feed(spark, "transactions")
    out, checkpoint = f"{feed.dir}/out", f"{feed.dir}/cp"
    # Made-up rows without an account advance the watermark: to 30 s, then past the rest.
    feed.land([_tx(1, 1, 0, 0.5)])
    feed.land([_tx(2, 1, 40, 600.0), (98, None, at(3630), None, at(3630))])
    feed.land([_tx(1, 1, 0, 0.5), _tx(3, 2, 50, 9.0), (99, None, at(7200), None, at(7200))])
    run_with_restart(lambda: job(spark, feed.landing, out, checkpoint, hold="1 hour", max_files_per_trigger=1), feed.landing, checkpoint)
    rows = sinks.read_batches(spark, out)
    assert sorted(map(tuple, rows.select(*columns).collect())) == want
