"""Stream jobs on small hand-built feeds: out-of-order rows, replays, restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest

from tables import at

from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.streaming import jobs, sinks


class Feed:
    """A landing folder that receives Parquet files one at a time."""

    def __init__(self, spark, name):
        self.spark, self.name = spark, name
        self.dir = tempfile.mkdtemp(prefix=f"feed-{name}-")
        self.landing = f"{self.dir}/landing"
        os.makedirs(self.landing)
        self.n = 0

    def land(self, rows):
        out = f"{self.dir}/scratch{self.n}"
        self.spark.createDataFrame(rows, SCHEMAS[self.name]).coalesce(1).write.parquet(out)
        target = f"{self.landing}/f{self.n:04d}.parquet"
        shutil.move(glob.glob(f"{out}/part-*.parquet")[0], target)
        os.utime(target, (1_600_000_000 + self.n, 1_600_000_000 + self.n))
        self.n += 1


def _tx(txn_id, account, second, amount):
    return (txn_id, account, at(second), amount, at(second) + dt.timedelta(seconds=1))


def test_toggle_stream_out_of_order_with_restart(spark):
    feed = Feed(spark, "transactions")
    out, cp = f"{feed.dir}/alerts", f"{feed.dir}/cp"

    def run():
        sinks.run(jobs.transaction_alerts_stream(spark, feed.landing, out, cp, hold="1 hour",
                                                 max_files_per_trigger=1))

    # Account 1: small at 0 s, large at 10 s, but the large row lands first.
    feed.land([_tx(2, 1, 10, 600.0), _tx(10, 2, 0, 0.5)])
    feed.land([_tx(1, 1, 0, 0.5)])
    run()
    # Account 2's large row after a restart, plus a replay of row 1 and a
    # medium row for account 3 that lands late between its small and large.
    feed.land([_tx(11, 2, 30, 700.0), _tx(1, 1, 0, 0.5), _tx(20, 3, 0, 0.5), _tx(22, 3, 20, 900.0)])
    feed.land([_tx(21, 3, 10, 50.0)])
    # Made-up closing row without an account, an hour later, to pass the hold.
    feed.land([(99, None, at(2 * 3600), None, at(2 * 3600))])
    feed.land([(98, None, at(2 * 3600 + 1), None, at(2 * 3600 + 1))])
    run()
    got = sorted(r.txn_id for r in spark.read.parquet(out).collect())
    assert got == [2, 11]


def test_running_total_stream_keeps_nan_and_null(spark):
    feed = Feed(spark, "transactions")
    out, cp = f"{feed.dir}/totals", f"{feed.dir}/cp"
    feed.land([_tx(1, 7, 0, 5.0), _tx(3, 7, 20, float("nan"))])
    feed.land([_tx(2, 7, 10, None), _tx(4, 7, 30, 1.5)])
    feed.land([(99, None, at(7200), None, at(7200))])
    feed.land([(98, None, at(7201), None, at(7201))])
    sinks.run(jobs.account_running_total_stream(spark, feed.landing, out, cp, hold="1 hour",
                                                max_files_per_trigger=1))
    rows = {r.txn_id: r for r in spark.read.parquet(out).collect()}
    assert [rows[i].running_count for i in (1, 2, 3, 4)] == [1, 2, 3, 4]
    assert [rows[i].running_total for i in (1, 2, 3, 4)] == [5.0, 5.0, 5.0, 6.5]
    assert rows[2].amount is None and rows[3].amount != rows[3].amount


def test_clean_stream_drops_replays_across_batches(spark):
    feed = Feed(spark, "transactions")
    clean, bad, cp = f"{feed.dir}/clean", f"{feed.dir}/bad", f"{feed.dir}/cp"
    feed.land([_tx(1, 1, 0, 1.0), _tx(2, None, 1, 2.0)])
    feed.land([_tx(3, 1, 2, 3.0), _tx(1, 1, 0, 1.0)])
    feed.land([(4, 2, None, 4.0, at(3)), _tx(2, None, 1, 2.0), _tx(5, 2, 4, float("nan"))])
    sinks.run(jobs.transactions_clean_stream(spark, feed.landing, clean, bad, cp,
                                             max_files_per_trigger=1))
    ids = sorted(r.txn_id for r in sinks.read_batches(spark, clean).collect())
    assert ids == [1, 3, 5]
    reasons = {r.txn_id: r.reason for r in sinks.read_batches(spark, bad).collect()}
    assert reasons == {2: "null_account_id", 4: "null_ts"}


def test_upsert_is_idempotent_per_batch(spark):
    feed = Feed(spark, "topic_records")
    totals, cp = f"{feed.dir}/totals", f"{feed.dir}/cp"

    def rec(off, v):
        return (b"k", v, "t", 0, off, at(off), 0)

    feed.land([rec(0, b"get /a"), rec(1, b"put /b")])
    feed.land([rec(2, b"get /c"), rec(1, b"put /b")])
    sinks.run(jobs.first_token_count_upsert(spark, feed.landing, totals, cp,
                                            max_files_per_trigger=1))
    first = {r.token: r.total for r in sinks.latest(spark, totals, ["token"]).collect()}
    assert first == {"get": 2, "put": 1}
    # Forget the last commit, as after a crash between the sink write and the
    # commit: the restart runs that batch again under the same id.
    last = max(int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{totals}/batch=*"))
    os.remove(f"{cp}/commits/{last}")
    os.remove(f"{cp}/commits/.{last}.crc")
    sinks.run(jobs.first_token_count_upsert(spark, feed.landing, totals, cp,
                                            max_files_per_trigger=1))
    again = {r.token: r.total for r in sinks.latest(spark, totals, ["token"]).collect()}
    assert again == first


def test_text_round_trip_keeps_every_line(spark):
    lines = ["", "  ", "a\tb", "x\r", "no break", "repeat", "repeat", "z" * 5000]
    root = tempfile.mkdtemp(prefix="lines-")
    df = spark.createDataFrame([(i, at(i), s) for i, s in enumerate(lines)], SCHEMAS["text_lines"])
    jobs.write_lines(df, "line", f"{root}/text")
    back = jobs.read_lines_stream(spark, f"{root}/text")
    sinks.run(sinks.start(back, f"{root}/cp", path=f"{root}/out"))
    assert sorted(r.value for r in spark.read.parquet(f"{root}/out").collect()) == sorted(lines)


def test_windowed_counts_close_by_watermark_and_drop_late_lines(spark):
    feed = Feed(spark, "text_lines")
    rows, text, cp = f"{feed.dir}/rows", f"{feed.dir}/text", f"{feed.dir}/cp"
    feed.land([(1, at(100), "a"), (2, at(101), "a"), (3, at(101), "b"), (4, at(104), "a")])
    feed.land([(5, at(120), "a")])
    feed.land([(6, at(121), "b")])
    feed.land([(7, at(100), "a")])  # late: its windows closed already
    sinks.run(jobs.windowed_word_count_stream(spark, feed.landing, rows, text, cp,
                                              max_files_per_trigger=1))
    got = {(int((r.window_start - at(0)).total_seconds()), r.word): r["count"]
           for r in sinks.read_batches(spark, rows).collect()}
    a = {96: 1, 97: 2, 98: 2, 99: 2, 100: 3, 101: 2, 102: 1, 103: 1, 104: 1, 116: 1}
    b = {97: 1, 98: 1, 99: 1, 100: 1, 101: 1}
    assert got == {**{(s, "a"): c for s, c in a.items()}, **{(s, "b"): c for s, c in b.items()}}
    lines = {r.value for r in spark.read.text(f"{text}/batch=*").collect()}
    assert "WordWithCount{word='a', count=3}" in lines


def test_copies_are_dropped_in_any_order(spark):
    feed = Feed(spark, "transactions")
    clean, bad, cp = f"{feed.dir}/clean", f"{feed.dir}/bad", f"{feed.dir}/cp"

    def txn(i):
        return (i, 7, at(i), 1.0, at(i))

    feed.land([txn(9), txn(2), txn(9)])
    feed.land([txn(1), txn(2), txn(5)])
    sinks.run(jobs.transactions_clean_stream(spark, feed.landing, clean, bad, cp, max_files_per_trigger=1))
    assert sorted(r.txn_id for r in sinks.read_batches(spark, clean).collect()) == [1, 2, 5, 9]


def test_an_unfinished_stream_is_an_error(spark):
    slow = spark.readStream.format("rate").load()
    query = sinks.start(slow, tempfile.mkdtemp(), foreach_batch=lambda df, i: None, available_now=False)
    with pytest.raises(TimeoutError):
        sinks.run(query, timeout_s=0.5)
    assert not query.isActive


@pytest.mark.parametrize("files", [True, False], ids=["file sink", "batch folders"])
def test_a_new_checkpoint_on_an_existing_table_is_an_error(spark, files):
    feed = Feed(spark, "triples" if files else "transactions")
    out, bad = f"{feed.dir}/out", f"{feed.dir}/bad"
    feed.land([(1, 1, 2, 3)] if files else [_tx(1, 1, 0, 1.0)])

    def run(checkpoint):
        if files:
            sinks.run(jobs.running_max_stream(spark, feed.landing, out, checkpoint))
        else:
            sinks.run(jobs.transactions_clean_stream(spark, feed.landing, out, bad, checkpoint))

    run(f"{feed.dir}/cp")
    run(f"{feed.dir}/cp")
    with pytest.raises(ValueError, match="another checkpoint"):
        run(f"{feed.dir}/other")
    assert spark.read.parquet(out).count() == 1
