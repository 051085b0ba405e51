"""Running values over feeds that land in any order, with restarts and repeated batches."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from compare import spark_rows
from folders import roots

from ledgerlens.plans import records, text, topics
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import jobs, sinks
from ledgerlens.streaming.merging import MergedTable


def land_shuffled(spark, root, name, parts):
    """The rows of a table, dealt over several files without regard to their order."""
    folder = f"{tempfile.mkdtemp(prefix=f'feed-{name}-')}/landing"
    read_table(spark, root, name).repartition(parts, *read_table(spark, root, name).columns[:1]).write.parquet(folder)
    return folder


def run_with_restart(start, folder, checkpoint):
    """Take all files, then take the last batch again, as after a crash before its commit."""
    sinks.run(start())
    last = max(int(os.path.basename(p)) for p in glob.glob(f"{checkpoint}/commits/[0-9]*"))
    assert last >= 2
    os.remove(f"{checkpoint}/commits/{last}")
    os.remove(f"{checkpoint}/commits/.{last}.crc")
    sinks.run(start())


@pytest.mark.parametrize("root", roots("sf0.001", "odd"), ids=os.path.basename)
def test_token_counts_drop_no_record(spark, root):
    folder = land_shuffled(spark, root, "topic_records", 4)
    out, checkpoint = f"{folder}-tokens", f"{folder}-checkpoint"
    handed = []
    run_with_restart(
        lambda: jobs.first_token_running_count_stream(
            spark, folder, out, checkpoint, sink=lambda batch, i: handed.append(i), max_files_per_trigger=1),
        folder, checkpoint,
    )
    assert handed == [*range(max(handed) + 1), max(handed)]
    want = sorted(spark_rows(topics.first_token_running_count(spark, root)))
    assert sorted(spark_rows(jobs.running_token_counts(spark, out))) == want
    table = jobs.token_table(out)
    buckets = [r[0] for r in table._stored(spark).select("_bucket").distinct().orderBy("_bucket").collect()]
    middle = table.running(spark, buckets[len(buckets) // 3], buckets[len(buckets) // 2])
    some = spark_rows(middle.select("topic", "partition", "offset", "token", "count"))
    assert some and set(some) < set(want)


@pytest.mark.parametrize("root", roots("sf0.001", "odd"), ids=os.path.basename)
def test_running_maxima_follow_late_rows(spark, root):
    folder = land_shuffled(spark, root, "triples", 4)
    out, checkpoint = f"{folder}-maxima", f"{folder}-checkpoint"
    run_with_restart(lambda: jobs.running_max_stream(spark, folder, out, checkpoint, max_files_per_trigger=1), folder, checkpoint)
    want = records.running_max(spark, root).select("seq", "f0", "f1", "f2")
    assert sorted(spark_rows(jobs.running_max_rows(spark, out)), key=str) == sorted(spark_rows(want), key=str)


@pytest.mark.parametrize("root", roots("sf0.001", "odd"), ids=os.path.basename)
def test_window_corrections_do_not_depend_on_batches(spark, root):
    folder = land_shuffled(spark, root, "text_lines", 4)
    out, checkpoint = f"{folder}-lines", f"{folder}-checkpoint"
    run_with_restart(lambda: jobs.word_count_corrections_stream(spark, folder, out, checkpoint, max_files_per_trigger=1), folder, checkpoint)
    assert sorted(spark_rows(jobs.sliding_word_counts_so_far(spark, out))) == sorted(spark_rows(text.sliding_word_count_corrections(spark, root)))


def files_under(path):
    return [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]


@pytest.mark.parametrize("root", roots("odd"), ids=os.path.basename)
def test_readers_see_each_row_once_while_batches_merge(spark, root, monkeypatch):
    rows = read_table(spark, root, "transactions")
    parts = rows.randomSplit([1.0] * 7, seed=4)
    want = sorted(spark_rows(rows), key=str)
    table = MergedTable(f"{tempfile.mkdtemp(prefix='merged-')}/feed", SCHEMAS["transactions"])
    for i, part in enumerate(parts[:4]):
        table.land(part, i)
    before = table.read(spark)
    n = before.count()
    with monkeypatch.context() as stopped:  # a merge that ends before its list is written
        stopped.setattr(spark, "createDataFrame", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(spark)
    assert table.read(spark).count() == n
    table.merge(spark)
    assert before.count() == table.read(spark).count() == n
    table.land(parts[2], 2)  # delivered again after it was merged
    assert table.read(spark).count() == n
    for i, part in enumerate(parts[4:], start=4):
        table.land(part, i)
        table.merge(spark)
    assert sorted(spark_rows(table.read(spark)), key=str) == want
    assert len(table.remove_merged(spark)) >= 7
    assert sorted(spark_rows(table.read(spark)), key=str) == want
    assert len(files_under(f"{table.path}/batches")) == 0 and len(files_under(f"{table.path}/segments")) <= 4


def test_a_running_feed_is_merged_as_it_lands(spark):
    root = roots("sf0.001")[0]
    folder = land_shuffled(spark, root, "transactions", 5)
    table = MergedTable(f"{folder}-merged", SCHEMAS["transactions"])
    run_with_restart(
        lambda: jobs.landed_transactions_stream(spark, folder, table, f"{folder}-checkpoint", merge_every=2, max_files_per_trigger=1),
        folder, f"{folder}-checkpoint",
    )
    want = spark_rows(read_table(spark, root, "transactions"))
    assert sorted(spark_rows(table.read(spark)), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("root", roots("sf0.001", "odd"), ids=os.path.basename)
def test_latest_values_ignore_late_records(spark, root):
    folder = land_shuffled(spark, root, "topic_records", 4)
    out, checkpoint = f"{folder}-latest", f"{folder}-checkpoint"
    run_with_restart(lambda: jobs.topic_latest_values_stream(spark, folder, out, checkpoint, max_files_per_trigger=1), folder, checkpoint)
    newest = {}
    for r in read_table(spark, root, "topic_records").where("key IS NOT NULL").collect():
        key, place = (r.topic, bytes(r.key).decode(errors="replace")), (r.timestamp, r.partition, r.offset)
        if key not in newest or place > newest[key][0]:
            newest[key] = place, None if r.value is None else bytes(r.value).decode(errors="replace")
    want = {key: (value, *place) for key, (place, value) in newest.items() if value is not None}
    got = {(r.topic, r.key): (r.value, r.timestamp, r.partition, r.offset) for r in jobs.latest_values(spark, out).collect()}
    assert got == want
