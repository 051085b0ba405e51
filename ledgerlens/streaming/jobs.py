"""Structured Streaming jobs over landed feeds.

Every job reads a folder of Parquet files as a stream with the table's
declared schema, keeps its progress and state in ``checkpoint``, and writes
through an exactly-once sink, so it can be stopped and restarted at any
micro-batch boundary without losing or repeating output. Each function starts
the query and returns it; ``sinks.run`` waits for an ``availableNow`` run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.session import ensure_state_store
from ledgerlens.functions.amounts import below, usable
from ledgerlens.functions.render import word_with_count_text
from ledgerlens.functions.text import first_token, only_spaces, utf8_text, words, ws_tokens
from ledgerlens.operators.alerts import DEFAULTS, Thresholds, annotate
from ledgerlens.operators.ordered import Prefix, range_bucket, running, time_bucket
from ledgerlens.plans.records import SEQ_BUCKET, adults_of, generate_items
from ledgerlens.plans.text import LINE_BUCKET, window_corrections
from ledgerlens.plans.topics import decode, tokens
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import read_table_stream
from ledgerlens.streaming import sinks
from ledgerlens.streaming.held import HeldRows
from ledgerlens.streaming.landed import LandedRows, RunningTable
from ledgerlens.streaming.merging import MergedTable

# Rows of the transaction feed can land up to two days after their event time.
TRANSACTION_HOLD = "2 days"


# Replays -------------------------------------------------------------------

def distinct_records(stream: DataFrame) -> DataFrame:
    """First delivery of every (topic, partition, offset) in a topic stream, in any order."""
    ensure_state_store(stream.sparkSession)
    return stream.dropDuplicates(["topic", "partition", "offset"])


# Transactions --------------------------------------------------------------

def transactions_clean_stream(
    spark: SparkSession, source: str, clean_table: str, quarantine_table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the clean and quarantine tables from the landed feed.

    Both are ``LandedRows`` by ``txn_id``, the second with the ``reason``;
    ``transaction_table(path).rows(spark)`` reads the clean one.
    """
    clean, rejected = transaction_table(clean_table), transaction_table(quarantine_table, [REASON])
    reason = F.when(F.col("account_id").isNull(), F.lit("null_account_id")).otherwise(F.lit("null_ts"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = F.col("account_id").isNotNull() & F.col("ts").isNotNull()
        clean.merge(batch.where(ok), batch_id)
        rejected.merge(batch.where(~ok).withColumn("reason", reason), batch_id)
        batch.unpersist()

    return sinks.start(read_table_stream(spark, source, "transactions", max_files_per_trigger), checkpoint,
                       foreach_batch=commit, tables=[clean_table, quarantine_table])


REASON = T.StructField("reason", T.StringType())


def transaction_table(path: str, more: Sequence[T.StructField] = ()) -> LandedRows:
    """Transactions landed once per ``txn_id``, filed by ranges of it, with ``more`` columns."""
    schema = T.StructType([*SCHEMAS["transactions"].fields, *more])
    return LandedRows(path, schema, ["txn_id"], range_bucket(F.col("txn_id")), buckets_per_range=64)


def _held_transactions(table: str, hold: str) -> HeldRows:
    """The rows behind ``table`` by ``txn_id``, filed by days."""
    return HeldRows(f"{table.rstrip('/')}-held", SCHEMAS["transactions"], ["txn_id"], time_bucket(F.col("ts")), buckets_per_range=144,
                    time_col="ts", hold=hold)


HAS_ACCOUNT = "account_id IS NOT NULL AND ts IS NOT NULL"


def _alert_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, rule: Thresholds, hold: str,
    max_files: int | None, alert: Column, arming: Column,
) -> StreamingQuery:
    """Append rows flagged ``alert`` by ``annotate`` to ``table`` once they are final.

    An account's last row is carried over to the next batch if it is ``arming`` and
    its timeout isn't over yet. Nothing else of an account's past bears on its later rows.
    """
    held, carried = _held_transactions(table, hold), f"{table.rstrip('/')}-armed"

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows, until = held.release(batch, batch_id, HAS_ACCOUNT)
        if batch_id:
            rows = rows.union(batch.sparkSession.read.schema(held.schema).parquet(sinks.batch_path(carried, batch_id - 1)))
        open_ = F.col("is_last") & arming & (F.unix_micros("ts") + F.lit(rule.timeout_us) > F.unix_micros(until))
        judged = annotate(rows, rule).withColumns({"_alert": alert, "_open": open_}).where("_alert OR _open").persist()
        sinks.write_batch(judged.where("_alert").select("account_id", "txn_id", "ts", "amount"), table, batch_id)
        sinks.write_batch(judged.where("_open").select(*held.schema.names), carried, batch_id)
        judged.unpersist()
        batch.unpersist()

    return sinks.start(read_table_stream(spark, source, "transactions", max_files), checkpoint,
                       foreach_batch=commit, tables=[table, held.path, carried])


def transaction_alerts_stream(
    spark: SparkSession, source: str, alerts_table: str, checkpoint: str,
    rule: Thresholds = DEFAULTS, hold: str = TRANSACTION_HOLD,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Toggle-rule alerts, appended to ``alerts_table`` once final; ``sinks.read_batches`` reads them."""
    return _alert_stream(spark, source, alerts_table, checkpoint, rule, hold, max_files_per_trigger,
                         alert=F.col("toggle_alert"), arming=F.col("arms"))


def alerts_strict_stream(
    spark: SparkSession, source: str, alerts_table: str, checkpoint: str,
    rule: Thresholds = DEFAULTS, hold: str = TRANSACTION_HOLD,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Strict-rule alerts, appended to ``alerts_table`` once final; ``sinks.read_batches`` reads them."""
    return _alert_stream(spark, source, alerts_table, checkpoint, rule, hold, max_files_per_trigger,
                         alert=F.col("strict_alert"), arming=below(F.col("amount"), rule.small, False))


def account_running_total_stream(
    spark: SparkSession, source: str, out_table: str, checkpoint: str,
    hold: str = TRANSACTION_HOLD, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Each transaction with its account's running total, once final; ``sinks.read_batches`` reads them.

    The totals that a batch leaves are upserted into a table of their own, one row per
    account it saw. They come first in the next batch's scan.
    """
    held, totals = _held_transactions(out_table, hold), f"{out_table.rstrip('/')}-accounts"
    so_far = ["running_total", "running_count"]
    columns = ["txn_id", "account_id", "ts", "amount"]

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows, _ = held.release(batch, batch_id, HAS_ACCOUNT)
        rows = rows.select(*columns, F.coalesce(usable(F.col("amount")), F.lit(0.0)).alias("_sum"), F.lit(1).cast("bigint").alias("_n"), F.lit(True).alias("_new"))
        if batch_id:
            last = sinks.latest(batch.sparkSession, totals, ["account_id"], before=batch_id)
            rows = rows.union(last.select("txn_id", "account_id", "ts", F.lit(None).cast("double"), *so_far, F.lit(False)))
        sums = [Prefix("running_total", "sum", F.col("_sum")), Prefix("running_count", "sum", F.col("_n"))]
        out = running(rows, ["account_id"], ["ts", "txn_id"], time_bucket(F.col("ts")), sums).where("_new").select(*columns, *so_far)
        sinks.write_batch(out, out_table, batch_id)
        written = batch.sparkSession.read.schema(out.schema).parquet(sinks.batch_path(out_table, batch_id))
        newest = F.max(F.struct("ts", "txn_id", *so_far)).alias("last")
        sinks.write_batch(written.groupBy("account_id").agg(newest).select("account_id", "last.*"), totals, batch_id)
        batch.unpersist()

    return sinks.start(read_table_stream(spark, source, "transactions", max_files_per_trigger), checkpoint,
                       foreach_batch=commit, tables=[out_table, held.path, totals])


def landed_transactions_stream(
    spark: SparkSession, source: str, table: MergedTable, checkpoint: str, merge_every: int = 16,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land the feed as it comes and merge its small batches from time to time."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        table.land(batch, batch_id)
        if (batch_id + 1) % merge_every == 0:
            table.merge(spark)

    s = read_table_stream(spark, source, "transactions", max_files_per_trigger)
    return sinks.start(s, checkpoint, foreach_batch=commit, tables=[table.path])


# Triples, people, text -------------------------------------------------------

def running_max_stream(
    spark: SparkSession, source: str, out_table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land counted triples in ``out_table``, a ``RunningTable`` of their maxima, in any order.

    ``running_max_table(out_table).running(spark)`` reads every triple with the
    maximum so far; see ``running_max_rows`` for the columns of the batch job.
    """
    table = running_max_table(out_table)
    s = read_table_stream(spark, source, "triples", max_files_per_trigger)
    s = s.filter(F.col("f0").isNotNull() & F.col("f2").isNotNull())
    return sinks.start(s, checkpoint, foreach_batch=table.merge, tables=[out_table])


def running_max_table(path: str) -> RunningTable:
    return RunningTable(
        path, SCHEMAS["triples"], ["seq"], range_bucket(F.col("seq"), SEQ_BUCKET), keys=["f0"], order=["seq"],
        prefixes=[Prefix("max_f2", "max", F.col("f2")), Prefix("first_row", "min", F.struct("seq", "f1"))],
    )


def running_max_rows(spark: SparkSession, table: str) -> DataFrame:
    """Every landed triple with its key's first ``f1`` and largest ``f2`` so far."""
    r = running_max_table(table).running(spark)
    return r.select("seq", "f0", F.col("first_row.f1").alias("f1"), F.col("max_f2").alias("f2"))


def adults_stream(
    spark: SparkSession, source: str, rows_table: str, text_folder: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """People aged 18 or more, as rows and as Person text lines."""
    s = adults_of(read_table_stream(spark, source, "people", max_files_per_trigger))

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sinks.write_batch(batch, rows_table, batch_id)
        sinks.write_batch(batch.select("text"), text_folder, batch_id, fmt="text")
        batch.unpersist()

    return sinks.start(s, checkpoint, foreach_batch=commit, tables=[rows_table, text_folder])


def word_count_stream(
    spark: SparkSession, source: str, counts_table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running word totals, upserted into ``counts_table`` each micro-batch."""
    s = read_table_stream(spark, source, "text_lines", max_files_per_trigger)
    counts = s.select(F.explode(words(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, counts_table, batch_id)

    return sinks.start(counts, checkpoint, foreach_batch=commit, tables=[counts_table], output_mode="update")


def read_lines_stream(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Text files of a folder as a stream of lines split on ``line_sep`` only."""
    return spark.readStream.option("lineSep", line_sep).option("wholetext", "false").text(folder)


def write_lines(df: DataFrame, column: str, folder: str) -> None:
    """Write one column as UTF-8 text files, one LF-terminated line per row."""
    df.select(F.col(column).alias("value")).write.option("lineSep", "\n").mode(
        "errorifexists"
    ).text(folder)


def windowed_word_count_stream(
    spark: SparkSession, source: str, rows_table: str, text_folder: str, checkpoint: str,
    size: str = "5 seconds", slide: str | None = "1 second", delay: str = "0 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Whitespace-token counts per window of arrival time, emitted once closed.

    The watermark trails the newest ``received_at`` by ``delay``; a window is
    written when the watermark passes its end, and lines arriving after that
    are dropped. Rows go to ``rows_table``; ``WordWithCount`` lines to
    ``text_folder``.
    """
    s = read_table_stream(spark, source, "text_lines", max_files_per_trigger)
    s = s.withWatermark("received_at", delay)
    toks = s.select("received_at", F.explode(ws_tokens(F.col("line"))).alias("word"))
    win = F.window("received_at", size, slide) if slide else F.window("received_at", size)
    counts = toks.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sinks.write_batch(batch, rows_table, batch_id)
        sinks.write_batch(
            batch.select(word_with_count_text(F.col("word"), F.col("count"))), text_folder,
            batch_id, fmt="text",
        )
        batch.unpersist()

    return sinks.start(counts, checkpoint, foreach_batch=commit, tables=[rows_table, text_folder], output_mode="append")


def word_count_corrections_stream(
    spark: SparkSession, source: str, lines_table: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land arriving lines with the latest arrival time so far, losing none.

    ``sliding_word_counts_so_far`` reads from them what each window had when it
    closed and what late lines add to it, whatever the micro-batches were.
    """
    s = read_table_stream(spark, source, "text_lines", max_files_per_trigger)
    return sinks.start(s, checkpoint, foreach_batch=line_table(lines_table).merge, tables=[lines_table])


def line_table(path: str) -> RunningTable:
    return RunningTable(
        path, SCHEMAS["text_lines"], ["line_no"], range_bucket(F.col("line_no"), LINE_BUCKET), order=["line_no"],
        prefixes=[Prefix("newest", "max", F.col("received_at"))],
    )


def sliding_word_counts_so_far(spark: SparkSession, lines_table: str) -> DataFrame:
    """Published and late counts per sliding window and word, over the lines landed so far."""
    return window_corrections(line_table(lines_table).running(spark))


# Topics ----------------------------------------------------------------------

def topic_decode_stream(
    spark: SparkSession, source: str, out_table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Every record once, key and value decoded to text."""
    s = distinct_records(read_table_stream(spark, source, "topic_records", max_files_per_trigger))
    return sinks.start(decode(s), checkpoint, path=out_table)


def topic_latest_values_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the latest record of each topic and producer key, whatever order records come in.

    The state holds one record per key, tombstones included, so a late record
    neither replaces a later one nor revives a removed key. ``latest_values`` reads
    the keys that are left. Copies of a record change nothing.
    """
    ensure_state_store(spark)
    s = decode(read_table_stream(spark, source, "topic_records", max_files_per_trigger)).where("key IS NOT NULL")
    newest = F.max(F.struct("timestamp", "partition", "offset", "value")).alias("record")

    def commit(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, table, batch_id)

    return sinks.start(s.groupBy("topic", "key").agg(newest), checkpoint, foreach_batch=commit, tables=[table], output_mode="update")


def latest_values(spark: SparkSession, table: str) -> DataFrame:
    """Each topic's keys with the value and place of their latest record, without removed keys."""
    return sinks.latest(spark, table, ["topic", "key"]).where("record.value IS NOT NULL").select(
        "topic", "key", "record.value", "record.partition", "record.offset", "record.timestamp"
    )


def first_token_count_upsert(
    spark: SparkSession, source: str, totals_table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each first token's total in an upserted table, batch by batch.

    Totals live in the state store (one number per token), so a batch never
    rereads earlier output. Each batch writes the new totals of the tokens it
    saw as batch ``n``; a rerun of ``n`` overwrites the same folder, so the
    table never double-counts. ``sinks.latest`` reads the table.
    """
    s = distinct_records(read_table_stream(spark, source, "topic_records", max_files_per_trigger))
    totals = tokens(s).groupBy("token").agg(F.count(F.lit(1)).alias("total"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, totals_table, batch_id)

    return sinks.start(totals, checkpoint, foreach_batch=commit, tables=[totals_table], output_mode="update")


def tumbling_first_token_count_stream(
    spark: SparkSession, source: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
    size: str = "1 minute", delay: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """First-token counts per window of record time, handed to ``sink``.

    Without ``delay`` no record is dropped: every micro-batch hands over the
    updated counts of the windows it touched (update mode), so the latest row
    per (window, token) is the count. With ``delay`` each window is handed
    over once, after the watermark passes its end, and later records are
    dropped.
    """
    s = distinct_records(read_table_stream(spark, source, "topic_records", max_files_per_trigger))
    if delay is not None:
        s = s.withWatermark("timestamp", delay)
    t = tokens(s)
    counts = t.groupBy(F.window("timestamp", size).alias("w"), "token").agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "token", "count")
    mode = "append" if delay is not None else "update"
    return sinks.start(counts, checkpoint, foreach_batch=sink, output_mode=mode)


def first_token_running_count_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land usable records with their first token in ``table``, to be counted per token in time order.

    No record is dropped, however late: it adds to one bucket of time, and counts
    after it follow (see ``RunningTable``). ``running_token_counts`` reads them.
    ``sink`` receives each micro-batch's tokens with its id once they have landed,
    and again if the batch is repeated, so it must be idempotent on the id.
    """
    landed = token_table(table)

    def commit(batch: DataFrame, batch_id: int) -> None:
        landed.merge(batch, batch_id)
        if sink:
            sink(batch, batch_id)

    s = tokens(read_table_stream(spark, source, "topic_records", max_files_per_trigger))
    return sinks.start(s, checkpoint, foreach_batch=commit, tables=[table])


def token_table(path: str) -> RunningTable:
    record = ["topic", "partition", "offset"]
    schema = T.StructType([*(SCHEMAS["topic_records"][c] for c in (*record, "timestamp")), T.StructField("token", T.StringType())])
    return RunningTable(
        path, schema, record, time_bucket(F.col("timestamp")), keys=["token"], order=["timestamp", *record],
        prefixes=[Prefix("count", "count", F.lit(1))],
    )


def running_token_counts(spark: SparkSession, table: str) -> DataFrame:
    """Every landed record with how many of its token there are up to it."""
    return token_table(table).running(spark).select("topic", "partition", "offset", "token", F.col("count").cast("bigint").alias("count"))


def item_stream(spark: SparkSession, rows_per_second: int = 1, seed: int = 0) -> DataFrame:
    """An unbounded feed of seeded items at a fixed rate.

    Spark's ``rate`` source numbers rows from 0; each number becomes an item
    whose id depends on ``(seed, number)`` only, so a restarted query
    regenerates exactly the same items.
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    seqs = rate.select(F.col("value").alias("seq"), F.col("timestamp").alias("emitted_at"))
    return generate_items(seqs, seed)


def item_feed_stream(
    spark: SparkSession, source: str, out_table: str, checkpoint: str, seed: int = 0,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Seeded stand-in items for every sequence number of a recorded feed."""
    s = read_table_stream(spark, source, "item_feed", max_files_per_trigger)
    return sinks.start(generate_items(s.select("seq", "emitted_at"), seed), checkpoint,
                       path=out_table)
