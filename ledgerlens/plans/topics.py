"""Jobs over topic records in the Kafka row shape.

A record is identified by ``(topic, partition, offset)``; a redelivered copy
counts once. Values are decoded from UTF-8 with U+FFFD for invalid bytes.
The first token is the text before the first U+0020; null values
(tombstones) and values of spaces only are not usable for token counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import first_token, only_spaces, utf8_text, words
from ledgerlens.operators.ordered import BUCKET, Prefix, bucketed, range_bucket, running, time_bucket
from ledgerlens.operators.windows import window_measures
from ledgerlens.sources.tables import read_table

RECORD_ID = ["topic", "partition", "offset"]


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return records.dropDuplicates(RECORD_ID)


def decode(records: DataFrame) -> DataFrame:
    """Decoded records: topic, partition, offset, timestamp, key, value."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )


def tokens(records: DataFrame) -> DataFrame:
    """Usable records with their first token: topic, partition, offset, timestamp, token."""
    text = utf8_text(F.col("value"))
    return records.filter(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", text.alias("_text")
    ).filter(~only_spaces(F.col("_text"))).select(
        "topic", "partition", "offset", "timestamp", first_token(F.col("_text")).alias("token")
    )


def topic_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record with key and value decoded to text."""
    return decode(distinct_records(_records(spark, root)))


def distinct_tokens(records: DataFrame) -> DataFrame:
    """``tokens`` of every distinct record.

    Copies are identical, so the token is taken first and only ids, time and
    token (not the values, up to several kilobytes) cross the dedupe shuffle.
    """
    return distinct_records(tokens(records))


def first_tokens(spark: SparkSession, root: str) -> DataFrame:
    """First token of each usable record."""
    return distinct_tokens(_records(spark, root)).select("topic", "partition", "offset", "token")


def first_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of usable records per first token."""
    t = distinct_tokens(_records(spark, root))
    return t.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def first_token_running_count(spark: SparkSession, root: str) -> DataFrame:
    """For each usable record, records with the same token at or before it.

    Order is ``(timestamp, topic, partition, offset)``; a common token (about
    half the records) is scanned in time buckets, not in one task.
    """
    t = tokens(_records(spark, root))
    out = running(
        t, ["token"], ["timestamp", "topic", "partition", "offset"],
        time_bucket(F.col("timestamp")), [Prefix("count", "count", F.lit(1))],
        distinct_on=RECORD_ID,
    )
    return out.select(
        "topic", "partition", "offset", "token", F.col("count").cast("bigint").alias("count")
    )


def topic_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case ASCII word occurrences over all decoded values."""
    r = distinct_records(_records(spark, root).select(
        *RECORD_ID, words(utf8_text(F.col("value"))).alias("words")))
    w = r.select(F.explode("words").alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def windowed_token_counts(t: DataFrame, size: str, slide: str | None) -> DataFrame:
    """Token counts per window of distinct records.

    With a slide, copies of a record are dropped inside the (token, pane)
    partitioning the counts use, so rows shuffle once; one-second panes hold
    little even of the commonest token. Without one, records are deduplicated
    by id first, so the window counts receive only map-side partial counts.
    """
    if slide:
        w = window_measures(t, "timestamp", size, slide, ["token"], {"count": ("count", None)},
                            distinct_on=RECORD_ID)
    else:
        w = window_measures(distinct_records(t), "timestamp", size, slide, ["token"],
                            {"count": ("count", None)})
    return w.select("window_start", "window_end", "token", "count")


def tumbling_first_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Usable records per first token in one-minute windows of record time."""
    return windowed_token_counts(tokens(_records(spark, root)), "1 minute", None)


def sliding_first_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Usable records per first token in 5 s windows starting every second."""
    return windowed_token_counts(tokens(_records(spark, root)), "5 seconds", "1 second")


def topic_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per partition of a topic: records lost, delivered again, or older than records before them.

    A partition is scanned in ranges of offsets. Copies of a record fall in one
    range, so they are counted there and all steps share one shuffle.
    """
    partition = ["topic", "partition"]
    records = bucketed(
        _records(spark, root).select(*RECORD_ID, "timestamp"), partition, range_bucket(F.col("offset"))
    )
    delivered = records.groupBy(*partition, BUCKET, "offset").agg(
        F.min("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("deliveries")
    )
    r = running(delivered, partition, ["offset"], None, [Prefix("newest", "max", F.col("timestamp"), inclusive=False)])
    late_us = F.greatest(F.coalesce(F.unix_micros("newest") - F.unix_micros("timestamp"), F.lit(0)), F.lit(0))
    first, last, n = F.min("offset"), F.max("offset"), F.count(F.lit(1))
    return r.groupBy(*partition).agg(
        n.alias("records"), (F.sum("deliveries") - n).alias("redelivered"), first.alias("first_offset"),
        last.alias("last_offset"), (last - first + 1 - n).alias("missing"), F.count_if(late_us > 0).alias("late_records"),
        F.floor(F.max(late_us) / 1000).cast("bigint").alias("max_late_ms"),
    )


def token_share_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Each first token's share of an hour's usable records beside its share an hour earlier.

    Every count is also carried into the next hour, where a token that no longer
    occurs then shows with a count of 0. Hours without records give no row.
    """
    hour_us = 3_600_000_000
    hour = F.floor(F.unix_micros("timestamp") / hour_us).cast("bigint")
    counts = distinct_tokens(_records(spark, root)).groupBy(hour.alias("hour"), "token").agg(F.count(F.lit(1)).alias("n"))
    carried = F.array(
        F.struct("hour", F.col("n").alias("count"), F.lit(0).cast("bigint").alias("before")),
        F.struct((F.col("hour") + 1).alias("hour"), F.lit(0).cast("bigint").alias("count"), F.col("n").alias("before")),
    )
    pairs = counts.select("token", F.explode(carried).alias("x")).groupBy("x.hour", "token").agg(
        F.sum("x.count").alias("count"), F.sum("x.before").alias("before")
    )
    totals = pairs.groupBy("hour").agg(F.sum("count").alias("total"), F.sum("before").alias("total_before")).where("total > 0")
    start = F.col("hour") * hour_us
    return pairs.join(totals, "hour").select(
        F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + hour_us).alias("window_end"), "token", "count",
        (F.col("count") / F.col("total")).alias("share"),
        F.when(F.col("total_before") > 0, F.col("before") / F.col("total_before")).alias("previous_share"),
    )


# Reference SQL (DuckDB dialect) over the raw ``topic_records`` table.

TOPIC_OFFSET_AUDIT_SQL = """
WITH r AS (
    SELECT topic, partition, "offset", min(epoch_us(timestamp)) AS t, count(*) AS deliveries FROM topic_records GROUP BY ALL
), b AS (
    SELECT *, greatest(coalesce(max(t) OVER (
        PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS late
    FROM r
)
SELECT topic, partition, count(*)::BIGINT AS records, (sum(deliveries) - count(*))::BIGINT AS redelivered,
       min("offset") AS first_offset, max("offset") AS last_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing,
       count(*) FILTER (late > 0)::BIGINT AS late_records, max(late) // 1000 AS max_late_ms
FROM b GROUP BY topic, partition
"""
