"""Reading a topic from its earliest offsets with Spark's Kafka source.

``read_topic`` returns rows in the usual Kafka shape (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), the
same shape as the landed ``topic_records`` table, so every topic job runs on
either. The Kafka connector must be on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import TOPIC_RECORDS


def topic_options(servers: str, topic: str, group_id: str | None = None) -> dict[str, str]:
    """Reader options: the whole topic from its earliest offsets."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, group_id: str | None = None,
               stream: bool = True) -> DataFrame:
    """A topic as a stream (or, with ``stream=False``, a batch up to its end)."""
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(**topic_options(servers, topic, group_id)).load()
    return df.select(*[f.name for f in TOPIC_RECORDS.fields])
