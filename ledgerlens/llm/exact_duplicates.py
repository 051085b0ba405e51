"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so a delivery of new
documents is checked with a sort-merge anti-join that moves only the new
digests, and what is new is appended to the same buckets.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import tables

BUCKETS = 64
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256, in hex, of the text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ").cast("binary"), 256)


class DigestIndex:
    """Digests of all documents seen so far, each with the doc_id and the delivery that brought it first.

    ``path`` is a folder that every executor can reach. An index that is there
    already is opened as it is; ``buckets`` must then be what it was made with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        quoted = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT, delivery BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{quoted}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> int:
        """Append those of ``(text_sha256, keep_id)``, one row per digest, that the index lacks; returns a number for this delivery."""
        delivery = secrets.randbits(62)
        fresh = digests.select("text_sha256", "keep_id", F.lit(delivery).alias("delivery")).join(self.rows().hint("merge"), "text_sha256", "left_anti")
        fresh = tables.stored(fresh, "fresh-digests")  # the table can't be read and written at once
        fresh.repartition(self.buckets, "text_sha256").write.insertInto(self.table)
        return delivery


def exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Per document: the doc_id that stays for its text, and how many rows of ``docs`` have that text.

    The smallest doc_id of the delivery that first brought a text stays. If that was
    an earlier one, no row is kept, even if this one brings the same doc_id. Rows
    without doc_id never displace others; if a text has only such rows,
    ``keep_id`` is null and they count as kept. Rows that share doc_id and text
    are all marked as kept; ``distinct_documents`` leaves one of them.
    """
    rows = tables.stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    groups = tables.stored(
        rows.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups"
    )
    delivery = index.add(groups)
    named = tables.stored(groups.drop("keep_id").join(index.rows(), "text_sha256"), "kept-digests")
    is_first = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("delivery") == delivery)
    return tables.join_counted(rows, named, "text_sha256", "group_size", F.col("doc_id")).select(
        "doc_id", "keep_id", "group_size", is_first.alias("kept"), "text_sha256"
    )


def distinct_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is new to the index; one row per text."""
    kept = exact_duplicates(docs, index).where("kept")
    keys = kept.select(F.concat_ws(":", "text_sha256", "doc_id").alias("_row")).distinct()
    keyed = docs.withColumn("_row", F.concat_ws(":", text_digest(F.col("text")), "doc_id"))
    return keyed.join(keys, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table, found through a new index."""
    index = DigestIndex(spark, session.work_dir(spark, "digest-index"))
    return exact_duplicates(tables.read(spark, root, "documents"), index)
