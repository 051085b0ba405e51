"""Exactly-once sinks for micro-batches.

Spark's file sinks (``parquet``, ``text``) commit each micro-batch through
their own log, so a restart from the checkpoint never writes a batch twice.
``BatchFolders`` does the same for ``foreachBatch`` jobs: every output of
batch ``n`` is written, in overwrite mode, to ``<table>/batch=<n>``, so
running a batch again with the same id leaves the table unchanged.
Both go by batch ids, which start at 0 with every checkpoint, so ``start``
refuses a new checkpoint for a table that is there already.
``latest`` reads such a table as an upserted keyed table: for each key, the
row from the highest batch wins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.tables import exists

BATCH = "batch"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows for ``table``, in place of an earlier attempt at this batch.

    After a restart Spark runs the last batch again on the same input and
    state, so it writes the same rows.
    """
    df.write.mode("overwrite").format(fmt).save(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All committed batches of a ``BatchFolders`` table (without ``batch``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table)
    return df.drop(BATCH) if BATCH in df.columns else df


def latest(spark: SparkSession, table: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """An upserted table: for each key, its row from the highest batch, or from the highest below ``before``."""
    df = spark.read.parquet(table)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    values = [c for c in df.columns if c not in keys and c != BATCH]
    best = F.max_by(F.struct(*values), F.col(BATCH)).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    path: str | None = None,
    fmt: str = "parquet",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    tables: Sequence[str] = (),
    output_mode: str = "append",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start a streaming write with a checkpoint, to a file sink or a batch function.

    ``tables`` names what the batch function writes. With a new checkpoint
    neither these nor ``path`` may exist: batch 0 would replace the table's
    first batch, or be taken for it and skipped.
    """
    spark = df.sparkSession
    if not exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        for table in [path] if path else tables:
            if exists(spark, table):
                raise ValueError(f"{table} was written with another checkpoint than {checkpoint}")
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    return w.format(fmt).option("path", path).start()


def run(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query has drained its input.

    With ``timeout_s``, a query that isn't done by then is stopped and
    ``TimeoutError`` raised, since its output is incomplete.
    """
    done = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination() or True
    if not done:
        query.stop()
        raise TimeoutError(f"the stream was not drained after {timeout_s} seconds")
