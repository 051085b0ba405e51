"""Feeds judged in order of event time, each row once and only when no earlier one can come.

``HeldRows`` lands the rows of every micro-batch and hands on those that the watermark
has passed since the batch before. A job judges them with the same ordered scans as the
batch jobs, so the work is spread by key and time and no key is walked row by row. What
a key's later rows need to know of its earlier ones is a row that the job carries over
and puts before them.

All of it goes by batch ids: a batch that runs again reads what the batch before it left
and takes the place of its first attempt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import time_bucket
from ledgerlens.streaming import sinks
from ledgerlens.streaming.landed import RANGE, LandedRows


@dataclass
class HeldRows(LandedRows):
    """Rows held until the feed's newest ``time_col`` is ``hold`` ahead, such as ``"2 days"``.

    ``bucket`` must be the ``time_bucket`` of ``time_col``. Rows that come later than
    ``hold`` are left out.
    """

    time_col: str = ""
    hold: str = ""

    @property
    def newest_path(self) -> str:
        return f"{self.path.rstrip('/')}-newest"

    def release(self, batch: DataFrame, batch_id: int, keep: str) -> tuple[DataFrame, Column]:
        """Take a micro-batch; give the rows that are final with it, and the watermark that they lie before.

        Rows failing ``keep`` advance the watermark but are not handed on.
        """
        spark = batch.sparkSession
        before = spark.read.parquet(sinks.batch_path(self.newest_path, batch_id - 1)).first()[0] if batch_id else None
        own = batch.agg(F.max(F.unix_micros(self.time_col))).first()[0]
        newest = max((t for t in (before, own) if t is not None), default=None)
        sinks.write_batch(spark.range(1).select(F.lit(newest).cast("bigint").alias("newest")), self.newest_path, batch_id)
        self.merge(batch.where(keep), batch_id)
        until = self._watermark(newest)
        final = (F.col(self.time_col) < until) & (F.col(RANGE) <= self._range(until))
        if before is not None:
            since = self._watermark(before)
            final = final & (F.col(self.time_col) >= since) & (F.col(RANGE) >= self._range(since))
        return self._stored(spark).where(final).select(*self.schema.names), until

    def _watermark(self, newest: int | None) -> Column:
        return F.timestamp_micros(F.lit(newest).cast("bigint")) - F.expr(f"INTERVAL {self.hold}")

    def _range(self, at: Column) -> Column:
        return F.floor(time_bucket(at) / self.buckets_per_range)
