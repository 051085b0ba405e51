"""Feeds landed in any order: distinct rows, and running aggregates that late rows correct.

A stream that computes running values row by row must either wait for late rows or
drop them. ``LandedRows`` does neither. Each micro-batch lands its new rows, filed
by ranges of their order column. A copy has the same place as the first one, so it
is found by reading the ids of the ranges that the batch touches: no list of ids
seen grows in the state store, and a copy is recognised however late it comes.

``RunningTable`` keeps totals per key and bucket of the order column in a table
of their own, named like the rows' with ``-totals``. A late row changes one total. The running value of a row is the total of the
buckets before its own, combined with a scan of its own bucket, so reading a range
of the feed takes that range and the totals, not all rows that ever landed.

Both are idempotent on the batch id: a batch that runs again looks at earlier
batches only and takes the place of its first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.ordered import _AGG, _MERGE, BUCKET, Prefix, _combine
from ledgerlens.sources.tables import exists
from ledgerlens.streaming import sinks

RANGE = "_range"


@dataclass
class LandedRows:
    """Distinct rows of a feed.

    ``ids`` tell copies from other rows. ``bucket`` is the place of a row in the
    feed's order, the same for every copy; ``buckets_per_range`` of them are filed
    together.
    """

    path: str
    schema: T.StructType
    ids: Sequence[str]
    bucket: Column
    buckets_per_range: int = 1000

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch that haven't landed in an earlier one."""
        place = F.coalesce(self.bucket, F.lit(-1)).cast("bigint")
        new = batch.select(*self.schema.names, place.alias(BUCKET)).dropDuplicates([*self.ids, BUCKET])
        new = new.withColumn(RANGE, F.floor(F.col(BUCKET) / self.buckets_per_range).cast("bigint")).persist()
        fresh = new
        if batch_id and exists(batch.sparkSession, self.path):
            touched = [r[0] for r in new.select(RANGE).distinct().collect()]
            before = self._stored(batch.sparkSession).where((F.col(sinks.BATCH) < batch_id) & F.col(RANGE).isin(touched))
            fresh = new.join(before.select(*self.ids, BUCKET), [*self.ids, BUCKET], "left_anti")
        fresh.hint("rebalance", RANGE).select(*self.schema.names, BUCKET, RANGE).write.mode("overwrite").partitionBy(RANGE).parquet(
            sinks.batch_path(self.path, batch_id)
        )
        new.unpersist()

    def _stored(self, spark: SparkSession) -> DataFrame:
        places = [T.StructField(c, T.LongType()) for c in (BUCKET, sinks.BATCH, RANGE)]
        return spark.read.schema(T.StructType([*self.schema.fields, *places])).parquet(self.path)

    def rows(self, spark: SparkSession) -> DataFrame:
        """All rows that have landed, each once."""
        return self._stored(spark).select(*self.schema.names)


@dataclass
class RunningTable(LandedRows):
    """Landed rows with running aggregates per key, in ``order``.

    ``bucket`` must never decrease along ``order``. Every row takes part in its own
    running value. Rows without a key must be left out of the batches.
    """

    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    prefixes: Sequence[Prefix] = field(default_factory=list)

    @property
    def totals_path(self) -> str:
        return f"{self.path.rstrip('/')}-totals"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        super().merge(batch, batch_id)
        added = self._stored(batch.sparkSession).where(F.col(sinks.BATCH) == batch_id)
        totals = added.groupBy(*self.keys, BUCKET).agg(*(_AGG[p.kind](p.expr).alias(p.name) for p in self.prefixes))
        sinks.write_batch(totals, self.totals_path, batch_id)

    def running(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> DataFrame:
        """Landed rows with their running values, of all buckets or those from ``first`` to ``last``."""
        part = [*self.keys, BUCKET]
        rows = self._stored(spark)
        totals = spark.read.parquet(self.totals_path)
        for bound, within in ((first, F.col(BUCKET) >= F.lit(first)), (last, F.col(BUCKET) <= F.lit(last))):
            if bound is not None:
                edge = F.lit(bound // self.buckets_per_range)
                rows = rows.where(within & (F.col(RANGE) >= edge if bound is first else F.col(RANGE) <= edge))
        if last is not None:
            totals = totals.where(F.col(BUCKET) <= F.lit(last))
        earlier = Window.partitionBy(*self.keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        before = totals.groupBy(*part).agg(*(_MERGE[p.kind](p.name).alias(p.name) for p in self.prefixes)).select(
            *part, *(_MERGE[p.kind](p.name).over(earlier).alias(f"_before_{p.name}") for p in self.prefixes)
        )
        so_far = Window.partitionBy(*part).orderBy(*self.order).rowsBetween(Window.unboundedPreceding, 0)
        local = rows.select(*self.schema.names, BUCKET, *(_AGG[p.kind](p.expr).over(so_far).alias(f"_own_{p.name}") for p in self.prefixes))
        return local.join(before, part).select(
            *self.schema.names,
            *(_combine(p.kind, F.col(f"_before_{p.name}"), F.col(f"_own_{p.name}")).alias(p.name) for p in self.prefixes),
        )
