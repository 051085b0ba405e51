"""A landed table whose many small batches are merged while others read it.

Every micro-batch lands in a folder of its own. Merging writes the rows of several
batches to one new folder and then adds a list of segments: which folder holds
which range of batches. A list is one small file, so it is there as a whole or not
at all. Readers take the newest list, the folders that it names and the batches
that came after, so they see each batch once, before, during and after a merge. A
merge that stops midway leaves a folder that no list names.

Segments are merged like the digits of a counter: a new one takes up all before it
that aren't larger, so their number grows with the logarithm of the table's size
and each row is rewritten as seldom.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.tables import exists
from ledgerlens.streaming import sinks

LIST = "list"
SEGMENTS = "first_batch BIGINT, last_batch BIGINT, rows BIGINT, folder STRING"
#: Rows per file after merging; with rows of some 40 bytes, about 200 MB.
ROWS_PER_FILE = 5_000_000


@dataclass
class MergedTable:
    """Rows landed by batch id under ``path``, with one writer at a time and any number of readers."""

    path: str
    schema: T.StructType
    rows_per_file: int = ROWS_PER_FILE
    _written: set[str] = field(default_factory=set)

    @property
    def _batches(self) -> str:
        return f"{self.path}/batches"

    def _segments(self, spark: SparkSession) -> tuple[int, list]:
        """Number of the newest list and its segments, by batch."""
        if not exists(spark, f"{self.path}/lists"):
            return -1, []
        schema = T.StructType([*T._parse_datatype_string(SEGMENTS).fields, T.StructField(LIST, T.LongType())])
        lists = spark.read.schema(schema).parquet(f"{self.path}/lists")
        newest = lists.agg(F.max(LIST)).first()[0]
        if newest is None:
            return -1, []
        return newest, sorted(lists.where(F.col(LIST) == newest).collect(), key=lambda s: s.first_batch)

    def _waiting(self, spark: SparkSession, segments: list) -> DataFrame:
        """Rows of batches that no segment holds, with their batch id."""
        schema = T.StructType([*self.schema.fields, T.StructField(sinks.BATCH, T.LongType())])
        last = segments[-1].last_batch if segments else -1
        return spark.read.schema(schema).parquet(self._batches).where(F.col(sinks.BATCH) > last)

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch. One that comes again under its old id changes nothing."""
        _, segments = self._segments(batch.sparkSession)
        if not segments or batch_id > segments[-1].last_batch:
            sinks.write_batch(batch.select(*self.schema.names), self._batches, batch_id)
            self._written.add(sinks.batch_path(self._batches, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """Every row landed so far, as often as it landed."""
        _, segments = self._segments(spark)
        rows = self._waiting(spark, segments).select(*self.schema.names)
        if segments:
            rows = rows.union(spark.read.schema(self.schema).parquet(*(f"{self.path}/{s.folder}" for s in segments)))
        return rows

    def merge(self, spark: SparkSession) -> None:
        """Put the batches landed since the last merge, and segments that aren't larger, into one new segment."""
        newest, segments = self._segments(spark)
        waiting = self._waiting(spark, segments)
        found = waiting.agg(F.min(sinks.BATCH), F.max(sinks.BATCH), F.count(F.lit(1))).first()
        if not found[2]:
            return
        first, last, n = found
        rows = waiting.where(F.col(sinks.BATCH) <= last).select(*self.schema.names)
        taken = []
        while segments and segments[-1].rows <= n:
            taken.append(segments.pop())
            first, n = taken[-1].first_batch, n + taken[-1].rows
        if taken:
            rows = rows.union(spark.read.schema(self.schema).parquet(*(f"{self.path}/{s.folder}" for s in taken)))
        folder = f"segments/{first}-{last}-{uuid.uuid4().hex[:12]}"
        rows.repartition(-(-n // self.rows_per_file)).write.parquet(f"{self.path}/{folder}")
        self._written.add(f"{self.path}/{folder}")
        entries = [(s.first_batch, s.last_batch, s.rows, s.folder) for s in segments] + [(first, last, n, folder)]
        spark.createDataFrame(entries, SEGMENTS).coalesce(1).write.parquet(f"{self.path}/lists/{LIST}={newest + 1}")

    def remove_merged(self, spark: SparkSession) -> list[str]:
        """Delete folders whose rows have been merged into others, of those that this object wrote.

        Call it when no reader is left that began before the last merge. Folders
        of earlier runs stay.
        """
        _, segments = self._segments(spark)
        last = segments[-1].last_batch if segments else -1
        needed = {f"{self.path}/{s.folder}" for s in segments}
        merged = sorted(
            f for f in self._written - needed
            if not f.startswith(self._batches) or int(f.rsplit("=", 1)[1]) <= last
        )
        for folder in merged:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(folder)
        return merged
