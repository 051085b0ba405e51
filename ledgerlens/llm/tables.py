"""Reading corpus tables, writing intermediate ones, and joining on keys that may be hot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import session

#: A key is hot when it holds at least one row in this many; so there are at most this many hot keys.
HOT_KEYS = 1000


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then start from files every executor can reach, so the loss of
    an executor never repeats the work that made them.
    """
    spark = df.sparkSession
    path = f"{session.work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, per_key: DataFrame, key: str, size: str, spread: Column) -> DataFrame:
    """Left join of ``rows`` with one row per ``key`` whose column ``size`` counts the key's rows.

    The rows of a hot key are dealt over many tasks by ``spread``. Only hot
    keys are broadcast: those that hold a thousandth of all rows or more, of
    which there can be a thousand at most. ``per_key`` is read more than once,
    so it should be a stored table.
    """
    total = per_key.agg(F.sum(size)).first()[0] or 0
    least = max(total / HOT_KEYS, 2)
    parts = F.ceil(F.col(size) / F.lit(least)).cast("long")
    hot = per_key.where(F.col(size) >= least).select(key, parts.alias("_parts"))
    salted = (
        rows.join(F.broadcast(hot), key, "left")
        .withColumn("_part", F.coalesce(F.pmod(F.xxhash64(spread), "_parts"), F.lit(0)))
        .drop("_parts")
    )
    last = F.when(F.col(size) >= least, parts - 1).otherwise(F.lit(0).cast("long"))
    copies = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return salted.join(copies, [key, "_part"], "left").drop("_part")
