"""Readers for the landed tables, as batch tables or as file streams.

A table named ``t`` lives at ``<root>/t.parquet``, which may be one file or a
folder of part files. Batch reads pass the declared schema so Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a file stream.

    Files are taken oldest first, so a landing folder replays in arrival order.
    ``path`` may also be a single Parquet file; the stream then watches its
    folder and takes only that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        folder, base = os.path.split(local)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there. Any other failure is raised."""
    return spark.read.parquet(path) if exists(spark, path) else None
