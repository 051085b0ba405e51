"""A training corpus from raw documents, stage by stage.

Each stage takes all that the one before kept, and its result is written and
read again before the next begins, so a lost executor never costs more than the
stage at hand. Toxic documents, copies and near copies go; the rest is mixed
so that small sources weigh more, and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import session
from ledgerlens.llm import bpe, exact_duplicates, mixing, near_duplicates, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on ``labels``, doesn't call toxic."""
    models = toxicity.train(tables.read(spark, sf_dir, "documents"), tables.read(spark, sf_dir, "labels"))
    return toxicity.score(docs, models).where("NOT is_toxic").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the smallest doc_id."""
    index = exact_duplicates.DigestIndex(spark, session.work_dir(spark, "digest-index"))
    return exact_duplicates.distinct_documents(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to twice."""
    return mixing.repeated(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text."""
    return bpe.encode(docs, bpe.tokenizer_source())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
