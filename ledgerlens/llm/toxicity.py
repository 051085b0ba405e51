"""Toxic documents, found by a chain of linear classifiers.

The categories are predicted in order, and each model sees, beside the words
of the text, what the models before it predicted. In training those earlier
predictions come from models that had not seen the document, as they will be
when new documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import shingles, tables

#: The 0/1 columns of ``labels``, in the order of the chain. The last decides.
CATEGORIES = ("quality", "toxic")
#: At most so many labelled documents are used for training, chosen by a hash of their doc_id.
TRAINING_ROWS = 12_000
#: A model looks for at most so many words, those most unevenly spread over the two classes.
MODEL_WORDS = 300
FOLDS = 5
#: Words must be in so many training documents, and this many standard deviations from an even spread.
LEAST_DOCUMENTS, LEAST_DEVIATIONS = 3, 4.0
RIDGE = 1.0

# ASCII other than letters and digits separates words here, so "word," is "word".
_SEPARATORS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def word_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: number of texts, and row and hash of each distinct word of a text."""
    data, offsets = shingles.utf8(column)
    for first, last in shingles.blocks(offsets):
        own, part = offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        spaced = np.where(_SEPARATORS[part], np.uint8(32), part)
        starts, ends, row = shingles.word_ranges(spaced, own)
        words = np.empty(len(row), [("row", np.int64), ("word", np.uint64)])
        words["row"], words["word"] = row, shingles.Prefixes(spaced, shingles.LOWER).ranges(starts, ends)
        yield last - first, words["row"], words["word"]


@dataclass(frozen=True)
class Linear:
    """A logistic model over the presence of ``words`` (sorted) and over earlier log-odds."""

    words: np.ndarray
    weights: np.ndarray  # of the words, then of the earlier predictions, then the constant

    def log_odds(self, texts: int, rows: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return np.column_stack((present(self.words, texts, rows, words), earlier, np.ones(texts))) @ self.weights


def present(vocabulary: np.ndarray, texts: int, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """1.0 where a text has a word of the sorted vocabulary."""
    out = np.zeros((texts, len(vocabulary)))
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        hit = vocabulary[at] == words
        out[rows[hit], at[hit]] = 1
    return out


def telling_words(rows: np.ndarray, words: np.ndarray, label: np.ndarray, used: np.ndarray) -> np.ndarray:
    """The words whose share of positive documents deviates most from the overall share. Pairs are distinct."""
    inside = used[rows]
    found, at = np.unique(words[inside], return_inverse=True)
    n = np.bincount(at)
    positive = np.bincount(at, weights=label[rows[inside]])
    share = label[used].mean()
    deviation = np.abs(positive - n * share) / np.sqrt(np.maximum(n * share * (1 - share), 1e-9))
    deviation[(n < LEAST_DOCUMENTS) | (deviation < LEAST_DEVIATIONS)] = 0
    best = np.argsort(-deviation, kind="stable")[:MODEL_WORDS]
    return np.sort(found[best[deviation[best] > 0]])


def fit(texts: int, rows: np.ndarray, words: np.ndarray, earlier: np.ndarray, label: np.ndarray, used: np.ndarray) -> Linear:
    """A ridge-penalised logistic regression by Newton's method on the ``used`` documents."""
    vocabulary = telling_words(rows, words, label, used)
    x = np.column_stack((present(vocabulary, texts, rows, words), earlier, np.ones(texts)))[used]
    y, w = label[used], np.zeros(x.shape[1])
    penalty = np.full(len(w), RIDGE)
    penalty[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
    return Linear(vocabulary, w)


def fit_chain(texts: int, rows: np.ndarray, words: np.ndarray, labels: np.ndarray) -> list[Linear]:
    """One model per column of ``labels``; earlier predictions are out-of-fold ones."""
    fold = np.arange(texts) % FOLDS
    earlier, models = np.zeros((texts, 0)), []
    for k in range(labels.shape[1]):
        label = labels[:, k].astype(float)
        models.append(fit(texts, rows, words, earlier, label, np.ones(texts, bool)))
        unseen = np.zeros(texts)
        for i in range(FOLDS):
            other = fit(texts, rows, words, earlier, label, fold != i)
            unseen[fold == i] = other.log_odds(texts, rows, words, earlier)[fold == i]
        earlier = np.column_stack((earlier, np.clip(unseen, -30, 30)))
    return models


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = []
        for texts, rows, words in word_sets(batch.column("text")):
            ends = np.searchsorted(rows, np.arange(texts + 1))
            lists += [np.unique(words[a:b]).view(np.int64) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in CATEGORIES), pa.array(lists, pa.list_(pa.int64()))], [*CATEGORIES, "words"]
        )


def train(docs: DataFrame, labels: DataFrame) -> list[Linear]:
    """Fit the chain on a bounded sample of documents whose labels are all known.

    At most ``TRAINING_ROWS`` labels are broadcast to the documents, and the
    distinct words of those documents are what reaches Spark's driver. Without
    labelled documents of both classes the models call nothing toxic.
    """
    known = labels.select("doc_id", *CATEGORIES).dropna().groupBy("doc_id").agg(*(F.max(c).alias(c) for c in CATEGORIES))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", *CATEGORIES)
        .mapInArrow(_training_words, ", ".join(f"{c} int" for c in CATEGORIES) + ", words array<long>")
        .limit(TRAINING_ROWS).toArrow()
    )
    lists = rows.column("words").combine_chunks()
    counts = np.diff(lists.offsets.to_numpy())
    words = lists.flatten().to_numpy().view(np.uint64)
    targets = np.column_stack([rows.column(c).to_numpy() for c in CATEGORIES]) if len(rows) else np.zeros((0, len(CATEGORIES)))
    if not len(targets) or (targets.min(axis=0) == targets.max(axis=0))[-1]:
        never = np.full(1, -30.0)
        return [Linear(np.zeros(0, np.uint64), np.concatenate((np.zeros(k), never))) for k in range(len(CATEGORIES))]
    return fit_chain(len(counts), np.repeat(np.arange(len(counts)), counts), words, targets)


def score(docs: DataFrame, models: list[Linear]) -> DataFrame:
    """``docs`` with a probability per category and ``is_toxic``, in columns that replace any of those names.

    A text that is null or empty has no words and is judged by the constant
    terms alone. Whole texts are read, however long.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, len(models)))]
            for texts, rows, words in word_sets(batch.column("text")):
                earlier = np.zeros((texts, 0))
                for model in models:
                    odds = np.clip(model.log_odds(texts, rows, words, earlier), -30, 30)
                    earlier = np.column_stack((earlier, odds))
                parts.append(earlier)
            chance = 1 / (1 + np.exp(-np.concatenate(parts)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), *(pa.array(x) for x in chance.T), pa.array(chance[:, -1] >= 0.5)],
                [*rest, *names, "is_toxic"],
            )

    names = [f"{c}_probability" for c in CATEGORIES]
    rest = [c for c in docs.columns if c not in (*names, "is_toxic")]
    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.select(*(F.col(f"`{c}`") for c in rest)).mapInArrow(add, f"{kept}, " + ", ".join(f"{n} double" for n in names) + ", is_toxic boolean")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, by models trained on ``labels``."""
    docs = tables.read(spark, root, "documents")
    models = train(docs, tables.read(spark, root, "labels"))
    return score(docs.select("doc_id", "text"), models).drop("text")
