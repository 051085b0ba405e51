"""Byte-level BPE encoding and decoding of whole texts, each shared word prefix encoded once.

A text is split into words by the tokenizer's pattern. The distinct words of a
batch form a trie, and a depth-first walk finds for every prefix the last token
of its encoding: it is the only token that ends the prefix and may follow the
last token of what stands before it. A word's encoding is then read backwards
from its end. Tokens and merges come from a public tokenizer file.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm import shingles, tables

#: The split pattern of byte-level BPE: contractions, letters, numbers, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts are split in pieces of so many characters, and words are encoded about so many at a time.
PIECE, HELD = 1 << 20, 100_000
#: Texts of about so many bytes are encoded or decoded and handed on at a time, however large a batch is.
PART_BYTES = 4 << 20
#: So many distinct words are remembered from batch to batch.
REMEMBERED = 400_000
#: So many pairs of tokens are remembered with whether they may follow each other.
PAIRS = 400_000
NEVER = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizer:
    """A byte-level BPE tokenizer read from the JSON text of its file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters = byte_letters()
        before, model = spec["pre_tokenizer"], spec["model"]
        if (spec["normalizer"], before["type"], before["add_prefix_space"], model["type"]) != (None, "ByteLevel", False, "BPE"):
            raise ValueError("only byte-level BPE files without normalizer or prefix space are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in self.special}
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.endings = ahocorasick.Automaton()  # finds all tokens that end at a place; bytes are given as latin-1
        for token, i in self.ids.items():
            self.endings.add_word(token.decode("latin-1"), (i, len(token)))
        self.endings.make_automaton()
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # a token's left and right part, and the rank of their merge
        for rank, merge in enumerate(model["merges"]):
            left, right = (bytes(letters[c] for c in x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.ids[left], self.ids[right]
            self.merges.setdefault(pair, rank)
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.follows: dict[tuple[int, int], bool] = {}
        self.words = self.special_words()
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one side of ``token`` while it was built, each with the rank that used it up."""
        out = [(token, NEVER)]
        while (made := self.parts.get(out[-1][0])) is not None:
            out.append((made[side], made[2]))
        return out

    def may_follow(self, left: int, right: int) -> bool:
        """Whether no merge would have joined the two tokens, or parts of them, across their border."""
        fits = True
        for x, x_used in self.edge(left, 1):
            for y, y_used in self.edge(right, 0):
                rank = self.merges.get((x, y))
                # Of equal merges the leftmost comes first.
                if rank is not None and rank < x_used and rank <= y_used:
                    fits = False
        if len(self.follows) > PAIRS:
            self.follows.clear()
        self.follows[left, right] = fits
        return fits

    def learn(self, words: list[str]) -> None:
        """Encode distinct words by a depth-first walk of their trie.

        In sorted order a word begins where it leaves the path of the word
        before, so the states of the path are all that is kept of the trie.
        """
        path = b""
        last, size = [-1], [0]  # per prefix length: the last token and its length
        follows = self.follows
        for raw, word in sorted((w.encode("utf-8", "replace"), w) for w in words):
            shared, most = 0, min(len(path), len(raw))
            while shared < most and path[shared] == raw[shared]:
                shared += 1
            del last[shared + 1 :], size[shared + 1 :]
            for end, (token, length) in self.endings.iter(raw.decode("latin-1")):
                if end < shared or len(last) > end + 1:
                    continue  # the prefix is shared with the word before, or its last token is known
                start = end + 1 - length
                if start:
                    fits = follows.get((last[start], token))
                    if not (self.may_follow(last[start], token) if fits is None else fits):
                        continue
                last.append(token)
                size.append(length)
            path, at, tokens = raw, len(raw), array("I")
            while at:
                tokens.append(last[at])
                at -= size[at]
            tokens.reverse()
            self.words[word] = tokens.tobytes()

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The words of a text, a bounded number at a time."""
        at, size = 0, PIECE
        while at < len(text):
            found = WORD.findall(text, at, at + size)
            if at + size < len(text):
                found = found[:-2]  # these might go on after the cut
                if not found:
                    size *= 2
                    continue
            yield found
            at += sum(map(len, found))
            size = PIECE

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = []
        held: list[tuple[int, list[str]]] = []
        count = 0
        for row, text in enumerate(texts):
            out.append([])
            for part in self.split.split(text) if self.split else [text]:
                if part in self.special:
                    held.append((row, [part]))
                    continue
                for words in self.pieces(part):
                    held.append((row, words))
                    count += len(words)
                    if count > HELD:
                        self.flush(held, out)
                        held, count = [], 0
        self.flush(held, out)
        return [b"".join(x) for x in out]

    def flush(self, held: list[tuple[int, list[str]]], out: list[list[bytes]]) -> None:
        """Encode words that are new, then append the ids of all held words to their texts."""
        distinct = set().union(*(words for _, words in held))
        if len(self.words) > REMEMBERED:
            self.words = self.special_words()
        self.learn(list(distinct.difference(self.words)))
        for row, words in held:
            out[row].append(b"".join(map(self.words.__getitem__, words)))

    def special_words(self) -> dict[str, bytes]:
        return {text: array("I", [i]).tobytes() for text, i in self.special.items()}

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def in_parts(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, with about ``PART_BYTES`` of ``column`` at a time; a longer value stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        for first, last in shingles.blocks(offsets, PART_BYTES):
            yield batch.slice(first, last - first)


_loaded: dict[str, Tokenizer] = {}


def loaded(source: str) -> Tokenizer:
    """The tokenizer of this worker process, which keeps its words from task to task."""
    if source not in _loaded:
        _loaded.clear()
        _loaded[source] = Tokenizer(source)
    return _loaded[source]


def tokenizer_source(path: str | None = None) -> str:
    """The text of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, source: str) -> DataFrame:
    """Per row its doc_id, the number of tokens and ``ids``, little-endian unsigned 32-bit integers.

    ``source`` is the JSON text of the tokenizer file, a few megabytes at most,
    and is broadcast. A null text counts as empty and has no tokens. Special
    tokens written out in a text are encoded as such.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded(shared.value)
        for batch in in_parts(batches, "text"):
            ids = tokenizer.encode(x.as_py() or "" for x in batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, source: str) -> DataFrame:
    """``encoded`` with the text of its ``ids`` in the column ``text``."""
    shared = encoded.sparkSession.sparkContext.broadcast(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded(shared.value)
        for batch in in_parts(batches, "ids"):
            texts = [tokenizer.decode(x.as_py() or b"") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    source = tokenizer_source()
    decoded = decode(encode(tables.read(spark, root, "documents"), source), source)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
