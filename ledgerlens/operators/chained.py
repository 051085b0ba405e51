"""Keyed functions over long keys, cut into pieces whose states are chained.

A keyed function takes its rows one after the other, so a key that never pauses
would stay in one task. If the function soon forgets, the key can be cut into
pieces of time all the same. What a piece does is a transition: it turns the
state at its start into alerts and the state at its end. At first every piece
runs from a fresh state. Where a piece hands on another state, the next one runs
again from that state, and so on until no piece meets a state that it hasn't run
from. One pass over the short table of transitions then follows each key from its
first piece, and only the rows given out on that way are kept.

The result is that of one run over the whole key. The number of rounds is that of
different states a key can be in at one point, depending on where it began; for
rules that look back a minute it is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import session
from ledgerlens.operators.keyed_process import Context, KeyedFunction, keyed_process

#: Length of a piece. It should be many times what the function remembers.
PIECE_SECONDS = 600
PIECE = "_piece"
ENTRY = "_entry"
EXIT = "_exit"
FRESH = ""


class ChainedFunction(KeyedFunction):
    """A keyed function whose state can be handed from one piece of a key to the next."""

    def state_after(self, ctx: Context, boundary: int) -> str:
        """The state once all timers up to ``boundary`` have fired, as text; empty if it is a fresh one."""
        raise NotImplementedError

    def restore(self, ctx: Context, state: str) -> None:
        """Put ``ctx`` into a state that ``state_after`` gave."""
        raise NotImplementedError


class _Piece(KeyedFunction):
    """Runs ``fn`` over one piece from the state named in its key, and gives out the state it leaves."""

    def __init__(self, fn: ChainedFunction, keys: int, start_key: int, piece_us: int, output_schema: str):
        self.fn, self.keys, self.start_key, self.piece_us = fn, keys, start_key, piece_us
        self.output_schema = output_schema
        self.width = len(T._parse_datatype_string(fn.output_schema).fields)

    def process(self, row: Any, ctx: Context) -> Iterable[tuple]:
        if not ctx.state.get("is_running"):
            ctx.state["is_running"] = True
            if ctx.key[-1] != FRESH:
                now = ctx.time
                self.fn.restore(ctx, ctx.key[-1])
                for when in ctx._due(now):
                    ctx.time = when
                    for out in self.fn.on_timer(when, ctx):
                        yield (*out, *ctx.key, None)
                ctx.time = now
        for out in self.fn.process(row, ctx):
            yield (*out, *ctx.key, None)

    def on_timer(self, when: int, ctx: Context) -> Iterable[tuple]:
        for out in self.fn.on_timer(when, ctx):
            yield (*out, *ctx.key, None)

    def on_end(self, ctx: Context) -> Iterable[tuple]:
        boundary = ctx.key[self.start_key] + (ctx.key[self.keys] + 1) * self.piece_us - 1
        state = self.fn.state_after(ctx, boundary)
        if state != FRESH:
            yield (*[None] * self.width, *ctx.key, state)


class _Way(KeyedFunction):
    """The states from which the pieces of one key really start, where those aren't fresh."""

    def __init__(self, output_schema: str):
        self.output_schema = output_schema

    def process(self, row: Any, ctx: Context) -> Iterable[tuple]:
        piece, entry, left = row.piece, row.entry, row.exit
        if entry == ctx.state.get(piece, FRESH):
            for old in [p for p in ctx.state if p < piece]:
                del ctx.state[old]
            ctx.state[piece + 1] = left
            yield (*ctx.key, piece + 1, left)


def chained_process(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str, fn: ChainedFunction,
    start: str, piece_seconds: float = PIECE_SECONDS,
) -> DataFrame:
    """``keyed_process`` for keys of any length, cut into pieces of ``piece_seconds``.

    ``start`` is the one of ``keys`` that holds the time of the key's first row in
    microseconds. Timers that fire after a key's last row give nothing out.
    """
    piece_us = int(piece_seconds * 1_000_000)
    keys = list(keys)
    names = [f.name for f in T._parse_datatype_string(fn.output_schema).fields]
    key_types = ", ".join(f"_key{i} {df.schema[k].dataType.simpleString()}" for i, k in enumerate(keys))
    runner = _Piece(
        fn, len(keys), keys.index(start), piece_us,
        f"{fn.output_schema}, {key_types}, {PIECE} BIGINT, {ENTRY} STRING, {EXIT} STRING",
    )
    piece = F.floor((F.unix_micros(F.col(time_col)) - F.col(start)) / F.lit(piece_us)).cast("bigint")
    rows = df.withColumn(PIECE, piece)
    own = [f"_key{i}" for i in range(len(keys))]
    place = [*own, PIECE]

    def run(pieces: DataFrame) -> DataFrame:
        return session.stored(keyed_process(pieces, [*keys, PIECE, ENTRY], order, time_col, runner), "pieces")

    def handed_on(ran: DataFrame) -> DataFrame:
        return ran.where(F.col(EXIT).isNotNull()).select(*own, (F.col(PIECE) + 1).alias(PIECE), F.col(EXIT).alias(ENTRY)).distinct()

    ran = run(rows.withColumn(ENTRY, F.lit(FRESH)))
    todo = handed_on(ran)
    if todo.isEmpty():
        return ran.select(*names)
    long_keys = todo.select(*own).distinct().select(*[F.col(o).alias(k) for o, k in zip(own, keys)])
    rows = session.stored(rows.where(F.col(PIECE) > 0).join(long_keys, keys, "left_semi"), "long-keys")
    while not todo.isEmpty():
        again = run(rows.join(todo.select(*[F.col(o).alias(k) for o, k in zip(own, keys)], PIECE, ENTRY), [*keys, PIECE]))
        todo = session.stored(handed_on(again).join(handed_on(ran), [*place, ENTRY], "left_anti"), "states")
        ran = ran.union(again)

    steps = ran.where(F.col(EXIT).isNotNull()).select(
        *own, F.col(PIECE).alias("piece"), F.col(ENTRY).alias("entry"), F.col(EXIT).alias("exit")
    )
    way = keyed_process(steps, own, ["piece", "entry"], "piece", _Way(f"{key_types}, {PIECE} BIGINT, _true STRING"))
    return (
        ran.where(F.col(EXIT).isNull()).join(way, place, "left")
        .where(F.col(ENTRY) == F.coalesce("_true", F.lit(FRESH))).select(*names)
    )
