"""Run a caller-supplied function over each key's ordered rows with state.

This is the general escape hatch for per-key logic that window functions
cannot express: the function sees one row at a time, in order, and may read,
set and clear per-key state and schedule timers that fire (in event time)
before the first later row at or past their time, or at the end of the key.

Batch execution hash-partitions on the key, sorts within partitions and
streams each partition's Arrow batches through ``mapInPandas``. State is
carried across batch boundaries, so memory stays bounded by one key's state,
never by a key's row count. Streaming execution (``ledgerlens.streaming``)
uses the same functions on ``transformWithStateInPandas``.

Rows of one key are processed in one task because each row's outcome depends
on all earlier rows of that key; use the window-based operators where the
logic can be stated as a scan, since those split hot keys. A rule whose memory
is short can be cut into pieces instead (``ledgerlens.operators.chained``).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import ship_by_value


class Context:
    """What a keyed function sees: its key, the row time, state and timers."""

    __slots__ = ("key", "time", "state", "_timers", "_timer_set")

    def __init__(self, key: Any):
        self.key = key
        self.time: int | None = None
        self.state: dict[str, Any] = {}
        self._timers: list[int] = []
        self._timer_set: set[int] = set()

    def register_timer(self, when: int) -> None:
        """Fire ``on_timer(when)`` before the first row at or past ``when``."""
        if when not in self._timer_set:
            self._timer_set.add(when)
            heapq.heappush(self._timers, when)

    def delete_timer(self, when: int) -> None:
        """Cancel a pending timer; unknown times are ignored."""
        if when in self._timer_set:
            self._timer_set.discard(when)
            self._timers.remove(when)
            heapq.heapify(self._timers)

    def pending_timers(self) -> list[int]:
        return sorted(self._timers)

    def clear(self) -> None:
        """Drop all state and timers of the key."""
        self.state.clear()
        self._timers.clear()
        self._timer_set.clear()

    def _due(self, upto: int | None) -> Iterator[int]:
        while self._timers and (upto is None or self._timers[0] <= upto):
            when = heapq.heappop(self._timers)
            self._timer_set.discard(when)
            yield when


class KeyedFunction:
    """Base class for per-key ordered logic.

    ``output_schema`` is a DDL string. ``process`` and ``on_timer`` yield
    output tuples in that column order. Times are microseconds since the epoch.
    """

    output_schema: str = ""

    def process(self, row: Any, ctx: Context) -> Iterable[tuple]:
        raise NotImplementedError

    def on_timer(self, when: int, ctx: Context) -> Iterable[tuple]:
        return ()

    def on_end(self, ctx: Context) -> Iterable[tuple]:
        """After the key's last row in a batch run, before the timers that are left fire."""
        return ()


def _micros(series: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(series):
        s = series
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]").astype("int64")
    return series.astype("int64")


def drive_rows(fn: KeyedFunction, ctx: Context, rows: list, times: list[int],
               out: list[tuple]) -> None:
    """Feed ordered rows of one key through ``fn``; fire due timers first."""
    timers = ctx._timers
    for t, row in zip(times, rows):
        if timers and timers[0] <= t:
            for when in ctx._due(t):
                ctx.time = when
                out.extend(fn.on_timer(when, ctx))
        ctx.time = t
        out.extend(fn.process(row, ctx))


def finish(fn: KeyedFunction, ctx: Context) -> list[tuple]:
    """End of input for a key: every remaining timer fires."""
    out: list[tuple] = list(fn.on_end(ctx))
    for when in ctx._due(None):
        ctx.time = when
        out.extend(fn.on_timer(when, ctx))
    return out


def keyed_process(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    time_col: str,
    fn: KeyedFunction,
) -> DataFrame:
    """Apply ``fn`` to each key's rows in ``order``; returns its output rows.

    ``key`` is a column or several (then the function sees a tuple).
    ``time_col`` (a timestamp or integer column) is the event time seen by
    timers. Rows with a null key column are skipped.
    """
    ship_by_value()
    schema = T._parse_datatype_string(fn.output_schema)
    names = [f.name for f in schema.fields]
    keys = [key] if isinstance(key, str) else list(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    prepared = (
        df.filter(present)
        .repartition(*[F.col(k) for k in keys])
        .sortWithinPartitions(*[F.col(k) for k in keys], *[F.col(c) for c in order])
    )
    key_of = (lambda pdf: pdf[keys[0]].to_numpy()) if len(keys) == 1 else (
        lambda pdf: pd.MultiIndex.from_frame(pdf[keys]).to_numpy()
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx: Context | None = None
        for pdf in batches:
            out: list[tuple] = []
            if len(pdf):
                kv = key_of(pdf)
                rows = list(pdf.itertuples(index=False))
                times = _micros(pdf[time_col]).tolist()
                cuts = (np.flatnonzero(kv[1:] != kv[:-1]) + 1).tolist()
                bounds = [0, *cuts, len(kv)]
                for a, b in zip(bounds[:-1], bounds[1:]):
                    k = kv[a]
                    if ctx is None or ctx.key != k:
                        if ctx is not None:
                            out.extend(finish(fn, ctx))
                        ctx = Context(k)
                    drive_rows(fn, ctx, rows[a:b], times[a:b], out)
            if out:
                yield pd.DataFrame.from_records(out, columns=names)
        if ctx is not None:
            tail = finish(fn, ctx)
            if tail:
                yield pd.DataFrame.from_records(tail, columns=names)

    return prepared.mapInPandas(run, schema)
