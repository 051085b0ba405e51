"""Keyed functions on a stream: ordered per key, exactly once, restartable.

``keyed_stream`` runs a ``KeyedFunction`` (the same classes the batch
``keyed_process`` runs) on ``transformWithStateInPandas``. Keys are dealt over a
fixed number of groups, so the cost of a visit to the state store is shared by
many keys. Per group the state store (checkpointed with the query) keeps:

* per key the function's own state and pending timers, and the frontier, the
  order values of the last row handed to the function;
* with a hold, the rows that may still be preceded by a late row, in
  half-day slots of event time, so a batch touches only the slots it
  fills or releases.

With ``hold`` (a watermark delay) rows wait until the watermark passes them,
then go through the function in ``order``; a row behind the frontier is a
replay and is dropped. So rows that arrive out of order, within the hold,
give the same output as the batch run, and a restart from the checkpoint
neither repeats nor loses output. An event-time timer at the oldest held row
flushes groups that receive no new rows. Without a hold, each micro-batch's
rows are processed at once, sorted by ``order``; this suits feeds that arrive
in order per key.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ledgerlens import ship_by_value
from ledgerlens.session import ensure_state_store
from ledgerlens.operators.keyed_process import Context, KeyedFunction, _micros, drive_rows

MACHINE_SCHEMA = T.StructType([T.StructField("blob", T.BinaryType())])
DROP, GROUP = "_drop", "_group"
# Groups that receive (and discard) rows without a usable key.
DROP_GROUPS = 16
# Keys share this many groups. Checkpoints depend on it.
KEY_GROUPS = 128
# Held rows are stored per half day of event time: few visits to the store, each for many rows.
SLOT_US = 43_200_000_000
SLOT_SCHEMA = T.StructType([T.StructField("slot", T.LongType())])


_NUMERIC_TIME = (T.TimestampType, T.TimestampNTZType)
_DOUBLE = (T.DoubleType, T.FloatType)


def _held_schema(schema: T.StructType) -> T.StructType:
    """Input schema as held in state: timestamps as microseconds and
    doubles as text, so null and NaN stay apart."""
    fields = []
    for f in schema.fields:
        dt = f.dataType
        if isinstance(dt, _NUMERIC_TIME):
            dt = T.LongType()
        elif isinstance(dt, _DOUBLE):
            dt = T.StringType()
        fields.append(T.StructField(f.name, dt))
    return T.StructType(fields)


def _missing(v) -> bool:
    return v is None or v is pd.NA or (isinstance(v, float) and v != v)


def _caster(dt: T.DataType):
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return lambda v: None if _missing(v) else int(v)
    if isinstance(dt, T.BooleanType):
        return lambda v: None if _missing(v) else bool(v)
    return lambda v: None if v is None or v is pd.NA else v


def _from_text(v):
    return None if v is None else float(v)


def _to_text(v):
    if v is None:
        return None
    f = float(v)
    if f != f:
        return "NaN"
    if f in (float("inf"), float("-inf")):
        return "Infinity" if f > 0 else "-Infinity"
    return repr(f)


class _OrderedProcessor(StatefulProcessor):
    def __init__(self, make_fn: Callable[[], KeyedFunction], schema: T.StructType,
                 key: str, order: Sequence[str], time_col: str, hold: bool,
                 out_schema: T.StructType):
        self.make_fn = make_fn
        self.schema = schema
        self.held_schema = _held_schema(schema)
        self.columns = [f.name for f in schema.fields]
        self.casts = [_caster(f.dataType) for f in self.held_schema.fields]
        self.ts_cols = [f.name for f in schema.fields if isinstance(f.dataType, _NUMERIC_TIME)]
        self.dbl_cols = [f.name for f in schema.fields if isinstance(f.dataType, _DOUBLE)]
        self.out_names = [f.name for f in out_schema.fields]
        self.out_dbl = [isinstance(f.dataType, _DOUBLE) for f in out_schema.fields]
        self.hold = hold
        self.time_at = self.columns.index(time_col)
        self.key_at = self.columns.index(key)
        self.time_col = time_col
        #: A row's key and order values, the same for every copy of the row.
        self.place = itemgetter(self.key_at, *(self.columns.index(c) for c in order))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.fn = self.make_fn()
        self.keys = handle.getValueState("keys", MACHINE_SCHEMA)
        # Held rows, one entry per slot of event time, so a micro-batch reads
        # and writes only the slots it adds to or releases.
        self.waiting = handle.getMapState("waiting", SLOT_SCHEMA, MACHINE_SCHEMA)

    # state ------------------------------------------------------------------
    def _load(self) -> tuple[dict, dict[int, int]]:
        """Per key its function state, timers and frontier; per slot of held rows the oldest time."""
        return pickle.loads(self.keys.get()[0]) if self.keys.exists() else ({}, {})

    def _slot_rows(self, slot: int) -> list[tuple]:
        return pickle.loads(self.waiting.getValue((slot,))[0])

    def _put_slot(self, slots: dict[int, int], slot: int, rows: list[tuple]) -> None:
        if rows:
            self.waiting.updateValue((slot,), (pickle.dumps(rows),))
            slots[slot] = min(r[self.time_at] for r in rows)
        elif slots.pop(slot, None) is not None:
            self.waiting.removeKey((slot,))

    def _records(self, pdf: pd.DataFrame) -> list[tuple]:
        """Typed Python tuples in input column order, times in microseconds."""
        cols = []
        for name in self.columns:
            col = pdf[name]
            if name in self.ts_cols:
                col = _micros(col).astype(object).where(col.notna(), None)
            cols.append(col.tolist())
        return [tuple(c(v) for c, v in zip(self.casts, row)) for row in zip(*cols)]

    # processing -------------------------------------------------------------
    def _release(self, slots: dict[int, int], new: list[tuple], limit: int) -> list[tuple]:
        """Rows before ``limit``, held or new; the other new rows are held, without copies."""
        t_i = self.time_at
        ready, later = [], {}
        for r in new:
            if r[t_i] < limit:
                ready.append(r)
            else:
                later.setdefault(r[t_i] // SLOT_US, []).append(r)
        for slot in [s for s, oldest in slots.items() if oldest < limit or s in later]:
            rows = self._slot_rows(slot)
            ready.extend(r for r in rows if r[t_i] < limit)
            later[slot] = [r for r in rows if r[t_i] >= limit] + later.get(slot, [])
        for slot, rows in later.items():
            self._put_slot(slots, slot, list({self.place(r): r for r in reversed(rows)}.values()))
        if slots:
            self.handle.registerTimer(min(slots.values()) // 1000 + 1)
        return ready

    def _step(self, new: list[tuple], watermark_ms: int) -> Iterator[pd.DataFrame]:
        keys, slots = self._load()
        ready = self._release(slots, new, max(watermark_ms, 0) * 1000) if self.hold else new
        ready.sort(key=self.place)
        fresh, places, last = [], [], None
        for r in ready:
            place = self.place(r)
            if place == last:
                continue
            if last is None or place[0] != last[0]:
                frontier = keys[place[0]][2] if place[0] in keys else None
            last = place
            if frontier is None or place > frontier:
                fresh.append(r)
                places.append(place)
        out: list[tuple] = []
        if fresh:
            view = pd.DataFrame.from_records(fresh, columns=self.columns)
            times = view[self.time_col].tolist()
            for c in self.ts_cols:
                view[c] = pd.to_datetime(view[c], unit="us")
            for c in self.dbl_cols:
                view[c] = pd.Series([_from_text(v) for v in view[c]], dtype=object)
            rows = list(view.itertuples(index=False))
            cuts = [i for i in range(1, len(places)) if places[i][0] != places[i - 1][0]]
            for a, b in zip([0, *cuts], [*cuts, len(rows)]):
                key = places[a][0]
                ctx = Context(key)
                state, timers, _ = keys.get(key, ({}, (), None))
                ctx.state.update(state)
                for t in timers:
                    ctx.register_timer(t)
                drive_rows(self.fn, ctx, rows[a:b], times[a:b], out)
                keys[key] = ctx.state, ctx.pending_timers(), places[b - 1]
        self.keys.update((pickle.dumps((keys, slots)),))
        if out:
            enc = [
                tuple(_to_text(v) if d else v for v, d in zip(row, self.out_dbl)) for row in out
            ]
            yield pd.DataFrame.from_records(enc, columns=self.out_names)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0]:
            for _ in rows:
                pass
            return
        new = []
        for pdf in rows:
            new.extend(self._records(pdf))
        yield from self._step(new, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if key[0]:
            return
        yield from self._step([], timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def keyed_stream(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    time_col: str,
    make_fn: Callable[[], KeyedFunction],
    hold: str | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Run ``make_fn()``'s function per key over a streaming DataFrame.

    ``order`` must be unique per key and start with ``time_col``; a row whose
    order values equal an earlier row's is a replay. ``hold`` is a watermark delay such as
    ``"2 days"``; rows are judged once the watermark passes them. Rows with a
    null key are dropped, as are rows failing ``keep``; both filters come
    after the watermark, so every arriving row advances event time.
    """
    ship_by_value()
    ensure_state_store(df.sparkSession)
    fn = make_fn()
    schema = df.schema
    if hold:
        df = df.withWatermark(time_col, hold)
    # Unusable rows are not filtered out before the stateful step: Catalyst
    # would push such a filter below the watermark and those rows would no
    # longer advance event time. They go to a few salted groups and are
    # discarded there.
    drop = F.col(key).isNull()
    if keep is not None:
        drop = drop | ~F.coalesce(keep, F.lit(False))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(DROP_GROUPS))
    df = df.withColumn(DROP, drop).withColumn(
        GROUP, F.when(drop, salt).otherwise(F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)))
    )
    for f in schema.fields:
        if isinstance(f.dataType, _DOUBLE):
            df = df.withColumn(f.name, F.col(f.name).cast("string"))
    out_schema = T._parse_datatype_string(fn.output_schema)
    wire = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, _DOUBLE) else f.dataType)
        for f in out_schema.fields
    ])
    proc = _OrderedProcessor(make_fn, schema, key, order, time_col, bool(hold), out_schema)
    out = df.groupBy(DROP, GROUP).transformWithStateInPandas(
        statefulProcessor=proc,
        outputStructType=wire,
        outputMode="Append",
        timeMode="EventTime" if hold else "None",
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in out_schema.fields])
