"""The state store of keyed streams is visited per group of keys, not per key."""

from __future__ import annotations

from tables import at
from test_streaming import Feed, _tx

from ledgerlens.operators.rules import RunningTotal, ToggleRule
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import read_table_stream
from ledgerlens.streaming import keyed, sinks


class Store:
    """A state variable in memory that counts how often it is visited."""

    def __init__(self):
        self.rows, self.visits = {}, 0

    def exists(self):
        self.visits += 1
        return () in self.rows

    def get(self):
        return self.getValue(())

    def update(self, value):
        self.updateValue((), value)

    def getValue(self, key):
        self.visits += 1
        return self.rows[key]

    def updateValue(self, key, value):
        self.visits += 1
        self.rows[key] = value

    def removeKey(self, key):
        self.visits += 1
        del self.rows[key]


class Handle:
    def __init__(self):
        self.stores = []

    def getValueState(self, *_):
        self.stores.append(Store())
        return self.stores[-1]

    getMapState = getValueState

    def registerTimer(self, when):
        pass


def test_keys_of_a_group_share_visits_to_the_state_store():
    fn = RunningTotal()
    schema = SCHEMAS["transactions"]
    out = keyed.T._parse_datatype_string(fn.output_schema)
    processor, handle = keyed._OrderedProcessor(RunningTotal, schema, "account_id", ["ts", "txn_id"], "ts", True, out), Handle()
    processor.init(handle)
    rows = [(n, n % 1000, 1_000_000 * (n + 1), "1.0", 0) for n in range(3000)]
    assert not list(processor._step(rows + rows[:5], -1))
    # The second half of the rows waits for a later watermark; copies of released rows are dropped.
    first, = processor._step(rows[:5], 1_500_500)
    second, = processor._step(rows[:5], 10_000_000)
    assert (len(first), len(second)) == (1500, 1500)
    assert set(second.groupby("account_id").running_count.max()) == {3}
    assert sum(s.visits for s in handle.stores) < 30


def test_a_keyed_function_runs_on_a_stream_in_order(spark):
    feed = Feed(spark, "transactions")
    feed.land([_tx(2, 1, 10, 600.0)])
    feed.land([_tx(1, 1, 0, 0.5)])
    # Made-up rows without an account advance the watermark.
    feed.land([(98, None, at(7200), None, at(7200))])
    feed.land([(99, None, at(7201), None, at(7201))])
    rows = read_table_stream(spark, feed.landing, "transactions", 1)
    alerts = keyed.keyed_stream(rows, "account_id", ["ts", "txn_id"], "ts", ToggleRule, hold="1 hour")
    sinks.run(sinks.start(alerts, f"{feed.dir}/cp", path=f"{feed.dir}/alerts"))
    assert [r.txn_id for r in spark.read.parquet(f"{feed.dir}/alerts").collect()] == [2]
