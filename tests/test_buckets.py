"""The bucketed scans give the same answers whatever the bucket size.

Tiny buckets put nearly every row next to a bucket boundary, so the
cross-bucket carry (summaries, halos, quiet-point segments) is exercised on
almost every row.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest
import rules_by_row as R
from folders import roots
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators import alerts as A
from ledgerlens.operators import rules
from ledgerlens.operators.keyed_process import keyed_process
from ledgerlens.operators.ordered import Prefix, range_bucket, running

ROOT = roots("odd", "sf0.01")[0]


@pytest.fixture(scope="module")
def per(spark):
    raw = [r.asDict() for r in spark.read.parquet(f"{ROOT}/transactions.parquet").collect()]
    return R.clean_rows(raw)


def _raw(spark):
    return spark.read.parquet(f"{ROOT}/transactions.parquet")


@pytest.mark.parametrize("seconds", [1, 7, 30])
def test_toggle_and_state_with_tiny_buckets(spark, per, seconds):
    a = A.annotate(_raw(spark), bucket_seconds=seconds)
    assert {r.txn_id for r in a.filter("toggle_alert").collect()} == R.toggle(per)
    assert {r.txn_id for r in a.filter("strict_alert").collect()} == R.strict(per)
    state = {r.account_id: r.txn_id for r in a.filter("is_last AND arms").collect()}
    assert state == R.toggle_state(per)


@pytest.mark.parametrize("seconds", [1, 45])
def test_strict_halo_with_tiny_buckets(spark, per, seconds):
    got = {r.txn_id for r in A.strict_alerts(_raw(spark), bucket_seconds=seconds).collect()}
    assert got == R.strict(per)
    stale = A.strict_alerts(_raw(spark), stale_deadlines=True, bucket_seconds=seconds)
    assert {r.txn_id for r in stale.collect()} == R.strict(per, stale=True)


def test_quiet_segments_with_tiny_buckets(spark, per):
    pieces = rules.quiet_segments(_raw(spark), A.DEFAULTS, "ts", bucket_seconds=3)
    fn = rules.ToggleRule(A.DEFAULTS, "ts", cancel_timers=False)
    out = keyed_process(pieces, ["account_id", "segment"], ["ts", "txn_id"], "ts", fn)
    assert {r.txn_id for r in out.collect()} == R.toggle_stale(per)


rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 3),                                          # key
        st.one_of(st.none(), st.integers(-50, 50)),                 # value
    ),
    min_size=1, max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(1, 5))
def test_running_matches_pandas(spark, rows, width):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k int, v int")
    out = running(df, ["k"], ["seq"], range_bucket(F.col("seq"), width), [
        Prefix("s", "sum", F.col("v")),
        Prefix("c", "count", F.lit(1)),
        Prefix("m", "max", F.col("v")),
        Prefix("p", "max", F.col("v"), inclusive=False),
        Prefix("f", "min", F.struct(F.col("seq"), F.col("v"))),
    ])
    got = {r.seq: (r.s, r.c, r.m, r.p, r.f["v"]) for r in out.collect()}
    pdf = pd.DataFrame(data, columns=["seq", "k", "v"])
    want = {}
    for _, g in pdf.groupby("k"):
        total, count, best, first = None, 0, None, None
        for seq, v in zip(g["seq"], g["v"]):
            v = None if v is None or (isinstance(v, float) and math.isnan(v)) else int(v)
            before = best
            count += 1
            if v is not None:
                total = v if total is None else total + v
                best = v if best is None else max(best, v)
            if first is None:
                first = ("set", v)
            want[int(seq)] = (total, count, best, before, first[1])
    assert got == want
