"""Topic jobs equal a direct Python reading of the same records."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from folders import roots

from ledgerlens.plans import topics


@pytest.fixture(scope="module", params=roots("sf0.01", "odd"), ids=lambda r: r.rsplit("/", 1)[-1])
def records(request, spark):
    root = request.param
    rows = spark.read.parquet(f"{root}/topic_records.parquet").collect()
    first = {}
    for r in rows:
        first.setdefault((r.topic, r.partition, r.offset), r)
    return root, first


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _usable_tokens(first):
    out = {}
    for k, r in first.items():
        v = _text(r.value)
        if v is None or re.fullmatch(" +", v):
            continue
        out[k] = (r.timestamp, v.split(" ", 1)[0])
    return out


def test_decode(spark, records):
    root, first = records
    got = {(r.topic, r.partition, r.offset): (r.key, r.value)
           for r in topics.topic_decode(spark, root).collect()}
    assert got == {k: (_text(r.key), _text(r.value)) for k, r in first.items()}


def test_first_tokens_and_counts(spark, records):
    root, first = records
    toks = _usable_tokens(first)
    got = {(r.topic, r.partition, r.offset): r.token for r in topics.first_tokens(spark, root).collect()}
    assert got == {k: t for k, (_, t) in toks.items()}
    counts = {r.token: r["count"] for r in topics.first_token_count(spark, root).collect()}
    assert counts == Counter(t for _, t in toks.values())


def test_running_count(spark, records):
    root, first = records
    toks = _usable_tokens(first)
    seen = Counter()
    want = {}
    for k in sorted(toks, key=lambda k: (toks[k][0], *k)):
        seen[toks[k][1]] += 1
        want[k] = seen[toks[k][1]]
    got = {(r.topic, r.partition, r.offset): r["count"]
           for r in topics.first_token_running_count(spark, root).collect()}
    assert got == want


def test_word_count(spark, records):
    root, first = records
    want = Counter()
    for r in first.values():
        v = _text(r.value)
        if v is not None:
            want.update(re.findall(r"[a-z0-9_]+", v.lower()))
    got = {r.word: r["count"] for r in topics.topic_word_count(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("size,slide,job", [
    (60, 60, topics.tumbling_first_token_count),
    (5, 1, topics.sliding_first_token_count),
])
def test_windowed_token_counts(spark, records, size, slide, job):
    root, first = records
    want = Counter()
    for ts, token in _usable_tokens(first).values():
        sec = ts.replace(tzinfo=None).timestamp() if ts.tzinfo else ts.timestamp()
        pane = int(sec // slide)
        for k in range(size // slide):
            want[((pane - k) * slide, token)] += 1
    got = {(int(r.window_start.timestamp()), r.token): r["count"] for r in job(spark, root).collect()}
    assert got == dict(want)


def test_hourly_shares(spark, records):
    root, first = records
    hours = Counter()
    for t, token in _usable_tokens(first).values():
        hours[t.replace(minute=0, second=0, microsecond=0), token] += 1
    totals = Counter()
    for (hour, _), n in hours.items():
        totals[hour] += n
    want = {}
    for hour in totals:
        before = hour - dt.timedelta(hours=1)
        for token in {t for h, t in hours if h in (hour, before)}:
            n = hours[hour, token]
            earlier = hours[before, token] / totals[before] if totals[before] else None
            want[hour, token] = (hour + dt.timedelta(hours=1), n, n / totals[hour], earlier)
    got = {
        (r.window_start, r.token): (r.window_end, r["count"], r.share, r.previous_share)
        for r in topics.token_share_hourly(spark, root).collect()
    }
    assert got == want
