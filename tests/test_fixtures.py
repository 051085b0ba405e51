"""Hand-built inputs with known answers, including the awkward rows."""

from __future__ import annotations

import math

import pytest
from tables import at, write_tables

from ledgerlens.plans import records, text, topics, transactions

# Transactions per account as (amount, second); alert seconds expected under
# strict, toggle, strict with stale deadlines, toggle with stale deadlines.
ACCOUNTS = {
    1: ([(0.5, 0), (600, 10)], (10, 10, 10, 10)),              # basic match
    2: ([(1.0, 0), (600, 10)], (None, 10, None, 10)),          # small bound
    3: ([(0.5, 0), (500, 10)], (None, 10, None, 10)),          # large bound
    4: ([(0.5, 0), (20, 5), (600, 10)], (None,) * 4),          # must be adjacent
    5: ([(0.5, 0), (0.5, 5), (600, 10)], (10, None, 10, None)),  # even run of smalls
    6: ([(0.5, 0), (0.5, 5), (0.5, 8), (600, 10)], (10, 10, 10, 10)),  # odd run
    7: ([(0.5, 0), (600, 60)], (None,) * 4),                   # at the deadline
    8: ([(0.5, 0), (600, 59)], (59, 59, 59, 59)),              # just before it
    9: ([(0.5, 0), (600, 10), (700, 20)], (10, 10, 10, 10)),   # one alert per arming
    10: ([(0.5, 0), (20, 10), (0.5, 50), (600, 70)], (70, 70, None, None)),  # stale loses one
    11: ([(-5, 0), (600, 10)], (10, 10, 10, 10)),              # negative is small
    12: ([(600, 0), (0.5, 10)], (None,) * 4),                  # order matters
    13: ([(0.5, 0), (0.5, 70), (600, 80)], (80, 80, 80, 80)),  # expiry restarts the run
    14: ([(0.5, 0), (20, 10), (0.5, 50), (0.5, 65), (600, 70)], (70, None, 70, 70)),
    15: ([(0.5, 0), (600, 0)], (0, 0, 0, 0)),                  # id breaks a time tie
    16: ([(0.5, 0), (float("nan"), 10)], (None,) * 4),         # NaN is not large
}


def _transactions():
    rows = []
    for acct, (txns, _) in ACCOUNTS.items():
        for i, (amount, sec) in enumerate(txns):
            rows.append((acct * 100 + i, acct, at(sec), float(amount), at(sec)))
    # Made-up dirty rows: an exact replay, a row without account, one without time.
    rows.append(rows[0])
    rows.append((9001, None, at(5), 0.5, at(5)))
    rows.append((9002, 1, None, 600.0, at(6)))
    return rows


@pytest.fixture(scope="module")
def tx_root(spark):
    return write_tables(spark, transactions=_transactions())


def _alert_seconds(df, time_col="ts"):
    out = {}
    for r in df.collect():
        out[r.account_id] = int((getattr(r, time_col) - at(0)).total_seconds())
    return out


@pytest.mark.parametrize("job,col", [
    (transactions.alerts_strict, 0),
    (transactions.transaction_alerts, 1),
    (transactions.alerts_strict_stale_deadlines, 2),
    (transactions.alerts_toggle_stale_deadlines, 3),
    (transactions.keyed_state_processor, 1),
])
def test_alert_rules_on_accounts(spark, tx_root, job, col):
    got = _alert_seconds(job(spark, tx_root))
    want = {a: exp[col] for a, (_, exp) in ACCOUNTS.items() if exp[col] is not None}
    assert got == want


def test_arrival_rules_use_arrival_time(spark, tx_root):
    got = _alert_seconds(transactions.transaction_alerts_arrival_time(spark, tx_root), "arrived_at")
    want = {a: exp[1] for a, (_, exp) in ACCOUNTS.items() if exp[1] is not None}
    # The row without ts still has an account and an arrival time, so it is
    # judged: account 1 gets the 600.00 at second 6, right after 0.5 at 0.
    want[1] = 6
    assert got == want
    lit = _alert_seconds(transactions.transaction_alerts_literal(spark, tx_root), "arrived_at")
    want_lit = {a: exp[3] for a, (_, exp) in ACCOUNTS.items() if exp[3] is not None}
    want_lit[1] = 6
    assert lit == want_lit


def test_clean_and_quarantine(spark, tx_root):
    clean = transactions.transactions_clean(spark, tx_root)
    assert clean.count() == sum(len(t) for t, _ in ACCOUNTS.values())
    q = {r.txn_id: r.reason for r in transactions.transactions_quarantine(spark, tx_root).collect()}
    assert q == {9001: "null_account_id", 9002: "null_ts"}


def test_pairs_and_state(spark, tx_root):
    pairs = {r.txn_id: (r.small_txn_id, r.gap_ms)
             for r in transactions.small_large_pairs(spark, tx_root).collect()}
    assert pairs[101] == (100, 10_000)
    assert pairs[801] == (800, 59_000)
    assert pairs[1501] == (1500, 0)
    state = {r.account_id: r.armed_txn_id
             for r in transactions.alert_rule_state(spark, tx_root).collect()}
    # Accounts whose last row arms the toggle flag: 12 ends with 0.5 after a large.
    assert state == {12: 1201}


def test_running_total_keeps_null_and_nan(spark, tx_root):
    rows = {r.txn_id: r for r in transactions.account_running_total(spark, tx_root).collect()}
    assert rows[1601].running_total == 0.5 and rows[1601].running_count == 2
    assert math.isnan(rows[1601].amount)
    mx = {r.txn_id: r.running_max for r in transactions.account_running_max(spark, tx_root).collect()}
    assert mx[1601] == 0.5 and mx[1101] == 600.0


# Triples: key f0, carried f1, measured f2 ---------------------------------

TRIPLES = [(0, 0, 1, 0), (1, 0, 1, 1), (2, 0, 2, 2), (3, 0, 1, 3), (4, 1, 2, 5), (5, 1, 2, 9),
           (6, 1, 2, 11), (7, 1, 2, 13), (8, 2, 7, 5), (9, 2, 8, 3), (10, 2, 9, 5), (11, 2, 6, 8),
           (12, None, 1, 4), (13, 3, None, 2), (14, 3, 4, None), (15, 3, 5, 1)]


@pytest.fixture(scope="module")
def triples_root(spark):
    return write_tables(spark, triples=TRIPLES)


def test_running_max_carries_first_row(spark, triples_root):
    got = {r.seq: (r.f0, r.f1, r.f2, r.text)
           for r in records.running_max(spark, triples_root).collect()}
    assert got[2] == (0, 1, 2, "(0,1,2)")
    assert got[11] == (2, 7, 8, "(2,7,8)")
    assert got[15] == (3, None, 2, "(3,null,2)")
    assert 12 not in got and 14 not in got


def test_running_max_max_row(spark, triples_root):
    got = {r.seq: (r.f1, r.f2) for r in records.running_max_max_row(spark, triples_root).collect()}
    assert [got[s] for s in (8, 9, 10, 11)] == [(7, 5), (7, 5), (7, 5), (6, 8)]
    assert got[2] == (2, 2) and got[3] == (1, 3)


# Text -----------------------------------------------------------------------

LINES = ["Alder Birch Cedar", "Alder Alder Alder", "Birch Birch Birch", "Cedar Cedar Cedar",
         "a b", "a  b", " a", "a b  ", "", "   ", "a\tb c", "Hello, World!", "café_1 x-y",
         "x y", "trailing\r"]


@pytest.fixture(scope="module")
def text_root(spark):
    rows = [(i, at(100 + i // 4), line) for i, line in enumerate(LINES)]
    return write_tables(spark, text_lines=rows)


def _tokens(df, col):
    out = {}
    for r in df.orderBy("line_no", "pos").collect():
        out.setdefault(r.line_no, []).append(getattr(r, col))
    return out


def test_tokenizers(spark, text_root):
    w = _tokens(text.word_tokens(spark, text_root), "word")
    ws = _tokens(text.whitespace_tokens(spark, text_root), "token")
    idx = {line: i for i, line in enumerate(LINES)}
    assert w.get(idx["a  b"]) == ["a", "b"] and ws[idx["a  b"]] == ["a", "", "b"]
    assert ws[idx[" a"]] == ["", "a"] and ws[idx["a b  "]] == ["a", "b"]
    assert ws[idx[""]] == [""] and idx["   "] not in ws and idx["   "] not in w
    assert ws[idx["a\tb c"]] == ["a", "b", "c"]
    assert w[idx["Hello, World!"]] == ["hello", "world"]
    assert w[idx["café_1 x-y"]] == ["caf", "_1", "x", "y"]
    assert ws[idx["café_1 x-y"]] == ["café_1", "x-y"]
    assert ws[idx["x y"]] == ["x y"] and w[idx["x y"]] == ["x", "y"]
    assert ws[idx["trailing\r"]] == ["trailing"]


def test_word_count_example(spark, text_root):
    counts = {r.word: r["count"] for r in text.word_count(spark, text_root).collect()}
    assert counts["alder"] == 4 and counts["birch"] == 4 and counts["cedar"] == 4


def test_sliding_windows_example(spark):
    rows = [(1, at(100), "a"), (2, at(101), "a"), (3, at(101), "b"), (4, at(104), "a")]
    root = write_tables(spark, text_lines=rows)
    got = {(int((r.window_start - at(0)).total_seconds()), r.word): r["count"]
           for r in text.sliding_word_count(spark, root).collect()}
    a = {96: 1, 97: 2, 98: 2, 99: 2, 100: 3, 101: 2, 102: 1, 103: 1, 104: 1}
    b = {97: 1, 98: 1, 99: 1, 100: 1, 101: 1}
    assert got == {**{(s, "a"): c for s, c in a.items()}, **{(s, "b"): c for s, c in b.items()}}
    tumbling = {(int((r.window_start - at(0)).total_seconds()), r.word): r["count"]
                for r in text.tumbling_word_count(spark, root).collect()}
    assert tumbling == {(100, "a"): 3, (100, "b"): 1}


# Topic records ----------------------------------------------------------------

def test_first_tokens(spark):
    values = [b"get /a", b"put get", b"get /b", b"GET /c", None, b"get", b" lead", b"   ",
              b"", b"tab\tsep x", b"bad \xff\xfe bytes"]
    rows = [(b"k", v, "t", 0, i, at(i), 0) for i, v in enumerate(values)]
    rows.append(rows[0])  # made-up redelivery of offset 0
    root = write_tables(spark, topic_records=rows)
    toks = {r.offset: r.token for r in topics.first_tokens(spark, root).collect()}
    assert toks == {0: "get", 1: "put", 2: "get", 3: "GET", 5: "get", 6: "", 8: "",
                    9: "tab\tsep", 10: "bad"}
    counts = {r.token: r["count"] for r in topics.first_token_count(spark, root).collect()}
    assert counts["get"] == 3 and counts[""] == 2
    run = {r.offset: r["count"] for r in topics.first_token_running_count(spark, root).collect()}
    assert (run[0], run[2], run[5]) == (1, 2, 3)
    dec = {r.offset: r.value for r in topics.topic_decode(spark, root).collect()}
    assert dec[10] == "bad �� bytes" and dec[4] is None and len(dec) == len(values)


# People and items ------------------------------------------------------------

def test_adults(spark):
    people = [("tom-m", 24), ("tom-o", 45), ("tom-f", 26), ("tom", 2), ("a", 18), ("b", 17),
              ("c", None), (" Spaced ", 230), ("", 18), ("a", 18)]
    root = write_tables(spark, people=people)
    got = sorted((r.name, r.age, r.text) for r in records.adults(spark, root).collect())
    assert ("tom-m", 24, "Person{name='tom-m', age=24}") in got
    assert [g[0] for g in got].count("a") == 2
    assert {g[0] for g in got} == {"tom-m", "tom-o", "tom-f", "a", " Spaced ", ""}


def test_item_validation(spark):
    items = [(1, at(0), "name7", "7"), (2, at(1), "name07", "07"), (3, at(2), None, "5"),
             (4, at(3), "name5", None), (5, at(4), "name 5", " 5"), (6, at(5), "name100", "100"),
             (7, at(6), "Name5", "5"), (8, at(7), "name0", "0"), (9, at(8), "name99", "99")]
    root = write_tables(spark, item_feed=items)
    reasons = {r.seq: r.reason for r in records.item_feed_validate(spark, root).collect()}
    assert reasons == {2: "bad_id", 3: "null_name", 4: "null_id", 5: "bad_id", 6: "bad_id",
                       7: "name_mismatch"}
    texts = {r.seq: r.text for r in records.item_feed_map(spark, root).collect()}
    assert texts[1] == "Item{name='name7', id='7'}" and texts[4] == "Item{name='name5', id='null'}"
