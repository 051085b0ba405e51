"""The prefix trie of conversations against a plain dictionary of prefixes; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, node string, depth string, weight string"


def made_up_turns():
    rng = random.Random(11)
    rows = []
    for c in range(60):
        text = "ab" if c < 45 else "xyz"
        rows += [(c, t, ("user", "assistant")[t % 2], rng.choice(text) * (t + 1)) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "user", f"step {t}") for c in (70, 71, 72) for t in range(40)]  # a deep chain that three share
    rows += [(71, 40, "user", "more"), (72, 40, "user", "else")]
    rows += [(80, None, None, None), (80, 0, "user", "ü€𝄞"), (81, None, "", ""), (81, 0, "user", "ü€𝄞")]
    rows += [(82, 1, "user", "twice"), (82, 1, "user", "twice"), (-5, 0, "user", "a"), (None, 0, "user", "a")]
    return [(*r, "n", "d", "w") for r in rows]


def by_dictionary(rows, ids):
    turns = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns[c].append((-1 if turn is None else turn, role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(turns[c])) for c in ids}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, of in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(of) - 1) * len(path[-1][1]) if path else 0
    return sorted(
        (min(of), len(p), min(members[p[:-1]]) if p else None, len(of), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c in sorted(of) if len(paths[c]) == len(p)).encode()).hexdigest())
        for p, of in members.items()
    )


@pytest.mark.parametrize("ids_at_a_time", [4096, 7])
def test_trie_matches_a_dictionary_of_prefixes(spark, monkeypatch, ids_at_a_time):
    monkeypatch.setattr(conversation_trie, "IDS", ids_at_a_time)
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    ids = {r[0] for r in rows} - {None}
    got = conversation_trie.prefix_trie(turns)
    assert sorted(tuple(r) for r in got.collect()) == by_dictionary(rows, ids)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = made_up_turns()[:20]
    ids = {r[0] for r in rows} | {900, 901}
    listed = spark.createDataFrame([(i,) for i in [*ids, 901, None]], "conv_id long")
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS), listed)
    assert sorted(tuple(r) for r in got.collect()) == by_dictionary(rows, ids)
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.prefix_trie(none).count() == 0
    only_root = conversation_trie.prefix_trie(none, listed.where("conv_id >= 900")).collect()
    assert [tuple(r)[:7] for r in only_root] == [(900, 0, None, 2, 0, 1, 0)]
