"""Hard negatives against all pairs, on small vectors made up for these tests."""

from __future__ import annotations

import math
import random

import pytest

from ledgerlens.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, score double"


def rows_with_odd_ones():
    rng = random.Random(3)
    vectors = [[rng.uniform(-1, 2) for _ in range(4)] for _ in range(60)]
    rows = [(i, v, i % 4, 0.5) for i, v in enumerate(vectors)]
    rows += [(100 + i, vectors[7], i % 3, None) for i in range(30)]  # one vector many times
    rows += [(i, vectors[i], i % 4, None) for i in (1, 2)]  # repeated rows
    rows += [(200, None, 1, None), (201, vectors[0], None, None), (202, [1.0, None, 1.0, 1.0], 1, None)]
    rows += [(203, [1.0, math.nan, 1.0, 1.0], 1, None), (204, [math.inf, 0.0, 0.0, 0.0], 1, None), (205, [], 1, None)]
    rows += [(206, [0.0] * 4, 9, None), (207, [0.0] * 4, 9, None), (208, [3.0, 3.0], 2, None), (None, vectors[0], 1, None)]
    return rows


def by_all_pairs(rows, anchors):
    whole = [
        (i, label, [math.floor(256 * x) for x in v] + [0] * (4 - len(v))) for i, v, label, _ in rows
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for a, label, v in {x[0]: x for x in whole if x[0] in anchors}.values():
        scored = sorted((-sum(p * q for p, q in zip(v, w)), i, other) for i, other, w in whole)
        for low, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            near = [s for s in scored if s[2] != label and 50 * -low <= 100 * -s[0] <= 95 * -low][:3]
            found += [(a, positive, rank, s[1], -low, -s[0]) for rank, s in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("anchors_at_a_time, tile", [(50_000, 1024), (5, 3)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, anchors_at_a_time, tile):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_at_a_time)
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rows = rows_with_odd_ones()
    vectors = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 3 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    anchors = {r[0] for r in rows if r[0] is not None and r[0] % 3 == 0}
    assert sorted(tuple(r) for r in got.collect()) == by_all_pairs(rows, anchors)


def test_products_are_exact_for_large_components():
    import numpy as np

    a = np.array([[2**30 + 1, 3]])
    assert hard_negatives.products(a, a).tolist() == [[(2**30 + 1) ** 2 + 9]]


def test_empty_tables_give_no_negatives(spark):
    none = spark.createDataFrame([], COLUMNS)
    some = spark.createDataFrame([(1, [1.0], 1, 0.0)], COLUMNS)
    assert hard_negatives.hard_negatives(none, none).count() == 0
    assert hard_negatives.hard_negatives(some, none).count() == 0
    assert hard_negatives.hard_negatives(some, some).count() == 0
