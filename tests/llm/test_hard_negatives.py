"""Exact scores and mined negatives against plain inner products over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives as H


@pytest.mark.parametrize("dims,top", [(64, 256), (5, 3), (17, 1 << 20), (1, 1)])
def test_table_scores_are_inner_products(dims, top):
    r = np.random.default_rng(dims)
    a, b = r.integers(-top, top, (9, dims)), r.integers(-top, top + 1, (31, dims))
    groups = -(-dims // 8)
    assert (H.scores(H.bit_planes(b, groups), H.subset_sums(a, groups)) == b @ a.T).all()


def brute_force(rows: list[tuple], anchor) -> set[tuple]:
    rows = list(dict.fromkeys((i, label, tuple(v)) for i, label, v in rows if i is not None and label is not None and v is not None))
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    first = lambda found: sorted(found, key=lambda x: (-x[0], x[1]))[:5]
    out = set()
    for a in (r for r in rows if anchor(r[0])):
        for ps, p in first([(score(a, r), r[0]) for r in rows if r[1] == a[1] and r[0] != a[0]]):
            hard = [(s, r[0]) for r in rows if r[1] != a[1] and r[0] != a[0] and 80 * ps <= 100 * (s := score(a, r)) <= 100 * ps]
            out |= {(a[0], p, rank, n, ps, ns) for rank, (ns, n) in enumerate(first(hard), 1)}
    return out


@pytest.mark.parametrize("anchors", [4_096, 7])
def test_negatives_equal_brute_force(spark, monkeypatch, anchors):
    monkeypatch.setattr(H, "ANCHORS", anchors)
    monkeypatch.setattr(H, "ROW_BLOCK", 50)
    r = random.Random(anchors)
    near = [[r.randint(-9, 9) for _ in range(12)] for _ in range(6)]
    rows = [(i, r.randrange(3), [x + r.randint(-2, 2) for x in r.choice(near)]) for i in range(400)]
    rows += [(400 + i, i % 3, near[0]) for i in range(60)] + rows[:20] + [(None, 1, near[0]), (600, None, near[1]), (601, 1, None)]
    table = spark.createDataFrame([(*x, "s") for x in rows], "id bigint, label int, vector array<int>, score string").repartition(5)
    got = [tuple(x) for x in H.mine_negatives(table, F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, lambda i: i % 10 == 0)


def test_vectors_with_gaps_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, [nan, 1.0]), (3, [1.0, None]), (4, [-inf, 0.0]), (5, None), (6, [])]
    table = spark.createDataFrame(rows, "id int, v array<float>")
    got = dict(table.select("id", H.integer_vector(F.col("v"), 256)).collect())
    assert got == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: []}


def test_tables_without_anchors_or_partners(spark):
    schema = "id bigint, label int, vector array<int>"
    for rows in ([], [(1, 1, [1])], [(0, 1, [1])], [(0, 1, [1]), (1, 1, [2])], [(0, 1, []), (1, 1, []), (2, 2, None)]):
        assert H.mine_negatives(spark.createDataFrame(rows, schema), F.col("id") % 10 == 0).collect() == []
