"""Source mixing against shares worked out by hand and its own laws."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from conftest import ODD, prose
from pyspark.sql import functions as F

from ledgerflow.llm import source_mix

SCHEMA = "doc_id bigint, text string, source string, hash string, target string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows):
    """A table from (doc_id, text, source), with columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)


def targets(sizes: dict, most: int = 3) -> dict:
    """Shares by weight 1, 2, 3 in turn; what a full source cannot take goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        found = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if found[s] > most * sizes[s]}
        if not above:
            return found
        full |= above


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [(i, prose(i, 5 + i * 7 % 90), ["web", "books", "code", "é", None, "zz"][min(i % 31, 5)]) for i in range(900)]
    return rows, source_mix.mix_sources(documents(spark, rows)).collect()


def test_every_source_takes_its_target(mixed):
    rows, got = mixed
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text))
    want, taken = targets(sizes), Counter()
    assert sorted(r.doc_id for r in got) == list(range(900))
    for r in got:
        assert r.size == len(WORD.findall(rows[r.doc_id][1])) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source]) and r.copies * r.size <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert {s: taken[s] for s in sizes} == {s: pytest.approx(want[s], abs=1) for s in sizes}
    assert any(want[s] == 3 * sizes[s] for s in sizes)  # one source is too small for its share


def test_one_document_at_most_is_cut(mixed):
    cut = Counter(r.source for r in mixed[1] if r.taken % r.size)
    assert max(cut.values(), default=0) <= 1


def test_another_run_and_partitioning_take_the_same(spark, mixed):
    rows, got = mixed
    again = source_mix.mix_sources(documents(spark, rows[::-1]).repartition(7)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}


def test_budgets_are_nested(spark):
    docs = documents(spark, [(i, prose(i, 40), "ab"[i % 2]) for i in range(300)])
    small, large = ({r.doc_id: r.taken for r in source_mix.mix_sources(docs, F.when(F.col("source") == "a", w).otherwise(10)).collect()
                     if r.source == "a"} for w in (3, 5))
    assert all(small[i] <= large[i] for i in small) and sum(small.values()) < sum(large.values())


def test_coarse_buckets_are_refined(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BUCKET_BITS", 2)
    got = source_mix.mix_sources(documents(spark, [(i, prose(i, 30), "ab"[i > 10]) for i in range(60)])).collect()
    assert sum(r.taken for r in got if r.source == "a") == 600


def test_odd_documents(spark):
    got = source_mix.mix_sources(documents(spark, [(i, t, None if n % 3 else "s") for n, (i, t) in enumerate(ODD)])).collect()
    assert len(got) == len(ODD) and all(r.taken <= 3 * r.size for r in got)
    assert sum(r.taken for r in got) == pytest.approx(sum(r.size for r in got), abs=2)
    assert source_mix.mix_sources(documents(spark, [])).collect() == []
    assert [r.taken for r in source_mix.mix_sources(documents(spark, [(1, None, "a"), (2, " ", None)])).collect()] == [0, 0]
