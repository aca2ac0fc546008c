"""Each stage of the corpus pipeline on small invented documents."""

from __future__ import annotations

import pytest
from conftest import prose

import corpus_pipeline
from ledgerflow.llm import language

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, dropped string, repeats int, `row` int"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def documents(spark):
    """Documents with columns whose names the stages use themselves."""
    def make(rows, lang="xx"):
        return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "d", 7, 8) for i, t in rows], SCHEMA)

    return make


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars", "dropped", "repeats", "row"]
    rows = df.collect()
    assert all((r.dropped, r.repeats, r["row"]) == ("d", 7, 8) for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_language_stage_keeps_unlabelled_tables_and_drops_texts_without_letters(spark, documents):
    rows = [(i, prose(i, 60)) for i in range(20)]
    assert len(kept(STAGES["language"](spark, documents(rows, None), ""))) == 20
    assert set(kept(STAGES["language"](spark, documents(rows + [(30, "12 ½ ²"), (31, None)]), ""))) == set(range(20))


def test_number_signs_are_no_letters():
    model = language.LanguageModel([("xx", 0, "ab", 3), ("xx", 1, "½", 1)])
    assert model.classify("½ ²") == ("und", 0.0) and model.classify("½ ab")[0] == "xx"


def test_repeated_lines_and_near_duplicates_go(spark, documents):
    first = prose(1, 90, 6)
    rows = [(1, first), (2, first.split("\n")[2] + "\n" + prose(2, 60, 4)), (3, first), (4, None)]
    left = kept(STAGES["repeated lines"](spark, documents(rows), ""))
    assert left == {1: first, 2: prose(2, 60, 4), 4: None}
    near = [(5, prose(5, 300)), (6, prose(5, 300) + " more"), (7, prose(7, 300))]
    assert set(kept(STAGES["near duplicates"](spark, documents(near), ""))) == {5, 7}


def test_benchmark_items_go_and_the_rest_is_packed(spark, documents, tmp_path):
    spark.createDataFrame([(1, prose(9, 40))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents([(1, prose(8, 30) + " " + prose(9, 40)), (2, prose(2, 80))])
    assert set(kept(STAGES["benchmark items"](spark, docs, str(tmp_path)))) == {2}
    assert {r.doc_id for r in STAGES["packing"](spark, docs, str(tmp_path)).collect()} == {1, 2}
