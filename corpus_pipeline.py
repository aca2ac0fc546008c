"""A training corpus from raw documents: language, repeated lines, near duplicates, benchmark items, sequences.

``run(spark, tables_dir)`` applies ``STAGES`` to the table ``documents``; each stage's result is written and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontaminate import find_items
from ledgerflow.llm.language import UNDETERMINED, detect_languages, learn_languages
from ledgerflow.llm.line_dedup import repeated_lines, without_repeats
from ledgerflow.llm.linking import left_join_few
from ledgerflow.llm.ngram_join import link_documents
from ledgerflow.llm.packing import default_tokenizer_file, pack_documents
from ledgerflow.workspace import store


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language of the corpus; those without letters, or torn between languages, go.

    Where no document has a label in ``lang``, there is nothing to learn from and all stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = detect_languages(docs, model)
    rejected = store(found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < 0.5)).select("doc_id").distinct(), "rejected")
    return without(docs, rejected)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; a document of repeats only goes."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))  # so no column's name can clash
    left = without_repeats(whole, store(repeated_lines(docs), "repeated-lines")).where("repeats IS NULL OR text RLIKE '\\\\S'")
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return left.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return without(docs, store(link_documents(docs).where("component_id != doc_id").select("doc_id").distinct(), "near-duplicates"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    leaks = find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without(docs, store(leaks.select("doc_id").distinct(), "leaks"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of the documents left."""
    return pack_documents(docs, default_tokenizer_file())


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``."""
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    return left_join_few(whole, ids.withColumn("dropped", F.lit(True)), "doc_id").where("dropped IS NULL").select("row.*")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark items", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
