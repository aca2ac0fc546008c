"""Mixing sources to target weights, without sorting documents.

Every source gets a budget of words. Whole copies of the source come first; what is left of the budget goes to the
documents whose hash lies below a threshold. The threshold is found by histograms: words are summed by source and hash
bucket, the bucket in which the budget ends is cut into finer buckets, and so on until it holds a single hash. Only that
bucket is read again, and the last document is cut where the budget ends. Budgets of one source are nested: a larger one
takes every document that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import number_rows
from ledgerflow.workspace import store

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BUCKET_BITS = 12


def cycled_weights(*weights: int) -> Column:
    """The weights in turn, repeating, over the sources in code point order (null last)."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))


def source_targets(sizes: DataFrame, weight: Column, most: int) -> DataFrame:
    """``source, source_size`` with ``target``: shares of all words by weight, none above ``most`` times its source.

    What a source cannot take goes to the others by weight, again and again until none is above its limit.
    """
    placed = number_rows(sizes, [F.col("source").asc_nulls_last()], "place").withColumn("weight", weight.cast("double"))
    above = F.col("weight") * F.lit(0.0) > F.col("source_size") * most
    rate = 0.0  # words for each unit of weight
    while True:
        total, full, open_weight = placed.agg(
            F.sum("source_size"), F.sum(F.when(above, F.col("source_size") * most).otherwise(0)),
            F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        raised = (total - full) / open_weight if open_weight else rate
        if not total or raised <= rate:
            return placed.select("source", "source_size", F.least(
                F.col("weight") * rate, (F.col("source_size") * most).cast("double")).alias("target"))
        rate = raised
        above = F.col("weight") * rate > F.col("source_size") * most


def _bucket(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits)


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> tuple[DataFrame, int]:
    """For each source the hash at which ``need`` words are reached, in so many leading bits.

    ``rows`` has ``source, size, hash``. The result has ``source``, ``edge`` (the bucket in which the need ends), ``left``
    (words needed from it) and ``held`` (words in it). A histogram has up to 4,096 buckets for each source.
    """
    edges, bits = budgets.select("source", F.lit(0).cast("bigint").alias("edge"), F.col("need").alias("left")), 0
    while True:
        inside = rows.join(edges.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).where(
            _bucket(bits) == F.col("edge"))
        bits += BUCKET_BITS
        histogram = inside.groupBy("source", "left", _bucket(bits).alias("bucket")).agg(
            F.sum("size").alias("held"), F.min("hash").alias("least"), F.max("hash").alias("greatest"))
        upto = F.sum("held").over(Window.partitionBy("source").orderBy("bucket"))
        edges = store(histogram.withColumn("left", F.col("left") - upto + F.col("held")).where("left >= 0 AND left < held").select(
            "source", F.col("bucket").alias("edge"), "left", "held", (F.col("least") == F.col("greatest")).alias("single")), "mix-edges")
        if bits == HASH_BITS or edges.where("NOT single").isEmpty():
            return edges.select("source", "edge", "left", "held"), bits


def mix_sources(docs: DataFrame, weight: Column | None = None, most: int = 3) -> DataFrame:
    """One row for each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts the words of ``text`` (null: none). The sources, null among them, share as many words as all
    documents have, by ``weight``, an expression over ``source`` and its ``place`` from 1 in code point order (1, 2, 3
    and again by default). No source is repeated more than ``most`` times. ``taken`` counts the words that the mix takes
    from the document: ``copies`` whole copies, and part of one more where the budget ends inside it. Documents without
    words give none. Rows with the same id and text are taken alike. The choice depends on ids and texts only.
    """
    text = F.coalesce("text", F.lit(""))
    rows = store(docs.select("doc_id", F.col("source").cast("string").alias("source"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
                             F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash")), "mix-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0).cast("bigint")
    budgets = store(source_targets(sizes, cycled_weights(1, 2, 3) if weight is None else weight, most)
                    .withColumn("whole", whole).withColumn("need", budget - F.col("whole") * F.col("source_size")), "mix-budgets")
    edges, bits = hash_thresholds(rows, budgets)
    plan = store(budgets.join(edges.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
                 .select(F.col("source").alias("of"), "source_size", "target", "whole", "edge", "left", "held"), "mix-plan")
    more = (F.when(_bucket(bits) < F.col("edge"), F.col("size"))
            .when(_bucket(bits) == F.col("edge"), F.expr("size * left div held")).otherwise(0))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.when((F.col("size") > 0) & (more == F.col("size")), 1).otherwise(0)).cast("int").alias("copies"),
        (F.col("whole") * F.col("size") + more).cast("bigint").alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` mixed with source weights 1, 2 and 3 in turn, each source repeated three times at most."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
