"""Quality rules for documents, with lines that repeat across one host's documents removed first.

Everything is DataFrame operations: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.workspace import store

BLANKS = r"' \t\n\u000B\u000C\r'"
REPEAT_WINDOW = 8
LINE_VALUE = "xxhash64(regexp_replace(lower(trim(x)), '[0-9]', '0'))"


def _repeated_words(words: str, size: int) -> str:
    """SQL: how many words lie in windows of ``size`` words that occur twice or more in ``words``."""
    hashes = f"transform(sequence(1, size({words}) - {size - 1}), i -> xxhash64(slice({words}, i, {size})))"
    repeated = """transform(array(array_sort(transform(h, (x, i) -> struct(x, i)))), s ->
        array_sort(transform(filter(transform(s, (e, j) -> struct(e.i AS at,
            (j > 0 AND s[greatest(j - 1, 0)].x = e.x) OR (j < size(s) - 1 AND s[least(j + 1, size(s) - 1)].x = e.x) AS twice)),
            e -> e.twice), e -> e.at)))[0]"""
    covered = f"""aggregate(transform(p, (at, j) -> IF(j = size(p) - 1, {size}, least({size}, p[least(j + 1, size(p) - 1)] - at))),
        0, (a, b) -> a + b)"""
    return f"""CASE WHEN size({words}) <= {size} THEN 0 ELSE transform(array({hashes}), h ->
        CASE WHEN size(array_distinct(h)) = size(h) THEN 0 ELSE transform(array({repeated}), p -> {covered})[0] END)[0] END"""


def apply_rules(docs: DataFrame, host: str = "source", max_documents: int = 5, min_words: int = 20,
                max_repeated_percent: int = 30, max_removed_percent: int = 70, max_host_percent: int = 10) -> DataFrame:
    """One row for each document with its measures, ``base_failed``, ``removed_words``, ``kept`` and the ``text`` left.

    A line that occurs in more than ``max_host_percent`` of its host's documents, and in more than ``max_documents``, is
    removed; equal texts count as one document here. Lines are compared in lower case, with digits as 0 and without
    blanks at the ends. A document is rejected if it has fewer than ``min_words`` words, if too many of its words lie in
    repeated windows, or if more than ``max_removed_percent`` of its words are in removed lines. A null text has no words. Documents without a host are counted as one host. Repeated rows are
    judged each on its own.
    """
    text = docs.select("doc_id", F.coalesce(F.col(host), F.lit("")).alias("host"), F.col("text").alias("original"), F.coalesce("text", F.lit("")).alias("text"))
    split = text.selectExpr(
        "doc_id", "host", "original", "text", r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '') AS words",
        f"filter(split(text, '\\n'), x -> translate(x, {BLANKS}, '') != '') AS lines")
    measured = split.selectExpr(
        "doc_id", "host", "original", "xxhash64(text) AS same_text", "CAST(size(words) AS BIGINT) AS n_words",
        f"CAST(length(translate(text, {BLANKS}, '')) AS BIGINT) AS word_chars",
        "CAST(length(text) - length(translate(text, '#*$%&|<>', '')) AS BIGINT) AS n_symbols",
        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
        f"CAST({_repeated_words('words', REPEAT_WINDOW)} AS BIGINT) AS n_repeat_words",
        rf"""transform(lines, x -> struct({LINE_VALUE} AS line,
            size(filter(split(x, '[\\x20\\x09-\\x0D]+'), w -> w != '')) AS words)) AS lines""")
    rows = store(measured, "line-rules")
    # Each document also has a NULL line, whose count is the host's number of documents.
    counts = store(rows.groupBy("host", "same_text").agg(F.first("lines").alias("lines"))
                   .select("host", F.explode(F.expr("array_distinct(concat(transform(lines, x -> x.line), array(CAST(NULL AS BIGINT))))")).alias("line"))
                   .groupBy("host", "line").count().where((F.col("count") > max_documents) | F.col("line").isNull()), "line-counts")
    hosts = counts.where("line IS NULL").select("host", F.col("count").alias("documents"))
    common = store(counts.where("line IS NOT NULL").join(hosts, "host")
                   .where(100 * F.col("count") > max_host_percent * F.col("documents"))
                   .groupBy("host").agg(F.collect_set("line").alias("common")), "common-lines")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (rows.join(common, "host", "left")
            .withColumn("removed_words", F.expr("""coalesce(aggregate(filter(lines, x -> array_contains(common, x.line)), 0L,
                (n, x) -> n + x.words), 0L)"""))
            .withColumn("text", F.expr(f"""IF(common IS NULL, original,
                array_join(filter(split(original, '\\n'), x -> NOT array_contains(common, {LINE_VALUE})), '\n'))"""))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * F.col("removed_words") <= max_removed_percent * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_words", "base_failed", "kept", "text"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` with their measures, whether they are kept, and their text without the common lines."""
    return apply_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
