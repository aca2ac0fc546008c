"""Structured Streaming jobs over folders where export files arrive.

All jobs use the file source with a checkpoint, so every file is handled once
across stops and restarts, and ``foreachBatch`` to run the batch operators on
each micro-batch:

* history loads hand each micro-batch to ``HistoryTable.load``, whose strict
  cursor keeps no row twice, so a replayed micro-batch changes nothing;
* posting and extraction write each micro-batch's output to a folder named
  for the epoch, overwritten on replay, so every input appears exactly once.

The numbering that restarts per file (coded entries) and the per-document
extraction need nothing from other micro-batches, so a stream gives the same
rows as the batch job however files are grouped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.operators import coded as C
from ledgerflow.operators import documents as D
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import journal as J
from ledgerflow.operators import posting as P
from ledgerflow.operators.normalize import price_spread
from ledgerflow.operators.quality import flag_not_in
from ledgerflow.plans.invoices import DEFAULT_INVOICE_RULES
from ledgerflow.sinks import write_invoice_json
from ledgerflow.sources.files import file_base_name, numbered_lines

TEXT_SCHEMA = StructType([StructField("value", StringType())])

# Every micro-batch has fixed costs, so it takes this much input, not a number of files that may be tiny.
MAX_BYTES = 1 << 30

# How many tasks look up a micro-batch's files. Spark's default is a task for each of up to 10,000 files.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True) -> None:
    """Start the stream; with ``available_now`` it handles every file present and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if not available_now:
        writer.start()
        return
    conf, cores = stream.sparkSession.conf, stream.sparkSession.sparkContext.defaultParallelism
    tasks = conf.get(LISTING_TASKS)
    conf.set(LISTING_TASKS, str(min(int(tasks), 2 * cores)))
    try:
        query = writer.start()
        query.awaitTermination()
    finally:
        conf.set(LISTING_TASKS, tasks)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _source(spark: SparkSession, source_dir: str, schema: StructType, fmt: str, max_files: int | None,
            options: dict | None = None) -> DataFrame:
    """Arriving files as a stream; a micro-batch takes ``max_files`` of them if given, else up to ``MAX_BYTES``."""
    limit = ("maxFilesPerTrigger", str(max_files)) if max_files else ("maxBytesPerTrigger", str(MAX_BYTES))
    reader = spark.readStream.schema(schema).format(fmt).option(*limit)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source_dir)


def stream_history(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    history_root: str,
    checkpoint: str,
    key: str,
    cursor: str,
    prepare: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
    max_files: int | None = None,
) -> None:
    """Load arriving export files into a stored replace-by-key history.

    ``prepare`` turns raw rows into history rows with ``_batch`` and ``_order``.
    """
    table = inc.HistoryTable(spark, history_root, key=key, cursor=cursor)

    def handle(batch: DataFrame, epoch: int) -> None:
        table.load(prepare(batch))

    _run(_source(spark, source_dir, schema, fmt, max_files), handle, checkpoint)


def stream_coded_entries(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    posting_rules: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Parse, number, check and post coded-entry files as they arrive; legs and rejects per epoch."""
    post_entry_stream(_source(spark, source_dir, schema, "parquet", max_files), posting_rules, out_dir, checkpoint)


def post_entry_stream(entry_lines: DataFrame, posting_rules: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Post a stream of coded-entry lines, each file whole in one micro-batch."""
    rules = posting_rules.cache()

    def handle(batch: DataFrame, epoch: int) -> None:
        checked = C.check_entries(C.parse_lines(batch), rules)
        C.reject_rows(checked).write.mode("overwrite").parquet(f"{out_dir}/rejects/epoch={epoch}")
        C.post_entries(checked).write.mode("overwrite").parquet(f"{out_dir}/legs/epoch={epoch}")

    _run(entry_lines, handle, checkpoint)


def stream_documents(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    templates: list[D.Template],
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Extract arriving invoice documents into records and reject reports, per epoch."""
    extract_document_stream(_source(spark, source_dir, schema, "parquet", max_files), templates, out_dir, checkpoint)


def extract_document_stream(documents: DataFrame, templates: list[D.Template], out_dir: str, checkpoint: str) -> None:
    """Extract a stream of documents (file_name, text); records are stored as a table and as one JSON record each."""

    def handle(batch: DataFrame, epoch: int) -> None:
        checked = D.with_reject_reason(D.extract(D.classify(batch, templates), templates), templates).cache()
        records = D.complete(checked, templates).select(*D.INVOICE_COLUMNS)
        records.write.mode("overwrite").parquet(f"{out_dir}/records/epoch={epoch}")
        write_invoice_json(records, f"{out_dir}/json/epoch={epoch}")
        checked.where(F.col("reason").isNotNull()).select("file_name", "issuer", "reason").write.mode("overwrite") \
            .parquet(f"{out_dir}/rejects/epoch={epoch}")
        checked.unpersist()

    _run(documents, handle, checkpoint)


def take_in_inbox(spark: SparkSession, documents_dir: str, entries_dir: str, templates: list[D.Template], posting_rules: DataFrame,
                  out_dir: str, max_files: int | None = None) -> None:
    """Take in the invoice documents (``*.pdf``, as text) and coded-entry text files that have arrived since the last call.

    Every file is handled once, however often this stops and starts. Results go below ``out_dir``: ``documents`` has
    records, JSON and rejects, ``entries`` has legs and rejects, and ``checkpoints`` what has been taken in.
    """
    whole = {"wholetext": "true"}
    documents = _source(spark, documents_dir, TEXT_SCHEMA, "text", max_files, whole | {"pathGlobFilter": "*.pdf"})
    extract_document_stream(documents.select(file_base_name().alias("file_name"), F.col("value").alias("text")), templates,
                            f"{out_dir}/documents", f"{out_dir}/checkpoints/documents")
    entries = _source(spark, entries_dir, TEXT_SCHEMA, "text", max_files, whole)
    post_entry_stream(numbered_lines(entries), posting_rules, f"{out_dir}/entries", f"{out_dir}/checkpoints/entries")


def inbox_journal(spark: SparkSession, out_dir: str, invoice_rules: list[tuple] = DEFAULT_INVOICE_RULES) -> DataFrame:
    """Journal lines of everything an inbox has taken in so far.

    Document vouchers are numbered over all documents, so a late document may renumber others. Coded entries are numbered
    within their file and stay as they were posted.
    """
    records, legs = read_epochs(spark, f"{out_dir}/documents/records"), read_epochs(spark, f"{out_dir}/entries/legs")
    feeds = []
    if records is not None:
        feeds.append(J.tag_feed(P.post_invoices(P.assign_invoice_accounts(records, invoice_rules)), *J.FEED_TAGS["invoices"]))
    if legs is not None:
        feeds.append(J.tag_feed(legs, *J.FEED_TAGS["coded"]))
    if not feeds:
        raise FileNotFoundError(f"nothing has been taken in below {out_dir}")
    return J.order_journal(J.consolidate(feeds))


PRICE_CURRENCY = "USD"


def stream_prices(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Arriving daily price CSVs: flag a currency other than USD, add High minus Low, store as Parquet.

    Every micro-batch appends its rows, so the order in which files arrive
    does not decide the output.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        typed = batch.withColumn("High", F.col("High").try_cast("decimal(18,2)")) \
            .withColumn("Low", F.col("Low").try_cast("decimal(18,2)"))
        out = price_spread(flag_not_in(typed, "Currency", [PRICE_CURRENCY], "currency_flagged"))
        out.withColumn("source_file", F.col("_metadata.file_name")).drop("_metadata").write.mode("overwrite") \
            .parquet(f"{out_dir}/epoch={epoch}")

    stream = _source(spark, source_dir, schema, "csv", max_files, {"header": "true"}).select("*", "_metadata")
    _run(stream, handle, checkpoint)


def read_epochs(spark: SparkSession, folder: str) -> DataFrame | None:
    """Everything the epochs of a stream wrote under ``folder`` (the epoch column dropped)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.parquet(folder).drop("epoch")
