"""Supplier invoice documents: classify, extract, type, reject, complete, assign accounts, post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import documents as D
from ledgerflow.operators import posting as P
from ledgerflow.sinks import publish, write_invoice_json, write_sorted_json
from ledgerflow.sources.invoice_json import read_invoice_json
from ledgerflow.workspace import new_folder, read_table

# Expense account rules for supplier invoices: (issuer, product) -> (account, dimension).
DEFAULT_INVOICE_RULES = [
    ("Lumo Networks Oyj", "Fibre 500", "7390", "net"),
    ("Lumo Networks Oyj", "Mobile 5G", "7391", "mobile"),
    ("Lumo Networks Oyj", "Router rent", "7392", None),
]


def templates(spark: SparkSession, tables_dir: str) -> list[D.Template]:
    return D.load_templates(read_table(spark, tables_dir, "doc_templates"))


def extracted_documents(docs: DataFrame, tmpl: list[D.Template]) -> DataFrame:
    """Documents with chosen template, extracted fields and reject reason."""
    return D.with_reject_reason(D.extract(D.classify(docs, tmpl), tmpl), tmpl)


def stored_extraction(spark: SparkSession, docs: DataFrame, tmpl: list[D.Template], out_root: str | None = None) -> DataFrame:
    """Classify and extract once and store the result (without the text).

    Every later step reads the stored table: the pattern matching runs once
    per document, whatever filters and projections follow, and the lineage
    behind the stored table is cut.
    """
    extracted = extracted_documents(docs, tmpl).drop("text")
    return publish(extracted, new_folder(spark, "invoice_extraction", out_root))


def _extracted(spark: SparkSession, d: str) -> tuple[DataFrame, list[D.Template]]:
    tmpl = templates(spark, d)
    return stored_extraction(spark, read_table(spark, d, "invoice_texts"), tmpl), tmpl


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen template's issuer per document, NULL when none applies."""
    tmpl = templates(spark, tables_dir)
    return D.classify(read_table(spark, tables_dir, "invoice_texts"), tmpl).select("file_name", "issuer")


def extract_invoice_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct captured value of each template field."""
    ext, _ = _extracted(spark, tables_dir)
    return D.field_rows(ext)


def type_invoice_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted values with their number (amount fields) and date (date fields)."""
    ext, tmpl = _extracted(spark, tables_dir)
    return D.typed_field_rows(D.field_rows(ext), tmpl)


def split_invoice_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with no template or a missing required field, with the reason."""
    ext, _ = _extracted(spark, tables_dir)
    return rejected_documents(ext)


def rejected_documents(extracted: DataFrame) -> DataFrame:
    return extracted.where(F.col("reason").isNotNull()).select("file_name", "issuer", "reason")


def invoice_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed invoice records, with the list of amounts kept for JSON output."""
    ext, tmpl = _extracted(spark, tables_dir)
    return D.complete(ext, tmpl)


def extract_invoice_documents(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One completed invoice record per accepted document.

    Also writes the records as JSON (one record per document), one collection
    of all records sorted by date, and the reject report with reasons.
    """
    ext, tmpl = _extracted(spark, tables_dir)
    records = D.complete(ext, tmpl).select(*D.INVOICE_COLUMNS)
    write_invoice_outputs(records, ext, new_folder(spark, "invoices", out_root))
    return records


def invoice_json_round_trip(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the invoice records as JSON (amount as a list when there are several) and read them back."""
    folder = new_folder(spark, "invoice_json", out_root)
    records = invoice_records(spark, tables_dir)
    amount = F.when(F.size("amounts") > 1, F.to_json("amounts")).otherwise(F.col("amount").cast("string"))
    out = records.select(
        "file_name", "issuer", "currency", "invoice_number", "date", "duedate",
        F.parse_json(amount).alias("amount"), "amount_vat", "product",
    )
    write_invoice_json(out, folder)
    return read_invoice_json(spark, folder)


def assign_invoice_accounts(spark: SparkSession, tables_dir: str, rules=None) -> DataFrame:
    """Expense account and dimension per invoice."""
    records = invoice_records(spark, tables_dir).select(*D.INVOICE_COLUMNS)
    return P.assign_invoice_accounts(records, DEFAULT_INVOICE_RULES if rules is None else rules)


def invoice_legs(spark: SparkSession, tables_dir: str, rules=None, rejects: str | None = None) -> DataFrame:
    """Journal legs of the document invoices (not stored); ``rejects`` names a folder for the documents left out, with reasons."""
    ext, tmpl = _extracted(spark, tables_dir)
    if rejects:
        rejected_documents(ext).write.parquet(rejects)
    records = D.complete(ext, tmpl).select(*D.INVOICE_COLUMNS)
    return P.post_invoices(P.assign_invoice_accounts(records, DEFAULT_INVOICE_RULES if rules is None else rules))


def post_document_invoices(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Invoice legs, written as a Parquet table and read back."""
    return publish(invoice_legs(spark, tables_dir), new_folder(spark, "invoice_legs", out_root))


def write_invoice_outputs(records: DataFrame, extracted: DataFrame, folder: str) -> str:
    """Invoice records as JSON Lines (one record per document), a date-sorted collection in
    one file, and the reject report; the three writes run concurrently."""
    from concurrent.futures import ThreadPoolExecutor

    writes = [
        lambda: write_invoice_json(records, f"{folder}/documents"),
        lambda: write_sorted_json(records, folder, "collection.json", [F.col("date").asc_nulls_last(), "file_name"]),
        lambda: rejected_documents(extracted).write.mode("overwrite").json(f"{folder}/rejects"),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()
    return folder
