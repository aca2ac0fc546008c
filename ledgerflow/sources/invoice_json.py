"""Reader for invoice JSON: JSON Lines, or files holding one JSON array of invoices.

Fields are uneven between records and a field may hold a scalar or a list;
each record is parsed to a VARIANT and read by path, so no schema has to be
inferred and ``amount`` can be either form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import scalar_or_max

INVOICE_SCHEMA = [
    ("file_name", "string"), ("issuer", "string"), ("currency", "string"), ("invoice_number", "string"),
    ("date", "date"), ("duedate", "date"), ("amount_vat", "decimal(18,2)"), ("product", "string"),
]


def read_invoice_records(spark: SparkSession, path: str) -> DataFrame:
    """One VARIANT per invoice record, whichever of the two file layouts holds it."""
    files = spark.read.text(path, wholetext=True)
    text = F.col("value")
    as_array = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    records = F.when(F.ltrim(text).startswith("["), as_array).otherwise(F.transform(lines, lambda x: F.parse_json(x)))
    return files.select(F.explode(records).alias("v"))


def read_invoice_json(spark: SparkSession, path: str) -> DataFrame:
    """Invoice records with typed fields; ``amount`` is the scalar, or the greatest of a list."""
    v = F.col("v")
    cols = [F.try_variant_get(v, f"$.{name}", t).alias(name) for name, t in INVOICE_SCHEMA]
    recs = read_invoice_records(spark, path).select(*cols, scalar_or_max(v, "$.amount").alias("amount"))
    return recs.select("file_name", "issuer", "currency", "invoice_number", "date", "duedate", "amount", "amount_vat", "product")
