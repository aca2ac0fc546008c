"""Data-quality jobs over the ledger's inputs and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import quality as Q
from ledgerflow.plans import bank, cards, sheets
from ledgerflow.workspace import read_table


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the columns the ledger declares mandatory; zero counts included."""
    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    parts = [
        Q.null_counts(t("bank_lines"), [("bank_lines.booking_date", "booking_date"), ("bank_lines.rownum", "rownum")]),
        Q.null_counts(t("card_charges"), [("card_charges.charge_date", "charge_date")]),
        Q.null_counts(t("cash_receipts"), [("cash_receipts.receipt_date", "receipt_date")]),
        Q.null_counts(sheets.normalize_closing(spark, tables_dir), [("closing.date", "date")]),
        Q.null_counts(t("einvoices"), [("einvoices.invoice_date", "invoice_date"), ("einvoices.due_date", "due_date"),
                                       ("einvoices.received_at", "received_at")]),
        Q.null_counts(bank.bank_legs(spark, tables_dir), [("bank_legs.account", "account")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated card references and repeated bank row identifiers (NULLs ignored)."""
    card = Q.repeated_values(read_table(spark, tables_dir, "card_charges"), "ref", "card ref")
    rows = Q.repeated_values(bank.bank_row_ids(spark, tables_dir), "row_id", "bank row_id")
    return card.unionByName(rows)


def check_primary_keys(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Primary-key problems of the loaded card history (ref) and bank history (row_id)."""
    card = Q.primary_key_problems(cards.load_card_history(spark, tables_dir,
                                                          None if history_root is None else f"{history_root}/card"),
                                  "ref", "card history")
    hist = Q.primary_key_problems(bank.load_bank_history(spark, tables_dir,
                                                         None if history_root is None else f"{history_root}/bank"),
                                  "row_id", "bank history")
    return card.unionByName(hist)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Override lines that point at no bank line, and detail keys no rule targets."""
    overrides = read_table(spark, tables_dir, "bank_overrides")
    lines = read_table(spark, tables_dir, "bank_lines")
    o = Q.missing_parents(overrides, lines, ["statement_file", "rownum"], ["statement_file", "rownum"], "override line",
                          F.concat(F.col("statement_file"), F.lit("#"), F.col("rownum").cast("string")))
    d = Q.missing_parents(read_table(spark, tables_dir, "match_details"), read_table(spark, tables_dir, "match_rules"),
                          ["kdi"], ["kdi"], "detail key", F.col("kdi"))
    return o.unionByName(d)


# --- reference SQL (DuckDB; input tables registered as views under their names) ---

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'card ref' AS "check", ref AS value, count(*) AS copies
FROM card_charges WHERE ref IS NOT NULL GROUP BY ref HAVING count(*) > 1
UNION ALL
SELECT 'bank row_id', md5(strftime(booking_date, '%Y-%m-%d') || '-' || CAST(rownum AS VARCHAR)) AS row_id, count(*)
FROM bank_lines GROUP BY row_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'override line' AS "check", o.statement_file || '#' || CAST(o.rownum AS VARCHAR) AS key, count(*) AS rows
FROM bank_overrides o
WHERE o.statement_file IS NOT NULL AND o.rownum IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_lines b WHERE b.statement_file = o.statement_file AND b.rownum = o.rownum)
GROUP BY o.statement_file, o.rownum
UNION ALL
SELECT 'detail key', d.kdi, count(*) FROM match_details d
WHERE d.kdi IS NOT NULL AND NOT EXISTS (SELECT 1 FROM match_rules r WHERE r.kdi = d.kdi)
GROUP BY d.kdi
"""
