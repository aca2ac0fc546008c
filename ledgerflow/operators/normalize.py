"""Typing and clean-up of the feeds as they are read (bank, card, cash, closing, e-invoices, tax, prices)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import year_bounds
from ledgerflow.functions.text import account_code, newlines_to_spaces
from ledgerflow.operators.ordering import forward_fill
from ledgerflow.workspace import small_tasks

BANK_COLUMNS = ["statement_file", "rownum", "date", "date2", "amount", "ref", "status"]
CARD_HISTORY_COLUMNS = ["date", "memo1", "cardholder", "account", "amount", "memo2", "memo3",
                        "address", "zip", "country", "ref"]
EINVOICE_HISTORY_COLUMNS = ["invoice_number", "status", "channel", "date", "due_date", "received_at",
                            "amount", "amount_net", "sender", "ref"]


def normalize_bank(bank_lines: DataFrame) -> DataFrame:
    """Statement lines as read -> typed bank rows.

    ``date`` is the booking date, ``date2`` the value date (may be NULL), and each
    line feed in the reference text becomes one space. One row per input row.
    """
    return bank_lines.select(
        "statement_file",
        F.col("rownum").cast("long").alias("rownum"),
        F.col("booking_date").alias("date"),
        F.col("value_date").alias("date2"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        newlines_to_spaces("ref").alias("ref"),
        "status",
    )


def bank_lines_once(bank: DataFrame) -> DataFrame:
    """Distinct statement lines. Rows that share (statement_file, rownum) are
    copies of each other, so this keeps one row per line. Hardly any line is a
    copy, so a task holds nearly all the lines it gets: their number is limited."""
    return bank.repartition(small_tasks(bank), "statement_file", "rownum").distinct()


def normalize_card(card_charges: DataFrame, date_column: str = "charge_date") -> DataFrame:
    """Card export rows -> card history columns (11 columns, renamed)."""
    return card_charges.select(
        F.col(date_column).alias("date"),
        F.col("description").alias("memo1"),
        "cardholder",
        "account",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.col("extended_details").alias("memo2"),
        F.col("statement_text").alias("memo3"),
        "address",
        "zip",
        "country",
        "ref",
    )


def normalize_einvoices(einvoices: DataFrame) -> DataFrame:
    """E-invoice inbox rows -> history columns; numbers and references stay text."""
    return einvoices.select(
        "invoice_number",
        "status",
        "channel",
        F.col("invoice_date").alias("date"),
        "due_date",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.col("gross").cast("decimal(18,2)").alias("amount"),
        F.col("net").cast("decimal(18,2)").alias("amount_net"),
        "sender",
        "ref",
    )


def normalize_cash(cash_receipts: DataFrame) -> DataFrame:
    """Usable cash-receipt rows: a date and a non-zero gross; NULL account or memo kept."""
    return cash_receipts.where(
        F.col("receipt_date").isNotNull() & F.col("gross").isNotNull() & (F.col("gross") != 0)
    ).select(
        "file_name",
        F.col("row_no").cast("long").alias("row_no"),
        F.col("receipt_date").alias("date"),
        F.col("gross").cast("decimal(18,2)").alias("amount"),
        F.col("vat").cast("decimal(18,2)").alias("vat"),
        F.col("net").cast("decimal(18,2)").alias("amount_net"),
        "account",
        "memo",
    )


def normalize_closing(closing_rows: DataFrame) -> DataFrame:
    """Year-end closing rows: drop rows with no account first, cut the account
    code, then fill a missing date from the nearest kept row above it in the
    same workbook. ``rownum`` keeps its original value, so it has gaps."""
    kept = closing_rows.where(F.col("account_label").isNotNull()).select(
        "workbook",
        F.col("rownum").cast("long").alias("rownum"),
        F.col("entry_date"),
        account_code("account_label").alias("account"),
        F.col("debit").cast("decimal(18,2)").alias("debit"),
        F.col("credit").cast("decimal(18,2)").alias("credit"),
        "memo",
    )
    filled = forward_fill(kept, "entry_date", ["workbook"], ["rownum"], name="date")
    return filled.select("workbook", "rownum", "date", "account", "debit", "credit", "memo")


def in_fiscal_year(df: DataFrame, year: int, column: str = "invoice_date") -> DataFrame:
    """Rows dated 1 January to 31 December of ``year``, both inclusive."""
    first, last = year_bounds(year)
    return df.where(F.col(column).between(first, last))


def for_cardholder(card_charges: DataFrame, holder: str) -> DataFrame:
    """Distinct charges of one cardholder, by exact name; rows with no date are dropped."""
    return (
        card_charges.where((F.col("cardholder") == F.lit(holder)) & F.col("charge_date").isNotNull())
        .select("charge_date", "ref", F.col("amount").cast("decimal(18,2)").alias("amount"), "description")
        .distinct()
    )


def normalize_tax(rows: DataFrame) -> DataFrame:
    """Tax-account rows with their original headers -> date, tax type, event, amount."""
    return rows.select(
        F.col("`Kirjauspäivä`").cast("date").alias("date"),
        F.col("Verolaji").alias("tax_type"),
        F.col("Tapahtuma").alias("event"),
        F.col("`Määrä, €`").cast("decimal(18,2)").alias("amount"),
    )


def price_spread(prices: DataFrame) -> DataFrame:
    """Adds ``High - Low`` under the name ``Average`` (the name the price feed has always used)."""
    return prices.withColumn("Average", F.col("High") - F.col("Low"))
