"""Jobs over spreadsheet feeds: cash receipts and year-end closing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import journal as J
from ledgerflow.operators import normalize as N
from ledgerflow.operators import posting as P
from ledgerflow.sinks import publish
from ledgerflow.workspace import new_folder, read_table


def normalize_cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable cash-receipt rows (dated, non-zero gross), typed for posting."""
    return N.normalize_cash(read_table(spark, tables_dir, "cash_receipts"))


def cash_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal legs of the cash feed (not stored)."""
    return P.post_cash(normalize_cash(spark, tables_dir))


def post_cash_receipts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Cash legs, written as a Parquet table and read back."""
    return publish(cash_legs(spark, tables_dir), new_folder(spark, "cash_legs", out_root))


def normalize_closing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing rows with an account, account code cut, dates filled from above."""
    return N.normalize_closing(read_table(spark, tables_dir, "closing_rows"))


def closing_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal legs of the closing feed (not stored)."""
    return P.post_closing(normalize_closing(spark, tables_dir))


def post_closing_entries(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Closing legs, written as a Parquet table and read back."""
    return publish(closing_legs(spark, tables_dir), new_folder(spark, "closing_legs", out_root))


def unbalanced_closing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook and date, closing legs that do not sum to zero."""
    return J.unbalanced(closing_legs(spark, tables_dir), ["workbook", "date"]).select("workbook", "date", "total", "legs")


# --- reference SQL (DuckDB; input tables registered as views under their names) ---

CASH_SQL = """
WITH cash AS (
    SELECT file_name, row_no, receipt_date AS date, gross AS amount, vat, net AS amount_net, account, memo
    FROM cash_receipts WHERE receipt_date IS NOT NULL AND gross IS NOT NULL AND gross <> 0
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY date, amount DESC, file_name, row_no) AS voucher_no FROM cash
)
"""

NORMALIZE_CASH_SQL = CASH_SQL + "SELECT * FROM cash"

POST_CASH_RECEIPTS_SQL = CASH_SQL + """
SELECT voucher_no, 1 AS leg_no, date, account, NULL AS dimension, amount_net AS amount, memo, file_name, row_no FROM numbered
UNION ALL
SELECT voucher_no, 2, date, '2939', NULL, vat, memo, file_name, row_no FROM numbered WHERE vat IS NOT NULL AND vat <> 0
UNION ALL
SELECT voucher_no, 3, date, '2940', NULL, -amount, memo, file_name, row_no FROM numbered
"""

CLOSING_SQL = """
WITH kept AS (
    SELECT workbook, rownum, entry_date, split_part(account_label, ' ', 1) AS account, debit, credit, memo
    FROM closing_rows WHERE account_label IS NOT NULL
),
closing AS (
    SELECT workbook, rownum,
           last_value(entry_date IGNORE NULLS) OVER (PARTITION BY workbook ORDER BY rownum
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS date,
           account, debit, credit, memo
    FROM kept
),
legs AS (
    SELECT workbook, rownum AS voucher_no, 1 AS leg_no, date, account, NULL AS dimension,
           CASE WHEN debit IS NOT NULL THEN debit ELSE -credit END AS amount, memo
    FROM closing
)
"""

NORMALIZE_CLOSING_SQL = CLOSING_SQL + "SELECT * FROM closing"

POST_CLOSING_ENTRIES_SQL = CLOSING_SQL + "SELECT * FROM legs"

UNBALANCED_CLOSING_DATES_SQL = CLOSING_SQL + """
SELECT workbook, date, CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS legs
FROM legs GROUP BY workbook, date HAVING sum(amount) <> 0
"""
