"""E-invoice jobs: fiscal year, supplier look-up, posting, identifiers, history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import md5_key
from ledgerflow.functions.money import TOTAL
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import normalize as N
from ledgerflow.operators import posting as P
from ledgerflow.operators import quality as Q
from ledgerflow.sinks import publish
from ledgerflow.workspace import new_folder, read_table

DEFAULT_YEAR = 2025

# Known e-invoice senders: sender -> (dimension, expense account).
DEFAULT_SUPPLIERS = {
    "Northline Transit": ("transit", "7800"),
    "Ledgerly Invoicing Oy": ("ledgerly", "8680"),
}


def _einvoices(spark, d):
    return read_table(spark, d, "einvoices")


def einvoices_in_fiscal_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct e-invoice rows dated within the fiscal year."""
    return N.in_fiscal_year(_einvoices(spark, tables_dir), year).distinct()


def lookup_einvoice_supplier(spark: SparkSession, tables_dir: str, suppliers=None) -> DataFrame:
    """Distinct e-invoice rows with the supplier's dimension and account (NULL if unknown)."""
    rows = P.lookup_supplier(_einvoices(spark, tables_dir).distinct(), DEFAULT_SUPPLIERS if suppliers is None else suppliers)
    return rows.select("sender", "invoice_number", "status", F.col("supplier_dimension").alias("dimension"),
                       F.col("supplier_account").alias("account"))


def einvoice_legs(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, suppliers=None) -> DataFrame:
    """Journal legs of one fiscal year's e-invoices (not stored)."""
    rows = P.lookup_supplier(einvoices_in_fiscal_year(spark, tables_dir, year),
                             DEFAULT_SUPPLIERS if suppliers is None else suppliers)
    return P.post_einvoices(rows)


def post_einvoices(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """E-invoice legs, written as a Parquet table and read back."""
    return publish(einvoice_legs(spark, tables_dir), new_folder(spark, "einvoice_legs", out_root))


def einvoice_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (sender, invoice number): MD5 identifier and the number of rows carrying it."""
    g = _einvoices(spark, tables_dir).groupBy("sender", "invoice_number").agg(F.count(F.lit(1)).alias("copies"))
    return g.select("sender", "invoice_number", md5_key(F.col("sender"), F.col("invoice_number")).alias("row_id"), "copies")


def unknown_einvoice_senders(spark: SparkSession, tables_dir: str, suppliers=None) -> DataFrame:
    """Senders with no supplier mapping: distinct invoices, distinct rows, gross."""
    known = list((DEFAULT_SUPPLIERS if suppliers is None else suppliers).keys())
    rows = _einvoices(spark, tables_dir).distinct().where(~F.col("sender").isin(*known) if known else F.lit(True))
    return rows.groupBy("sender").agg(
        F.countDistinct("invoice_number").alias("invoices"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("gross").cast(TOTAL).alias("gross"),
    )


HISTORY_COLUMNS = ["invoice_number", "status", "channel", "date", "due_date", "received_at", "amount", "amount_net",
                   "sender", "ref", "row_id"]


def history_rows(rows: DataFrame) -> DataFrame:
    """E-invoice history rows tagged with their batch and load order, both the month of arrival."""
    month = F.date_format("received_at", "yyyy-MM")
    return N.normalize_einvoices(rows).withColumn(inc.BATCH, month).withColumn(inc.ORDER, month)


def load_einvoice_history(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Load e-invoices month by month (of arrival) into a stored history.

    Strict cursor on the arrival time, delete-by-reference, insert.
    """
    root = history_root or new_folder(spark, "einvoice_history")
    table = inc.HistoryTable(spark, root, key="ref", cursor="received_at")
    table.load(history_rows(_einvoices(spark, tables_dir)))
    hist = table.read().withColumn("row_id", md5_key(F.col("sender"), F.col("invoice_number"))).select(*HISTORY_COLUMNS)
    Q.null_counts(hist, [("einvoice_history.date", "date"), ("einvoice_history.due_date", "due_date"),
                         ("einvoice_history.received_at", "received_at")]).write.mode("overwrite").parquet(f"{root}/checks")
    return hist


def open_payables_by_age(spark: SparkSession, tables_dir: str, as_of: _dt.date = _dt.date(2025, 12, 31)) -> DataFrame:
    """What is still owed to each supplier on ``as_of``, by how long it is overdue.

    The inbox lists an invoice again whenever its status changes. It is open if no row says that it was paid or rejected,
    and its dates and gross are those of the row received last.
    """
    last = F.max(F.struct("received_at", "gross", "due_date", "invoice_date"))
    invoices = _einvoices(spark, tables_dir).groupBy("sender", "invoice_number").agg(
        last.alias("last"), F.max(F.coalesce(F.col("status").isin("paid", "rejected"), F.lit(False))).alias("settled"))
    days = F.date_diff(F.lit(as_of), "due_date")
    age = (F.when(days.isNull(), "no due date").when(days <= 0, "not due").when(days <= 30, "1-30").when(days <= 60, "31-60")
           .when(days <= 90, "61-90").otherwise("over 90"))
    return (invoices.where(~F.col("settled") & (F.col("last.invoice_date") <= F.lit(as_of))).select("sender", "last.*")
            .groupBy("sender", age.alias("age")).agg(
                F.count(F.lit(1)).alias("invoices"), F.sum("gross").cast(TOTAL).alias("gross"), F.min("due_date").alias("oldest_due")))


# --- reference SQL (DuckDB; input tables registered as views under their names) ---

EINVOICE_SQL = """
WITH suppliers(sender, dimension, account) AS (
    VALUES ('Northline Transit', 'transit', '7800'), ('Ledgerly Invoicing Oy', 'ledgerly', '8680')
),
fiscal AS (SELECT DISTINCT * FROM einvoices WHERE invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
numbered AS (
    SELECT f.*, s.dimension AS supplier_dimension, s.account AS supplier_account,
           row_number() OVER (ORDER BY f.invoice_date NULLS FIRST, f.received_at NULLS FIRST, f.sender NULLS FIRST,
                                       f.invoice_number NULLS FIRST, f.status NULLS FIRST, f.channel NULLS FIRST,
                                       f.due_date NULLS FIRST, f.gross NULLS FIRST, f.net NULLS FIRST, f.ref NULLS FIRST) AS voucher_no
    FROM fiscal f LEFT JOIN suppliers s ON s.sender = f.sender
)
"""

EINVOICES_IN_FISCAL_YEAR_SQL = EINVOICE_SQL + "SELECT * FROM fiscal"

LOOKUP_EINVOICE_SUPPLIER_SQL = EINVOICE_SQL + """
SELECT e.sender, e.invoice_number, e.status, s.dimension, s.account
FROM (SELECT DISTINCT * FROM einvoices) e LEFT JOIN suppliers s ON s.sender = e.sender
"""

POST_EINVOICES_SQL = EINVOICE_SQL + """
SELECT voucher_no, 1 AS leg_no, invoice_date AS date, '2871' AS account, supplier_dimension AS dimension,
       -gross AS amount, sender || ' ' || ref AS memo, sender, invoice_number FROM numbered
UNION ALL
SELECT voucher_no, 2, invoice_date, supplier_account, NULL, net, sender || ' ' || ref, sender, invoice_number FROM numbered
UNION ALL
SELECT voucher_no, 3, invoice_date, '1763', NULL, gross - net, sender || ' ' || ref, sender, invoice_number FROM numbered
"""

EINVOICE_ROW_IDS_SQL = """
SELECT sender, invoice_number, md5(sender || '-' || invoice_number) AS row_id, count(*) AS copies
FROM einvoices GROUP BY sender, invoice_number
"""

UNKNOWN_EINVOICE_SENDERS_SQL = """
SELECT sender, count(DISTINCT invoice_number) AS invoices, count(*) AS rows, CAST(sum(gross) AS DECIMAL(28,2)) AS gross
FROM (SELECT DISTINCT * FROM einvoices)
WHERE sender NOT IN ('Northline Transit', 'Ledgerly Invoicing Oy')
GROUP BY sender
"""

# Months of arrival load in order; the cursor of a month is the latest arrival
# of all earlier months; a kept row survives unless a later month keeps its ref.
LOAD_EINVOICE_HISTORY_SQL = """
WITH e AS (
    SELECT invoice_number, status, channel, invoice_date AS date, due_date, received_at, gross AS amount,
           net AS amount_net, sender, ref, strftime(received_at, '%Y-%m') AS batch
    FROM einvoices
),
per AS (SELECT batch, max(received_at) AS m FROM e GROUP BY batch),
cur AS (SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor FROM per),
kept AS (
    SELECT e.* FROM e JOIN cur USING (batch)
    WHERE e.received_at IS NOT NULL AND (cur.cursor IS NULL OR e.received_at > cur.cursor)
),
latest AS (SELECT ref, max(batch) AS last_batch FROM kept WHERE ref IS NOT NULL GROUP BY ref)
SELECT k.invoice_number, k.status, k.channel, k.date, k.due_date, k.received_at, k.amount, k.amount_net,
       k.sender, k.ref, md5(k.sender || '-' || k.invoice_number) AS row_id
FROM kept k LEFT JOIN latest t ON t.ref = k.ref
WHERE k.ref IS NULL OR k.batch = t.last_batch
"""

OPEN_PAYABLES_BY_AGE_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sender, invoice_number ORDER BY received_at DESC, gross DESC, due_date DESC NULLS LAST,
                                 invoice_date DESC) AS place,
           bool_or(status IN ('paid', 'rejected')) OVER (PARTITION BY sender, invoice_number) AS settled
    FROM einvoices
),
owed AS (
    SELECT *, DATE '2025-12-31' - due_date AS days FROM ranked
    WHERE place = 1 AND NOT settled AND invoice_date <= DATE '2025-12-31'
)
SELECT sender, CASE WHEN days IS NULL THEN 'no due date' WHEN days <= 0 THEN 'not due' WHEN days <= 30 THEN '1-30'
                    WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE 'over 90' END AS age,
       count(*) AS invoices, CAST(sum(gross) AS DECIMAL(28,2)) AS gross, min(due_date) AS oldest_due
FROM owed GROUP BY ALL
"""
