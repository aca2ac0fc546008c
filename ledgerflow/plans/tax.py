"""The company's account at the tax authority against the bank statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import TOTAL
from ledgerflow.workspace import read_table

PAYMENT_PREFIX = "TAX ADMIN PREPAYMENT "


def reconcile_tax_account(spark: SparkSession, tables_dir: str, prefix: str = PAYMENT_PREFIX) -> DataFrame:
    """Payments and refunds of both sides by reference and amount, with the number of entries on each and the difference.

    A bank line belongs to the tax account if its reference, without blanks around it, starts with ``prefix``; what follows
    is the tax account's reference. Both sides are counted in one aggregate, so equal entries are matched by number, a
    missing reference only meets a missing one, and nothing is joined.
    """
    ref = F.trim("ref")
    bank = (read_table(spark, tables_dir, "bank_lines").where(F.col("archive_id").isNotNull() & F.col("amount").isNotNull() & ref.startswith(prefix))
            .select("archive_id", F.col("booking_date").alias("date"), "amount", "ref").distinct()
            .select(F.substring(ref, F.lit(len(prefix) + 1), F.length("ref")).alias("reference"), (-F.col("amount")).alias("amount"),
                    F.col("date").alias("bank_date"), F.lit(None).cast("date").alias("tax_date"), F.lit(True).alias("in_bank")))
    tax = (read_table(spark, tables_dir, "tax_transactions").where(F.col("event").isin("payment", "refund") & F.col("amount").isNotNull()).distinct()
           .select("reference", "amount", F.lit(None).cast("date").alias("bank_date"), F.col("entry_date").alias("tax_date"), F.lit(False).alias("in_bank")))
    both = bank.unionByName(tax).groupBy("reference", F.col("amount").cast("decimal(18,2)").alias("amount")).agg(
        F.count_if("in_bank").alias("bank_entries"), F.count_if(~F.col("in_bank")).alias("tax_entries"),
        F.min("bank_date").alias("bank_date"), F.min("tax_date").alias("tax_date"))
    more = F.col("bank_entries") - F.col("tax_entries")
    state = F.when(more == 0, "matched").when(more > 0, "not on tax account").otherwise("not in bank")
    return both.withColumns({"state": state, "difference": (F.col("amount") * more).cast(TOTAL)})


# --- reference SQL (DuckDB; input tables registered as views under their names) ---

RECONCILE_TAX_ACCOUNT_SQL = """
WITH bank AS (
    SELECT substr(trim(ref, ' '), 22) AS reference, -amount AS amount, booking_date AS day
    FROM (SELECT DISTINCT archive_id, booking_date, amount, ref FROM bank_lines
          WHERE archive_id IS NOT NULL AND amount IS NOT NULL AND starts_with(trim(ref, ' '), 'TAX ADMIN PREPAYMENT '))
),
tax AS (
    SELECT reference, amount, entry_date AS day FROM (SELECT DISTINCT * FROM tax_transactions)
    WHERE event IN ('payment', 'refund') AND amount IS NOT NULL
),
b AS (SELECT reference, amount, count(*) AS n, min(day) AS day FROM bank GROUP BY ALL),
t AS (SELECT reference, amount, count(*) AS n, min(day) AS day FROM tax GROUP BY ALL)
SELECT coalesce(b.reference, t.reference) AS reference, coalesce(b.amount, t.amount) AS amount,
       coalesce(b.n, 0) AS bank_entries, coalesce(t.n, 0) AS tax_entries, b.day AS bank_date, t.day AS tax_date,
       CASE WHEN coalesce(b.n, 0) = coalesce(t.n, 0) THEN 'matched'
            WHEN coalesce(b.n, 0) > coalesce(t.n, 0) THEN 'not on tax account' ELSE 'not in bank' END AS state,
       CAST(coalesce(b.amount, t.amount) * (coalesce(b.n, 0) - coalesce(t.n, 0)) AS DECIMAL(28,2)) AS difference
FROM b FULL JOIN t ON b.reference IS NOT DISTINCT FROM t.reference AND b.amount = t.amount
"""
