"""Card charge jobs: holder filter, keyword tags, cash cross-check, posting, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import TOTAL
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import normalize as N
from ledgerflow.operators import posting as P
from ledgerflow.sinks import publish
from ledgerflow.workspace import new_folder, read_table

DEFAULT_HOLDER = "AINO KESTILÄ"

# Merchant keywords that mark a card charge as a bookable software or service cost.
DEFAULT_KEYWORDS = [
    "CLOUDNEST EU", "CODEHARBOR, INC.", "TEAMCHAT T0X9QQ", "SKYFILE *SKYFILE STORAGE", "APPGRID *APPGRID",
    "DOMAINSPOT.TEST*", "STREAMLOG CLOUD", "MAILKITE", "CERTWORKS SSL", "VPNGATE*VPN", "CLOUD",
]


def charges_for_cardholder(spark: SparkSession, tables_dir: str, holder: str = DEFAULT_HOLDER) -> DataFrame:
    """Distinct dated charges of one holder, by exact name."""
    return N.for_cardholder(read_table(spark, tables_dir, "card_charges"), holder)


def tag_card_keywords(spark: SparkSession, tables_dir: str, holder: str = DEFAULT_HOLDER,
                      keywords: list[str] | None = None) -> DataFrame:
    """The holder's charges, one row per contained keyword (NULL when none)."""
    return P.tag_keywords(charges_for_cardholder(spark, tables_dir, holder), keywords or DEFAULT_KEYWORDS)


def booked_cash_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash receipt legs, which tell which card purchases are already booked."""
    return P.cash_legs(N.normalize_cash(read_table(spark, tables_dir, "cash_receipts")))


def exclude_booked_card_charges(spark: SparkSession, tables_dir: str, holder: str = DEFAULT_HOLDER) -> DataFrame:
    """The holder's charges minus those booked as card purchases in cash receipts."""
    return P.exclude_already_booked(charges_for_cardholder(spark, tables_dir, holder), booked_cash_legs(spark, tables_dir))


def card_legs(spark: SparkSession, tables_dir: str, holder: str = DEFAULT_HOLDER, keywords: list[str] | None = None) -> DataFrame:
    """Journal legs of the card feed (not stored)."""
    remaining = exclude_booked_card_charges(spark, tables_dir, holder)
    return P.post_card(P.tag_keywords(remaining, keywords or DEFAULT_KEYWORDS))


def post_card_charges(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Card legs, written as a Parquet table and read back."""
    return publish(card_legs(spark, tables_dir), new_folder(spark, "card_legs", out_root))


def card_reconciliation(spark: SparkSession, tables_dir: str, holder: str = DEFAULT_HOLDER,
                        keywords: list[str] | None = None) -> DataFrame:
    """Per month, the holder's charges split by what became of them, with counts and amounts.

    ``booked as cash``: a cash receipt marked as a card purchase already holds
    it; ``posted``: it carries a merchant keyword and became a card voucher;
    ``no keyword``: neither, so it is in no journal.
    """
    charges = charges_for_cardholder(spark, tables_dir, holder)
    booked = booked_cash_legs(spark, tables_dir).where(F.upper(F.col("memo")).startswith("AMEX:")).select(
        F.col("date").alias("charge_date"), "amount").distinct().withColumn("_booked", F.lit(True))
    kws = list(dict.fromkeys(keywords or DEFAULT_KEYWORDS))
    has_keyword = F.lit(False)
    for k in kws:
        has_keyword = has_keyword | F.col("description").contains(F.lit(k))
    state = (F.when(F.col("_booked"), F.lit("booked as cash"))
             .when(F.coalesce(has_keyword, F.lit(False)), F.lit("posted"))
             .otherwise(F.lit("no keyword")))
    flagged = charges.join(booked, ["charge_date", "amount"], "left")
    return flagged.groupBy(F.trunc("charge_date", "month").alias("month"), state.alias("state")).agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").cast("decimal(28,2)").alias("amount"))


def card_double_bookings(spark: SparkSession, tables_dir: str, holder: str = DEFAULT_HOLDER,
                         keywords: list[str] | None = None) -> DataFrame:
    """Dates and amounts at which the journal holds more card purchases than were made.

    A purchase is booked twice when two keywords post it, or when a cash receipt has it under a memo that the card
    posting does not know as a card purchase. A charge and a receipt of one date and amount are the same purchase.
    """
    remaining = exclude_booked_card_charges(spark, tables_dir, holder)
    vouchers = P.tag_keywords(remaining, keywords or DEFAULT_KEYWORDS).where(F.col("keyword").isNotNull()).select(
        F.col("charge_date").alias("date"), "amount", F.struct("ref", "description").alias("charge"))
    receipts = N.normalize_cash(read_table(spark, tables_dir, "cash_receipts")).where(F.upper("memo").startswith("AMEX")).select("date", "amount")
    booked = vouchers.unionByName(receipts, allowMissingColumns=True).groupBy("date", "amount").agg(
        F.countDistinct("charge").alias("charges"), F.count("charge").alias("card_vouchers"),
        F.count_if(F.col("charge").isNull()).alias("receipts"))
    surplus = F.col("card_vouchers") + F.col("receipts") - F.greatest("charges", "receipts")
    return booked.withColumn("surplus", surplus).where("surplus > 0").withColumn("overstated", (F.col("amount") * F.col("surplus")).cast(TOTAL))


def latest_card_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the most recently exported file (ties to the greatest name); empty is an error."""
    raw = read_table(spark, tables_dir, "card_charges")
    newest = raw.select(F.coalesce(
        F.max(F.struct("exported_at", "export_file"))["export_file"],
        F.raise_error(F.lit("no card export found")))).scalar()
    return raw.where(F.col("export_file") == newest)


def history_rows(card_charges: DataFrame) -> DataFrame:
    """Card rows tagged with their batch (export file) and load order (export time, then name)."""
    order = card_charges.groupBy("export_file").agg(F.min("exported_at").alias("_first_export"))
    tagged = card_charges.join(F.broadcast(order), "export_file")  # one row for each export
    key = F.concat(F.date_format("_first_export", "yyyyMMddHHmmss.SSSSSS"), F.lit("|"), F.col("export_file"))
    return tagged.withColumn(inc.BATCH, F.col("export_file")).withColumn(inc.ORDER, key).drop("_first_export")


def _card_history_columns(df: DataFrame) -> DataFrame:
    return N.normalize_card(df)


def load_card_history(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Load every card export, oldest first, into a stored card history.

    Strict cursor on the charge date, delete-by-reference, insert. Committed
    exports are skipped, so reloading changes nothing.
    """
    from ledgerflow.operators import quality as Q

    root = history_root or new_folder(spark, "card_history")
    table = inc.HistoryTable(spark, root, key="ref", cursor="charge_date")
    table.load(history_rows(read_table(spark, tables_dir, "card_charges")))
    history = _card_history_columns(table.read())
    Q.primary_key_problems(history, "ref", "card history").write.mode("overwrite").parquet(f"{root}/checks")
    return history


# --- reference SQL (DuckDB; input tables registered as views under their names) ---

CARD_CHARGES_SQL = """
WITH charges AS (
    SELECT DISTINCT charge_date, ref, amount, description FROM card_charges
    WHERE cardholder = 'AINO KESTILÄ' AND charge_date IS NOT NULL
),
keywords(keyword) AS (VALUES ('CLOUDNEST EU'), ('CODEHARBOR, INC.'), ('TEAMCHAT T0X9QQ'), ('SKYFILE *SKYFILE STORAGE'),
    ('APPGRID *APPGRID'), ('DOMAINSPOT.TEST*'), ('STREAMLOG CLOUD'), ('MAILKITE'), ('CERTWORKS SSL'), ('VPNGATE*VPN'), ('CLOUD')),
cash AS (
    SELECT file_name, row_no, receipt_date AS date, gross AS amount, vat, net AS amount_net, account, memo
    FROM cash_receipts WHERE receipt_date IS NOT NULL AND gross IS NOT NULL AND gross <> 0
),
cash_legs AS (
    SELECT date, memo, amount_net AS amount FROM cash
    UNION ALL SELECT date, memo, vat FROM cash WHERE vat IS NOT NULL AND vat <> 0
    UNION ALL SELECT date, memo, -amount FROM cash
),
booked AS (SELECT DISTINCT date, amount FROM cash_legs WHERE starts_with(upper(memo), 'AMEX:')),
remaining AS (
    SELECT c.* FROM charges c
    WHERE NOT EXISTS (SELECT 1 FROM booked b WHERE b.date = c.charge_date AND b.amount = c.amount)
),
tagged AS (
    SELECT DISTINCT c.*, k.keyword FROM charges c LEFT JOIN keywords k ON contains(c.description, k.keyword)
),
posted AS (
    SELECT r.*, k.keyword,
           row_number() OVER (ORDER BY r.charge_date, r.amount DESC, r.ref, k.keyword, r.description) AS voucher_no
    FROM remaining r JOIN keywords k ON contains(r.description, k.keyword)
)
"""

CHARGES_FOR_CARDHOLDER_SQL = CARD_CHARGES_SQL + "SELECT * FROM charges"

TAG_CARD_KEYWORDS_SQL = CARD_CHARGES_SQL + "SELECT * FROM tagged"

EXCLUDE_BOOKED_CARD_CHARGES_SQL = CARD_CHARGES_SQL + "SELECT * FROM remaining"

POST_CARD_CHARGES_SQL = CARD_CHARGES_SQL + """
SELECT voucher_no, 1 AS leg_no, charge_date AS date, '7700' AS account, NULL AS dimension, amount,
       description AS memo, ref, keyword FROM posted
UNION ALL
SELECT voucher_no, 2, charge_date, '2940', NULL, -amount, description, ref, keyword FROM posted
"""

CARD_RECONCILIATION_SQL = CARD_CHARGES_SQL + """
SELECT date_trunc('month', c.charge_date)::DATE AS month,
       CASE WHEN EXISTS (SELECT 1 FROM booked b WHERE b.date = c.charge_date AND b.amount = c.amount) THEN 'booked as cash'
            WHEN EXISTS (SELECT 1 FROM keywords k WHERE contains(c.description, k.keyword)) THEN 'posted'
            ELSE 'no keyword' END AS state,
       count(*) AS charges, CAST(sum(c.amount) AS DECIMAL(28,2)) AS amount
FROM charges c GROUP BY ALL
"""

CARD_DOUBLE_BOOKINGS_SQL = CARD_CHARGES_SQL + """,
by_card AS (
    SELECT charge_date AS date, amount, count(DISTINCT (ref, description)) AS charges, count(*) AS card_vouchers FROM posted GROUP BY ALL
),
by_cash AS (SELECT date, amount, count(*) AS receipts FROM cash WHERE starts_with(upper(memo), 'AMEX') GROUP BY ALL),
both_books AS (
    SELECT date, amount, coalesce(charges, 0) AS charges, coalesce(card_vouchers, 0) AS card_vouchers, coalesce(receipts, 0) AS receipts
    FROM by_card FULL JOIN by_cash USING (date, amount)
)
SELECT *, card_vouchers + receipts - greatest(charges, receipts) AS surplus,
       CAST(amount * (card_vouchers + receipts - greatest(charges, receipts)) AS DECIMAL(28,2)) AS overstated
FROM both_books WHERE card_vouchers + receipts > greatest(charges, receipts)
"""

LATEST_CARD_EXPORT_SQL = """
SELECT * FROM card_charges
WHERE export_file = (SELECT arg_max(export_file, (exported_at, export_file)) FROM card_charges)
"""

# Exports load oldest first; the cursor of an export is the greatest charge date
# of all earlier exports; a kept row survives unless a later export keeps its ref.
LOAD_CARD_HISTORY_SQL = """
WITH c AS (
    SELECT *, strftime(min(exported_at) OVER (PARTITION BY export_file), '%Y%m%d%H%M%S.%f') || '|' || export_file AS load_order
    FROM card_charges
),
per AS (SELECT export_file, load_order, max(charge_date) AS m FROM c GROUP BY ALL),
cur AS (
    SELECT export_file, max(m) OVER (ORDER BY load_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor
    FROM per
),
kept AS (
    SELECT c.* FROM c JOIN cur USING (export_file)
    WHERE c.charge_date IS NOT NULL AND (cur.cursor IS NULL OR c.charge_date > cur.cursor)
),
latest AS (SELECT ref, max(load_order) AS last_order FROM kept WHERE ref IS NOT NULL GROUP BY ref)
SELECT k.charge_date AS date, k.description AS memo1, k.cardholder, k.account, k.amount,
       k.extended_details AS memo2, k.statement_text AS memo3, k.address, k.zip, k.country, k.ref
FROM kept k LEFT JOIN latest t ON t.ref = k.ref
WHERE k.ref IS NULL OR k.load_order = t.last_order
"""
