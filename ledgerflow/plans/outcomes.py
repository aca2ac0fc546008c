"""What became of every source row: posted to the journal, or left out and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import year_bounds
from ledgerflow.functions.money import TOTAL
from ledgerflow.operators import coded as C
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import matching as M
from ledgerflow.operators import normalize as N
from ledgerflow.plans import bank, cards, einvoices, invoices
from ledgerflow.workspace import read_table, store


def first_reason(reasons: dict[str, Column], otherwise: str = "posted") -> Column:
    """The name of the first condition that holds; a NULL condition does not."""
    return F.coalesce(*(F.when(condition, F.lit(name)) for name, condition in reasons.items()), F.lit(otherwise))


def bank_outcomes(lines: DataFrame, rules: DataFrame, overrides: DataFrame) -> DataFrame:
    """``lines`` (typed, distinct) with ``outcome``: posted, stale override or unmatched."""
    applied = M.apply_overrides(lines, overrides).select(*M.LINE_KEY).distinct().withColumn("_applied", F.lit(True))
    claimed = M.overridden_lines(overrides).withColumn("_claimed", F.lit(True))
    tagged = M.flag_matched(lines, rules, "_matched").join(applied, M.LINE_KEY, "left").join(claimed, M.LINE_KEY, "left")
    outcome = first_reason({"posted": F.col("_applied"), "stale override": F.col("_claimed"), "unmatched": ~F.col("_matched")})
    return tagged.withColumn("outcome", outcome).drop("_applied", "_claimed", "_matched")


def card_outcomes(spark: SparkSession, tables_dir: str, holder: str, keywords: list[str]) -> DataFrame:
    """Card charges with ``outcome``, by the conditions of the card posting in their order."""
    booked = cards.booked_cash_legs(spark, tables_dir).where(F.upper("memo").startswith("AMEX:")).select(
        F.col("date").alias("charge_date"), "amount").distinct().withColumn("_booked", F.lit(True))
    has_keyword = F.lit(False)
    for keyword in keywords:
        has_keyword = has_keyword | F.col("description").contains(F.lit(keyword))
    charges = read_table(spark, tables_dir, "card_charges").distinct().join(booked, ["charge_date", "amount"], "left")
    return charges.withColumn("outcome", first_reason({
        "other holder": ~F.col("cardholder").eqNullSafe(F.lit(holder)), "no date": F.col("charge_date").isNull(),
        "booked as cash": F.col("_booked"), "no keyword": ~F.coalesce(has_keyword, F.lit(False))}))


def entry_outcomes(entry_lines: DataFrame, posting_rules: DataFrame) -> DataFrame:
    """``file_name`` and ``outcome`` of each line of the coded-entry files."""
    lines = entry_lines.distinct()
    checked = store(C.check_entries(C.parse_lines(lines), posting_rules), "checked-entries")
    legs = C.post_entries(checked).select("file_name", F.col("voucher_no").alias("rownum")).distinct().withColumn("_legs", F.lit(True))
    accepted = checked.select("file_name", "rownum", "reason").join(legs, ["file_name", "rownum"], "left").select(
        "file_name", first_reason({"rejected": F.col("reason").isNotNull(), "no legs": F.col("_legs").isNull()}).alias("outcome"))
    skipped = lines.where(~F.coalesce(F.col("line").contains(",") & ~F.col("line").startswith("#"), F.lit(False)))
    return accepted.unionByName(skipped.select("file_name", F.lit("skipped").alias("outcome")))


def history_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported bank, card and e-invoice rows by export and what loading the histories does with them.

    ``late`` rows are never loaded, ``replaced`` ones are deleted by a later export with the same reference, and ``kept``
    ones are in the final history. A feed's counts add up to all its rows, repeats included.
    """
    feeds = {"bank_lines": (bank.history_rows, "date"), "card_charges": (cards.history_rows, "charge_date"),
             "einvoices": (einvoices.history_rows, "received_at")}
    losses = [inc.load_outcomes(rows(read_table(spark, tables_dir, feed)), cursor, "ref", "amount").select(
        F.lit(feed).alias("feed"), F.col(inc.BATCH).alias("batch"), "outcome", "rows", F.col("amount").cast(TOTAL).alias("amount"))
        for feed, (rows, cursor) in feeds.items()]
    return losses[0].unionByName(losses[1]).unionByName(losses[2])


def source_row_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows of every feed by file and outcome; a feed's counts add up to its distinct rows."""
    def table(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    first, last = year_bounds(einvoices.DEFAULT_YEAR)
    unusable = F.col("receipt_date").isNull() | F.col("gross").isNull() | (F.col("gross") == 0)
    extracted, _ = invoices._extracted(spark, tables_dir)
    feeds = [
        ("bank_lines", "statement_file", bank_outcomes(N.normalize_bank(table("bank_lines").distinct()), table("match_rules"), table("bank_overrides"))),
        ("card_charges", "export_file", card_outcomes(spark, tables_dir, cards.DEFAULT_HOLDER, cards.DEFAULT_KEYWORDS)),
        ("cash_receipts", "file_name", table("cash_receipts").distinct().withColumn("outcome", first_reason({"unusable": unusable}))),
        ("closing_rows", "workbook", table("closing_rows").distinct().withColumn(
            "outcome", first_reason({"no account": F.col("account_label").isNull()}))),
        ("einvoices", None, table("einvoices").distinct().withColumn("outcome", first_reason(
            {"other year": ~F.coalesce(F.col("invoice_date").between(first, last), F.lit(False))}))),
        ("invoice_texts", "file_name", extracted.withColumn("outcome", first_reason({"rejected": F.col("reason").isNotNull()}))),
        ("entry_lines", "file_name", entry_outcomes(table("entry_lines"), table("posting_rules"))),
    ]
    counts = [rows.groupBy((F.lit(None).cast("string") if file is None else F.col(file)).alias("file"), "outcome").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(feed).alias("feed"), "file", "outcome", "rows") for feed, file, rows in feeds]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


REFERENCE_NUMBER = "[0-9]+"


def reference_template(ref: Column) -> Column:
    """A reference with every run of digits as ``%``: a LIKE pattern that matches it."""
    return F.regexp_replace(F.translate(ref, "\n", " "), REFERENCE_NUMBER, "%")


def propose_match_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rules that manual postings suggest, with the postings that agree and the bank lines each would cover.

    Overrides whose references differ in numbers only share a template. Its account and dimension are those that most of
    them give; ties go to the least pair. Lines are counted by template before they meet the proposals.
    """
    overrides = read_table(spark, tables_dir, "bank_overrides").where("ref IS NOT NULL").distinct().withColumn(
        "template", reference_template(F.col("ref"))).where("template != '%'")
    pairs = overrides.groupBy("template", "account", "dimension").agg(F.count(F.lit(1)).alias("agreeing"))
    least = F.struct((-F.col("agreeing")).alias("n"), F.col("account").isNull().alias("no_account"), "account",
                     F.col("dimension").isNull().alias("no_dimension"), "dimension")
    proposals = pairs.groupBy("template").agg(F.sum("agreeing").alias("overrides"), F.min(least).alias("pair"))
    lines = N.bank_lines_once(N.normalize_bank(read_table(spark, tables_dir, "bank_lines", spread=False))).where("ref IS NOT NULL")
    counted = bank_outcomes(lines, read_table(spark, tables_dir, "match_rules"), read_table(spark, tables_dir, "bank_overrides")).groupBy(
        reference_template(F.col("ref")).alias("template")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("outcome") == "unmatched").alias("queued"))
    return proposals.join(counted, "template", "left").select(
        "template", "pair.account", "pair.dimension", "overrides", (-F.col("pair.n")).alias("agreeing"),
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("queued", F.lit(0)).alias("queued"))


# --- reference SQL (DuckDB; input tables registered as views under their names) ---

PROPOSE_MATCH_RULES_SQL = """
WITH o AS (
    SELECT regexp_replace(replace(ref, chr(10), ' '), '[0-9]+', '%', 'g') AS template, account, dimension
    FROM (SELECT DISTINCT * FROM bank_overrides) WHERE ref IS NOT NULL
),
pairs AS (SELECT template, account, dimension, count(*) AS agreeing FROM o WHERE template <> '%' GROUP BY ALL),
best AS (
    SELECT *, row_number() OVER (PARTITION BY template ORDER BY agreeing DESC, account NULLS LAST, dimension NULLS LAST) AS place,
           sum(agreeing) OVER (PARTITION BY template) AS overrides
    FROM pairs
),
lines AS (
    SELECT DISTINCT statement_file, rownum, booking_date, value_date, amount, replace(ref, chr(10), ' ') AS ref, status FROM bank_lines
),
counted AS (
    SELECT regexp_replace(l.ref, '[0-9]+', '%', 'g') AS template, count(*) AS lines, count(*) FILTER (WHERE
        NOT EXISTS (SELECT 1 FROM bank_overrides v WHERE v.statement_file = l.statement_file AND v.rownum = l.rownum)
        AND NOT EXISTS (SELECT 1 FROM match_rules r WHERE r.template IS NOT NULL AND CASE WHEN coalesce(r.similar_vs_like, false)
                        THEN regexp_matches(l.ref, r.template) ELSE l.ref LIKE r.template END)) AS queued
    FROM lines l WHERE l.ref IS NOT NULL GROUP BY 1
)
SELECT template, account, dimension, CAST(overrides AS BIGINT) AS overrides, agreeing, coalesce(lines, 0) AS lines, coalesce(queued, 0) AS queued
FROM best LEFT JOIN counted USING (template) WHERE place = 1
"""

HISTORY_LOSSES_SQL = """
WITH source AS (
    SELECT 'bank_lines' AS feed, statement_file AS batch, statement_file AS load_order, CAST(booking_date AS TIMESTAMP) AS moment,
           replace(ref, chr(10), ' ') AS ref, amount FROM bank_lines
    UNION ALL
    SELECT 'card_charges', export_file, strftime(min(exported_at) OVER (PARTITION BY export_file), '%Y%m%d%H%M%S.%f') || '|' || export_file,
           CAST(charge_date AS TIMESTAMP), ref, amount FROM card_charges
    UNION ALL
    SELECT 'einvoices', strftime(received_at, '%Y-%m'), strftime(received_at, '%Y-%m'), received_at, ref, gross FROM einvoices
),
per AS (SELECT feed, load_order, max(moment) AS newest FROM source GROUP BY ALL),
cursors AS (
    SELECT feed, load_order,
           max(newest) OVER (PARTITION BY feed ORDER BY load_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor
    FROM per
),
loaded AS (
    SELECT s.*, coalesce(s.moment IS NOT NULL AND (c.cursor IS NULL OR s.moment > c.cursor), false) AS is_loaded
    FROM source s LEFT JOIN cursors c ON c.feed = s.feed AND c.load_order = s.load_order
),
latest AS (SELECT feed, ref, max(load_order) AS last_order FROM loaded WHERE is_loaded AND ref IS NOT NULL GROUP BY ALL)
SELECT l.feed, l.batch, CASE WHEN NOT is_loaded THEN 'late' WHEN l.load_order < t.last_order THEN 'replaced' ELSE 'kept' END AS outcome,
       count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM loaded l LEFT JOIN latest t ON t.feed = l.feed AND t.ref = l.ref
GROUP BY ALL
"""
