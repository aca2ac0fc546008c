"""The general journal: all feeds' legs in one table, presented for the accounting system."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start
from ledgerflow.functions.money import credit_part, debit_part, TOTAL
from ledgerflow.functions.text import squash_whitespace
from ledgerflow.workspace import small_tasks

JOURNAL_COLUMNS = ["series", "voucher_no", "leg_no", "date", "account", "dimension", "amount", "memo", "source"]
BUSINESS_COLUMNS = ["series", "voucher_no", "date", "account", "dimension", "amount", "memo", "source"]
PRESENTED_COLUMNS = ["series", "voucher", "date", "account", "debit", "credit", "memo", "dimension", "source"]

# Feed tags of the journal: source name and voucher series of each feed.
FEED_TAGS = {
    "bank": ("bank_statement", "PNK"),
    "card": ("amex", "KÄT4"),
    "cash": ("manual_entry", "KÄT1"),
    "closing": ("manual_entry", "KÄT2"),
    "invoices": ("pdf_invoice", "KÄT3"),
    "einvoices": ("e-invoice", "OL"),
    "coded": ("manual_entry_json", None),
}

# Header of the exported CSV, in order, for the columns of clean_for_export.
EXPORT_HEADER = [
    ("series", "tositelaji"), ("voucher", "Tosite"), ("date", "Pvm"), ("account", "Nro"),
    ("debit", "Debet"), ("credit", "Kredit"), ("memo", "Selite"), ("dimension", "dimensio"), ("source", "source"),
]


def tag_feed(legs: DataFrame, source: str, series: str | None) -> DataFrame:
    """Legs of one feed with its source and series (coded entries carry their own series)."""
    s = F.col("series") if series is None else F.lit(series)
    return legs.select(
        s.cast("string").alias("series"),
        F.col("voucher_no").cast("long").alias("voucher_no"),
        F.col("leg_no").cast("int").alias("leg_no"),
        "date", "account", "dimension",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        "memo", F.lit(source).alias("source"),
    )


def consolidate(feeds: Iterable[DataFrame], distinct: bool = True) -> DataFrame:
    """Union the tagged feeds. With ``distinct``, legs equal in the eight business
    columns (NULLs equal) become one row with the smallest ``leg_no``. Rows are dealt
    by ranges of the columns the journal is ordered by, so ``order_journal`` needs no shuffle of its own."""
    feeds = list(feeds)
    union = feeds[0]
    for f in feeds[1:]:
        union = union.unionByName(f)
    if not distinct:
        return union.select(*JOURNAL_COLUMNS)
    ranges = [F.col(c).asc_nulls_last() for c in ("series", "voucher_no", "account")]
    merged = union.repartitionByRange(small_tasks(union), *ranges).groupBy(*BUSINESS_COLUMNS).agg(F.min("leg_no").alias("leg_no"))
    return merged.select(*JOURNAL_COLUMNS)


def order_journal(journal: DataFrame) -> DataFrame:
    """Series, numeric voucher number, account (NULL last): ``PNK-2`` before ``PNK-10``."""
    return journal.orderBy(F.col("series").asc_nulls_last(), F.col("voucher_no").asc_nulls_last(),
                           F.col("account").asc_nulls_last(), F.col("leg_no").asc_nulls_last(),
                           F.col("source").asc_nulls_last())


def present(journal: DataFrame) -> DataFrame:
    """Voucher identifier ``<series>-<number>`` and non-negative debit and credit."""
    return journal.select(
        "series",
        F.concat(F.col("series"), F.lit("-"), F.col("voucher_no").cast("string")).alias("voucher"),
        "date", "account",
        debit_part("amount").alias("debit"),
        credit_part("amount").alias("credit"),
        "memo", "dimension", "source",
    )


def clean_for_export(presented: DataFrame) -> DataFrame:
    """White-space runs in memos become one space (ends kept); NULL memo is empty;
    debit and credit rounded half-to-even to two places."""
    return presented.select(
        "series", "voucher", "date", "account",
        F.bround("debit", 2).cast("decimal(18,2)").alias("debit"),
        F.bround("credit", 2).cast("decimal(18,2)").alias("credit"),
        F.coalesce(squash_whitespace("memo"), F.lit("")).alias("memo"),
        "dimension", "source",
    )


def export_text(cleaned: DataFrame) -> DataFrame:
    """Every export column as text under its export header; NULL becomes empty text."""
    cols = []
    for name, header in EXPORT_HEADER:
        c = F.col(name)
        if name == "date":
            c = F.date_format(c, "dd.MM.yyyy")
        elif name in ("debit", "credit"):
            c = c.cast("decimal(18,2)").cast("string")
        cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(header))
    return cleaned.select(*cols)


def series_summary(journal: DataFrame) -> DataFrame:
    """Series present, with line and voucher counts."""
    return journal.groupBy("series").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("voucher_no").alias("vouchers"))


def journal_head(presented: DataFrame, since: _dt.date, n: int = 5) -> DataFrame:
    """First ``n`` lines from ``since``, by date and account (NULL last), then the rest."""
    order = [F.col(c).asc_nulls_last() for c in
             ["date", "account", "series", "voucher", "source", "debit", "credit", "dimension", "memo"]]
    top = presented.where(F.col("date") >= F.lit(since)).orderBy(*order).limit(n)
    # The ranking window runs over at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "date", "account", "series", "voucher", "debit", "credit", "memo", "dimension", "source")


def unbalanced(legs: DataFrame, keys: list[str]) -> DataFrame:
    """Vouchers whose legs do not sum to zero (NULL amounts ignored)."""
    return legs.groupBy(*keys).agg(F.sum("amount").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("legs")) \
        .where(F.col("total") != 0)


def carry_balances(movements: DataFrame, openings: DataFrame) -> DataFrame:
    """Monthly ``opening`` and ``closing`` balances per account, from monthly movements and the ledger's opening balances.

    ``movements`` has account, month, debit and credit; ``openings`` has account, name and balance, and several rows of one
    account add up. An account without a movement gets one row without a month. The window runs over an account's months,
    the one without a date last.
    """
    start = openings.groupBy("account").agg(F.sum(F.coalesce("balance", F.lit(0))).alias("start"), F.min("name").alias("name"))
    none = F.lit(0).cast(TOTAL)
    rows = movements.select("account", "month", "debit", "credit").join(start, "account", "full").select(
        "account", "month", "name", F.coalesce("start", none).alias("start"), F.coalesce("debit", none).alias("debit"),
        F.coalesce("credit", none).alias("credit"))
    upto = Window.partitionBy("account").orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.col("start") + F.sum(F.col("debit") - F.col("credit")).over(upto)
    return rows.withColumn("closing", closing).select(
        "account", "month", "name", (F.col("closing") - F.col("debit") + F.col("credit")).cast(TOTAL).alias("opening"),
        F.col("debit").cast(TOTAL).alias("debit"), F.col("credit").cast(TOTAL).alias("credit"), F.col("closing").cast(TOTAL).alias("closing"))


def close_years(journal: DataFrame, openings: DataFrame, retained: str) -> DataFrame:
    """The balances that open the year after each year with dated journal lines: ``year``, ``account``, ``name``, ``balance``.

    Each year's amounts are added to the balances carried over. Then result accounts, those that start with a digit from 3 to
    9, go to zero and their total to the account ``retained``, which always has a row. An amount stays in the balances of
    all later years, so every account's yearly sum goes to each of these, without a chain of years to compute in turn.
    """
    amount = F.coalesce("amount", F.lit(0))
    yearly = journal.where("date IS NOT NULL").groupBy((F.year("date") + 1).alias("since"), "account").agg(F.sum(amount).alias("amount"))
    first = openings.select(F.lit(0).alias("since"), "account", "name", F.col("balance").alias("amount"))
    always = openings.sparkSession.createDataFrame([(0, retained)], "since int, account string")
    sums = yearly.unionByName(first, allowMissingColumns=True).unionByName(always, allowMissingColumns=True)
    years = journal.where("date IS NOT NULL").select(F.collect_set(F.year("date") + 1)).scalar()
    none = F.lit(0).cast(TOTAL)
    value = F.coalesce(F.col("amount").cast(TOTAL), none)

    def entry(account: Column, name: Column, balance: Column) -> Column:
        return F.struct(account.alias("account"), name.alias("name"), balance.alias("balance"))

    moved = F.coalesce(F.col("account").rlike("^[3-9]") & (F.col("account") != retained), F.lit(False))
    entries = F.when(moved, F.array(entry(F.col("account"), F.col("name"), none), entry(F.lit(retained), F.lit(None).cast("string"), value))) \
        .otherwise(F.array(entry(F.col("account"), F.col("name"), value)))
    carried = sums.withColumn("years", years).select(
        F.explode(F.filter("years", lambda year: year >= F.col("since"))).alias("year"), entries.alias("entries"))
    return carried.select("year", F.inline("entries")).groupBy("year", "account").agg(
        F.min("name").alias("name"), F.sum("balance").cast(TOTAL).alias("balance"))


def account_balances(presented: DataFrame) -> DataFrame:
    """Monthly debit, credit and net movement per account (a trial balance)."""
    g = presented.groupBy("account", month_start("date").alias("month")).agg(
        F.sum("debit").cast(TOTAL).alias("debit"), F.sum("credit").cast(TOTAL).alias("credit"),
        F.count(F.lit(1)).alias("lines"))
    return g.select("account", "month", "debit", "credit", (F.col("debit") - F.col("credit")).cast(TOTAL).alias("net"), "lines")
