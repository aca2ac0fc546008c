"""The general journal and its outputs: presentation, clean-up, CSV exports, reports."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import journal as J
from ledgerflow.plans import bank, cards, coded, einvoices, invoices, sheets
from ledgerflow.sinks import materialize, publish, write_csv_by_group
from ledgerflow.workspace import new_folder, read_table

JOURNAL_VIEW = "general_journal"


FEEDS = [
    ("bank", bank.bank_legs),
    ("card", cards.card_legs),
    ("cash", sheets.cash_legs),
    ("closing", sheets.closing_legs),
    ("invoices", invoices.invoice_legs),
    ("einvoices", einvoices.einvoice_legs),
    ("coded", coded.coded_legs),
]


def feed_legs(spark: SparkSession, tables_dir: str, feeds: Mapping[str, Callable] | None = None) -> list[DataFrame]:
    """The seven feeds' legs, tagged with source and series; ``feeds`` replaces the posting of single ones.

    Building a feed runs its own jobs (numbering stores its vouchers), and the
    feeds do not depend on each other, so they are built from a thread pool:
    Spark runs jobs submitted from separate threads at the same time, which
    keeps the cluster busy while each feed's small stages run.
    """
    def build(item):
        name, legs = item
        return J.tag_feed((feeds or {}).get(name, legs)(spark, tables_dir), *J.FEED_TAGS[name])

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        return list(pool.map(build, FEEDS))


VOUCHER_KEYS = ["source", "series", "voucher_no"]


def write_journal(spark: SparkSession, tables_dir: str, folder: str, feeds: Mapping[str, Callable] | None = None) -> DataFrame:
    """Consolidate the feeds once, write the journal in its order as ``legs`` below ``folder``, publish it as a view.

    Vouchers whose legs do not sum to zero are written beside it, as ``unbalanced``. Every export and report takes
    the stored table as ``journal``, so the feeds are computed once per run.
    """
    stored = publish(J.order_journal(J.consolidate(feed_legs(spark, tables_dir, feeds))), f"{folder}/legs")
    materialize(stored, JOURNAL_VIEW)
    publish(J.unbalanced(stored, VOUCHER_KEYS), f"{folder}/unbalanced")
    return stored


def build_journal(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The journal of all feeds, stored in a new folder."""
    return write_journal(spark, tables_dir, new_folder(spark, "journal", out_root))


def general_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated journal, in series, voucher, account order."""
    return J.order_journal(build_journal(spark, tables_dir))


def present_journal(spark: SparkSession, tables_dir: str, journal: DataFrame | None = None) -> DataFrame:
    """Journal lines with voucher identifiers and debit/credit columns."""
    return J.present(build_journal(spark, tables_dir) if journal is None else journal)


def clean_for_export(spark: SparkSession, tables_dir: str, journal: DataFrame | None = None) -> DataFrame:
    """Presented lines tidied for the accounting system's import."""
    return J.clean_for_export(present_journal(spark, tables_dir, journal))


def file_order() -> list:
    """Journal order inside one series, from the exported text: numeric voucher number, then account with the
    empty (missing) account last. The other columns only make the order of equal ones definite."""
    return [F.substring_index("Tosite", "-", -1).cast("long"), F.col("Nro") == "", "Nro", "source", "Debet", "Kredit", "Selite",
            "dimensio", "Pvm"]


def write_export(journal: DataFrame, folder: str, stem: str, whole: bool = True) -> tuple[str | None, list[tuple[str, str]]]:
    """The import files of a stored journal: all rows in one (with ``whole``), and one for each series."""
    text = J.export_text(J.clean_for_export(J.present(journal)))
    return write_csv_by_group(text, folder, stem, "tositelaji", file_order(), whole)


def export_journal(spark: SparkSession, journal: DataFrame, folder: str, stem: str = "journal") -> dict:
    """All exports of one stored journal: the whole CSV, one CSV per series, and a plain dump."""
    def plain() -> str:
        J.present(journal).write.mode("overwrite").option("header", "true").csv(f"{folder}/plain")
        return f"{folder}/plain"

    # Both outputs read the same stored journal and are written concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        dump = pool.submit(plain)
        whole, by_series = pool.submit(write_export, journal, folder, stem).result()
        return {"whole": whole, "by_series": by_series, "plain": dump.result()}


# The export writes every value as quoted text (NULL as ""), so reading it back must
# give text too: no value may be taken for NULL.
EXPORT_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0000",
                       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def export_journal_csv(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                       journal: DataFrame | None = None) -> DataFrame:
    """Write the journal CSV (and its per-series files and plain dump); return the rows read back as text."""
    folder = new_folder(spark, "journal_export", out_root)
    journal = build_journal(spark, tables_dir, out_root) if journal is None else journal
    paths = export_journal(spark, journal, folder)
    header_types = ", ".join(f"`{h}` STRING" for _, h in J.EXPORT_HEADER)
    return spark.read.options(**EXPORT_READ_OPTIONS).schema(header_types).csv(paths["whole"])


def export_journal_by_series(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                             stem: str = "journal", journal: DataFrame | None = None) -> DataFrame:
    """One CSV per series; returns series, file name and the data rows of each file."""
    folder = new_folder(spark, "journal_series_export", out_root)
    journal = build_journal(spark, tables_dir, out_root) if journal is None else journal
    _, written = write_export(journal, folder, stem, whole=False)
    header_types = ", ".join(f"`{h}` STRING" for _, h in J.EXPORT_HEADER)
    counts = (spark.read.options(**EXPORT_READ_OPTIONS).schema(header_types).csv(f"{folder}/{stem}_*.csv")
              .select(F.substring_index(F.input_file_name(), "/", -1).alias("file_name"))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")))
    names = spark.createDataFrame([(s, p.rsplit("/", 1)[-1]) for s, p in written], "series string, file_name string")
    return names.join(counts, "file_name", "left").select(
        "series", F.url_decode("file_name").alias("file_name"), F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def journal_series(spark: SparkSession, tables_dir: str, journal: DataFrame | None = None) -> DataFrame:
    """Series present in the journal with line and voucher counts."""
    return J.series_summary(build_journal(spark, tables_dir) if journal is None else journal)


def journal_head(spark: SparkSession, tables_dir: str, since: _dt.date = _dt.date(2025, 1, 1), n: int = 5,
                 journal: DataFrame | None = None) -> DataFrame:
    """First ``n`` presented lines from ``since``."""
    return J.journal_head(present_journal(spark, tables_dir, journal), since, n)


def unbalanced_vouchers(spark: SparkSession, tables_dir: str, journal: DataFrame | None = None) -> DataFrame:
    """Vouchers of the consolidated journal whose legs do not sum to zero."""
    return J.unbalanced(build_journal(spark, tables_dir) if journal is None else journal, VOUCHER_KEYS).select(
        *VOUCHER_KEYS, "total", "legs")


# VAT accounts of the chart of accounts: VAT on purchases and sales, VAT on e-invoices.
VAT_ACCOUNTS = ["2939", "1763"]


def vat_by_month(spark: SparkSession, tables_dir: str, accounts: list[str] | None = None,
                 journal: DataFrame | None = None) -> DataFrame:
    """Monthly debit, credit and net on the VAT accounts: the figures a VAT return starts from."""
    presented = present_journal(spark, tables_dir, journal).where(F.col("account").isin(*(accounts or VAT_ACCOUNTS)))
    return J.account_balances(presented)


def account_balances(spark: SparkSession, tables_dir: str, journal: DataFrame | None = None) -> DataFrame:
    """Monthly trial balance per account."""
    return J.account_balances(present_journal(spark, tables_dir, journal))


def trial_balance_with_openings(spark: SparkSession, tables_dir: str, journal: DataFrame | None = None) -> DataFrame:
    """Monthly trial balance that starts from the table ``opening_balances``."""
    return J.carry_balances(account_balances(spark, tables_dir, journal), read_table(spark, tables_dir, "opening_balances"))


RETAINED_EARNINGS = "2251"


def open_next_year(spark: SparkSession, tables_dir: str, out_root: str | None = None, retained: str = RETAINED_EARNINGS,
                   journal: DataFrame | None = None) -> DataFrame:
    """Close each fiscal year and carry its balances over as the next year's opening balances.

    The balances are stored as ``balances``, and beside them as CSV, one file for each year in ``openings/year=<year>``,
    which ``sources.csv_tables.read_opening_balances`` reads.
    """
    folder = new_folder(spark, "next_year", out_root)
    journal = build_journal(spark, tables_dir, out_root) if journal is None else journal
    balances = publish(J.close_years(journal, read_table(spark, tables_dir, "opening_balances"), retained), f"{folder}/balances")
    # An account is one row of a year's file: the chart of accounts, not the journal, sets its size.
    balances.repartition("year").sortWithinPartitions("year", "account").write.partitionBy("year").option("header", "true").option(
        "escape", '"').csv(f"{folder}/openings")
    return balances
