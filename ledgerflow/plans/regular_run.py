"""The regular run: load new exports into the stored histories, then post the journal anew from those histories.

A ledger is one folder that its runs share::

    histories/bank, bank_appended, card, einvoices   append-only, with a manifest of committed loads
    runs/<run>/journal/legs                          the journal of each run
    runs/<run>/checks                                key problems of the histories after that run
    journals                                         one row for each finished run; the last one is the ledger's journal

A run that dies before its last step leaves the journal of the run before in force, and can be repeated: what it loaded
is not loaded again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import md5_key
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import normalize as N
from ledgerflow.operators import posting as P
from ledgerflow.operators import quality as Q
from ledgerflow.plans import bank, cards, einvoices, journal
from ledgerflow.workspace import path_exists, read_table

CARD_COLUMNS = ["ref", "charge_date", "description", "cardholder", "account", "amount"]


def histories(spark: SparkSession, ledger: str) -> dict[str, inc.HistoryTable]:
    """The ledger's stored histories; ``bank_appended`` keeps every loaded bank row, also replaced ones."""
    folder = f"{ledger.rstrip('/')}/histories"
    return {
        "bank": inc.HistoryTable(spark, f"{folder}/bank", key="ref", cursor="date"),
        "bank_appended": inc.HistoryTable(spark, f"{folder}/bank_appended", key=None, cursor="date"),
        "card": inc.HistoryTable(spark, f"{folder}/card", key="ref", cursor="charge_date"),
        "einvoices": inc.HistoryTable(spark, f"{folder}/einvoices", key="ref", cursor="received_at"),
    }


def load_exports(stored: Mapping[str, inc.HistoryTable], exports: Mapping[str, DataFrame]) -> dict[str, int]:
    """Load new ``bank_lines``, ``card_charges`` and ``einvoices`` (any may be missing); returns the exports that gave rows."""
    prepared = {}
    if "bank_lines" in exports:
        prepared["bank"] = prepared["bank_appended"] = bank.history_rows(exports["bank_lines"])
    if "card_charges" in exports:
        prepared["card"] = cards.history_rows(exports["card_charges"])
    if "einvoices" in exports:
        prepared["einvoices"] = einvoices.history_rows(exports["einvoices"])
    with ThreadPoolExecutor(max_workers=4) as pool:  # the histories do not depend on each other
        return dict(pool.map(lambda item: (item[0], stored[item[0]].load(item[1])), prepared.items()))


def history_problems(stored: Mapping[str, inc.HistoryTable]) -> DataFrame:
    """Keys of the histories that are missing or repeated, with the number of rows."""
    rows = {name: table.read() for name, table in stored.items()}
    keys = [(rows["bank"].withColumn("key", md5_key(F.col("date"), F.col("rownum"))), "bank history"),
            (rows["card"].withColumn("key", F.col("ref")), "card history"),
            (rows["einvoices"].withColumn("key", md5_key(F.col("sender"), F.col("invoice_number"))), "e-invoice history")]
    found = [Q.primary_key_problems(df, "key", name) for df, name in keys]
    return found[0].unionByName(found[1]).unionByName(found[2])


def post_histories(spark: SparkSession, stored: Mapping[str, inc.HistoryTable], tables: str | Mapping[str, DataFrame], folder: str) -> DataFrame:
    """The journal of the histories and, for feeds without one, of ``tables``, written below ``folder``.

    Rules match the bank history. Overrides are made for single lines, so they apply to every loaded line, also where a
    later export replaced it.
    """
    def bank_legs(spark, tables):
        lines, loaded = (stored[name].read().select(*N.BANK_COLUMNS) for name in ("bank", "bank_appended"))
        rules, details, overrides = (read_table(spark, tables, name) for name in ("match_rules", "match_details", "bank_overrides"))
        return P.post_bank(N.bank_lines_once(lines), rules, details, overrides, override_lines=N.bank_lines_once(loaded))

    others = {name: read_table(spark, tables, name) for name in (
        "match_rules", "match_details", "bank_overrides", "cash_receipts", "closing_rows", "entry_lines", "posting_rules",
        "invoice_texts", "doc_templates")}
    invoices = stored["einvoices"].read().select(
        "invoice_number", "status", "channel", F.col("date").alias("invoice_date"), "due_date", "received_at",
        F.col("amount").alias("gross"), F.col("amount_net").alias("net"), "sender", "ref")
    others |= {"card_charges": stored["card"].read().select(*CARD_COLUMNS), "einvoices": invoices}
    return journal.write_journal(spark, others, folder, {"bank": bank_legs})


def current_journal(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The journal of the ledger's last finished run."""
    if not path_exists(spark, f"{ledger}/journals"):
        return None
    last = spark.read.parquet(f"{ledger}/journals").agg(F.max(F.struct("number", "path"))["path"]).first()[0]
    return spark.read.parquet(f"{ledger}/{last}")


def run(spark: SparkSession, ledger: str, exports: Mapping[str, DataFrame], tables: str | Mapping[str, DataFrame]) -> DataFrame:
    """One regular run; returns the ledger's new journal, which replaces the one before.

    ``exports`` holds the new exports by table name, and ``tables`` the other feeds and rule tables, all of them whole.
    Exports that were loaded before may be among the new ones: nothing is loaded twice.
    """
    ledger, own = ledger.rstrip("/"), f"runs/{uuid.uuid4().hex[:12]}"
    stored = histories(spark, ledger)
    load_exports(stored, exports)
    if missing := [name for name, table in stored.items() if table.manifest() is None]:
        raise ValueError(f"no export loaded yet for {', '.join(missing)}")
    history_problems(stored).write.parquet(f"{ledger}/{own}/checks")
    post_histories(spark, stored, tables, f"{ledger}/{own}/journal")
    number = 1 if not path_exists(spark, f"{ledger}/journals") else spark.read.parquet(f"{ledger}/journals").agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(number, f"{own}/journal/legs")], "number bigint, path string").coalesce(1).write.mode("append").parquet(f"{ledger}/journals")
    return current_journal(spark, ledger)
