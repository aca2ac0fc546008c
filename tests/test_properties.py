"""Properties: numbering, history loads, streams, masking and journal laws."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter
from decimal import Decimal as Dec

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

import support
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import journal as J
from ledgerflow.operators import masking
from ledgerflow.operators.ordering import number_rows
from ledgerflow.plans import bank, cards, coded, einvoices, invoices, journal, sheets
from ledgerflow.streaming import jobs
from ledgerflow.workspace import read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


# --- numbering -------------------------------------------------------------

@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 5), st.integers(0, 10**6)),
                min_size=1, max_size=60, unique_by=lambda t: t[2]))
def test_number_rows_equals_row_number(spark, rows):
    hot = rows + [("hot", 1, 10**7 + i) for i in range(40)]
    df = spark.createDataFrame(hot, "g string, d int, k long")
    order = [F.col("d").asc(), F.col("k").desc()]
    got = {r.k: r.voucher_no for r in number_rows(df, order, partitions=5).collect()}
    want = {r.k: r.n for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("n")).collect()}
    assert got == want
    got_g = {r.k: r.voucher_no for r in number_rows(df, order, partition_by=["g"], partitions=5).collect()}
    want_g = {r.k: r.n for r in df.select("k", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("n")).collect()}
    assert got_g == want_g


# --- histories -------------------------------------------------------------

def _sequential(batches, key, cursor):
    """Load batch after batch into a list: the strict cursor, delete by key, insert."""
    hist = []
    for rows in batches:
        high = max((r[cursor] for r in hist if r[cursor] is not None), default=None)
        kept = [r for r in rows if r[cursor] is not None and (high is None or r[cursor] > high)]
        keys = {r[key] for r in kept if r[key] is not None}
        hist = [r for r in hist if r[key] is None or r[key] not in keys] + kept
    return hist


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["A", "B", "C", None]), st.one_of(st.none(), st.integers(1, 9))),
                         min_size=0, max_size=6), min_size=1, max_size=5))
def test_set_based_replay_equals_sequential_loads(spark, batches):
    rows = [(f"b{i}", ref, None if d is None else dt.date(2024, 1, d), j)
            for i, batch in enumerate(batches) for j, (ref, d) in enumerate(batch)]
    df = spark.createDataFrame(rows, "_batch string, ref string, date date, n int").withColumn("_order", F.col("_batch"))
    got = Counter((r.ref, r.date, r._batch, r.n) for r in inc.replay(df, "date", "ref").collect())
    seq = _sequential([[{"ref": r[1], "date": r[2], "b": r[0], "n": r[3]} for r in rows if r[0] == f"b{i}"]
                       for i in range(len(batches))], "ref", "date")
    assert got == Counter((r["ref"], r["date"], r["b"], r["n"]) for r in seq)


def test_later_loads_add_newer_rows_of_known_batches_and_lose_nothing(spark):
    schema = "_batch string, _order string, ref string, date date, n int"
    day = lambda d: dt.date(2024, 1, d)
    first = spark.createDataFrame([("m1", "m1", "A", day(3), 1), ("m1", "m1", None, day(4), 2)], schema)
    second = spark.createDataFrame([("m1", "m1", "A", day(3), 1), ("m1", "m1", "B", day(9), 3), ("m2", "m2", "A", day(20), 4)], schema)
    for key, want in (("ref", {2, 3, 4}), (None, {1, 2, 3, 4})):
        table = inc.HistoryTable(spark, _scratch(), key=key, cursor="date")
        assert (table.load(first), table.load(second), table.load(second)) == (1, 2, 0)
        assert sorted(r.n for r in table.read().collect()) == sorted(want)


def test_appended_lines_stay_after_a_second_load(spark):
    tables, root = support.tables_dir("sf0.001"), _scratch()
    loaded = bank.append_bank_lines(spark, tables, root).where("loaded").count()
    assert bank.append_bank_lines(spark, tables, root).where("loaded").count() == 0
    assert inc.HistoryTable(spark, root, key=None, cursor="date").read().count() == loaded


def test_history_reload_and_restart_change_nothing(spark):
    tables = support.tables_dir("sf0.001")
    once = support.spark_rows(bank.load_bank_history(spark, tables, _scratch()))
    root = _scratch()
    rows = bank.history_rows(read_table(spark, tables, "bank_lines"))
    files = sorted(r[0] for r in rows.select("statement_file").distinct().collect())
    table = inc.HistoryTable(spark, root, key="ref", cursor="date")
    table.load(rows.where(F.col("statement_file").isin(files[: len(files) // 2])))
    table.load(rows)
    assert table.load(rows) == 0
    again = table.read().withColumn("row_id", F.md5(F.concat_ws("-", F.col("date").cast("string"), F.col("rownum").cast("string"))))
    assert support.spark_rows(again.select(*bank.HISTORY_COLUMNS)) == once


# --- streams ---------------------------------------------------------------

def _stage_per_file(spark, df, column, holding):
    for value in [r[0] for r in df.select(column).distinct().collect()]:
        out = f"{holding}/{abs(hash(value))}"
        df.where(F.col(column) == value).coalesce(1).write.parquet(out)
    return sorted(os.path.join(holding, d) for d in os.listdir(holding))


def test_coded_entry_stream_equals_batch_across_restart(spark):
    tables = support.tables_dir("sf0.001")
    lines = read_table(spark, tables, "entry_lines", spread=False)
    holding, work = _scratch(), _scratch()
    staged = _stage_per_file(spark, lines, "file_name", holding)
    incoming = f"{work}/incoming"
    os.makedirs(incoming)
    rules = read_table(spark, tables, "posting_rules")
    for part in (staged[: len(staged) // 2], staged[len(staged) // 2:]):
        for d in part:
            for f in os.listdir(d):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(d, f), os.path.join(incoming, os.path.basename(d) + ".parquet"))
        jobs.stream_coded_entries(spark, incoming, lines.schema, rules, f"{work}/out", f"{work}/ck", max_files=2)
    got = support.spark_rows(jobs.read_epochs(spark, f"{work}/out/legs"))
    assert got == support.spark_rows(coded.coded_legs(spark, tables))
    rejects = support.spark_rows(jobs.read_epochs(spark, f"{work}/out/rejects"))
    assert rejects == support.spark_rows(coded.reject_bad_entries(spark, tables))


# --- masking ---------------------------------------------------------------

def test_masking_is_repeatable_and_in_range(spark):
    tables = support.tables_dir("odd")
    raw = read_table(spark, tables, "bank_lines")
    a = masking.mask_amounts(raw, ["amount"], ["statement_file", "rownum"], 7, whole_digits=5)
    b = masking.mask_amounts(raw, ["amount"], ["statement_file", "rownum"], 7, whole_digits=5)
    c = masking.mask_amounts(raw, ["amount"], ["statement_file", "rownum"], 8, whole_digits=5)
    assert support.spark_rows(a) == support.spark_rows(b)
    assert support.spark_rows(a) != support.spark_rows(c)
    stats = a.agg(F.min("amount"), F.max("amount"), F.count_if(F.col("amount").isNull())).first()
    assert stats[0] >= Dec("0.01") and stats[1] <= Dec("99999.99")
    assert stats[2] == raw.where(F.col("amount").isNull()).count()
    per_key = a.groupBy("statement_file", "rownum").agg(F.countDistinct("amount").alias("n")).where("n > 1").count()
    assert per_key == 0
    texts = masking.mask_text(raw, ["ref"], ["statement_file", "rownum"], 7).where(F.col("ref").isNotNull())
    assert set(r.ref for r in texts.select("ref").distinct().collect()) <= set(masking.DEFAULT_POOL)
    with pytest.raises(ValueError):
        masking.mask_amounts(raw, ["Määrä eur"], ["statement_file", "rownum"], 7)


# --- journal laws ----------------------------------------------------------

@pytest.fixture(scope="module")
def tables():
    return support.tables_dir("sf0.001")


@pytest.mark.parametrize("legs", [bank.bank_legs, cards.card_legs, invoices.invoice_legs, einvoices.einvoice_legs,
                                  sheets.cash_legs], ids=["bank", "card", "invoices", "einvoices", "cash"])
def test_feed_vouchers_are_numbered_one_to_n(spark, tables, legs):
    df = legs(spark, tables)
    numbers = sorted(r[0] for r in df.select("voucher_no").distinct().collect())
    assert numbers == list(range(1, len(numbers) + 1))


@pytest.mark.parametrize("legs", [bank.bank_legs, cards.card_legs, invoices.invoice_legs, einvoices.einvoice_legs],
                         ids=["bank", "card", "invoices", "einvoices"])
def test_balanced_feeds_balance(spark, tables, legs):
    df = legs(spark, tables)
    complete = df.groupBy("voucher_no").agg(F.count_if(F.col("amount").isNull()).alias("nulls"), F.sum("amount").alias("t"))
    assert complete.where("nulls = 0 AND t != 0").count() == 0


def test_presented_journal_laws_and_export_files(spark, tables):
    stored = journal.build_journal(spark, tables)
    presented = J.present(stored)
    assert presented.where((F.col("debit") < 0) | (F.col("credit") < 0)).count() == 0
    joined = J.present(stored.withColumn("k", F.monotonically_increasing_id())).count()
    assert joined == stored.count()
    total = presented.agg(F.sum(F.col("debit") - F.col("credit"))).first()[0]
    assert total == stored.agg(F.sum("amount")).first()[0]
    folder = _scratch()
    paths = journal.export_journal(spark, stored, folder)
    with open(paths["whole"], encoding="utf-8") as fh:
        header = fh.readline().rstrip("\n")
        first = fh.readline()
    assert header == '"tositelaji","Tosite","Pvm","Nro","Debet","Kredit","Selite","dimensio","source"'
    assert first.startswith('"') and first.count('","') == 8
    lines = sum(1 for _ in open(paths["whole"], encoding="utf-8")) - 1
    series_lines = sum(sum(1 for _ in open(p, encoding="utf-8")) - 1 for _, p in paths["by_series"])
    assert lines == series_lines == stored.count()
    import csv
    for series, path in paths["by_series"]:
        with open(path, encoding="utf-8", newline="") as fh:
            rows = list(csv.DictReader(fh))
        assert {r["tositelaji"] for r in rows} == {series}
        keys = [(int(r["Tosite"].rsplit("-", 1)[1]), r["Nro"] == "", r["Nro"]) for r in rows]
        assert keys == sorted(keys)


def test_vat_by_month_is_the_vat_part_of_the_trial_balance(spark, tables):
    vat = support.spark_rows(journal.vat_by_month(spark, tables))
    balances = journal.account_balances(spark, tables).where(F.col("account").isin(*journal.VAT_ACCOUNTS))
    assert vat == support.spark_rows(balances)


def test_consolidation_equals_distinct_legs_with_smallest_leg_no(spark, tables):
    feeds = journal.feed_legs(spark, tables)
    best = {}
    for feed in feeds:
        for r in feed.collect():
            key = (r.series, r.voucher_no, r.date, r.account, r.dimension, r.amount, r.memo, r.source)
            best[key] = min(best.get(key, r.leg_no), r.leg_no)
    want = Counter(support.norm((k[0], k[1], v, k[2], k[3], k[4], k[5], k[6], k[7])) for k, v in best.items())
    got = support.spark_rows(J.consolidate(feeds))
    assert got == want, support.diff(got, want)


def test_exported_csv_reads_back_in_journal_order(spark, tables):
    rows = journal.export_journal_csv(spark, tables).collect()
    stored = journal.build_journal(spark, tables)
    expected = J.export_text(J.clean_for_export(J.present(stored)))
    assert Counter(tuple(r) for r in rows) == Counter(tuple(r) for r in expected.collect())
    keys = [(r["tositelaji"], int(r["Tosite"].rsplit("-", 1)[1]), r["Nro"] or "￿") for r in rows]
    assert keys == sorted(keys)
