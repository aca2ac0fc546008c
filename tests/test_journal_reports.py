"""Reports and exports of one small stored journal, against results worked out by hand."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile
from decimal import Decimal as Dec

import pytest

from ledgerflow import workspace
from ledgerflow.operators import journal as J
from ledgerflow.operators import normalize as N
from ledgerflow.plans import journal as plans
from ledgerflow.sinks import join_files, write_sorted_json

SCHEMA = ("series string, voucher_no bigint, leg_no int, date date, account string, dimension string, amount decimal(18,2), "
          "memo string, source string")
JAN, FEB = dt.date(2025, 1, 31), dt.date(2025, 2, 1)
ROWS = [
    ("B", 10, 1, FEB, "1910", None, Dec("-5.00"), "tea", "bank"),
    ("B", 10, 2, FEB, "4000", None, Dec("5.00"), "tea", "bank"),
    ("B", 2, 1, JAN, "1910", None, Dec("7.50"), 'say  "hi"', "bank"),
    ("B", 2, 2, JAN, None, "d1", Dec("-7.00"), None, "bank"),
    ("A", 1, 1, JAN, "1910", None, Dec("1.00"), "x", "cash"),
    ("A", 1, 2, JAN, "3000", None, Dec("-1.00"), "x", "cash"),
]


@pytest.fixture()
def stored(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_reports_of_a_stored_journal(spark, stored):
    assert sorted(map(tuple, plans.journal_series(spark, "", journal=stored).collect())) == [("A", 2, 1), ("B", 4, 2)]
    assert [tuple(r) for r in plans.unbalanced_vouchers(spark, "", journal=stored).collect()] == [("bank", "B", 2, Dec("0.50"), 2)]
    head = plans.journal_head(spark, "", since=FEB, n=1, journal=stored).collect()
    assert [(r["rank"], r.voucher, r.account, r.debit, r.credit) for r in head] == [(1, "B-10", "1910", Dec("0.00"), Dec("5.00"))]
    balances = {(r.account, r.month): (r.debit, r.credit, r.net, r.lines) for r in plans.account_balances(spark, "", journal=stored).collect()}
    assert balances["1910", dt.date(2025, 1, 1)] == (Dec("8.50"), Dec("0.00"), Dec("8.50"), 2)
    assert balances["1910", dt.date(2025, 2, 1)] == (Dec("0.00"), Dec("5.00"), Dec("-5.00"), 1)
    assert len(balances) == 5


def test_export_files_hold_the_journal_in_order(spark, stored, folder):
    paths = plans.export_journal(spark, stored, folder)
    with open(paths["whole"], encoding="utf-8") as f:
        assert f.read().split("\n") == [
            '"tositelaji","Tosite","Pvm","Nro","Debet","Kredit","Selite","dimensio","source"',
            '"A","A-1","31.01.2025","1910","1.00","0.00","x","","cash"',
            '"A","A-1","31.01.2025","3000","0.00","1.00","x","","cash"',
            '"B","B-2","31.01.2025","1910","7.50","0.00","say ""hi""","","bank"',
            '"B","B-2","31.01.2025","","0.00","7.00","","d1","bank"',
            '"B","B-10","01.02.2025","1910","0.00","5.00","tea","","bank"',
            '"B","B-10","01.02.2025","4000","5.00","0.00","tea","","bank"', ""]
    assert [(s, os.path.basename(p)) for s, p in paths["by_series"]] == [("A", "journal_A.csv"), ("B", "journal_B.csv")]
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == ["journal.csv", "journal_A.csv", "journal_B.csv", "plain"]


def test_one_large_series_is_sorted_by_many_tasks(spark, folder):
    rows = spark.range(20_000).selectExpr(
        "IF(id % 50 = 0, 'KÄ', 'P') AS series", "(id * 7919) % 20000 AS voucher_no", "1 AS leg_no", "DATE'2025-01-01' AS date", "'1' AS account",
        "'' AS dimension", "CAST(1 AS DECIMAL(18,2)) AS amount", "'m' AS memo", "'s' AS source")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        whole, by_series = plans.write_export(rows, folder, "j")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    with open(whole, encoding="utf-8", newline="") as f:
        got = [(r["tositelaji"], int(r["Tosite"].split("-")[1])) for r in csv.DictReader(f)]
    assert len(got) == 20_000 and got == sorted(got)
    assert [s for s, _ in by_series] == ["KÄ", "P"]


def test_an_empty_journal_gives_a_header_only(spark, folder):
    whole, by_series = plans.write_export(spark.createDataFrame([], SCHEMA), folder, "j")
    with open(whole, encoding="utf-8") as f:
        assert len(f.readlines()) == 1
    assert by_series == []


def test_sorted_json_is_one_file(spark, folder):
    path = write_sorted_json(spark.range(3000).selectExpr("(id * 7) % 3000 AS n").repartition(5), folder, "all.json", ["n"])
    with open(path, encoding="utf-8") as f:
        assert f.read() == "".join(f'{{"n":{i}}}\n' for i in range(3000))
    with pytest.raises(Exception, match="exist"):
        join_files(spark, [], path)


def test_parts_are_gone_once_they_are_joined(spark, folder):
    spark.range(10).selectExpr("cast(id as string)").write.text(f"{folder}/parts")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = sorted(n for n in os.listdir(f"{folder}/parts") if n.startswith("part-"))
    join_files(spark, [path(f"{folder}/parts/{n}") for n in names], f"{folder}/all.txt")
    with open(f"{folder}/all.txt") as file:
        assert sorted(file.read().split()) == [str(i) for i in range(10)]
    assert not [n for n in os.listdir(f"{folder}/parts") if n.startswith("part-")]


def test_consolidating_and_ordering_share_one_shuffle(spark, stored, capsys):
    J.order_journal(J.consolidate([stored, stored])).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange rangepartitioning"), plan.count("Exchange hashpartitioning")) == (1, 0), plan


def test_tasks_grow_in_number_with_the_bank_lines(spark, folder, monkeypatch):
    spark.range(1000).selectExpr("'a.xml' as statement_file", "id as rownum", "current_date() as booking_date", "current_date() as value_date",
                                 "id as amount", "uuid() as ref", "'booked' as status").write.parquet(f"{folder}/lines")
    monkeypatch.setattr(workspace, "TASK_BYTES", 1000)
    lines = N.bank_lines_once(N.normalize_bank(spark.read.parquet(f"{folder}/lines")))
    assert lines.rdd.getNumPartitions() > 20
    assert lines.count() == 1000
