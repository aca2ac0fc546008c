"""Reports over the journal and the sources: worked examples with values of their own, and laws over the given tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as Dec

import pytest

import support
from ledgerflow.operators import journal as J
from ledgerflow.plans import bank, cards, coded, einvoices, invoices, journal, outcomes, sheets, tax
from ledgerflow.workspace import read_table

D = dt.date


def test_balances_are_carried_from_month_to_month(spark):
    movements = spark.createDataFrame(
        [("1910", D(2024, 2, 1), Dec(5), Dec(0)), ("1910", D(2024, 1, 1), Dec(10), Dec(30)), ("1910", None, Dec(1), Dec(0)),
         (None, D(2024, 1, 1), Dec(2), Dec(0)), ("1910 ", D(2024, 1, 1), Dec(0), Dec(7))],
        "account string, month date, debit decimal(28,2), credit decimal(28,2)")
    openings = spark.createDataFrame(
        [("1910", "Bank", Dec(100)), ("1910", None, Dec(1)), ("01910", "Old bank", None), ("2000", "Equity", Dec(-101))],
        "account string, name string, balance decimal(18,2)")
    got = {(r.account, r.month): tuple(map(str, r[2:])) for r in J.carry_balances(movements, openings).collect()}
    assert got == {
        ("1910", D(2024, 1, 1)): ("Bank", "101.00", "10.00", "30.00", "81.00"),
        ("1910", D(2024, 2, 1)): ("Bank", "81.00", "5.00", "0.00", "86.00"),
        ("1910", None): ("Bank", "86.00", "1.00", "0.00", "87.00"),
        (None, D(2024, 1, 1)): ("None", "0.00", "2.00", "0.00", "2.00"),
        ("1910 ", D(2024, 1, 1)): ("None", "0.00", "0.00", "7.00", "-7.00"),
        ("01910", None): ("Old bank", "0.00", "0.00", "0.00", "0.00"),
        ("2000", None): ("Equity", "-101.00", "0.00", "0.00", "-101.00"),
    }


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return support.tables_dir(request.param)


def test_last_balances_add_up_to_openings_and_movements(spark, tables):
    stored = journal.build_journal(spark, tables)
    rows = journal.trial_balance_with_openings(spark, tables, stored).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.account or "", r.account is None, r.month is None, r.month or D.min)):
        assert r.account not in last or r.opening == last[r.account]
        last[r.account] = r.closing
    opening = read_table(spark, tables, "opening_balances").agg({"balance": "sum"}).first()[0]
    assert sum(last.values()) == opening + stored.agg({"amount": "sum"}).first()[0]


def test_every_source_row_has_one_outcome(spark, tables):
    rows = outcomes.source_row_outcomes(spark, tables).collect()
    assert len({(r.feed, r.file, r.outcome) for r in rows}) == len(rows)
    total, posted = Counter(), Counter()
    for r in rows:
        total[r.feed] += r.rows
        posted[r.feed] += r.rows if r.outcome == "posted" else 0
    for feed in total:
        assert total[feed] == read_table(spark, tables, feed).distinct().count()
    assert posted["bank_lines"] == bank.bank_legs(spark, tables).select("statement_file", "rownum").distinct().count()
    assert posted["cash_receipts"] == sheets.normalize_cash(spark, tables).count()
    assert posted["closing_rows"] == sheets.normalize_closing(spark, tables).count()
    assert posted["einvoices"] == einvoices.einvoices_in_fiscal_year(spark, tables).count()
    assert posted["invoice_texts"] == invoices.invoice_records(spark, tables).count()
    assert posted["entry_lines"] == coded.coded_legs(spark, tables).select("file_name", "voucher_no").distinct().count()
    charges = read_table(spark, tables, "card_charges").distinct()
    legs = cards.card_legs(spark, tables).select("ref", "date", "memo").distinct()
    same = (charges.ref == legs.ref) & (charges.charge_date == legs.date) & (charges.description == legs.memo)
    assert posted["card_charges"] == charges.where(charges.cardholder == cards.DEFAULT_HOLDER).join(legs, same, "left_semi").count()


def test_tax_entries_are_matched_by_number(spark):
    bank_lines = spark.createDataFrame(
        [("a1", D(2024, 1, 5), Dec("-50"), " TAX ADMIN PREPAYMENT 007 "), ("a1", D(2024, 1, 5), Dec("-50"), " TAX ADMIN PREPAYMENT 007 "),
         ("a2", D(2024, 1, 3), Dec("-50"), "TAX ADMIN PREPAYMENT 007"), (None, D(2024, 1, 3), Dec("-50"), "TAX ADMIN PREPAYMENT 007"),
         ("a3", D(2024, 1, 3), Dec("20"), "TAX ADMIN PREPAYMENT 008"), ("a4", D(2024, 1, 3), Dec("9"), "tax admin prepayment 009")],
        "archive_id string, booking_date date, amount decimal(18,2), ref string")
    entries = spark.createDataFrame(
        [(D(2024, 1, 6), "VAT", "payment", Dec(50), "007"), (D(2024, 1, 7), None, "refund", Dec(-20), "008"),
         (D(2024, 1, 8), None, "payment", Dec(4), None), (D(2024, 1, 8), None, "late fee", Dec(4), None)],
        "entry_date date, tax_type string, event string, amount decimal(18,2), reference string")
    got = {tuple(map(str, r)) for r in tax.reconcile_tax_account(spark, {"bank_lines": bank_lines, "tax_transactions": entries}).collect()}
    assert got == {("007", "50.00", "2", "1", "2024-01-03", "2024-01-06", "not on tax account", "50.00"),
                   ("008", "-20.00", "1", "1", "2024-01-03", "2024-01-07", "matched", "0.00"),
                   ("None", "4.00", "0", "1", "None", "2024-01-08", "not in bank", "-4.00")}


def test_open_payables_take_the_latest_row(spark):
    def row(number, status, received, gross, due):
        return "Acme", number, status, dt.datetime(2025, 11, received), D(2025, 11, 1), due, Dec(gross)

    rows = [row("1", "open", 1, 10, D(2025, 12, 31)), row("1", "open", 2, 12, D(2025, 12, 1)), row("2", "open", 1, 5, None),
            row("3", "paid", 1, 7, D(2025, 1, 1)), row("3", "open", 2, 7, D(2025, 1, 1)), row("4", "open", 1, -3, D(2025, 12, 31))]
    table = spark.createDataFrame(rows, "sender string, invoice_number string, status string, received_at timestamp_ntz, "
                                        "invoice_date date, due_date date, gross decimal(18,2)")
    got = {(r.age, r.invoices, str(r.gross), r.oldest_due) for r in einvoices.open_payables_by_age(spark, {"einvoices": table}).collect()}
    assert got == {("1-30", 1, "12.00", D(2025, 12, 1)), ("no due date", 1, "5.00", None), ("not due", 1, "-3.00", D(2025, 12, 31))}


def test_purchases_booked_twice(spark):
    day = D(2024, 3, 1)
    charges = [("r1", day, "VPNGATE*VPN CLOUD", Dec(5)), ("r1", day, "VPNGATE*VPN CLOUD", Dec(5)), ("r2", day, "MAILKITE", Dec(7)),
               ("r3", day, "MAILKITE", Dec(8)), ("r4", day, "MAILKITE", Dec(9))]
    receipts = [(day, Dec(7), "Amex - mail"), (day, Dec(8), "amex: mail"), (day, Dec(9), "mail"), (day, Dec(3), "AMEX lunch")]
    tables = {
        "card_charges": spark.createDataFrame([(*c, cards.DEFAULT_HOLDER) for c in charges],
                                              "ref string, charge_date date, description string, amount decimal(18,2), cardholder string"),
        "cash_receipts": spark.createDataFrame([("f", n, d, gross, Dec(0), gross, "4000", memo) for n, (d, gross, memo) in enumerate(receipts)],
                                               "file_name string, row_no long, receipt_date date, gross decimal(18,2), vat decimal(18,2), "
                                               "net decimal(18,2), account string, memo string")}
    got = {tuple(map(str, r)) for r in cards.card_double_bookings(spark, tables).collect()}
    assert got == {("2024-03-01", "5.00", "1", "2", "0", "1", "5.00"), ("2024-03-01", "7.00", "1", "1", "1", "1", "7.00")}


def test_losses_account_for_every_exported_row(spark, tables):
    rows = outcomes.history_losses(spark, tables).collect()
    histories = {"bank_lines": bank.load_bank_history, "card_charges": cards.load_card_history, "einvoices": einvoices.load_einvoice_history}
    for feed, load in histories.items():
        assert sum(r.rows for r in rows if r.feed == feed) == read_table(spark, tables, feed).count()
        assert sum(r.rows for r in rows if r.feed == feed and r.outcome == "kept") == load(spark, tables).count()
