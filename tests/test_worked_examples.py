"""Small hand-made inputs with results worked out by hand, one per behaviour."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

from pyspark.sql import functions as F

from ledgerflow.operators import coded as C
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import journal as J
from ledgerflow.operators import matching as M
from ledgerflow.operators import normalize as N
from ledgerflow.operators import posting as P

D = dt.date
LINE_SCHEMA = "statement_file string, rownum long, date date, date2 date, amount decimal(18,2), ref string, status string"
RULE_SCHEMA = "id int, kdi string, template string, similar_vs_like boolean, dim1 string"
DETAIL_SCHEMA = "kdi string, account string, dimension string"
OVERRIDE_SCHEMA = ("statement_file string, rownum long, date date, ref string, amount decimal(18,2), "
                   "account string, dimension string")


def bank_example(spark):
    f = "s1.xml"
    lines = spark.createDataFrame([
        (f, 1, D(2024, 1, 2), None, Dec("-40.00"), "ACME HOSTING 1001", "booked"),
        (f, 2, D(2024, 1, 2), None, Dec("500.00"), "CLIENT 77", "booked"),
        (f, 3, D(2024, 1, 3), None, Dec("-90.00"), "RENT JAN", "booked"),
        (f, 4, D(2024, 1, 4), None, Dec("-15.00"), "ACME BOOKS", "booked"),
        (f, 5, D(2024, 1, 5), None, Dec("-7.00"), "UNKNOWN", "booked"),
        (f, 6, D(2024, 1, 5), None, Dec("-8.00"), "ACME MISC", "booked"),
    ], LINE_SCHEMA)
    rules = spark.createDataFrame([
        (1, "7700", "ACME%", None, "like"),
        (2, "7700", "HOSTING [0-9]+", True, "regex"),
        (3, "1701", "CLIENT __", False, None),
        (4, "RENT", "RENT%", False, "unused"),
    ], RULE_SCHEMA)
    details = spark.createDataFrame([("RENT", "7230", "office"), ("RENT", "7240", None)], DETAIL_SCHEMA)
    overrides = spark.createDataFrame([
        (f, 4, D(2024, 1, 4), "ACME BOOKS", Dec("-15.00"), "8460", "books"),
        (f, 6, D(2024, 1, 5), "ACME MISC", Dec("-9.00"), "8460", None),
    ], OVERRIDE_SCHEMA)
    return lines, rules, details, overrides


def test_bank_example_posts_one_voucher_per_allocation(spark):
    lines, rules, details, overrides = bank_example(spark)
    legs = P.post_bank(lines, rules, details, overrides)
    got = sorted((r.voucher_no, r.leg_no, r.rownum, r.account, r.dimension, r.amount) for r in legs.collect())
    assert got == [
        (1, 1, 2, "1701", None, Dec("-500.00")), (1, 2, 2, "1910", None, Dec("500.00")),
        (2, 1, 1, "7700", "regex", Dec("40.00")), (2, 2, 1, "1910", None, Dec("-40.00")),
        (3, 1, 3, "7230", "office", Dec("90.00")), (3, 2, 3, "1910", None, Dec("-90.00")),
        (4, 1, 3, "7240", None, Dec("90.00")), (4, 2, 3, "1910", None, Dec("-90.00")),
        (5, 1, 4, "8460", "books", Dec("15.00")), (5, 2, 4, "1910", None, Dec("-15.00")),
    ]


def test_bank_example_review_queue_and_stale_override(spark):
    lines, rules, _, overrides = bank_example(spark)
    tagged = M.tag_rule_hits(lines, rules)
    queue = M.exclude_overridden(tagged.where(F.size("hits") == 0), overrides)
    assert [r.rownum for r in queue.collect()] == [5]
    stale = M.stale_overrides(lines, overrides).collect()
    assert [(r.rownum, r.reason) for r in stale] == [(6, "mismatch")]


def test_like_treats_backslash_and_regex_flags(spark):
    lines = spark.createDataFrame([
        ("f", 1, D(2024, 1, 1), None, Dec("1.00"), "A\\B 50%", None),
        ("f", 2, D(2024, 1, 1), None, Dec("1.00"), "äö invoice", None),
        ("f", 3, D(2024, 1, 1), None, Dec("1.00"), None, None),
        ("f", 4, D(2024, 1, 1), None, Dec("1.00"), "x\r", None),
    ], LINE_SCHEMA)
    rules = spark.createDataFrame([
        (1, "1", "A\\B%", False, None),
        (2, "2", "(?i)ÄÖ INVOICE", True, None),
        (3, "3", "%", None, None),
        (4, "4", "x$", True, None),
        (5, "5", None, True, None),
    ], RULE_SCHEMA)
    hits = {r.rownum: sorted(h.rule_id for h in r.hits) for r in M.tag_rule_hits(lines, rules).collect()}
    assert hits == {1: [1, 3], 2: [2, 3], 3: [], 4: [3]}


def test_detail_rows_take_the_full_amount_and_keep_null_dimension(spark):
    best = spark.createDataFrame(
        [("f", 1, D(2024, 1, 1), Dec("-5.00"), "r", 9, "SPLIT", False, "d")],
        "statement_file string, rownum long, date date, amount decimal(18,2), ref string, rule_id int, kdi string, "
        "is_regex boolean, dim1 string")
    details = spark.createDataFrame([("SPLIT", "1", "a"), ("SPLIT", "2", None)], DETAIL_SCHEMA)
    got = sorted((r.account, r.dimension, r.amount) for r in M.allocate(best, details).collect())
    assert got == [("1", "a", Dec("-5.00")), ("2", None, Dec("-5.00"))]


ENTRY_LINES = [
    "# a comment, skipped",
    "'Type':10,'Date':'5.1.2024','Amount':100,'Tax':24,'Dim1':'north'",
    "'Type':50,'Date':'2024-01-06','Netto':12.5,'Account':'7700'",
    "no comma so skipped",
    "'Type':99,'Date':'07.01.2024','Amount':-30,'AccountC':'1910','AccountD':'2940'",
    "'Type':21,'Date':'31.01.2024','tulo':1000,'ennpid':200,'maksettu':790",
    "'Type':21,'Date':'31.01.2024','tulo':1000,'ennpid':50,'maksettu':950,'sotu':50",
]

# The posting rules of the coded-entry example, written out for the test.
RULES = [
    (10, 1, "sale", "SA", [("Cr", "Amount", None, "3000", None), ("Cr", "Tax", None, "2939", None),
                           ("Dr", "Amount", "Tax", "1701", "Dim1")]),
    (50, 2, "cash purchase", "CP", [("Dr", "Netto", None, "Account", "Dim1"), ("Dr", "Alv", None, "2939", None),
                                    ("Cr", "Netto", "Alv", "2940", None)]),
    (99, 3, "free transfer", "FT", [("Cr", "Amount", None, "AccountC", "dim"), ("Dr", "Amount", None, "AccountD", None)]),
    (21, 4, "payroll", "PR", [("Dr", "tulo", None, "5000", None), ("Cr", "ennpid", None, "2920", None),
                              ("Cr", "maksettu", None, "2940", None), ("Dr", "sotu", None, "6300", None),
                              ("Cr", "sotu", None, "2920", None)]),
]
RULE_TABLE = ("code int, seq int, name string, prefix string, legs array<struct<side:string,varname:string,"
              "varname2:string,account:string,dim:string,memo:string>>")


def rules_df(spark):
    return spark.createDataFrame(
        [(c, s, n, p, [(a, b, c2, d, e, None) for a, b, c2, d, e in legs]) for c, s, n, p, legs in RULES], RULE_TABLE)


def test_coded_entries_example(spark):
    lines = spark.createDataFrame([("e.txt", i + 1, x) for i, x in enumerate(ENTRY_LINES)],
                                  "file_name string, line_no long, line string")
    checked = C.check_entries(C.parse_lines(lines), rules_df(spark))
    legs = C.post_entries(checked)
    got = sorted((r.voucher_no, r.leg_no, r.series, r.account, r.dimension, r.amount, r.date) for r in legs.collect())
    assert got == [
        (1, 1, "ML", "3000", None, Dec("-100.00"), D(2024, 1, 5)),
        (1, 2, "ML", "2939", None, Dec("-24.00"), D(2024, 1, 5)),
        (1, 3, "ML", "1701", "north", Dec("124.00"), D(2024, 1, 5)),
        (2, 1, "KÄT2", "7700", None, Dec("12.50"), D(2024, 1, 6)),
        (2, 3, "KÄT2", "2940", None, Dec("-12.50"), D(2024, 1, 6)),
        (3, 1, "XX", "1910", None, Dec("30.00"), D(2024, 1, 7)),
        (3, 2, "XX", "2940", None, Dec("-30.00"), D(2024, 1, 7)),
        (4, 1, "PLK", "5000", None, Dec("1000.00"), D(2024, 1, 31)),
        (4, 2, "PLK", "2920", None, Dec("-200.00"), D(2024, 1, 31)),
        (4, 3, "PLK", "2940", None, Dec("-790.00"), D(2024, 1, 31)),
        (5, 1, "PLK", "5000", None, Dec("1000.00"), D(2024, 1, 31)),
        (5, 2, "PLK", "2920", None, Dec("-50.00"), D(2024, 1, 31)),
        (5, 3, "PLK", "2940", None, Dec("-950.00"), D(2024, 1, 31)),
        (5, 4, "PLK", "6300", None, Dec("50.00"), D(2024, 1, 31)),
        (5, 5, "PLK", "2920", None, Dec("-50.00"), D(2024, 1, 31)),
    ]
    unbalanced = J.unbalanced(legs, ["file_name", "voucher_no"]).collect()
    assert [(r.voucher_no, r.total) for r in unbalanced] == [(4, Dec("10.00"))]
    merged = J.consolidate([J.tag_feed(legs, "manual_entry_json", None)])
    after = J.unbalanced(merged, ["source", "series", "voucher_no"]).collect()
    assert sorted((r.voucher_no, r.total) for r in after) == [(4, Dec("10.00")), (5, Dec("50.00"))]


def test_coded_entry_rejects_and_exact_numbers(spark):
    # Made-up lines: a broken apostrophe, a repeated key, an unknown type, an impossible date.
    bad = ["'Type':10,'Date':'1.1.2024','Memo':'O'Rourke'", "'Type':10,'Type':10,'Date':'1.1.2024'",
           "'Type':77,'Date':'1.1.2024'", "'Type':10,'Date':'31.2.2024','Amount':1", "'Type':'10','Date':'1.1.2024'",
           "'Type':10,'Date':'1.1.2024','Amount':12.50,'Memo':'x, y'"]
    lines = spark.createDataFrame([("b.txt", i + 1, x) for i, x in enumerate(bad)], "file_name string, line_no long, line string")
    parsed = C.parse_lines(lines)
    reasons = {r.rownum: r.reason for r in C.reject_rows(C.check_entries(parsed, rules_df(spark))).collect()}
    assert reasons == {1: "bad json", 2: "bad json", 3: "unknown type", 4: "bad date", 5: "no type"}
    fields = {r.rownum: r.fields for r in C.parsed_entries(parsed).collect()}
    assert fields[6]["Amount"] == "12.50" and fields[6]["Memo"] == "x, y"


def test_cash_card_and_exclusion(spark):
    cash = spark.createDataFrame([
        ("c.xlsx", 1, D(2024, 3, 1), Dec("124.00"), Dec("24.00"), Dec("100.00"), "8620", "amex: x"),
        ("c.xlsx", 2, D(2024, 3, 1), Dec("10.00"), Dec("0"), Dec("10.00"), "8620", "amex: x"),
    ], "file_name string, row_no long, date date, amount decimal(18,2), vat decimal(18,2), "
       "amount_net decimal(18,2), account string, memo string")
    legs = sorted((r.voucher_no, r.account, r.amount) for r in P.post_cash(cash).collect())
    assert legs == sorted([(1, "8620", Dec("100.00")), (1, "2939", Dec("24.00")), (1, "2940", Dec("-124.00")),
                           (2, "8620", Dec("10.00")), (2, "2940", Dec("-10.00"))])
    charges = spark.createDataFrame([
        (D(2024, 3, 1), "r1", Dec("124.00"), "MAILKITE  X"),
        (D(2024, 3, 1), "r2", Dec("10.00"), "MAILKITE  Y"),
    ], "charge_date date, ref string, amount decimal(18,2), description string")
    kept = P.exclude_already_booked(charges, P.cash_legs(cash))
    assert [r.ref for r in kept.collect()] == ["r1"]


def test_card_keywords_two_hits_and_none(spark):
    charges = spark.createDataFrame([
        (D(2024, 3, 1), "a", Dec("20.00"), "STREAMLOG CLOUD  X"),
        (D(2024, 3, 2), "b", Dec("5.00"), "CAFE"),
    ], "charge_date date, ref string, amount decimal(18,2), description string")
    tagged = P.tag_keywords(charges, ["STREAMLOG CLOUD", "CLOUD", "MAILKITE"])
    assert sorted((r.ref, r.keyword or "") for r in tagged.collect()) == [("a", "CLOUD"), ("a", "STREAMLOG CLOUD"), ("b", "")]
    legs = P.post_card(tagged).collect()
    assert sorted((r.voucher_no, r.account, r.amount) for r in legs) == [
        (1, "2940", Dec("-20.00")), (1, "7700", Dec("20.00")), (2, "2940", Dec("-20.00")), (2, "7700", Dec("20.00"))]


def test_closing_fill_and_signs(spark):
    rows = spark.createDataFrame([
        ("w.xlsx", 1, D(2024, 12, 31), "6870 Wear", Dec("80"), None, None),
        ("w.xlsx", 2, D(2024, 12, 30), None, None, None, None),
        ("w.xlsx", 3, None, "1161 Tools", None, Dec("80"), None),
        ("v.xlsx", 1, None, "1910  Bank", Dec("0"), Dec("5"), None),
    ], "workbook string, rownum long, entry_date date, account_label string, debit decimal(18,2), credit decimal(18,2), memo string")
    legs = sorted((r.workbook, r.voucher_no, r.date, r.account, r.amount) for r in P.post_closing(N.normalize_closing(rows)).collect())
    assert legs == [("v.xlsx", 1, None, "1910", Dec("0.00")),
                    ("w.xlsx", 1, D(2024, 12, 31), "6870", Dec("80.00")),
                    ("w.xlsx", 3, D(2024, 12, 31), "1161", Dec("-80.00"))]


def test_document_invoice_without_rule(spark):
    inv = spark.createDataFrame([("a.pdf", "Example Oyj", "12", D(2024, 5, 1), Dec("50.00"), None, None)],
                                "file_name string, issuer string, invoice_number string, date date, amount decimal(18,2), "
                                "amount_vat decimal(18,2), product string")
    assigned = P.assign_invoice_accounts(inv, [])
    legs = sorted((r.leg_no, r.account, r.dimension, r.amount) for r in P.post_invoices(assigned).collect())
    assert legs == [(1, "8500", "example", Dec("50.00")), (2, "2939", "example", Dec("0.00")), (3, "2871", "example", Dec("-50.00"))]


def test_einvoice_legs(spark):
    e = spark.createDataFrame([("1", "ok", "e", D(2025, 2, 1), None, dt.datetime(2025, 2, 1, 9, 0), Dec("62.00"), Dec("50.00"),
                                "Northline Transit", None)],
                              "invoice_number string, status string, channel string, invoice_date date, due_date date, "
                              "received_at timestamp_ntz, gross decimal(18,2), net decimal(18,2), sender string, ref string")
    legs = P.post_einvoices(P.lookup_supplier(e, {"Northline Transit": ("transit", "7800")})).collect()
    assert sorted((r.leg_no, r.account, r.dimension, r.amount, r.memo) for r in legs) == [
        (1, "2871", "transit", Dec("-62.00"), None), (2, "7800", None, Dec("50.00"), None), (3, "1763", None, Dec("12.00"), None)]


def test_replace_by_key_drops_late_rows(spark):
    target = spark.createDataFrame([("A", D(2024, 1, 1)), ("B", D(2024, 1, 2))], "ref string, date date")
    batch = spark.createDataFrame([("C", D(2024, 1, 2)), ("A", D(2024, 1, 3)), ("A", D(2024, 1, 4))], "ref string, date date")
    got = sorted((r.ref, r.date) for r in inc.replace_by_key(target, batch, "ref", "date").collect())
    assert got == [("A", D(2024, 1, 3)), ("A", D(2024, 1, 4)), ("B", D(2024, 1, 2))]


def test_export_text_of_first_bank_voucher(spark):
    journal = spark.createDataFrame([
        ("PNK", 1, 1, D(2024, 1, 2), "1701", None, Dec("-500.00"), "CLIENT 77", "bank_statement"),
        ("PNK", 1, 2, D(2024, 1, 2), "1910", None, Dec("500.00"), "CLIENT 77", "bank_statement"),
    ], "series string, voucher_no long, leg_no int, date date, account string, dimension string, "
       "amount decimal(18,2), memo string, source string")
    rows = [tuple(r) for r in J.export_text(J.clean_for_export(J.present(journal))).orderBy("Nro").collect()]
    assert rows == [("PNK", "PNK-1", "02.01.2024", "1701", "0.00", "500.00", "CLIENT 77", "", "bank_statement"),
                    ("PNK", "PNK-1", "02.01.2024", "1910", "500.00", "0.00", "CLIENT 77", "", "bank_statement")]


def test_many_rules_and_details_work_like_few(spark):
    lines = spark.createDataFrame([("f", i, D(2024, 1, 1), None, Dec("1.00"), f"pay <{i}>", None) for i in (0, 7, 500, 999)], LINE_SCHEMA)
    rules = spark.createDataFrame([(i, f"T{i % 300}", f"%<{i}>%" if i % 2 else f"<{i}>", i % 2 == 0, None) for i in range(501)], RULE_SCHEMA)
    best = M.best_line_matches(lines, rules)
    assert sorted((r.rownum, r.rule_id, r.kdi) for r in best.collect()) == [(0, 0, "T0"), (7, 7, "T7"), (500, 500, "T200")]
    assert sorted((r.rownum, r.rule_id) for r in M.line_matches(lines, rules).collect()) == [(0, 0), (7, 7), (500, 500)]
    assert {r.rownum: r.matched for r in M.flag_matched(lines, rules).collect()} == {0: True, 7: True, 500: True, 999: False}
    details = spark.createDataFrame([(f"T{i}", str(i), None) for i in range(1, 10_002)] + [("T7", "other", "x"), (None, "1", None)], DETAIL_SCHEMA)
    got = sorted((r.rownum, r.account, r.dimension) for r in M.allocate(best, details).collect())
    assert got == [(0, "T0", None), (7, "7", None), (7, "other", "x"), (500, "200", None)]


def test_grouping_the_rules_does_not_change_the_matches(spark, monkeypatch):
    import support
    from ledgerflow.plans import bank

    tables = support.tables_dir("sf0.001")
    jobs = [bank.match_bank_rules, bank.best_bank_match, bank.bank_review_queue]
    together = [support.spark_rows(job(spark, tables)) for job in jobs]
    monkeypatch.setattr(M, "RULES_PER_GROUP", 3)
    assert together == [support.spark_rows(job(spark, tables)) for job in jobs]


def test_coded_numbers_stay_exact_beside_other_members(spark):
    # Made-up lines: a list beside a number, an escaped key, numbers inside strings, and a long memo.
    lines = ["'Type':10,'Amount':12.50,'Parts':[1,2.5]", "'Type':10,'\\u0041mount':12.50",
             "'Memo':'7.10, \\\\ 8.20','Amount':-1.0e2", "'Memo':'" + "x 1.0 " * 5000 + "','Amount':3.00"]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r.line_no: r.fields for r in C.parse_members(df).collect()}
    assert got[0] == {"Type": "10", "Amount": "12.50", "Parts": "[1,2.5]"}
    assert got[1] == {"Type": "10", "Amount": "12.50"}
    assert got[2] == {"Memo": "7.10, \\ 8.20", "Amount": "-1.0e2"}
    assert got[3]["Amount"] == "3.00" and got[3]["Memo"] == "x 1.0 " * 5000


def test_per_row_matching_keeps_the_lowest_rule(spark):
    lines, rules, _, _ = bank_example(spark)
    kept = {r.rownum: [h.rule_id for h in r.best] for r in M.tag_best_hits(lines, rules, per="row").collect()}
    assert kept == {1: [1], 2: [3], 3: [4], 4: [1], 5: [], 6: [1]}


def test_gross_invoice_amounts(spark):
    inv = spark.createDataFrame([("a.pdf", "Example Oyj", "12", D(2024, 5, 1), Dec("124.00"), Dec("24.00"), None)],
                                "file_name string, issuer string, invoice_number string, date date, amount decimal(18,2), "
                                "amount_vat decimal(18,2), product string")
    legs = P.post_invoices(P.assign_invoice_accounts(inv, []), amount_is_gross=True).collect()
    assert sorted((r.leg_no, r.amount) for r in legs) == [(1, Dec("100.00")), (2, Dec("24.00")), (3, Dec("-124.00"))]


def test_invalid_regex_rule_is_reported_by_id(spark):
    import pytest

    lines, rules, _, _ = bank_example(spark)
    # A made-up broken pattern.
    broken = rules.union(spark.createDataFrame([(9, "1", "([unclosed", True, None)], RULE_SCHEMA))
    with pytest.raises(ValueError, match="rule 9"):
        M.tag_rule_hits(lines, broken)
