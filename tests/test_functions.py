"""Column helpers and small readers on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as Dec

from pyspark.sql import functions as F

import ledgerflow.functions.dates as dates
import ledgerflow.functions.keys as keys
import ledgerflow.functions.money as money
import ledgerflow.functions.text as text
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import posting as P
from ledgerflow.operators.ordering import number_within


def one(spark, **cols):
    return spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} string" for k in cols))


def test_text_helpers(spark):
    df = one(spark, s="  Kestrel\tTelecom   Oyj\n", p="Kestrel Oyj", label="6870  Wear", key="invoices/a%20b.pdf")
    r = df.select(
        text.squash_whitespace("s").alias("squashed"),
        text.issuer_slug("p").alias("slug"),
        text.account_code("label").alias("code"),
        text.output_key("key").alias("out"),
        text.literal_like(F.col("p"), "Kestrel%").alias("like"),
        text.regex_search(F.col("p"), "(?i)OYJ$").alias("rx"),
        text.build_memo(F.lit("Invoice "), F.lit(None).cast("string"), F.lit(", x")).alias("memo"),
        text.build_memo(F.lit("a"), F.lit(None).cast("string"), skip_nulls=False).alias("memo_null"),
    ).first()
    assert r.squashed == " Kestrel Telecom Oyj "
    assert (r.slug, r.code, r.out) == ("kestrel", "6870", "json/a b.json")
    assert r.like and r.rx
    assert r.memo == "Invoice , x" and r.memo_null is None


def test_date_helpers(spark):
    df = spark.createDataFrame([("5.1.2024", "2024-1-5", "31.2.2024", "5.1.2024 9:05")], "a string, b string, c string, t string")
    r = df.select(dates.parse_entry_date("a").alias("a"), dates.parse_entry_date("b").alias("b"),
                  dates.parse_entry_date("c").alias("c"), dates.parse_dotted_timestamp("t").alias("t"),
                  dates.format_date(F.lit(dt.date(2024, 1, 5))).alias("dotted"),
                  dates.format_date(F.lit(dt.date(2024, 1, 5)), "iso").alias("iso"),
                  *[c.alias(n) for c, n in zip(dates.year_bounds(2025), ["first", "last"])]).first()
    assert (r.a, r.b, r.c) == (dt.date(2024, 1, 5), dt.date(2024, 1, 5), None)
    assert r.t == dt.datetime(2024, 1, 5, 9, 5)
    assert (r.dotted, r.iso, r.first, r.last) == ("05.01.2024", "2024-01-05", dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def test_money_and_key_helpers(spark):
    df = spark.createDataFrame([(Dec("12.50"), None, 1234, '{"amount":[1.5,7],"n":"x"}')],
                               "d decimal(18,2), c decimal(18,2), cents long, j string")
    r = df.select(money.signed_amount("d", "c").alias("signed"), money.debit_part(F.lit(-3)).alias("debit"),
                  money.credit_part(F.lit(-3)).alias("credit"), money.minor_to_major("cents").alias("major"),
                  keys.md5_key(F.lit(dt.date(2024, 1, 5)), F.lit(7)).alias("k"),
                  keys.json_field("j", "$.n", "string").alias("n"),
                  keys.scalar_or_max(F.parse_json("j"), "$.amount").alias("top"),
                  keys.field_or_default(F.create_map(F.lit("a"), F.lit("1")), "b", "0").alias("dflt")).first()
    assert r.signed == Dec("12.50") and r.debit == Dec("0.00") and r.credit == Dec("3.00")
    assert r.major == Dec("12.34")
    import hashlib
    assert r.k == hashlib.md5(b"2024-01-05-7").hexdigest()
    assert (r.n, r.top, r.dflt) == ("x", Dec("7.00"), "0")


def test_append_new_and_number_within(spark):
    target = spark.createDataFrame([("A", dt.date(2024, 1, 2))], "ref string, date date")
    batch = spark.createDataFrame([("B", dt.date(2024, 1, 2)), ("C", dt.date(2024, 1, 3)), ("D", None)], "ref string, date date")
    new, late = inc.append_new(target, batch, "date")
    assert [r.ref for r in new.collect()] == ["C"] and sorted(r.ref for r in late.collect()) == ["B", "D"]
    rows = spark.createDataFrame([("f1", 3), ("f1", 1), ("f2", 9)], "f string, n int")
    got = sorted((r.f, r.n, r.k) for r in number_within(rows, ["f"], ["n"], "k").collect())
    assert got == [("f1", 1, 1), ("f1", 3, 2), ("f2", 9, 1)]


def test_expand_legs_drops_unkept_legs(spark):
    df = spark.createDataFrame([(1, Dec("5.00"))], "v long, a decimal(18,2)")
    legs = P.expand_legs(df, [P.leg(1, "1910", F.col("a")), P.leg(2, "2939", F.col("a"), keep=F.lit(False))], ["v"])
    assert [(r.leg_no, r.account, r.amount) for r in legs.collect()] == [(1, "1910", Dec("5.00"))]
