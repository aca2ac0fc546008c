"""Posting: one transaction becomes a voucher of debit (+) and credit (-) legs.

Every feed builds an array of leg structs per row and expands it with one
``inline``: a single pass over the input, no union of one query per leg.
Voucher numbers are gap-free 1..N over the whole feed, from ``number_rows``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.matching import (
    allocate,
    apply_overrides,
    best_line_matches,
    exclude_overridden,
)
from ledgerflow.operators.ordering import number_rows

# Fixed accounts of the chart of accounts the feeds post to.
BANK_ACCOUNT = "1910"
EINVOICE_VAT_ACCOUNT = "1763"
PAYABLES_ACCOUNT = "2871"
VAT_ACCOUNT = "2939"
CASH_COUNTER_ACCOUNT = "2940"
CARD_EXPENSE_ACCOUNT = "7700"
DEFAULT_INVOICE_ACCOUNT = "8500"

LEG_COLUMNS = ["voucher_no", "leg_no", "date", "account", "dimension", "amount", "memo"]


def leg(leg_no: int, account, amount, dimension=None, keep: Column | None = None) -> Column:
    """One leg struct; ``keep`` false drops the leg from the voucher."""
    def as_col(v, t):
        if isinstance(v, Column):
            return v.cast(t)
        return F.lit(v).cast(t)
    s = F.struct(
        F.lit(leg_no).alias("leg_no"),
        as_col(account, "string").alias("account"),
        as_col(dimension, "string").alias("dimension"),
        as_col(amount, "decimal(18,2)").alias("amount"),
    )
    return s if keep is None else F.when(keep, s)


def expand_legs(df: DataFrame, legs: list[Column], keep_columns: Iterable[str]) -> DataFrame:
    """Expand the leg structs of every row; the row's other columns repeat on each leg."""
    return df.select(*list(keep_columns), F.inline(F.array_compact(F.array(*legs))))


# --- bank -----------------------------------------------------------------

def bank_rule_matches(lines: DataFrame, rules: DataFrame, overrides: DataFrame) -> DataFrame:
    """Surviving rule matches of the lines no override claims: one row per (line, target)."""
    return best_line_matches(exclude_overridden(lines, overrides), rules)


def bank_allocations(lines: DataFrame, rules: DataFrame, details: DataFrame, overrides: DataFrame,
                     matches: DataFrame | None = None, override_lines: DataFrame | None = None) -> DataFrame:
    """Rule allocations of lines no override claims, plus override allocations.

    Overrides are applied to ``override_lines`` where given, else to ``lines``.

    ``matches`` may hold the surviving rule matches when the caller has them
    already. The two sets never share a line, and each is free of repeats, so
    the union needs no de-duplication shuffle.
    """
    best = bank_rule_matches(lines, rules, overrides) if matches is None else matches
    by_rule = allocate(best, details)
    by_override = apply_overrides(lines if override_lines is None else override_lines, overrides).withColumn("rule_id", F.lit(None).cast("int"))
    return by_rule.unionByName(by_override)


def post_bank(lines: DataFrame, rules: DataFrame, details: DataFrame, overrides: DataFrame,
              matches: DataFrame | None = None, override_lines: DataFrame | None = None) -> DataFrame:
    """One two-leg voucher per allocation: the allocation's account gets
    ``-amount`` with its dimension, the bank account ``+amount``. Vouchers are
    numbered by date, then position descending, file, account, dimension
    (NULL first) and rule (NULL last)."""
    alloc = bank_allocations(lines, rules, details, overrides, matches, override_lines)
    numbered = number_rows(alloc, [
        F.col("date").asc(), F.col("rownum").desc(), F.col("statement_file").asc(),
        F.col("account").asc_nulls_first(), F.col("dimension").asc_nulls_first(), F.col("rule_id").asc_nulls_last(),
    ])
    legs = [
        leg(1, F.col("account"), -F.col("amount"), F.col("dimension")),
        leg(2, BANK_ACCOUNT, F.col("amount")),
    ]
    out = numbered.select("voucher_no", "date", F.col("ref").alias("memo"), "statement_file", "rownum", "rule_id",
                          F.inline(F.array(*legs)))
    return out.select("voucher_no", "leg_no", "date", "account", "dimension", "amount", "memo",
                      "statement_file", "rownum", "rule_id")


# --- card -----------------------------------------------------------------

def tag_keywords(charges: DataFrame, keywords: Iterable[str], first_only: bool = False) -> DataFrame:
    """One row per keyword that occurs in the description as a literal,
    case-sensitive substring; one row with a NULL keyword when none does."""
    kws = list(dict.fromkeys(keywords))
    hits = F.array_compact(F.array(*[F.when(F.col("description").contains(F.lit(k)), F.lit(k)) for k in kws])) \
        if kws else F.array().cast("array<string>")
    if first_only:
        hits = F.slice(hits, 1, 1)
    return charges.select("*", F.explode_outer(hits).alias("keyword"))


def exclude_already_booked(charges: DataFrame, cash_legs: DataFrame, prefix: str = "AMEX:") -> DataFrame:
    """Drop a charge when a cash leg whose memo, upper-cased, starts with
    ``prefix`` has the same date and the same amount."""
    booked = cash_legs.where(F.upper(F.col("memo")).startswith(prefix)).select(
        F.col("date").alias("charge_date"), "amount"
    ).distinct()
    return charges.join(booked, ["charge_date", "amount"], "left_anti")


def post_card(tagged: DataFrame) -> DataFrame:
    """Charges with a keyword: card expense ``+amount``, cash counter-account ``-amount``."""
    rows = tagged.where(F.col("keyword").isNotNull())
    numbered = number_rows(rows, [
        F.col("charge_date").asc(), F.col("amount").desc(), F.col("ref").asc(), F.col("keyword").asc(),
        F.col("description").asc(),
    ])
    legs = [leg(1, CARD_EXPENSE_ACCOUNT, F.col("amount")), leg(2, CASH_COUNTER_ACCOUNT, -F.col("amount"))]
    out = numbered.select("voucher_no", F.col("charge_date").alias("date"), F.col("description").alias("memo"),
                          "ref", "keyword", F.inline(F.array(*legs)))
    return out.select("voucher_no", "leg_no", "date", "account", "dimension", "amount", "memo", "ref", "keyword")


# --- cash -----------------------------------------------------------------

def _cash_leg_array() -> Column:
    vat = F.col("vat")
    return F.array_compact(F.array(
        leg(1, F.col("account"), F.col("amount_net")),
        leg(2, VAT_ACCOUNT, vat, keep=vat.isNotNull() & (vat != 0)),
        leg(3, CASH_COUNTER_ACCOUNT, -F.col("amount")),
    ))


def cash_legs(cash: DataFrame) -> DataFrame:
    """Legs of the cash receipts without voucher numbers (enough to match card charges)."""
    return cash.select("date", "memo", "file_name", "row_no", F.inline(_cash_leg_array()))


def post_cash(cash: DataFrame) -> DataFrame:
    """Expense at net on the row's account, VAT when neither NULL nor zero, and
    the gross against the cash counter-account."""
    numbered = number_rows(cash, [F.col("date").asc(), F.col("amount").desc(), F.col("file_name").asc(), F.col("row_no").asc()])
    out = numbered.select("voucher_no", "date", "memo", "file_name", "row_no", F.inline(_cash_leg_array()))
    return out.select("voucher_no", "leg_no", "date", "account", "dimension", "amount", "memo", "file_name", "row_no")


# --- closing --------------------------------------------------------------

def post_closing(closing: DataFrame) -> DataFrame:
    """One one-sided leg per closing row: the debit when set (even 0), else the
    negated credit; the voucher number is the row's position in its sheet."""
    d, c = F.col("debit"), F.col("credit")
    return closing.select(
        "workbook",
        F.col("rownum").alias("voucher_no"),
        F.lit(1).alias("leg_no"),
        "date",
        "account",
        F.lit(None).cast("string").alias("dimension"),
        F.when(d.isNotNull(), d).otherwise(-c).cast("decimal(18,2)").alias("amount"),
        "memo",
    )


# --- document invoices ----------------------------------------------------

def assign_invoice_accounts(
    invoices: DataFrame,
    rules: Iterable[tuple[str, str, str, str | None]],
    default_account: str = DEFAULT_INVOICE_ACCOUNT,
    suffix: str = " oyj",
) -> DataFrame:
    """Expense account and dimension per invoice from (issuer, product) rules.

    A miss gets ``default_account`` and, as dimension, the lower-cased issuer
    without ``suffix``. Double quotes are removed from the product first.
    """
    rules = list(rules)
    product = F.replace(F.col("product"), F.lit('"'), F.lit(""))
    key = F.struct(F.col("issuer").alias("i"), product.alias("p"))
    if rules:
        mapping = F.create_map(*[x for i, p, a, d in rules for x in (
            F.struct(F.lit(i).alias("i"), F.lit(p).alias("p")),
            F.struct(F.lit(a).cast("string").alias("account"), F.lit(d).cast("string").alias("dimension")),
        )])
        hit = F.try_element_at(mapping, key)
    else:
        hit = F.lit(None).cast("struct<account:string,dimension:string>")
    slug = F.replace(F.lower(F.col("issuer")), F.lit(suffix), F.lit(""))
    memo = F.concat(
        F.lit("Invoice "), F.coalesce(F.col("invoice_number"), F.lit("")),
        F.lit(", file "), F.coalesce(F.col("file_name"), F.lit("")),
        F.lit(", product "), F.coalesce(product, F.lit("")),
    )
    out = invoices.select(
        "file_name", "issuer", "date",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.coalesce(F.col("amount_vat"), F.lit(0)).cast("decimal(18,2)").alias("vat"),
        hit.alias("_hit"), slug.alias("_slug"), memo.alias("memo"),
    ).select(
        "file_name", "issuer", "date", "amount", "vat",
        F.when(F.col("_hit").isNotNull(), F.col("_hit.account")).otherwise(F.lit(default_account)).alias("account"),
        F.when(F.col("_hit").isNotNull(), F.col("_hit.dimension")).otherwise(F.col("_slug")).alias("dimension"),
        "memo",
    )
    return out.distinct()


def post_invoices(assigned: DataFrame, amount_is_gross: bool = False) -> DataFrame:
    """Expense ``+amount``, VAT ``+vat`` (even 0), payables ``-(amount + vat)``;
    the dimension, memo and date on all three legs.

    Templates that capture the total including VAT set ``amount_is_gross``:
    the expense is then ``amount - vat`` and the payables ``-amount``.
    """
    numbered = number_rows(assigned, [
        F.col("date").asc_nulls_last(), F.col("amount").desc(), F.col("file_name").asc(),
        F.col("account").asc(), F.col("dimension").asc(), F.col("vat").asc(), F.col("memo").asc(),
    ])
    dim = F.col("dimension")
    amount, vat = F.col("amount"), F.col("vat")
    expense, payable = (amount - vat, -amount) if amount_is_gross else (amount, -(amount + vat))
    legs = [
        leg(1, F.col("account"), expense, dim),
        leg(2, VAT_ACCOUNT, vat, dim),
        leg(3, PAYABLES_ACCOUNT, payable, dim),
    ]
    out = numbered.select("voucher_no", "date", "memo", "file_name", F.inline(F.array(*legs)))
    return out.select("voucher_no", "leg_no", "date", "account", "dimension", "amount", "memo", "file_name")


# --- e-invoices -----------------------------------------------------------

def lookup_supplier(einvoices: DataFrame, suppliers: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Attach the supplier's dimension and expense account by exact sender; NULL for others."""
    if suppliers:
        mapping = F.create_map(*[x for s, (dim, acct) in suppliers.items() for x in (
            F.lit(s), F.struct(F.lit(dim).cast("string").alias("dimension"), F.lit(acct).cast("string").alias("account")))])
        hit = F.try_element_at(mapping, F.col("sender"))
    else:
        hit = F.lit(None).cast("struct<dimension:string,account:string>")
    return einvoices.withColumn("_s", hit).withColumn("supplier_dimension", F.col("_s.dimension")) \
        .withColumn("supplier_account", F.col("_s.account")).drop("_s")


def post_einvoices(einvoices: DataFrame) -> DataFrame:
    """Payables ``-gross`` with the supplier's dimension, the supplier's expense
    ``+net``, and VAT ``gross - net`` (even 0). Needs ``lookup_supplier`` columns."""
    numbered = number_rows(einvoices, [
        F.col("invoice_date").asc(), F.col("received_at").asc(), F.col("sender").asc(),
        F.col("invoice_number").asc(), F.col("status").asc(),
        F.col("channel").asc(), F.col("due_date").asc(), F.col("gross").asc(), F.col("net").asc(), F.col("ref").asc(),
    ])
    legs = [
        leg(1, PAYABLES_ACCOUNT, -F.col("gross"), F.col("supplier_dimension")),
        leg(2, F.col("supplier_account"), F.col("net")),
        leg(3, EINVOICE_VAT_ACCOUNT, F.col("gross") - F.col("net")),
    ]
    out = numbered.select(
        "voucher_no", F.col("invoice_date").alias("date"),
        F.concat(F.col("sender"), F.lit(" "), F.col("ref")).alias("memo"),
        "sender", "invoice_number", F.inline(F.array(*legs)),
    )
    return out.select("voucher_no", "leg_no", "date", "account", "dimension", "amount", "memo", "sender", "invoice_number")
