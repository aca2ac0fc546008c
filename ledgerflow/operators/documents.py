"""Supplier invoice texts -> template -> fields -> typed invoice records.

Templates are a small control table. They are collected once and compiled into
literal expressions, so each document is classified and extracted in one narrow
pass with no join: keyword tests become ``contains`` calls and field patterns
become ``regexp_extract_all`` with a literal, once-compiled pattern.

Pattern semantics follow Python's ``re``: ``.`` stops only at ``\\n`` and
``\\d \\s \\w`` are Unicode-aware (Java flags ``(?dU)``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import lenient_date_format
from ledgerflow.functions.plan import pinned
from ledgerflow.functions.text import unicode_regex

DEFAULT_PRIORITY = 5
ALWAYS_PRESENT = ("issuer", "currency")

_EXTRACTED = "array<struct<field:string,values:array<string>>>"


@dataclass
class Template:
    issuer: str
    keywords: list[str]
    exclude_keywords: list[str]
    required_fields: list[str]
    priority: int
    fields: list[tuple[str, str]] = field(default_factory=list)
    decimal_separator: str = "."
    date_format: str = "yyyy-MM-dd"
    currency: str | None = None


def load_templates(doc_templates: DataFrame) -> list[Template]:
    """Collect the template table, a control table that people maintain."""
    out = []
    for r in doc_templates.collect():
        out.append(Template(
            issuer=r["issuer"],
            keywords=list(r["keywords"] or []),
            exclude_keywords=list(r["exclude_keywords"] or []),
            required_fields=list(r["required_fields"] or []),
            priority=DEFAULT_PRIORITY if r["priority"] is None else int(r["priority"]),
            fields=[(f["name"], f["pattern"]) for f in (r["fields"] or [])],
            decimal_separator=r["decimal_separator"] or ".",
            date_format=r["date_format"] or "yyyy-MM-dd",
            currency=r["currency"],
        ))
    return out


def _ranked(templates: list[Template]) -> list[Template]:
    return sorted(templates, key=lambda t: (-t.priority, t.issuer))


def applies(text: Column, t: Template) -> Column:
    """All keywords occur as literal substrings and no excluded word does."""
    if not t.keywords:
        return F.lit(False)
    cond = F.lit(True)
    for kw in t.keywords:
        cond = cond & text.contains(F.lit(kw))
    for ex in t.exclude_keywords:
        cond = cond & ~text.contains(F.lit(ex))
    return cond


def classify(docs: DataFrame, templates: list[Template], text: str = "text") -> DataFrame:
    """Add ``issuer``: the applying template with the greatest priority, ties to the smallest issuer; NULL if none."""
    t_col = F.col(text)
    choice = F.lit(None).cast("string")
    ranked = _ranked(templates)
    if ranked:
        choice = F.coalesce(*[F.when(applies(t_col, t), F.lit(t.issuer)) for t in ranked], F.lit(None).cast("string"))
    return docs.withColumn("issuer", choice)


def _by_issuer(templates: list[Template], build, otherwise: Column) -> Column:
    """CASE issuer WHEN <template> THEN build(template) ... ELSE otherwise."""
    expr = None
    for t in templates:
        branch = build(t)
        expr = F.when(F.col("issuer") == F.lit(t.issuer), branch) if expr is None else expr.when(
            F.col("issuer") == F.lit(t.issuer), branch)
    return otherwise if expr is None else expr.otherwise(otherwise)


def extract(classified: DataFrame, templates: list[Template], text: str = "text") -> DataFrame:
    """Add ``extracted``: per template field, the distinct captures of group 1 in order of first occurrence."""
    t_col = F.col(text)

    def build(t: Template) -> Column:
        if not t.fields:
            return F.array().cast(_EXTRACTED)
        return F.array(*[
            F.struct(F.lit(name).alias("field"),
                     F.array_distinct(F.regexp_extract_all(t_col, F.lit(unicode_regex(pattern)), 1)).alias("values"))
            for name, pattern in t.fields
        ]).cast(_EXTRACTED)

    return classified.withColumn("extracted", pinned(_by_issuer(templates, build, F.lit(None).cast(_EXTRACTED))))


def field_rows(extracted: DataFrame) -> DataFrame:
    """One row per (file_name, field, position, value); fields with no match give no row."""
    # explode_outer plus a filter on its output: a plain explode would make the
    # optimizer add a size() filter that re-runs the extraction below it.
    fields = extracted.where(F.col("issuer").isNotNull()).select(
        "file_name", "issuer", F.explode_outer("extracted").alias("x")).where(F.col("x").isNotNull())
    values = fields.select("file_name", "issuer", F.col("x.field").alias("field"),
                           F.posexplode_outer(F.col("x.values")).alias("pos", "value")).where(F.col("pos").isNotNull())
    return values.select("file_name", "issuer", "field", (F.col("pos") + 1).cast("int").alias("position"), "value")


def number_text(value: Column, decimal_separator: str) -> Column:
    """An amount as ``decimal(18,2)``: white space removed, the template's decimal
    separator turned into a point; NULL if it does not parse or has more than
    two decimals."""
    s = F.regexp_replace(value, r"(?U)\s", "")
    if decimal_separator == ",":
        s = F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    else:
        s = F.replace(s, F.lit(","), F.lit(""))
    ok = s.rlike(r"^[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})$")
    return F.when(ok, s.try_cast("decimal(18,2)"))


def date_text(value: Column, date_format: str) -> Column:
    """A date in the template's format; day and month take one or two digits."""
    return F.try_to_date(value, lenient_date_format(date_format))


def is_amount_field(name: Column) -> Column:
    return name.startswith("amount")


def is_date_field(name: Column) -> Column:
    return name.startswith("date") | name.endswith("date")


def typed_field_rows(rows: DataFrame, templates: list[Template]) -> DataFrame:
    """Field rows plus ``number`` (amount fields) and ``date`` (date fields)."""
    v, name = F.col("value"), F.col("field")
    number = _by_issuer(templates, lambda t: number_text(v, t.decimal_separator), F.lit(None).cast("decimal(18,2)"))
    date = _by_issuer(templates, lambda t: date_text(v, t.date_format), F.lit(None).cast("date"))
    return rows.select(
        "file_name", "field", "position", "value",
        F.when(is_amount_field(name), number).alias("number"),
        F.when(is_date_field(name), date).alias("date"),
    )


def _values(field_name: str) -> Column:
    hit = F.filter(F.col("extracted"), lambda x: x["field"] == F.lit(field_name))
    return F.get(hit, 0)["values"]


def missing_fields(templates: list[Template]) -> Column:
    """Required fields of the document's template that have no extracted value."""
    def build(t: Template) -> Column:
        req = [r for r in t.required_fields if r not in ALWAYS_PRESENT]
        if not req:
            return F.array().cast("array<string>")
        return F.array_compact(F.array(*[
            F.when(F.coalesce(F.size(_values(r)), F.lit(0)) <= 0, F.lit(r)) for r in req
        ]))
    return _by_issuer(templates, build, F.lit(None).cast("array<string>"))


def with_reject_reason(extracted: DataFrame, templates: list[Template]) -> DataFrame:
    """Add ``reason``: ``no template``, ``missing: a, b``, or NULL for an accepted document."""
    missing = missing_fields(templates)
    reason = F.when(F.col("issuer").isNull(), F.lit("no template")).when(
        F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", ")))
    return extracted.withColumn("reason", reason)


def _render(values: Column) -> Column:
    """One value as is; several as ``[a,b]``; NULL when there is none."""
    return F.when(F.size(values) == 1, F.get(values, 0)).when(
        F.size(values) > 1, F.concat(F.lit("["), F.array_join(values, ","), F.lit("]")))


def complete(checked: DataFrame, templates: list[Template]) -> DataFrame:
    """One invoice record per accepted document.

    Number and date fields take the first value; ``amount`` the greatest of its
    numbers; ``amount_vat`` falls back to ``amount_vat_24``; a missing product
    becomes ``<phone_number> / <phone_user>``. Also keeps ``amounts``, the list
    of all amount numbers, for the JSON writer.
    """
    ok = checked.where(F.col("issuer").isNotNull() & F.col("reason").isNull())

    def first_number(name: str) -> Column:
        nums = _by_issuer(templates, lambda t: F.transform(_values(name), lambda x: number_text(x, t.decimal_separator)),
                          F.lit(None).cast("array<decimal(18,2)>"))
        return F.get(F.filter(nums, lambda x: x.isNotNull()), 0)

    def first_date(name: str) -> Column:
        return _by_issuer(templates, lambda t: date_text(F.get(_values(name), 0), t.date_format), F.lit(None).cast("date"))

    amounts = _by_issuer(templates, lambda t: F.filter(F.transform(_values("amount"), lambda x: number_text(x, t.decimal_separator)), lambda x: x.isNotNull()),
                         F.lit(None).cast("array<decimal(18,2)>"))
    currency = _by_issuer(templates, lambda t: F.lit(t.currency).cast("string"), F.lit(None).cast("string"))
    product = _render(_values("product"))
    phone, user = _render(_values("phone_number")), _render(_values("phone_user"))
    fallback = F.when(phone.isNotNull() | user.isNotNull(),
                      F.concat(F.coalesce(phone, F.lit("")), F.lit(" / "), F.coalesce(user, F.lit(""))))
    return ok.select(
        "file_name",
        "issuer",
        currency.alias("currency"),
        F.get(_values("invoice_number"), 0).alias("invoice_number"),
        first_date("date").alias("date"),
        first_date("duedate").alias("duedate"),
        F.array_max(amounts).alias("amount"),
        F.coalesce(first_number("amount_vat"), first_number("amount_vat_24")).alias("amount_vat"),
        F.coalesce(product, fallback).alias("product"),
        amounts.alias("amounts"),
    )


INVOICE_COLUMNS = ["file_name", "issuer", "currency", "invoice_number", "date", "duedate", "amount", "amount_vat", "product"]
