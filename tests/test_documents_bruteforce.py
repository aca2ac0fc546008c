"""Invoice documents against a plain-Python reading of the same rules (Python's ``re``), over whole tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest

import support
from ledgerflow.plans import invoices as plan
from ledgerflow.workspace import read_table


def _number(value, sep):
    s = re.sub(r"\s", "", value)
    s = s.replace(".", "").replace(",", ".") if sep == "," else s.replace(",", "")
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})", s):
        return None
    return Decimal(s).quantize(Decimal("0.01"))


def _date(value, fmt):
    groups = {"y": r"(?P<y>\d{4})", "M": r"(?P<m>\d{1,2})", "d": r"(?P<d>\d{1,2})"}
    pattern = "".join(groups.get(p[0], re.escape(p)) for p in re.findall(r"y+|M+|d+|[^yMd]+", fmt))
    m = re.fullmatch(pattern, value)
    if not m:
        return None
    try:
        return dt.date(int(m["y"]), int(m["m"]), int(m["d"]))
    except ValueError:
        return None


def reference(docs, templates):
    ranked = sorted(templates, key=lambda t: (-(5 if t["priority"] is None else t["priority"]), t["issuer"]))
    fields_out, rejects, records = [], [], []
    for name, text in docs:
        chosen = next((t for t in ranked if t["keywords"] and all(k in text for k in t["keywords"])
                       and not any(x in text for x in t["exclude_keywords"])), None)
        if chosen is None:
            rejects.append((name, None, "no template"))
            continue
        values = {}
        for f in chosen["fields"]:
            seen = []
            for m in re.finditer(f["pattern"], text):
                if m.group(1) not in seen:
                    seen.append(m.group(1))
            if seen:
                values[f["name"]] = seen
                fields_out.extend((name, chosen["issuer"], f["name"], i + 1, v) for i, v in enumerate(seen))
        missing = [r for r in chosen["required_fields"] if r not in ("issuer", "currency") and r not in values]
        if missing:
            rejects.append((name, chosen["issuer"], "missing: " + ", ".join(missing)))
            continue
        sep, fmt = chosen["decimal_separator"], chosen["date_format"]

        def first(field, conv):
            return next((x for x in (conv(v) for v in values.get(field, [])) if x is not None), None)

        def render(field):
            vs = values.get(field)
            return None if not vs else vs[0] if len(vs) == 1 else "[" + ",".join(vs) + "]"

        amounts = [x for x in (_number(v, sep) for v in values.get("amount", [])) if x is not None]
        product = render("product")
        if product is None and (render("phone_number") is not None or render("phone_user") is not None):
            product = f"{render('phone_number') or ''} / {render('phone_user') or ''}"
        records.append((
            name, chosen["issuer"], chosen["currency"], (values.get("invoice_number") or [None])[0],
            _date(values["date"][0], fmt) if "date" in values else None,
            _date(values["duedate"][0], fmt) if "duedate" in values else None,
            max(amounts) if amounts else None,
            first("amount_vat", lambda v: _number(v, sep)) if "amount_vat" in values
            else first("amount_vat_24", lambda v: _number(v, sep)),
            product,
        ))
    return fields_out, rejects, records


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    tables = support.tables_dir(request.param)
    docs = [(r.file_name, r.text) for r in read_table(spark, tables, "invoice_texts").collect()]
    templates = [r.asDict(recursive=True) for r in read_table(spark, tables, "doc_templates").collect()]
    return tables, reference(docs, templates)


def test_fields_match_reference(spark, case):
    tables, (fields, _, _) = case
    got = Counter(support.norm(tuple(r)) for r in plan.extract_invoice_fields(spark, tables).collect())
    want = Counter(support.norm(f) for f in fields)
    assert got == want, support.diff(got, want)


def test_rejects_match_reference(spark, case):
    tables, (_, rejects, _) = case
    got = Counter(support.norm(tuple(r)) for r in plan.split_invoice_rejects(spark, tables).collect())
    want = Counter(support.norm(r) for r in rejects)
    assert got == want, support.diff(got, want)


def test_records_match_reference(spark, case):
    tables, (_, _, records) = case
    got = Counter(support.norm(tuple(r)) for r in plan.extract_invoice_documents(spark, tables).collect())
    want = Counter(support.norm(r) for r in records)
    assert got == want, support.diff(got, want)


def test_json_round_trip_keeps_records(spark, case):
    tables, (_, _, records) = case
    got = Counter(support.norm(tuple(r)) for r in plan.invoice_json_round_trip(spark, tables).collect())
    want = Counter(support.norm(r) for r in records)
    assert got == want, support.diff(got, want)
