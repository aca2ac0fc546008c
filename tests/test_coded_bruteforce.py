"""Coded entries against a plain-Python reading of the same rules, over whole input tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal

import pytest

import support
from ledgerflow.plans import coded as plan
from ledgerflow.workspace import read_table

SERIES = {10: "ML", 21: "PLK", 30: "OL", 50: "KÄT2"}


class IntText(str):
    pass


class FloatText(str):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _date(s):
    if not isinstance(s, str):
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s) if "-" in s else re.fullmatch(r"(\d{1,2})\.(\d{1,2})\.(\d{4})", s)
    if not m:
        return None
    y, mo, d = (int(m.group(1)), int(m.group(2)), int(m.group(3))) if "-" in s else \
        (int(m.group(3)), int(m.group(2)), int(m.group(1)))
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def reference(lines, rules):
    current = {}
    for code, seq, name, legs in rules:
        if code not in current or seq > current[code][0]:
            current[code] = (seq, name, legs)
    parsed, rejects, legs_out = [], [], []
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    for f, rows in by_file.items():
        rownum = 0
        for n, line in sorted(rows):
            if "," not in line or line.startswith("#"):
                continue
            rownum += 1
            try:
                obj = json.loads("{" + line.replace("'", '"') + "}", object_pairs_hook=_no_dups,
                                 parse_int=IntText, parse_float=FloatText)
            except ValueError:
                rejects.append((f, rownum, n, line, "bad json"))
                continue
            t = obj.get("Type")
            typ = int(t) if isinstance(t, IntText) and -2**31 <= int(t) < 2**31 else None
            fields = {k: _text(v) for k, v in obj.items()}
            parsed.append((f, rownum, n, typ, fields))
            date = _date(obj.get("Date"))
            reason = ("no type" if typ is None else "unknown type" if typ not in current else
                      "bad date" if date is None else None)
            if reason:
                rejects.append((f, rownum, n, line, reason))
                continue
            for k, (side, var, var2, account, dim, _memo) in enumerate(current[typ][2], start=1):
                def num(name):
                    v = fields.get(name)
                    try:
                        return Decimal(v) if v is not None else Decimal(0)
                    except ArithmeticError:
                        return Decimal(0)
                value = num(var) + (num(var2) if var2 is not None else Decimal(0))
                if value == 0:
                    continue
                if account is None:
                    acct = fields.get("Account")
                else:
                    acct = fields.get(account) if fields.get(account) is not None else account
                amount = -value if side == "Cr" else value
                legs_out.append((f, rownum, k, date, acct, fields.get(dim) if dim is not None else None,
                                 amount.quantize(Decimal("0.01")), fields.get("Memo") or "", SERIES.get(typ, "XX"), typ))
    return parsed, rejects, legs_out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    tables = support.tables_dir(request.param)
    lines = [tuple(r) for r in read_table(spark, tables, "entry_lines").select("file_name", "line_no", "line").collect()]
    rules = [(r.code, r.seq, r.name, [tuple(leg) for leg in r.legs])
             for r in read_table(spark, tables, "posting_rules").collect()]
    return tables, reference(lines, rules)


def test_parse_matches_reference(spark, case):
    tables, (parsed, _, _) = case
    got = Counter(support.norm(tuple(r)) for r in plan.parse_coded_entries(spark, tables).collect())
    want = Counter(support.norm(p) for p in parsed)
    assert got == want, support.diff(got, want)


def test_rejects_match_reference(spark, case):
    tables, (_, rejects, _) = case
    got = Counter(support.norm(tuple(r)) for r in plan.reject_bad_entries(spark, tables).collect())
    want = Counter(support.norm(r) for r in rejects)
    assert got == want, support.diff(got, want)


def test_legs_match_reference(spark, case):
    tables, (_, _, legs) = case
    got = Counter(support.norm(tuple(r)) for r in plan.coded_legs(spark, tables).collect())
    want = Counter(support.norm(x) for x in legs)
    assert got == want, support.diff(got, want)
