"""Readers by round trip: small made-up files written to a new folder, then read back."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal as Dec
from xml.sax.saxutils import escape

import pandas as pd
import pytest

from ledgerflow.sources import  invoice_json


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


def _write(path: str, data: str | bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data.encode("utf-8") if isinstance(data, str) else data)


def _cell(v):
    return "<Cell/>" if v is None else f'<Cell><Data ss:Type="String">{escape(v)}</Data></Cell>'


def _xlsx(sheets: dict[str, list[list[str | None]]]) -> bytes:
    """A made-up workbook with shared strings on the first sheet and inline strings on the others."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    shared: list[str] = []
    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, cells in enumerate(rows, start=1):
            cs = []
            for c, v in enumerate(cells):
                if v is None:
                    continue
                ref = f"{chr(65 + c)}{r}"
                if i == 1:
                    shared.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                else:
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cs)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    book = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1))
    rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" '
                   f'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
                   for i in range(1, len(sheets) + 1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{book}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>")
        for path, xml in parts.items():
            z.writestr(path, xml)
    return buf.getvalue()


def test_invoice_json_accepts_lines_and_arrays(spark, folder):
    _write(f"{folder}/a.json", '{"file_name":"a.pdf","amount":[10.5,50],"date":"2024-05-01","product":"X"}\n'
                               '{"file_name":"b.pdf","amount":7,"issuer":"Lumo"}\n')
    _write(f"{folder}/c.json", '[{"file_name":"c.pdf","amount":"3.25"}, {"file_name":"d.pdf"}]')
    got = sorted((r.file_name, r.amount, r.date, r.issuer) for r in invoice_json.read_invoice_json(spark, folder).collect())
    assert got == [("a.pdf", Dec("50.00"), dt.date(2024, 5, 1), None), ("b.pdf", Dec("7.00"), None, "Lumo"),
                   ("c.pdf", Dec("3.25"), None, None), ("d.pdf", None, None, None)]


def test_month_names_in_dates(spark):
    from pyspark.sql import functions as F

    from ledgerflow.functions.dates import lenient_date_format
    row = spark.range(1).select(F.to_date(F.lit("5 Jan 2024"), lenient_date_format("dd MMM yyyy")).alias("a"),
                                F.to_date(F.lit("5.1.2024"), lenient_date_format("dd.MM.yyyy")).alias("b")).first()
    assert row.a == row.b == dt.date(2024, 1, 5)
