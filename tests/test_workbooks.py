"""Workbook decoding: generated .xlsx files round-trip through the Spark job.

Every workbook here is made up for the test with ``zipfile`` and holds the
three example rows (hour 0, 1 and 2 of 2025-02-01 with 9, 14 and 16 incidents).
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd

from shiftmetrics.sources import workbooks

SERIAL = 45689  # 2025-02-01 in the 1900 date system


def cell_xml(ref, value, style=None):
    if value is None:
        return ""
    s = f' s="{style}"' if style is not None else ""
    if isinstance(value, tuple):
        kind, v = value
        if kind == "shared":
            return f'<c r="{ref}" t="s"{s}><v>{v}</v></c>'
        if kind == "rich":
            runs = "".join(f"<r><t>{p}</t></r>" for p in v)
            return f'<c r="{ref}" t="inlineStr"{s}><is>{runs}</is></c>'
        if kind == "formula":
            return f'<c r="{ref}"{s}><f>{v[0]}</f><v>{v[1]}</v></c>'
        if kind == "error":
            return f'<c r="{ref}" t="e"{s}><v>{v}</v></c>'
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"{s}><is><t>{value}</t></is></c>'
    return f'<c r="{ref}"{s}><v>{value}</v></c>'


def make_xlsx(rows, date1904=False, shared=(), date_style_col=None, sheets=None) -> bytes:
    """A minimal workbook; ``rows`` is a list of lists of cell values."""
    letters = "ABCDEFGH"
    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(cell_xml(f"{letters[j]}{i}", v, 1 if (date_style_col == j and i > 1) else None)
                        for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_xml = f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    sheets = sheets or [("Data", "sheet1.xml", sheet_xml)]
    listed = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                     for i, (n, _, _) in enumerate(sheets, start=1))
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    book = f'<workbook xmlns="{main}" xmlns:r="{rel}">{pr}<sheets>{listed}</sheets></workbook>'
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{rel}/worksheet" Target="worksheets/{f}"/>'
        for i, (_, f, _) in enumerate(sheets, start=1))
    rels_xml = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                f"{rels}</Relationships>")
    styles = (f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/>'
              '<xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')
    sst = "".join(f"<si><t>{t}</t></si>" for t in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels_xml)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
        # Stored in reverse so that storage order differs from workbook order.
        for _, f, xml in reversed(sheets):
            z.writestr(f"xl/worksheets/{f}", xml)
    return buf.getvalue()


HEAD = ["Date", "Hour", "Incidents handled by agent"]
EXAMPLE = [(0, 9), (1, 14), (2, 16)]


def decode(spark, files):
    listing = spark.createDataFrame(
        [(p, dt.datetime(2025, 2, 2), len(c), c) for p, c in files],
        "path string, modified_at timestamp_ntz, length bigint, content binary")
    decoded = workbooks.decode_files(listing).cache()
    rows = sorted(tuple(r) for r in workbooks.ingest_workbooks(decoded).collect())
    errors = sorted(tuple(r) for r in workbooks.workbook_errors(decoded).collect())
    return rows, errors


def test_text_serial_and_date_styled_cells(spark):
    text = make_xlsx([HEAD] + [["2025-02-01", h, n] for h, n in EXAMPLE])
    styled = make_xlsx([HEAD] + [[SERIAL, h, n] for h, n in EXAMPLE], date_style_col=0)
    plain = make_xlsx([HEAD] + [[SERIAL + 0.5, h, n] for h, n in EXAMPLE])
    old = make_xlsx([HEAD] + [[SERIAL - 1462, h, n] for h, n in EXAMPLE], date1904=True,
                    date_style_col=0)
    rows, errors = decode(spark, [("a.xlsx", text), ("b.xlsx", styled), ("c.xlsx", plain),
                                  ("d.xlsx", old)])
    assert errors == []
    expect_text = [("a.xlsx", i + 2, "2025-02-01", None, str(h), str(n))
                   for i, (h, n) in enumerate(EXAMPLE)]
    assert [r for r in rows if r[0] == "a.xlsx"] == expect_text
    for f, serial in (("b.xlsx", SERIAL), ("c.xlsx", SERIAL + 0.5), ("d.xlsx", SERIAL)):
        assert [r for r in rows if r[0] == f] == [(f, i + 2, None, float(serial), str(h), str(n))
                                                  for i, (h, n) in enumerate(EXAMPLE)]


def test_shared_rich_formula_error_and_empty_cells(spark):
    shared = ["Date", "Hour", "Incidents handled by agent", "2025-02-01"]
    wb = make_xlsx([
        [("shared", 0), ("shared", 1), ("shared", 2), "Notes"],
        [("shared", 3), 0, ("formula", ("4+5", 9)), "ok"],
        [("rich", ("2025-", "02-01")), 1, ("error", "#DIV/0!"), None],
        [None, 2, 7.5, None],
        [None, None, None, None],
        [None, None, None, "only a note"],
    ], shared=shared)
    rows, errors = decode(spark, [("s.xlsx", wb)])
    assert errors == []
    assert rows == [("s.xlsx", 2, "2025-02-01", None, "0", "9"),
                    ("s.xlsx", 3, "2025-02-01", None, "1", None),
                    ("s.xlsx", 4, None, None, "2", "7.5"),
                    ("s.xlsx", 6, None, None, None, None)]


def test_reordered_and_extra_columns_and_first_listed_sheet(spark):
    data = [["Kommentti", "Incidents handled by agent", "Hour", "Date"]] + [
        ["x", n, h, "2025-02-01"] for h, n in EXAMPLE]
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    summary = (f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="inlineStr">'
               "<is><t>Summary</t></is></c></row></sheetData></worksheet>")

    def sheet_xml(rows):
        body = []
        for i, row in enumerate(rows, start=1):
            body.append(f'<row r="{i}">' + "".join(cell_xml(f"{'ABCD'[j]}{i}", v)
                                                     for j, v in enumerate(row)) + "</row>")
        return f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>'

    wb = make_xlsx([], sheets=[("Data", "sheet2.xml", sheet_xml(data)),
                               ("Summary", "sheet1.xml", summary)])
    rows, errors = decode(spark, [("r.xlsx", wb)])
    assert errors == []
    assert rows == [("r.xlsx", i + 2, "2025-02-01", None, str(h), str(n))
                    for i, (h, n) in enumerate(EXAMPLE)]


def test_unreadable_files_are_reported_once_each(spark):
    good = make_xlsx([HEAD] + [["2025-02-01", h, n] for h, n in EXAMPLE])
    tunti = make_xlsx([["Date", "Tunti", "Incidents handled by agent"], ["2025-02-01", 0, 9]])
    legacy = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + b"\x00" * 64  # made-up legacy header bytes
    rows, errors = decode(spark, [("good.xlsx", good), ("tunti.xlsx", tunti),
                                  ("old.xls", legacy), ("cut.xlsx", good[: len(good) // 2])])
    assert {r[0] for r in rows} == {"good.xlsx"}
    assert errors == [("cut.xlsx", len(good) // 2, "corrupt"), ("old.xls", 72, "not_xlsx"),
                      ("tunti.xlsx", len(tunti), "missing_column")]


def test_number_text_is_shortest():
    assert [workbooks.number_text(x) for x in (3.0, 7.5, -4.0, 0.1)] == ["3", "7.5", "-4", "0.1"]


def test_rows_of_many_small_files_are_handed_on_in_parts():
    file = make_xlsx([list(workbooks.REQUIRED_HEADINGS), *([SERIAL, hour, 9] for hour in range(3))])
    batch = pd.DataFrame({"path": [f"f{i}" for i in range(7)], "length": len(file), "content": [file] * 7})
    parts = list(workbooks._decode_batches(iter([batch]), at_once=6))
    assert [len(part) for part in parts] == [6, 6, 6, 3]
    assert list(pd.concat(parts)["path"]) == [f"f{i}" for i in range(7) for _ in range(3)]
