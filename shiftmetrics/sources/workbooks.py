"""Decoding uploaded .xlsx workbooks into raw count rows, as a Spark job.

Spark has no spreadsheet source, so the files arrive as a binary listing
(``path, modified_at, length, content``: what ``spark.read.format("binaryFile")``
returns) and each file is decoded inside ``mapInPandas``. A workbook cannot
be split, so the job's parallelism is the number of files; Spark spreads the
listing over tasks and nothing passes through the driver.

Only the first sheet in workbook order is read; its first row is the header,
matched by exact text (order free, extra columns ignored). Every later row
with a non-empty cell becomes one raw row with its file and sheet row number.
A file that cannot be decoded is reported with a reason instead of failing
the job: ``not_xlsx`` (not a zip archive at all, e.g. a legacy .xls),
``corrupt`` (a damaged zip or a missing workbook part) or ``missing_column``
(the header lacks a required heading).
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics import config

# Values the decoder uses on executors, copied so that the module can be
# shipped to Python workers by value without importing the package there.
DATE_HEADING = config.DATE_HEADING
HOUR_HEADING = config.HOUR_HEADING
INCIDENTS_HEADING = config.INCIDENTS_HEADING
REQUIRED_HEADINGS = config.REQUIRED_HEADINGS
DATE_1904_OFFSET = config.DATE_1904_OFFSET

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

NOT_XLSX = "not_xlsx"
CORRUPT = "corrupt"
MISSING_COLUMN = "missing_column"

# Built-in number format ids that display dates or times.
BUILTIN_DATE_FORMATS = frozenset(list(range(14, 23)) + list(range(27, 37)) + [45, 46, 47]
                                 + list(range(50, 59)))

DECODED_SCHEMA = ("path string, length bigint, error string, source_row int, date_text string, "
                  "date_serial double, hour_text string, incidents_text string")
#: Rows that a task gathers from small files before it hands them on.
ROWS_AT_ONCE = 10_000
ROW_COLUMNS = ("source_file", "source_row", "date_text", "date_serial", "hour_text",
               "incidents_text")


class WorkbookError(Exception):
    """A file that cannot be read as a workbook with the required headings."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _text_of(el) -> str:
    """Full text of a string item: plain, or rich text runs joined (no phonetics)."""
    skip = {id(t) for ph in el.findall(_q("rPh")) for t in ph.iter(_q("t"))}
    return "".join(t.text for t in el.iter(_q("t")) if t.text and id(t) not in skip)


def _date_format(code: str) -> bool:
    """Whether a custom number format shows a date or time."""
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dmyhs]", cleaned))


def number_text(value: float) -> str:
    """A number in shortest decimal form, never with an exponent: 3.0 → ``3``, 7.5 → ``7.5``."""
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return format(Decimal(repr(value)), "f") if math.isfinite(value) else repr(value)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


class Workbook:
    """The first sheet of one .xlsx file, read with the standard library."""

    def __init__(self, content: bytes):
        if not (content[:4] in (b"PK\x03\x04", b"PK\x05\x06")):
            raise WorkbookError(NOT_XLSX)
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
            self._load_parts()
        except WorkbookError:
            raise
        except Exception as exc:
            raise WorkbookError(CORRUPT, f"{type(exc).__name__}: {exc}") from exc

    def _xml(self, name: str):
        return ElementTree.fromstring(self.zip.read(name))

    def _load_parts(self) -> None:
        names = set(self.zip.namelist())
        book = self._xml("xl/workbook.xml")
        pr = book.find(_q("workbookPr"))
        self.date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        sheets = book.find(_q("sheets"))
        first = sheets.find(_q("sheet")) if sheets is not None else None
        if first is None:
            raise WorkbookError(CORRUPT, "workbook has no sheet")
        rel_id = first.get(f"{{{REL_NS}}}id")
        rels = self._xml("xl/_rels/workbook.xml.rels")
        target = None
        for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
        if target is None:
            raise WorkbookError(CORRUPT, "first sheet has no part")
        self.sheet_part = (target.lstrip("/") if target.startswith("/")
                           else posixpath.normpath(posixpath.join("xl", target)))
        self.shared = []
        if "xl/sharedStrings.xml" in names:
            self.shared = [_text_of(si) for si in self._xml("xl/sharedStrings.xml").iter(_q("si"))]
        self.date_styles = set()
        if "xl/styles.xml" in names:
            styles = self._xml("xl/styles.xml")
            custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                      for f in styles.iter(_q("numFmt"))}
            xfs = styles.find(_q("cellXfs"))
            for i, xf in enumerate(xfs.findall(_q("xf")) if xfs is not None else []):
                fmt = int(xf.get("numFmtId", "0"))
                if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _date_format(custom[fmt])):
                    self.date_styles.add(i)
        self.sheet = self._xml(self.sheet_part)

    def _cell(self, c):
        """``(kind, value)``: kind is text, number or date; value None when empty."""
        kind = c.get("t", "n")
        if kind == "inlineStr":
            is_el = c.find(_q("is"))
            return "text", (_text_of(is_el) if is_el is not None else None)
        v = c.find(_q("v"))
        raw = v.text if v is not None else None
        if raw is None or kind == "e":
            return "text", None
        if kind == "s":
            return "text", self.shared[int(raw)]
        if kind in ("str", "d"):
            return "text", raw
        if kind == "b":
            return "text", "TRUE" if raw.strip() in ("1", "true") else "FALSE"
        value = float(raw)
        return ("date" if int(c.get("s", "0")) in self.date_styles else "number"), value

    def rows(self) -> Iterator[tuple[int, dict[int, tuple[str, object]]]]:
        """``(sheet row number, {column index: (kind, value)})`` for each row."""
        data = self.sheet.find(_q("sheetData"))
        if data is None:
            return
        next_row = 1
        for row in data.findall(_q("row")):
            number = int(row.get("r", next_row))
            next_row = number + 1
            cells, pos = {}, 0
            for c in row.findall(_q("c")):
                idx = _column_index(c.get("r"))
                idx = pos if idx < 0 else idx
                pos = idx + 1
                kind, value = self._cell(c)
                if value is not None and not (kind == "text" and value == ""):
                    cells[idx] = (kind, value)
            yield number, cells


def decode_workbook(content: bytes, required: Sequence[str] = REQUIRED_HEADINGS) -> list[tuple]:
    """Raw rows ``(source_row, date_text, date_serial, hour_text, incidents_text)``
    of a workbook's first sheet; raises ``WorkbookError`` when it is unreadable or
    lacks a ``required`` heading."""
    book = Workbook(content)
    try:
        rows = book.rows()
        header = next(rows, None)
        headings = {}
        if header is not None:
            for idx, (kind, value) in header[1].items():
                if kind == "text":
                    headings.setdefault(value, idx)
        missing = [h for h in required if h not in headings]
        if missing:
            raise WorkbookError(MISSING_COLUMN, ", ".join(missing))
        offset = DATE_1904_OFFSET if book.date1904 else 0
        out = []
        for number, cells in rows:
            if not cells:
                continue
            date_text = date_serial = None
            d = cells.get(headings.get(DATE_HEADING))
            if d is not None:
                if d[0] == "text":
                    date_text = d[1]
                else:
                    date_serial = float(d[1]) + offset
            out.append((number, date_text, date_serial,
                        _as_text(cells.get(headings[HOUR_HEADING])),
                        _as_text(cells.get(headings[INCIDENTS_HEADING]))))
        return out
    except WorkbookError:
        raise
    except Exception as exc:
        raise WorkbookError(CORRUPT, f"{type(exc).__name__}: {exc}") from exc


def _as_text(cell) -> str | None:
    if cell is None:
        return None
    kind, value = cell
    return value if kind == "text" else number_text(float(value))


def _decode_batches(batches: Iterator[pd.DataFrame], required: Sequence[str] = REQUIRED_HEADINGS,
                    errors_only: bool = False, at_once: int = ROWS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """Decoded rows, handed on whenever ``at_once`` have come together, as one batch may hold thousands of files."""
    columns = ["path", "length", "error", "source_row", "date_text", "date_serial", "hour_text", "incidents_text"]
    for batch in batches:
        out = []
        for path, length, content in zip(batch["path"], batch["length"], batch["content"]):
            try:
                rows = decode_workbook(bytes(content), required)
                out += [] if errors_only else [(path, length, None) + r for r in rows]
            except WorkbookError as err:
                out.append((path, length, err.reason, None, None, None, None, None))
            if len(out) >= at_once:
                yield pd.DataFrame(out, columns=columns)
                out = []
        yield pd.DataFrame(out, columns=columns)


def spread_over_tasks(listing: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """The listing in at least ``min_partitions`` partitions (default: the cluster's parallelism).

    Decoding is CPU-bound per file, so a listing in few partitions is spread round-robin
    first; a large one keeps its scan splits.
    """
    wanted = min_partitions or listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(wanted) if listing.rdd.getNumPartitions() < wanted else listing


def decode_files(files: DataFrame, min_partitions: int | None = None,
                 required: Sequence[str] = REQUIRED_HEADINGS, errors_only: bool = False) -> DataFrame:
    """Decode a binary file listing: one row per data row of each readable file (none with
    ``errors_only``), and one row with ``error`` set for each unreadable file."""
    listing = spread_over_tasks(files.select("path", F.col("length").cast("bigint").alias("length"), "content"),
                                min_partitions)
    ship_to_workers()
    return listing.mapInPandas(lambda batches: _decode_batches(batches, required, errors_only), DECODED_SCHEMA)


def ship_to_workers() -> None:
    """Send this module's code with each task, so Python workers need not have
    the package installed (it depends only on the standard library and pandas)."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ingest_workbooks(decoded: DataFrame) -> DataFrame:
    """Raw rows of every readable workbook, with file and sheet row provenance."""
    return (decoded.where(F.col("error").isNull())
            .select(F.col("path").alias("source_file"), "source_row", "date_text", "date_serial",
                    "hour_text", "incidents_text"))


def workbook_errors(decoded: DataFrame) -> DataFrame:
    """Files that could not be decoded, with the reason."""
    return (decoded.where(F.col("error").isNotNull())
            .select("path", "length", F.col("error").alias("reason")))
