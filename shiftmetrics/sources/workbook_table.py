"""Uploaded workbooks as one table, whatever their headers.

``sheet_rows`` turns files into rows, in batch and in streams alike. Folders are opened
through Spark's ``binaryFile`` source (``read_uploads``, and ``upload_folder_stream`` of
``streaming.workbook_stream``), so every file system of the cluster works and the
checkpoint of a stream makes it read each file once.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.sources import workbooks
from shiftmetrics.sources.workbooks import DATE_1904_OFFSET, Workbook, WorkbookError, number_text

SHEET_SCHEMA = "source_file string, source_row int, names array<string>, cells array<string>"
FIRST_DAY = dt.datetime(1899, 12, 30)
FILE_NAMES = "*.xls*"


def cell_text(kind: str, value, offset: int) -> str:
    """A cell as text: dates as 2025-02-01 or 2025-02-01 13:00:00, numbers in shortest decimal form."""
    if kind == "text":
        return value
    if kind == "date":
        try:
            moment = FIRST_DAY + dt.timedelta(seconds=round((value + offset) * 86400))
            return moment.isoformat(" ").removesuffix(" 00:00:00")
        except (OverflowError, ValueError):  # no such date: shown as the number it is
            pass
    return number_text(value)


def sheet_table(content: bytes) -> list[tuple[int, list, list]]:
    """``(row number, header texts, cell texts)`` of a workbook's first sheet; none if it can't be read."""
    try:
        book = Workbook(content)
        offset = DATE_1904_OFFSET if book.date1904 else 0
        rows = {number: {i: cell_text(*cell, offset) for i, cell in cells.items()} for number, cells in book.rows()}
    except WorkbookError:
        return []
    except (ValueError, LookupError):  # a cell that breaks the format, such as a missing shared string
        return []
    width = max((i + 1 for cells in rows.values() for i in cells), default=0)
    names = [rows.get(1, {}).get(i) for i in range(width)]
    return [(number, names, [cells.get(i) for i in range(width)])
            for number, cells in rows.items() if number > 1 and cells]


def _read_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = [(path, *row) for row in sheet_table(bytes(content))]
            yield pd.DataFrame(rows, columns=["source_file", "source_row", "names", "cells"])


def sheet_rows(files: DataFrame) -> DataFrame:
    """Every row below the header of each file's first sheet, with the header's and its own texts.

    ``files`` has ``path`` and ``content`` and may be a stream. Row 1 is the header. ``names`` and
    ``cells`` run from column A to the last column with a value, so both are equally long; empty cells
    and errors are NULL, equal header texts stay equal. Unreadable files give no rows.
    """
    listing = files.select("path", "content")
    if not files.isStreaming:
        listing = workbooks.spread_over_tasks(listing)
    workbooks.ship_to_workers()
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return listing.mapInPandas(_read_sheets, SHEET_SCHEMA)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """All workbooks in a folder, as ``sheet_rows`` gives them."""
    return sheet_rows(spark.read.format("binaryFile").option("pathGlobFilter", FILE_NAMES).load(folder))
