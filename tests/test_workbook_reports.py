"""Workbooks analysed one by one, good and bad files together."""

from __future__ import annotations

import datetime as dt

from shiftmetrics.config import AnalysisOptions
from shiftmetrics.plans.workbook_reports import analyse_workbooks

from conftest import FIXED_DAY
from test_workbooks import HEAD, make_xlsx


def test_each_file_by_itself(spark, tmp_path):
    files = {
        "dated.xlsx": make_xlsx([HEAD, ["2025-02-01", 8, 30], ["2025-02-03", 8, 30], ["junk", 9, 8], ["", 25, 1]]),
        "undated.xlsx": make_xlsx([HEAD[1:], [0, 12], [8, 3]]),
        "header.xlsx": make_xlsx([HEAD]),
        "unusable.xlsx": make_xlsx([HEAD, ["2025-02-01", "x", 1]]),
        "other.xlsx": make_xlsx([["Date", "Tunti"], ["2025-02-01", 1]]),
        "notes.txt": b"not a workbook",
        "broken.xlsx": b"PK\x03\x04 cut off",
    }
    listing = spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in files.items()],
                                    "path string, length bigint, content binary")
    root = f"{tmp_path}/reports"
    found = analyse_workbooks(listing, root, AnalysisOptions(default_date=FIXED_DAY)).collect()
    none = (None,) * 6
    # on duty: 2 at midnight, 3 at 8:00, 4 at 9:00
    assert {r.path: tuple(r)[1:] for r in found} == {
        "dated.xlsx": ("ok", 4, 3, dt.date(2025, 2, 1), dt.date(2025, 2, 3), 7.33, 0.0, "day_only", [9]),
        "undated.xlsx": ("ok", 2, 2, None, None, 1.0, 6.0, "night_only", [8]),
        "header.xlsx": ("no_valid_rows", 0, 0, *none),
        "unusable.xlsx": ("no_valid_rows", 1, 0, *none),
        "other.xlsx": ("missing_column", None, None, *none),
        "notes.txt": ("not_xlsx", None, None, *none),
        "broken.xlsx": ("corrupt", None, None, *none),
    }
    daily = {(r.path, r.date) for r in spark.read.parquet(f"{root}/daily").collect()}
    assert daily == {("dated.xlsx", dt.date(2025, 2, 1)), ("dated.xlsx", dt.date(2025, 2, 3)),
                     ("undated.xlsx", FIXED_DAY)}
    assert spark.read.parquet(f"{root}/advice").count() == 4 and spark.read.parquet(f"{root}/hourly").count() == 4
