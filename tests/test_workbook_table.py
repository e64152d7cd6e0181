"""Uploaded workbooks as one table. All workbooks here are made up for the test."""

from __future__ import annotations

import pathlib
import tempfile

from shiftmetrics.sources import workbook_table, workbooks
from shiftmetrics.sources.tables import read_table
from shiftmetrics.streaming.workbook_stream import upload_folder_stream
from test_workbooks import SERIAL, make_xlsx


def sheet(content):
    return workbook_table.sheet_table(content)


def test_any_header_and_every_kind_of_cell():
    rows = [["Day", None, "Day", 7], [SERIAL, "a ", ("error", "#N/A")], [], [SERIAL + 0.75, ("formula", ("1+2", 3.0)), 7.5, "", "far"]]
    names = ["Day", None, "Day", "7", None]
    assert sheet(make_xlsx(rows, date_style_col=0)) == [
        (2, names, ["2025-02-01", "a ", None, None, None]),
        (4, names, ["2025-02-01 18:00:00", "3", "7.5", None, "far"])]


def test_other_date_system_and_impossible_dates():
    old = make_xlsx([["d"], [SERIAL - 1462], [1e300]], date1904=True, date_style_col=0)
    assert [cells[0][:10] for _, _, cells in sheet(old)] == ["2025-02-01", "1000000000"]


def test_unreadable_files_and_sheets_without_rows():
    good = make_xlsx([["d"], ["x"]])
    for content in (b"", b"plain text", good[:60], make_xlsx([]), make_xlsx([["only", "header"]]),
                    make_xlsx([["d"], [("shared", 5)]])):
        assert sheet(content) == []


def test_same_rows_as_the_ingest(spark, data_dir):
    files = read_table(spark, f"{data_dir}/sf0.001", "workbook_files")
    counts = workbooks.ingest_workbooks(workbooks.decode_files(files)).collect()
    table = {(r.source_file, r.source_row): r for r in workbook_table.sheet_rows(files).collect()}
    assert counts
    for row in counts:
        found = table[row.source_file, row.source_row]
        assert len(found.names) == len(found.cells)
        assert found.cells[found.names.index(workbooks.HOUR_HEADING)] == row.hour_text


def test_finished_stream_equals_batch_read_across_restarts(spark):
    folder = pathlib.Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    uploads = folder / "uploads"
    uploads.mkdir()
    for run in range(2):
        for i in range(3):
            (uploads / f"{run}{i}.xlsx").write_bytes(make_xlsx([["n"], [run], [i]]))
        (uploads / f"{run}.xls").write_bytes(b"not a workbook")
        stream = workbook_table.sheet_rows(upload_folder_stream(spark, str(uploads), 2))
        (stream.writeStream.option("checkpointLocation", str(folder / "checkpoint")).trigger(availableNow=True)
         .format("parquet").start(str(folder / "table")).awaitTermination())
    streamed = sorted(map(tuple, spark.read.parquet(str(folder / "table")).collect()))
    assert len(streamed) == 12
    assert streamed == sorted(map(tuple, workbook_table.read_uploads(spark, str(uploads)).collect()))
