"""One odd cell, column or stop affects only its own row, and nothing is lost."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import TEAM, hourly_rows
from pyspark.sql import functions as F

from shiftmetrics.functions.dates import with_own_date
from shiftmetrics.operators.current_rows import CURRENT_ROW_COLUMNS, current_hourly_rows
from shiftmetrics.operators.hourly import headcount_for_target
from shiftmetrics.plans import incremental, storage
from shiftmetrics.plans.analysis import TeamAnalysis
from shiftmetrics.sources.tables import Inputs, load_inputs
from shiftmetrics.sources.workbooks import number_text
from shiftmetrics.streaming import hourly_stream


def test_date_before_a_line_separator_is_no_date(spark):
    rows = [("2025-02-03\u2028", None), ("2025-02-03", None)]
    found = with_own_date(spark.createDataFrame(rows, "date_text string, date_serial double")).collect()
    assert [r.own_date for r in found] == [None, dt.date(2025, 2, 3)]


def test_huge_mean_and_zero_target_give_null_for_their_row_only(spark):
    rows = [(1, 8, 10.2, 1, 5.1, 4.6), (2, 8, 99999999999999.0, 1, 5.1, 4.6), (3, 8, 10.2, 1, 0.0, 4.6)]
    hours = spark.createDataFrame(rows, "team_id long, hour int, mean_incidents double, worker_count int, day_target double, night_target double")
    assert {r.team_id: (r.max_workers, r.change) for r in headcount_for_target(hours).collect()} == {1: (2, 1), 2: (None, None), 3: (None, None)}


@pytest.mark.parametrize("value, text", [(1e-05, "0.00001"), (1e16, "10000000000000000"), (7.5, "7.5"), (3.0, "3"), (-2.5e-7, "-0.00000025")])
def test_numbers_have_no_exponent(value, text):
    assert number_text(value) == text


def test_counts_without_date_columns_use_the_default_date(spark, data_dir):
    tables = load_inputs(spark, f"{data_dir}/sf0.001")
    counts = hourly_rows(spark, [(None, "8", "10"), (None, "9", "4")]).drop("date_text", "date_serial")
    days = TeamAnalysis(Inputs(counts, tables.shift_rosters, tables.teams)).daily.collect()
    assert [(r.team_id, r.total_incidents) for r in days] == [(TEAM, 14.0)]


def test_a_batch_stopped_half_way_loses_no_rows(spark, data_dir, monkeypatch):
    tables = load_inputs(spark, f"{data_dir}/sf0.001")
    at = lambda day: dt.datetime(2025, 3, day)
    first = [dict(source_row=i, row_id=i, hour_text="8", incidents_text=str(i), loaded_at=at(i)) for i in range(1, 5)]
    later = [dict(r, source_row=r["source_row"] + 10, row_id=r["row_id"] + 10, loaded_at=at(r["row_id"] + 10)) for r in first]
    state = incremental.HourlyState(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), tables.shift_rosters, tables.teams)

    write = storage.write_batch

    def stop(rows, path, number):
        if path.endswith("/files"):
            raise KeyboardInterrupt
        write(rows, path, number)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_batch", stop)
        incremental.run_in_batches(state, hourly_rows(spark, first), batches=2)
    raw = hourly_rows(spark, first + later)
    again = incremental.run_in_batches(incremental.HourlyState(spark, state.root, tables.shift_rosters, tables.teams), raw, batches=3)
    want = current_hourly_rows(raw).select(*CURRENT_ROW_COLUMNS)
    assert sorted(map(str, again.current().select(*CURRENT_ROW_COLUMNS).collect())) == sorted(map(str, want.collect()))


def test_streams_read_tables_stored_as_folders(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = hourly_rows(spark, [("2025-02-03", str(h), "5") for h in range(10)])
    rows.repartition(3).write.parquet(f"{folder}/hourly_counts.parquet")
    stream = hourly_stream.hourly_counts_stream(spark, folder)
    query = stream.writeStream.format("memory").queryName("folder_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_rows").agg(F.count("*")).first()[0] == 10
