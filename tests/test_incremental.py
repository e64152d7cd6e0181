"""Stored results kept current by batches and streams equal a full run."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import FIXED_DAY, hourly_rows, inputs
from shiftmetrics.config import AnalysisOptions
from shiftmetrics.operators import observations
from shiftmetrics.operators.current_rows import current_hourly_rows
from shiftmetrics.plans import incremental, refresh, storage
from shiftmetrics.plans.analysis import TeamAnalysis
from shiftmetrics.sources import tables, workbooks
from shiftmetrics.sources.tables import load_inputs, read_table
from shiftmetrics.streaming import hourly_stream, workbook_stream
from shiftmetrics.testing import normalized_rows


def same_rows(a, b) -> bool:
    cols = a.columns
    return (normalized_rows([tuple(r) for r in a.collect()])
            == normalized_rows([tuple(r) for r in b.select(*cols).collect()]))


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return load_inputs(spark, f"{data_dir}/odd")


def fresh_state(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return incremental.HourlyState(spark, root, small.shift_rosters, small.teams)


def in_ranges(raw, parts):
    """The rows in consecutive ranges of load time."""
    days = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    ends = [days[len(days) * (i + 1) // parts - 1] for i in range(parts)]
    starts = [dt.datetime(1900, 1, 1)] + ends
    return [raw.where((F.col("loaded_at") > F.lit(lo)) & (F.col("loaded_at") <= F.lit(hi)))
            for lo, hi in zip(starts, ends)]


def assert_equals_full_run(state, inputs):
    full = TeamAnalysis(inputs)
    assert same_rows(full.daily, state.daily())
    assert same_rows(full.hourly, state.hourly())
    assert same_rows(observations.validation_counts(full.parsed), state.validation())
    assert same_rows(current_hourly_rows(inputs.hourly_counts), state.current())


def test_sums_are_made_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 10)
    rows = hourly_rows(spark, [("2025-01-01", str(i % 24), "3") for i in range(240)])
    sums = incremental.signed_sums(rows.withColumn("sign", F.lit(1)))
    assert sums.rdd.getNumPartitions() == 24
    assert sorted((r.hour, r.rows, r.incidents) for r in sums.collect()) == [(h, 10, 30) for h in range(24)]


def test_shared_slots_are_kept_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 10)
    rows = hourly_rows(spark, [("2025-01-01", str(i % 24), "3") for i in range(240)])
    analysis = TeamAnalysis(inputs(spark, rows)).persist_shared()
    try:
        assert analysis.measured.rdd.getNumPartitions() == 24
        assert analysis.measured.agg(F.sum("rows")).first()[0] == 240
    finally:
        analysis.unpersist_shared()


def test_batches_equal_a_full_run_and_replays_change_nothing(spark, small):
    state = fresh_state(spark, small)
    parts = in_ranges(small.hourly_counts, 3)
    state.apply(parts[0], 0)
    state.apply(parts[1], 1)
    state.apply(parts[1], 1)
    # A stop here, then a new process resumes after the latest stored load time.
    resumed = incremental.HourlyState(spark, state.root, small.shift_rosters, small.teams)
    incremental.run_in_batches(resumed, small.hourly_counts, batches=2)
    assert_equals_full_run(resumed, small)
    # Nothing new loaded: another run adds no batch.
    before = resumed.progress()
    assert before["batch"] == 3
    assert incremental.run_in_batches(resumed, small.hourly_counts).progress() == before


def test_batch_stopped_half_way_is_hidden_and_then_redone(spark, small, monkeypatch):
    state = fresh_state(spark, small)
    parts = in_ranges(small.hourly_counts, 2)
    state.apply(parts[0], 0)
    before = normalized_rows([tuple(r) for r in state.daily().collect()])
    write = storage.write_batch

    def stop_before_rows(rows, path, batch):
        if path.endswith("/rows"):
            raise InterruptedError
        write(rows, path, batch)

    monkeypatch.setattr(storage, "write_batch", stop_before_rows)
    with pytest.raises(InterruptedError):
        state.apply(parts[1], 1)
    monkeypatch.undo()
    assert normalized_rows([tuple(r) for r in state.daily().collect()]) == before
    incremental.run_in_batches(state, small.hourly_counts, batches=1)
    assert_equals_full_run(state, small)


def test_batch_reads_its_rows_once_and_counts_only_when_complete(spark, small, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    rows = hourly_rows(spark, [("2025-02-01", "8", "5"), ("2025-02-01", "9", "6"), ("2025-02-02", "8", "x")])
    state = fresh_state(spark, small)
    write = storage.write_batch

    def stop_before_files(rows, path, batch):
        if path.endswith("/files"):
            raise InterruptedError
        write(rows, path, batch)

    monkeypatch.setattr(storage, "write_batch", stop_before_files)
    with pytest.raises(InterruptedError):
        state.apply(rows.withColumn("incidents_text", counted("incidents_text")), 0)
    monkeypatch.undo()
    assert read.value == 3
    assert state.progress()["batch"] == -1
    state.apply(rows, 0)
    assert state.progress()["batch"] == 0 and state.current().count() == 3


def test_correction_stopped_before_its_last_table_is_hidden_and_then_redone(spark, small, monkeypatch):
    first = hourly_rows(spark, [("2025-02-01", "8", "5")])
    second = hourly_rows(spark, [dict(row_id=2, date_text="2025-02-01", hour_text="8", incidents_text="6")],
                         loaded_at=dt.datetime(2025, 3, 2))
    state = fresh_state(spark, small)
    state.apply(first, 0)
    write = storage.write_batch

    def stop_before_files(rows, path, batch):
        if path.endswith("/files"):
            raise InterruptedError
        write(rows, path, batch)

    monkeypatch.setattr(storage, "write_batch", stop_before_files)
    with pytest.raises(InterruptedError):
        state.apply(second, 1)
    monkeypatch.undo()
    assert [r.total_incidents for r in state.daily().collect()] == [5.0]
    assert [r.incidents_text for r in state.current().collect()] == ["5"]
    state.apply(second, 1)
    assert [r.total_incidents for r in state.daily().collect()] == [6.0]
    assert [r.incidents_text for r in state.current().collect()] == ["6"]


def test_correction_moves_and_removes_dates(spark):
    def upload(day, number, *rows):
        return hourly_rows(spark, [dict(row_id=number * 10 + i, date_text=d, hour_text=h, incidents_text=n)
                                   for i, (d, h, n) in enumerate(rows)], loaded_at=dt.datetime(2025, 3, day))

    first = upload(1, 1, ("2025-02-01", "8", "5.1"), ("2025-02-02", "8", "7"))
    # The only row of the second date is rejected now, then the first one loses its date as well.
    second = upload(2, 2, ("2025-02-01", "8", "6"), ("2025-02-02", "8", "x"))
    third = upload(3, 3, (None, "8", "6"), ("2025-02-02", "8", "x"))
    given = inputs(spark, first)
    state = incremental.HourlyState(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), given.shift_rosters,
                                    given.teams, AnalysisOptions(default_date=FIXED_DAY))
    dates = []
    for number, rows in enumerate((first, second, third)):
        state.apply(rows, number)
        dates.append(sorted((r.date, r.total_incidents) for r in state.daily().collect()))
    assert dates == [[(dt.date(2025, 2, 1), 5.1), (dt.date(2025, 2, 2), 7.0)], [(dt.date(2025, 2, 1), 6.0)],
                     [(FIXED_DAY, 6.0)]]


def uploads(spark, day, *files):
    """Two count rows for each workbook name, loaded on a day of March."""
    return hourly_rows(spark, [dict(row_id=day * 100 + i * 2 + n, source_file=file, source_row=2 + n, date_text="2025-02-01",
                                    hour_text="8", incidents_text=str(day)) for i, file in enumerate(files) for n in (0, 1)],
                       loaded_at=dt.datetime(2025, 3, day))


def test_versions_are_picked_only_in_workbooks_of_several_batches(spark, small, monkeypatch):
    state, compared = fresh_state(spark, small), []

    def noted(name):
        function = getattr(incremental, name)

        def note(rows, *others):
            compared.append((name, sorted(r.source_file for r in rows.select("source_file").distinct().collect())))
            return function(rows, *others)

        monkeypatch.setattr(incremental, name, note)

    noted("version_changes")
    noted("current_hourly_rows")
    parts = uploads(spark, 1, "a", "b"), uploads(spark, 2, "b", "c"), uploads(spark, 3, "d")
    for number, rows in enumerate(parts):
        state.apply(rows, number)
    assert same_rows(current_hourly_rows(parts[0].union(parts[1]).union(parts[2])), state.current())
    assert compared == [("version_changes", ["b"]), ("current_hourly_rows", ["b"])]


def test_rows_without_a_workbook_name_have_one_current_version(spark, small):
    state = fresh_state(spark, small)
    parts = uploads(spark, 1, None, "a"), uploads(spark, 2, None)
    for number, rows in enumerate(parts):
        state.apply(rows, number)
    assert sorted((r.source_file or "", r.row_id) for r in state.current().collect()) == [
        ("", 200), ("", 201), ("a", 102), ("a", 103)]


def test_hourly_profile_adds_up_dates_before_rows_are_moved(spark, small):
    state = fresh_state(spark, small)
    state.apply(hourly_rows(spark, [(f"2025-02-{d:02d}", "8", "5") for d in range(1, 21)]), 0)
    plan = state.hourly()._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION" not in plan
    assert [(r.hour, r.avg_incidents, r.days_count) for r in state.hourly().collect()] == [(8, 5.0, 20)]


def test_hourly_profile_takes_off_replaced_counts_of_any_size(spark, small):
    def counts(day, *texts):
        return hourly_rows(spark, [dict(row_id=day * 10 + i, date_text=f"2025-02-0{i + 1}", hour_text="8", incidents_text=n)
                                   for i, n in enumerate(texts)], loaded_at=dt.datetime(2025, 3, day))

    state, large = fresh_state(spark, small), "4" + "0" * 17
    # The counts are made up; the first is mistyped by far, then corrected, then rejected.
    parts = counts(1, "9" * 40, large, "6"), counts(2, "5", large, "7"), counts(3, "x", large, "8")
    means = []
    for number, rows in enumerate(parts):
        state.apply(rows, number)
        means.append([(r.avg_incidents, r.days_count) for r in state.hourly().collect()])
        assert means[-1] == [(r.avg_incidents, r.days_count) for r in TeamAnalysis(inputs(spark, rows)).hourly.collect()]
    assert [days for (_, days), in means] == [3, 3, 2]


def test_no_count_rows_give_empty_results(spark, small):
    empty = type(small)(small.hourly_counts.limit(0), small.shift_rosters, small.teams)
    state = incremental.run_in_batches(fresh_state(spark, small), empty.hourly_counts)
    full = TeamAnalysis(empty)
    for result, expected in ((state.daily(), full.daily), (state.hourly(), full.hourly),
                             (state.validation(), observations.validation_counts(full.parsed)),
                             (state.current(), empty.hourly_counts)):
        assert result.count() == 0
        assert dict(result.dtypes) == dict(expected.dtypes)
    incremental.run_in_batches(state, small.hourly_counts, batches=1)
    assert same_rows(TeamAnalysis(small).daily, state.daily())


def test_stream_with_restart_equals_a_full_run(spark, small):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = in_ranges(small.hourly_counts, 4)
    root = fresh_state(spark, small).root
    for run in ((0, 1), (2, 3)):
        for i in run:
            parts[i].coalesce(1).write.parquet(f"{landing}/part{i}")
        state = incremental.HourlyState(spark, root, small.shift_rosters, small.teams)
        stream = hourly_stream.hourly_counts_stream(spark, f"{landing}/*", "*.parquet", 1)
        hourly_stream.run_hourly_stream(stream, state, f"{root}/stream_checkpoint").awaitTermination()
    assert_equals_full_run(state, small)


def test_refresh_replaces_only_teams_in_the_run(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = small.hourly_counts
    everyone = TeamAnalysis(small)
    refresh.refresh_team_results(everyone, root)
    first_team = raw.agg(F.min("team_id")).first()[0]
    one = TeamAnalysis(type(small)(raw.where(F.col("team_id") == first_team),
                                   small.shift_rosters, small.teams))
    summary = refresh.refresh_team_results(one, root)
    assert [r.team_id for r in summary.collect()] == [first_team]
    assert same_rows(everyone.daily, refresh.stored_results(spark, root, "daily"))
    again = refresh.refresh_team_results(TeamAnalysis(small), root)
    assert again.count() == raw.select("team_id").distinct().count()
    assert same_rows(everyone.scorecard, refresh.stored_results(spark, root, "scorecard"))


def test_refresh_computes_shared_results_once(spark, monkeypatch):
    plans, write = [], storage.write_team_results

    def noted(results, teams, path, batch):
        plans.append(teams._jdf.queryExecution().optimizedPlan().toString())
        write(results, teams, path, batch)

    monkeypatch.setattr(storage, "write_team_results", noted)
    analysis = TeamAnalysis(inputs(spark, hourly_rows(spark, [("2025-02-01", "8", "5"), ("2025-02-01", "9", "x")])))
    kept, unpersist = [], analysis.unpersist_shared
    monkeypatch.setattr(analysis, "unpersist_shared", lambda: (
        kept.extend(df.is_cached for df in (analysis.hourly_sums, analysis.daily, analysis.scorecard)), unpersist()))
    summary = refresh.refresh_team_results(analysis, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert [(r.loaded_rows, r.valid_rows, r.total_days) for r in summary.collect()] == [(2, 1, 1)]
    assert len(plans) == len(refresh.RESULT_TABLES) and not any("Aggregate" in plan for plan in plans)
    assert kept == [True] * 3 and not analysis.daily.is_cached


def test_workbook_stream_ingests_each_file_once(spark, data_dir):
    listing = read_table(spark, f"{data_dir}/sf0.001", "workbook_files")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = listing.randomSplit([1.0, 1.0, 1.0], seed=7)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, part in enumerate(parts):
        part.write.parquet(f"{landing}/drop{i}")
        ingest = workbook_stream.WorkbookIngest(spark, root)
        stream = workbook_stream.upload_listing_stream(spark, f"{landing}/*", "*.parquet", 1)
        ingest.run(stream).awaitTermination()
    decoded = workbooks.decode_files(listing)
    assert same_rows(workbooks.ingest_workbooks(decoded), ingest.rows().drop("loaded_at"))
    assert same_rows(workbooks.workbook_errors(decoded), ingest.errors())
