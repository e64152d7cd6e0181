"""Ready-made jobs: each reads a folder of Parquet tables and returns one result.

Every function takes ``(spark, folder)``, where ``folder`` holds
``hourly_counts``, ``shift_rosters``, ``teams`` (and ``workbook_files``) as
``<name>.parquet``, and returns a lazy DataFrame. The underlying operators
take DataFrames, for callers whose inputs live elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.operators import calendar, current_rows, daily, forecast, hourly, observations, scorecard
from shiftmetrics.operators import common_clock, level_shifts, outliers, roster_changes, roster_plan
from shiftmetrics.operators import load_drivers as drivers
from shiftmetrics.operators import staffing, storms
from shiftmetrics.plans import incremental, refresh, storage, workbook_reports
from shiftmetrics.plans.analysis import TeamAnalysis
from shiftmetrics.plans.incremental import HourlyState
from shiftmetrics.sources import profile, workbook_table, workbooks
from shiftmetrics.sources.tables import (HOURLY_COUNTS, ROSTER_PERIODS, TEAM_ZONES, WORKBOOK_FILES,
                                         load_inputs, read_table)
from shiftmetrics.streaming import hourly_stream, workbook_stream
from shiftmetrics.streaming import overdue_uploads as overdue


def _analysis(spark: SparkSession, folder: str, passthrough=()) -> TeamAnalysis:
    return TeamAnalysis(load_inputs(spark, folder), passthrough=passthrough)


# -- raw rows -------------------------------------------------------------

def current_hourly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The one current version of every spreadsheet row."""
    return current_rows.current_hourly_rows(read_table(spark, folder, HOURLY_COUNTS))


def reupload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows delivered in several versions, and whether the count changed."""
    return current_rows.reupload_changes(read_table(spark, folder, HOURLY_COUNTS))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the raw count table with type, row count and non-NULL count."""
    return profile.table_profile(read_table(spark, folder, HOURLY_COUNTS))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's first ten raw rows, as an upload preview shows them."""
    raw = read_table(spark, folder, HOURLY_COUNTS)
    return profile.preview_rows(current_rows.current_rows(raw, profile.PREVIEW_COLUMNS))


def date_format_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, how its current rows' dates were written."""
    raw = read_table(spark, folder, HOURLY_COUNTS)
    return observations.date_format_mix(current_rows.current_rows(raw, ("date_serial", "date_text")))


# -- rosters ----------------------------------------------------------------

def staffing_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Workers on duty in every hour for every team."""
    i = load_inputs(spark, folder)
    return staffing.staffing_by_hour(i.shift_rosters, i.teams)


def roster_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Suspect shift rows with their first problem."""
    i = load_inputs(spark, folder)
    return staffing.roster_checks(i.shift_rosters, i.teams)


# -- cleaning ---------------------------------------------------------------

def prepare_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations: parsed numbers, staff, load per worker, band and date labels."""
    return _analysis(spark, folder).observations


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows failing validation, with the first reason."""
    return observations.rejected_rows(_analysis(spark, folder).parsed)


def validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: loaded, valid, rejected and undated current rows."""
    return observations.validation_counts(_analysis(spark, folder).parsed)


def file_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook: rows, valid rows, dates covered and last load time."""
    return observations.file_coverage(_analysis(spark, folder).parsed)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and date: how long after the date its rows were loaded."""
    return observations.late_arrivals(_analysis(spark, folder).parsed)


def uncovered_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with reported incidents and nobody on duty."""
    return observations.uncovered_hours(_analysis(spark, folder).measured)


def repeated_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Team-date-hours reported by more than one observation."""
    a = _analysis(spark, folder)
    return observations.repeated_samples(a.slots, a.options.default_date)


def restated_days(spark: SparkSession, folder: str) -> DataFrame:
    """Team-dates whose reported results changed through corrected uploads."""
    return _analysis(spark, folder).restated_days


def unusual_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose load is far from the team's usual one at that weekday and time."""
    return outliers.unusual_hours(_analysis(spark, folder).parsed)


def incident_storms(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of overloaded hours per team, also across midnight."""
    return storms.incident_storms(_analysis(spark, folder).measured)


# -- hourly -----------------------------------------------------------------

def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and whole hour: mean incidents, staff, load per worker, samples."""
    return _analysis(spark, folder).hourly


def queue_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly profile per team and queue."""
    a = _analysis(spark, folder, passthrough=("queue",))
    slots = observations.hour_slots(a.parsed, by=("queue",))
    measured = observations.measure(slots, a.lookup, a.options.targets)
    return hourly.hourly_profile(hourly.hourly_aggregate(measured, by=("queue",)), by=("queue",))


def hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table in hour order under its display headings."""
    return hourly.hourly_report(_analysis(spark, folder).hourly_agg)


def problem_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose rounded load per worker is below the band target."""
    return _analysis(spark, folder).problem_hours


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Staffing advice per team and band."""
    return _analysis(spark, folder).recommendations


def headcount_for_target(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and hour: most workers meeting the target, against those on duty."""
    return hourly.headcount_for_target(_analysis(spark, folder).hourly_agg)


def problem_hour_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """For each hour of day, the share of teams for which it is a problem hour."""
    return hourly.problem_hour_frequency(_analysis(spark, folder).hourly_agg)


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly metrics in long format for charting."""
    return hourly.hourly_series(_analysis(spark, folder).hourly_agg)


# -- daily ------------------------------------------------------------------

def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and date: total, band means and whether each target was met."""
    return _analysis(spark, folder).daily


def day_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's dates classified by targets met."""
    return daily.day_status(_analysis(spark, folder).daily)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, dates with both, one or neither target met."""
    return daily.status_counts(_analysis(spark, folder).daily)


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and band: dates met out of all dates."""
    return daily.target_attainment(_analysis(spark, folder).daily)


def monthly_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, month and band: dates met out of reported dates."""
    return daily.monthly_attainment(_analysis(spark, folder).daily)


def date_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: first and last date and the report month."""
    return daily.date_span(_analysis(spark, folder).daily)


def busiest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, the date with the most incidents."""
    return daily.busiest_day(_analysis(spark, folder).daily)


def quietest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, the date with the fewest incidents."""
    return daily.quietest_day(_analysis(spark, folder).daily)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, date and band: rounded mean beside its target."""
    return daily.daily_trend(_analysis(spark, folder).daily_full)


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table as displayed, with met and missed marks."""
    return daily.daily_report(_analysis(spark, folder).daily)


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and date, the hours without any observation."""
    return daily.missing_hours(_analysis(spark, folder).daily_full)


def approx_daily_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per month over all teams: approximate quantiles of daily totals."""
    return daily.approx_daily_total_quantiles(_analysis(spark, folder).daily)


def monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, month and band: mean load per worker against target."""
    return daily.monthly_scorecard(_analysis(spark, folder).date_partials)


# -- scorecards -------------------------------------------------------------

def shift_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and band over all observations: mean, target, met and gap."""
    return _analysis(spark, folder).scorecard


def overall_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per team from its two band means."""
    return _analysis(spark, folder).verdicts


def verdict_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Teams under each overall verdict."""
    return scorecard.verdict_distribution(_analysis(spark, folder).verdicts)


def site_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Mean load per worker by band for each site."""
    return scorecard.site_scorecard(_analysis(spark, folder).measured)


def approx_load_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and band: approximate median and 90th percentile of load."""
    return scorecard.approx_load_quantiles(_analysis(spark, folder).staffed_rows)


def common_clock_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and staff of all teams per UTC hour."""
    return common_clock.common_clock_load(_analysis(spark, folder).measured,
                                          read_table(spark, folder, TEAM_ZONES))


def roster_change_results(spark: SparkSession, folder: str) -> DataFrame:
    """Load per worker before and after each staffing change."""
    return roster_changes.roster_change_results(_analysis(spark, folder).slots,
                                                read_table(spark, folder, ROSTER_PERIODS))


def _staffed_slots(spark: SparkSession, folder: str) -> DataFrame:
    return roster_changes.staffed_slots(_analysis(spark, folder).slots, read_table(spark, folder, ROSTER_PERIODS))


def load_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The levels of each team's load per worker, and the dates on which it changed for good."""
    return level_shifts.load_level_shifts(_staffed_slots(spark, folder))


def load_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of staffing, weekday and month on the incidents per hour, over all teams."""
    return drivers.load_drivers(_staffed_slots(spark, folder))


# -- calendars --------------------------------------------------------------

def month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar grid of every month each team reported in."""
    return calendar.month_grid(_analysis(spark, folder).daily)


def calendar_status(spark: SparkSession, folder: str) -> DataFrame:
    """The report-month calendar per team with status per cell."""
    return _analysis(spark, folder).calendar


def calendar_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Status calendars for every month each team reported in."""
    return calendar.calendar_status(_analysis(spark, folder).daily, "all")


# -- workbooks --------------------------------------------------------------

def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows decoded from every readable uploaded workbook."""
    return workbooks.ingest_workbooks(workbooks.decode_files(read_table(spark, folder, WORKBOOK_FILES)))


def workbook_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded files that cannot be decoded, with the reason."""
    files = read_table(spark, folder, WORKBOOK_FILES)
    return workbooks.workbook_errors(workbooks.decode_files(files, errors_only=True))


def workbook_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every uploaded workbook, whatever its header."""
    return workbook_table.sheet_rows(read_table(spark, folder, WORKBOOK_FILES))


def workbook_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded workbook analysed by itself; stores its tables in a new folder for each run."""
    root = f"{storage.state_folder(spark, 'workbook_reports', folder)}/{uuid.uuid4().hex}"
    return workbook_reports.analyse_workbooks(read_table(spark, folder, WORKBOOK_FILES), root)


# -- stored, incrementally maintained results --------------------------------

def _hourly_state(spark: SparkSession, folder: str, job: str) -> HourlyState:
    i = load_inputs(spark, folder)
    return HourlyState(spark, storage.state_folder(spark, job, folder), i.shift_rosters, i.teams)


def _batched_state(spark: SparkSession, folder: str) -> HourlyState:
    return incremental.run_in_batches(_hourly_state(spark, folder, "hourly_state"),
                                      read_table(spark, folder, HOURLY_COUNTS))


def merge_hourly_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows, kept up to date with the count rows in loaded_at batches."""
    return _batched_state(spark, folder).current()


def daily_stats_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily table, kept current batch by batch as rows load."""
    return _batched_state(spark, folder).daily()


def _streamed_state(spark: SparkSession, folder: str) -> HourlyState:
    state = _hourly_state(spark, folder, "hourly_stream")
    stream = hourly_stream.hourly_counts_stream(spark, folder)
    hourly_stream.run_hourly_stream(stream, state, f"{state.root}/stream_checkpoint").awaitTermination()
    return state


def stream_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily results maintained from the count rows as a stream."""
    return _streamed_state(spark, folder).daily()


def stream_validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-team loaded, valid, rejected and undated counts maintained from a stream."""
    return _streamed_state(spark, folder).validation()


def stream_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-team hourly profile maintained from a stream of count rows."""
    return _streamed_state(spark, folder).hourly()


def overdue_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for teams whose usual upload failed to arrive, raised over the count rows as a stream."""
    root = storage.state_folder(spark, "overdue_uploads", folder)
    overdue.run_overdue_uploads(hourly_stream.hourly_counts_stream(spark, folder), root).awaitTermination()
    return spark.read.schema(overdue.ALERT_SCHEMA).parquet(f"{root}/alerts")


def team_results_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store every result table for all teams; one summary row per team."""
    root = storage.state_folder(spark, "team_results", folder)
    return refresh.refresh_team_results(_analysis(spark, folder), root)


def ingest_workbooks_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Decode upload listings as they arrive, each file exactly once."""
    ingest = workbook_stream.WorkbookIngest(
        spark, storage.state_folder(spark, "workbook_ingest", folder))
    ingest.run(workbook_stream.upload_listing_stream(spark, folder)).awaitTermination()
    return ingest.rows()


def hourly_load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected incidents and load per worker per team, date and hour, next two weeks."""
    a = _analysis(spark, folder)
    return forecast.hourly_load_forecast(a.slots_by_team, a.lookup, targets=a.options.targets)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast of each team's last four weeks from the time before, beside a plain average.

    Each team's mean absolute errors are written next to the stored result, as ``errors``.
    """
    root = f"{storage.state_folder(spark, 'forecast_backtest', folder)}/{uuid.uuid4().hex}"
    forecast.forecast_backtest(_analysis(spark, folder).slots_by_team).write.parquet(f"{root}/hours")
    tested = spark.read.parquet(f"{root}/hours")
    forecast.forecast_errors(tested).write.parquet(f"{root}/errors")
    return tested


def roster_optimization(spark: SparkSession, folder: str) -> DataFrame:
    """Leanest shift head counts per team that keep loaded hours staffed within target."""
    a = _analysis(spark, folder)
    return roster_plan.roster_plan(a.inputs.shift_rosters, a.hourly_agg)
