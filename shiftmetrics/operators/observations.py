"""Cleaning current rows into observations.

Validity and a row's own date depend on the row alone, so they are plain
column expressions. Staff on duty and band depend only on the team and the
whole hour, so valid rows are first summed per (team, own date, hour of day).
These *slots* are combined map-side, spread even a very large team over its
dates and hours, and are bounded per team by the calendar; the per-team staffing
and targets are joined to them rather than to the rows.

A team none of whose valid rows has a usable date gets one default date on
every row. That, too, is decided on the slots: the NULL date forms one group.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics import config
from shiftmetrics.config import Targets
from shiftmetrics.functions.bands import band_of
from shiftmetrics.functions.dates import date_kind, iso_text, weekday_name, with_own_date
from shiftmetrics.functions.numbers import with_numeral
from shiftmetrics.operators.sql_parts import (
    CURRENT, PARSED, UP_TO_MEASURED, WEEKDAYS, WS, with_ctes,
)

HOUR_NOT_NUMBER = "hour_not_number"
HOUR_OUT_OF_RANGE = "hour_out_of_range"
COUNT_NOT_NUMBER = "count_not_number"

# Columns ``parse_rows`` adds.
PARSED_COLUMNS = ("hour", "incidents", "reject_reason", "own_date")



def default_date_column(default_date: _dt.date | None) -> Column:
    """The fallback date as a column: a fixed date, or today."""
    return F.lit(default_date) if default_date is not None else F.current_date()


def parse_rows(current: DataFrame) -> DataFrame:
    """Adds ``hour``, ``incidents``, ``reject_reason`` and ``own_date``.

    A numeral is trimmed text: optional sign, digits, optional fraction. The
    hour must lie in [0, 23] (7.5 is valid; 23.5 and 24 are not); the count
    must be a finite numeral (negatives and fractions are valid). The first
    failing check names the reason; valid rows have a NULL reason.
    """
    parsed = with_numeral(with_numeral(current, "hour_text", "hour"), "incidents_text", "incidents")
    hour, incidents = F.col("hour"), F.col("incidents")
    reason = (F.when(hour.isNull(), F.lit(HOUR_NOT_NUMBER))
              .when((hour < 0) | (hour > 23), F.lit(HOUR_OUT_OF_RANGE))
              .when(incidents.isNull(), F.lit(COUNT_NOT_NUMBER)))
    return with_own_date(parsed.withColumn("reject_reason", reason))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Rows that pass validation, with ``slot_hour``, the whole hour they fall in."""
    return (parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")
            .withColumn("slot_hour", F.floor("hour").cast("int")))


def hour_slots(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Valid rows summed per (team, own date, hour of day, ``by`` columns).

    ``hour`` is the whole hour; 7.5 falls in slot 7. ``whole_incidents`` and
    ``whole_rows`` cover only rows whose hour is exactly whole, which is what
    hourly profiles use.
    """
    whole = F.col("hour") == F.floor("hour")
    return (valid_rows(parsed)
            .groupBy("team_id", "own_date", "slot_hour", *by)
            .agg(F.sum("incidents").alias("incidents"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(whole, F.col("incidents"))).alias("whole_incidents"),
                 F.count_if(whole).alias("whole_rows"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .withColumnRenamed("slot_hour", "hour"))


def measure(slots: DataFrame, lookup: DataFrame, targets: Targets = Targets()) -> DataFrame:
    """Slots with staff on duty, summed load per worker, band and team targets.

    ``workers`` sums the head counts of the team's shifts covering the hour; a
    team without a roster has 0. All rows of a slot share its staff, so the sum
    of their loads per worker is ``load_sum`` = incidents / workers, over
    ``load_rows`` rows; with nobody on duty these are NULL and 0. Teams absent
    from the lookup get the default targets. No default date is applied here.
    """
    workers = F.coalesce(F.try_element_at("workers_by_hour", F.col("hour") + 1), F.lit(0))
    staffed = F.col("workers") > 0
    return (slots.join(lookup, "team_id", "left")
            .withColumn("workers", workers.cast("int"))
            .withColumn("load_sum", F.when(staffed, F.col("incidents") / F.col("workers")))
            .withColumn("load_rows", F.when(staffed, F.col("rows")).otherwise(F.lit(0)))
            .withColumn("band", band_of("hour"))
            .withColumn("day_target", F.coalesce(F.col("day_target"), F.lit(targets.day)))
            .withColumn("night_target", F.coalesce(F.col("night_target"), F.lit(targets.night)))
            .drop("workers_by_hour"))


def staffed_rows(parsed: DataFrame, measured: DataFrame) -> DataFrame:
    """Valid rows one by one, with ``workers``, ``incidents_per_worker``, ``band``
    and ``has_date`` (whether any valid row of the team has a date of its own).

    Both sides meet on team and hour, at most 24 rows per team on the small
    side. No later step needs the rows grouped by team, so adaptive execution
    can broadcast that side or split a very large team.
    """
    dated = F.max(F.col("dated").cast("int")).over(Window.partitionBy("team_id")) == 1
    hours = (measured.groupBy("team_id", F.col("hour").alias("slot_hour"))
             .agg(F.max("workers").alias("workers"),
                  F.bool_or(F.col("own_date").isNotNull()).alias("dated"))
             .select("team_id", "slot_hour", "workers", dated.alias("has_date")))
    return (valid_rows(parsed).join(hours, ["team_id", "slot_hour"]).drop("slot_hour")
            .withColumn("incidents_per_worker",
                        F.when(F.col("workers") > 0, F.col("incidents") / F.col("workers")))
            .withColumn("band", band_of("hour")))


def with_default_dates(rows: DataFrame, default_date: _dt.date | None) -> DataFrame:
    """Row-level date labels: ``obs_date, date_str, day_name, day``.

    Teams with dated rows keep each row's own date (undated rows get NULLs and
    ``Tuntematon``); teams with none get the default date on every row, with
    ``day_name`` ``Tuntematon`` and ``day`` 1.
    """
    fallback = default_date_column(default_date)
    has = F.col("has_date")
    return (rows
            .withColumn("obs_date", F.when(has, F.col("own_date")).otherwise(fallback))
            .withColumn("date_str", iso_text("obs_date"))
            .withColumn("day_name", F.when(has, weekday_name("own_date"))
                        .otherwise(F.lit(config.UNKNOWN_DAY_NAME)))
            .withColumn("day", F.when(has, F.dayofmonth("own_date")).otherwise(F.lit(1)))
            .drop("has_date"))


def resolve_group_dates(groups: DataFrame, default_date: _dt.date | None,
                        date_col: str = "own_date") -> DataFrame:
    """Apply the default-date rule to rows already grouped by team and own date.

    ``groups`` has one or more rows per (team, own date, …), the NULL own date
    being one group. For a team with any dated group, its NULL group is
    dropped (undated rows form no date); for a team with none, the NULL group
    takes the default date. Adds ``date``, ``dated`` (the date is the row's
    own) and removes ``date_col``. The window spans one team's groups, which
    the calendar bounds.
    """
    team = Window.partitionBy("team_id")
    has = F.max(F.col(date_col).isNotNull().cast("int")).over(team) == 1
    fallback = default_date_column(default_date)
    return (groups.withColumn("_has", has)
            .where(F.col(date_col).isNotNull() | ~F.col("_has"))
            .withColumn("date", F.coalesce(F.col(date_col), fallback))
            .withColumn("dated", F.col("_has"))
            .drop("_has", date_col))


def observations(measured_dated: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """The observations table: one row per valid current row."""
    return measured_dated.select(
        "row_id", "team_id", "source_file", "source_row",
        "hour", "incidents", "workers", "incidents_per_worker", "band",
        "obs_date", "date_str", "day_name", F.col("day").cast("int").alias("day"),
        *passthrough,
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Current rows that fail validation, with the first reason, for correction."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("row_id", "team_id", "source_file", "source_row", "hour_text",
                    "incidents_text", F.col("reject_reason").alias("reason")))


def validation_counts(parsed: DataFrame) -> DataFrame:
    """Per team: current rows loaded, kept, rejected, and kept without an own date.

    ``undated_rows`` counts valid rows whose own date is unusable even when the
    team falls back to the default date.
    """
    valid = F.col("reject_reason").isNull()
    return (parsed.groupBy("team_id")
            .agg(F.count(F.lit(1)).alias("loaded_rows"),
                 F.count_if(valid).alias("valid_rows"),
                 F.count_if(~valid).alias("rejected_rows"),
                 F.count_if(valid & F.col("own_date").isNull()).alias("undated_rows")))


def file_coverage(parsed: DataFrame) -> DataFrame:
    """Per uploaded workbook: rows, valid rows, own-date span, last load time."""
    valid = F.col("reject_reason").isNull()
    dated = F.when(valid, F.col("own_date"))
    return (parsed.groupBy("team_id", "source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(valid).alias("valid_rows"),
                 F.min(dated).alias("first_date"),
                 F.max(dated).alias("last_date"),
                 F.max("loaded_at").alias("last_loaded_at")))


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Per team and own date: how many days after the date its rows were loaded.

    ``lag_days`` of a row is the calendar days from its date to the date part
    of ``loaded_at`` (negative when loaded ahead); ``late_rows`` have a lag
    above one day. Only rows with a date of their own count.
    """
    rows = (parsed.where(F.col("reject_reason").isNull() & F.col("own_date").isNotNull())
            .withColumn("lag_days", F.datediff(F.to_date("loaded_at"), F.col("own_date"))))
    return (rows.groupBy("team_id", F.col("own_date").alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("lag_days").cast("int").alias("min_lag_days"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.count_if(F.col("lag_days") > 1).alias("late_rows")))


def date_format_mix(current: DataFrame) -> DataFrame:
    """Per team and date layout, how many current rows were written that way."""
    return (current.groupBy("team_id", date_kind("date_serial", "date_text").alias("kind"))
            .agg(F.count(F.lit(1)).alias("rows")))


def uncovered_hours(measured: DataFrame) -> DataFrame:
    """Hours with observations but nobody on duty, where load per worker is undefined."""
    return (measured.where(F.col("workers") == 0)
            .groupBy("team_id", "hour")
            .agg(F.sum("rows").alias("observations"), F.sum("incidents").alias("incidents")))


def repeated_samples(slots: DataFrame, default_date: _dt.date | None) -> DataFrame:
    """Team-date-hours reported by two or more observations (separate samples)."""
    # The default date may merge no groups: a team without dates has only the
    # NULL group per hour, so each (team, date, hour) stays one row.
    return (resolve_group_dates(slots, default_date).where(F.col("rows") >= 2)
            .select("team_id", F.col("date").alias("obs_date"), "hour",
                    F.col("rows").alias("samples"), F.col("incidents").alias("total_incidents")))


# Reference SQL (DuckDB, over the raw tables) restating what the jobs return.
PREPARE_OBSERVATIONS_SQL = with_ctes(UP_TO_MEASURED, f"""
SELECT row_id, team_id, source_file, source_row, hour, incidents, workers,
       ipw AS incidents_per_worker, band, obs_date, strftime(obs_date, '%Y-%m-%d') AS date_str,
       CASE WHEN has_date THEN coalesce({WEEKDAYS}[isodow(own_date)], 'Tuntematon')
            ELSE 'Tuntematon' END AS day_name,
       CAST(CASE WHEN has_date THEN day(own_date) ELSE 1 END AS INTEGER) AS day
FROM obs""")

REJECTED_ROWS_SQL = with_ctes([CURRENT, PARSED], """
SELECT row_id, team_id, source_file, source_row, hour_text, incidents_text, reason
FROM parsed WHERE reason IS NOT NULL""")

VALIDATION_COUNTS_SQL = with_ctes([CURRENT, PARSED], """
SELECT team_id, count(*) AS loaded_rows,
       count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
       count(*) FILTER (WHERE reason IS NULL AND own_date IS NULL) AS undated_rows
FROM parsed GROUP BY team_id""")

FILE_COVERAGE_SQL = with_ctes([CURRENT, PARSED], """
SELECT team_id, source_file, count(*) AS rows,
       count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
       min(own_date) FILTER (WHERE reason IS NULL) AS first_date,
       max(own_date) FILTER (WHERE reason IS NULL) AS last_date,
       max(loaded_at) AS last_loaded_at
FROM parsed GROUP BY team_id, source_file""")

LATE_ARRIVALS_SQL = with_ctes([CURRENT, PARSED], """
SELECT team_id, own_date AS obs_date, count(*) AS rows,
       CAST(min(lag) AS INTEGER) AS min_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag > 1) AS late_rows
FROM (SELECT *, CAST(loaded_at AS DATE) - own_date AS lag FROM parsed
      WHERE reason IS NULL AND own_date IS NOT NULL)
GROUP BY team_id, own_date""")

DATE_FORMAT_MIX_SQL = with_ctes([CURRENT], f"""
SELECT team_id, kind, count(*) AS rows FROM (
  SELECT team_id, CASE
    WHEN date_serial IS NOT NULL THEN
      CASE WHEN date_serial >= 1 AND date_serial < 2958466 THEN 'valid_serial' ELSE 'bad_serial' END
    WHEN date_text IS NULL THEN 'missing'
    WHEN regexp_full_match(trim(date_text, {WS}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         AND try_strptime(trim(date_text, {WS}), '%Y-%m-%d') IS NOT NULL THEN 'iso_date'
    WHEN regexp_full_match(trim(date_text, {WS}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         AND try_strptime(trim(date_text, {WS}), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_datetime'
    WHEN regexp_full_match(trim(date_text, {WS}), '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
         AND try_strptime(trim(date_text, {WS}), '%d.%m.%Y') IS NOT NULL THEN 'dotted'
    WHEN regexp_full_match(trim(date_text, {WS}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         AND try_strptime(trim(date_text, {WS}), '%m/%d/%Y') IS NOT NULL THEN 'slashed'
    ELSE 'unparsed' END AS kind
  FROM cur)
GROUP BY team_id, kind""")

UNCOVERED_HOURS_SQL = with_ctes(UP_TO_MEASURED, """
SELECT team_id, CAST(floor(hour) AS INTEGER) AS hour, count(*) AS observations, sum(incidents) AS incidents
FROM obs0 WHERE workers = 0 GROUP BY team_id, CAST(floor(hour) AS INTEGER)""")

REPEATED_SAMPLES_SQL = with_ctes(UP_TO_MEASURED, """
SELECT team_id, obs_date, CAST(floor(hour) AS INTEGER) AS hour, count(*) AS samples,
       sum(incidents) AS total_incidents
FROM obs WHERE obs_date IS NOT NULL
GROUP BY team_id, obs_date, CAST(floor(hour) AS INTEGER) HAVING count(*) >= 2""")
