"""Month calendars: Monday-first grids of whole weeks, and their status cells.

Grids are generated per (team, month) with ``sequence`` over dates, so the
work grows with the number of team-months and never leaves Spark. Each month
carries its daily figures by date, so a cell only ever shows its own date's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.dates import month_name, weekday_short
from shiftmetrics.operators.daily import status_expr
from shiftmetrics.operators.sql_parts import DAILY, MONTHS, SHORT_DAYS, UP_TO_MEASURED, status, with_ctes

GRID_COLUMNS = ("team_id", "year", "month", "month_name", "week_row", "weekday_idx",
                "weekday_short", "date", "day")
CALENDAR_COLUMNS = ("team_id", "year", "month", "week_row", "weekday_idx", "date", "day",
                    "total_incidents", "day_shift_avg", "night_shift_avg", "status")


def report_months(daily: DataFrame, months: str = "first") -> DataFrame:
    """``(team_id, month_start)``: the first date's month, or with ``"all"``
    every month from the first date's to the last date's, gaps included."""
    span = daily.groupBy("team_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    first = F.trunc("first", "month")
    if months == "first":
        return span.select("team_id", first.alias("month_start"))
    if months != "all":
        raise ValueError("months must be 'first' or 'all'")
    every = F.sequence(first, F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
    return span.select("team_id", F.explode(every).alias("month_start"))


def month_cells(months: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Grid cells for each ``month_start``: whole weeks from the week of the
    1st to the week of the last day. Padding cells have a NULL date and day 0.
    Columns of ``months`` named in ``keep`` are repeated on its cells."""
    m = F.col("month_start")
    last = F.last_day(m)
    first_cell = F.date_sub(m, F.weekday(m))
    last_cell = F.date_add(last, F.lit(6) - F.weekday(last))
    cells = months.select("team_id", "month_start", *keep,
                          F.posexplode(F.sequence(first_cell, last_cell)).alias("pos", "cell"))
    inside = F.trunc("cell", "month") == F.col("month_start")
    return cells.select(
        "team_id",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        month_name(F.month("month_start")).alias("month_name"),
        (F.col("pos") / 7).cast("int").alias("week_row"),
        (F.col("pos") % 7).cast("int").alias("weekday_idx"),
        weekday_short((F.col("pos") % 7).cast("int")).alias("weekday_short"),
        F.when(inside, F.col("cell")).alias("date"),
        F.when(inside, F.dayofmonth("cell")).otherwise(F.lit(0)).cast("int").alias("day"),
        *keep,
    )


def month_grid(daily: DataFrame) -> DataFrame:
    """Calendar grid of every month each team reported in."""
    return month_cells(report_months(daily, "all")).select(*GRID_COLUMNS)


def _months_with_figures(daily: DataFrame, months: str) -> DataFrame:
    """``report_months`` with ``figures``, each month's daily results by date.

    Daily rows are gathered per team and month, at most 31 of them; a month
    without any is made from the gap up to the team's next reported month.
    """
    month = F.trunc("date", "month").alias("reported")
    entry = F.struct("date", F.struct("total_incidents", "day_shift_avg", "night_shift_avg",
                                      status_expr().alias("status")))
    reported = (daily.groupBy("team_id", month)
                .agg(F.map_from_entries(F.collect_list(entry)).alias("figures")))
    team = Window.partitionBy("team_id").orderBy("reported")
    if months == "first":
        return (reported.withColumn("place", F.row_number().over(team)).where(F.col("place") == 1)
                .select("team_id", F.col("reported").alias("month_start"), "figures"))
    if months != "all":
        raise ValueError("months must be 'first' or 'all'")
    until = F.coalesce(F.add_months(F.lead("reported").over(team), -1), F.col("reported"))
    return (reported.withColumn("until", until)
            .select("team_id", "figures",
                    F.explode(F.sequence("reported", "until", F.expr("INTERVAL 1 MONTH"))).alias("month_start")))


def calendar_status(daily: DataFrame, months: str = "first") -> DataFrame:
    """Calendar cells with the figures and target status of their own date.

    ``status`` is ``padding`` outside the month, ``no_data`` for a month day
    without a daily row, else ``both``, ``one`` or ``neither``. By default only
    the report month (the first date's) is shown; ``months="all"`` shows each.
    """
    cells = month_cells(_months_with_figures(daily, months), ["figures"])
    shown = cells.withColumn("f", F.when(F.col("date").isNotNull(),
                                         F.try_element_at("figures", F.col("date"))))
    status = (F.when(F.col("date").isNull(), F.lit("padding"))
              .otherwise(F.coalesce("f.status", F.lit("no_data"))))
    return shown.select(*CALENDAR_COLUMNS[:-4], "f.total_incidents", "f.day_shift_avg",
                        "f.night_shift_avg", status.alias("status"))


# Reference SQL (DuckDB, over the raw tables) restating what the jobs return.
def _grid_parts(months: str) -> list[str]:
    if months == "first":
        pick = "SELECT team_id, CAST(date_trunc('month', min(date)) AS DATE) AS month_start FROM daily GROUP BY team_id"
    else:
        pick = """
  SELECT team_id, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 MONTH))
                       AS DATE) AS month_start
  FROM (SELECT team_id, date_trunc('month', min(date)) AS f, date_trunc('month', max(date)) AS l
        FROM daily GROUP BY team_id)"""
    return UP_TO_MEASURED + [DAILY, f"""
months AS ({pick}),
bounds AS (
  SELECT team_id, month_start, month_start - CAST(isodow(month_start) - 1 AS INTEGER) AS gs,
         last_day(month_start) + CAST(7 - isodow(last_day(month_start)) AS INTEGER) AS ge
  FROM months
),
grid AS (
  SELECT team_id, CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
         {MONTHS}[month(month_start)] AS month_name,
         CAST(pos // 7 AS INTEGER) AS week_row, CAST(pos % 7 AS INTEGER) AS weekday_idx,
         {SHORT_DAYS}[pos % 7 + 1] AS weekday_short,
         CASE WHEN month(gs + pos) = month(month_start) THEN gs + pos END AS date,
         CAST(CASE WHEN month(gs + pos) = month(month_start) THEN day(gs + pos) ELSE 0 END AS INTEGER) AS day
  FROM (SELECT *, CAST(unnest(range(0, ge - gs + 1)) AS INTEGER) AS pos FROM bounds)
)"""]


MONTH_GRID_SQL = with_ctes(_grid_parts("all"), f"SELECT {', '.join(GRID_COLUMNS)} FROM grid")

_CALENDAR_SELECT = f"""
SELECT g.team_id, g.year, g.month, g.week_row, g.weekday_idx, g.date, g.day,
       d.total_incidents, d.day_shift_avg, d.night_shift_avg,
       CASE WHEN g.date IS NULL THEN 'padding' WHEN d.date IS NULL THEN 'no_data'
            ELSE {status('d.day_target_met', 'd.night_target_met')} END AS status
FROM grid g LEFT JOIN daily d ON d.team_id = g.team_id AND d.date = g.date"""

CALENDAR_STATUS_SQL = with_ctes(_grid_parts("first"), _CALENDAR_SELECT)
CALENDAR_ALL_MONTHS_SQL = with_ctes(_grid_parts("all"), _CALENDAR_SELECT)
