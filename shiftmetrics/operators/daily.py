"""Per-date results: daily band means, flags, and what is derived from them.

The hourly slots of every team are reduced to one *date partial* per (team,
own date): total incidents, sum and count of each band's load per worker, a
bitmask of the hours seen, and the team's targets. Every per-date job reads
these partials, whose size per team the calendar bounds.

A band mean is the mean of per-row ratios (not a ratio of sums), 0 when the
band has no rows; the met flags test the unrounded means, the shown averages
are rounded half-to-even to two decimals.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics import config
from shiftmetrics.functions.bands import DAY, NIGHT
from shiftmetrics.functions.dates import weekday_name
from shiftmetrics.functions.numbers import fixed2, percent, round2, snap
from shiftmetrics.operators.observations import resolve_group_dates
from shiftmetrics.operators.sql_parts import DAILY, UP_TO_MEASURED, r1, r2, status, with_ctes

DAILY_COLUMNS = ("team_id", "date", "day_name", "day", "total_incidents", "day_shift_avg",
                 "night_shift_avg", "day_target_met", "night_target_met")

MET_MARK = "✅"
MISSED_MARK = "❌"


def band_sums(band: str) -> list[Column]:
    """Sum and number of loads per worker in a band, as ``<band>_sum`` and ``<band>_n``."""
    inside = F.col("band") == F.lit(band)
    return [F.sum(F.when(inside, F.col("load_sum"))).alias(f"{band}_sum"),
            F.sum(F.when(inside, F.col("load_rows")).otherwise(F.lit(0))).alias(f"{band}_n")]


def date_partials(measured: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (team, own date, ``by`` columns), the NULL own date forming its own group."""
    return (measured.groupBy("team_id", "own_date", *by)
            .agg(F.sum("incidents").alias("total_incidents"),
                 *band_sums(DAY), *band_sums(NIGHT),
                 F.sum("rows").alias("rows"),
                 F.bit_or(F.expr("shiftleft(1L, hour)")).alias("hour_mask"),
                 F.max("day_target").alias("day_target"),
                 F.max("night_target").alias("night_target")))


def dated_partials(partials: DataFrame, default_date: _dt.date | None) -> DataFrame:
    """Partials with the default-date rule applied: adds ``date`` and ``dated``."""
    return resolve_group_dates(partials, default_date)


def band_mean(sum_col: str, n_col: str) -> Column:
    """A band's mean load per worker; 0 for an empty band."""
    return F.when(F.col(n_col) > 0, snap(F.col(sum_col) / F.col(n_col))).otherwise(F.lit(0.0))


def daily_full(dated: DataFrame) -> DataFrame:
    """Daily rows with unrounded means and targets kept for later steps."""
    day_mean = band_mean("day_sum", "day_n")
    night_mean = band_mean("night_sum", "night_n")
    return dated.select(
        "team_id", "date",
        F.when(F.col("dated"), weekday_name("date"))
        .otherwise(F.lit(config.UNKNOWN_DAY_NAME)).alias("day_name"),
        F.when(F.col("dated"), F.dayofmonth("date")).otherwise(F.lit(1)).cast("int").alias("day"),
        "total_incidents",
        round2(day_mean).alias("day_shift_avg"),
        round2(night_mean).alias("night_shift_avg"),
        (day_mean >= F.col("day_target")).alias("day_target_met"),
        (night_mean >= F.col("night_target")).alias("night_target_met"),
        day_mean.alias("day_mean"), night_mean.alias("night_mean"),
        "day_target", "night_target", "hour_mask", "rows",
    )


def daily_stats(full: DataFrame) -> DataFrame:
    """Per team and date: total, rounded band means, and a met flag per band."""
    return full.select(*DAILY_COLUMNS)


def status_expr() -> Column:
    both = F.col("day_target_met") & F.col("night_target_met")
    one = F.col("day_target_met") != F.col("night_target_met")
    return F.when(both, F.lit("both")).when(one, F.lit("one")).otherwise(F.lit("neither"))


def day_status(daily: DataFrame) -> DataFrame:
    """Each date as ``both``, ``one`` or ``neither`` band target met."""
    return daily.select("team_id", "date", status_expr().alias("status"))


def status_counts(daily: DataFrame) -> DataFrame:
    """Per team, the number of dates with each status; they sum to its dates."""
    s = status_expr()
    return (daily.groupBy("team_id")
            .agg(F.count_if(s == "both").alias("both_days"),
                 F.count_if(s == "one").alias("one_days"),
                 F.count_if(s == "neither").alias("neither_days")))


def target_attainment(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per team (and ``by`` columns) and band: dates met, all dates, percentage.

    Every date counts, not only one month; pass ``by`` to split further.
    """
    keys = ["team_id", *by]
    agg = (daily.groupBy(*keys)
           .agg(F.count_if(F.col("day_target_met")).alias("day_met"),
                F.count_if(F.col("night_target_met")).alias("night_met"),
                F.count(F.lit(1)).alias("total_days")))
    rows = F.explode(F.array(
        F.struct(F.lit(DAY).alias("band"), F.col("day_met").alias("days_met")),
        F.struct(F.lit(NIGHT).alias("band"), F.col("night_met").alias("days_met")),
    ))
    return (agg.select(*keys, "total_days", rows.alias("r"))
            .select(*keys, "r.band", "r.days_met", "total_days",
                    percent(F.col("r.days_met"), F.col("total_days")).alias("pct_met")))


def monthly_attainment(daily: DataFrame) -> DataFrame:
    """Target attainment per team, calendar month and band."""
    months = daily.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    return target_attainment(months, by=["year", "month"])


def date_span(daily: DataFrame) -> DataFrame:
    """First and last date per team, and the report month (the first date's)."""
    return (daily.groupBy("team_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .select("team_id", "first_date", "last_date",
                    F.year("first_date").alias("report_year"),
                    F.month("first_date").alias("report_month")))


def _extreme_day(daily: DataFrame, largest: bool) -> DataFrame:
    total = F.col("total_incidents")
    rank = F.struct((-total if largest else total), F.col("date"))
    pick = F.min_by(F.struct("date", "day", "day_name", "total_incidents"), rank)
    return daily.groupBy("team_id").agg(pick.alias("d")).select("team_id", "d.*")


def busiest_day(daily: DataFrame) -> DataFrame:
    """Per team, the date with the largest total; ties go to the earliest date."""
    return _extreme_day(daily, largest=True)


def quietest_day(daily: DataFrame) -> DataFrame:
    """Per team, the date with the smallest total; ties go to the earliest date.

    Undated rows never form a date, so no phantom all-zero date can win.
    """
    return _extreme_day(daily, largest=False)


def daily_trend(full: DataFrame) -> DataFrame:
    """Two rows per date: each band's rounded mean beside its target."""
    rows = F.explode(F.array(
        F.struct(F.lit(DAY).alias("band"), F.col("day_shift_avg").alias("value"),
                 F.col("day_target").alias("target")),
        F.struct(F.lit(NIGHT).alias("band"), F.col("night_shift_avg").alias("value"),
                 F.col("night_target").alias("target")),
    ))
    return full.select("team_id", "date", rows.alias("r")).select("team_id", "date", "r.*")


def _result_text(avg: str, met: str) -> Column:
    mark = F.when(F.col(met), F.lit(MET_MARK)).otherwise(F.lit(MISSED_MARK))
    return F.concat_ws(" ", fixed2(avg), mark)


def daily_report(daily: DataFrame, headings: dict[str, str] | None = None) -> DataFrame:
    """The daily table as displayed: ``6.50 ✅`` / ``0.00 ❌`` per band.

    The mark follows the unrounded flag, so ``5.10 ❌`` is possible. Pass
    ``headings`` (e.g. ``config.DAILY_HEADINGS_FI``) to rename columns for display.
    """
    report = daily.select("team_id", "date", "day_name", "total_incidents",
                          _result_text("day_shift_avg", "day_target_met").alias("day_result"),
                          _result_text("night_shift_avg", "night_target_met").alias("night_result"))
    if headings:
        report = report.withColumnsRenamed({c: headings[c] for c in report.columns if c in headings})
    return report


def missing_hours(full: DataFrame) -> DataFrame:
    """Per team and date, the hours of day with no observation, ascending."""
    missing = F.expr("filter(sequence(0, 23), h -> (shiftright(hour_mask, h) & 1L) = 0L)")
    return full.select("team_id", "date", F.size(missing).cast("int").alias("missing_count"),
                       missing.alias("missing"))


def monthly_scorecard(dated: DataFrame) -> DataFrame:
    """Per team, calendar month and band: mean load per worker against target."""
    agg = (dated.groupBy("team_id", F.year("date").alias("year"), F.month("date").alias("month"))
           .agg(F.sum("day_sum").alias("day_sum"), F.sum("day_n").alias("day_n"),
                F.sum("night_sum").alias("night_sum"), F.sum("night_n").alias("night_n"),
                F.max("day_target").alias("day_target"), F.max("night_target").alias("night_target")))
    from shiftmetrics.operators.scorecard import band_rows

    return band_rows(agg, ["team_id", "year", "month"],
                     band_mean("day_sum", "day_n"), band_mean("night_sum", "night_n"))


def approx_daily_total_quantiles(daily: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per calendar month over all teams: exact day count and approximate
    median, 90th and 99th percentile of daily totals (mergeable sketches, so
    no month's values are gathered in one place)."""
    q = F.percentile_approx("total_incidents", [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
            .select("year", "month", "days", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# Reference SQL (DuckDB, over the raw tables) restating what the jobs return.
_DAILY_PARTS = UP_TO_MEASURED + [DAILY]

DAILY_STATS_SQL = with_ctes(_DAILY_PARTS, f"SELECT {', '.join(DAILY_COLUMNS)} FROM daily")

DAY_STATUS_SQL = with_ctes(_DAILY_PARTS, f"SELECT team_id, date, {status()} AS status FROM daily")

STATUS_COUNTS_SQL = with_ctes(_DAILY_PARTS, f"""
SELECT team_id, count(*) FILTER (WHERE s = 'both') AS both_days,
       count(*) FILTER (WHERE s = 'one') AS one_days,
       count(*) FILTER (WHERE s = 'neither') AS neither_days
FROM (SELECT team_id, {status()} AS s FROM daily) GROUP BY team_id""")

_ATTAIN = """
SELECT {keys}, 'day' AS band, count(*) FILTER (WHERE day_target_met) AS days_met, count(*) AS total_days,
       {pct_day} AS pct_met
FROM daily GROUP BY {keys}
UNION ALL
SELECT {keys}, 'night', count(*) FILTER (WHERE night_target_met), count(*), {pct_night}
FROM daily GROUP BY {keys}"""


def _pct_sql(flag: str) -> str:
    return r1(f"100.0::DOUBLE * count(*) FILTER (WHERE {flag}) / count(*)")


def _attain_sql(keys: str) -> str:
    return _ATTAIN.format(keys=keys, pct_day=_pct_sql("day_target_met"),
                          pct_night=_pct_sql("night_target_met"))


TARGET_ATTAINMENT_SQL = with_ctes(_DAILY_PARTS, _attain_sql("team_id"))

MONTHLY_ATTAINMENT_SQL = with_ctes(
    _DAILY_PARTS,
    "SELECT team_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, band, days_met, "
    "total_days, pct_met FROM (" + _attain_sql("team_id, year(date) AS year, month(date) AS month")
    .replace("GROUP BY team_id, year(date) AS year, month(date) AS month",
             "GROUP BY team_id, year(date), month(date)") + ")")

DATE_SPAN_SQL = with_ctes(_DAILY_PARTS, """
SELECT team_id, min(date) AS first_date, max(date) AS last_date,
       CAST(year(min(date)) AS INTEGER) AS report_year, CAST(month(min(date)) AS INTEGER) AS report_month
FROM daily GROUP BY team_id""")

_EXTREME = """
SELECT team_id, date, day, day_name, total_incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY total_incidents {direction}, date) AS k
  FROM daily) WHERE k = 1"""

BUSIEST_DAY_SQL = with_ctes(_DAILY_PARTS, _EXTREME.format(direction="DESC"))
QUIETEST_DAY_SQL = with_ctes(_DAILY_PARTS, _EXTREME.format(direction="ASC"))

DAILY_TREND_SQL = with_ctes(_DAILY_PARTS, """
SELECT team_id, date, 'day' AS band, day_shift_avg AS value, dt AS target FROM daily
UNION ALL
SELECT team_id, date, 'night', night_shift_avg, nt FROM daily""")

DAILY_REPORT_SQL = with_ctes(_DAILY_PARTS, """
SELECT team_id, date, day_name, total_incidents,
       printf('%.2f', day_shift_avg) || ' ' || CASE WHEN day_target_met THEN '✅' ELSE '❌' END AS day_result,
       printf('%.2f', night_shift_avg) || ' ' || CASE WHEN night_target_met THEN '✅' ELSE '❌' END
         AS night_result
FROM daily""")

MISSING_HOURS_SQL = with_ctes(_DAILY_PARTS + ["""
seen AS (SELECT DISTINCT team_id, obs_date, CAST(floor(hour) AS INTEGER) AS h FROM obs
         WHERE obs_date IS NOT NULL)"""], """
SELECT d.team_id, d.date, CAST(count(*) FILTER (WHERE s.h IS NULL) AS INTEGER) AS missing_count,
       coalesce(list(CAST(g.range AS INTEGER) ORDER BY g.range) FILTER (WHERE s.h IS NULL),
                []::INTEGER[]) AS missing
FROM daily d CROSS JOIN range(24) g
LEFT JOIN seen s ON s.team_id = d.team_id AND s.obs_date = d.date AND s.h = g.range
GROUP BY d.team_id, d.date""")

MONTHLY_SCORECARD_SQL = with_ctes(UP_TO_MEASURED + [f"""
m0 AS (
  SELECT team_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         coalesce(round(avg(CASE WHEN band = 'day' THEN ipw END), 9), 0) AS dm,
         coalesce(round(avg(CASE WHEN band = 'night' THEN ipw END), 9), 0) AS nm,
         max(day_target) AS dt, max(night_target) AS nt
  FROM obs WHERE obs_date IS NOT NULL GROUP BY ALL
)"""], f"""
SELECT team_id, year, month, 'day' AS band, {r2('dm')} AS avg_per_worker, dt AS target,
       dm >= dt AS target_met, {r2('round(dm - dt, 9)')} AS gap FROM m0
UNION ALL
SELECT team_id, year, month, 'night', {r2('nm')}, nt, nm >= nt, {r2('round(nm - nt, 9)')} FROM m0""")
