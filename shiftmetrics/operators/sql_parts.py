"""Shared building blocks of the reference SQL that checks each job.

The reference queries restate the rules in DuckDB SQL over the raw tables
(``hourly_counts``, ``shift_rosters``, ``teams`` registered as views), in a
deliberately different formulation from the Spark jobs: a window picks the
current rows, staffing is a join against an hour grid, and the default date
is a join of per-team flags. The default date is the current date.
"""

from __future__ import annotations

WS = "' ' || chr(9) || chr(13) || chr(10)"
NUMERAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"
DEFAULT_DAY = "5.1::DOUBLE"
DEFAULT_NIGHT = "4.6::DOUBLE"
WEEKDAYS = "['Maanantai','Tiistai','Keskiviikko','Torstai','Perjantai','Lauantai','Sunnuntai']"
MONTHS = ("['Tammikuu','Helmikuu','Maaliskuu','Huhtikuu','Toukokuu','Kesäkuu','Heinäkuu',"
          "'Elokuu','Syyskuu','Lokakuu','Marraskuu','Joulukuu']")
SHORT_DAYS = "['Ma','Ti','Ke','To','Pe','La','Su']"


def r2(x: str) -> str:
    """Half-even two-decimal rounding of a DOUBLE, negative zero as zero."""
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


def snap(x: str) -> str:
    """A mean snapped to 9 decimals, as the jobs do before rounding or comparing."""
    return f"round({x}, 9)"


def r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10 + 0.0)"


def numeral(col: str) -> str:
    t = f"trim({col}, {WS})"
    return (f"(CASE WHEN regexp_full_match({t}, {NUMERAL}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def text_date(col: str) -> str:
    t = f"trim({col}, {WS})"
    return f"""(CASE
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')::DATE
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') THEN try_strptime({t}, '%d.%m.%Y')::DATE
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y')::DATE
    END)"""


def serial_date(col: str) -> str:
    return (f"(CASE WHEN {col} >= 1 AND {col} < 2958466 "
            f"THEN DATE '1899-12-30' + CAST(floor({col}) AS INTEGER) END)")


CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, source_file, source_row
                                 ORDER BY loaded_at DESC, row_id DESC) AS rn
    FROM hourly_counts) WHERE rn = 1
)"""

PARSED = f"""
parsed AS (
  SELECT *,
    CASE WHEN hour_v IS NULL THEN 'hour_not_number'
         WHEN hour_v < 0 OR hour_v > 23 THEN 'hour_out_of_range'
         WHEN inc_v IS NULL THEN 'count_not_number' END AS reason
  FROM (SELECT *, {numeral('hour_text')} AS hour_v, {numeral('incidents_text')} AS inc_v,
               CASE WHEN date_serial IS NOT NULL THEN {serial_date('date_serial')}
                    ELSE {text_date('date_text')} END AS own_date
        FROM cur)
)"""

STAFFING = f"""
shifts AS (
  SELECT team_id,
         TRY_CAST(regexp_extract(trim(starts), '^([0-9]{{1,2}})', 1) AS INTEGER) AS s,
         TRY_CAST(regexp_extract(trim(ends), '^([0-9]{{1,2}})', 1) AS INTEGER) AS e,
         coalesce(headcount, 0) AS hc
  FROM shift_rosters
),
ids AS (SELECT team_id FROM teams UNION SELECT team_id FROM shift_rosters),
staffing AS (
  SELECT i.team_id, CAST(h.range AS INTEGER) AS hour, CAST(coalesce(sum(sh.hc), 0) AS INTEGER) AS workers
  FROM ids i CROSS JOIN range(24) h
  LEFT JOIN shifts sh ON sh.team_id = i.team_id AND (
       (sh.s < sh.e AND h.range >= sh.s AND h.range < sh.e)
    OR (sh.s >= sh.e AND (h.range >= sh.s OR h.range < sh.e)))
  GROUP BY i.team_id, h.range
),
tgt AS (
  SELECT team_id, coalesce(day_target, {DEFAULT_DAY}) AS day_target,
         coalesce(night_target, {DEFAULT_NIGHT}) AS night_target, trim(site) AS site
  FROM teams
)"""

MEASURED = f"""
obs0 AS (
  SELECT p.row_id, p.team_id, p.source_file, p.source_row, p.hour_v AS hour, p.inc_v AS incidents,
         p.own_date, p.loaded_at, p.queue,
         coalesce(st.workers, 0) AS workers,
         CASE WHEN coalesce(st.workers, 0) > 0 THEN p.inc_v / st.workers END AS ipw,
         CASE WHEN p.hour_v >= 7 AND p.hour_v < 23 THEN 'day' ELSE 'night' END AS band,
         coalesce(t.day_target, {DEFAULT_DAY}) AS day_target,
         coalesce(t.night_target, {DEFAULT_NIGHT}) AS night_target,
         t.site
  FROM parsed p
  LEFT JOIN staffing st ON st.team_id = p.team_id AND st.hour = CAST(floor(p.hour_v) AS INTEGER)
  LEFT JOIN tgt t ON t.team_id = p.team_id
  WHERE p.reason IS NULL
),
flags AS (SELECT team_id, bool_or(own_date IS NOT NULL) AS has_date FROM obs0 GROUP BY team_id),
obs AS (
  SELECT o.*, f.has_date, CASE WHEN f.has_date THEN o.own_date ELSE current_date END AS obs_date
  FROM obs0 o JOIN flags f USING (team_id)
)"""

DAILY = f"""
daily0 AS (
  SELECT team_id, obs_date AS date, bool_or(has_date) AS has_date, sum(incidents) AS total_incidents,
         coalesce(round(avg(CASE WHEN band = 'day' THEN ipw END), 9), 0) AS dm,
         coalesce(round(avg(CASE WHEN band = 'night' THEN ipw END), 9), 0) AS nm,
         max(day_target) AS dt, max(night_target) AS nt
  FROM obs WHERE obs_date IS NOT NULL GROUP BY team_id, obs_date
),
daily AS (
  SELECT team_id, date,
         CASE WHEN has_date THEN {WEEKDAYS}[isodow(date)] ELSE 'Tuntematon' END AS day_name,
         CAST(CASE WHEN has_date THEN day(date) ELSE 1 END AS INTEGER) AS day,
         total_incidents, {r2('dm')} AS day_shift_avg, {r2('nm')} AS night_shift_avg,
         dm >= dt AS day_target_met, nm >= nt AS night_target_met, dm, nm, dt, nt
  FROM daily0
)"""

HOURLY = f"""
hourly0 AS (
  SELECT team_id, CAST(hour AS INTEGER) AS hour, round(avg(incidents), 9) AS m, max(workers) AS wc,
         count(*) AS n, max(day_target) AS dt, max(night_target) AS nt
  FROM obs0 WHERE hour = floor(hour) GROUP BY team_id, CAST(hour AS INTEGER)
),
hourly AS (
  SELECT team_id, hour, printf('%02d:00', hour) AS hour_str, {r2('m')} AS avg_incidents,
         CAST(wc AS INTEGER) AS worker_count,
         CASE WHEN wc > 0 THEN {r2('round(m / wc, 9)')} END AS incidents_per_worker, n AS days_count,
         m, dt, nt, CASE WHEN hour >= 7 AND hour < 23 THEN 'day' ELSE 'night' END AS band
  FROM hourly0
),
problems AS (
  SELECT team_id, band, hour, hour_str, incidents_per_worker,
         CASE WHEN band = 'day' THEN dt ELSE nt END AS target
  FROM hourly
  WHERE incidents_per_worker IS NOT NULL
    AND incidents_per_worker < CASE WHEN band = 'day' THEN dt ELSE nt END
)"""

SCORECARD = f"""
sc0 AS (
  SELECT team_id, coalesce(round(avg(CASE WHEN band = 'day' THEN ipw END), 9), 0) AS dm,
         coalesce(round(avg(CASE WHEN band = 'night' THEN ipw END), 9), 0) AS nm,
         max(day_target) AS dt, max(night_target) AS nt
  FROM obs0 GROUP BY team_id
),
scorecard AS (
  SELECT team_id, 'day' AS band, {r2('dm')} AS avg_per_worker, dt AS target, dm >= dt AS target_met,
         {r2('round(dm - dt, 9)')} AS gap FROM sc0
  UNION ALL
  SELECT team_id, 'night', {r2('nm')}, nt, nm >= nt, {r2('round(nm - nt, 9)')} FROM sc0
),
verdicts AS (
  SELECT team_id, CASE WHEN bool_or(band = 'day' AND target_met) AND bool_or(band = 'night' AND target_met)
                       THEN 'both'
                       WHEN bool_or(band = 'day' AND target_met) THEN 'day_only'
                       WHEN bool_or(band = 'night' AND target_met) THEN 'night_only'
                       ELSE 'neither' END AS verdict
  FROM scorecard GROUP BY team_id
)"""

UP_TO_MEASURED = [CURRENT, PARSED, STAFFING, MEASURED]


def with_ctes(parts, select: str) -> str:
    """A full statement: ``WITH`` the given parts, then ``select``."""
    return "WITH " + ",".join(parts) + "\n" + select.strip() + "\n"


def status(day_flag: str = "day_target_met", night_flag: str = "night_target_met") -> str:
    return (f"CASE WHEN {day_flag} AND {night_flag} THEN 'both' "
            f"WHEN {day_flag} <> {night_flag} THEN 'one' ELSE 'neither' END")
