"""Staff on duty per hour, from each team's shift roster.

Rosters and teams are dimension tables: a few rows per team. They are folded
into one lookup row per team holding its two band targets and an array of 24
hourly head counts, so that attaching staff and targets is a single equi-join
on ``team_id`` followed by an array lookup. It is joined to counts already
summed per team, date and hour, of which the calendar bounds a team's number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.config import Targets
from shiftmetrics.functions.bands import clock_hour, covers_hour
from shiftmetrics.operators.sql_parts import STAFFING, with_ctes

HOURS = range(24)


def _shifts(rosters: DataFrame) -> DataFrame:
    return rosters.select(
        "team_id",
        clock_hour("starts").alias("start_hour"),
        clock_hour("ends").alias("end_hour"),
        F.coalesce(F.col("headcount"), F.lit(0)).alias("headcount"),
    )


def hourly_headcounts(rosters: DataFrame) -> DataFrame:
    """``(team_id, workers_by_hour ARRAY<INT>[24])`` for every team with roster rows.

    Every shift row counts, repeated rows included; a NULL head count counts 0.
    Minutes are ignored (19:15 acts as 19).
    """
    s = _shifts(rosters)
    per_hour = [
        F.coalesce(F.sum(F.when(covers_hour(F.col("start_hour"), F.col("end_hour"), F.lit(h)),
                                F.col("headcount"))), F.lit(0)).cast("int")
        for h in HOURS
    ]
    return s.groupBy("team_id").agg(F.array(*per_hour).alias("workers_by_hour"))


def team_lookup(rosters: DataFrame, teams: DataFrame, targets: Targets = Targets()) -> DataFrame:
    """One row per known team (in ``teams`` or in a roster): ``team_id,
    day_target, night_target, site, workers_by_hour``.

    A team's own targets apply when set, otherwise the defaults; a team with no
    roster has 0 workers in every hour. ``site`` is trimmed. Team ids are
    unique in both inputs, so one full outer join lists every team once.
    """
    own = teams.select("team_id", "day_target", "night_target",
                       F.btrim(F.col("site")).alias("site"))
    return (own.join(hourly_headcounts(rosters), "team_id", "full")
            .select(
                "team_id",
                F.coalesce(F.col("day_target"), F.lit(targets.day)).alias("day_target"),
                F.coalesce(F.col("night_target"), F.lit(targets.night)).alias("night_target"),
                "site",
                F.coalesce(F.col("workers_by_hour"),
                           F.array_repeat(F.lit(0), 24)).alias("workers_by_hour"),
            ))


def staffing_by_hour(rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Workers on duty for every known team and every hour 0..23."""
    return (team_lookup(rosters, teams)
            .select("team_id", F.posexplode("workers_by_hour").alias("hour", "workers"))
            .select("team_id", F.col("hour").cast("int").alias("hour"),
                    F.col("workers").cast("int").alias("workers")))


def roster_checks(rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Suspect shift rows with the first reason that applies.

    Reasons, in order: ``unknown_team``, ``headcount_missing``,
    ``headcount_zero``, ``all_day`` (start hour equals end hour, so the shift
    covers 24 hours) and ``repeated_shift`` (an earlier row by ``roster_id``
    repeats team, times, head count and label, the label compared trimmed and
    case-insensitively). The roster itself is not changed.
    """
    from pyspark.sql import Window

    label = F.lower(F.btrim(F.col("shift")))
    same = Window.partitionBy("team_id", "starts", "ends", "headcount", label).orderBy("roster_id")
    known = teams.select("team_id", F.lit(True).alias("known_team"))
    checked = (rosters
               .withColumn("copy_no", F.row_number().over(same))
               .join(known, "team_id", "left"))
    reason = (F.when(F.col("known_team").isNull(), F.lit("unknown_team"))
              .when(F.col("headcount").isNull(), F.lit("headcount_missing"))
              .when(F.col("headcount") == 0, F.lit("headcount_zero"))
              .when(clock_hour("starts") == clock_hour("ends"), F.lit("all_day"))
              .when(F.col("copy_no") > 1, F.lit("repeated_shift")))
    return (checked.select("roster_id", "team_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Reference SQL (DuckDB, over the raw tables) restating what the jobs return.
STAFFING_BY_HOUR_SQL = with_ctes([STAFFING], "SELECT team_id, hour, workers FROM staffing")

ROSTER_CHECKS_SQL = with_ctes([STAFFING], """
SELECT roster_id, team_id, reason FROM (
  SELECT r.roster_id, r.team_id, CASE
    WHEN t.team_id IS NULL THEN 'unknown_team'
    WHEN r.headcount IS NULL THEN 'headcount_missing'
    WHEN r.headcount = 0 THEN 'headcount_zero'
    WHEN TRY_CAST(regexp_extract(trim(r.starts), '^([0-9]{1,2})', 1) AS INTEGER)
       = TRY_CAST(regexp_extract(trim(r.ends), '^([0-9]{1,2})', 1) AS INTEGER) THEN 'all_day'
    WHEN EXISTS (
      SELECT 1 FROM shift_rosters q
      WHERE q.roster_id < r.roster_id AND q.team_id = r.team_id
        AND q.starts IS NOT DISTINCT FROM r.starts AND q.ends IS NOT DISTINCT FROM r.ends
        AND q.headcount IS NOT DISTINCT FROM r.headcount
        AND lower(trim(q.shift)) IS NOT DISTINCT FROM lower(trim(r.shift))) THEN 'repeated_shift'
    END AS reason
  FROM shift_rosters r LEFT JOIN teams t ON t.team_id = r.team_id)
WHERE reason IS NOT NULL""")
