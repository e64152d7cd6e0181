"""Dates whose reported results changed through corrected uploads.

Every sheet row is looked at twice: as first delivered and as it stands now.
Both sets are summed per hour in one pass over the rows, so the comparison costs
hardly more than one set of daily results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.numbers import round2, snap
from shiftmetrics.operators import daily, observations
from shiftmetrics.operators.sql_parts import DAILY, UP_TO_MEASURED, r2, with_ctes

FIRST = "first"
CURRENT = "current"
FLAGS = ("is_first", "is_current")


def slots_by_version(flagged: DataFrame) -> DataFrame:
    """Hourly slots of the ``first`` and the ``current`` rows, told apart by ``version``.

    ``flagged`` holds parsed rows with ``is_first`` and ``is_current``. Most rows are both;
    they are summed once and only their sums are repeated.
    """
    versions = F.array_compact(F.array(F.when(F.col("is_first"), F.lit(FIRST)),
                                       F.when(F.col("is_current"), F.lit(CURRENT))))
    dated = flagged.where(F.col("own_date").isNotNull())
    return (observations.hour_slots(dated, by=FLAGS)
            .withColumn("version", F.explode(versions)).drop(*FLAGS))


def restated_days(measured: DataFrame) -> DataFrame:
    """Dates that only one version has, or whose total or met flags differ.

    ``measured`` holds the slots of both versions with staff and targets. Values of a version
    that lacks the date are NULL.
    """
    partials = daily.date_partials(measured, by=("version",))
    met = {b: daily.band_mean(f"{b}_sum", f"{b}_n") >= F.col(f"{b}_target") for b in ("day", "night")}
    results = partials.select("team_id", F.col("own_date").alias("date"), "version",
                              round2(snap("total_incidents")).alias("total"),
                              met["day"].alias("day_met"), met["night"].alias("night_met"))

    def value(version: str, name: str) -> Column:
        return F.max(F.when(F.col("version") == version, F.col(name))).alias(f"{version}_{name}")

    names = ("total", "day_met", "night_met")
    both = results.groupBy("team_id", "date").agg(*[value(v, n) for n in names for v in (FIRST, CURRENT)])
    same = [F.col(f"{FIRST}_{n}").eqNullSafe(F.col(f"{CURRENT}_{n}")) for n in names]
    return both.where(~(same[0] & same[1] & same[2]))


# Reference SQL (DuckDB, over the raw tables) restating what the job returns.
_DAYS = with_ctes(UP_TO_MEASURED + [DAILY], f"""
SELECT team_id, date, {r2('round(total_incidents, 9)')} AS total, day_target_met AS d, night_target_met AS n
FROM daily WHERE day_name <> 'Tuntematon'""")

RESTATED_DAYS_SQL = f"""
WITH c AS ({_DAYS}),
f AS ({_DAYS.replace('loaded_at DESC, row_id DESC', 'loaded_at, row_id')})
SELECT coalesce(f.team_id, c.team_id) AS team_id, coalesce(f.date, c.date) AS date,
       f.total AS first_total, c.total AS current_total, f.d AS first_day_met, c.d AS current_day_met,
       f.n AS first_night_met, c.n AS current_night_met
FROM f FULL JOIN c ON f.team_id = c.team_id AND f.date = c.date
WHERE f.total IS DISTINCT FROM c.total OR f.d IS DISTINCT FROM c.d OR f.n IS DISTINCT FROM c.n"""
