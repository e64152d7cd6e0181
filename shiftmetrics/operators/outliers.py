"""Hours whose load is far from what the team usually has at that time of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.numbers import snap
from shiftmetrics.operators.observations import valid_rows
from shiftmetrics.operators.sql_parts import CURRENT, PARSED, with_ctes


def unusual_hours(parsed: DataFrame, factor: float = 6.0, least_spread: float = 1.0,
                  least_slots: int = 8) -> DataFrame:
    """Dated hours whose load is more than ``factor`` spreads away from the usual one.

    The usual load is the median over the team's hours with the same weekday and time, and
    the spread is the median distance from it, taken as ``least_spread`` at least. Medians
    are not moved by the very errors that are looked for. Groups of fewer than
    ``least_slots`` hours are left out. ``source_files`` names the uploads to check.

    A group has one value a week, so the calendar bounds what its medians are taken from.
    """
    slots = (valid_rows(parsed).where(F.col("own_date").isNotNull())
             .groupBy("team_id", F.col("own_date").alias("date"), F.col("slot_hour").alias("hour"))
             .agg(snap(F.sum("incidents")).alias("load"),
                  F.array_sort(F.collect_set("source_file")).alias("source_files")))
    group = Window.partitionBy("team_id", "weekday", "hour")
    distance = F.abs(F.col("load") - F.col("usual"))
    return (slots.withColumn("weekday", F.weekday("date"))
            .withColumn("usual", F.median("load").over(group))
            .withColumn("slots", F.count(F.lit(1)).over(group))
            .withColumn("spread", F.median(distance).over(group))
            .where((F.col("slots") >= least_slots)
                   & (snap(distance) > snap(factor * F.greatest(F.col("spread"), F.lit(least_spread)))))
            .select("team_id", "date", "hour", "load", "usual", "spread", "source_files"))


# Reference SQL (DuckDB, over the raw tables) restating what the job returns.
UNUSUAL_HOURS_SQL = with_ctes([CURRENT, PARSED, """
slot AS (
  SELECT team_id, own_date AS date, CAST(floor(hour_v) AS INTEGER) AS hour, round(sum(inc_v), 9) AS load,
         list_sort(list(DISTINCT source_file)) AS source_files
  FROM parsed WHERE reason IS NULL AND own_date IS NOT NULL GROUP BY ALL
)""", """
usual AS (
  SELECT team_id, isodow(date) AS wd, hour, median(load) AS usual, count(*) AS n FROM slot GROUP BY ALL
)""", """
far AS (
  SELECT s.*, u.usual, u.n, abs(s.load - u.usual) AS away, u.wd
  FROM slot s JOIN usual u ON s.team_id = u.team_id AND isodow(s.date) = u.wd AND s.hour = u.hour
)""", """
spread AS (SELECT team_id, wd, hour, median(away) AS spread FROM far GROUP BY ALL)"""], """
SELECT f.team_id, f.date, f.hour, f.load, f.usual, p.spread, f.source_files
FROM far f JOIN spread p ON f.team_id = p.team_id AND f.wd = p.wd AND f.hour = p.hour
WHERE f.n >= 8 AND round(f.away, 9) > round(6 * greatest(p.spread, 1), 9)""")
