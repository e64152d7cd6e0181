"""Incident storms: runs of hours with far more incidents than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.numbers import round2, snap


def incident_storms(measured: DataFrame, factor: float = 1.5, least_hours: int = 3) -> DataFrame:
    """Runs of at least ``least_hours`` overloaded hours of a team, also across midnight.

    ``measured`` holds incidents and workers per team, own date and hour; hours without a date are left
    out. An hour is overloaded if it has more than ``factor`` times the team's median at that weekday and
    hour, taken as 1 at least. A single calm or unreported hour does not end a storm. The columns of a
    storm cover its overloaded hours only; ``incidents_per_worker`` is NULL if nobody was on duty.

    Storms are session windows over a team's hours, of which the calendar bounds the number.
    """
    usual = F.median("load").over(Window.partitionBy("team_id", F.weekday("own_date"), "hour"))
    midnight = F.col("own_date").cast("timestamp_ntz")
    hours = (measured.where(F.col("own_date").isNotNull())
             .select("team_id", "own_date", "hour", snap("incidents").alias("load"), "workers")
             .withColumn("usual", usual)
             .where(snap("load") > snap(factor * F.greatest(F.col("usual"), F.lit(1.0))))
             .withColumn("at", midnight + F.make_dt_interval(hours=F.col("hour"))))
    # Hours start on the hour, so this gap joins those up to two hours apart.
    return (hours.groupBy("team_id", F.session_window("at", "150 minutes"))
            .agg(F.min("at").alias("starts_at"), (F.max("at") + F.expr("INTERVAL 1 HOUR")).alias("ends_at"),
                 F.count(F.lit(1)).alias("hours"), snap(F.sum("load")).alias("incidents"),
                 snap(F.sum(F.col("load") - F.col("usual"))).alias("excess"),
                 round2(snap(F.try_divide(F.sum("load"), F.sum("workers").cast("double")))).alias("incidents_per_worker"))
            .where(F.col("hours") >= least_hours).drop("session_window"))
