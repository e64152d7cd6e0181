"""All teams' hours on one clock: when is the whole organisation busiest for its staff?"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.numbers import round2, snap, trimmed

DEFAULT_ZONE = "Europe/Helsinki"


def team_zone_names(zones: DataFrame) -> DataFrame:
    """``(team_id, zone)`` for the teams whose time zone is a known IANA name, case included.

    A name must also be one that this Spark's Java can compute with.
    """
    name = trimmed("time_zone")
    usable = F.try_make_timestamp(*[F.lit(n) for n in (2000, 1, 1, 0, 0)], F.lit(0), F.col("zone"))
    return (zones.select("team_id", name.alias("zone"))
            .where(F.col("zone").isin(sorted(zoneinfo.available_timezones())) & usable.isNotNull()))


def common_clock_load(measured: DataFrame, zones: DataFrame, default_zone: str = DEFAULT_ZONE) -> DataFrame:
    """Incidents, staff on duty and load per worker of all teams per UTC hour.

    Slots start at a whole hour of the team's local time; a zone half an hour off falls in the
    UTC hour in which the slot starts. A local time that a clock change skips moves forward by
    the gap, and one that occurs twice means the first. A slot's staff counts once however many
    rows reported it.
    """
    local = F.col("own_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    start = F.col("utc_start")
    within = F.make_dt_interval(mins=F.minute(start), secs=F.second(start))
    slots = (measured.where(F.col("own_date").isNotNull())
             .join(team_zone_names(zones), "team_id", "left")
             .withColumn("utc_start", F.convert_timezone(F.coalesce("zone", F.lit(default_zone)),
                                                         F.lit("UTC"), local))
             .withColumn("utc_hour", start - within))
    # Per team first, so that teams are counted without keeping their rows apart.
    per_team = (slots.groupBy("utc_hour", "team_id")
                .agg(F.sum("incidents").alias("incidents"), F.sum("workers").alias("workers")))
    total, workers = F.col("incidents"), F.col("workers")
    return (per_team.groupBy("utc_hour")
            .agg(F.count(F.lit(1)).alias("teams"), F.sum("incidents").alias("incidents"),
                 F.sum("workers").alias("workers"))
            .withColumn("incidents_per_worker", F.when(workers > 0, round2(snap(total / workers)))))
