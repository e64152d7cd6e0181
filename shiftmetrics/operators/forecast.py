"""Forecasting each team's incidents per hour for the coming days.

A seasonal profile: a team's hourly totals (all samples of a date and hour
summed, e.g. every queue of a contact centre) are smoothed exponentially per
weekday and hour, recent weeks counting most, and that profile is laid over the days
after its last reported date. Staff on duty come from the current roster, so
each forecast hour also shows the expected load per worker against the band
target, which is what staffing plans are checked against.

Everything works on hourly sums, of which the calendar bounds a team's number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.config import Targets
from shiftmetrics.functions.bands import band_of, band_target
from shiftmetrics.functions.numbers import round2, snap

#: How much of its weight a week keeps with every week that passes.
FADING = 0.88


def with_last_date(slots: DataFrame) -> DataFrame:
    """Dated slots with ``last_date``, the team's latest date.

    A date later than the team's latest upload is a typing error and is left
    out, so that it cannot move the forecast years ahead.
    """
    team = Window.partitionBy("team_id")
    return (slots.where(F.col("own_date").isNotNull())
            .withColumn("loaded", F.max("last_loaded_at").over(team))
            .where(F.col("own_date") <= F.to_date("loaded"))
            .withColumn("last_date", F.max("own_date").over(team)))


def faded(last_date: str, fading: float) -> Column:
    """Weight of a date: 1 in the week up to ``last_date``, and ``fading`` times less for every week before.

    A mean under these weights is what exponential smoothing from week to week arrives at, without
    having to go through the weeks in order.
    """
    return F.pow(F.lit(fading), F.floor(F.date_diff(last_date, "own_date") / 7))


def seasonal_profile(dated: DataFrame, history_weeks: int = 26, fading: float = FADING) -> DataFrame:
    """Smoothed incidents per team, weekday and hour over the weeks up to ``last_date``."""
    weight = faded("last_date", fading)
    return (dated.where(F.col("own_date") > F.date_sub("last_date", 7 * history_weeks))
            .groupBy("team_id", "last_date", F.weekday("own_date").alias("weekday"), "hour")
            .agg(snap(F.sum(weight * F.col("incidents")) / F.sum(weight)).alias("expected"),
                 F.count(F.lit(1)).alias("samples")))


def forecast_backtest(slots: DataFrame, held_days: int = 28, history_weeks: int = 26,
                      fading: float = FADING) -> DataFrame:
    """The forecast of each team's last ``held_days`` days from what was known before them.

    One row per held-out hour of every team that has a history: ``actual`` incidents, the ``forecast``
    of `seasonal_profile`, and as a ``baseline`` the plain mean of the eight weeks before at that weekday
    and hour. Where a team has no such hour in its history, both fall back on its hours at that time of
    day, and then on all of them.

    Sums are taken over a team's hourly slots, of which the calendar bounds the number.
    """
    split = F.date_sub("last_date", held_days)
    rows = (with_last_date(slots).withColumn("split", split)
            .withColumn("weekday", F.weekday("own_date"))
            .withColumn("known", F.col("own_date") <= F.col("split"))
            .withColumn("weight", F.when(F.col("known"), faded("split", fading))))
    used = F.col("known") & (F.col("own_date") > F.date_sub("split", 7 * history_weeks))
    recent = F.col("known") & (F.col("own_date") > F.date_sub("split", 56))

    def smoothed(condition: Column, *keys: str) -> Column:
        over = Window.partitionBy("team_id", *keys)
        weight = F.when(condition, F.col("weight"))
        return F.try_divide(F.sum(weight * F.col("incidents")).over(over), F.sum(weight).over(over))

    def plain(condition: Column, *keys: str) -> Column:
        return F.avg(F.when(condition, F.col("incidents"))).over(Window.partitionBy("team_id", *keys))

    known = F.col("known")
    return (rows
            .withColumn("forecast", snap(F.coalesce(smoothed(used, "hour", "weekday"), smoothed(known, "hour"), smoothed(known))))
            .withColumn("baseline", snap(F.coalesce(plain(recent, "hour", "weekday"), plain(known, "hour"), plain(known))))
            .where(~known & F.col("forecast").isNotNull())
            .select("team_id", F.col("own_date").alias("date"), "hour", snap("incidents").alias("actual"), "forecast", "baseline"))


def forecast_errors(tested: DataFrame) -> DataFrame:
    """Mean absolute error of forecast and baseline per team, from `forecast_backtest`."""
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
    return tested.groupBy("team_id").agg(F.count(F.lit(1)).alias("hours"), error("forecast"), error("baseline"))


def hourly_load_forecast(slots: DataFrame, lookup: DataFrame, horizon_days: int = 14,
                         history_weeks: int = 26, fading: float = FADING,
                         targets: Targets = Targets()) -> DataFrame:
    """Expected incidents per team, future date and hour.

    ``slots`` holds valid rows summed per team, own date and hour; those without
    a date are left out. The history is the ``history_weeks`` weeks up to each
    team's last date; hours a team never reported in that window get no
    forecast.
    """
    profile = seasonal_profile(with_last_date(slots), history_weeks, fading)
    # The first day after last_date that falls on the weekday, and every week from there.
    ahead = F.pmod(F.col("weekday") - F.weekday("last_date") - 1, F.lit(7)) + 1
    days = F.filter(F.transform(F.sequence(F.lit(0), F.lit(horizon_days), F.lit(7)),
                                lambda d: F.date_add("last_date", (ahead + d).cast("int"))),
                    lambda day: day <= F.date_add("last_date", horizon_days))
    joined = (profile.withColumn("forecast_date", F.explode(days))
              .join(lookup.select("team_id", "day_target", "night_target", "workers_by_hour"),
                    "team_id", "left")
              .withColumn("day_target", F.coalesce("day_target", F.lit(targets.day)))
              .withColumn("night_target", F.coalesce("night_target", F.lit(targets.night))))
    workers = F.coalesce(F.try_element_at("workers_by_hour", F.col("hour") + 1), F.lit(0)).cast("int")
    band = band_of("hour")
    target = band_target(band)
    per_worker = F.when(workers > 0, snap(F.col("expected") / workers))
    return joined.select(
        "team_id", "forecast_date", "hour", band.alias("band"),
        round2("expected").alias("expected_incidents"), "samples",
        workers.alias("worker_count"), round2(per_worker).alias("expected_per_worker"),
        target.alias("target"), (per_worker >= target).alias("meets_target"))
