"""What each staffing change did to a team's load per worker.

Rosters with validity dates are turned into a timeline per team: every row adds its head
count on its first day and takes it away after its last, and running sums give the staff of
each hour from one change to the next. Work is linear in roster rows, whatever the length of
the periods. Observations take the latest change before them from one ordered pass per team
over hourly sums, of which the calendar bounds a team's number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.bands import band_of, clock_hour, covers_hour
from shiftmetrics.functions.numbers import round2, snap

HOURS = range(24)
ALWAYS = "0001-01-01"  # stands for a validity that is open at its start


def staffing_timeline(periods: DataFrame) -> DataFrame:
    """``(team_id, since, workers)``: the 24 head counts in force from ``since`` on.

    Days on which the numbers stay the same are left out, and so is a start with nobody.
    """
    starts, ends = clock_hour("starts"), clock_hour("ends")
    heads = F.coalesce("headcount", F.lit(0))
    first = F.coalesce("valid_from", F.lit(ALWAYS).cast("date"))
    per_hour = [F.when(covers_hour(starts, ends, F.lit(h)), heads).otherwise(F.lit(0)) for h in HOURS]
    rows = (periods.where(F.col("valid_to").isNull() | (first <= F.col("valid_to")))
            .select("team_id", first.alias("first"), F.date_add("valid_to", 1).alias("after"),
                    *[n.alias(f"h{h}") for h, n in zip(HOURS, per_hour)]))
    changes = (rows.select("team_id", F.col("first").alias("since"), *[f"h{h}" for h in HOURS])
               .unionByName(rows.where(F.col("after").isNotNull())
                            .select("team_id", F.col("after").alias("since"),
                                    *[(-F.col(f"h{h}")).alias(f"h{h}") for h in HOURS]))
               .groupBy("team_id", "since").agg(*[F.sum(f"h{h}").alias(f"h{h}") for h in HOURS]))
    in_order = Window.partitionBy("team_id").orderBy("since")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("team_id", "since",
                            F.array(*[F.sum(f"h{h}").over(so_far) for h in HOURS]).alias("workers"))
    nobody = F.array_repeat(F.lit(0).cast("bigint"), 24)
    return (totals.withColumn("before", F.coalesce(F.lag("workers").over(in_order), nobody))
            .where(F.col("workers") != F.col("before")).drop("before"))


def staffed_slots(slots: DataFrame, periods: DataFrame) -> DataFrame:
    """Dated slots with ``workers``, the staff in force on their date and hour, 0 if nobody was."""
    nothing = F.lit(None)
    dated = (slots.where(F.col("own_date").isNotNull())
             .select("team_id", F.col("own_date").alias("date"), "hour", "incidents", "rows",
                     nothing.cast("array<bigint>").alias("change")))
    changes = staffing_timeline(periods).select(
        "team_id", F.col("since").alias("date"), nothing.cast("int").alias("hour"),
        nothing.cast("double").alias("incidents"), nothing.cast("bigint").alias("rows"), F.col("workers").alias("change"))
    # A change sorts before the observations of its day, as it has no hour.
    until_now = (Window.partitionBy("team_id").orderBy("date", F.col("hour").asc_nulls_first())
                 .rowsBetween(Window.unboundedPreceding, 0))
    staff = F.try_element_at(F.last("change", ignorenulls=True).over(until_now), F.col("hour") + 1)
    return (dated.unionByName(changes).withColumn("workers", F.coalesce(staff, F.lit(0)))
            .where(F.col("hour").isNotNull()).drop("change"))


def roster_change_results(slots: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per team and stage: a run of dates with the same staff in every hour.

    Stages cover the team's first to last observed date. Band averages are means of the
    observations' load per worker, without those that had nobody on duty, and the changes
    compare them with the stage before. A stage without observations has NULL averages.
    """
    nothing = F.lit(None)
    dated = (slots.where(F.col("own_date").isNotNull())
             .select("team_id", F.col("own_date").alias("date"), "hour", "incidents", "rows",
                     nothing.cast("struct<since:date,workers:array<bigint>,hours:bigint>").alias("change")))
    worker_hours = F.aggregate("workers", F.lit(0).cast("bigint"), lambda total, n: total + n)
    timeline = staffing_timeline(periods).select(
        "team_id", F.col("since").alias("date"), nothing.cast("int").alias("hour"),
        nothing.cast("double").alias("incidents"), nothing.cast("bigint").alias("rows"),
        F.struct("since", "workers", worker_hours.alias("hours")).alias("change"))

    team = Window.partitionBy("team_id")
    # A change sorts before the observations of its day, as it has no hour.
    until_now = (team.orderBy("date", F.col("hour").asc_nulls_first())
                 .rowsBetween(Window.unboundedPreceding, 0))
    observed = F.when(F.col("hour").isNotNull(), F.col("date"))
    staff = F.coalesce(F.try_element_at("stage.workers", F.col("hour") + 1), F.lit(0))
    load = F.when(F.col("staff") > 0, F.col("incidents") / F.col("staff"))

    def mean(band: str) -> Column:
        counted = (band_of("hour") == band) & F.col("load").isNotNull()
        return snap(F.try_divide(F.sum(F.when(counted, F.col("load"))),
                                 F.sum(F.when(counted, F.col("rows"))))).alias(f"{band}_mean")

    # Of the stage, rows keep only numbers: its 24 head counts would fill the memory of a task.
    stages = (dated.unionByName(timeline)
              .withColumn("stage", F.last("change", ignorenulls=True).over(until_now))
              .select("team_id", "date", "hour", "incidents", "rows", staff.alias("staff"),
                      F.col("stage.since").alias("since"), F.col("stage.hours").alias("hours"))
              .withColumn("load", load)
              .groupBy("team_id", "since")
              .agg(F.min(observed).alias("first_seen"), F.max(observed).alias("last_seen"),
                   F.max("hours").alias("worker_hours"),
                   F.coalesce(F.sum("rows"), F.lit(0)).alias("observations"), mean("day"), mean("night"))
              .withColumn("first_date", F.min("first_seen").over(team))
              .withColumn("last_date", F.max("last_seen").over(team))
              .where(F.col("first_date").isNotNull()))

    in_order = team.orderBy(F.col("since").asc_nulls_first())
    last_day = F.date_sub(F.lead("since").over(in_order), 1)
    within = (stages
              .withColumn("from_date", F.greatest("since", "first_date"))
              .withColumn("to_date", F.least(last_day, F.col("last_date")))
              .where(F.col("from_date") <= F.col("to_date")))
    by_date = team.orderBy("from_date")

    def change(band: str) -> Column:
        before = F.lag(f"{band}_mean").over(by_date)
        return round2(snap(F.col(f"{band}_mean") - before)).alias(f"{band}_change")

    return within.select("team_id", "from_date", "to_date",
                         F.coalesce("worker_hours", F.lit(0)).alias("worker_hours"), "observations",
                         round2("day_mean").alias("day_avg"), round2("night_mean").alias("night_avg"),
                         change("day"), change("night"))
