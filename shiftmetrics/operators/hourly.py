"""Hour-of-day results: the hourly profile and what is derived from it.

The profile adds up each team's hourly slots by whole hour of day (7.5 matches
no hour). Everything after it works on at most 24 rows per team.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics import config
from shiftmetrics.functions.bands import DAY, NIGHT, band_of, band_target, hour_label
from shiftmetrics.functions.numbers import fixed2, percent, round2, snap
from shiftmetrics.operators.sql_parts import HOURLY, UP_TO_MEASURED, r1, r2, with_ctes



def hourly_sums(measured: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (team, *by, hour): unrounded mean incidents, staff, samples, targets.

    An hour seen only in fractions (7.5) has no samples and a NULL mean.
    """
    return (measured.groupBy("team_id", *by, "hour")
            .agg(snap(F.try_divide(F.sum("whole_incidents"), F.sum("whole_rows"))).alias("mean_incidents"),
                 F.max("workers").alias("worker_count"),
                 F.sum("whole_rows").alias("days_count"),
                 F.max("day_target").alias("day_target"),
                 F.max("night_target").alias("night_target")))


def hourly_aggregate(measured: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``hourly_sums`` of the hours that have samples."""
    return hourly_sums(measured, by).where(F.col("days_count") > 0)


def _ratio(agg: DataFrame):
    return F.when(F.col("worker_count") > 0,
                  round2(snap(F.col("mean_incidents") / F.col("worker_count"))))


def hourly_profile(agg: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean incidents, staff on duty, load per worker and samples per hour.

    ``days_count`` counts observations: repeated rows of one date and hour
    are separate samples. Hours without observations get no row.
    """
    return agg.select(
        "team_id", *by, "hour", hour_label("hour").alias("hour_str"),
        round2("mean_incidents").alias("avg_incidents"),
        F.col("worker_count").cast("int").alias("worker_count"),
        _ratio(agg).alias("incidents_per_worker"),
        "days_count",
    )


def hourly_report(agg: DataFrame, headings: dict[str, str] | None = None) -> DataFrame:
    """The hourly table as displayed: each team's hours in order, with the
    profile columns renamed to display headings (Finnish by default)."""
    names = config.HOURLY_HEADINGS_FI if headings is None else headings
    profile = hourly_profile(agg)
    return (profile.withColumnsRenamed({c: names[c] for c in profile.columns if c in names})
            .orderBy("team_id", "hour"))


def with_problems(agg: DataFrame) -> DataFrame:
    """Adds ``band``, ``target``, ``incidents_per_worker`` and ``problem`` to hourly sums.

    An hour is a problem when its *rounded* load per worker is below its band's
    target. Rounding first means 5.0967 shows as 5.10 and is not a problem at
    5.1, unlike the daily and overall flags, which test unrounded means.
    """
    return (agg.withColumn("band", band_of("hour"))
            .withColumn("target", band_target("band"))
            .withColumn("incidents_per_worker", _ratio(agg))
            .withColumn("problem", F.coalesce(F.col("incidents_per_worker") < F.col("target"), F.lit(False))))


def problem_hours(agg: DataFrame) -> DataFrame:
    """Hours whose rounded load per worker is below their band's target."""
    return (with_problems(agg).where("problem")
            .select("team_id", "band", "hour", hour_label("hour").alias("hour_str"),
                    "incidents_per_worker", "target"))


def recommendations(sums: DataFrame, actions: dict[str, str] | None = None) -> DataFrame:
    """Staffing advice per team and band from its problem hours.

    ``sums`` are the ``hourly_sums`` of every team with observations.

    ``problem_list`` holds the band's problem hours in hour order as
    ``HH:00 x.xx`` joined by ``, ``. With problems the action is the band's
    entry in ``actions``: by default fewer or reassigned staff for a weak day
    band, and more staff for a weak night band (which would lower the night
    ratio further; kept as the established advice). A band with no problem
    hours gets ``none``, even when it has no data at all.
    """
    actions = actions or config.DEFAULT_ACTIONS
    item = F.struct(F.col("hour"), F.concat_ws(" ", hour_label("hour"), fixed2("incidents_per_worker"))
                    .alias("t"))

    def weak(b: str) -> Column:
        return F.col("problem") & (F.col("band") == b)

    per_band = (with_problems(sums).groupBy("team_id")
                .agg(*[F.count_if(weak(b)).alias(f"{b}_n") for b in (DAY, NIGHT)],
                     *[F.array_sort(F.collect_list(F.when(weak(b), item))).alias(f"{b}_items")
                       for b in (DAY, NIGHT)]))

    def band_row(b: str):
        n = F.col(f"{b}_n")
        text = F.array_join(F.transform(F.col(f"{b}_items"), lambda x: x["t"]), ", ")
        action = F.when(n > 0, F.lit(actions[b])).otherwise(F.lit("none"))
        return F.struct(F.lit(b).alias("band"), n.cast("bigint").alias("problem_count"),
                        text.alias("problem_list"), action.alias("action"))

    return (per_band.select("team_id", F.explode(F.array(band_row(DAY), band_row(NIGHT))).alias("r"))
            .select("team_id", "r.*"))


def most_workers(ratio: Column) -> Column:
    """Whole workers in a load-to-target ratio, at least 0; NULL when it is NULL or no INT."""
    return F.when(ratio.isNotNull(), F.greatest(F.floor(ratio), F.lit(0))).try_cast("int")


def headcount_for_target(agg: DataFrame) -> DataFrame:
    """Most workers that still meet the band target at the observed mean load.

    ``max_workers`` = floor(mean / target), 0 when the mean is below target;
    ``change`` = max_workers − worker_count (negative: fewer staff suffice).
    Both are NULL for a target of 0 and for means beyond any head count.
    """
    band = band_of("hour")
    target = band_target(band)
    most = most_workers(snap(F.try_divide("mean_incidents", target)))
    return agg.select("team_id", "hour", band.alias("band"),
                      F.col("worker_count").cast("int").alias("worker_count"),
                      most.alias("max_workers"),
                      F.try_subtract(most, F.col("worker_count")).try_cast("int").alias("change"))


def problem_hour_frequency(agg: DataFrame) -> DataFrame:
    """For each hour 0..23, the share of teams with data there that have a problem."""
    seen = (with_problems(agg).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("with_data"), F.count_if("problem").alias("weak")))
    hours = agg.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    counts = (hours.join(seen, "hour", "left")
              .select("hour", F.coalesce("with_data", F.lit(0)).cast("bigint").alias("teams_with_data"),
                      F.coalesce("weak", F.lit(0)).cast("bigint").alias("problem_teams")))
    return counts.select("hour", band_of("hour").alias("band"), "teams_with_data", "problem_teams",
                         percent(F.col("problem_teams"), F.col("teams_with_data")).alias("problem_pct"))


def hourly_series(agg: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Long format for charting: one row per hourly row and metric.

    Metrics are ``avg_incidents``, ``incidents_per_worker`` and
    ``worker_count`` (or a chosen subset); load rows carry both targets.
    """
    chosen = list(metrics or ("avg_incidents", "incidents_per_worker", "worker_count"))
    prof = agg.select(
        "team_id", "hour", hour_label("hour").alias("hour_str"),
        round2("mean_incidents").alias("avg_incidents"),
        F.col("worker_count").cast("int").alias("worker_count"),
        _ratio(agg).alias("incidents_per_worker"),
        "day_target", "night_target",
    )
    long = prof.unpivot(["team_id", "hour", "hour_str", "day_target", "night_target"],
                        [F.col(m).cast("double").alias(m) for m in chosen], "metric", "value")
    on_load = F.col("metric") == F.lit("incidents_per_worker")
    return long.select("team_id", "hour", "hour_str", "metric", "value",
                       F.when(on_load, F.col("day_target")).alias("day_target"),
                       F.when(on_load, F.col("night_target")).alias("night_target"))


# Reference SQL (DuckDB, over the raw tables) restating what the jobs return.
_HOURLY_PARTS = UP_TO_MEASURED + [HOURLY]

HOURLY_PROFILE_SQL = with_ctes(_HOURLY_PARTS, """
SELECT team_id, hour, hour_str, avg_incidents, worker_count, incidents_per_worker, days_count
FROM hourly""")

QUEUE_HOURLY_PROFILE_SQL = with_ctes(UP_TO_MEASURED, f"""
SELECT team_id, queue, hour, printf('%02d:00', hour) AS hour_str, {r2('m')} AS avg_incidents,
       CAST(wc AS INTEGER) AS worker_count,
       CASE WHEN wc > 0 THEN {r2('round(m / wc, 9)')} END AS incidents_per_worker, n AS days_count
FROM (SELECT team_id, queue, CAST(hour AS INTEGER) AS hour, round(avg(incidents), 9) AS m,
             max(workers) AS wc,
             count(*) AS n
      FROM obs0 WHERE hour = floor(hour) GROUP BY team_id, queue, CAST(hour AS INTEGER))""")

PROBLEM_HOURS_SQL = with_ctes(_HOURLY_PARTS, """
SELECT team_id, band, hour, hour_str, incidents_per_worker, target FROM problems""")

RECOMMENDATIONS_SQL = with_ctes(_HOURLY_PARTS, """
SELECT b.team_id, b.band, count(p.hour) AS problem_count,
       coalesce(string_agg(p.hour_str || ' ' || printf('%.2f', p.incidents_per_worker), ', '
                           ORDER BY p.hour), '') AS problem_list,
       CASE WHEN count(p.hour) = 0 THEN 'none'
            WHEN b.band = 'day' THEN 'reduce_or_reassign' ELSE 'add_staff' END AS action
FROM (SELECT DISTINCT team_id FROM obs0) o
CROSS JOIN (VALUES ('day'), ('night')) AS b0(band)
CROSS JOIN LATERAL (SELECT o.team_id, b0.band) b
LEFT JOIN problems p ON p.team_id = b.team_id AND p.band = b.band
GROUP BY b.team_id, b.band""")

HEADCOUNT_FOR_TARGET_SQL = with_ctes(_HOURLY_PARTS, """
SELECT team_id, hour, band, worker_count, CAST(mw AS INTEGER) AS max_workers,
       CAST(mw - worker_count AS INTEGER) AS change
FROM (SELECT *, greatest(floor(round(m / CASE WHEN band = 'day' THEN dt ELSE nt END, 9)), 0) AS mw
      FROM hourly)""")

PROBLEM_HOUR_FREQUENCY_SQL = with_ctes(_HOURLY_PARTS, f"""
SELECT CAST(g.range AS INTEGER) AS hour,
       CASE WHEN g.range >= 7 AND g.range < 23 THEN 'day' ELSE 'night' END AS band,
       coalesce(d.n, 0) AS teams_with_data, coalesce(p.n, 0) AS problem_teams,
       CASE WHEN coalesce(d.n, 0) > 0 THEN {r1('100.0::DOUBLE * coalesce(p.n, 0) / d.n')} END AS problem_pct
FROM range(24) g
LEFT JOIN (SELECT hour, count(*) AS n FROM hourly GROUP BY hour) d ON d.hour = g.range
LEFT JOIN (SELECT hour, count(*) AS n FROM problems GROUP BY hour) p ON p.hour = g.range""")

HOURLY_REPORT_SQL = with_ctes(_HOURLY_PARTS, """
SELECT team_id, hour, hour_str AS "Kelloaika", avg_incidents AS "Keskim. incidentit",
       worker_count AS "Työntekijämäärä", incidents_per_worker AS "Inc/työnt./h",
       days_count AS "Päivien lukumäärä"
FROM hourly ORDER BY team_id, hour""")

HOURLY_SERIES_SQL = with_ctes(_HOURLY_PARTS, """
SELECT team_id, hour, hour_str, 'avg_incidents' AS metric, avg_incidents AS value,
       NULL::DOUBLE AS day_target, NULL::DOUBLE AS night_target FROM hourly
UNION ALL
SELECT team_id, hour, hour_str, 'incidents_per_worker', incidents_per_worker, dt, nt FROM hourly
UNION ALL
SELECT team_id, hour, hour_str, 'worker_count', CAST(worker_count AS DOUBLE), NULL, NULL FROM hourly""")
