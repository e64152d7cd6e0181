"""The whole analysis for every team in one job, stored as result tables.

The cleaned rows, their hourly sums and the results that others are made from are persisted
once and feed every table, so each is computed once per refresh. Each run writes folders of its own,
which take the place of the earlier results of the teams in the run and of no
others; running the refresh again on the same input leaves every table unchanged.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.operators import observations
from shiftmetrics.plans import storage
from shiftmetrics.plans.analysis import TeamAnalysis

RESULT_TABLES = ("observations", "rejected", "hourly", "daily", "scorecard", "verdict", "advice",
                 "calendar")


def refresh_team_results(analysis: TeamAnalysis, root: str) -> DataFrame:
    """Store every result table under ``root`` and return one summary row per
    team with current rows: loaded and valid rows, dates, band averages and
    the overall verdict (NULL averages and verdict without observations)."""
    spark = analysis.inputs.hourly_counts.sparkSession
    run = time.time_ns()
    analysis.persist_shared()
    try:
        counts = observations.validation_counts(analysis.parsed).checkpoint(eager=True)
        run_teams = counts.select("team_id")
        tables = {
            "observations": analysis.observations,
            "rejected": observations.rejected_rows(analysis.parsed),
            "hourly": analysis.hourly,
            "daily": analysis.daily,
            "scorecard": analysis.scorecard,
            "verdict": analysis.verdicts,
            "advice": analysis.recommendations,
            "calendar": analysis.calendar,
        }
        for name, df in tables.items():
            storage.write_team_results(df, run_teams, f"{root}/{name}", run)
        stored = {name: stored_results(spark, root, name) for name in ("daily", "scorecard", "verdict")}
        days = stored["daily"].groupBy("team_id").agg(F.count(F.lit(1)).alias("total_days"))
        bands = (stored["scorecard"].groupBy("team_id")
                 .agg(*[F.max(F.when(F.col("band") == b, F.col("avg_per_worker"))).alias(f"{b}_avg")
                        for b in ("day", "night")]))
        summary = (counts.select("team_id", "loaded_rows", "valid_rows")
                   .join(days, "team_id", "left")
                   .join(bands, "team_id", "left")
                   .join(stored["verdict"], "team_id", "left")
                   .select("team_id", "loaded_rows", "valid_rows",
                           F.coalesce("total_days", F.lit(0)).cast("bigint").alias("total_days"),
                           "day_avg", "night_avg", "verdict"))
        return summary.checkpoint(eager=True)
    finally:
        analysis.unpersist_shared()


def stored_results(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored result table of a refresh (see ``RESULT_TABLES``)."""
    return storage.newest_team_results(spark.read.parquet(f"{root}/{name}"))
