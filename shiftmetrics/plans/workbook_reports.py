"""Every uploaded workbook analysed by itself, from file bytes to scorecard and verdict.

Each file takes the place of a team: it gets the default roster and targets, and the
analysis of all teams then serves all files at once. Files are decoded once, into a stored
table that everything else reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics import config
from shiftmetrics.config import AnalysisOptions
from shiftmetrics.operators import observations
from shiftmetrics.plans.analysis import TeamAnalysis
from shiftmetrics.sources import workbooks
from shiftmetrics.sources.tables import Inputs

NO_VALID_ROWS = "no_valid_rows"
OK = "ok"


def file_inputs(files: DataFrame, rows: DataFrame) -> Inputs:
    """Decoded rows, rosters and targets with each file's path as its team."""
    shifts = F.array(*[F.struct(F.lit(i).alias("roster_id"), F.lit(shift).alias("shift"), F.lit(starts).alias("starts"),
                                F.lit(ends).alias("ends"), F.lit(heads).alias("headcount"))
                       for i, (shift, starts, ends, heads) in enumerate(config.DEFAULT_ROSTER)])
    own = files.select(F.col("path").alias("team_id"))
    nothing = F.lit(None)
    return Inputs(
        hourly_counts=rows.where(F.col("error").isNull()).select(
            F.col("path").alias("team_id"), F.col("path").alias("source_file"), F.col("row_id").alias("source_row"),
            "row_id", nothing.cast("timestamp_ntz").alias("loaded_at"), "date_text", "date_serial", "hour_text",
            "incidents_text"),
        shift_rosters=own.select("team_id", F.explode(shifts).alias("s")).select("team_id", "s.*"),
        teams=own.select("team_id", nothing.cast("double").alias("day_target"),
                         nothing.cast("double").alias("night_target"), nothing.cast("string").alias("site")))


def analyse_workbooks(files: DataFrame, root: str, options: AnalysisOptions | None = None) -> DataFrame:
    """One summary row per file; stores ``rows``, ``hourly``, ``daily`` and ``advice`` under ``root``.

    ``root`` is a new shared folder. ``status`` says why a file could not be read, or
    ``no_valid_rows``, or ``ok``. A workbook without a date column is read as undated, and its
    daily table has the default date. An unreadable file never stops the others.
    """
    decoded = workbooks.decode_files(files, required=(config.HOUR_HEADING, config.INCIDENTS_HEADING))
    decoded.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(f"{root}/rows")
    rows = files.sparkSession.read.parquet(f"{root}/rows")
    analysis = TeamAnalysis(file_inputs(files, rows), options).persist_shared()
    try:
        for name, table in (("hourly", analysis.hourly), ("daily", analysis.daily),
                            ("advice", analysis.recommendations)):
            table.withColumnRenamed("team_id", "path").write.parquet(f"{root}/{name}")
        return _summary(files, rows, analysis).checkpoint(eager=True)
    finally:
        analysis.unpersist_shared()


def _summary(files: DataFrame, rows: DataFrame, analysis: TeamAnalysis) -> DataFrame:
    errors = rows.where(F.col("error").isNotNull()).select(F.col("path").alias("team_id"), "error")
    counts = observations.validation_counts(analysis.parsed).select("team_id", "loaded_rows", "valid_rows")
    dates = (analysis.slots.groupBy("team_id")
             .agg(F.min("own_date").alias("first_date"), F.max("own_date").alias("last_date")))
    bands = (analysis.scorecard.groupBy("team_id")
             .agg(*[F.max(F.when(F.col("band") == b, F.col("avg_per_worker"))).alias(f"{b}_avg")
                    for b in ("day", "night")]))
    problems = (analysis.problem_hours.groupBy("team_id")
                .agg(F.array_sort(F.collect_list("hour")).alias("problem_hours")))
    joined = files.select(F.col("path").alias("team_id"))
    for part in (errors, counts, dates, bands, analysis.verdicts, problems):
        joined = joined.join(part, "team_id", "left")
    readable = F.col("error").isNull()
    valid = F.coalesce("valid_rows", F.lit(0))
    ok = readable & (valid > 0)
    return joined.select(
        F.col("team_id").alias("path"),
        F.coalesce("error", F.when(ok, F.lit(OK)).otherwise(F.lit(NO_VALID_ROWS))).alias("status"),
        F.when(readable, F.coalesce("loaded_rows", F.lit(0))).alias("loaded_rows"),
        F.when(readable, valid).alias("valid_rows"),
        "first_date", "last_date", "day_avg", "night_avg", "verdict",
        F.when(ok, F.coalesce("problem_hours", F.array().cast("array<int>"))).alias("problem_hours"))
