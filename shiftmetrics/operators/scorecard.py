"""Band scorecards and verdicts over all of a team's observations.

A band's figure is the mean of per-row load per worker over the band's rows
(rows, not days), 0 when the band has none. Each team always gets both band
rows, so one conditional aggregation per team feeds a two-row explode, rather
than a ``groupBy("band")`` that would lose an empty band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.bands import DAY, NIGHT
from shiftmetrics.functions.numbers import percent, round2, snap
from shiftmetrics.operators.daily import band_mean, band_sums
from shiftmetrics.operators.sql_parts import SCORECARD, UP_TO_MEASURED, r1, r2, with_ctes

VERDICTS = ("both", "day_only", "night_only", "neither")


def band_rows(agg: DataFrame, keys: Sequence[str], day_mean: Column, night_mean: Column) -> DataFrame:
    """Two scorecard rows per key: ``band, avg_per_worker, target, target_met, gap``."""
    def row(band: str, mean: Column, target: str):
        return F.struct(F.lit(band).alias("band"), round2(mean).alias("avg_per_worker"),
                        F.col(target).alias("target"), (mean >= F.col(target)).alias("target_met"),
                        round2(snap(mean - F.col(target))).alias("gap"))

    both = F.array(row(DAY, day_mean, "day_target"), row(NIGHT, night_mean, "night_target"))
    return agg.select(*keys, F.explode(both).alias("r")).select(*keys, "r.*")


def shift_scorecard(measured: DataFrame) -> DataFrame:
    """Per team and band: mean load per worker, target, met flag and signed gap.

    The flag tests the unrounded mean; the mean and the gap are rounded last.
    """
    agg = (measured.groupBy("team_id")
           .agg(*band_sums(DAY), *band_sums(NIGHT),
                F.max("day_target").alias("day_target"),
                F.max("night_target").alias("night_target")))
    return band_rows(agg, ["team_id"], band_mean("day_sum", "day_n"), band_mean("night_sum", "night_n"))


def overall_verdict(scorecard: DataFrame) -> DataFrame:
    """One verdict per team: both, day_only, night_only or neither band met."""
    agg = (scorecard.groupBy("team_id")
           .agg(F.bool_or((F.col("band") == DAY) & F.col("target_met")).alias("d"),
                F.bool_or((F.col("band") == NIGHT) & F.col("target_met")).alias("n")))
    verdict = (F.when(F.col("d") & F.col("n"), F.lit("both"))
               .when(F.col("d"), F.lit("day_only"))
               .when(F.col("n"), F.lit("night_only"))
               .otherwise(F.lit("neither")))
    return agg.select("team_id", verdict.alias("verdict"))


def verdict_distribution(verdicts: DataFrame) -> DataFrame:
    """Teams per verdict, always four rows, with each verdict's share of teams."""
    spark = verdicts.sparkSession
    counts = verdicts.groupBy("verdict").agg(F.count(F.lit(1)).alias("teams"))
    names = spark.createDataFrame([(v, i) for i, v in enumerate(VERDICTS)], "verdict string, ord int")
    filled = (names.join(counts, "verdict", "left")
              .select("verdict", "ord", F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams")))
    everyone = F.sum("teams").over(Window.partitionBy())
    share = F.coalesce(percent(F.col("teams"), everyone), F.lit(0.0))
    return filled.select("verdict", "teams", share.alias("share_pct"))


def site_scorecard(measured: DataFrame) -> DataFrame:
    """Per site and band: teams, observations and mean load per worker.

    Rows from all of a site's teams are pooled, unweighted by team; a NULL site
    (missing, or team unknown) is its own group. Targets differ by team, so
    none is shown.
    """
    def observed(b: str) -> Column:
        return F.sum(F.when(F.col("band") == b, F.col("rows")).otherwise(F.lit(0))).alias(f"{b}_obs")

    # A team has one site, so summing per team first leaves plain counts for the site.
    teams = (measured.groupBy("team_id", "site")
             .agg(*band_sums(DAY), *band_sums(NIGHT), observed(DAY), observed(NIGHT)))
    sums = [F.sum(f"{b}_{c}").alias(f"{b}_{c}") for b in (DAY, NIGHT) for c in ("sum", "n", "obs")]
    counts = [F.count_if(F.col(f"{b}_obs") > 0).alias(f"{b}_teams") for b in (DAY, NIGHT)]
    agg = teams.groupBy("site").agg(*counts, *sums)

    def row(b: str):
        return F.struct(F.lit(b).alias("band"), F.col(f"{b}_teams").alias("teams"),
                        F.col(f"{b}_obs").alias("observations"),
                        round2(band_mean(f"{b}_sum", f"{b}_n")).alias("avg_per_worker"))

    return agg.select("site", F.explode(F.array(row(DAY), row(NIGHT))).alias("r")).select("site", "r.*")


def approx_load_quantiles(rows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per team and band: exact count and approximate median and 90th percentile
    of load per worker. The sketches merge map-side, so a large team's values
    are never gathered in one task."""
    q = F.percentile_approx("incidents_per_worker", [0.5, 0.9], accuracy)
    return (rows.where(F.col("incidents_per_worker").isNotNull())
            .groupBy("team_id", "band")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("team_id", "band", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# Reference SQL (DuckDB, over the raw tables) restating what the jobs return.
SHIFT_SCORECARD_SQL = with_ctes(UP_TO_MEASURED + [SCORECARD], "SELECT * FROM scorecard")

OVERALL_VERDICT_SQL = with_ctes(UP_TO_MEASURED + [SCORECARD], "SELECT team_id, verdict FROM verdicts")

VERDICT_DISTRIBUTION_SQL = with_ctes(UP_TO_MEASURED + [SCORECARD], f"""
SELECT v.verdict, count(x.team_id) AS teams,
       coalesce({r1('100.0::DOUBLE * count(x.team_id) / nullif((SELECT count(*) FROM verdicts), 0)')}, 0.0)
         AS share_pct
FROM (VALUES ('both'), ('day_only'), ('night_only'), ('neither')) AS v(verdict)
LEFT JOIN verdicts x ON x.verdict = v.verdict
GROUP BY v.verdict""")

SITE_SCORECARD_SQL = with_ctes(UP_TO_MEASURED, f"""
SELECT s.site, b.band, count(DISTINCT o.team_id) AS teams, count(o.row_id) AS observations,
       {r2('coalesce(round(avg(o.ipw), 9), 0)')} AS avg_per_worker
FROM (SELECT DISTINCT site FROM obs0) s
CROSS JOIN (VALUES ('day'), ('night')) AS b(band)
LEFT JOIN obs0 o ON o.site IS NOT DISTINCT FROM s.site AND o.band = b.band
GROUP BY s.site, b.band""")
