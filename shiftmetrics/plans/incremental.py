"""Keeping results current as count rows keep arriving.

A batch of newly loaded rows changes a result only where it brings a new sheet
row or a newer version of one. ``HourlyState.apply`` finds these changes, adds
them up per team, date and hour as exact decimals (a replaced version counts
negative), and stores the daily results of the teams concerned anew. Rows are stored
first and read back by the later steps, so that versions are picked once a batch. The
list of the batch's workbooks is stored last and tells how far the work got.

Batches come from Structured Streaming, whose checkpoint keeps the progress and
repeats an unfinished batch under its number, or from ``run_in_batches``, which
goes on after the latest stored load time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shiftmetrics.config import AnalysisOptions
from shiftmetrics.operators import daily, hourly, observations
from shiftmetrics.operators.current_rows import current_hourly_rows, current_rows
from shiftmetrics.operators.staffing import team_lookup
from shiftmetrics.plans import storage
from shiftmetrics.sources.tables import HOURLY_KEY, HOURLY_VERSION, dealt_by

# Counts up to 16 whole digits are summed exactly, leaving 10 digits for the number of rows.
EXACT = "decimal(28,12)"
FILE_KEY = ["team_id", "source_file"]


def _exact_sum(value: Column, name: str) -> list[Column]:
    """Signed sum of a DOUBLE in two parts: exact decimals, and values too large for them."""
    signed = F.when(F.col("sign") < 0, -value).otherwise(value)
    exact = signed.try_cast(EXACT)
    return [F.sum(exact).alias(name), F.sum(F.when(exact.isNull(), signed)).alias(f"{name}_beyond")]


def _total(name: str) -> Column:
    """The two parts of ``_exact_sum``, added up over batches."""
    return (F.coalesce(F.sum(name).cast("double"), F.lit(0.0))
            + F.coalesce(F.sum(f"{name}_beyond"), F.lit(0.0))).alias(name)


def of_workbooks(rows: DataFrame, workbooks: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the listed workbooks, or with ``left_anti`` of all others; missing names count as equal."""
    same = [rows[c].eqNullSafe(workbooks[c]) for c in FILE_KEY]
    return rows.join(workbooks, same, how)


def version_changes(latest: DataFrame, earlier: DataFrame) -> DataFrame:
    """Current rows gained (``sign`` 1) and lost (-1) when ``latest`` joins the ``earlier`` versions."""
    newest_first = Window.partitionBy(*HOURLY_KEY).orderBy(*[F.col(c).desc() for c in HOURLY_VERSION])
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_current = F.row_number().over(newest_first) == 1
    was_current = F.col("is_earlier") & (F.count_if("is_earlier").over(so_far) == 1)
    versions = (latest.withColumn("is_earlier", F.lit(False))
                .unionByName(earlier.withColumn("is_earlier", F.lit(True))))
    return (versions.withColumn("sign", is_current.cast("int") - was_current.cast("int"))
            .where("sign <> 0").drop("is_earlier"))


def signed_sums(changes: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Changes summed per team, own date and hour; rejected rows are only counted, per team.

    ``bound`` is a table of about as many rows that is cheaper to count.
    """
    whole = F.col("hour") == F.floor("hour")
    valid = F.col("reject_reason").isNull()
    slim = (observations.parse_rows(changes)
            .select("team_id", valid.alias("valid"), F.when(valid, F.col("own_date")).alias("own_date"),
                    F.when(valid, F.floor("hour").cast("int")).alias("slot_hour"), "sign",
                    F.when(valid, F.col("incidents")).alias("incidents"), (valid & whole).alias("whole")))
    return (dealt_by(slim, ["team_id", "own_date", "slot_hour"], bound)
            .groupBy("team_id", "own_date", F.col("slot_hour").alias("hour"), "valid")
            .agg(F.sum("sign").alias("rows"), *_exact_sum(F.col("incidents"), "incidents"),
                 F.sum(F.when(F.col("whole"), F.col("sign")).otherwise(0)).alias("whole_rows"),
                 *_exact_sum(F.when(F.col("whole"), F.col("incidents")), "whole_incidents")))


@dataclass
class HourlyState:
    """Count rows stored batch by batch, with the sums and daily results they lead to."""

    spark: SparkSession
    root: str
    rosters: DataFrame
    teams: DataFrame
    options: AnalysisOptions = AnalysisOptions()

    def progress(self) -> Row:
        """Number and latest load time of the last finished batch that had rows (-1 and NULL before it)."""
        files = storage.read_stored(self.spark, f"{self.root}/files")
        files = self.spark.createDataFrame([], "batch int, loaded_at timestamp_ntz") if files is None else files
        return files.agg(F.coalesce(F.max("batch"), F.lit(-1)).alias("batch"),
                        F.max("loaded_at").alias("loaded_at")).first()

    def _finished(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("batch") <= self.progress()["batch"])

    def _store_reuploads(self, files: DataFrame, batch: int) -> DataFrame:
        """Workbooks of this batch that earlier batches brought as well, each with those batches."""
        stored = storage.read_stored(self.spark, f"{self.root}/files")
        earlier = files.withColumn("batch", F.lit(batch)) if stored is None else stored
        reuploads = (of_workbooks(earlier.where(F.col("batch") < batch), files)
                     .select(*FILE_KEY, F.col("batch").alias("earlier_batch")))
        storage.write_batch(reuploads, f"{self.root}/reuploads", batch)
        return self.spark.read.parquet(f"{self.root}/reuploads/batch={batch}")

    def _changes(self, latest: DataFrame, reuploads: DataFrame) -> DataFrame:
        """Current rows gained and lost; only the rows of re-uploaded workbooks are compared with earlier ones."""
        before = [r.earlier_batch for r in reuploads.select("earlier_batch").distinct().collect()]
        if not before:
            return latest.withColumn("sign", F.lit(1))
        stored = self.spark.read.parquet(f"{self.root}/rows").where(F.col("batch").isin(before)).drop("batch")
        earlier = stored.where(F.col("source_row").isNotNull()).join(reuploads, FILE_KEY, "left_semi")
        changed = version_changes(latest.join(reuploads, FILE_KEY, "left_semi"), earlier)
        return latest.join(reuploads, FILE_KEY, "left_anti").withColumn("sign", F.lit(1)).unionByName(changed)

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Take in one batch of count rows; the same batch may be applied again at any time before the next."""
        storage.write_batch(current_rows(rows), f"{self.root}/rows", batch)
        latest = self.spark.read.schema(rows.schema).parquet(f"{self.root}/rows/batch={batch}")
        files = latest.groupBy(*FILE_KEY).agg(F.max("loaded_at").alias("loaded_at"))
        changes = self._changes(latest, self._store_reuploads(files, batch))
        storage.write_batch(signed_sums(changes, latest), f"{self.root}/sums", batch)
        sums = self.spark.read.parquet(f"{self.root}/sums").where(F.col("batch") <= batch)
        changed = sums.where(F.col("batch") == batch).select("team_id").distinct()
        storage.write_team_results(self._daily(sums.join(F.broadcast(changed), "team_id", "left_semi")), changed,
                                   f"{self.root}/daily", batch)
        storage.write_batch(files, f"{self.root}/files", batch)

    def _measured(self, sums: DataFrame) -> DataFrame:
        slots = (sums.groupBy("team_id", "own_date", "hour")
                 .agg(_total("incidents"), F.sum("rows").alias("rows"), _total("whole_incidents"),
                      F.sum("whole_rows").alias("whole_rows")))
        lookup = team_lookup(self.rosters, self.teams, self.options.targets)
        return observations.measure(slots, lookup, self.options.targets)

    def _daily(self, sums: DataFrame) -> DataFrame:
        slots = self._measured(dealt_by(sums.where("valid"), ["team_id"])).where("rows > 0")
        partials = daily.date_partials(slots)
        return daily.daily_stats(daily.daily_full(daily.dated_partials(partials, self.options.default_date)))

    def current(self) -> DataFrame:
        """The current version of every sheet row taken in so far.

        A batch is stored with one version of each row, so versions are picked only in
        workbooks that came in several batches.
        """
        rows, reuploads = self._finished("rows"), self._finished("reuploads")
        picked = current_hourly_rows(of_workbooks(rows, reuploads))
        return of_workbooks(rows, reuploads, "left_anti").select(*picked.columns).unionByName(picked)

    def daily(self) -> DataFrame:
        """The stored daily results, with the rosters and targets of each team's latest change."""
        return storage.newest_team_results(self._finished("daily"))

    def hourly(self) -> DataFrame:
        """The hourly profile of every team.

        Exact sums are added up over all dates at once. Counts too large for them stay with their
        date, so that a replaced one is taken off before other dates are added.
        """
        own_date = F.when(F.col("whole_incidents_beyond").isNotNull(), F.col("own_date"))
        sums = self._finished("sums").where("valid").withColumn("own_date", own_date)
        return hourly.hourly_profile(hourly.hourly_aggregate(self._measured(sums)))

    def validation(self) -> DataFrame:
        """Rows loaded, kept, rejected and kept without a date, per team."""
        def rows_if(condition: str) -> Column:
            return F.sum(F.when(F.expr(condition), F.col("rows")).otherwise(0))

        return (self._finished("sums").groupBy("team_id")
                .agg(F.sum("rows").alias("loaded_rows"), rows_if("valid").alias("valid_rows"),
                     rows_if("NOT valid").alias("rejected_rows"),
                     rows_if("valid AND own_date IS NULL").alias("undated_rows")))


def run_in_batches(state: HourlyState, raw: DataFrame, batches: int = 4) -> HourlyState:
    """Apply the rows loaded after the stored ones, in ranges of ``loaded_at`` with about equally many rows."""
    done = state.progress()
    new = raw if done["loaded_at"] is None else raw.where(F.col("loaded_at") > F.lit(done["loaded_at"]))
    shares = [i / batches for i in range(1, batches + 1)]
    ends = sorted(set(new.agg(F.percentile_approx("loaded_at", shares, 1000)).first()[0] or []))
    if not ends and done["batch"] < 0:
        state.apply(new, 0)
    for number, end in enumerate(ends, done["batch"] + 1):
        part = new.where(F.col("loaded_at") <= F.lit(end))
        state.apply(part, number)
        new = new.where(F.col("loaded_at") > F.lit(end))
    return state
