"""Reading the input tables.

The jobs take DataFrames; these helpers only resolve a folder of Parquet
tables (``<folder>/<name>.parquet``) into them, with the expected schemas
checked up front so that a missing required column fails before any work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

HOURLY_COUNTS = "hourly_counts"
SHIFT_ROSTERS = "shift_rosters"
TEAMS = "teams"
WORKBOOK_FILES = "workbook_files"
ROSTER_PERIODS = "roster_periods"
TEAM_ZONES = "team_zones"

# Columns each job needs from the raw count rows, by role.
HOURLY_KEY = ("team_id", "source_file", "source_row")
HOURLY_VERSION = ("loaded_at", "row_id")
DATE_COLUMNS = {"date_text": "string", "date_serial": "double"}
HOURLY_VALUES = ("date_text", "date_serial", "hour_text", "incidents_text")
HOURLY_REQUIRED = HOURLY_KEY + HOURLY_VERSION + ("hour_text", "incidents_text")
#: Rows that one task sums or sorts at a time; a few hundred MB in memory, however well they are compressed.
ROWS_PER_PART = 500_000
ROSTER_REQUIRED = ("roster_id", "team_id", "shift", "starts", "ends", "headcount")
TEAM_REQUIRED = ("team_id",)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, e.g. ``read_table(spark, d, "teams")``."""
    return spark.read.parquet(table_path(folder, name))


def stream_source(spark: SparkSession, folder: str, file_glob: str) -> tuple[str, str]:
    """Where a stream finds a table's files: ``(folder, file name pattern)``.

    A table may be single files in ``folder`` or, as Spark writes it, a folder of part files.
    """
    try:
        files = spark.read.parquet(f"{folder.rstrip('/')}/{file_glob}").inputFiles()
    except AnalysisException:  # nothing has arrived yet
        files = []
    for file in files:
        table = file.rsplit("/", 2)[-2]
        if fnmatch(table, file_glob):
            return f"{folder.rstrip('/')}/{table}", "*.parquet"
    return folder, file_glob


def dealt_by(rows: DataFrame, keys: Sequence[str], bound: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt out by ``keys`` into parts of about ``ROWS_PER_PART`` rows, for steps that group by them.

    Spark sizes parts by compressed bytes, and sums per hour compress so well that a task would get
    millions of them. ``bound`` is a table with at least as many rows that is cheaper to count.
    """
    count = (rows if bound is None else bound).count()
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_PART))
    return rows.repartition(parts, *keys)


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Raise ``ValueError`` naming the first required column that is absent."""
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise ValueError(f"{what} lacks required column {c!r}")


def with_date_columns(counts: DataFrame) -> DataFrame:
    """Count rows with both date columns; one that a source lacks is NULL."""
    missing = {c: F.lit(None).cast(kind) for c, kind in DATE_COLUMNS.items() if c not in counts.columns}
    return counts.withColumns(missing) if missing else counts


@dataclass(frozen=True)
class Inputs:
    """The raw tables one analysis run reads."""

    hourly_counts: DataFrame
    shift_rosters: DataFrame
    teams: DataFrame

    def __post_init__(self):
        require_columns(self.hourly_counts, HOURLY_REQUIRED, HOURLY_COUNTS)
        require_columns(self.shift_rosters, ROSTER_REQUIRED, SHIFT_ROSTERS)
        require_columns(self.teams, TEAM_REQUIRED, TEAMS)


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The count rows, rosters and teams of a folder of Parquet tables."""
    return Inputs(
        hourly_counts=read_table(spark, folder, HOURLY_COUNTS),
        shift_rosters=read_table(spark, folder, SHIFT_ROSTERS),
        teams=read_table(spark, folder, TEAMS),
    )
