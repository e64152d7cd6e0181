"""Resolving re-uploads: one current version of every spreadsheet row.

A workbook may be uploaded again later with corrected counts; its rows then
arrive with new ``row_id``s and a later ``loaded_at`` under the same
(team, file, sheet row). Ingest may also deliver the very same row twice.
Every analysis works on the *current rows*: per sheet row, the version with
the latest ``loaded_at``, ties going to the larger ``row_id``.

Both jobs here are keyed by the sheet row. The key is fine grained (a sheet
row has a handful of versions at most), so the shuffle is evenly spread even
when one team sends a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.operators.sql_parts import CURRENT, with_ctes
from shiftmetrics.sources.tables import HOURLY_KEY, HOURLY_VERSION

CURRENT_ROW_COLUMNS = (
    "row_id", "team_id", "source_file", "source_row", "date_text", "date_serial",
    "hour_text", "incidents_text", "queue", "note", "loaded_at",
)


def version_order() -> "F.Column":
    """Order of versions of one sheet row: later load first, then larger id."""
    return F.struct(*[F.col(c) for c in HOURLY_VERSION])


def current_rows(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of every (team_id, source_file, source_row).

    ``columns`` limits the carried columns (the key and version columns are
    always kept), so that wide free-text columns are pruned at the scan when a
    job does not need them. Values are copied unchanged, NULLs included.

    A top-1 ``row_number`` per sheet row. Rows are dealt out by key before they
    are sorted, as a task that reads a large file could not hold all of its rows.
    """
    wanted = list(raw.columns) if columns is None else list(columns)
    keep = list(dict.fromkeys(list(HOURLY_KEY) + list(HOURLY_VERSION) + wanted))
    latest_first = Window.partitionBy(*HOURLY_KEY).orderBy(
        *[F.col(c).desc() for c in HOURLY_VERSION])
    out = (raw.select(*keep).repartition(*HOURLY_KEY)
           .withColumn("__version_rank", F.row_number().over(latest_first))
           .where(F.col("__version_rank") == 1)
           .drop("__version_rank"))
    return out.select(*(list(raw.columns) if columns is None else keep))


def first_and_current_rows(raw: DataFrame) -> DataFrame:
    """The first and the current version of every sheet row, marked ``is_first`` and ``is_current``.

    A sheet row that came once is both. Versions in between are left out.
    """
    row = Window.partitionBy(*HOURLY_KEY)
    number = F.row_number().over(row.orderBy(*HOURLY_VERSION))
    return (raw.withColumn("__number", number).withColumn("__versions", F.count(F.lit(1)).over(row))
            .withColumn("is_first", F.col("__number") == 1)
            .withColumn("is_current", F.col("__number") == F.col("__versions"))
            .where("is_first OR is_current").drop("__number", "__versions"))


def current_hourly_rows(raw: DataFrame) -> DataFrame:
    """All columns of the current version of every sheet row, in table order."""
    return current_rows(raw).select(*[c for c in CURRENT_ROW_COLUMNS if c in raw.columns])


def reupload_changes(raw: DataFrame) -> DataFrame:
    """Sheet rows delivered in more than one version, and whether the count changed.

    Exact repeats (same ``row_id``) count once. The first and current versions
    are the smallest and largest by (loaded_at, row_id); ``changed`` compares
    their ``incidents_text`` exactly, NULL equal to NULL.
    """
    order = version_order()
    per_row = (raw.select(*HOURLY_KEY, *HOURLY_VERSION, "incidents_text")
               .groupBy(*HOURLY_KEY)
               .agg(F.count_distinct("row_id").alias("versions"),
                    F.min_by("incidents_text", order).alias("first_incidents_text"),
                    F.max_by("incidents_text", order).alias("current_incidents_text")))
    return (per_row.where(F.col("versions") > 1)
            .withColumn("changed",
                        ~F.col("first_incidents_text").eqNullSafe(F.col("current_incidents_text"))))


# Reference SQL (DuckDB, over the raw tables) restating what the jobs return.
CURRENT_HOURLY_ROWS_SQL = with_ctes([CURRENT], f"SELECT {', '.join(CURRENT_ROW_COLUMNS)} FROM cur")

REUPLOAD_CHANGES_SQL = """
WITH v AS (
  SELECT DISTINCT team_id, source_file, source_row, row_id, loaded_at, incidents_text FROM hourly_counts
),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY team_id, source_file, source_row ORDER BY loaded_at, row_id) AS a,
    row_number() OVER (PARTITION BY team_id, source_file, source_row
                       ORDER BY loaded_at DESC, row_id DESC) AS b,
    count(*) OVER (PARTITION BY team_id, source_file, source_row) AS versions
  FROM v
)
SELECT f.team_id, f.source_file, f.source_row, f.versions,
       f.incidents_text AS first_incidents_text, l.incidents_text AS current_incidents_text,
       f.incidents_text IS DISTINCT FROM l.incidents_text AS changed
FROM r f JOIN r l
  ON f.team_id = l.team_id AND f.source_file = l.source_file AND f.source_row = l.source_row AND l.b = 1
WHERE f.a = 1 AND f.versions > 1
"""
