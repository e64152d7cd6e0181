"""Looking at raw count rows before cleaning: column profile and upload preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.operators.sql_parts import CURRENT, with_ctes

PREVIEW_COLUMNS = ("source_file", "source_row", "date_text", "date_serial", "hour_text",
                   "incidents_text")


def table_profile(raw: DataFrame) -> DataFrame:
    """Each column with its position, Spark SQL type, the row count and its
    non-NULL count, from a single aggregation pass over the table."""
    fields = raw.schema.fields
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                 F.col("_rows").alias("row_count"), F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def preview_rows(current: DataFrame, n: int = 10) -> DataFrame:
    """Each team's first ``n`` spreadsheet rows by (source_file, source_row).

    The top-``n`` filter on ``row_number`` lets Spark keep only ``n`` rows per
    team in each task before the shuffle, so a team with a huge share of the
    rows sends at most ``n`` per task to the final ranking.
    """
    order = Window.partitionBy("team_id").orderBy("source_file", "source_row")
    return (current.select("team_id", *PREVIEW_COLUMNS)
            .withColumn("rn", F.row_number().over(order))
            .where(F.col("rn") <= n)
            .select("team_id", "rn", *PREVIEW_COLUMNS))


# Reference SQL (DuckDB, over the raw tables) restating what the jobs return.
# The count table's documented columns and their Spark type names, in order.
HOURLY_COUNTS_SCHEMA = [
    ("row_id", "bigint"), ("team_id", "bigint"), ("source_file", "string"), ("source_row", "int"),
    ("date_text", "string"), ("date_serial", "double"), ("hour_text", "string"),
    ("incidents_text", "string"), ("queue", "string"), ("note", "string"),
    ("loaded_at", "timestamp_ntz"),
]

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{name}' AS column_name, '{kind}' AS data_type, "
    f"count(*) AS row_count, count({name}) AS non_null FROM hourly_counts"
    for i, (name, kind) in enumerate(HOURLY_COUNTS_SCHEMA, start=1)
) + "\n"

PREVIEW_ROWS_SQL = with_ctes([CURRENT], """
SELECT team_id, CAST(rn AS INTEGER) AS rn, source_file, source_row, date_text, date_serial, hour_text,
       incidents_text
FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY source_file, source_row) AS rn FROM cur)
WHERE rn <= 10""")
