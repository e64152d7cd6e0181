"""Shared fixtures: one local Spark session and builders for small inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shiftmetrics import config
from shiftmetrics.sources.tables import Inputs

HOURLY_SCHEMA = ("row_id bigint, team_id bigint, source_file string, source_row int, "
                 "date_text string, date_serial double, hour_text string, incidents_text string, "
                 "queue string, note string, loaded_at timestamp_ntz")
ROSTER_SCHEMA = ("roster_id bigint, team_id bigint, shift string, starts string, ends string, "
                 "headcount int")
TEAM_SCHEMA = ("team_id bigint, team_code string, team_name string, site string, "
               "day_target double, night_target double, created_at timestamp_ntz")

TEAM = 500
LOADED = dt.datetime(2025, 3, 1, 8, 0, 0)
FIXED_DAY = dt.date(2025, 6, 15)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("shiftmetrics-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shiftmetrics-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def hourly_rows(spark, rows, team_id=TEAM, file="f.xlsx", loaded_at=LOADED):
    """Count rows from ``(date_text, hour_text, incidents_text)`` triples, or from
    dicts overriding any column."""
    out = []
    for i, r in enumerate(rows):
        base = dict(row_id=i + 1, team_id=team_id, source_file=file, source_row=i + 2,
                    date_text=None, date_serial=None, hour_text=None, incidents_text=None,
                    queue=None, note=None, loaded_at=loaded_at)
        if isinstance(r, dict):
            base.update(r)
        else:
            base.update(date_text=r[0], hour_text=r[1], incidents_text=r[2])
        out.append(tuple(base[c.split()[0]] for c in HOURLY_SCHEMA.split(", ")))
    return spark.createDataFrame(out, HOURLY_SCHEMA)


def default_roster(spark, team_id=TEAM):
    rows = [(i + 1, team_id, s, a, b, n) for i, (s, a, b, n) in enumerate(config.DEFAULT_ROSTER)]
    return spark.createDataFrame(rows, ROSTER_SCHEMA)


def teams_table(spark, rows=((TEAM, None, None),)):
    data = [(t, f"T{t}", f"Team {t}", "Site", d, n, LOADED) for t, d, n in rows]
    return spark.createDataFrame(data, TEAM_SCHEMA)


def inputs(spark, rows, roster=None, teams=None) -> Inputs:
    return Inputs(hourly_counts=rows,
                  shift_rosters=roster if roster is not None else default_roster(spark),
                  teams=teams if teams is not None else teams_table(spark))
