"""Alerts for missing uploads equal a plain search, whatever the batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from statistics import median

import pytest
from pyspark.sql import functions as F

from shiftmetrics.streaming.hourly_stream import hourly_counts_stream
from shiftmetrics.streaming.overdue_uploads import ALERT_SCHEMA, run_overdue_uploads

START = dt.datetime(2025, 1, 1, 9)


def plain_alerts(uploads):
    """``uploads`` are (team, date) pairs."""
    last = max(day for _, day in uploads)
    alerts = set()
    for team in {team for team, _ in uploads}:
        days = sorted({day for t, day in uploads if t == team})
        for i in range(5, len(days)):
            gap = median((days[k] - days[k - 1]).days for k in range(i - 4, i + 1))
            due = days[i] + dt.timedelta(days=2 * gap)
            if due < last and not any(days[i] < day <= due for day in days):
                alerts.add((team, days[i], gap, due))
    return alerts


@pytest.mark.parametrize("cuts", [(), (20, 21, 60)])
def test_alerts_equal_plain_search(spark, cuts):
    # Made-up teams: weekly, daily with two silences, too few uploads, silent at the end, and one that goes on.
    days = {1: range(0, 100, 7), 2: [*range(20), *range(23, 40), 60, 61], 3: [0, 1, 2, 3, 4], 4: range(0, 90, 3),
            5: range(101), 6: [0, 10, 11, 12, 13, 14, 15, 17, 20]}
    rows = [(team, START + dt.timedelta(days=day, hours=hour)) for team, loads in days.items() for day in loads for hour in (0, 5)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part, (low, high) in enumerate(zip((-1, *cuts), (*cuts, 200))):
        later = [r for r in rows if low < (r[1] - START).total_seconds() / 86_400 - 0.1 <= high]
        spark.createDataFrame(later, "team_id long, loaded_at timestamp_ntz").coalesce(1).write.parquet(f"{folder}/in/part{part}")
        stream = hourly_counts_stream(spark, f"{folder}/in/*", "*.parquet", 1)
        run_overdue_uploads(stream, folder).awaitTermination()
    found = [tuple(r) for r in spark.read.schema(ALERT_SCHEMA).parquet(f"{folder}/alerts").collect()]
    expected = plain_alerts([(team, at.date()) for team, at in rows])
    assert len(found) == len(expected) > 4 and set(found) == expected


def test_no_rows_give_no_alerts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], "team_id long, loaded_at timestamp_ntz").write.parquet(f"{folder}/in/part")
    run_overdue_uploads(hourly_counts_stream(spark, f"{folder}/in/*", "*.parquet"), folder).awaitTermination()
    assert spark.read.schema(ALERT_SCHEMA).parquet(f"{folder}/alerts").agg(F.count("*")).first()[0] == 0
