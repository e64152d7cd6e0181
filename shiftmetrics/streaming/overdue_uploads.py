"""Alerts when a team's usual upload fails to arrive.

A team's rhythm is the median of its last five gaps between upload days. When twice
that time has passed without an upload, while other teams' rows went on arriving, the
team gets an alert. Each team's last upload days are kept as streaming state, and a
timer per team waits for the time that the arriving rows themselves tell, so neither
batch sizes nor restarts change the alerts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERT_SCHEMA = "team_id bigint, last_upload date, usual_gap int, due_date date"
GAPS = 5
DAY_SECONDS = 86_400
EPOCH = pd.Timestamp(0)


def _rhythm(days: list[int]) -> tuple[int, int]:
    """The median gap between the days, and the day by which the next upload is due."""
    gap = sorted(b - a for a, b in zip(days, days[1:]))[GAPS // 2]
    return gap, days[-1] + 2 * gap


def _team_alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    days, alerted = (list(state.get[0]), state.get[1]) if state.exists else ([], False)
    overdue = []
    if state.hasTimedOut:
        overdue, alerted = [days], True
    else:
        for day in sorted({day for batch in batches for day in batch["day"]}):
            if days and day <= days[-1]:
                continue
            if len(days) > GAPS and not alerted and day > _rhythm(days)[1]:
                overdue.append(days)
            days, alerted = [*days, int(day)][-GAPS - 1:], False
    state.update((days, alerted))
    if len(days) > GAPS and not alerted:
        # The watermark stays a day behind the latest row, so that rows of that day still count.
        state.setTimeoutTimestamp((_rhythm(days)[1] - 1) * DAY_SECONDS * 1000)
    for late in overdue:
        gap, due = _rhythm(late)
        yield pd.DataFrame({"team_id": [key[0]], "last_upload": [(EPOCH + pd.Timedelta(days=late[-1])).date()],
                            "usual_gap": [gap], "due_date": [(EPOCH + pd.Timedelta(days=due)).date()]})


def overdue_uploads(counts: DataFrame) -> DataFrame:
    """One row per alert, from a stream of count rows in the order of ``loaded_at``.

    A later upload doesn't take an alert back. Teams with fewer than six upload days get none.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    day = F.unix_date(F.to_date("loaded_at"))
    uploads = (counts.select("team_id", day.alias("day"), F.timestamp_seconds(day * F.lit(DAY_SECONDS).cast("long")).alias("at"))
               .withWatermark("at", "1 day").dropDuplicates(["team_id", "day", "at"]))
    return uploads.groupBy("team_id").applyInPandasWithState(
        _team_alerts, ALERT_SCHEMA, "days array<int>, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout)


def run_overdue_uploads(counts: DataFrame, root: str, available_now: bool = True):
    """Append alerts to ``<root>/alerts`` as they arise; returns the started query."""
    writer = (overdue_uploads(counts).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{root}/stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(f"{root}/alerts")
