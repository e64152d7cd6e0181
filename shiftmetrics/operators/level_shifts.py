"""Dates on which a team's load per worker changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.numbers import snap

TIED = 1e-9


def change_points(values: np.ndarray, least: int = 14, strictness: float = 3.0) -> list[int]:
    """Where the best split of a series into levels of at least ``least`` values begins a new level.

    It has the least sum of squared distances from the levels' means plus a price per further level,
    which grows with the noise between neighbours. The best split of every beginning of the series is
    worked out in turn; of equally good ones the one with fewer, then earlier changes is taken.
    """
    n = len(values)
    if n < 2 * least:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    price = strictness * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    best, splits = np.full(n + 1, np.inf), [()] * (n + 1)
    best[0] = -price
    for end in range(least, n + 1):
        starts = np.concatenate([[0], np.arange(least, end - least + 1)])
        inner = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = best[starts] + inner + price
        tied = starts[costs <= costs.min() + TIED]
        best[end] = costs.min()
        splits[end] = min(((*splits[s], int(s)) if s else () for s in tied), key=lambda c: (len(c), c))
    return list(splits[n])


def load_level_shifts(staffed: DataFrame) -> DataFrame:
    """The levels of each team's daily load per worker: one row per level, in dates.

    ``staffed`` holds incidents, rows and workers per team, date and hour. A date's value is the mean
    load per worker of its rows; rows with nobody on duty are left out, and so are dates with no others.
    ``change`` compares a level's mean with the one before. A team is one group of at most as many
    rows as there are dates.
    """
    daily = (staffed.where("workers > 0").groupBy("team_id", "date")
             .agg(snap(F.sum(F.col("incidents") / F.col("workers")) / F.sum("rows")).alias("value")))

    def levels(team: pd.DataFrame) -> pd.DataFrame:
        team = team.sort_values("date", ignore_index=True)
        starts = [0, *change_points(team["value"].to_numpy())]
        parts = [team.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(team)])]
        means = pd.Series([part["value"].mean() for part in parts])
        return pd.DataFrame({"team_id": team["team_id"].iloc[0], "from_date": [p["date"].iloc[0] for p in parts],
                             "to_date": [p["date"].iloc[-1] for p in parts], "dates": [len(p) for p in parts],
                             "mean_load": means, "change": means.diff()})

    known = daily.where(F.col("team_id").isNotNull())
    return known.groupBy("team_id").applyInPandas(
        levels, "team_id bigint, from_date date, to_date date, dates bigint, mean_load double, change double")
