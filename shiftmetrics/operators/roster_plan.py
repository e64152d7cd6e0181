"""Choosing shift head counts per team: the fewest worker-hours that staff every hour.

An hour with load needs the most workers that still meet its band target,
floor(mean / target), and at least one. A team's shifts keep their rostered
hours; each gets a whole head count, so that every hour any shift covers has at
least its need on duty. Where shifts overlap, staff may exceed the need.

Spark reduces each team to 24 needs and its distinct shifts first. The head
counts then come from an exact search per team: linear programs solved by the
dual simplex method, with branch and bound to make the answer whole.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.bands import band_of, band_target, clock_hour, covers_hour
from shiftmetrics.operators.hourly import most_workers

MOST_WORKERS = 2**31 - 1
NEAR = 1e-4


def cheapest(cost: np.ndarray, rows: np.ndarray, least: np.ndarray) -> np.ndarray | None:
    """The x >= 0 with rows @ x >= least and the smallest cost @ x, or None if there is none.

    Costs are positive, so all slacks form a dual feasible start.
    """
    m, n = rows.shape
    table = np.hstack([-rows, np.eye(m), -least[:, None]]).astype(float)
    reduced = np.concatenate([cost, np.zeros(m)]).astype(float)
    basis = np.arange(n, n + m)
    while True:
        row = int(np.argmin(table[:, -1]))
        if table[row, -1] >= -NEAR / 10:
            break
        usable = np.flatnonzero(table[row, :-1] < -1e-9)
        if not len(usable):
            return None
        column = usable[np.argmin(reduced[usable] / -table[row, usable])]
        table[row] /= table[row, column]
        others = np.arange(m) != row
        table[others] -= np.outer(table[others, column], table[row])
        reduced = reduced - reduced[column] * table[row, :-1]
        basis[row] = column
    x = np.zeros(n + m)
    x[basis] = table[:, -1]
    return x[:n]


def leanest_headcounts(cover: np.ndarray, need: np.ndarray) -> list[int]:
    """Whole head counts per shift that give each hour its need with the fewest worker-hours.

    ``cover`` is a 0/1 table of hours by shifts; hours that no shift covers are left out.
    """
    cost = cover.sum(axis=0)
    wanted = (need > 0) & (cover.sum(axis=1) > 0)
    rows, least = cover[wanted].astype(float), need[wanted].astype(float)
    if not len(rows):
        return [0] * cover.shape[1]
    step = math.gcd(*[int(c) for c in cost])
    # Quantities that are whole in any answer; the total first, as it settles most cases.
    whole = np.vstack([np.ones(cover.shape[1]), cover, np.eye(cover.shape[1])])
    best, best_cost = None, math.inf
    open_cases = [(rows, least)]
    while open_cases:
        rows, least = open_cases.pop()
        x = cheapest(cost, rows, least)
        if x is None or math.ceil((cost @ x - NEAR) / step) * step >= best_cost:
            continue
        rounded = np.ceil(x - NEAR)
        if cost @ rounded < best_cost and np.all(cover[wanted] @ rounded >= need[wanted]):
            best, best_cost = rounded, cost @ rounded
        sums = whole @ x
        split = np.flatnonzero(np.abs(sums - np.round(sums)) > NEAR)
        if len(split):
            side, at = whole[split[0]], math.floor(sums[split[0]])
            open_cases.append((np.vstack([rows, -side]), np.append(least, -at)))
            open_cases.append((np.vstack([rows, side]), np.append(least, at + 1)))
    return [int(v) for v in best]


def _plan(covers: pd.Series, needs: pd.Series) -> pd.Series:
    """Head counts for teams given as 24 needs and, per shift, the 24 hours it covers."""
    return pd.Series([leanest_headcounts(np.array([list(c) for c in cover], dtype=int).T,
                                         np.array(need, dtype=np.int64))
                      if len(cover) else [] for cover, need in zip(covers, needs)], dtype=object)


def roster_plan(rosters: DataFrame, hourly_agg: DataFrame) -> DataFrame:
    """One row per distinct shift (start and end hour) of every team with hourly results.

    ``headcount`` is the proposed staff, ``worker_hours`` the team's total, and
    ``uncovered`` its hours with a need that no shift covers. A team without
    shifts gets one row with NULL hours and head count. A target that is not
    above 0 asks for one worker; needs stop at the largest INT.
    """
    target = band_target(band_of("hour"))
    ratio = F.least(F.round(F.try_divide("mean_incidents", target), 9), F.lit(float(MOST_WORKERS)))
    need = (F.when(F.col("mean_incidents") <= 0, F.lit(0)).when(target <= 0, F.lit(1))
            .otherwise(F.greatest(most_workers(ratio), F.lit(1))))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", need.alias("need"))))
    hours = F.sequence(F.lit(0), F.lit(23))
    teams = (hourly_agg.groupBy("team_id").agg(by_hour.alias("by_hour"))
             .select("team_id", F.transform(hours, lambda h: F.coalesce(
                 F.try_element_at("by_hour", h), F.lit(0))).alias("needs")))
    shift = F.struct(clock_hour("starts").alias("start_hour"), clock_hour("ends").alias("end_hour"))
    shifts = (rosters.select("team_id", shift.alias("s"))
              .where(F.col("s.start_hour").isNotNull() & F.col("s.end_hour").isNotNull())
              .groupBy("team_id").agg(F.sort_array(F.collect_set("s")).alias("shifts")))
    covers = F.transform("shifts", lambda s: F.transform(
        hours, lambda h: covers_hour(s["start_hour"], s["end_hour"], h).cast("int")))
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    headcounts = F.pandas_udf(_plan, "array<long>")
    planned = (teams.join(shifts, "team_id", "left")
               .withColumn("shifts", F.coalesce("shifts", F.array().cast(shifts.schema["shifts"].dataType)))
               .withColumn("covers", covers)
               .withColumn("headcounts", headcounts("covers", "needs")))
    hours_each = F.transform("covers", lambda c: F.aggregate(c, F.lit(0), lambda a, b: a + b))
    worker_hours = F.aggregate(F.zip_with(hours_each, "headcounts", lambda a, b: a * b),
                               F.lit(0).cast("long"), lambda a, b: a + b)
    uncovered = F.filter(hours, lambda h: (F.get("needs", h) > 0)
                         & ~F.exists("covers", lambda c: F.get(c, h) == 1))
    return (planned.select("team_id", worker_hours.alias("worker_hours"), uncovered.alias("uncovered"),
                           F.explode_outer(F.arrays_zip("shifts", "headcounts")).alias("r"))
            .select("team_id", "r.shifts.start_hour", "r.shifts.end_hour",
                    F.col("r.headcounts").alias("headcount"), "worker_hours", "uncovered"))
