"""Storms, level shifts and load drivers against brute force, on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from statistics import median

import numpy as np
import pandas as pd
import pytest

from shiftmetrics.operators import level_shifts, load_drivers, storms
from shiftmetrics.plans.analysis import TeamAnalysis

from conftest import TEAM, hourly_rows, inputs

START = dt.date(2025, 1, 1)


def test_storms_cross_midnight_and_one_calm_hour(spark):
    counts = {(d, h): 4 for d in range(42) for h in range(24) if (d, h) != (9, 1)}
    peaks = {(8, 22): 9, (8, 23): 8, (9, 2): 30, (9, 0): 7, (20, 5): 50, (20, 6): 50, (30, 3): 10, (30, 5): 10, (30, 7): 10, (30, 10): 10}
    counts |= peaks
    rows = [((START + dt.timedelta(days=d)).isoformat(), str(h), str(n)) for (d, h), n in counts.items()]
    found = storms.incident_storms(TeamAnalysis(inputs(spark, hourly_rows(spark, rows))).measured).orderBy("starts_at").collect()

    staff = {r.hour: r.workers for r in TeamAnalysis(inputs(spark, hourly_rows(spark, rows))).measured.collect()}
    usual = lambda d, h: median(n for (e, i), n in counts.items() if i == h and e % 7 == d % 7)
    over = sorted(k for k, n in counts.items() if n > 1.5 * max(usual(*k), 1))
    runs = []
    for d, h in over:
        if runs and 24 * d + h - 24 * runs[-1][-1][0] - runs[-1][-1][1] <= 2:
            runs[-1].append((d, h))
        else:
            runs.append([(d, h)])
    at = lambda d, h: dt.datetime.combine(START, dt.time()) + dt.timedelta(days=d, hours=h)
    want = [(TEAM, at(*r[0]), at(*r[-1]) + dt.timedelta(hours=1), len(r), sum(counts[k] for k in r), sum(counts[k] - usual(*k) for k in r),
             round(sum(counts[k] for k in r) / sum(staff[h] for _, h in r), 2)) for r in runs if len(r) >= 3]
    assert len(want) == 2 and [tuple(r) for r in found] == want


@pytest.mark.parametrize("seed", range(4))
def test_best_split_of_all(seed):
    draw = random.Random(seed)
    values = np.array([draw.gauss(level, 0.3) for level in draw.sample([1, 2, 3], 3) for _ in range(draw.randrange(3, 9))])
    n, least = len(values), 3
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)

    def cost(cuts):
        parts = np.split(values, cuts)
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(cuts) if min(map(len, parts)) >= least else np.inf

    best = min((cuts for k in range(n // least) for cuts in combinations(range(least, n), k)), key=cost)
    assert tuple(level_shifts.change_points(values, least)) == best


def test_levels_of_a_team(spark):
    days = [(TEAM, START + dt.timedelta(days=d), 8, float(6 + 6 * (d >= 20) + d % 2), 1, 2) for d in range(50)]
    rows = [*days, (TEAM, START, 9, 99.0, 1, 0), (7, START, 8, 5.0, 2, 5)]
    staffed = spark.createDataFrame(rows, "team_id bigint, date date, hour int, incidents double, rows bigint, workers bigint")
    found = sorted(map(tuple, level_shifts.load_level_shifts(staffed).collect()), key=lambda r: r[:2])
    change = START + dt.timedelta(days=20)
    assert [r[:4] for r in found] == [(7, START, START, 1), (TEAM, START, change - dt.timedelta(days=1), 20), (TEAM, change, days[-1][1], 30)]
    assert [r[4:] for r in found] == [(0.5, None), (3.25, None), (6.25, 3.0)]


def test_drivers_equal_a_fit_with_all_constants(spark):
    draw = random.Random(4)
    rows = [(team, START + dt.timedelta(days=d), hour, float(draw.randrange(20) + 3 * team + hour), 1, draw.randrange(4))
            for team in (1, 2) for d in range(0, 150, 2) for hour in (3, 9)]
    schema = "team_id bigint, date date, hour int, incidents double, rows bigint, workers bigint"
    found = {r.term: (r.effect, r.std_error) for r in load_drivers.load_drivers(spark.createDataFrame(rows, schema)).collect()}
    groups = sorted({(r[0], r[2]) for r in rows})
    design = np.array([[r[5], *(r[1].isoweekday() == d for d in range(2, 8)), *(r[1].month == m for m in range(2, 6)), *((r[0], r[2]) == g for g in groups)] for r in rows], float)
    load = np.array([r[3] for r in rows])
    effects, (left,), rank, _ = np.linalg.lstsq(design, load)
    errors = np.sqrt(left / (len(rows) - rank) * np.diag(np.linalg.inv(design.T @ design)))
    known = [t for t in load_drivers.TERMS if t not in {f"month_{m}" for m in range(6, 13)}]
    assert list(found) == list(load_drivers.TERMS) and all(found[t] == (None, None) for t in found if t not in known)
    assert np.allclose([found[t] for t in known], np.column_stack([effects, errors])[: len(known)])
    none = load_drivers.load_drivers(spark.createDataFrame([], schema)).collect()
    assert len(none) == 18 and all(r.effect is None and r.std_error is None for r in none)


def test_groups_stay_whole_whatever_the_size_of_batches():
    rows = pd.DataFrame({"team": [1, 1, 1, 1, 2, 3, 3], "hour": [8, 8, 8, 9, 9, 9, 9], "n": range(7)})
    for size in (1, 2, 3, 7):
        parts = list(load_drivers.whole_groups((rows[i : i + size] for i in range(0, 7, size)), ["team", "hour"]))
        assert [n for part in parts for n in part["n"]] == list(range(7))
        assert sum(len(part.groupby(["team", "hour"])) for part in parts) == 4
