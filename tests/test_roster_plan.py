"""The leanest roster against an exhaustive search over small rosters built here."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftmetrics.operators import roster_plan
from shiftmetrics.plans.analysis import TeamAnalysis

from conftest import ROSTER_SCHEMA, hourly_rows, inputs


def covered(shifts):
    return np.array([[int(s <= h < e if s < e else h >= s or h < e) for s, e in shifts]
                     for h in range(24)])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 23), st.integers(0, 23)), min_size=1, max_size=5, unique=True),
       st.dictionaries(st.integers(0, 23), st.integers(1, 3), max_size=12))
def test_choice_is_the_leanest(shifts, needs):
    cover = covered(shifts)
    need = np.array([needs.get(h, 0) for h in range(24)])
    wanted = cover.any(axis=1)
    least = min(int(cover.sum(axis=0) @ counts)
                for counts in itertools.product(range(4), repeat=len(shifts))
                if np.all((cover @ counts)[wanted] >= need[wanted]))
    chosen = roster_plan.leanest_headcounts(cover, need)
    assert np.all((cover @ chosen)[wanted] >= need[wanted])
    assert int(cover.sum(axis=0) @ chosen) == least


def test_many_shifts_are_planned_quickly():
    pick = random.Random(5)
    shifts = [(s, (s + n) % 24) for s in range(20) for n in (7, 8, 10)]
    need = np.array([pick.randrange(40) for _ in range(24)])
    start = time.monotonic()
    chosen = roster_plan.leanest_headcounts(covered(shifts), need)
    assert time.monotonic() - start < 1
    assert np.all(covered(shifts) @ chosen >= need)


def test_plan_for_a_team(spark):
    roster = spark.createDataFrame(
        [(1, 500, "night", "19:15", "07:15", 2), (2, 500, "morning", "07:00", "17:00", 3),
         (3, 500, "morning", "07:00", "17:00", 3)], ROSTER_SCHEMA)
    rows = [("2025-02-01", str(h), "20") for h in range(24)]
    unstaffed = hourly_rows(spark, [("2025-02-01", "8", "20")], team_id=7)
    a = TeamAnalysis(inputs(spark, hourly_rows(spark, rows).union(unstaffed), roster=roster))
    plan = {(r.team_id, r.start_hour, r.end_hour): (r.headcount, r.worker_hours, r.uncovered)
            for r in roster_plan.roster_plan(roster, a.hourly_agg).collect()}
    # 20 incidents an hour: 3 workers at 5.1 by day, 4 at 4.6 by night.
    assert plan == {(500, 7, 17): (3, 78, [17, 18]), (500, 19, 7): (4, 78, [17, 18]),
                    (7, None, None): (None, 0, [8])}
