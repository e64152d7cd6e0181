"""Approximate quantiles: each value's rank lies near the exact rank (brute force)."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from shiftmetrics.config import AnalysisOptions
from shiftmetrics.operators import daily, scorecard
from shiftmetrics.plans.analysis import TeamAnalysis
from shiftmetrics.sources.tables import load_inputs

from conftest import FIXED_DAY


def rank_ok(values: list[float], got: float, q: float, tolerance: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n + 1e-9


def test_load_quantiles_are_within_rank_tolerance(spark, data_dir):
    a = TeamAnalysis(load_inputs(spark, f"{data_dir}/odd"), AnalysisOptions(default_date=FIXED_DAY))
    groups = defaultdict(list)
    for r in a.staffed_rows.where(F.col("incidents_per_worker").isNotNull()).select(
            "team_id", "band", "incidents_per_worker").collect():
        groups[(r.team_id, r.band)].append(r.incidents_per_worker)
    result = scorecard.approx_load_quantiles(a.staffed_rows).collect()
    assert {(r.team_id, r.band) for r in result} == set(groups)
    for r in result:
        values = groups[(r.team_id, r.band)]
        assert r.n == len(values)
        assert rank_ok(values, r.p50, 0.5, 0.01) and rank_ok(values, r.p90, 0.9, 0.01)


def test_daily_total_quantiles_are_within_rank_tolerance(spark, data_dir):
    a = TeamAnalysis(load_inputs(spark, f"{data_dir}/odd"), AnalysisOptions(default_date=FIXED_DAY))
    months = defaultdict(list)
    for r in a.daily.select("date", "total_incidents").collect():
        months[(r.date.year, r.date.month)].append(r.total_incidents)
    result = daily.approx_daily_total_quantiles(a.daily).collect()
    assert {(r.year, r.month) for r in result} == set(months)
    for r in result:
        values = months[(r.year, r.month)]
        assert r.days == len(values)
        assert all(rank_ok(values, v, q, 0.005) for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))
