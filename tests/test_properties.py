"""Properties that hold for any input: rounding, partitioning, team independence, grids."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftmetrics.config import AnalysisOptions
from shiftmetrics.functions.numbers import round2
from shiftmetrics.operators import calendar, observations
from shiftmetrics.plans.analysis import TeamAnalysis
from shiftmetrics.sources.tables import Inputs, load_inputs
from shiftmetrics.testing import normalized_rows

from conftest import FIXED_DAY, hourly_rows, inputs

SLOW = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows_of(df):
    return normalized_rows([tuple(r) for r in df.collect()])


@SLOW
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_round2_equals_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in values]


@SLOW
@given(st.integers(min_value=1, max_value=9999), st.integers(min_value=1, max_value=12))
def test_month_grids_hold_whole_weeks(spark, year, month):
    start = dt.date(year, month, 1)
    grid = calendar.month_cells(spark.createDataFrame([(1, start)], "team_id bigint, month_start date"))
    cells = grid.collect()
    in_month = sorted(c.date for c in cells if c.date is not None)
    assert len(cells) % 7 == 0 and len(cells) in (28, 35, 42)
    assert in_month[0] == start and in_month[-1].month == month
    assert len(in_month) == (in_month[-1] - start).days + 1


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    base = load_inputs(spark, f"{data_dir}/odd")
    opts = AnalysisOptions(default_date=FIXED_DAY)
    expect = TeamAnalysis(base, opts)
    for n in (1, 7, 23):
        shuffled = Inputs(base.hourly_counts.repartition(n), base.shift_rosters.repartition(3),
                          base.teams)
        a = TeamAnalysis(shuffled, opts)
        assert rows_of(a.daily) == rows_of(expect.daily)
        assert rows_of(a.hourly) == rows_of(expect.hourly)
        assert rows_of(a.scorecard) == rows_of(expect.scorecard)


def test_each_team_equals_its_own_run(spark, data_dir):
    base = load_inputs(spark, f"{data_dir}/odd")
    opts = AnalysisOptions(default_date=FIXED_DAY)
    together = TeamAnalysis(base, opts)
    team_ids = [r[0] for r in base.hourly_counts.select("team_id").distinct().limit(3).collect()]
    for t in team_ids:
        alone = TeamAnalysis(Inputs(base.hourly_counts.where(F.col("team_id") == t),
                                    base.shift_rosters, base.teams), opts)
        assert rows_of(alone.daily) == rows_of(together.daily.where(F.col("team_id") == t))
        assert rows_of(alone.scorecard) == rows_of(together.scorecard.where(F.col("team_id") == t))


def test_loaded_rows_split_into_valid_and_rejected(spark, data_dir):
    a = TeamAnalysis(load_inputs(spark, f"{data_dir}/odd"))
    counts = observations.validation_counts(a.parsed)
    assert counts.where("loaded_rows <> valid_rows + rejected_rows OR undated_rows > valid_rows").count() == 0
    assert counts.agg(F.sum("valid_rows")).first()[0] == a.measured.agg(F.sum("rows")).first()[0]
    assert counts.agg(F.sum("rejected_rows")).first()[0] == observations.rejected_rows(a.parsed).count()


def test_daily_totals_sum_to_dated_incidents(spark, data_dir):
    a = TeamAnalysis(load_inputs(spark, f"{data_dir}/odd"), AnalysisOptions(default_date=FIXED_DAY))
    total = a.daily.agg(F.sum("total_incidents")).first()[0]
    dated = a.observations.where(F.col("obs_date").isNotNull()).agg(F.sum("incidents")).first()[0]
    assert abs(total - dated) < 1e-6 * max(1.0, abs(dated))


def test_strict_mode_rejects_input_without_valid_rows(spark):
    import pytest

    rows = hourly_rows(spark, [("2025-02-01", "24", "5"), ("2025-02-01", "7", "NaN")])
    with pytest.raises(ValueError, match="no valid"):
        TeamAnalysis(inputs(spark, rows), AnalysisOptions(strict=True)).measured
