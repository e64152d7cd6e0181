"""Worked examples of every rule, on small inputs built here."""

from __future__ import annotations

import datetime as dt

import pytest

from shiftmetrics.config import AnalysisOptions
from shiftmetrics.operators import calendar, daily, hourly, observations, scorecard, staffing
from shiftmetrics.plans.analysis import TeamAnalysis

from conftest import FIXED_DAY, default_roster, hourly_rows, inputs, teams_table

OPTS = AnalysisOptions(default_date=FIXED_DAY)


def analysis(spark, rows, **kw) -> TeamAnalysis:
    return TeamAnalysis(inputs(spark, hourly_rows(spark, rows), **kw), OPTS)


def as_dicts(df, order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_default_roster_staffing(spark):
    got = staffing.staffing_by_hour(default_roster(spark), teams_table(spark)).orderBy("hour")
    workers = [r.workers for r in got.collect()]
    assert workers == [2, 2, 2, 2, 2, 2, 2, 3, 3, 4, 5, 6, 6, 7, 7, 7, 7, 4, 4, 5, 4, 3, 3, 2]
    assert sum(workers) == 94


def test_roster_without_night_shift_leaves_hours_uncovered(spark):
    roster = default_roster(spark).where("shift <> 'night'")
    rows = [("2025-02-01", "0", "9"), ("2025-02-01", "8", "9")]
    a = analysis(spark, rows, roster=roster)
    obs = as_dicts(a.observations, ["hour"])
    assert [(o["workers"], o["incidents_per_worker"]) for o in obs] == [(0, None), (3, 3.0)]
    unc = observations.uncovered_hours(a.measured).collect()
    assert [(r.hour, r.observations, r.incidents) for r in unc] == [(0, 1, 9.0)]


def test_three_night_hours_example(spark):
    a = analysis(spark, [("2025-02-01", "0", "9"), ("2025-02-01", "1", "14"),
                         ("2025-02-01", "2", "16")])
    obs = as_dicts(a.observations, ["hour"])
    assert [(o["workers"], o["incidents_per_worker"]) for o in obs] == [(2, 4.5), (2, 7.0), (2, 8.0)]
    (d,) = a.daily.collect()
    assert (d.date, d.day_name, d.day, d.total_incidents, d.day_shift_avg, d.night_shift_avg,
            d.day_target_met, d.night_target_met) == (
        dt.date(2025, 2, 1), "Lauantai", 1, 39.0, 0.0, 6.5, False, True)
    report = daily.daily_report(a.daily).first()
    assert (report.day_result, report.night_result) == ("0.00 ❌", "6.50 ✅")
    sc = {r.band: r for r in a.scorecard.collect()}
    assert (sc["day"].avg_per_worker, sc["day"].gap, sc["day"].target_met) == (0.0, -5.1, False)
    assert (sc["night"].avg_per_worker, sc["night"].gap, sc["night"].target_met) == (6.5, 1.9, True)
    assert a.verdicts.first().verdict == "night_only"
    assert [r.hour for r in a.problem_hours.collect()] == [0]
    rec = {r.band: r for r in a.recommendations.collect()}
    assert (rec["day"].problem_count, rec["day"].action, rec["day"].problem_list) == (0, "none", "")
    assert (rec["night"].problem_count, rec["night"].action, rec["night"].problem_list) == (
        1, "add_staff", "00:00 4.50")
    cal = a.calendar.collect()
    counts = {}
    for c in cal:
        counts[c.status] = counts.get(c.status, 0) + 1
    assert len(cal) == 35 and counts == {"padding": 7, "no_data": 27, "one": 1}


F3_ROWS = [("2025-02-03", "7", "18"), ("2025-02-03", "0", "10"),
           ("2025-02-04", "7", "18"), ("2025-02-04", "0", "8"),
           ("2025-02-05", "7", "12"), ("2025-02-05", "23", "16"),
           ("2025-02-06", "7", "12"), ("2025-02-06", "13", "14")]


def test_all_four_outcomes_and_ties(spark):
    a = analysis(spark, F3_ROWS)
    d = as_dicts(a.daily, ["date"])
    assert [(r["total_incidents"], r["day_shift_avg"], r["night_shift_avg"]) for r in d] == [
        (28.0, 6.0, 5.0), (26.0, 6.0, 4.0), (28.0, 4.0, 8.0), (26.0, 3.0, 0.0)]
    status = [r.status for r in daily.day_status(a.daily).orderBy("date").collect()]
    assert status == ["both", "one", "one", "neither"]
    prof = as_dicts(a.hourly, ["hour"])
    assert [(p["hour"], p["avg_incidents"], p["worker_count"], p["incidents_per_worker"],
             p["days_count"]) for p in prof] == [
        (0, 9.0, 2, 4.5, 2), (7, 15.0, 3, 5.0, 4), (13, 14.0, 7, 2.0, 1), (23, 16.0, 2, 8.0, 1)]
    assert sorted(r.hour for r in a.problem_hours.collect()) == [0, 7, 13]
    sc = {r.band: r for r in a.scorecard.collect()}
    assert (sc["day"].avg_per_worker, sc["day"].gap) == (4.4, -0.7)
    assert (sc["night"].avg_per_worker, sc["night"].gap) == (5.67, 1.07)
    att = {r.band: r for r in daily.target_attainment(a.daily).collect()}
    assert all((att[b].days_met, att[b].total_days, att[b].pct_met) == (2, 4, 50.0) for b in att)
    assert daily.busiest_day(a.daily).first().date == dt.date(2025, 2, 3)
    assert daily.quietest_day(a.daily).first().date == dt.date(2025, 2, 4)


def test_verdict_on_each_date_alone(spark):
    got = []
    for day in ("2025-02-03", "2025-02-04", "2025-02-05", "2025-02-06"):
        a = analysis(spark, [r for r in F3_ROWS if r[0] == day])
        got.append(a.verdicts.first().verdict)
    assert got == ["both", "day_only", "night_only", "neither"]


def test_flags_use_unrounded_means_and_problems_rounded(spark):
    a = analysis(spark, [("2025-02-01", "7", "15.29"), ("2025-02-01", "0", "9.192")])
    (d,) = a.daily.collect()
    assert (d.day_shift_avg, d.night_shift_avg) == (5.1, 4.6)
    assert (d.day_target_met, d.night_target_met) == (False, False)
    assert a.problem_hours.count() == 0
    assert daily.daily_report(a.daily).first().day_result == "5.10 ❌"


F5_ROWS = [("7", "12"), (" 7 ", "6"), ("7.5", "9"), ("23", "-4"), ("0", "0"),
           ("23.5", "5"), ("24", "5"), ("-1", "5"), ("07:00", "5"), (None, "5"),
           ("8", "1,5"), ("8", "NaN"), ("8", "inf"), ("8", "7d"), ("8", None)]


def test_dirty_numbers(spark):
    a = analysis(spark, [("2025-02-01", h, n) for h, n in F5_ROWS])
    counts = observations.validation_counts(a.parsed).first()
    assert (counts.loaded_rows, counts.valid_rows, counts.rejected_rows) == (15, 5, 10)
    reasons = {r.source_row: r.reason for r in observations.rejected_rows(a.parsed).collect()}
    assert sorted(reasons.values()) == sorted(
        ["hour_out_of_range"] * 3 + ["hour_not_number"] * 2 + ["count_not_number"] * 5)
    (d,) = a.daily.collect()
    assert (d.total_incidents, d.day_shift_avg, d.night_shift_avg) == (23.0, 3.0, -1.0)
    h7 = a.hourly.where("hour = 7").first()
    assert (h7.avg_incidents, h7.incidents_per_worker, h7.days_count) == (9.0, 3.0, 2)
    obs = {r.hour: r.workers for r in a.observations.collect()}
    assert obs[7.5] == 3


def test_missing_required_column_raises(spark):
    rows = hourly_rows(spark, [("2025-02-01", "0", "1")]).drop("hour_text")
    with pytest.raises(ValueError, match="hour_text"):
        inputs(spark, rows)


def dates_of(spark, rows):
    a = analysis(spark, rows)
    return a, [r.obs_date for r in a.observations.orderBy("source_row").collect()]


def test_dates_from_serials_and_text(spark):
    _, got = dates_of(spark, [dict(date_serial=v, hour_text="0", incidents_text="10")
                              for v in (45689.0, 45689.75, 1.0, 60.0, 61.0, 20250201.0)])
    assert got == [dt.date(2025, 2, 1), dt.date(2025, 2, 1), dt.date(1899, 12, 31),
                   dt.date(1900, 2, 28), dt.date(1900, 3, 1), None]


def test_partly_undated_team_keeps_undated_rows_out_of_daily(spark):
    a, got = dates_of(spark, [("2025-02-01", "0", "10"), ("junk", "0", "10"),
                              ("2025-02-30", "0", "10"), ("45689", "0", "10")])
    assert got == [dt.date(2025, 2, 1), None, None, None]
    assert a.daily.count() == 1
    assert a.hourly.first().days_count == 4
    assert observations.validation_counts(a.parsed).first().undated_rows == 3
    names = [r.day_name for r in a.observations.orderBy("source_row").collect()]
    assert names == ["Lauantai", "Tuntematon", "Tuntematon", "Tuntematon"]


def test_team_without_dates_gets_the_default_date(spark):
    a, got = dates_of(spark, [("junk", "0", "10"), (None, "0", "10")])
    assert got == [FIXED_DAY, FIXED_DAY]
    obs = a.observations.collect()
    assert {(o.day_name, o.day, o.date_str) for o in obs} == {("Tuntematon", 1, "2025-06-15")}
    (d,) = a.daily.collect()
    assert (d.date, d.day_name, d.day, d.total_incidents) == (FIXED_DAY, "Tuntematon", 1, 20.0)


def test_teams_are_independent(spark):
    rows = hourly_rows(spark, [("2025-02-01", "0", "10")], team_id=500).union(
        hourly_rows(spark, [("junk", "0", "10")], team_id=1900001, file="g.xlsx"))
    a = TeamAnalysis(inputs(spark, rows), OPTS)
    dates = {r.team_id: r.date for r in a.daily.collect()}
    assert dates == {500: dt.date(2025, 2, 1), 1900001: FIXED_DAY}
    sc = {(r.team_id, r.band): r.target for r in a.scorecard.collect()}
    assert sc[(1900001, "day")] == 5.1 and sc[(1900001, "night")] == 4.6


def test_team_targets_override_defaults(spark):
    teams = teams_table(spark, rows=((500, 4.0, 5.0),))
    a = analysis(spark, [("2025-02-01", "0", "9"), ("2025-02-01", "7", "12")], teams=teams)
    (d,) = a.daily.collect()
    assert (d.day_target_met, d.night_target_met) == (True, False)


@pytest.mark.parametrize("month, cells, padding", [
    (dt.date(2021, 2, 1), 28, 0), (dt.date(2024, 2, 1), 35, 6),
    (dt.date(2025, 2, 1), 35, 7), (dt.date(2025, 3, 1), 42, 11)])
def test_month_grids(spark, month, cells, padding):
    months = spark.createDataFrame([(500, month)], "team_id bigint, month_start date")
    grid = calendar.month_cells(months).collect()
    assert len(grid) == cells
    assert sum(1 for g in grid if g.date is None) == padding
    assert all(g.day == 0 for g in grid if g.date is None)
    first = min((g for g in grid if g.day == 1), key=lambda g: g.week_row)
    assert first.week_row == 0 and first.weekday_idx == month.weekday()


def test_calendar_matches_full_dates(spark):
    a = analysis(spark, [("2025-01-31", "0", "10"), ("2025-02-01", "0", "10")])
    first = a.calendar.collect()
    assert {(c.year, c.month) for c in first} == {(2025, 1)}
    jan1 = [c for c in first if c.date == dt.date(2025, 1, 1)][0]
    assert jan1.status == "no_data" and jan1.total_incidents is None
    assert calendar.calendar_status(a.daily, "all").count() == 70


def test_empty_band_averages_zero_and_scorecard_keeps_both_bands(spark):
    a = analysis(spark, [("2025-02-01", "8", "30")])
    assert a.scorecard.count() == 2
    night = a.scorecard.where("band = 'night'").first()
    assert (night.avg_per_worker, night.target_met) == (0.0, False)
    dist = {r.verdict: (r.teams, r.share_pct) for r in scorecard.verdict_distribution(a.verdicts).collect()}
    assert dist == {"both": (0, 0.0), "day_only": (1, 100.0), "night_only": (0, 0.0),
                    "neither": (0, 0.0)}


def test_recommendation_lists_in_hour_order(spark):
    rows = [("2025-02-01", h, "1") for h in ("22", "9", "8", "0", "3")]
    rec = {r.band: r for r in analysis(spark, rows).recommendations.collect()}
    assert rec["day"].problem_list == "08:00 0.33, 09:00 0.25, 22:00 0.33"
    assert rec["night"].problem_list == "00:00 0.50, 03:00 0.50"
    assert rec["day"].action == "reduce_or_reassign" and rec["night"].action == "add_staff"


def test_headcount_for_target(spark):
    a = analysis(spark, [("2025-02-01", "13", "14"), ("2025-02-01", "0", "10")])
    got = {r.hour: (r.worker_count, r.max_workers, r.change)
           for r in hourly.headcount_for_target(a.hourly_agg).collect()}
    assert got == {13: (7, 2, -5), 0: (2, 2, 0)}


def test_missing_hours(spark):
    a = analysis(spark, [("2025-02-01", str(h), "1") for h in range(24) if h not in (3, 17)])
    r = daily.missing_hours(a.daily_full).first()
    assert (r.missing_count, list(r.missing)) == (2, [3, 17])
