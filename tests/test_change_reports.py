"""Staffing changes, the common clock, restated days and unusual hours on rows built here."""

from __future__ import annotations

import datetime as dt

from shiftmetrics.operators import common_clock, outliers, roster_changes
from shiftmetrics.operators.current_rows import current_rows
from shiftmetrics.plans.analysis import TeamAnalysis

from conftest import LOADED, TEAM, hourly_rows, inputs

PERIOD_SCHEMA = ("period_id bigint, team_id bigint, shift string, starts string, ends string, "
                 "headcount int, valid_from date, valid_to date")


def day(n: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_stages_match_brute_force(spark):
    # shift hours, head count, first and last day of validity
    periods = [((8, 16), 2, None, day(9)), ((8, 16), 2, day(10), None), ((22, 6), 1, day(5), day(7)),
               ((8, 16), 3, day(14), day(14)), ((0, 0), 9, day(30), day(20)), ((9, 10), 4, day(19), day(40)),
               ((8, 16), None, day(3), None), ((1, 2), 5, day(-90), day(-60))]
    roster = spark.createDataFrame(
        [(i, TEAM, "s", f"{a:02}:15", f"{b}:00", n, start, end) for i, ((a, b), n, start, end) in enumerate(periods)],
        PERIOD_SCHEMA)
    seen = [(d, h, (d * 5 + h) % 11) for d in range(21) for h in (0, 8, 9, 23) if d not in (6, 14) and (d + h) % 4]
    rows = [(day(d).isoformat(), str(h), str(n)) for d, h, n in seen] + [("junk", "8", "50")]
    slots = TeamAnalysis(inputs(spark, hourly_rows(spark, rows))).slots
    got = sorted(map(tuple, roster_changes.roster_change_results(slots, roster).collect()))

    def staff(date):
        in_force = [(a, b, n or 0) for (a, b), n, start, end in periods
                    if (start is None or start <= date) and (end is None or date <= end)]
        return [sum(n for a, b, n in in_force if (a <= h < b if a < b else h >= a or h < b)) for h in range(24)]

    days = sorted({d for d, _, _ in seen})
    stages = []
    for d in range(days[0], days[-1] + 1):
        if not stages or stages[-1][2] != staff(day(d)):
            stages.append([d, d, staff(day(d))])
        stages[-1][1] = d
    expected, before = [], {}
    for first, last, workers in stages:
        own = [(h, n) for d, h, n in seen if first <= d <= last]
        means = {}
        for band, hours in (("day", range(7, 23)), ("night", (*range(7), 23))):
            loads = [n / workers[h] for h, n in own if h in hours and workers[h]]
            means[band] = sum(loads) / len(loads) if loads else None
        change = [round(means[b] - before[b], 2) if means[b] is not None and before.get(b) is not None else None
                  for b in means]
        expected.append((TEAM, day(first), day(last), sum(workers), len(own),
                         *[None if m is None else round(m, 2) for m in means.values()], *change))
        before = means
    assert len(expected) > 5
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    for g, e in zip(got, expected):
        assert all((x is None) == (y is None) and abs((x or 0) - (y or 0)) < 0.011 for x, y in zip(g[5:], e[5:]))


def test_team_without_roster_is_one_stage(spark):
    slots = TeamAnalysis(inputs(spark, hourly_rows(spark, [("2025-01-01", "8", "5"), ("2025-01-03", "8", "5")]))).slots
    (row,) = roster_changes.roster_change_results(slots, spark.createDataFrame([], PERIOD_SCHEMA)).collect()
    assert tuple(row) == (TEAM, day(0), day(2), 0, 2, None, None, None, None)


def test_clock_changes_and_odd_zones(spark):
    zones = spark.createDataFrame([(1, " Asia/Kathmandu "), (TEAM, "europe/helsinki"), (2, "UTC+3")],
                                  "team_id bigint, time_zone string")
    rows = [
        {"date_text": "2025-03-30", "hour_text": "3", "incidents_text": "4"},  # skipped, so it counts as 4:00
        {"date_text": "2025-03-30", "hour_text": "4", "incidents_text": "6"},
        {"date_text": "2025-03-30", "hour_text": "4.5", "incidents_text": "1"},
        {"date_text": "2025-10-26", "hour_text": "3", "incidents_text": "8"},  # occurs twice, the first is meant
        {"team_id": 1, "date_text": "2025-10-26", "hour_text": "6", "incidents_text": "5"},  # 00:15 UTC
        {"team_id": 2, "date_text": "2025-01-01", "hour_text": "2", "incidents_text": "3"},
        {"date_text": "none", "hour_text": "3", "incidents_text": "9"},
    ]
    measured = TeamAnalysis(inputs(spark, hourly_rows(spark, rows))).measured
    got = {tuple(r) for r in common_clock.common_clock_load(measured, zones).collect()}
    assert got == {
        (dt.datetime(2025, 3, 30, 1), 1, 11.0, 4, 2.75),
        (dt.datetime(2025, 10, 26, 0), 2, 13.0, 2, 6.5),
        (dt.datetime(2025, 1, 1, 0), 1, 3.0, 0, None),
    }


def test_only_corrections_restate_a_day(spark):
    later = LOADED + dt.timedelta(days=1)

    def row(row_id, sheet_row, date, count, loaded=LOADED):
        return {"row_id": row_id, "source_row": sheet_row, "date_text": date, "hour_text": "8",
                "incidents_text": count, "loaded_at": loaded}

    rows = [row(1, 2, "2025-01-01", "30"), row(2, 2, "2025-01-01", "3", later),  # corrected
            row(3, 3, "2025-01-02", "30"), row(4, 3, "2025-01-02", "30.0", later),  # sent again unchanged
            row(5, 4, "2025-01-03", "30"), row(6, 4, "2025-01-04", "30", later),  # moved to another date
            row(7, 5, "2025-01-05", "30"), row(7, 5, "2025-01-05", "30"),  # delivered twice
            row(8, 6, "2025-01-06", "9"), row(9, 6, "2025-01-06", "x", later), row(10, 6, "2025-01-06", "9", later)]
    got = sorted(map(tuple, TeamAnalysis(inputs(spark, hourly_rows(spark, rows))).restated_days.collect()))
    assert got == [(TEAM, day(0), 30.0, 3.0, True, False, False, False),
                   (TEAM, day(2), 30.0, None, True, None, False, None),
                   (TEAM, day(3), None, 30.0, None, True, None, False)]


def test_a_mistyped_count_is_unusual(spark):
    rows = [((day(7 * w)).isoformat(), "8", str(20 + w % 3)) for w in range(9)]
    rows += [(day(63).isoformat(), "8", "200"), (day(63).isoformat(), "8.5", "10")]
    rows += [(day(7 * w + 1).isoformat(), "8", "500" if w == 3 else "5") for w in range(7)]  # too few to judge
    parsed = TeamAnalysis(inputs(spark, hourly_rows(spark, rows))).parsed
    (found,) = outliers.unusual_hours(parsed).collect()
    assert tuple(found) == (TEAM, day(63), 8, 210.0, 21.0, 1.0, ["f.xlsx"])


def test_versions_are_dealt_out_before_they_are_sorted(spark):
    rows = current_rows(hourly_rows(spark, [("2025-02-01", "8", "5")]))
    above, below = rows._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "Sort" in above and "Sort" not in below


def test_stages_are_summed_without_sorting_observations_again(spark):
    slots = TeamAnalysis(inputs(spark, hourly_rows(spark, [("2025-01-01", "8", "5")]))).slots
    found = roster_changes.roster_change_results(slots, spark.createDataFrame([], PERIOD_SCHEMA))
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
