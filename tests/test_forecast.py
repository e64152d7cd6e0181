"""The hourly forecast against a brute-force computation on rows built here."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from shiftmetrics.config import AnalysisOptions
from shiftmetrics.operators import forecast
from shiftmetrics.plans.analysis import TeamAnalysis
from shiftmetrics.sources import tables

from conftest import hourly_rows, inputs


def test_forecast_matches_brute_force(spark):
    start = dt.date(2025, 1, 1)
    rows = []
    for d in range(40):
        day = start + dt.timedelta(days=d)
        for hour in (0, 8, 13):
            if (d + hour) % 5 == 0:
                continue  # some hours unreported
            n = (d * 7 + hour * 3) % 17
            rows.append((day.isoformat(), str(hour), str(n)))
            if hour == 13 and d % 3 == 0:
                rows.append((day.isoformat(), "13", "2"))  # a second sample of the hour
    rows.append(("junk", "8", "99"))  # undated rows never enter the history
    a = TeamAnalysis(inputs(spark, hourly_rows(spark, rows)), AnalysisOptions())
    got = {(r.forecast_date, r.hour): (r.expected_incidents, r.samples, r.worker_count)
           for r in forecast.hourly_load_forecast(a.slots, a.lookup, 7, 4, 0.5).collect()}

    totals = defaultdict(float)
    for date_text, hour, n in rows:
        if date_text != "junk":
            totals[(dt.date.fromisoformat(date_text), int(hour))] += float(n)
    last = max(d for d, _ in totals)
    by_slot = defaultdict(list)
    for (d, h), v in totals.items():
        if d > last - dt.timedelta(weeks=4):
            by_slot[(d.weekday(), h)].append((0.5 ** ((last - d).days // 7), v))
    workers = {0: 2, 8: 3, 13: 7}
    expected = {}
    for k in range(1, 8):
        day = last + dt.timedelta(days=k)
        for h in (0, 8, 13):
            vals = by_slot.get((day.weekday(), h))
            if vals:
                expected[(day, h)] = (round(sum(w * v for w, v in vals) / sum(w for w, _ in vals), 2), len(vals), workers[h])
    assert got.keys() == expected.keys()
    for key, (mean, samples, staff) in expected.items():
        g = got[key]
        assert abs(g[0] - mean) < 0.011 and g[1] == samples and g[2] == staff


def test_backtest_uses_only_what_was_known(spark):
    start, history, counts = dt.date(2024, 10, 1), defaultdict(list), {}
    for d in range(120):
        for hour in (0, 8, 13) if d > 90 else (8, 13):  # hour 0 is new in the held-out weeks
            if (d + hour) % 6:
                counts[start + dt.timedelta(days=d), hour] = (d * 7 + hour * 3) % 17
    last = max(d for d, _ in counts)
    split = last - dt.timedelta(days=28)
    for (d, h), n in counts.items():
        if d <= split:
            for key in ((h, d.weekday()), h, None):
                history[key].append((0.88 ** ((split - d).days // 7), n, d > split - dt.timedelta(days=56)))

    def tested(change):
        rows = [(d.isoformat(), str(h), str(n + change * (d > split))) for (d, h), n in counts.items()]
        slots = TeamAnalysis(inputs(spark, hourly_rows(spark, rows)), AnalysisOptions()).slots
        return {(r.date, r.hour): (r.actual, r.forecast, r.baseline) for r in forecast.forecast_backtest(slots).collect()}

    found, changed = tested(0), tested(5)
    assert found.keys() == {k for k in counts if k[0] > split}
    for (d, h), (actual, predicted, baseline) in found.items():
        known = next(history[key] for key in ((h, d.weekday()), h, None) if history[key])
        recent = [n for _, n, new in known if new] if (h, d.weekday()) in history else [n for _, n, _ in known]
        assert actual == counts[d, h] and changed[d, h] == (actual + 5, predicted, baseline)
        assert abs(predicted - sum(w * n for w, n, _ in known) / sum(w for w, _, _ in known)) < 1e-8
        assert abs(baseline - sum(recent) / len(recent)) < 1e-8


def test_history_is_dealt_out_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 10)
    rows = hourly_rows(spark, [dict(team_id=1 + i % 40, date_text="2025-01-01", hour_text=str(i % 24),
                                    incidents_text="3") for i in range(240)])
    a = TeamAnalysis(inputs(spark, rows))
    tested = forecast.forecast_backtest(a.slots_by_team)
    assert tested.rdd.getNumPartitions() == 24
    assert sorted(a.slots_by_team.collect()) == sorted(a.slots.collect())
