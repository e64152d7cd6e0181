"""Every job with a fixed answer against its reference SQL run in DuckDB.

The small scale and the table copy with NULLs, repeated rows and repeated keys
are both checked, over whole tables.
"""

from __future__ import annotations

import pytest

from shiftmetrics import jobs
from shiftmetrics.operators import calendar, current_rows, daily, hourly, observations, scorecard
from shiftmetrics.operators import outliers, restatements, staffing
from shiftmetrics.sources import profile
from shiftmetrics.testing import compare_with_sql

CHECKED = {
    "current_hourly_rows": current_rows.CURRENT_HOURLY_ROWS_SQL,
    "reupload_changes": current_rows.REUPLOAD_CHANGES_SQL,
    "table_profile": profile.TABLE_PROFILE_SQL,
    "preview_rows": profile.PREVIEW_ROWS_SQL,
    "date_format_mix": observations.DATE_FORMAT_MIX_SQL,
    "staffing_by_hour": staffing.STAFFING_BY_HOUR_SQL,
    "roster_checks": staffing.ROSTER_CHECKS_SQL,
    "prepare_observations": observations.PREPARE_OBSERVATIONS_SQL,
    "rejected_rows": observations.REJECTED_ROWS_SQL,
    "validation_counts": observations.VALIDATION_COUNTS_SQL,
    "file_coverage": observations.FILE_COVERAGE_SQL,
    "late_arrivals": observations.LATE_ARRIVALS_SQL,
    "restated_days": restatements.RESTATED_DAYS_SQL,
    "unusual_hours": outliers.UNUSUAL_HOURS_SQL,
    "uncovered_hours": observations.UNCOVERED_HOURS_SQL,
    "repeated_samples": observations.REPEATED_SAMPLES_SQL,
    "hourly_profile": hourly.HOURLY_PROFILE_SQL,
    "queue_hourly_profile": hourly.QUEUE_HOURLY_PROFILE_SQL,
    "problem_hours": hourly.PROBLEM_HOURS_SQL,
    "recommendations": hourly.RECOMMENDATIONS_SQL,
    "headcount_for_target": hourly.HEADCOUNT_FOR_TARGET_SQL,
    "problem_hour_frequency": hourly.PROBLEM_HOUR_FREQUENCY_SQL,
    "hourly_series": hourly.HOURLY_SERIES_SQL,
    "hourly_report": hourly.HOURLY_REPORT_SQL,
    "daily_stats": daily.DAILY_STATS_SQL,
    "day_status": daily.DAY_STATUS_SQL,
    "status_counts": daily.STATUS_COUNTS_SQL,
    "target_attainment": daily.TARGET_ATTAINMENT_SQL,
    "monthly_attainment": daily.MONTHLY_ATTAINMENT_SQL,
    "date_span": daily.DATE_SPAN_SQL,
    "busiest_day": daily.BUSIEST_DAY_SQL,
    "quietest_day": daily.QUIETEST_DAY_SQL,
    "daily_trend": daily.DAILY_TREND_SQL,
    "daily_report": daily.DAILY_REPORT_SQL,
    "missing_hours": daily.MISSING_HOURS_SQL,
    "monthly_scorecard": daily.MONTHLY_SCORECARD_SQL,
    "shift_scorecard": scorecard.SHIFT_SCORECARD_SQL,
    "overall_verdict": scorecard.OVERALL_VERDICT_SQL,
    "verdict_distribution": scorecard.VERDICT_DISTRIBUTION_SQL,
    "site_scorecard": scorecard.SITE_SCORECARD_SQL,
    "month_grid": calendar.MONTH_GRID_SQL,
    "calendar_status": calendar.CALENDAR_STATUS_SQL,
    "calendar_all_months": calendar.CALENDAR_ALL_MONTHS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    assert compare_with_sql(df, folder, CHECKED[name]) == []
