"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import tempfile

from shiftmetrics.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "daily_stats" in listed and "_analysis" not in listed


def test_runs_a_job(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/span"
    main(["date_span", f"{data_dir}/sf0.001", out])
    written = spark.read.parquet(out)
    assert written.columns == ["team_id", "first_date", "last_date", "report_year", "report_month"]
    assert written.count() > 0
