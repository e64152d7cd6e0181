"""One analysis run: the shared chain from raw count rows to every result.

``TeamAnalysis`` wires the operators together lazily. Each property is a
DataFrame built once per instance; nothing is computed until a result is
written or collected, so Catalyst sees each job as one plan (scan → resolve
re-uploads → clean → sum per hour → attach staff → aggregate) and prunes the columns and
pushes the filters it does not need. Call ``persist_shared()`` when several
results of one run are written, so the shared intermediate results are
computed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from shiftmetrics.config import AnalysisOptions
from shiftmetrics.operators import calendar, daily, hourly, observations, restatements, scorecard
from shiftmetrics.operators.current_rows import current_rows, first_and_current_rows
from shiftmetrics.operators.staffing import team_lookup
from shiftmetrics.sources.tables import (HOURLY_KEY, HOURLY_VALUES, HOURLY_VERSION, Inputs,
                                         dealt_by, with_date_columns)

# Columns of the raw count rows that cleaning needs; free text is left out.
CLEANING_COLUMNS = HOURLY_VALUES


class TeamAnalysis:
    """All observation-based results for every team of one set of inputs."""

    def __init__(self, inputs: Inputs, options: AnalysisOptions | None = None,
                 passthrough: Sequence[str] = ()):
        self.inputs = inputs
        self.options = options or AnalysisOptions()
        self.passthrough = tuple(passthrough)

    # -- cleaning ---------------------------------------------------------
    @cached_property
    def parsed_versions(self) -> DataFrame:
        """Every delivered row with its numbers, reject reason and own date."""
        raw = with_date_columns(self.inputs.hourly_counts)
        keep = dict.fromkeys((*HOURLY_KEY, *HOURLY_VERSION, *CLEANING_COLUMNS, *self.passthrough))
        return observations.parse_rows(raw.select(*keep))

    @cached_property
    def parsed(self) -> DataFrame:
        """Current rows, cleaned: numbers, reject reason and own date.

        Rows are parsed before the current version is picked. Filters on the
        parsed columns then sit above the version window, which Spark never
        pushes them through, so each row's regular expressions run once in the
        projection below it instead of being re-inlined into every filter.
        """
        return current_rows(self.parsed_versions)

    @cached_property
    def lookup(self) -> DataFrame:
        """Per-team targets, site and staffing."""
        return team_lookup(self.inputs.shift_rosters, self.inputs.teams, self.options.targets)

    @cached_property
    def slots(self) -> DataFrame:
        """Valid rows summed per team, own date and hour of day."""
        slots = observations.hour_slots(self.parsed)
        if self.options.strict and slots.isEmpty():
            raise ValueError("no valid count rows: every row has a bad hour or count")
        return slots

    @cached_property
    def slots_by_team(self) -> DataFrame:
        """``slots`` dealt out by team, for steps that go through a team's history."""
        return dealt_by(self.slots, ["team_id"], self.inputs.hourly_counts)

    @cached_property
    def measured(self) -> DataFrame:
        """Slots with workers, load per worker, band and targets (own dates)."""
        return observations.measure(self.slots, self.lookup, self.options.targets)

    @cached_property
    def staffed_rows(self) -> DataFrame:
        """Valid rows one by one, with workers, load per worker and band."""
        return observations.staffed_rows(self.parsed, self.measured)

    @cached_property
    def observations(self) -> DataFrame:
        dated = observations.with_default_dates(self.staffed_rows, self.options.default_date)
        return observations.observations(dated, self.passthrough)

    @cached_property
    def restated_days(self) -> DataFrame:
        slots = restatements.slots_by_version(first_and_current_rows(self.parsed_versions))
        return restatements.restated_days(observations.measure(slots, self.lookup, self.options.targets))

    # -- per date ---------------------------------------------------------
    @cached_property
    def date_partials(self) -> DataFrame:
        return daily.dated_partials(daily.date_partials(self.measured), self.options.default_date)

    @cached_property
    def daily_full(self) -> DataFrame:
        return daily.daily_full(self.date_partials)

    @cached_property
    def daily(self) -> DataFrame:
        return daily.daily_stats(self.daily_full)

    # -- per hour ---------------------------------------------------------
    @cached_property
    def hourly_sums(self) -> DataFrame:
        return hourly.hourly_sums(self.measured)

    @cached_property
    def hourly_agg(self) -> DataFrame:
        return self.hourly_sums.where("days_count > 0")

    @cached_property
    def hourly(self) -> DataFrame:
        return hourly.hourly_profile(self.hourly_agg)

    @cached_property
    def problem_hours(self) -> DataFrame:
        return hourly.problem_hours(self.hourly_agg)

    # -- per team ---------------------------------------------------------
    @cached_property
    def scorecard(self) -> DataFrame:
        return scorecard.shift_scorecard(self.measured)

    @cached_property
    def verdicts(self) -> DataFrame:
        return scorecard.overall_verdict(self.scorecard)

    @cached_property
    def recommendations(self) -> DataFrame:
        return hourly.recommendations(self.hourly_sums)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.calendar_status(self.daily, "first")

    def persist_shared(self) -> "TeamAnalysis":
        """Keep the cleaned rows, their hourly slots dealt out by team, and the results that others are made from."""
        self.parsed.persist()
        self.slots = dealt_by(self.slots, ["team_id"], self.parsed)
        for df in self._shared_results():
            df.persist()
        return self

    def unpersist_shared(self) -> None:
        for df in (self.parsed, *self._shared_results()):
            df.unpersist()

    def _shared_results(self) -> tuple[DataFrame, ...]:
        return self.measured, self.hourly_sums, self.daily, self.scorecard
