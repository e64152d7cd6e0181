"""Defaults shared by every job: targets, band hours, labels and column names.

All of these are plain values so that a caller can override them per call; the
jobs never read global state at run time.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Default load targets, in incidents handled per worker per hour.
DEFAULT_DAY_TARGET = 5.1
DEFAULT_NIGHT_TARGET = 4.6

# The day band is the half-open hour range [7, 23); every other hour is night.
DAY_BAND_START = 7
DAY_BAND_END = 23

# Finnish month names, January first.
MONTH_NAMES_FI = [
    "Tammikuu", "Helmikuu", "Maaliskuu", "Huhtikuu", "Toukokuu", "Kesäkuu",
    "Heinäkuu", "Elokuu", "Syyskuu", "Lokakuu", "Marraskuu", "Joulukuu",
]

# Finnish weekday abbreviations and full names, Monday first.
WEEKDAY_SHORT_FI = ["Ma", "Ti", "Ke", "To", "Pe", "La", "Su"]
WEEKDAY_NAMES_FI = [
    "Maanantai", "Tiistai", "Keskiviikko", "Torstai", "Perjantai", "Lauantai", "Sunnuntai",
]

# Display headings of the hourly table, keyed by column.
HOURLY_HEADINGS_FI = {
    "hour_str": "Kelloaika",
    "avg_incidents": "Keskim. incidentit",
    "worker_count": "Työntekijämäärä",
    "incidents_per_worker": "Inc/työnt./h",
    "days_count": "Päivien lukumäärä",
}

# Display headings of the daily results table, keyed by column.
DAILY_HEADINGS_FI = {
    "date": "Päivämäärä",
    "day_name": "Viikonpäivä",
    "total_incidents": "Yhteensä inc.",
    "day_result": "Päivätyöntekijät",
    "night_result": "Yötyöntekijät",
}

# Label used when a row has no usable date.
UNKNOWN_DAY_NAME = "Tuntematon"

# Required spreadsheet headings, matched by exact text.
DATE_HEADING = "Date"
HOUR_HEADING = "Hour"
INCIDENTS_HEADING = "Incidents handled by agent"
REQUIRED_HEADINGS = (DATE_HEADING, HOUR_HEADING, INCIDENTS_HEADING)

# Largest spreadsheet day number that is still a real date (9999-12-31).
MAX_SERIAL_DAY = 2958465
# Day zero of spreadsheet day numbers in the 1900 date system.
SERIAL_EPOCH = "1899-12-30"
# Offset between the 1904 and 1900 date systems, in days.
DATE_1904_OFFSET = 1462

# Default roster of the national centre: (shift, starts, ends, headcount).
DEFAULT_ROSTER = [
    ("night", "19:15", "07:15", 2),
    ("morning", "07:00", "17:00", 3),
    ("evening_1", "09:15", "19:15", 1),
    ("evening_2", "10:00", "20:00", 1),
    ("evening_3", "11:00", "21:00", 1),
    ("evening_4", "13:00", "23:00", 1),
]

# Staffing advice per band when the band has problem hours. Low day load
# advises fewer or reassigned staff; low night load advises adding staff,
# which would lower the night ratio further but is the advice users of this
# report expect. It is a parameter, so it can be changed per call.
DEFAULT_ACTIONS = {"day": "reduce_or_reassign", "night": "add_staff"}


@dataclass(frozen=True)
class Targets:
    """Band targets used when a team has none of its own."""

    day: float = DEFAULT_DAY_TARGET
    night: float = DEFAULT_NIGHT_TARGET


@dataclass(frozen=True)
class AnalysisOptions:
    """Knobs shared by the observation-based jobs.

    default_date: date given to every row of a team none of whose valid rows
        carries a usable date. ``None`` means the session's current date.
    targets: fallback band targets for teams without their own.
    strict: raise ``ValueError`` when no count row is valid. Off by default,
        because the check costs a Spark job before the analysis runs.
    """

    default_date: _dt.date | None = None
    targets: Targets = field(default_factory=Targets)
    strict: bool = False
