"""Band and target expressions.

The reporting bands are not the roster's shifts: the day band is the hours
[7, 23) and the night band the rest, so a date's night band is its own hours
0–6 and 23, not one continuous night across midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftmetrics import config

DAY = "day"
NIGHT = "night"
BANDS = (DAY, NIGHT)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_day_hour(hour: Column | str) -> Column:
    h = _col(hour)
    return (h >= F.lit(config.DAY_BAND_START)) & (h < F.lit(config.DAY_BAND_END))


def band_of(hour: Column | str) -> Column:
    """``day`` for 7 ≤ hour < 23, else ``night`` (7.5 is day, 23.0 is night)."""
    return F.when(is_day_hour(hour), F.lit(DAY)).otherwise(F.lit(NIGHT))


def band_target(band: Column | str, day_target: Column | str = "day_target",
                night_target: Column | str = "night_target") -> Column:
    """The target that applies to a band."""
    return F.when(_col(band) == F.lit(DAY), _col(day_target)).otherwise(_col(night_target))


def hour_label(hour: Column | str) -> Column:
    """Two-digit hour then ``:00`` (7 → ``07:00``)."""
    return F.format_string("%02d:00", _col(hour))


def clock_hour(text: Column | str) -> Column:
    """The hour part of a roster time ``H:MM`` or ``HH:MM``; minutes are ignored,
    so 19:15 acts as 19."""
    return F.regexp_extract(F.btrim(_col(text)), r"^([0-9]{1,2})", 1).try_cast("int")


def covers_hour(start: Column, end: Column, hour: Column) -> Column:
    """Whether a shift from ``start`` to ``end`` covers ``hour``.

    A shift covers [start, end); when start ≥ end it wraps past midnight and
    covers [start, 24) and [0, end), so equal start and end cover all day.
    """
    straight = (start < end) & (hour >= start) & (hour < end)
    wrapped = (start >= end) & ((hour >= start) | (hour < end))
    return straight | wrapped
