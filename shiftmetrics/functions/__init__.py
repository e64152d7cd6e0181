"""Column expressions: parsing typed numbers and dates, rounding, bands, labels."""

from shiftmetrics.functions.bands import band_of, band_target, clock_hour, covers_hour, hour_label
from shiftmetrics.functions.dates import (
    date_kind, iso_text, month_name, own_date, serial_to_date, text_to_date, weekday_name,
    weekday_short,
)
from shiftmetrics.functions.numbers import (
    fixed2, is_numeral, numeral_value, percent, round1, round2, round_half_even, trimmed,
)

__all__ = [
    "band_of", "band_target", "clock_hour", "covers_hour", "hour_label",
    "date_kind", "iso_text", "month_name", "own_date", "serial_to_date", "text_to_date",
    "weekday_name", "weekday_short",
    "fixed2", "is_numeral", "numeral_value", "percent", "round1", "round2", "round_half_even",
    "trimmed",
]
