"""Column expressions for the many ways a spreadsheet row can carry its date.

A date arrives either as a spreadsheet day number (``date_serial``) or as text
(``date_text``) in the format of each team's export. Text is matched against an
explicit, ordered list of layouts with regular expressions and validated
arithmetically, so the result never depends on the session's parser policy or
on guessing day-first versus month-first from the first value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics import config
from shiftmetrics.functions.numbers import trimmed

# Accepted text layouts in the order they are tried, as
# (kind, pattern, year group, month group, day group).
TEXT_DATE_LAYOUTS = [
    ("iso_date", r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", 1, 2, 3),
    ("iso_datetime",
     r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$", 1, 2, 3),
    ("dotted", r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$", 3, 2, 1),
    ("slashed", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 1, 2),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_in_month(year: Column, month: Column) -> Column:
    """Number of days of a Gregorian month (month assumed in 1..12)."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
            .when(month.isin(4, 6, 9, 11), F.lit(30))
            .otherwise(F.lit(31)))


def checked_date(year: Column, month: Column, day: Column) -> Column:
    """``make_date`` guarded so that an impossible date gives NULL, not an error."""
    ok = ((year >= 1) & (month >= 1) & (month <= 12) & (day >= 1)
          & (day <= days_in_month(year, month)))
    return F.when(ok, F.make_date(year, month, day))


def _layout_date(text: Column, pattern: str, yg: int, mg: int, dg: int) -> Column:
    def part(g: int) -> Column:
        return F.regexp_extract(text, pattern, g).cast("int")

    return F.when(text.rlike(pattern), checked_date(part(yg), part(mg), part(dg)))


def text_to_date(c: Column | str) -> Column:
    """Date from typed text: the first layout of ``TEXT_DATE_LAYOUTS`` naming a
    real date, else NULL (``2025-02-30``, ``tbd`` and ``45689`` give NULL).

    A single expression, convenient on small data; ``with_own_date`` computes
    the same result in stages for row-level jobs.
    """
    text = trimmed(c)
    return F.coalesce(*[_layout_date(text, p, y, m, d) for _, p, y, m, d in TEXT_DATE_LAYOUTS])


def with_own_date(df: DataFrame, out: str = "own_date", date_serial: str = "date_serial",
                  date_text: str = "date_text") -> DataFrame:
    """Adds a row's own date column, computing each intermediate once per row.

    The text is trimmed once, split once on the separators, and its layout is
    classified once; one guarded ``make_date`` then builds the date. Staging
    the work as separate columns keeps Spark from inlining (and so repeating)
    the regular expressions in every branch.
    """
    t, parts, layout = "__date_t", "__date_parts", "__date_layout"
    layout_expr = F.when(F.lit(False), F.lit(0))
    for i, (_, pattern, _, _, _) in enumerate(TEXT_DATE_LAYOUTS):
        layout_expr = layout_expr.when(F.col(t).rlike(pattern), F.lit(i))
    staged = (df.withColumn(t, trimmed(date_text))
              .withColumn(parts, F.split(F.col(t), r"[-./ :]"))
              .withColumn(layout, layout_expr))

    def pick(which: int) -> Column:
        expr = F.when(F.lit(False), F.lit(0))
        for i, layout_def in enumerate(TEXT_DATE_LAYOUTS):
            group = layout_def[2 + which]
            expr = expr.when(F.col(layout) == i,
                             F.try_element_at(F.col(parts), F.lit(group)).try_cast("int"))
        return expr

    y, m, d = "__date_y", "__date_m", "__date_d"
    staged = staged.withColumn(y, pick(0)).withColumn(m, pick(1)).withColumn(d, pick(2))
    serial = F.col(date_serial)
    value = F.when(serial.isNotNull(), serial_to_date(serial)).otherwise(
        checked_date(F.col(y), F.col(m), F.col(d)))
    return staged.withColumn(out, value).drop(t, parts, layout, y, m, d)


def serial_in_range(serial: Column | str) -> Column:
    s = _col(serial)
    return (s >= F.lit(1.0)) & (s < F.lit(float(config.MAX_SERIAL_DAY + 1)))


def serial_to_date(serial: Column | str) -> Column:
    """Spreadsheet day number → date: 1899-12-30 plus the whole days.

    A time fraction is dropped. Numbers outside 1..2958465 (for instance a
    yyyymmdd number such as 20250201) give NULL for that row only.
    """
    s = _col(serial)
    return F.when(serial_in_range(s),
                  F.date_add(F.lit(config.SERIAL_EPOCH).cast("date"), F.floor(s).cast("int")))


def own_date(date_serial: Column | str = "date_serial", date_text: Column | str = "date_text") -> Column:
    """A row's own date: the day number when one is set, otherwise the text."""
    s = _col(date_serial)
    return F.when(s.isNotNull(), serial_to_date(s)).otherwise(text_to_date(date_text))


def date_kind(date_serial: Column | str = "date_serial", date_text: Column | str = "date_text") -> Column:
    """How a row's date was written: valid_serial, bad_serial, iso_date,
    iso_datetime, dotted, slashed, unparsed or missing."""
    s = _col(date_serial)
    raw = _col(date_text)
    text = trimmed(raw)
    kind = F.when(s.isNotNull(),
                  F.when(serial_in_range(s), F.lit("valid_serial")).otherwise(F.lit("bad_serial")))
    kind = kind.when(raw.isNull(), F.lit("missing"))
    for name, p, y, m, d in TEXT_DATE_LAYOUTS:
        kind = kind.when(_layout_date(text, p, y, m, d).isNotNull(), F.lit(name))
    return kind.otherwise(F.lit("unparsed"))


def weekday_name(d: Column | str, names: list[str] | None = None) -> Column:
    """Finnish weekday name of a date, ``Tuntematon`` when the date is NULL."""
    names = names or config.WEEKDAY_NAMES_FI
    arr = F.array(*[F.lit(n) for n in names])
    return F.coalesce(F.try_element_at(arr, F.weekday(_col(d)) + 1), F.lit(config.UNKNOWN_DAY_NAME))


def month_name(month: Column | str, names: list[str] | None = None) -> Column:
    """Finnish month name for a month number 1..12."""
    names = names or config.MONTH_NAMES_FI
    arr = F.array(*[F.lit(n) for n in names])
    return F.try_element_at(arr, _col(month))


def weekday_short(idx: Column | str, names: list[str] | None = None) -> Column:
    """Finnish weekday abbreviation for a Monday-based index 0..6."""
    names = names or config.WEEKDAY_SHORT_FI
    arr = F.array(*[F.lit(n) for n in names])
    return F.try_element_at(arr, _col(idx) + 1)


def iso_text(d: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(d), "yyyy-MM-dd")
