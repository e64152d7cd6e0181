"""Column expressions: numerals, dates, rounding, bands and shift coverage."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftmetrics.functions import (
    clock_hour, covers_hour, date_kind, numeral_value, own_date, round2, round_half_even,
    text_to_date, weekday_name,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_numerals_accept_plain_decimals_only(spark):
    values = ["7", " 7 ", "07", "7.0", "-4", "+3", "7.5", "1,5", "NaN", "inf", "7d", "1e400",
              "12 kpl", "07:00", "", None, "9" * 400]
    got = [r[0] for r in one_column(spark, values).select(numeral_value("x")).collect()]
    assert got == [7.0, 7.0, 7.0, 7.0, -4.0, 3.0, 7.5, None, None, None, None, None, None, None,
                   None, None, None]


@pytest.mark.parametrize("x, expected", [(0.125, 0.12), (1.005, 1.0), (1.015, 1.01),
                                         (8.345, 8.35), (-0.001, 0.0), (2.5, 2.5)])
def test_round2_is_half_even_on_binary_values(spark, x, expected):
    got = one_column(spark, [x], "double").select(round2("x")).first()[0]
    assert got == expected
    assert str(got) != "-0.0"


def test_round_half_even_one_decimal(spark):
    got = [r[0] for r in one_column(spark, [0.25, 0.35, 66.66666], "double")
           .select(round_half_even("x", 1)).collect()]
    assert got == [0.2, 0.4, 66.7]  # 0.35 * 10 is exactly 3.5 in doubles, which rounds to 4


def test_text_dates_follow_the_ordered_layouts(spark):
    values = ["2025-02-01", "2025-02-01 13:00:00", "01.02.2025", "1.2.2025", "2/1/2025",
              " 2025-02-01 ", "2025-02-30", "junk", "45689", "20250201", "", None,
              "2024-02-29", "2023-02-29", "2025-02-01 24:00:00"]
    got = [r[0] for r in one_column(spark, values).select(text_to_date("x")).collect()]
    feb1 = dt.date(2025, 2, 1)
    assert got == [feb1, feb1, feb1, feb1, feb1, feb1, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None]


def test_serial_dates_and_text_fallback(spark):
    df = spark.createDataFrame(
        [(45689.0, None), (45689.75, None), (1.0, None), (60.0, None), (61.0, None),
         (20250201.0, None), (0.5, "2025-02-01"), (None, "01.02.2025"), (None, None)],
        "date_serial double, date_text string")
    got = [r[0] for r in df.select(own_date()).collect()]
    assert got == [dt.date(2025, 2, 1), dt.date(2025, 2, 1), dt.date(1899, 12, 31),
                   dt.date(1900, 2, 28), dt.date(1900, 3, 1), None, None, dt.date(2025, 2, 1), None]


def test_date_kinds(spark):
    df = spark.createDataFrame(
        [(45689.0, None), (20250201.0, None), (None, "2025-02-01"), (None, "2025-02-01 00:00:00"),
         (None, "1.2.2025"), (None, "2/1/2025"), (None, "2025-02-30"), (None, ""), (None, None)],
        "date_serial double, date_text string")
    got = [r[0] for r in df.select(date_kind()).collect()]
    assert got == ["valid_serial", "bad_serial", "iso_date", "iso_datetime", "dotted", "slashed",
                   "unparsed", "unparsed", "missing"]


def test_weekday_name_handles_null(spark):
    df = spark.createDataFrame([(dt.date(2025, 2, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(weekday_name("d")).collect()] == ["Lauantai", "Tuntematon"]


def test_shift_coverage_wraps_midnight(spark):
    df = spark.createDataFrame([("19:15", "07:15"), ("07:00", "17:00"), ("10:00", "10:30")],
                               "starts string, ends string")
    hours = df.select(clock_hour("starts").alias("s"), clock_hour("ends").alias("e"))
    covered = hours.select(*[covers_hour(F.col("s"), F.col("e"), F.lit(h)).alias(f"h{h}")
                             for h in range(24)]).collect()
    night, day, all_day = [[h for h in range(24) if row[h]] for row in covered]
    assert night == [0, 1, 2, 3, 4, 5, 6, 19, 20, 21, 22, 23]
    assert day == list(range(7, 17))
    assert all_day == list(range(24))
