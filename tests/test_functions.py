"""Tests for timestamp parsing and arithmetic."""

from datetime import datetime

from tests.ward import make_timestamp, create_df_from_columns, collect_sorted_rows
from wardlink.functions.times import (
    hours_between,
    parse_iso_timestamp,
    parse_strict_timestamp,
    study_time,
)


def test_strict_timestamp_requires_exact_format(spark):
    expected = {
        "2150-03-08 02:30:00": make_timestamp("03-08 02:30"),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        **dict.fromkeys(
            [
                "2150-02-29 10:00:00",
                "2150-01-01 24:00:00",
                "2150-01-01 10:00:60",
                "0000-01-01 00:00:00",
            ]
            + [
                "2150-01-01",
                "2150-1-1 10:00:00",
                "2150-01-01T10:00:00",
                "2150-01-01 10:00:00.5",
                "2150",
            ]
            + [
                " 2150-01-01 10:00:00",
                "2150-01-01 10:00:00\n",
                "２１５０-01-01 10:00:00",
                "",
                None,
            ]
        ),
    }
    parsed_df = create_df_from_columns(spark, text=list(expected)).selectExpr(
        "text", parse_strict_timestamp("text")
    )
    assert dict(collect_sorted_rows(parsed_df)) == expected


def test_iso_timestamp_accepts_dates_and_fractional_seconds(spark):
    expected = {
        "2150-01-05": make_timestamp("01-05"),
        "2150-01-05T10:15": make_timestamp("01-05 10:15"),
        "2150-01-05 10:15:01.000002": make_timestamp("01-05 10:15:01.000002"),
        **dict.fromkeys(
            ["2150", "05/01/2150", "2150-13-01", "2150-01-05 10:15:00+01:00"]
        ),
    }
    parsed_df = create_df_from_columns(spark, text=list(expected)).selectExpr(
        "text", parse_iso_timestamp("text")
    )
    assert dict(collect_sorted_rows(parsed_df)) == expected


def test_dicom_timestamp_pads_short_times_and_rejects_overlong_times(spark):
    expected = {
        ("21500105", "213014.531"): make_timestamp("01-05 21:30:14"),
        ("21500105", "512.9"): make_timestamp("01-05 00:05:12"),
        ("21500105", "0"): make_timestamp("01-05"),
        ("21500105", "7.x.y"): make_timestamp("01-05 00:00:07"),
        **{
            ("21500105", time): None
            for time in ["250000", "1234567", "60", ".5", " 512", "512\n", "", None]
        },
        **{
            (date, "512"): None
            for date in ["21500230", "00000105", "2150-01-05", "2150015", None]
        },
    }
    dates, times = zip(*expected)
    parsed_df = create_df_from_columns(spark, date=dates, time=times).selectExpr(
        "*", study_time("date", "time")
    )
    assert {
        (date, time): timestamp
        for date, time, timestamp in collect_sorted_rows(parsed_df)
    } == expected


def test_hours_between_ignores_daylight_saving(spark):
    dst_transition_df = create_df_from_columns(
        spark, start=[datetime(2021, 3, 14, 2, 30)], end=[datetime(2021, 3, 14, 4, 0)]
    )
    assert collect_sorted_rows(
        dst_transition_df.selectExpr(hours_between("start", "end"))
    ) == [(1.5,)]
