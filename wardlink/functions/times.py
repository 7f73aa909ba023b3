"""Parsing and arithmetic for timezone-naive clinical timestamps.

Every function takes SQL expressions, usually column names, and returns one. Arithmetic uses
day-time intervals because `timestampdiff` and `unix_micros` convert through the session time zone,
which shifts timestamps that fall into a daylight-saving gap.
"""

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _parse_timestamp_if_matches(text: str, pattern: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN try_cast({text} AS timestamp_ntz) END"


def parse_strict_timestamp(text: str) -> str:
    """Parse exactly `yyyy-MM-dd HH:mm:ss`; return null for other formats or invalid timestamps."""
    return _parse_timestamp_if_matches(text, _DATE_PATTERN + r" \d\d:\d\d:\d\d")


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO date with optional time and fractional seconds; the time defaults to midnight."""
    return _parse_timestamp_if_matches(
        text, _DATE_PATTERN + r"([ T]\d\d:\d\d(:\d\d(\.\d{1,9})?)?)?"
    )


def study_time(date: str, time: str) -> str:
    """Combine a DICOM `yyyyMMdd` date and an unpadded `HHmmss.fff` time: `512.9` is 00:05:12."""
    hhmmss = f"lpad(substring_index({time}, '.', 1), 6, '0')"
    timestamp_text = (
        f"concat(substr({date}, 1, 4), '-', substr({date}, 5, 2), '-', substr({date}, 7, 2), ' ', "
        f"substr({hhmmss}, 1, 2), ':', substr({hhmmss}, 3, 2), ':', substr({hhmmss}, 5, 2))"
    )
    return (
        rf"CASE WHEN {date} RLIKE r'\A(?!0000)\d{{8}}\z' AND {time} RLIKE r'\A\d{{1,6}}(\.|\z)' "
        f"THEN try_cast({timestamp_text} AS timestamp_ntz) END"
    )


def seconds_between(start: str, end: str) -> str:
    """Return signed seconds from `start` to `end`, with microsecond precision."""
    return f"CAST(CAST(({end}) - ({start}) AS decimal(18, 6)) AS double)"


def minutes_between(start: str, end: str) -> str:
    """Return signed fractional minutes from `start` to `end`."""
    return f"({seconds_between(start, end)} / 60)"


def hours_between(start: str, end: str) -> str:
    """Return signed fractional hours from `start` to `end`."""
    return f"({seconds_between(start, end)} / 3600)"


def days_between(start: str, end: str) -> str:
    """Return signed fractional days of 86,400 seconds from `start` to `end`."""
    return f"({seconds_between(start, end)} / {SECONDS_PER_DAY})"


def round_to_days(gap_days: str) -> str:
    """Round to the nearest whole day, using half-even rounding."""
    return f"CAST(rint({gap_days}) AS bigint)"


def within_horizon(gap_days: str, horizon_days: int | str) -> str:
    """Return 1 if `0 < gap_days <= horizon_days`, otherwise 0 (including for a null gap)."""
    return f"if({gap_days} > 0 AND {gap_days} <= {horizon_days}, 1, 0)"


def time_bucket(time: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket containing `time`; the index is non-decreasing in time."""
    return f"(CAST(({time}) - {_EPOCH} AS bigint) DIV {bucket_seconds})"
