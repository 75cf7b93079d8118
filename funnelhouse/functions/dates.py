"""Calendar keys and labels, and elapsed time between timezone-naive timestamps."""

from funnelhouse.functions.logic import case_when, literals
from funnelhouse.functions.numbers import rounded_int_quotient, rounded_quotient

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Inclusive hour range of each daypart; all other hours count as night.
DAYPART_HOURS = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 20)}


def _zero_pad(number: str, width: int) -> str:
    return f"lpad(CAST({number} AS STRING), {width}, '0')"


def month_key(day: str) -> str:
    """Return the integer yyyyMM key, e.g. 202601."""
    return f"(year({day}) * 100 + month({day}))"


def date_key(day: str) -> str:
    """Return the integer yyyyMMdd key, e.g. 20260131."""
    return f"({month_key(day)} * 100 + day({day}))"


def date_from_key(key: str) -> str:
    """Convert a `date_key` back to a date."""
    return f"make_date({key} DIV 10000, {key} DIV 100 % 100, {key} % 100)"


def month_label(day: str) -> str:
    """Format a date as year and month, e.g. '2026-01'."""
    return (
        f"concat({_zero_pad(f'year({day})', 4)}, '-', {_zero_pad(f'month({day})', 2)})"
    )


def quarter_label(day: str) -> str:
    """Format a date as year and quarter, e.g. '2026-Q1'."""
    return f"concat({_zero_pad(f'year({day})', 4)}, '-Q', quarter({day}))"


def iso_year(day: str) -> str:
    """Return the ISO week-numbering year."""
    return f"extract(YEAROFWEEK FROM {day})"


def iso_week_label(day: str, separator: str = "-") -> str:
    """Format a date as ISO year and week, e.g. '2025-01' for 2024-12-30."""
    week = _zero_pad(f"weekofyear({day})", 2)
    return f"concat({_zero_pad(iso_year(day), 4)}, '{separator}', {week})"


def week_start(day: str) -> str:
    """Return the Monday on or before the date."""
    return f"date_sub({day}, weekday({day}))"


def week_number(day: str) -> str:
    """Return a sequential Monday-to-Sunday week index, where week 0 contains 1970-01-01."""
    return f"floor((unix_date({day}) + 3) / 7D)"


def week_start_from_number(week_index: str) -> str:
    """Convert a `week_number` to the Monday of that week."""
    return f"date_from_unix_date(int({week_index} * 7 - 3))"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def weekday_number(day: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({day}) + 1)"


def weekday_name(day: str) -> str:
    """Return the English weekday name."""
    return f"elt({weekday_number(day)}, {literals(WEEKDAYS)})"


def is_weekend(day: str) -> str:
    """Check whether the date is a Saturday or Sunday."""
    return f"({weekday_number(day)} >= 6)"


def daypart(timestamp: str) -> str:
    """Classify a timestamp by hour as morning, afternoon, evening or night; null stays null."""
    conditions = {
        name: f"hour({timestamp}) BETWEEN {first_hour} AND {last_hour}"
        for name, (first_hour, last_hour) in DAYPART_HOURS.items()
    }
    return case_when({**conditions, "night": f"{timestamp} IS NOT NULL"})


def elapsed_seconds(start: str, end: str) -> str:
    """Return elapsed seconds as an exact decimal, so that sums don't depend on row order."""
    return f"CAST({end} - {start} AS DECIMAL(20, 6))"


def _seconds_between(start: str, end: str) -> str:
    # The rounding midpoints (0.5 days and 0.05 hours) are whole seconds, so truncating
    # fractional seconds never changes the rounded result.
    return f"CAST({end} - {start} AS BIGINT)"


def rounded_days(start: str, end: str) -> str:
    """Return elapsed 24-hour days (not calendar days), rounded half away from zero."""
    return f"CAST({rounded_int_quotient(_seconds_between(start, end), str(SECONDS_PER_DAY))} AS INT)"


def rounded_hours(start: str, end: str) -> str:
    """Return elapsed hours, rounded half away from zero to one decimal place."""
    return rounded_quotient(_seconds_between(start, end), str(SECONDS_PER_HOUR))


def within_days(start: str, end: str, days: int) -> str:
    """Check whether `end` is at most `days` days after `start`. Also true if `end` is earlier."""
    return f"({end} - {start} <= INTERVAL {days} DAYS)"


def descending_time_key(timestamp: str) -> str:
    """Return a sort key that puts the latest timestamp first in an ascending sort."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' - {timestamp})"
