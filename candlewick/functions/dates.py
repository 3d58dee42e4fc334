"""Date and time expressions whose results do not depend on the session's time zone or ANSI mode."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(\.\d{1,6})?"

# Epoch milliseconds at the start of year 1 and of year 10000.
_FIRST_MILLISECOND = -62_135_596_800_000
_END_MILLISECOND = 253_402_300_800_000

# Lookback in days for each dashboard date-range preset.
LOOKBACK_DAYS = {"1M": 30, "3M": 90, "6M": 180, "1Y": 365}
YEAR_TO_DATE = "YTD"
PRESETS = (*LOOKBACK_DAYS, YEAR_TO_DATE)
DEFAULT_PRESET = "6M"


def is_iso_date_format(text: Column) -> Column:
    """Check that a string matches yyyy-MM-dd exactly. A cast alone would also accept 2026-3-6 or a padded date."""
    return text.rlike(rf"^{_DATE_PATTERN}\z")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return F.when(is_iso_date_format(text), text.try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss with up to six fractional digits as UTC, returning null for invalid input."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def date_in_zone(timestamp: Column, zone: str = "UTC") -> Column:
    """Return the calendar date of a timestamp in time zone ``zone``."""
    micros = F.unix_micros(
        timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
    )
    return F.date_from_unix_date(_floor_div(micros, 86_400_000_000).cast("int"))


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        _floor_div(F.unix_micros(timestamp), 3_600_000_000) * 3600
    )


def epoch_millis_to_date(millis: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in ``zone``, returning null outside the years 1 to 9999."""
    in_range = (millis >= _FIRST_MILLISECOND) & (millis < _END_MILLISECOND)
    return date_in_zone(F.timestamp_millis(F.floor(F.when(in_range, millis))), zone)


def lookback_start(preset: Column, end_date: Column) -> Column:
    """Return the start date of a dashboard range. A null preset uses the default; an unknown one returns null."""
    resolved_preset = F.coalesce(preset, F.lit(DEFAULT_PRESET))
    start_date = F.when(resolved_preset == YEAR_TO_DATE, F.trunc(end_date, "year"))
    for name, days in LOOKBACK_DAYS.items():
        start_date = start_date.when(
            resolved_preset == name, F.date_sub(end_date, days)
        )
    return start_date


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def lineage_timestamp(clock: datetime | None) -> Column:
    """Return ``clock`` as a lineage timestamp column, defaulting to the query's execution time."""
    return (
        F.current_timestamp()
        if clock is None
        else F.lit(to_utc(clock).isoformat()).cast("timestamp")
    )


def _floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
