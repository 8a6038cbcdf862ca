"""Column expressions: typing of raw text, calendar parts, durations and speeds."""

from cabtrail.functions.calendar import (
    calendar_columns,
    elapsed_seconds,
    iso_weekday,
    speed_per_hour,
    weekday_name,
)
from cabtrail.functions.casts import decode_flag, fails_typing, typed

__all__ = [
    "calendar_columns",
    "decode_flag",
    "elapsed_seconds",
    "fails_typing",
    "iso_weekday",
    "speed_per_hour",
    "typed",
    "weekday_name",
]
