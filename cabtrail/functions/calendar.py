"""Calendar and duration expressions on naive (time-zone free) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_c(ts)) + F.lit(1)).cast("int")


def weekday_name(ts: Column | str) -> Column:
    """Short English weekday name, 'Mon' to 'Sun'."""
    names = F.array(*[F.lit(n) for n in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")])
    return F.get(names, F.weekday(_c(ts)))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """The calendar columns of a pickup time, in the order the trip table holds them."""
    t = _c(ts)
    return {
        "day": iso_weekday(t),
        "day_name": weekday_name(t),
        "year": F.year(t).cast("int"),
        "month": F.month(t).cast("int"),
        "hour": F.hour(t).cast("int"),
    }


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed seconds from ``start`` to ``end``, fractions kept, as a double.

    Subtracting two naive timestamps gives a day-time interval without consulting the
    session time zone, so daylight-saving changes do not shift the result. (Spark's
    ``timestamp_diff`` converts through the session zone even for naive values.)
    """
    iv = _c(end) - _c(start)
    secs = (
        F.extract(F.lit("DAY"), iv).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), iv).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), iv).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), iv).cast("decimal(20,6)")
    )
    return secs.cast("double")


def speed_per_hour(distance: Column | str, seconds: Column | str) -> Column:
    """Distance per hour: 3600 × distance ÷ seconds.

    NULL when the elapsed time is zero or either input is NULL; negative values are kept.
    """
    s = _c(seconds)
    return F.when(s != 0, F.lit(3600.0) * _c(distance).cast("double") / s)
