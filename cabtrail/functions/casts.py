"""Typing of raw CSV text into engine types.

Every function returns a Column built from Spark's own expressions, so typing runs
inside whole-stage code generation and never fails a task: text that does not type
becomes NULL. Surrounding white space is ignored, except for the flag.

The patterns allow white space around a text, and Spark's casts pass over it, so nothing is
trimmed first. A trip has some twenty typed columns, whose code ends up in one generated
method, and the JVM only compiles methods of up to 8,000 bytes. A longer one is interpreted
for every row, many times slower, so the expressions here are kept short.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a valid time: 'YYYY-MM-DD HH:MM:SS'. Looser forms that a plain cast
# would accept (single digits, a 'T', a bare date) are rejected.
TIMESTAMP_TEXT = r"^\s*\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\s*$"
# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# Decimal text with an optional exponent, accepted for floating-point columns.
FLOAT_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# The two kinds of decimal text: with digits before the point, and without.
WHOLE_TEXT = r"^\s*[+-]?\d+(\.\d*)?\s*$"
FRACTION_TEXT = r"^\s*[+-]?\.\d+\s*$"

FLAG_COLUMN = "store_and_fwd_flag"


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: Column | str) -> Column:
    return F.trim(_column(c), F.lit(" \t\n\x0b\f\r"))


def to_timestamp_ntz(c: Column | str) -> Column:
    """A naive timestamp from 'YYYY-MM-DD HH:MM:SS' text naming a real date and time."""
    t = _column(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def to_int(c: Column | str) -> Column:
    """An int from integer text, or from decimal text with its fraction dropped."""
    t = _column(c)
    return F.when(t.rlike(WHOLE_TEXT), F.substring_index(t, ".", 1).try_cast("int")).when(t.rlike(FRACTION_TEXT), 0)


def to_double(c: Column | str) -> Column:
    t = _column(c)
    return F.when(t.rlike(FLOAT_TEXT), t.try_cast("double"))


def to_decimal(c: Column | str, type_name: str = "decimal(12,2)") -> Column:
    t = _column(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(type_name))


def decode_flag(c: Column | str) -> Column:
    """Store-and-forward flag: false only for the exact text 'N', true otherwise.

    NULL, lower case, padded or full-width variants all decode to true.
    """
    col = F.col(c) if isinstance(c, str) else c
    return ~col.eqNullSafe(F.lit("N"))


def typed(c: Column | str, type_name: str) -> Column:
    """Type raw text to ``type_name`` by the rules above.

    The store-and-forward flag, given by its name, has a rule of its own.

    ``string`` keeps the text as given. Any other Spark type name falls back to
    ``try_cast`` of the trimmed text.
    """
    t = type_name.strip().lower().replace(" ", "")
    if t in ("int", "integer"):
        return to_int(c)
    if t in ("double", "float"):
        return to_double(c)
    if t.startswith("decimal"):
        return to_decimal(c, t)
    if t == "timestamp_ntz":
        return to_timestamp_ntz(c)
    if t == "boolean" and isinstance(c, str) and c == FLAG_COLUMN:
        return decode_flag(c)
    if t == "string":
        return F.col(c) if isinstance(c, str) else c
    if t.startswith("array<"):
        # Comma-separated text becomes an array, each element typed by try_cast.
        return F.split(_trimmed(c), r"\s*,\s*", -1).try_cast(type_name)
    return _trimmed(c).try_cast(type_name)


def fails_typing(c: Column | str, type_name: str) -> Column:
    """True where the text is present but typing turns it into NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & typed(c, type_name).isNull()
