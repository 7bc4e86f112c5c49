"""Strict parsers that return NULL instead of failing, independent of the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would also match before a final line break.
# A number in decimal or exponent form with an optional sign, e.g. 80, 70.5, .5, 1e2, +85.25, -3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The special double spellings accepted besides decimals.
SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity")

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_double(token: Column) -> Column:
    """The token as a double when it is a decimal/exponent number or NaN/Infinity, else NULL."""
    ok = token.rlike(DECIMAL_PATTERN) | token.isin(*SPECIAL_DOUBLES)
    return F.when(ok, token.try_cast("double"))


def _int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def strict_date(text: Column) -> Column:
    """Parse exactly 'YYYY-MM-DD' as DATE; NULL when malformed or not a calendar date."""
    made = F.try_make_timestamp_ntz(_int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(DATE_PATTERN), made.cast("date"))


def strict_timestamp_ntz(text: Column) -> Column:
    """Parse exactly 'YYYY-MM-DD HH:MM:SS' as TIMESTAMP_NTZ; NULL when malformed or not a real instant.

    The shape is checked by pattern and the fields by ``try_make_timestamp_ntz``, which returns NULL
    for an impossible date or clock time; nothing depends on the session time zone or ANSI mode.
    """
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(
            _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), _int(text, 12, 2), _int(text, 15, 2),
            _int(text, 18, 2).cast("decimal(16,6)"),
        ),
    )


def strict_utc_instant(text: Column) -> Column:
    """Like :func:`strict_timestamp_ntz` but as a TIMESTAMP instant reading the wall clock as UTC.

    Streaming watermarks need instants; reading the wall clock as UTC keeps the result independent
    of the session time zone, and day windows then fall on wall-clock days.
    """
    ntz = strict_timestamp_ntz(text)
    return F.when(
        ntz.isNotNull(),
        F.make_timestamp(
            _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), _int(text, 12, 2), _int(text, 15, 2),
            _int(text, 18, 2).cast("decimal(16,6)"), F.lit("UTC"),
        ),
    )


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
