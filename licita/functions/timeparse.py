"""Parsing of the API's date text.

The dataset writes times as ``2025-01-10T00:00:00.000``; some values are date-only, some end in
``Z``, and some are malformed (``junk``, empty, ``31/02/2025``, impossible dates). A value parses
when it reads ``yyyy-MM-dd``, optionally followed by ``T``, ``HH:mm:ss``, a fraction and a ``Z``;
the ``Z`` is dropped and the wall-clock value kept as written. Anything else is null.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a time text: date, then an optional time with optional fraction and Z.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_text(c) -> Column:
    """Parse a text column to ``timestamp_ntz``; malformed or impossible values become null.

    The shape is checked with a regular expression and the value with a ``try_cast``, so the
    expression never raises under ANSI mode and stays inside whole-stage code generation.
    """
    s = _col(c)
    return F.when(
        s.rlike(TIME_TEXT_PATTERN),
        F.regexp_replace(s, "Z$", "").try_cast("timestamp_ntz"),
    )


def utc_time(c) -> Column:
    """Parse a text column to a zoned ``timestamp``, reading text without zone (or with Z) as UTC,
    whatever the session's time zone."""
    s = _col(c)
    time = F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00"))).otherwise(
        F.regexp_replace(s, "Z$", "")
    )
    return F.when(s.rlike(TIME_TEXT_PATTERN), F.concat(time, F.lit("Z")).try_cast("timestamp"))


def version_time(last_published, published) -> Column:
    """The version of a record: its last-publication time, else its publication time."""
    return F.coalesce(time_text(last_published), time_text(published))


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value)).date()


def text_on_or_after(c, bound) -> Column:
    """A test on the raw text implied by ``time_text(c) >= bound``.

    Text that parses starts with a ``yyyy-MM-dd`` date, so a value on or after ``bound`` also
    compares at least ``bound``'s day as text. Unlike the parse, this comparison reaches the
    Parquet reader, which skips row groups whose text range lies below it.
    """
    return _col(c) >= F.lit(_day(bound).isoformat())


def text_on_or_before(c, bound) -> Column:
    """A test on the raw text implied by ``time_text(c) <= bound`` (see ``text_on_or_after``)."""
    return _col(c) < F.lit((_day(bound) + dt.timedelta(days=1)).isoformat())
