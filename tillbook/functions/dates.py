"""Business-day arithmetic.

Business dates are stored as text exactly as they were entered. The business day is
the first ten characters of that text read as ``yyyy-MM-dd`` -- a text prefix, not a
time-zone conversion -- so ``2026-03-04T01:00:00+03:00`` is 4 March and
``2026-03-03T22:00:00.000Z`` is 3 March. Text whose prefix is not a real calendar day
(``31/02/2025``, ``N/A``, ``2025-02-30``) gives a null day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict shape check first: casting text to a date in Spark also accepts
# shortened forms such as ``2025-3-4`` and surrounding blanks.
_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Offset of the shop's local time from UTC (East Africa Time, no daylight saving).
LOCAL_OFFSET_HOURS = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key(date_text: Column | str) -> Column:
    """The business day of a date text: its first ten characters as a date, else null."""
    prefix = F.substring(_col(date_text), 1, 10)
    return F.when(prefix.rlike(_DAY_SHAPE), prefix.try_cast("date"))


def day_text_range(date_text: Column | str, start: dt.date | None = None,
                   end: dt.date | None = None) -> Column:
    """A filter on the raw date text that keeps every row whose day is in [start, end].

    ISO day prefixes sort as text in date order, so ``text >= start`` and
    ``text < end + 1 day`` keep all such rows (and some invalid text, which the exact day
    check removes afterwards). Unlike the derived day, these comparisons reach the Parquet
    scan and skip row groups whose date range lies outside the report.
    """
    c = _col(date_text)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start.isoformat()))
    if end is not None:
        cond = cond & (c < F.lit((end + dt.timedelta(days=1)).isoformat()))
    return cond


def month_key(day: Column | str) -> Column:
    """First day of the month of a date column."""
    return F.trunc(_col(day), "month")


def local_date(instant: Column | str) -> Column:
    """Calendar day in shop-local time of a UTC instant."""
    return F.to_date(_col(instant) + F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS"))


def to_date_lit(value: str | dt.date) -> Column:
    """A date literal from ISO text or a ``date``."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def to_ts_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (local wall time) from ISO text or a ``datetime``.

    Built from text, so neither the session nor the Python process time zone shifts it.
    """
    return F.lit(parse_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def to_instant_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp`` (instant) literal from UTC wall time, whatever the session time zone."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), to_ts_lit(value)).cast("timestamp")


def local_wall_clock(instant: Column | str) -> Column:
    """Shop-local wall time (``timestamp_ntz``) of a UTC instant, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit(f"+{LOCAL_OFFSET_HOURS:02d}:00"),
                              _col(instant).cast("timestamp_ntz"))


def parse_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def parse_datetime(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.replace(tzinfo=None)
