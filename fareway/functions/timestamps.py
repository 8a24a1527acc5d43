"""Timestamps without a zone, dates and durations.

Trip times are wall-clock readings of a meter, so they are kept as
``timestamp_ntz``: durations across a clock change stay what the meter
showed, and no session time zone can shift a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout accepted for timestamp text: YYYY-MM-DD HH:MM:SS.
EXACT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_exact_timestamp(c: str | Column) -> Column:
    """Text in exact ``YYYY-MM-DD HH:MM:SS`` form to ``timestamp_ntz``.

    Any other text, an impossible date such as ``0000-00-00 00:00:00`` and
    NULL give NULL; nothing raises.
    """
    c = col_of(c)
    return F.when(c.rlike(EXACT_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def day_start(day: str | dt.date) -> Column:
    """Midnight of a calendar day as a ``timestamp_ntz`` literal."""
    return F.lit(f"{_iso(day)} 00:00:00").cast("timestamp_ntz")


def next_day_start(day: str | dt.date) -> Column:
    nxt = dt.date.fromisoformat(_iso(day)) + dt.timedelta(days=1)
    return day_start(nxt)


def on_day(c: str | Column, day: str | dt.date) -> Column:
    """The timestamp falls on ``day``, from 00:00:00 to 23:59:59.999999.

    Written as a half-open range on the stored column rather than as
    ``to_date(ts) = day`` so that the comparison reaches the scan.
    """
    c = col_of(c)
    return (c >= day_start(day)) & (c < next_day_start(day))


def in_days(c: str | Column, first: str | dt.date, last: str | dt.date) -> Column:
    """The timestamp falls on a day from ``first`` to ``last``, both whole days included."""
    c = col_of(c)
    return (c >= day_start(first)) & (c < next_day_start(last))


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, divided by 3600, as a double."""
    seconds = F.timestamp_diff("SECOND", col_of(start), col_of(end))
    return seconds.cast("double") / F.lit(3600.0)


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end`` with fractions, exact to the microsecond, as a double."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)).cast("double") / F.lit(60_000_000.0)


def _iso(day: str | dt.date) -> str:
    return day.isoformat() if isinstance(day, dt.date) else str(day)
