"""Event-time parsing, month periods and look-back windows.

Event times arrive as text. A time is valid when, trimmed of surrounding spaces, it reads as
`yyyy-MM-dd HH:mm:ss` on a 24-hour clock and names a real date and time. Valid times become
`timestamp_ntz` (local time, no zone), so nothing depends on the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of event-time text, once trimmed: yyyy-MM-dd HH:mm:ss.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Event months and the name each one plays: history feeds profiles, train fits, test scores.
PERIOD_MONTHS = {"history": "2016-06", "train": "2016-07", "test": "2016-08"}

LABEL_PERIODS = ("train", "test")

ONE_DAY = timedelta(days=1)

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """`timestamp_ntz` of a valid time text, else null (nulls, padding-only, bad layouts, bad dates)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(EVENT_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def is_padded_time(text) -> Column:
    """True when the text is a valid time only after trimming surrounding spaces."""
    c = _col(text)
    return parse_event_time(c).isNotNull() & (F.trim(c) != c)


def noon_as_midnight(ts) -> Column:
    """Reads hour 12 as hour 00 of the same day, as a 12-hour `hh` parser does."""
    c = _col(ts)
    return F.when(F.hour(c) == 12, c - F.expr("INTERVAL 12 HOURS")).otherwise(c)


def period_of(ts, periods: dict[str, str] | None = None, other: str | None = None) -> Column:
    """Name of the period whose month holds `ts`; `other` (default null) for any other month.

    The month is read from the timestamp's text, so `ts` is referenced once and the lookup is
    a small literal map.
    """
    periods = periods or PERIOD_MONTHS
    month = F.substring(_col(ts).cast("string"), 1, 7)
    lookup = F.create_map(*[F.lit(x) for name, m in periods.items() for x in (m, name)])
    found = F.try_element_at(lookup, month)
    return found if other is None else F.coalesce(found, F.lit(other))


def month_range(month: str) -> tuple[str, str]:
    """Inclusive start and exclusive end of a `yyyy-MM` month as timestamp_ntz literals."""
    year, mon = (int(x) for x in month.split("-"))
    ny, nm = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return (f"TIMESTAMP_NTZ'{year:04d}-{mon:02d}-01 00:00:00'",
            f"TIMESTAMP_NTZ'{ny:04d}-{nm:02d}-01 00:00:00'")


def in_month(ts, month: str) -> Column:
    """`ts` falls in the month; a range test the Parquet reader can use for pruning."""
    lo, hi = month_range(month)
    c = _col(ts)
    return (c >= F.expr(lo)) & (c < F.expr(hi))


def seconds_since_epoch(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a timestamp_ntz, independent of time zone."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), _col(ts))


def interval(span: timedelta) -> Column:
    """A day-time interval literal for `span` (whole seconds)."""
    return F.expr(f"INTERVAL {int(span.total_seconds())} SECONDS")
