"""Timestamp parsing, the outdated cutoff and review ages.

All instants are UTC.  ``as_of`` is the run's fixed "now": one value per run,
passed as a literal so Catalyst folds it into every expression that uses it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewsift.functions.text import whole_div

# publishedAt shape: 4-digit year, 1-2 digit month/day/hour/minute/second,
# 1 to 6 fraction digits, T and Z in either case, nothing before or after.
PUBLISHED_AT_SHAPE = r"\A\d{4}-\d{1,2}-\d{1,2}[Tt]\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}[Zz]\z"

MICROS_PER_DAY = 86_400_000_000


def parse_instant(value: dt.datetime | str) -> dt.datetime:
    """Parse an ISO instant (``Z`` or offset) into an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        stamp = value
    else:
        stamp = dt.datetime.fromisoformat(value.replace("Z", "+00:00").replace("z", "+00:00"))
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    return stamp.astimezone(dt.timezone.utc)


def timestamp_parts(published_at: Column) -> Column:
    """Digit groups of a well-shaped ``publishedAt``: year, month, day, hour, minute, second, fraction.

    Null unless the whole string has the exact shape above.
    """
    return F.when(published_at.rlike(PUBLISHED_AT_SHAPE), F.regexp_extract_all(published_at, F.lit(r"(\d+)"), 1))


def timestamp_from_parts(parts: Column) -> Column:
    """The UTC instant named by ``timestamp_parts``, or null if it is not a real one.

    Year 1 to 9999, a day that exists in its month, hour 0-23, minute and
    second 0-59.
    """
    year, month, day, hour, minute, second = (parts.getItem(i).cast("int") for i in range(6))
    seconds = F.concat(parts.getItem(5), F.lit("."), F.rpad(parts.getItem(6), 6, "0")).cast("decimal(8,6)")
    plausible = (year >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(plausible, F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC")))


def published_ts(published_at: Column) -> Column:
    """The instant a ``publishedAt`` string names, or null if it is not a real one.

    Prefer ``with_published_ts`` on wide plans: it evaluates the digit groups
    once per row.
    """
    return timestamp_from_parts(timestamp_parts(published_at))


def with_published_ts(df, text_col: str = "published_at", out_col: str = "published_ts"):
    """Add ``out_col``, the instant in ``text_col``, parsing each string once."""
    parts = f"_{out_col}_parts"
    staged = df.withColumn(parts, timestamp_parts(F.col(text_col)))
    return staged.withColumn(out_col, timestamp_from_parts(F.col(parts))).drop(parts)


def outdated_cutoff(as_of: dt.datetime | str) -> dt.datetime:
    """``as_of`` moved back one calendar year, truncated to whole seconds.

    When that day does not exist (29 February) the cutoff is 1 March at the
    same time of day.
    """
    now = parse_instant(as_of).replace(microsecond=0)
    try:
        return now.replace(year=now.year - 1)
    except ValueError:
        return now.replace(year=now.year - 1, month=3, day=1)


def as_of_literal(as_of: dt.datetime | str) -> Column:
    return F.lit(parse_instant(as_of)).cast("timestamp")


def is_outdated(ts: Column, as_of: dt.datetime | str) -> Column:
    """True when the review was published before the one-year cutoff."""
    return ts < F.lit(outdated_cutoff(as_of)).cast("timestamp")


def review_age(ts: Column, as_of: dt.datetime | str) -> Column:
    """Whole days from publication to ``as_of``, truncated toward zero."""
    return whole_div(F.unix_micros(as_of_literal(as_of)) - F.unix_micros(ts), F.lit(MICROS_PER_DAY))


def run_stamp(as_of: dt.datetime | str) -> str:
    """The run's stamp, ``yyyyMMdd_HHmmss`` in UTC."""
    return parse_instant(as_of).strftime("%Y%m%d_%H%M%S")
