"""Calendar column functions used to plan loads.

Every function returns a ``Column`` built from Spark's own expressions, so
they stay inside whole-stage code generation and never need a UDF.  None of
them depends on the session time zone: UTC days are computed from epoch
microseconds and wall-clock values are passed in as text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def next_month(d: Column | str) -> Column:
    """The same day one calendar month later."""
    return F.add_months(_col(d), 1)


def next_day(d: Column | str) -> Column:
    """The following day."""
    return F.date_add(_col(d), 1)


def year_month(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date, the name of its monthly file."""
    return F.date_format(_col(d), "yyyy-MM")


def iso_day(d: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def fill_template(template: str, month: Column | str) -> Column:
    """A URL or file name made from a ``%s`` template and a ``yyyy-MM`` month."""
    return F.format_string(template, _col(month))


def as_date(ts: Column | str) -> Column:
    """Date part of a timestamp, in the session time zone."""
    return _col(ts).cast("date")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts).cast("timestamp")) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def parse_day(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_instant(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return dt.datetime.fromisoformat(str(value))


def run_date(as_of: dt.date | str | None) -> dt.date:
    """The inclusive end of a run: ``as_of`` or, by default, today in UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return parse_day(as_of)


def run_time(now: dt.datetime | str | None) -> dt.datetime:
    """Wall-clock time of a run in UTC, read once per run."""
    if now is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return parse_instant(now)


def ntz_literal(now: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal holding exactly the given wall-clock time."""
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def or_default(d: Column | str, default: dt.date | str) -> Column:
    """The date, or ``default`` where it is null."""
    return F.coalesce(_col(d), F.lit(parse_day(default)))


def days_between(lo: Column | str, hi: Column | str) -> Column:
    """Every day from ``lo`` through ``hi``; empty, not reversed, when ``lo > hi``."""
    lo, hi = _col(lo), _col(hi)
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def months_between(lo: Column | str, hi: Column | str) -> Column:
    """First days of every month from ``lo``'s month through ``hi``; empty if reversed."""
    first = month_start(lo)
    hi = _col(hi)
    return F.when(first <= hi, F.sequence(first, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
