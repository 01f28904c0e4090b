"""Plain-Python loaders that walk files and days one at a time.

They follow the loading rules literally - months in ascending order, one day
after another, one landing day after another - and so give the expected
results for the set-based Spark loaders on small inputs.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal


class Refused(Exception):
    pass


def month_of(d: dt.date) -> str:
    return d.strftime("%Y-%m")


def code(c) -> str | None:
    return None if c is None else str(int(c))


def cents(p) -> Decimal | None:
    if p is None or (isinstance(p, float) and math.isnan(p)):
        return None
    return Decimal(repr(float(p))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def unstorable(p) -> bool:
    if p is None or (isinstance(p, float) and math.isnan(p)):
        return False
    if isinstance(p, float) and math.isinf(p):
        return True
    return abs(cents(p)) >= 100_000_000


def norm(p):
    """A hashable price where NaN equals NaN."""
    if isinstance(p, float) and math.isnan(p):
        return "nan"
    return p


def raw_key(r) -> tuple:
    return (r["date"], code(r["premise_code"]), code(r["item_code"]))


def complete(k) -> bool:
    return all(x is not None for x in k)


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        t = (r["date"], r["premise_code"], r["item_code"], norm(r["price"]), r["source_month"])
        if t not in seen:
            seen.add(t)
            out.append(r)
    return out


def conformed(r, with_month=True):
    out = (r["date"], code(r["premise_code"]), code(r["item_code"]), cents(r["price"]))
    return out + (r["source_month"],) if with_month else out


def backfill(feed, stored_keys, status, start, as_of, keyed=True):
    """Month loop: returns (inserted rows, per-month counts, dates per month)."""
    months, m = [], dt.date(start.year, start.month, 1)
    while m <= as_of:
        months.append(month_of(m))
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    for ym in months:
        if status.get(ym) not in (200, 404):
            raise Refused(f"status {status.get(ym)} for {ym}")
    files = [ym for ym in months if status[ym] == 200]
    by_file = defaultdict(list)
    for r in feed:
        by_file[r["source_month"]].append(r)
    if any(r["date"] is None for ym in files for r in by_file[ym]):
        raise Refused("null date")
    stored = set(stored_keys)
    inserted, counts, dates = [], {}, {}
    for ym in files:
        rows = distinct(by_file[ym])
        dates[ym] = sorted({r["date"] for r in rows})
        new = [r for r in rows if not complete(raw_key(r)) or raw_key(r) not in stored]
        per_key = defaultdict(list)
        for r in new:
            per_key[raw_key(r)].append(r)
        for k, rs in per_key.items():
            if keyed and (not complete(k) or len(rs) > 1):
                raise Refused(f"key {k}")
        if any(unstorable(r["price"]) for r in new):
            raise Refused("price")
        for r in new:
            inserted.append(conformed(r))
            if complete(raw_key(r)):
                stored.add(raw_key(r))
        counts[ym] = len(new)
    return inserted, counts, dates


def backfill_log(existing: dict, counts: dict, dates: dict, urls: dict, now):
    log = dict(existing)
    for ym in sorted(counts):
        for d in dates[ym]:
            if d in log:
                url = log[d][1]
            else:
                url = urls[ym]
            log[d] = (now, url, counts[ym])
    return log


def catch_up_days(feed_by_day, stored, status, mark, as_of, keyed=True):
    """Day loop over ``feed_by_day[(month, day)]``; returns inserted rows and per-day counts."""
    inserted, counts = [], {}
    d = mark
    while d <= as_of:
        ym = month_of(d)
        if status.get(ym) not in (200, 404):
            raise Refused(f"status {status.get(ym)} for {ym}")
        if status[ym] == 200:
            rows = distinct(feed_by_day.get((ym, d), []))
            new = [r for r in rows if not complete(raw_key(r)) or raw_key(r) not in stored]
            per_key = defaultdict(list)
            for r in new:
                per_key[raw_key(r)].append(r)
            for k, rs in per_key.items():
                if keyed and (not complete(k) or len(rs) > 1):
                    raise Refused(f"key {k}")
            if any(unstorable(r["price"]) for r in new):
                raise Refused("price")
            for r in new:
                inserted.append(conformed(r, with_month=False))
                if complete(raw_key(r)):
                    stored.add(raw_key(r))
            if new:
                counts[d] = len(new)
        d += dt.timedelta(days=1)
    return inserted, counts


def by_day(feed):
    out = defaultdict(list)
    for r in feed:
        if r["date"] is not None and month_of(r["date"]) == r["source_month"]:
            out[(r["source_month"], r["date"])].append(r)
    return out


def utc_day(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def stream(feed, stored_keys, status, mark):
    """One catch-up per landing day, with the files as landed by that day's end."""
    stored = set(stored_keys)
    landing_days = sorted({utc_day(r["landed_at"]) for r in feed})
    by_landing = defaultdict(list)
    for r in feed:
        by_landing[utc_day(r["landed_at"])].append(r)
    visible = defaultdict(list)
    inserted = []
    for day in landing_days:
        for r in by_landing[day]:
            if r["date"] is not None and month_of(r["date"]) == r["source_month"]:
                visible[(r["source_month"], r["date"])].append(r)
        try:
            rows, counts = catch_up_days(visible, stored, status, mark, day)
        except Refused:
            break
        inserted.extend(rows)
        if counts:
            mark = max(mark, max(counts))
    return inserted
