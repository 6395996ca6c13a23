"""Column helpers: strict numbers, rounding, percentages, UTC days, windows.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# A decimal or exponent number, optionally signed; nothing else reads as numeric.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_double(text) -> Column:
    """The text, trimmed, as a finite double; NULL for anything else.

    '-1.5' and '1e3' read as numbers; '12abc', 'NaN', 'Infinity', '1,024'
    and empty text do not.
    """
    t = F.trim(col(text))
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _half_up_scaled(num, den, scale: int) -> Column:
    """round_half_up(num / den * 10**scale) for non-negative integers, exactly.

    Integer arithmetic avoids a decimal quotient being rounded twice.
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    k = 10 ** scale
    x = n * F.lit(2 * k) + d
    y = d * F.lit(2)
    # (x - x mod y) is a multiple of y, so the quotient is an exact integer.
    return ((x - F.pmod(x, y)) / y).cast("long")


def ratio3(num, den, precision: int = 10) -> Column:
    """num / den rounded half-up to 3 places as decimal(precision, 3); NULL if den is 0."""
    q = _half_up_scaled(num, den, 3).cast("decimal(20,0)") / F.lit(1000).cast("decimal(4,0)")
    return F.when(col(den) != 0, q).cast(f"decimal({precision},3)")


def percent_text(num, den) -> Column:
    """100 * num / den rounded half-up to 2 places, written like '12.50%'."""
    q = (_half_up_scaled(num, den, 4).cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(10,2)")
    return F.when((col(den) != 0) & (col(num) > 0), F.concat(q.cast("string"), F.lit("%")))


def as_utc(value) -> dt.datetime:
    """Parse 'YYYY-MM-DD[ HH:MM:SS]' or a datetime as a UTC instant."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=UTC)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return as_utc(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_range(day, days: int = 1) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) of ``days`` UTC days ending with ``day``'s date."""
    d = as_date(day)
    end = dt.datetime(d.year, d.month, d.day, tzinfo=UTC) + dt.timedelta(days=1)
    return end - dt.timedelta(days=days), end


def on_day(ts, day, days: int = 1) -> Column:
    """ts falls on one of the ``days`` UTC dates ending with ``day``.

    Written as a timestamp range, so Parquet can skip row groups by it.
    """
    lo, hi = day_range(day, days)
    c = col(ts)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def duration_us(spec) -> int:
    """'2 s', '10 seconds', '1 hour', '5 minutes', '1 day' or seconds -> microseconds."""
    if isinstance(spec, (int, float)):
        return int(spec * 1_000_000)
    if isinstance(spec, dt.timedelta):
        return int(spec.total_seconds() * 1_000_000)
    n, unit = str(spec).strip().split(None, 1) if " " in str(spec).strip() else (str(spec)[:-1], str(spec)[-1])
    unit = unit.strip().lower()
    scale = {"s": 1, "sec": 1, "second": 1, "seconds": 1,
             "m": 60, "min": 60, "minute": 60, "minutes": 60,
             "h": 3600, "hour": 3600, "hours": 3600,
             "d": 86400, "day": 86400, "days": 86400}[unit]
    return int(float(n) * scale * 1_000_000)


def window_start(ts, size) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` holding ts."""
    w = duration_us(size)
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)))


def latest(value, ts="ts", seq="seq", when=None) -> Column:
    """Value of the latest row by (ts, seq), optionally among rows where ``when`` holds."""
    order = F.struct(col(ts), col(seq))
    v = col(value)
    if when is not None:
        return F.max_by(F.when(when, v), F.when(when, order))
    return F.max_by(v, order)


def shortest_text(x) -> Column:
    """A double in its shortest decimal text, such as '80.0' or '0.0005', never with an exponent."""
    text = col(x).cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
