"""Small helpers for building inputs and comparing results.

Collected timestamps are naive datetimes in the process time zone; the
tests run with TZ unset or UTC, so expected times are written as naive UTC.
"""

from __future__ import annotations

import datetime as dt
import json

T0 = dt.datetime(2026, 3, 14, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    """A naive UTC time ``seconds`` after 2026-03-14 00:00."""
    return T0 + dt.timedelta(seconds=seconds)


def epoch_ms(t: dt.datetime) -> str:
    return str(int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))


def payload(code, host="10.0.0.1", value="1", time=None, names=("n", "en")) -> str:
    d = {"time": time if time is not None else epoch_ms(T0), "code": code, "host": host,
         "nameCN": names[0], "nameEN": names[1], "value": value}
    return json.dumps(d)


def feed(spark, payloads, start_seq=1):
    """A metric feed frame from payload texts (seq counts up, one second apart)."""
    data = [(start_seq + i, 0, at(i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, "seq long, topic_partition int, received_at timestamp, payload string")


def _key(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def rows(df, *cols):
    """Collected rows as tuples of the given columns, sorted (NULLs last)."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)
