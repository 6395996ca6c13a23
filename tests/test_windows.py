"""Watermarked windows and token counts against naive Python versions on the odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import re

from helpers import rows
from vigil.operators import windows
from vigil.plans import common
from vigil.sources.tables import Tables
from vigil.sources import feeds

EPOCH = dt.datetime(1970, 1, 1)


def us(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def test_event_time_windows_match_naive(spark, odd):
    items = common.oid_samples(spark, odd)
    data = sorted((r["seq"], r["ip"], r["ts"]) for r in items.collect() if r["ts"] is not None)
    size, delay = 5_000_000, 3_000_000
    seen, out = None, collections.defaultdict(list)
    for seq, ip, ts in data:
        start = us(ts) - us(ts) % size
        wm = None if seen is None else seen - delay
        if wm is None or start + size > wm:
            out[(ip, start)].append(ts)
        seen = us(ts) if seen is None else max(seen, us(ts))
    expect = sorted((ip, start, tuple(sorted(v))) for (ip, start), v in out.items())
    got = windows.event_time_windows(items, "5 s", "3 s").collect()
    got = sorted((r["ip"], us(r["window_start"]), tuple(r["timestamps"])) for r in got)
    assert got == expect


def test_max_before_across_chunks(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(40)], "seq long, v long")
    got = dict(rows(windows.max_before(df, "seq", "v", "m", chunk=4), "seq", "m"))
    best, expect = None, {}
    for i in range(40):
        expect[i] = best
        best = (i * 37) % 11 if best is None else max(best, (i * 37) % 11)
    assert got == expect


def test_tokens_match_naive(spark, odd):
    logs = feeds.ingest_logs(Tables(spark, odd).log_feed)
    msgs = sorted((r["seq"], r["message"]) for r in logs.collect())
    counts = collections.Counter()
    running, expect = collections.Counter(), []
    for seq, m in msgs:
        toks = [t for t in re.split(r"[^a-z0-9_]+", (m or "").lower()) if t]
        counts.update(toks)
        for pos, t in enumerate(toks, start=1):
            if len(t) <= 5:
                running[t] += 1
                expect.append((seq, pos, t, running[t]))
    assert dict(rows(windows.token_counts(logs), "token", "n")) == dict(counts)
    got = rows(windows.running_token_counts(logs, 5, chunk=16), "seq", "pos", "token", "running_n")
    assert got == sorted(expect)


def test_latest_log_per_window_matches_naive(spark, odd):
    logs = feeds.ingest_logs(Tables(spark, odd).log_feed)
    data = sorted((r["seq"], r["ts"]) for r in logs.collect() if r["ts"] is not None)
    size, slide, delay = 10_000_000, 5_000_000, 10_000_000
    seen, best = None, {}
    for seq, ts in data:
        t = us(ts)
        last = t - t % slide
        for start in (last, last - slide):
            if start + size <= t:
                continue
            if seen is None or start + size > seen - delay:
                if start not in best or (t, seq) > best[start]:
                    best[start] = (t, seq)
        seen = t if seen is None else max(seen, t)
    got = {us(r["window_start"]): r["seq"] for r in windows.latest_log_per_window(logs).collect()}
    assert got == {k: v[1] for k, v in best.items()}
