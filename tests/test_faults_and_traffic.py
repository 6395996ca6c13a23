"""Fault readings, log patterns, port traffic and work-order times against plain scans of whole tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from helpers import at, rows
from vigil.operators import counters, workorders
from vigil.plans import common, monitoring
from vigil.plans.logs import filter_log_severity
from vigil.sources import feeds
from vigil.sources.tables import Tables

HALF_HOUR = dt.timedelta(minutes=30)


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def plain_faults(spark, root):
    addresses, readings, out = defaultdict(set), defaultdict(list), []
    for a in Tables(spark, root).asset.select("name", "ipv4").collect():
        if (a.name or "").strip(" ") and (a.ipv4 or "").strip(" "):
            addresses[a.name.strip(" ")].add(a.ipv4.strip(" "))
    for s in common.samples(spark, root).where("value is not null").collect():
        readings[s.host].append((s.ts, s.seq, s.value, s.metric, s.instance))
    for line in filter_log_severity(spark, root).where("ts is not null").collect():
        latest = {}
        for host in addresses[(line.hostname or "").strip(" ")]:
            for ts, seq, value, metric, instance in readings[host]:
                if line.ts - HALF_HOUR <= ts <= line.ts:
                    key = host, metric, instance
                    latest[key] = max(latest.get(key, (ts, seq, value)), (ts, seq, value))
        out += [(line.seq, line.ts, *k, ts, value) for k, (ts, _, value) in latest.items()] or [(line.seq, line.ts, *[None] * 5)]
    return out


def test_readings_before_faults_whichever_feed_comes_first(spark, odd, scratch_dir):
    root, out = f"{scratch_dir}/tables", f"{scratch_dir}/job"
    os.makedirs(root)
    pq.write_table(pq.read_table(f"{odd}/asset.parquet"), f"{root}/asset.parquet")
    logs, metrics = (pq.read_table(f"{odd}/{t}.parquet") for t in ("log_feed", "metric_feed"))
    # Some lines come before all readings, the others after half of them; every tenth message comes twice.
    for n, parts in enumerate(({"log_feed": logs.take(list(range(0, len(logs), 2)))},
                               {"metric_feed": metrics.take([i for i in range(len(metrics)) if i % 2 or i % 10 == 0])},
                               {"log_feed": logs.take([i for i in range(len(logs)) if i % 2 or i % 10 == 0]), "metric_feed": metrics.take(list(range(0, len(metrics), 2)))})):
        for name, part in parts.items():
            pq.write_table(part, f"{root}/{name}-{n}.parquet")
        found = monitoring.fault_readings_job(spark, root, out)
    want = plain_faults(spark, odd)
    assert any(w[2] for w in want)
    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert rows(found, "log_seq", "log_ts", "host", "metric", "instance", "reading_ts", "value") == sorted(want, key=order)


def test_log_patterns(spark, root):
    received = {r.seq: r.received_at for r in Tables(spark, root).log_feed.collect()}
    groups = defaultdict(list)
    for r in feeds.ingest_logs(Tables(spark, root).log_feed).collect():
        if received[r.seq] < at(86400):
            groups[re.sub(r"[ \t\r\n]+", " ", re.sub("[0-9]+", "#", r.message)).strip(" ")].append((received[r.seq], r.seq, r.hostname, r.message))
    want = {p: (len(g), sum(x[0] >= at(0) for x in g), len({x[2] for x in g if x[2]}), min(g)[0], max(g)[0], min(g)[0] >= at(0), min(g)[3]) for p, g in groups.items()}
    found = monitoring.log_pattern_job(spark, root).collect()
    assert {r.pattern: (r.lines, r.lines_today, r.hosts, r.first_received, r.last_received, r.is_new, r.example) for r in found} == want
    assert len(found) == len(want) > 1


def test_port_traffic(spark, odd):
    slots = defaultdict(lambda: [0.0, 0.0])
    for r in counters.held_bit_rates(common.samples(spark, odd)).collect():
        if r.ts - r.ts_prev > dt.timedelta(minutes=10):
            continue
        since = r.ts_prev
        while since < r.ts:
            slot = since.replace(minute=since.minute // 5 * 5, second=0, microsecond=0)
            until = min(r.ts, slot + dt.timedelta(minutes=5))
            slots[r.host, r.metric, r.instance, slot][0] += r.value * (until - since).total_seconds()
            slots[r.host, r.metric, r.instance, slot][1] += (until - since).total_seconds()
            since = until
    months = defaultdict(list)
    for (*port, slot), (bits, secs) in slots.items():
        months[slot.date().replace(day=1), *port].append((bits / secs, bits))
    found = {(r.month, r.host, r.metric, r.instance): (r.slots, r.bytes, r.peak_rate, r.p95_rate) for r in monitoring.port_traffic_job(spark, odd).collect()}
    assert found.keys() == months.keys() != set()
    for port, m in months.items():
        rates = sorted(x[0] for x in m)
        want = len(m), sum(x[1] for x in m) / 8, rates[-1], rates[-(-len(m) * 95 // 100) - 1]
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(found[port], want)), port


def test_traffic_over_the_end_of_a_month(spark):
    midnight = dt.datetime(2026, 4, 1)
    rates = [("h", "m", None, 8.0, midnight + dt.timedelta(minutes=6), midnight - dt.timedelta(minutes=2)),
             ("h", "m", None, 80.0, midnight + dt.timedelta(minutes=17), midnight + dt.timedelta(minutes=6))]  # holds for too long
    got = counters.port_traffic(spark.createDataFrame(rates, "host string, metric string, instance string, value double, ts timestamp, ts_prev timestamp"))
    assert rows(got, "month", "slots", "bytes", "p95_rate") == [(dt.date(2026, 3, 1), 1, 120.0, 8.0), (dt.date(2026, 4, 1), 2, 360.0, 8.0)]


def test_work_order_times(spark, root):
    as_of, groups = dt.datetime(2026, 3, 14, 12), defaultdict(list)
    for r in Tables(spark, root).work_order.dropDuplicates(["id"]).collect():
        groups[r.create_time.date().replace(day=1), r.type].append(r)

    def percentile(pairs, p):
        hours = sorted((b - a) / dt.timedelta(hours=1) for a, b in pairs if a and b and b >= a)
        return round(hours[-(-len(hours) * p // 100) - 1], 9) if hours else None

    found = {(r.month, r.type): tuple(r)[2:6] + tuple(x if x is None else round(x, 9) for x in tuple(r)[6:]) for r in monitoring.work_order_times_job(spark, root).collect()}
    want = {}
    for key, g in groups.items():
        waits, works = [(r.create_time, r.handle_start_time) for r in g], [(r.handle_start_time, r.handle_finish_time) for r in g]
        late = sum(bool(r.predict_start_time and (r.handle_start_time or as_of) > r.predict_start_time) for r in g)
        want[key] = (len(g), sum(r.handle_start_time is not None for r in g), sum(r.handle_finish_time is not None for r in g), late,
                     *[percentile(v, p) for v in (waits, works) for p in (50, 90)])
    assert found == want != {}


def test_work_order_times_without_orders(spark, small):
    assert workorders.work_order_times(Tables(spark, small).work_order.limit(0)).count() == 0
