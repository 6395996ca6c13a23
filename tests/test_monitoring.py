"""Monitoring jobs against plain scans of whole test tables, and small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vigil.operators import coverage, incidents, trends
from vigil.plans import common, monitoring, telemetry
from vigil.plans.logs import filter_log_severity
from vigil.sources import feeds
from vigil.sources.tables import Tables

from helpers import at

FOLDERS = ["small", "odd"]
AS_OF = dt.datetime(2026, 3, 14, 12)


@pytest.fixture(params=FOLDERS)
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def samples(spark, root):
    """All numeric samples by series, in order."""
    series = defaultdict(list)
    for r in common.samples(spark, root).where("value is not null").collect():
        series[r.host, r.metric, r.instance].append((r.ts, r.seq, r.value))
    return {k: sorted(v) for k, v in series.items()}


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


# --- summaries -----------------------------------------------------------------

def plain_rollups(samples):
    out = {}
    for series, rows in samples.items():
        for grain, cut in (("minute", {}), ("hour", {"minute": 0}), ("day", {"minute": 0, "hour": 0})):
            for ts, seq, value in rows:
                out.setdefault((grain, *series, ts.replace(second=0, microsecond=0, **cut)), []).append((ts, seq, value))
    return {k: (len(v), min(x[2] for x in v), max(x[2] for x in v), math.fsum(x[2] for x in v) / len(v), max(v)[2]) for k, v in out.items()}


def same_rollups(found, want):
    got = {tuple(r)[:5]: tuple(r)[5:] for r in found.collect()}
    assert got.keys() == want.keys() and found.count() == len(got)
    assert all(close(a, b) for k, v in got.items() for a, b in zip(v, want[k]))


def test_rollups_equal_a_scan(spark, root, samples, scratch_dir):
    same_rollups(monitoring.metric_rollup_job(spark, root, scratch_dir), plain_rollups(samples))


def test_rollups_after_restarts_and_late_and_repeated_messages(spark, small, scratch_dir):
    """The feed arrives in a random order, in several files, over three runs of the job."""
    feed = Tables(spark, small).metric_feed.cache()
    want = monitoring.metric_rollup_job(spark, small, f"{scratch_dir}/once")
    root, out = f"{scratch_dir}/feed", f"{scratch_dir}/out"
    os.makedirs(root)
    for run in range(3):
        for part in range(2):
            rows = feed.where(F.pmod(F.xxhash64("seq", "received_at"), F.lit(6)) == 2 * run + part)
            again = feed.where("seq % 50 = 7") if run else feed.limit(0)  # delivered again, under the same offset and a new one
            rows = rows.unionByName(again).unionByName(again.withColumn("seq", F.col("seq") + 10_000_000))
            rows.coalesce(1).write.parquet(f"{scratch_dir}/parts/{run}-{part}")
            name = next(n for n in os.listdir(f"{scratch_dir}/parts/{run}-{part}") if n.endswith(".parquet"))
            os.link(f"{scratch_dir}/parts/{run}-{part}/{name}", f"{root}/metric_feed-{run}-{part}.parquet")
        found = monitoring.metric_rollup_job(spark, root, out, max_files_per_trigger=1)
    feed.unpersist()  # or later plans over this table would read the cached rows
    exact = {tuple(r)[:5]: tuple(r)[5:] for r in want.collect()}
    same_rollups(found, exact)
    same_rollups(monitoring.metric_rollup_job(spark, root, out), exact)  # nothing new
    per = {g: {} for g in trends.GRAINS}
    for r in found.groupBy("grain", "host").agg(F.sum("samples").alias("n")).collect():
        per[r.grain][r.host] = r.n
    assert per["minute"] == per["hour"] == per["day"]


# --- incidents and context -------------------------------------------------------

def clean(x):
    return (x or "").strip(" ") or None


def test_incidents_equal_a_scan(spark, root, scratch_dir):
    t = Tables(spark, root)
    places = {a.id: (clean(a.room), clean(a.zone)) for a in t.asset.collect()}
    zones = defaultdict(list)
    for a in {a.code: a for a in t.alarm.collect()}.values():
        if all(places.get(a.asset_id, (None,))):
            zones[places[a.asset_id]].append(a)
    want = {}
    for zone, alarms in zones.items():
        before = None
        for a in sorted(alarms, key=lambda a: (a.time_occur, a.code)):
            if before is None or a.time_occur - before > dt.timedelta(minutes=10):
                own = want[(*zone, a.time_occur)] = []
            own.append(a)
            before = a.time_occur
    want = {k: (v[-1].time_occur, len(v), len({a.asset_id for a in v}), max((a.level_id for a in v if a.level_id in (1, 2, 3, 4)), default=None),
                sum(a.status is not None and a.status != 2 for a in v), v[0].code) for k, v in want.items()}
    found = monitoring.alarm_incident_job(spark, root, scratch_dir).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want and len(found) == len(want)
    assert spark.read.parquet(f"{scratch_dir}/members/*").count() == sum(map(len, zones.values()))


def test_an_incident_goes_on_over_buckets_and_ends_just_beyond_the_gap(spark):
    times = [0, 600, 1200, 1800, 2400, 3000, 3600, 4200, 4801, 4801, 90_000]
    rows = [("r", "z", f"{i:02d}", at(s)) for i, s in enumerate(times)]
    members = incidents.incident_members(spark.createDataFrame(rows, "room string, zone string, code string, time_occur timestamp"), bucket="20 minutes")
    assert [r.started for r in members.orderBy("code").collect()] == [at(0)] * 8 + [at(4801)] * 2 + [at(90_000)]


def test_context_equals_a_scan(spark, root):
    t = Tables(spark, root)
    names = {a.id: clean(a.name) for a in t.asset.collect()}
    logs = defaultdict(list)
    serious = {r.seq for r in filter_log_severity(spark, root).collect()}
    for r in common.logs(spark, root).where("ts is not null").collect():
        logs[clean(r.hostname)].append((r.ts, r.seq, r.message))
    alarms = {a.code: a for a in t.alarm.collect()}
    by_asset = defaultdict(list)
    for a in alarms.values():
        by_asset[a.asset_id].append(a.time_occur)
    want = {}
    for a in alarms.values():
        start = a.time_occur - dt.timedelta(minutes=30)
        own = [x for x in logs.get(names.get(a.asset_id) or "-", []) if start <= x[0] <= a.time_occur]
        bad = sorted(x for x in own if x[1] in serious)
        others = sum(start <= x <= a.time_occur for x in by_asset[a.asset_id]) - 1 if a.asset_id is not None else 0
        want[a.code] = (a.asset_id, a.time_occur, len(own), len(bad), bad[-1][2] if bad else None, others)
    found = monitoring.alarm_context_job(spark, root).collect()
    assert {r.code: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert any(v[2] for v in want.values())


# --- unusual readings and forecasts -----------------------------------------------

@pytest.mark.parametrize("chunk_rows", [8192, 32])
def test_unusual_readings_equal_a_scan(spark, root, samples, chunk_rows):
    want = {}
    for series, rows in samples.items():
        for i in range(20, len(rows)):
            before = [v for _, _, v in rows[i - 20:i]]
            mean, spread = statistics.fmean(before), statistics.stdev(before)
            ts, seq, value = rows[i]
            if abs(value - mean) > 3 * spread and abs(value - mean) > 0.01 * abs(mean):
                want[seq] = (*series, ts, value, mean, spread, "high" if value > mean else "low")
    found = trends.unusual_readings(common.samples(spark, root), chunk_rows=chunk_rows).collect()
    got = {r.seq: tuple(r)[1:] for r in found}
    assert got.keys() == want.keys() and len(found) == len(want) > 0
    assert all(a == b or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) for k, v in got.items() for a, b in zip(v, want[k]))


def test_forecasts_equal_a_plain_line(spark, root, samples):
    usage = defaultdict(list)
    for (host, metric, instance), rows in samples.items():
        if metric == "101_101_107_107_107":
            usage[host, metric, instance] = [(ts, seq, v / 100) for ts, seq, v in rows]
    for r in telemetry.volume_usage(spark, root).collect():
        usage[r.host, r.metric, r.instance].append((r.ts, r.seq, r.value))
    want = {}
    for key, rows in usage.items():
        rows = sorted(r for r in rows if AS_OF - dt.timedelta(days=7) < r[0] <= AS_OF)
        if len({r[0] for r in rows}) > 1:
            line = statistics.linear_regression([(r[0] - AS_OF).total_seconds() / 86400 for r in rows], [r[2] for r in rows])
            want[key] = (len(rows), rows[-1][2], line.slope)
    found = monitoring.capacity_forecast_job(spark, root).collect()
    assert {tuple(r)[:3] for r in found} == want.keys() and len(found) == len(want) > 0
    for r in found:
        readings, share, slope = want[r.host, r.metric, r.instance]
        assert r.readings == readings and r.usage == share and abs(r.growth_per_day - slope) < 6e-7
        assert close(r.days_left, 0.0 if share >= 1 else (1 - share) / r.growth_per_day if r.growth_per_day > 0 else None)


def test_a_full_a_growing_and_a_shrinking_volume(spark):
    def volume(host, *shares):
        return [(host, "m", None, at(86400 * (i - len(shares))), i, s) for i, s in enumerate(shares)]

    rows = volume("full", 0.8, 1.0) + volume("grows", 0.5, 0.6, 0.7) + volume("shrinks", 0.5, 0.4) + volume("once", 0.5)
    usage = spark.createDataFrame(rows, "host string, metric string, instance string, ts timestamp, seq long, value double")
    found = {r.host: (r.growth_per_day, r.days_left) for r in trends.capacity_forecast(usage, "2026-03-14").collect()}
    assert found.keys() == {"full", "grows", "shrinks"}
    assert found["full"] == (0.2, 0.0) and found["shrinks"] == (-0.1, None)
    assert found["grows"][0] == 0.1 and close(found["grows"][1], 3.0)


# --- coverage ---------------------------------------------------------------------

def test_coverage_equals_a_scan(spark, root):
    t = Tables(spark, root)
    switch = feeds.ingest_coded_metrics(t.topic_feed.where("topic = 'switch'"))
    seen, logged = defaultdict(list), defaultdict(list)
    for rows, of in ((common.samples(spark, root), "host"), (switch, "host"), (common.oid_samples(spark, root), "ip"),
                     (telemetry.ingest_labelled_metrics(spark, root), "host")):
        for r in rows.select(of, "ts").distinct().collect():
            if r[0] and r.ts <= AS_OF:
                seen[r[0].split(":")[0]].append(r.ts)
    for r in common.logs(spark, root).where("ts is not null").collect():
        if r.ts <= AS_OF and clean(r.hostname):
            logged[clean(r.hostname)].append(r.ts)
    want = []
    assets = [(a.id, clean(a.ipv4), clean(a.name)) for a in t.asset.collect()]
    for i, address, name in assets:
        metric, log = (max(d.get(k, []), default=None) for d, k in ((seen, address), (logged, name)))
        last = max((x for x in (metric, log) if x), default=None)
        status = "never" if last is None else "silent" if AS_OF - last > dt.timedelta(hours=24) else "reporting"
        want.append((i, address, metric, log, last, status))
    for address in seen.keys() - {a for _, a, _ in assets}:
        want.append((None, address, max(seen[address]), None, max(seen[address]), "unregistered"))
    found = [tuple(r) for r in monitoring.monitoring_coverage_job(spark, root).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_silent_unknown_and_unregistered_devices(spark):
    asset = spark.createDataFrame([(1, " 10.0.0.1", "a"), (2, "10.0.0.1", "b"), (3, "10.0.0.3", "c "), (4, "", ""), (5, "10.0.0.5", None)],
                                  "id long, ipv4 string, name string")
    metric = [("10.0.0.1", at(0)), ("10.0.0.1", at(-7200)), ("10.0.0.9", at(0)), ("10.0.0.5", at(1)), (None, at(0)), ("", at(0))]
    log = [("c", at(-86401)), ("b", at(60)), (" ", at(0))]
    rows = [spark.createDataFrame(r, "key string, ts timestamp") for r in (metric, log)]
    found = coverage.monitoring_coverage(asset, [rows[0]], rows[1], at(0)).collect()
    assert {(r.asset_id, r.address): (r.last_seen, r.status) for r in found} == {
        (1, "10.0.0.1"): (at(0), "reporting"), (2, "10.0.0.1"): (at(0), "reporting"), (3, "10.0.0.3"): (at(-86401), "silent"),
        (4, None): (None, "never"), (5, "10.0.0.5"): (None, "never"), (None, "10.0.0.9"): (at(0), "unregistered")}


def test_an_exporter_message_with_an_impossible_time_is_left_out(spark):
    """The messages are made up for the test."""
    message = '{"labels":{"__name__":"node_load1","instance":"10.0.0.1:9100"},"name":"node_load1","timestamp":"%s","value":"2"}'
    times = ["99999999999999999", "9" * 30, "2026-03-14", "2026-03-14T00:00:05Z", "1773446405000"]
    raw = spark.createDataFrame([(message % t, i) for i, t in enumerate(times)] + [(message % times[3], 9)], "payload string, seq long")
    found = feeds.ingest_labelled_metrics(raw).select("family", "host", "metric", "ts", "seq", "value").collect()
    assert sorted(tuple(r) for r in found) == [("node", "10.0.0.1", "load1", at(5), i, 2.0) for i in (3, 4)]


# --- sequences -----------------------------------------------------------------

def plain_sequences(alarms, within=dt.timedelta(minutes=10)):
    follows, counts = defaultdict(int), defaultdict(int)
    for a in alarms:
        counts[a.indice_id] += 1
        for n in {b.indice_id for b in alarms if (b.room, b.zone) == (a.room, a.zone) and a.time_occur < b.time_occur <= a.time_occur + within}:
            follows[a.indice_id, n] += 1
    usual = {n: sum(c for (_, m), c in follows.items() if m == n) / len(alarms) for _, n in follows}
    return {(a, n): (c, counts[a], c / counts[a], usual[n], c / counts[a] / usual[n]) for (a, n), c in follows.items() if a != n}


def test_alarm_sequences(spark, root):
    t = Tables(spark, root)
    alarms = incidents.located_alarms(t.alarm, t.asset).where("indice_id is not null").collect()
    found = monitoring.alarm_sequence_job(spark, root).collect()
    want = plain_sequences(alarms)
    assert {(r.first_id, r.next_id) for r in found} == want.keys() and len(found) == len(want)
    assert all(close(a, b) for r in found for a, b in zip(tuple(r)[2:], want[r.first_id, r.next_id]))


def test_alarms_at_one_time_are_no_sequence(spark):
    # Made up for the test: two causes at once, their consequence just in time, and one a moment too late.
    rows = [("r", "z", 1, at(0)), ("r", "z", 2, at(0)), ("r", "z", 3, at(600)), ("r", "z", 3, at(600)), ("r", "z", 4, at(1200.5)), ("r", "y", 5, at(1))]
    found = incidents.alarm_sequences(spark.createDataFrame(rows, "room string, zone string, indice_id long, time_occur timestamp")).collect()
    assert sorted((r.first_id, r.next_id, r.cases, r.alarms, r.share, round(r.lift, 9)) for r in found) == [(1, 3, 1, 1, 1.0, 3.0), (2, 3, 1, 1, 1.0, 3.0)]
