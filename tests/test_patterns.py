"""Sequence patterns against hand cases and a naive scan on random sequences."""

from __future__ import annotations

import random

from helpers import at, rows
from vigil.operators import patterns

ALERT_SCHEMA = ("host string, metric string, instance string, ts timestamp, seq long, level int, "
                "value double, asset_id long")


def alerts(spark, series):
    """series: {(host, metric): [(seconds, level), ...]} -> alert rows (seq in time order)."""
    data, seq = [], 0
    for (host, metric), items in series.items():
        for sec, lvl in items:
            seq += 1
            data.append((host, metric, None, at(sec), seq, lvl, 1.0, 7))
    return spark.createDataFrame(data, ALERT_SCHEMA)


def burst_times(spark, secs, n=3, within="10 s"):
    df = alerts(spark, {("h", "m"): [(s, 1) for s in secs]})
    return [r[0] for r in rows(patterns.alert_bursts(df, n, within), "ts")]


def test_burst_cases(spark):
    assert burst_times(spark, [0, 4, 9]) == [at(0)]
    assert burst_times(spark, [0, 4, 10]) == []
    assert burst_times(spark, [0, 8, 12, 15]) == [at(8)]
    assert burst_times(spark, [0, 1, 2, 3, 4, 5, 6]) == [at(0), at(3)]


def naive_bursts(items, n, within):
    out, i = [], 0
    while i < len(items):
        if i + n - 1 < len(items) and items[i + n - 1][0] - items[i][0] < within:
            out.append(items[i][1])
            i += n
        else:
            i += 1
    return out


def test_bursts_match_naive_scan_across_chunks(spark):
    rnd = random.Random(7)
    series, expect = {}, []
    seq = 0
    for k in range(6):
        t, items = 0.0, []
        for _ in range(rnd.randint(1, 120)):
            t += rnd.choice([0.5, 1, 2, 3, 6, 12])
            items.append(t)
        series[(f"h{k}", "m")] = [(x, 1) for x in items]
        seqs = list(range(seq + 1, seq + 1 + len(items)))
        seq += len(items)
        expect += naive_bursts(list(zip(items, seqs)), 3, 10.0)
    df = alerts(spark, series)
    got = sorted(r[0] for r in rows(patterns.alert_bursts(df, 3, "10 s", chunk_rows=7), "seq"))
    assert got == sorted(expect)
    # small time buckets spread each key over many partitions; the result is the same
    got = sorted(r[0] for r in rows(patterns.alert_bursts(df, 3, "10 s", chunk_rows=5, bucket="20 s"), "seq"))
    assert got == sorted(expect)


def esc_seqs(spark, levels, within="20 s", bucket="1 hour"):
    df = alerts(spark, {("h", "m"): [(i, lv) for i, lv in enumerate(levels)]})
    return [r[0] for r in rows(patterns.alert_escalations(df, within, bucket), "seq")]


def test_escalation_cases(spark):
    assert esc_seqs(spark, [1, 2, 3, 4, 4]) == [5]
    assert esc_seqs(spark, [1, 2, 3, 4, 2, 4]) == [6]
    assert esc_seqs(spark, [1, 2, 2, 3, 4, 4]) == []
    assert esc_seqs(spark, [1, 2, 3, 4]) == []
    assert esc_seqs(spark, [1, 2, 3, 4, 1, 2, 3, 4, 4]) == [8]


def naive_escalations(levels, times, within):
    cands = []
    for i in range(len(levels) - 3):
        if levels[i:i + 4] == [1, 2, 3, 4]:
            j = next((k for k in range(i + 4, len(levels)) if levels[k] == 4), None)
            if j is not None and times[j] - times[i] < within:
                cands.append((i, j))
    kept, last = [], -1
    for i, j in cands:
        if i > last:
            kept.append(j)
            last = j
    return kept


def test_escalations_match_naive_scan(spark):
    rnd = random.Random(11)
    for trial in range(3):
        levels = [rnd.choice([1, 2, 3, 4, 4, 1, 2, 3]) for _ in range(300)]
        seeded = []
        for i, lv in enumerate(levels):
            seeded.append(lv)
            if i % 37 == 0:
                seeded += [1, 2, 3, 4]
        times = list(range(len(seeded)))
        expect = [k + 1 for k in naive_escalations(seeded, times, 6)]
        assert esc_seqs(spark, seeded, "6 s") == expect
        assert esc_seqs(spark, seeded, "6 s", bucket="7 s") == expect


def test_repeated_failures(spark):
    data = [(1, at(0), "h", "login FAILED"), (2, at(5), "h", "ok"), (3, at(10), "h", "fail again"),
            (4, at(20), "h", "Failure"), (5, at(45), "h", "fail"), (6, at(49), "h", "fail"),
            (7, None, "h", "fail"), (8, at(1), "g", "fail")]
    logs = spark.createDataFrame(data, "seq long, ts timestamp, hostname string, message string")
    got = rows(patterns.repeated_failures(logs, 3, "30 s"), "seq", "first_ts")
    assert got == [(4, at(0)), (6, at(20))]


def test_alert_runs(spark):
    df = alerts(spark, {("h", "a"): [(0, 1), (1, 1), (2.5, 2), (2.9, 1), (3, 1)], ("g", "a"): [(0, 1)]})
    got = rows(patterns.alert_runs(df, 1, "3 s"), "host", "seq", "run_length")
    assert got == [("g", 6, 1), ("h", 1, 3), ("h", 2, 3), ("h", 4, 2), ("h", 5, 1)]
