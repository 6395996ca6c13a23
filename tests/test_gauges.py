"""Windowed gauges and counters against hand-computed cases."""

from __future__ import annotations

import pytest

from helpers import at, rows
from vigil.operators import counters, gauges

SAMPLE_SCHEMA = "family string, host string, metric string, instance string, ts timestamp, seq long, value double"


def samples(spark, items, family="101_101"):
    """items: (metric suffix or full code, instance, seconds, value)."""
    data = []
    for i, (code, inst, sec, val) in enumerate(items):
        metric = code if code.count("_") == 4 else f"{family}_{code}"
        data.append((metric[:7], "h", metric, inst, at(sec), i + 1, val))
    return spark.createDataFrame(data, SAMPLE_SCHEMA)


def values(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_memory_usage(spark):
    s = samples(spark, [("104_101_101", None, 0, 8192.0), ("104_105_105", None, 0.5, 2048.0),
                        ("104_103_103", None, 1, 1024.0), ("104_104_104", None, 1.5, 1024.0)])
    got = values(gauges.memory_usage(s, "2 s"))
    assert got == {"101_101_104_101_101": 8.0, "101_101_104_105_105": 2.0, "101_101_104_103_103": 1.0,
                   "101_101_104_104_104": 1.0, "101_101_104_102_102": 4.0, "101_101_104_109_109": 50.0,
                   "101_101_104_110_110": 50.0}
    stamp = {(r["ts"], r["seq"]) for r in gauges.memory_usage(s, "2 s").collect()}
    assert stamp == {(at(1.5), 4)}


def test_memory_needs_all_operands(spark):
    s = samples(spark, [("104_101_101", None, 0, 8192.0), ("104_105_105", None, 0, 2048.0),
                        ("104_103_103", None, 0, 1024.0), ("104_104_104", None, 2, 1024.0)])
    assert gauges.memory_usage(s, "2 s").count() == 0


@pytest.mark.parametrize("order", [0, 1])
def test_swap_usage(spark, order):
    items = [("105_101_101", None, 0, 4096.0), ("105_102_102", None, 1, 1024.0)]
    if order:
        items = [("105_102_102", None, 0, 1024.0), ("105_101_101", None, 1, 4096.0)]
    got = values(gauges.swap_usage(samples(spark, items), "2 s"))
    assert got == {"101_101_105_101_101": 4.0, "101_101_105_102_102": 1.0, "101_101_105_103_103": 3.0,
                   "101_101_105_104_104": 25.0}


def test_linux_network_totals_need_every_interface(spark):
    base = [("101_109_109", None, 0, 2.0), ("103_101_101", "eth0", 0, 1048576.0),
            ("103_101_101", "eth1", 1, 2097152.0)]
    got = values(gauges.linux_network_totals(samples(spark, base), "2 s"))
    assert got == {"101_101_103_101_101": 3.0}
    partial = [("101_109_109", None, 0, 2.0), ("103_101_101", "eth0", 0, 1048576.0)]
    assert gauges.linux_network_totals(samples(spark, partial), "2 s").count() == 0


def test_windows_network_totals_emit_count(spark):
    items = [("104_101_101", None, 0, 1.0), ("104_105_105", "1", 0.5, 3.0), ("104_105_105", "1", 1, 4.0)]
    got = values(gauges.windows_network_totals(samples(spark, items, "101_100"), "2 s"))
    assert got == {"101_100_104_105_105": 4.0, "101_100_104_101_101": 1.0}


def test_cpu_average(spark):
    items = [("101_101_101", "0", 0, 10.0), ("101_101_101", "1", 0, 20.0), ("101_101_101", "2", 0, 99.0),
             ("101_101_101", "2", 1, 60.0)]
    got = gauges.cpu_average(samples(spark, items, "101_100"), "2 s").collect()
    assert [(r["value"], r["seq"]) for r in got] == [(30.0, 4)]


def test_volume_and_host_disk_usage(spark):
    items = [("103_104_104", "C", 0, 4096.0), ("103_105_105", "C", 0, 1000.0), ("103_106_106", "C", 1, 250.0),
             ("103_104_104", "D", 0, 1024.0), ("103_105_105", "D", 0, 4000.0), ("103_106_106", "D", 1, 3000.0),
             ("103_106_106", "E", 1, 5.0)]
    vol = gauges.volume_usage(samples(spark, items, "101_100"))
    assert rows(vol, "instance", "value") == [("C", 0.25), ("D", 0.75)]
    host = gauges.host_disk_usage(vol, "2 s").collect()
    assert [r["value"] for r in host] == [0.5]


def test_counter_bit_rate(spark):
    items = [("102_101_103_108_109", "1", 0, 1000.0), ("102_101_103_108_109", "1", 2, 4000.0),
             ("102_101_103_108_109", "1", 4, 100.0)]
    got = rows(counters.counter_bit_rate(samples(spark, items, "102_101")), "metric", "value")
    assert got == [("102_101_103_104_105", 12000.0)]


def test_counter_error_ratio(spark):
    codes = ["102_101_101_102_102", "102_101_101_102_103", "102_101_101_102_104", "102_101_101_102_105"]
    first = [(c, "p1", 0, 100.0) for c in codes]
    second = [(c, "p1", 2, 100.0 + d) for c, d in zip(codes, [5, 80, 10, 5])]
    got = rows(counters.counter_error_ratio(samples(spark, first + second, "102_101"), "2 s"),
               "direction", "value")
    assert got == [("in", 0.05)]


def test_operand_ratio_and_top_n(spark):
    items = [("105_101_101", None, 0, 4.0), ("105_102_102", None, 1, 1.0),
             ("104_101_101", None, 0, 0.0), ("104_105_105", None, 0, 1.0)]
    got = rows(gauges.operand_ratio(samples(spark, items), size="2 s"), "spec", "value")
    assert got == [("mem_used_share", None), ("swap_ratio", 0.25)]
    top = counters.top_n_per_window(samples(spark, items), "1 hour", 3)
    assert rows(top, "rank", "host", "samples") == [(1, "h", 4)]


def test_lookups_cross_time_buckets(spark):
    day = 86400
    items = [("103_104_104", "C", 0, 4096.0), ("103_105_105", "C", 10, 1000.0),
             ("103_106_106", "C", 3 * day, 250.0), ("103_105_105", "C", 5 * day, 500.0),
             ("103_106_106", "C", 6 * day, 250.0)]
    vol = gauges.volume_usage(samples(spark, items, "101_100"), bucket="1 day")
    assert rows(vol, "value") == [(0.25,), (0.5,)]
    rate = [("102_101_103_108_109", None, 0, 1000.0), ("102_101_103_108_109", None, 2 * day, 1000.0 + 8 * day)]
    got = rows(counters.counter_bit_rate(samples(spark, rate, "102_101"), bucket="1 hour"), "instance", "value")
    assert got == [(None, 32.0)]
