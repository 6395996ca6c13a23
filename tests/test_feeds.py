"""Feed parsing: codes, numbers, times, rejections, duplicates."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from helpers import at, epoch_ms, feed, payload, rows
from vigil.sources import feeds
from vigil.sources.tables import Tables


def test_code_family_metric_instance(spark):
    f = feed(spark, [payload("102_101_101_101_101.1.0"), payload(" 101_101_104_101_101 "),
                     payload("101_100_103_106_106.000"), payload("101_101_103_101_101. eth0 ")])
    got = rows(feeds.ingest_coded_metrics(f), "seq", "family", "metric", "instance")
    assert got == [(1, "102_101", "102_101_101_101_101", "1.0"), (2, "101_101", "101_101_104_101_101", None),
                   (3, "101_100", "101_100_103_106_106", None), (4, "101_101", "101_101_103_101_101", "eth0")]


def test_numeric_readings(spark):
    values = ["-1.5", "1e3", "12abc", "NaN", "", "Infinity", "1,024", " 42 ", "n/a", "1e999"]
    f = feed(spark, [payload("101_101_101_101_101", value=v, host=f"h{i}") for i, v in enumerate(values)])
    got = dict(rows(feeds.ingest_coded_metrics(f), "raw_value", "value"))
    assert got == {"-1.5": -1.5, "1e3": 1000.0, "12abc": None, "NaN": None, "": None, "Infinity": None,
                   "1,024": None, " 42 ": 42.0, "n/a": None, "1e999": None}


def test_times_and_names(spark):
    p1 = payload("101_101_101_101_101", time="2026-03-14 00:00:05")
    p2 = json.dumps({"time": epoch_ms(at(7)), "code": "101_101_101_101_101", "host": "h",
                     "name_CN": "本地", "name_EN": "english", "value": "3"})
    got = rows(feeds.ingest_coded_metrics(feed(spark, [p1, p2])), "ts", "name_local", "name_en")
    assert got == [(at(5), "n", "en"), (at(7), "本地", "english")]


def test_rejections_have_one_reason_each(spark):
    bad = [None, "  ", '{"time": "1", "code": "101_101_101_101_101", "host": "h"', "[1, 2]",
           payload("101_101_101_101_101", host=" "), json.dumps({"time": "1", "host": "h", "value": "1"}),
           payload("101_101_101_101"), payload("101_101__101_101"), payload("101_101_101_101_101_101"),
           payload("101_101_101_101_101", time="2026-03-14T00:00:00"), payload("101_101_101_101_101", time="")]
    good = [payload("101_101_101_101_101")]
    f = feed(spark, bad + good)
    q = feeds.quarantine_records(f)
    got = [r for _, r in rows(q, "seq", "reason")]
    assert got == ["empty", "empty", "invalid_json", "invalid_json", "missing_host", "missing_code",
                   "bad_code", "bad_code", "bad_code", "bad_time", "bad_time"]
    assert rows(feeds.ingest_coded_metrics(f), "seq") == [(12,)]


def test_duplicates_by_payload_and_offset(spark):
    p = payload("101_101_101_101_101")
    data = [(5, 0, at(0), p), (5, 0, at(0), p), (3, 1, at(1), p), (9, 0, at(2), payload("101_101_101_102_102"))]
    f = spark.createDataFrame(data, "seq long, topic_partition int, received_at timestamp, payload string")
    assert rows(feeds.ingest_coded_metrics(f), "seq", "metric") == [(3, "101_101_101_101_101"),
                                                                   (9, "101_101_101_102_102")]
    q = feeds.ingest_quality(f)
    total = [r for r in q.collect() if r["family"] is None][0]
    assert (total["received"], total["failed"], total["good"], total["bad"]) == (3, 0, 3, 0)


def test_quarantine_and_samples_cover_every_offset(spark, odd):
    raw = Tables(spark, odd).metric_feed
    q = feeds.quarantine_records(raw).select("seq")
    accepted = feeds.parse_coded(raw.dropDuplicates(["seq"])).where(F.col("reason").isNull()).select("seq")
    all_seq = raw.select("seq").distinct()
    assert q.join(accepted, "seq").count() == 0
    assert q.union(accepted).distinct().count() == all_seq.count()
    assert q.count() + accepted.count() == all_seq.count()


def test_quality_totals_add_up(spark, odd):
    q = feeds.ingest_quality(Tables(spark, odd).metric_feed).collect()
    total = [r for r in q if r["family"] is None][0]
    fams = [r for r in q if r["family"] is not None]
    assert total["received"] == total["failed"] + total["good"] + total["bad"]
    assert sum(r["received"] for r in fams) == total["good"] + total["bad"]
    assert all(r["failed"] == 0 and r["received"] == r["good"] + r["bad"] for r in fams)


def test_piped_feed_matches_coded(spark):
    coded = [payload("101_101_104_101_101.x", value="8"), payload(" 102_101 _103_108_109.2", value="abc")]
    piped = [p.replace("_", "|").replace('"name|CN"', '"name_CN"') for p in coded]
    a = rows(feeds.ingest_coded_metrics(feed(spark, coded)), "seq", "family", "metric", "instance", "value")
    b = rows(feeds.ingest_piped_metrics(feed(spark, piped), "|"), "seq", "family", "metric", "instance", "value")
    assert a == b


def test_oid_items(spark):
    good = json.dumps({"ip": " 10.0.0.9 ", "host": "h", "oid": " .1.3 ", "name": "load1", "english": "l",
                       "clock": 1773446400, "ns": 5, "id": 77, "value": "0.5"})
    text = json.dumps({"ip": "10.0.0.9", "host": "h", "oid": "", "name": "d", "english": "d",
                       "clock": 1773446401, "id": 78, "value": "ZBX_NOTSUPPORTED"})
    bad = [json.dumps({"ip": "", "clock": 1}), json.dumps({"ip": "1.1.1.1"}), '{"ip": "1.1']
    data = [(i, at(i), p) for i, p in enumerate([good, text] + bad)]
    f = spark.createDataFrame(data, "seq long, received_at timestamp, payload string")
    got = rows(feeds.ingest_oid_metrics(f), "ip", "oid", "item_id", "ts", "value")
    assert got == [("10.0.0.9", "", 78, at(1), None), ("10.0.0.9", ".1.3", 77, at(0), 0.5)]


def test_log_lines(spark):
    lines = [
        "2026-03-14T08:00:00+08:00$$switch$$err$$h1$$link down$CAUSE$port 3 flapping$CAUSE$ second ",
        " 2026-03-14T00:00:01Z $$ fw $$ warn $$ h2 $$ a $$ b ",
        "Mar 14 00:00:02$$ups$$info$$h3$$no year",
        "only$$three$$fields",
        "-- MARK -- 2026-03-14T00:00:00Z",
    ]
    data = [(i, at(i), ln) for i, ln in enumerate(lines)]
    f = spark.createDataFrame(data, "seq long, received_at timestamp, line string")
    got = rows(feeds.ingest_logs(f), "seq", "ts", "device", "level", "hostname", "message", "cause")
    assert got == [(0, at(0), "switch", "err", "h1", "link down", "port 3 flapping\nsecond"),
                   (1, at(1), "fw", "warn", "h2", "a$$ b ", None),
                   (2, None, "ups", "info", "h3", "no year", None)]
    assert [r for _, r in rows(feeds.rejected_logs(f), "seq", "reason")] == ["too_few_fields", "too_few_fields"]


def test_samples_from_parsed_equal_ingest(spark, odd):
    raw = Tables(spark, odd).metric_feed
    parsed = feeds.parse_coded(feeds.unique_offsets(raw))
    a = feeds.ingest_coded_metrics(raw)
    b = feeds.samples_from_parsed(parsed)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
