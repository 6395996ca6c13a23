"""Rule resolution, threshold pivot and grading."""

from __future__ import annotations

import datetime as dt

from helpers import at, rows
from vigil.operators import rules

TH_SCHEMA = ("host string, metric string, asset_id long, indicator_id long, asset_code string, "
             "asset_name string, t1 double, t2 double, t3 double, t4 double")
SAMPLE_SCHEMA = ("host string, metric string, instance string, name_local string, ts timestamp, seq long, "
                 "raw_value string, value double")


def grade(spark, thresholds, values):
    th = spark.createDataFrame([("h", "m", 1, 9, "A1", "asset") + tuple(thresholds)], TH_SCHEMA)
    s = spark.createDataFrame([("h", "m", None, "cpu", at(i), i, str(v), float(v)) for i, v in enumerate(values)],
                              SAMPLE_SCHEMA)
    return {r["seq"]: r["level"] for r in rules.grade_alerts(s, th).collect()}


def test_bands(spark):
    assert grade(spark, (10.0, 30.0, 50.0, 80.0), [9, 10, 30, 79, 80]) == {1: 1, 2: 2, 3: 3, 4: 4}
    assert grade(spark, (None, 30.0, None, 80.0), [29, 50, 80]) == {1: 2, 2: 4}
    assert grade(spark, (10.0, 50.0, 30.0, 80.0), [40]) == {0: 1}


def tables(spark):
    trig = spark.createDataFrame(
        [(1, 10, 500, "m1", ">", 80.0, "%", 1, "t"), (2, 11, 501, "m1", ">", 70.0, "%", 1, "t"),
         (3, 12, None, " m1", ">", 60.0, "%", 1, "t"), (4, 10, 502, "", ">", 1.0, "%", 1, "t"),
         (5, 10, 503, "m2", "<", 1.0, "%", 1, "t"), (6, 13, 504, "m1", ">", 90.0, "%", 1, "t"),
         (7, 14, 505, "m1", ">", None, "%", 1, "t")],
        "id long, strategy_id long, indice_id long, code string, comparator string, number double, "
        "unit string, trigger_kind int, trigger_name string")
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 5)
    strat = spark.createDataFrame(
        [(10, "a", 1, 4, t1, [100, 100, 101]), (11, "b", 1, 4, t2, [100]), (12, "c", 1, 3, t1, [101]),
         (13, "d", 0, 2, t1, [100]), (14, "e", 1, 2, t1, [])],
        "id long, name string, is_enable int, alarm_level int, up_time timestamp, asset_ids array<long>")
    asset = spark.createDataFrame([(100, "A100", "n100", "10.0.0.1"), (101, "A101", "n101", " 10.0.0.1 ")],
                                  "id long, code string, name string, ipv4 string")
    return trig, strat, asset


def test_resolve_rules(spark):
    r = rules.resolve_rules(*tables(spark))
    got = rows(r, "trigger_id", "asset_id", "ipv4")
    assert got == [(1, 100, "10.0.0.1"), (1, 101, " 10.0.0.1 "), (2, 100, "10.0.0.1"), (3, 101, " 10.0.0.1 "),
                   (7, None, None)]


def test_pivot_thresholds(spark):
    th = rules.pivot_thresholds(rules.resolve_rules(*tables(spark))).collect()
    assert len(th) == 1
    r = th[0]
    # lowest asset id holds the rule; the later level-4 rule wins
    assert (r["host"], r["metric"], r["asset_id"], r["indicator_id"]) == ("10.0.0.1", "m1", 100, 500)
    assert (r["t1"], r["t2"], r["t3"], r["t4"]) == (None, None, None, 70.0)
