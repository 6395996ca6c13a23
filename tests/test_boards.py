"""Dashboards, reports and snapshot stores against hand-computed cases."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import rows
from vigil.operators import dashboards as D
from vigil.operators import reports
from vigil.plans import jobs, stores

ASSET = ("id long, code string, name string, ipv4 string, room string, zone string, rack string, "
         "system string, status int, manufacturer_id long, maintenance_time timestamp, waste_time timestamp")
ALARM = ("code string, name string, asset_id long, indice_id long, indice_val double, level_id int, "
         "type_id int, status int, description string, rule string, time_occur timestamp, "
         "confirm_time timestamp")


def asset_rows(spark, items):
    return spark.createDataFrame([(i, f"A{i}", f"n{i}", "ip", r, z, k, "os", 0, None, None, None)
                                  for i, r, z, k in items], ASSET)


def alarm_rows(spark, items, day=dt.datetime(2026, 3, 14, 1)):
    return spark.createDataFrame([(f"c{n}", "a", aid, 1, 1.0, lvl, typ, st, "", "", day, None)
                                  for n, (aid, lvl, typ, st) in enumerate(items)], ALARM)


def test_location_health_rack(spark):
    a = asset_rows(spark, [(1, "R1", "Z1", "K1"), (2, " R1 ", "Z1", "K1"), (3, "R1", "Z1", "K1"),
                           (4, "", "Z1", "K1"), (5, "R1", None, "K1")])
    al = alarm_rows(spark, [(2, 1, 1, 0), (3, 1, 1, 2), (None, 1, 1, 2)])
    got = rows(D.location_health(a, al), "room", "zone", "rack", "assets", "healthy", "unclosed", "ratio")
    assert [r[:6] + (float(r[6]),) for r in got] == [
        ("R1", "Z1", "K1", 3, 1, 2, 0.333), ("R1", "Z1", None, 3, 1, 2, 0.333), ("R1", None, None, 3, 1, 2, 0.333)]


def test_backlog_carries_keys(spark):
    y = spark.createDataFrame([(1, 1, 5), (2, 1, 2)], "level_id int, type_id int, backlog long")
    t = spark.createDataFrame([(1, 1, 4, 3, 1)], "level_id int, type_id int, new_count long, unhandled long, "
                                                 "handled long")
    got = rows(reports.carry_backlog(t, y, "2026-03-14"), "level_id", "type_id", "new_count", "unhandled",
               "handled", "backlog")
    assert got == [(1, 1, 4, 3, 1, 8), (2, 1, 0, 0, 0, 2)]


def test_backlog_running_sum_matches_carry(spark):
    items = [(7, 1, 1, 0), (7, 1, 1, 2), (7, 2, None, 1)]
    d13 = alarm_rows(spark, items, dt.datetime(2026, 3, 13, 5))
    d14 = alarm_rows(spark, [(7, 1, 1, 1)], dt.datetime(2026, 3, 14, 5))
    al = d13.unionByName(d14)
    full = reports.alarm_backlog(al, "2026-03-13", "2026-03-14").where(F.col("day") == dt.date(2026, 3, 14))
    y = reports.alarm_backlog(al, "2026-03-13", "2026-03-13")
    carried = reports.carry_backlog(reports.alarm_handling_report(al, "2026-03-14"), y, "2026-03-14")
    cols = ("level_id", "type_id", "new_count", "unhandled", "handled", "backlog")
    assert rows(full, *cols) == rows(carried, *cols)


def test_upsert_replaces_keys_and_is_idempotent(spark, scratch_dir):
    target = os.path.join(scratch_dir, "snap")
    v1 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    v2 = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v long")
    stores.upsert_snapshot(spark, target, v1, ["k"], "2026-03-13 12:00:00")
    stores.upsert_snapshot(spark, target, v1, ["k"], "2026-03-14 12:00:00")
    stores.upsert_snapshot(spark, target, v2, ["k"], "2026-03-14 18:00:00")
    once = rows(stores.read_snapshot(spark, target), "day", "k", "v", "computed_at")
    stores.upsert_snapshot(spark, target, v2, ["k"], "2026-03-14 18:00:00")
    assert rows(stores.read_snapshot(spark, target), "day", "k", "v", "computed_at") == once
    d13, d14 = dt.date(2026, 3, 13), dt.date(2026, 3, 14)
    t12, t18 = dt.datetime(2026, 3, 14, 12), dt.datetime(2026, 3, 14, 18)
    assert once == [(d13, "a", 1, dt.datetime(2026, 3, 13, 12)), (d13, "b", 2, dt.datetime(2026, 3, 13, 12)),
                    (d14, "a", 1, t12), (d14, "b", 20, t18), (d14, "c", 30, t18)]


def test_append_new_is_idempotent(spark, scratch_dir):
    target = os.path.join(scratch_dir, "app")
    df = spark.createDataFrame([("a", None), ("b", 1)], "k string, i int")
    stores.append_new(spark, target, df, ["k", "i"])
    stores.append_new(spark, target, df, ["k", "i"])
    assert spark.read.parquet(target).count() == 2


def test_daily_report_same_for_each_day_or_once(spark, small, scratch_dir):
    a = os.path.join(scratch_dir, "each")
    for day in ["2026-03-12", "2026-03-13", "2026-03-14"]:
        each = jobs.daily_alarm_report_job(spark, small, a, first_day="2026-03-12", day=day)
    once = jobs.daily_alarm_report_job(spark, small, os.path.join(scratch_dir, "once"),
                                       first_day="2026-03-12", day="2026-03-14")
    cols = ("day", "level_id", "type_id", "new_count", "unhandled", "handled", "backlog")
    assert rows(each, *cols) == rows(once, *cols)
    rerun = jobs.daily_alarm_report_job(spark, small, a, first_day="2026-03-12", day="2026-03-14")
    assert rows(rerun, *cols) == rows(once, *cols)


def test_append_changed_writes_only_changes(spark, scratch_dir):
    target = os.path.join(scratch_dir, "labels")
    schema = "host string, instance string, label string, ts timestamp"
    t1, t2 = dt.datetime(2026, 3, 14, 1), dt.datetime(2026, 3, 14, 2)
    first = spark.createDataFrame([("h", "C", "sys", t1), ("h", "D", "data", t1)], schema)
    stores.append_changed(spark, target, first, ["host", "instance"], ["label"])
    second = spark.createDataFrame([("h", "C", "sys", t2), ("h", "D", "backup", t2)], schema)
    stores.append_changed(spark, target, second, ["host", "instance"], ["label"])
    assert rows(spark.read.parquet(target), "instance", "label") == [("C", "sys"), ("D", "backup"), ("D", "data")]
