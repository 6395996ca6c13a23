"""Formulas and shapes against rows worked out by hand; all readings are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from helpers import at, rows
from vigil.functions import catalog as C
from vigil.operators import gauges, records, routing, rules, windows

SAMPLE = ("family string, host string, metric string, instance string, name_local string, name_en string, "
          "ts timestamp, seq long, raw_value string, value double")
ITEM = ("ip string, host string, oid string, name string, name_en string, item_id long, ts timestamp, seq long, "
        "raw_value string, value double")
LOG = "seq long, ts timestamp, raw_time string, device string, level string, hostname string, message string, cause string"


def samples(spark, *given):
    """Samples from (host, metric, instance, seconds, value); seq counts up."""
    data = [("_".join(m.split("_")[:2]), h, m, i, "load", "load", at(s), n, str(v), float(v)) for n, (h, m, i, s, v) in enumerate(given)]
    return spark.createDataFrame(data, SAMPLE)


def items(spark, *given):
    """Items from (ip, oid, seconds, text); seq counts up."""
    def number(text):
        try:
            return float(text)
        except ValueError:
            return None
    return spark.createDataFrame([(ip, "h", oid, "load", "load", 1, at(s), n, v, number(v)) for n, (ip, oid, s, v) in enumerate(given)], ITEM)


def test_points_are_named_and_tagged_by_family(spark):
    got = records.series_points(samples(
        spark, ("a", "102_101_1_1_1", "7", 0, 0.125), ("a", "101_100_1_1_1", "C", 1, 0.135), ("a", "101_100_1_1_1", None, 2, 1),
        ("a", "101_101_1_1_1", "7", 3, 2.5)))
    assert [(r.series, r.value, r.tags) for r in got.orderBy("seq").collect()] == [
        ("102_101_1_1_1-a-7", 0.12, {"host": "a", "type": "102_101"}),
        ("101_100_1_1_1-C-a", 0.14, {"host": "a", "type": "101_100", "lastcode": "C"}),
        ("101_100_1_1_1-a", 1.0, {"host": "a", "type": "101_100"}),
        ("101_101_1_1_1-a", 2.5, {"host": "a"})]


def test_item_points_name_a_missing_oid(spark):
    got = records.oid_points(items(spark, ("10.0.0.1", ".1.2", 0, "5"), ("10.0.0.1", "", 1, "6"), ("10.0.0.1", ".1.2", 2, "text")))
    assert [(r.series, r.value, r.tags["oid"]) for r in got.orderBy("seq").collect()] == [
        ("10.0.0.1_load", 5.0, ".1.2"), ("10.0.0.1_load", 6.0, "no-oid")]


def test_the_last_write_of_a_text_reading_wins(spark):
    got = records.text_metrics(items(spark, ("10.0.0.1", ".1", 0, "old"), ("10.0.0.1", ".1", 0, "new"), ("10.0.0.1", ".1", 1, "5"), ("10.0.0.1", ".1", 2, "x")))
    assert rows(got, "row_key", "value") == [("10.0.0.1:.1:1773446400", "new"), ("10.0.0.1:.1:1773446402", "x")]


def test_load_ratio_takes_the_latest_of_both_loads(spark):
    one, five = C.OID_LOAD_1, C.OID_LOAD_5
    got = gauges.load_ratio(items(
        spark, ("a", one, 0, "9"), ("a", five, 1, "4"), ("a", one, 2, "1"),  # 1 / 4
        ("a", one, 5, "3"), ("a", five, 6, "0"),  # no ratio by a load of none
        ("a", one, 10, "3"), ("b", five, 0, "4")))  # one load only
    assert rows(got, "ip", "window_start", "value", "ts", "seq") == [("a", at(0), 0.25, at(2), 2), ("a", at(5), None, at(6), 4)]


def test_the_first_reading_of_each_window_is_kept(spark):
    got = gauges.first_per_window(items(spark, ("a", "1", 3, "3"), ("a", "1", 1, "1"), ("a", "2", 4, "4"), ("a", "1", 5, "5"), ("a", "1", 6, "6"), ("a", "1", 0, "text")))
    assert rows(got, "oid", "window_start", "value") == [("1", at(0), 1.0), ("1", at(5), 5.0), ("2", at(0), 4.0)]


def test_a_ratio_counts_in_every_sliding_window(spark):
    specs = {"used": ("101_101_1_1_1", "101_101_1_1_2", "100*b/a")}
    given = samples(spark, ("a", "101_101_1_1_1", None, 3, 8), ("a", "101_101_1_1_2", None, 5, 2))
    got = gauges.operand_ratio(given, specs, size="4 s", sliding="2 s")
    assert rows(got, "window_start", "value", "ts") == [(at(2), 25.0, at(5))]
    got = gauges.operand_ratio(given, specs, size="6 s", sliding="2 s")
    assert rows(got, "window_start", "value") == [(at(0), 25.0), (at(2), 25.0)]


def test_totals_count_in_every_sliding_window(spark):
    logs = spark.createDataFrame([(1, at(300), "", "switch", "info", "h", "m", None), (2, None, "", "switch", "info", "h", "m", None),
                                  (3, at(600), "", "switch", "info", "h", "m", None)], LOG)
    got = windows.sliding_totals(logs)
    assert rows(got, "window_start", "window_end", "n") == [
        (at(600 * i), at(600 * i + 3600), n) for i, n in ((-5, 1), (-4, 2), (-3, 2), (-2, 2), (-1, 2), (0, 2), (1, 1))]


def test_port_names_are_decoded(spark):
    code = C.ZTE_PORT_RATES[0]
    got = routing.named_port_rates(samples(
        spark, ("a", code, "103.101.49.47.50", 0, 1), ("a", code, "103.x.49", 1, 2), ("a", code, "103.128", 2, 3), ("a", code, "103.0", 3, 4),
        ("a", "102_103_1_1_1", "103", 4, 5), ("a", code, None, 5, 6)))
    assert rows(got, "instance", "value") == [("ge1.2", 1.0)]


def test_serious_logs_and_their_documents(spark):
    levels = ["warning", " WARNING", "info", "warn", "", None]
    logs = spark.createDataFrame([(i, at(i), "t", "switch", level, "h", "say \"hi\"", None) for i, level in enumerate(levels)], LOG)
    kept = routing.filter_log_severity(logs, "warning")
    assert rows(kept, "seq") == [(0,), (1,)]
    first = records.search_documents(kept, "logs").orderBy("id").first()
    assert (first["index"], first["id"]) == ("logs", "0")
    assert json.loads(first["json"]) == {"time": "t", "device": "switch", "level": "warning", "hostname": "h", "message": "say \"hi\""}


def test_a_store_is_searched_by_the_start_of_its_values(spark):
    store = spark.createDataFrame([("1", "{a"), ("2", "x{a"), ("3", None), ("4", "{b")], "row_key string, value string")
    assert rows(records.scan_keyed_store(store, "{"), "row_key") == [("1",), ("4",)]


def test_packed_rules_grade_three_levels(spark):
    packed = [(1, " a", "m_m_m_m_m", "1|2|3", "true"), (2, "a", "m_m_m_m_m ", "10|20|30", "true"), (3, "a", "m_m_m_m_m", "0|0|0", "false"),
              (4, "a", "m_m_m_m_m", "5|6", "true")]
    table = spark.createDataFrame(packed, "unique_id long, ip string, code string, alarm string, used string")
    got = rules.grade_packed_rules(samples(spark, *[("a", "m_m_m_m_m", None, i, v) for i, v in enumerate((9, 10, 20, 29, 30, 99))]), table)
    assert rows(got, "value", "level", "threshold") == [(10.0, 1, 10.0), (20.0, 2, 20.0), (29.0, 2, 20.0), (30.0, 3, 30.0), (99.0, 3, 30.0)]


def test_an_alarm_record_says_what_was_measured(spark):
    alert = samples(spark, ("a", "m", None, 0, 80)).select(
        "*", F.lit(7).cast("long").alias("asset_id"), F.lit(8).cast("long").alias("indicator_id"), F.lit("AST-1").alias("asset_code"),
        F.lit("web").alias("asset_name"), F.lit(2).alias("level"), F.lit(0.0005).alias("threshold"))
    r = records.alarm_records(alert).first()
    assert (r.asset_id, r.indice_id, r.indice_val, r.level_id, r.time_occur) == (7, 8, 80.0, 2, at(0))
    assert (r.description, r.rule) == ("AST-1(web)的load是80", "load是80,而阈值是:0.0005")
    other = records.alarm_records(alert.withColumn("level", F.lit(3))).first()
    assert len(r.code) == 64 and r.code != other.code
