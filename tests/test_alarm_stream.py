"""Alarms of a feed that arrives in parts equal one run over all of it, whatever changes on the way."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vigil.operators import records, routing, rules
from vigil.operators.patterns import cut_lineage
from vigil.plans import alarm_stream, common
from vigil.plans.jobs import gauge_rows
from vigil.sources import feeds


class Arriving:
    """A table folder whose metric feed arrives in files, in an order of its own, and whose rules can change."""

    def __init__(self, spark, source, folder):
        self.spark, self.source, self.root, self.files = spark, source, f"{folder}/tables", 0
        os.makedirs(self.root)
        self.put("asset", pq.read_table(f"{source}/asset.parquet"))
        self.change_rules(switched_off=None, factor=0.2)
        feed = pq.read_table(f"{source}/metric_feed.parquet")
        self.feed = feed.slice(0, feed.num_rows // 3)

    def put(self, name, table):
        pq.write_table(table, f"{self.root}/{name}.parquet")

    def arrive(self, keep):
        """The feed's rows whose number ``keep`` accepts."""
        self.put(f"metric_feed-{self.files}", self.feed.take([i for i in range(self.feed.num_rows) if keep(i)]))
        self.files += 1

    def change_rules(self, switched_off, factor):
        """Switch some strategies off, and change the thresholds of others; half of them hold from before the feed begins."""
        strategy = pq.read_table(f"{self.source}/alarm_strategy.parquet").to_pandas()
        strategy.loc[strategy["id"] % 2 == 0, "up_time"] = pd.Timestamp("2026-02-01", tz=strategy["up_time"].dt.tz)
        strategy.loc[strategy["id"] % 5 == switched_off, "is_enable"] = 0
        trigger = pq.read_table(f"{self.source}/strategy_trigger.parquet").to_pandas()
        trigger.loc[trigger["strategy_id"] % 4 > 0, "number"] *= factor
        for name, table in (("alarm_strategy", strategy), ("strategy_trigger", trigger)):
            self.put(name, pa.Table.from_pandas(table, pq.read_schema(f"{self.source}/{name}.parquet"), preserve_index=False))

    def all(self):
        return self.spark.read.parquet(f"{self.root}/metric_feed*.parquet")


def same(found, want):
    found, want = cut_lineage(found), cut_lineage(want.select(*found.columns))
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0
    return found.count()


@pytest.fixture()
def arriving(spark, small, scratch_dir):
    return Arriving(spark, small, scratch_dir)


def test_alarm_records_after_late_data_a_restart_and_changed_rules(spark, arriving, scratch_dir):
    wide = {"burst_within": "10 minutes", "escalation_within": "2 hours"}  # the small feed has no closer alerts

    def check():
        found = alarm_stream.metric_alarm_job(spark, arriving.root, f"{scratch_dir}/job", max_files_per_trigger=1, **wide)
        gauges = gauge_rows(feeds.ingest_coded_metrics(arriving.all()))
        alerts = rules.grade_alerts(gauges, common.thresholds(spark, arriving.root))
        assert same(found, records.condensed_alarms(alerts, **wide))
        stored = alarm_stream.MetricAlarms(spark, f"{scratch_dir}/job", None)
        same(stored.graded.alerts.read(), alerts)
        same(stored.points.read().drop("tags"), records.series_points(gauges).drop("tags"))
        same(stored.rejected.read(), feeds.quarantine_records(arriving.all()))

    arriving.arrive(lambda i: i % 7)
    check()
    arriving.arrive(lambda i: i % 7 == 0 or i % 50 == 1)  # late, or sent again
    check()
    arriving.change_rules(switched_off=1, factor=0.5)  # nothing new in the feed
    check()


def test_live_rules_after_late_data_a_restart_and_changed_rules(spark, small, arriving, scratch_dir):
    def check():
        found = alarm_stream.live_rule_job(spark, arriving.root, f"{scratch_dir}/job", max_files_per_trigger=1)
        samples = routing.convert_units(feeds.ingest_coded_metrics(arriving.all()))
        return same(found, rules.grade_with_live_rules(samples, common.rule_rows(spark, arriving.root)))

    arriving.feed = pq.read_table(f"{small}/metric_feed.parquet")
    arriving.change_rules(switched_off=None, factor=0.1)
    arriving.arrive(lambda i: i % 3)
    found = [check()]
    arriving.change_rules(switched_off=2, factor=0.05)
    arriving.arrive(lambda i: i % 3 == 0)
    found.append(check())
    arriving.change_rules(switched_off=0, factor=0.01)
    found.append(check())
    assert all(found)


def test_a_second_run_reads_only_what_is_new(spark, arriving, scratch_dir, monkeypatch):
    arriving.arrive(lambda i: i % 2)
    alarm_stream.live_rule_job(spark, arriving.root, f"{scratch_dir}/job")
    taken = []
    parse = feeds.parse_coded
    monkeypatch.setattr(feeds, "parse_coded", lambda raw: taken.append(raw.count()) or parse(raw))
    arriving.arrive(lambda i: i % 200 == 0)
    alarm_stream.live_rule_job(spark, arriving.root, f"{scratch_dir}/job")
    alarm_stream.live_rule_job(spark, arriving.root, f"{scratch_dir}/job")
    assert taken == [-(-arriving.feed.num_rows // 200)]
