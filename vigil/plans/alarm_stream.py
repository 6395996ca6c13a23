"""Alarms of a running metric feed, always equal to those of one run over all of it.

Late samples and changed rules alter what earlier samples gave.  So readings and
alerts are stored by the hour, and only hours with something new are derived and
graded again, and after a change of rules only what they cover.  Alerts that no
longer hold are withdrawn with their alarm records.

* :class:`GradedReadings` - alerts that follow their readings and rules.
* :func:`metric_alarm_job` - the main monitoring job.
* :func:`live_rule_job` - every sample graded by the rules of its own time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import catalog as C
from vigil.functions.columns import duration_us
from vigil.operators import records, routing, rules
from vigil.operators.patterns import cut_lineage
from vigil.plans import common, stores
from vigil.plans.buckets import BucketTable
from vigil.plans.jobs import gauge_rows, job_dir
from vigil.sources import feeds
from vigil.streaming.landing import feed_stream

SAMPLE = ("family string, host string, metric string, instance string, name_local string, name_en string, "
          "ts timestamp, seq long, raw_value string, value double")
GAUGE = "host string, metric string, instance string, name_local string, ts timestamp, seq long, raw_value string, value double, family string"
POINT = "series string, ts timestamp, value double, tags map<string,string>, seq long"
ALERT = ("host string, metric string, instance string, name_local string, ts timestamp, seq long, raw_value string, value double, "
         "asset_id long, indicator_id long, asset_code string, asset_name string, level int, threshold double")
LIVE_ALERT = "host string, metric string, instance string, ts timestamp, seq long, value double, asset_id long, level int, threshold double"
RECORD = ("pattern string, host string, metric string, instance string, ts timestamp, code string, name string, asset_id long, "
          "indice_id long, indice_val double, level_id int, description string, rule string, time_occur timestamp")
REJECTED = "seq long, received_at timestamp, payload string, reason string"

RULE_KEY = ["host", "metric"]


def _difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of one table that the other doesn't have."""
    b = b.select(*a.columns)
    return a.exceptAll(b).unionByName(b.exceptAll(a))


class StoredSamples:
    """Samples of the coded metric feed by the hour of their own time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BucketTable(spark, f"{path}/samples", f"{SAMPLE}, payload_id long")

    def take(self, parsed: DataFrame) -> list[int]:
        """Add the valid ones of parsed messages; returns the hours that they are in."""
        valid = parsed.where("reason is null")
        return self.table.add(valid.select(*feeds.SAMPLE_COLUMNS, F.xxhash64("payload").alias("payload_id")))

    def read(self, hours: list[int] | None = None) -> DataFrame:
        """One sample per distinct message, under its smallest offset."""
        fields = [c for c in feeds.SAMPLE_COLUMNS if c != "seq"]
        return self.table.read(hours).groupBy("payload_id", *fields).agg(F.min("seq").alias("seq")).select(*feeds.SAMPLE_COLUMNS)


class GradedReadings:
    """The alerts that readings give under the rules as they are now.

    ``grade`` takes readings and rules, both with host and metric.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, readings: Callable[[list[int] | None], DataFrame],
                 current_rules: Callable[[], DataFrame], grade: Callable[[DataFrame, DataFrame], DataFrame]):
        self.spark, self.rules_path = spark, f"{path}/rules"
        self.readings, self.current_rules, self.grade = readings, current_rules, grade
        self.alerts = BucketTable(spark, f"{path}/alerts", schema)

    def update(self, hours: list[int]) -> list[int]:
        """Grade the readings of some hours again, and all those whose rules have changed.

        Returns the hours whose alerts were written.  Call :meth:`accept` once all
        that follows from them is stored; until then the change of rules counts as open.
        """
        used, now = stores.latest_version(self.spark, self.rules_path), cut_lineage(self.current_rules())
        changed = None if used is None else cut_lineage(_difference(now, used).select(*RULE_KEY).distinct())
        self.open_rules, moved = None, []
        if changed is None or not changed.isEmpty():
            self.open_rules = now
        if changed is not None and self.open_rules is not None:
            again = cut_lineage(self.grade(self.readings(None).join(changed, RULE_KEY, "left_semi"), now))
            hour = self.alerts.bucket_of(F.col("ts")).alias("hour")
            known = self.alerts.read().join(changed, RULE_KEY, "left_semi").select(hour)
            moved = sorted({r["hour"] for r in known.union(again.select(hour)).distinct().collect()} - set(hours))
            if moved:
                others = self.alerts.read(moved).join(changed, RULE_KEY, "left_anti")
                self.alerts.replace(others.unionByName(self.alerts.within(again, moved)), moved)
        if hours:
            self.alerts.replace(self.grade(self.readings(hours), now), hours)
        return sorted({*hours, *moved})

    def accept(self) -> None:
        if self.open_rules is not None:
            stores.materialize(self.spark, self.rules_path, self.open_rules)


class MetricAlarms:
    """All tables of the monitoring job in one folder: samples, gauges, points, alerts, alarm records and rejects."""

    def __init__(self, spark: SparkSession, path: str, thresholds: Callable[[], DataFrame], size="2 s",
                 burst_n: int = 3, burst_within="10 s", escalation_within="20 s"):
        self.spark, self.path, self.size = spark, path, size
        self.patterns = {"burst_n": burst_n, "burst_within": burst_within, "escalation_within": escalation_within}
        #: Hours that a pattern may reach over.
        self.reach = 1 + max(map(duration_us, (burst_within, escalation_within))) // duration_us("1 hour")
        self.samples = StoredSamples(spark, path)
        self.blocks = BucketTable(spark, f"{path}/volume_blocks", SAMPLE)
        self.gauges = BucketTable(spark, f"{path}/gauges", GAUGE)
        self.points = BucketTable(spark, f"{path}/points", POINT)
        self.rejected = BucketTable(spark, f"{path}/quarantine", REJECTED, "received_at", "1 day")
        self.records = BucketTable(spark, f"{path}/alarm_records", RECORD)
        self.graded = GradedReadings(spark, path, ALERT, self.gauges.read, thresholds, rules.grade_alerts)

    def take(self, raw: DataFrame) -> None:
        """Add raw messages and bring every table up to date."""
        parsed = feeds.parse_coded(raw.select("seq", "received_at", "payload")).persist()
        bad = parsed.where("reason is not null").select("seq", "received_at", "payload", "reason")
        days = [r["day"] for r in bad.select(self.rejected.bucket_of(F.col("received_at")).alias("day")).distinct().collect()]
        if days:
            self.rejected.replace(feeds.unique_offsets(self.rejected.read(days).unionByName(bad)), days)
        hours = self.samples.take(parsed)
        parsed.unpersist()
        self.refresh(self._derive(hours) if hours else [])

    def _derive(self, hours: list[int]) -> list[int]:
        """Gauges and points of some hours; returns the hours derived.

        A volume's block size and count hold until the next reading, so a late
        one that changes what an hour ends with also concerns the hours after it.
        """
        samples = cut_lineage(self.samples.read(hours))
        hour = self.blocks.bucket_of(F.col("ts"))
        blocks = samples.where(F.col("metric").isin(C.WIN_BLOCK_SIZE, C.WIN_BLOCKS) & F.col("value").isNotNull() & F.col("instance").isNotNull())
        last = blocks.groupBy("host", "instance", "metric", hour).agg(F.max_by(F.struct(*samples.columns), F.struct("ts", "seq")).alias("s")).select("s.*")
        known = self.blocks.read(hours)
        self.blocks.replace(last, hours)
        key = ["host", "instance", "metric", "value"]
        first = _difference(self.blocks.read(hours).select(*key, hour.alias("hour")), known.select(*key, hour.alias("hour"))).agg(F.min("hour")).first()[0]
        later = [h for h in self.samples.table.buckets() if first is not None and h > first and h not in hours]
        if later:
            samples = cut_lineage(samples.unionByName(self.samples.read(later)))
        hours = sorted({*hours, *later})
        earlier = [h for h in self.blocks.buckets() if h < hours[-1] and h not in hours]
        seeded = samples.unionByName(self.blocks.read(earlier)) if earlier else samples
        self.gauges.replace(self.gauges.within(gauge_rows(seeded, self.size), hours), hours)
        self.points.replace(records.series_points(self.gauges.read(hours)), hours)
        stores.append_changed(self.spark, f"{self.path}/disk_labels", records.disk_labels(samples), ["host", "instance"], ["label"])
        return hours

    def refresh(self, hours: list[int] = ()) -> None:
        """Alerts and alarm records after new gauges in some hours, or after a change of rules alone."""
        if touched := self.graded.update(list(hours)):
            self._condense(touched)
        self.graded.accept()

    def _condense(self, hours: list[int]) -> None:
        """Alarm records of all keys with alerts or records in the hours or beside them, which a pattern may reach."""
        near = sorted({h + d for h in hours for d in range(-self.reach, self.reach + 1)})
        keys = cut_lineage(self.graded.alerts.read(near).select(*RULE_KEY).union(self.records.read(near).select(*RULE_KEY)).distinct())
        now = records.condensed_alarms(self.graded.alerts.read().join(keys, RULE_KEY, "left_semi"), **self.patterns)
        now = cut_lineage(now.select(*[c.split()[0] for c in RECORD.split(", ")]))
        hour = self.records.bucket_of(F.col("ts")).alias("hour")
        changed = _difference(now, self.records.read().join(keys, RULE_KEY, "left_semi"))
        moved = [r["hour"] for r in changed.select(hour).distinct().collect()]
        if moved:
            others = self.records.read(moved).join(keys, RULE_KEY, "left_anti")
            self.records.replace(others.unionByName(self.records.within(now, moved)), moved)


def _run(spark: SparkSession, root: str, take: Callable[[DataFrame], None], checkpoint: str, max_files_per_trigger: int | None) -> None:
    """Pass on what the metric feed has since the last run, batch by batch."""
    stream = feed_stream(spark, root, "metric_feed", max_files_per_trigger).writeStream.foreachBatch(lambda batch, _: take(batch))
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def metric_alarm_job(spark: SparkSession, root: str, out: str | None = None, size="2 s", burst_n: int = 3, burst_within="10 s",
                     escalation_within="20 s", max_files_per_trigger: int | None = None) -> DataFrame:
    """The main monitoring job, over what the metric feed has since its last run.

    Sets rejected messages aside with a reason, derives gauges, stores them as
    points, grades them by the rules as they are now, stores every alert, and
    condenses alerts into alarm records of bursts and escalations.  Rules are
    read for every batch.  Returns the alarm records of the whole feed so far.
    """
    d = job_dir(spark, "metric_alarm_job", out)
    alarms = MetricAlarms(spark, d, lambda: common.thresholds(spark, root), size, burst_n, burst_within, escalation_within)
    _run(spark, root, alarms.take, f"{d}/checkpoint", max_files_per_trigger)
    alarms.refresh()
    return alarms.records.read()


def live_rule_job(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every sample of the feed graded by the rules in force at its own time, while rules are added and changed.

    Returns the alerts of the whole feed so far, one per sample.
    """
    d = job_dir(spark, "live_rule_job", out)
    samples = StoredSamples(spark, d)

    def current_rules() -> DataFrame:
        found = common.rule_rows(spark, root).withColumn("host", F.trim("ipv4")).withColumn("metric", F.trim("code"))
        return found.where("host is not null")

    graded = GradedReadings(spark, d, LIVE_ALERT, samples.read, current_rules, lambda s, r: rules.grade_with_live_rules(routing.convert_units(s), r))

    def take(raw: DataFrame) -> None:
        graded.update(samples.take(feeds.parse_coded(raw.select("seq", "payload"))))
        graded.accept()

    _run(spark, root, take, f"{d}/checkpoint", max_files_per_trigger)
    graded.update([])
    graded.accept()
    return graded.alerts.read()
