"""Jobs that look at the whole of a fleet over time.

* :func:`metric_rollup_job` - minute, hour and day summaries of a running feed.
* :func:`alarm_incident_job` - alarms of one zone joined into incidents.
* :func:`alarm_context_job` - what a device logged before its alarms.
* :func:`metric_anomaly_job` - readings out of their own recent range.
* :func:`capacity_forecast_job` - when each disk volume will be full.
* :func:`monitoring_coverage_job` - silent assets and unregistered addresses.
* :func:`alarm_sequence_job` - which alarms tend to follow which.
* :func:`fault_readings_job` - what a device measured just before it logged a fault.
* :func:`log_pattern_job` - logs summed up as patterns, new ones marked.
* :func:`port_traffic_job` - monthly traffic and 95th-percentile rate of each port.
* :func:`work_order_times_job` - how long work orders wait and take.

Every job takes the table folder; those that store something also take an output
folder (:func:`vigil.plans.jobs.job_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import catalog as C
from vigil.functions.columns import duration_us
from vigil.operators import counters, coverage, faults, gauges, incidents, routing, trends, workorders
from vigil.operators.patterns import cut_lineage
from vigil.plans import common, stores
from vigil.plans.buckets import BucketTable
from vigil.plans.jobs import AS_OF, job_dir
from vigil.sources import feeds
from vigil.sources.tables import Tables
from vigil.streaming.landing import feed_stream

LINE = "seq long, ts timestamp, hostname string, message string"
FAULT = ("log_seq long, log_ts timestamp, hostname string, message string, host string, metric string, instance string, "
         "reading_ts timestamp, value double")
SAMPLE = "payload_id long, host string, metric string, instance string, ts timestamp, value double, seq long"


def _distinct_samples(rows: DataFrame) -> DataFrame:
    """A message sent again is one sample, under its smallest offset."""
    return rows.groupBy("payload_id", *trends.SERIES, "ts", "value").agg(F.min("seq").alias("seq"))


class Rollups:
    """Stored summaries of a metric feed, corrected by every batch of it.

    Samples are stored by the hour of their own time.  A batch computes the
    hours again for which it has samples, however late, and the days that they
    are in from the summaries of their hours.  A batch that runs again changes
    nothing, so summaries don't depend on how the feed is cut.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.samples = BucketTable(spark, f"{path}/samples", SAMPLE)
        self.tables = {g: BucketTable(spark, f"{path}/{g}", trends.SUMMARY, "bucket_start", "1 day" if g == "day" else "1 hour") for g in trends.GRAINS}

    def take(self, raw: DataFrame) -> None:
        """Add raw messages of the feed."""
        parsed = feeds.parse_coded(raw.select("payload", "seq")).where("reason is null and value is not null")
        new = parsed.select(F.xxhash64("payload").alias("payload_id"), *trends.SERIES, "ts", "value", "seq")
        hours = self.samples.add(_distinct_samples(new))
        if not hours:
            return
        minute, hour, day = (self.tables[g] for g in ("minute", "hour", "day"))
        minute.replace(trends.summed(_distinct_samples(self.samples.read(hours)), "minute"), hours)
        hour.replace(trends.merged(minute.read(hours), "hour"), hours)
        days = sorted({h // 24 for h in hours})
        day.replace(trends.merged(hour.read([24 * d + h for d in days for h in range(24)]), "day"), days)

    def read(self, grain: str) -> DataFrame:
        return trends.charted(self.tables[grain].read(), grain)


def metric_rollup_job(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Minute, hour and day summaries of every metric series, kept right while the feed runs.

    Takes what the feed has since the last run and stops; each grain is a table
    of its own in ``out``.  Returns the summaries of all grains.
    """
    d = job_dir(spark, "metric_rollup_job", out)
    rollups = Rollups(spark, d)
    stream = feed_stream(spark, root, "metric_feed", max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda batch, _: rollups.take(batch))
             .option("checkpointLocation", f"{d}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return rollups.read("minute").unionByName(rollups.read("hour")).unionByName(rollups.read("day"))


def alarm_incident_job(spark: SparkSession, root: str, out: str | None = None, gap="10 minutes") -> DataFrame:
    """Incidents per room and zone; which alarm belongs to which is stored as ``members``."""
    d = job_dir(spark, "alarm_incident_job", out)
    t = Tables(spark, root)
    members = stores.materialize(spark, f"{d}/members", incidents.incident_members(incidents.located_alarms(t.alarm, t.asset), gap))
    return incidents.alarm_incidents(members)


def alarm_context_job(spark: SparkSession, root: str, before="30 minutes") -> DataFrame:
    """Logs and other alarms of the same device before each alarm."""
    t = Tables(spark, root)
    return incidents.alarm_context(t.alarm, t.asset, common.logs(spark, root), before)


def metric_anomaly_job(spark: SparkSession, root: str, n: int = 20, k: float = 3.0) -> DataFrame:
    """Readings that leave the range of the ``n`` before them, for metrics without an alarm rule."""
    return trends.unusual_readings(common.samples(spark, root), n, k)


def capacity_forecast_job(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Growth of every disk volume over the last days, and the days until it is full."""
    windows = [C.WIN_BLOCK_SIZE, C.WIN_BLOCKS, C.WIN_BLOCKS_USED]
    samples = common.samples(spark, root).where(F.col("value").isNotNull() & F.col("metric").isin(C.LINUX_DISK_USAGE, *windows))
    samples = cut_lineage(samples)  # read twice
    columns = [*trends.SERIES, "ts", "seq", "value"]
    linux = samples.where(F.col("metric") == C.LINUX_DISK_USAGE).withColumn("value", F.col("value") / 100)
    return trends.capacity_forecast(gauges.volume_usage(samples).select(*columns).unionByName(linux.select(*columns)), as_of, days)


def monitoring_coverage_job(spark: SparkSession, root: str, as_of=AS_OF, silent_after="24 hours") -> DataFrame:
    """Last signs of life of every asset in five feeds, and who reports without being registered."""
    t = Tables(spark, root)
    topics = t.topic_feed

    def coded(raw: DataFrame) -> DataFrame:
        return feeds.parse_coded(raw.select("payload", "seq")).where("reason is null").select(F.col("host").alias("key"), "ts")

    exporters = feeds.ingest_labelled_metrics(topics.where("topic = 'exporter'"))
    metrics = [coded(t.metric_feed), coded(topics.where("topic = 'switch'")), common.oid_samples(spark, root).select(F.col("ip").alias("key"), "ts"),
               exporters.select(F.substring_index("host", ":", 1).alias("key"), "ts")]
    logs = common.logs(spark, root).select(F.col("hostname").alias("key"), "ts")
    return coverage.monitoring_coverage(t.asset, metrics, logs, as_of, silent_after)


class FaultReadings:
    """Serious log lines beside the readings before them, while both feeds run.

    Lines and samples are stored by the hour of their own time.  A batch derives
    the hours of lines again that its lines or samples bear on, so it doesn't
    matter which feed comes first, or late, or twice.
    """

    def __init__(self, spark: SparkSession, root: str, path: str, before="30 minutes"):
        self.spark, self.root, self.before = spark, root, before
        self.reach = -(-duration_us(before) // duration_us("1 hour"))  # hours that a reading bears on after its own
        self.lines = BucketTable(spark, f"{path}/lines", LINE)
        self.samples = BucketTable(spark, f"{path}/samples", SAMPLE)
        self.found = BucketTable(spark, f"{path}/faults", FAULT, "log_ts")

    def take(self, batch: DataFrame) -> None:
        """Add messages of both feeds: ``feed`` ('log' or 'metric'), ``seq`` and ``text``."""
        logs = feeds.ingest_logs(batch.where("feed = 'log'").select("seq", F.col("text").alias("line")))
        hours = set(self.lines.add(routing.filter_log_severity(logs).where("ts is not null").select("seq", "ts", "hostname", "message")))
        parsed = feeds.parse_coded(batch.where("feed = 'metric'").select("seq", F.col("text").alias("payload"))).where("reason is null and value is not null")
        new = parsed.select(F.xxhash64("payload").alias("payload_id"), *trends.SERIES, "ts", "value", "seq")
        measured = self.samples.add(_distinct_samples(new))
        hours |= {h + k for h in measured for k in range(self.reach + 1)} & set(self.lines.buckets())
        if hours:
            samples = _distinct_samples(self.samples.read({h - k for h in hours for k in range(self.reach + 1)}))
            asset = Tables(self.spark, self.root).asset
            self.found.replace(faults.fault_readings(self.lines.read(hours).distinct(), samples, asset, self.before), hours)


def fault_readings_job(spark: SparkSession, root: str, out: str | None = None, before="30 minutes", max_files_per_trigger: int | None = None) -> DataFrame:
    """What each device measured just before its serious log lines.

    Takes what both feeds have since the last run and stops; the next run goes on from there.
    """
    d = job_dir(spark, "fault_readings_job", out)
    table = FaultReadings(spark, root, d, before)
    logs = feed_stream(spark, root, "log_feed", max_files_per_trigger).select(F.lit("log").alias("feed"), "seq", F.col("line").alias("text"))
    metrics = feed_stream(spark, root, "metric_feed", max_files_per_trigger).select(F.lit("metric").alias("feed"), "seq", F.col("payload").alias("text"))
    query = (logs.unionByName(metrics).writeStream.foreachBatch(lambda batch, _: table.take(batch))
             .option("checkpointLocation", f"{d}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return table.found.read()


def alarm_sequence_job(spark: SparkSession, root: str, within="10 minutes") -> DataFrame:
    """Which alarms tend to follow which in a zone, to tell causes from consequences."""
    t = Tables(spark, root)
    return incidents.alarm_sequences(cut_lineage(incidents.located_alarms(t.alarm, t.asset)), within)


def log_pattern_job(spark: SparkSession, root: str, day="2026-03-14") -> DataFrame:
    """Patterns of all log messages up to a day, and which of them are new."""
    return faults.log_patterns(Tables(spark, root).log_feed, day)


def port_traffic_job(spark: SparkSession, root: str, max_gap="10 minutes") -> DataFrame:
    """Traffic, peak and 95th-percentile rate per month and port, by which links are billed."""
    return counters.port_traffic(counters.held_bit_rates(common.samples(spark, root)), max_gap)


def work_order_times_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Waiting and working times of work orders per month and type."""
    return workorders.work_order_times(Tables(spark, root).work_order, as_of)
