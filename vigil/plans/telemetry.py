"""Plans over the coded metric feed: ingestion, routing, gauges, counters and points.

Each function reads a table folder and returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import counters, gauges, joins, records, routing
from vigil.plans import common
from vigil.sources import feeds
from vigil.sources.tables import Tables


def ingest_coded_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Typed samples of the coded metric feed."""
    return common.samples(spark, root)


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """Metric messages that cannot become samples, with one reason each."""
    return feeds.quarantine_records(Tables(spark, root).metric_feed)


def ingest_quality(spark: SparkSession, root: str) -> DataFrame:
    """Received, failed, numeric and text records per family and in total."""
    return feeds.ingest_quality(Tables(spark, root).metric_feed)


def route_by_family(spark: SparkSession, root: str, kinds=None) -> DataFrame:
    """Samples labelled by device kind; unknown families dropped."""
    r = routing.route_by_family(common.samples(spark, root), kinds)
    return r.select("family", "host", "metric", "instance", "ts", "seq", "raw_value", "value", "device_kind")


def split_numeric_text(spark: SparkSession, root: str) -> DataFrame:
    """Samples marked numeric or text."""
    return routing.split_numeric_text(common.samples(spark, root)).select(
        "seq", "host", "metric", "instance", "ts", "raw_value", "value", "is_numeric")


def convert_units(spark: SparkSession, root: str, idle_as_busy: bool = False) -> DataFrame:
    """Samples in display units."""
    return routing.convert_units(common.samples(spark, root), idle_as_busy=idle_as_busy).select(
        "seq", "family", "host", "metric", "instance", "ts", "value")


def select_device_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Allow-listed numeric metrics of H3C, ZTE and DPI devices."""
    return routing.select_device_metrics(common.samples(spark, root)).select(
        "seq", "family", "host", "metric", "instance", "ts", "value")


def named_port_rates(spark: SparkSession, root: str) -> DataFrame:
    """ZTE port rates of the switches' topic, keyed by decoded port name."""
    return routing.named_port_rates(common.switch_samples(spark, root)).select(
        "seq", "host", "metric", "instance", "ts", "value")


def host_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Linux uptime readings as days and hours."""
    return routing.host_uptime(common.samples(spark, root))


def memory_usage(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Linux memory gauges per host and window."""
    return gauges.memory_usage(common.samples(spark, root), size)


def swap_usage(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Linux swap gauges per host and window."""
    return gauges.swap_usage(common.samples(spark, root), size)


def linux_network_totals(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Linux network sums over interfaces per host and window."""
    return gauges.linux_network_totals(common.samples(spark, root), size)


def windows_network_totals(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Windows interface count and network sums per host and window."""
    return gauges.windows_network_totals(common.samples(spark, root), size)


def cpu_average(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Windows mean CPU load over cores per host and window."""
    return gauges.cpu_average(common.samples(spark, root), size)


def volume_usage(spark: SparkSession, root: str) -> DataFrame:
    """Windows volume usage per used-blocks sample."""
    return gauges.volume_usage(common.samples(spark, root))


def host_disk_usage(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Windows host disk usage across volumes per window."""
    return gauges.host_disk_usage(gauges.volume_usage(common.samples(spark, root)), size)


def window_mean(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Mean of the remaining Windows readings per metric and window."""
    return gauges.window_mean(common.samples(spark, root), size)


def operand_ratio(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Operand ratios (swap, memory share, firewall) per host and window."""
    return gauges.operand_ratio(common.samples(spark, root), size=size)


def sliding_ratio(spark: SparkSession, root: str, size="5 s", slide="1 s") -> DataFrame:
    """Operand ratios over overlapping sliding windows."""
    return gauges.operand_ratio(common.samples(spark, root), size=size, sliding=slide)


def packet_loss_ratio(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Per Linux interface and window, drops over two packet counters."""
    return gauges.packet_loss_ratio(common.samples(spark, root), size)


def global_window_sum(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Unkeyed tumbling sum of 1-minute load readings."""
    return gauges.global_window_sum(common.samples(spark, root), "101_101_101_101_101", size)


def counter_bit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Bit rates from successive byte-counter readings."""
    return counters.counter_bit_rate(common.samples(spark, root))


def counter_error_ratio(spark: SparkSession, root: str, size="2 s") -> DataFrame:
    """Router port error share between successive complete counter sets."""
    return counters.counter_error_ratio(common.samples(spark, root), size)


def top_n_per_window(spark: SparkSession, root: str, size="1 hour", n: int = 3) -> DataFrame:
    """The n busiest hosts by sample count per window."""
    return counters.top_n_per_window(common.samples(spark, root), size, n)


def series_points(spark: SparkSession, root: str) -> DataFrame:
    """Numeric samples as named and tagged time-series points."""
    return records.series_points(common.samples(spark, root))


def disk_labels(spark: SparkSession, root: str) -> DataFrame:
    """Latest label of each Windows volume."""
    return records.disk_labels(common.samples(spark, root))


def port_registry(spark: SparkSession, root: str) -> DataFrame:
    """Distinct switch and probe ports seen on the port marker metrics."""
    return records.port_registry(common.samples(spark, root))


def archive_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every raw metric message keyed by its source offset."""
    return records.archive_raw(Tables(spark, root).metric_feed)


def scan_keyed_store(spark: SparkSession, root: str, prefix: str = '{"time":"2026-03-14 ') -> DataFrame:
    """Archived messages whose payload starts with a prefix."""
    return records.scan_keyed_store(records.archive_raw(Tables(spark, root).metric_feed), prefix)


def replay_stream(spark: SparkSession, root: str, from_ts="2026-03-10 00:00:00") -> DataFrame:
    """The metric feed from the first record received at or after a time, each offset once."""
    from vigil.sources import replay
    return replay.replay_batch(Tables(spark, root).metric_feed, from_ts)


def window_join(spark: SparkSession, root: str, size="1 minute") -> DataFrame:
    """Pairs of CPU-user and 1-minute-load samples with the same host and window."""
    s = common.samples(spark, root).where(F.col("value").isNotNull())
    left = s.where(F.col("metric") == "101_101_106_101_101")
    right = s.where(F.col("metric") == "101_101_101_101_101")
    return joins.window_join(left, right, size)


def window_cogroup(spark: SparkSession, root: str, size="1 minute") -> DataFrame:
    """CPU-user and 1-minute-load co-grouped per host and window."""
    s = common.samples(spark, root).where(F.col("value").isNotNull())
    left = s.where(F.col("metric") == "101_101_106_101_101")
    right = s.where(F.col("metric") == "101_101_101_101_101")
    return joins.window_cogroup(left, right, size)


def ingest_labelled_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Samples of the exporters' topic."""
    feed = Tables(spark, root).topic_feed.where("topic = 'exporter'")
    return feeds.ingest_labelled_metrics(feed).drop("labels")


def filter_by_tag(spark: SparkSession, root: str, key: str = "desc", denied=("usb插入",)) -> DataFrame:
    """Events that carry a tag, one per offset, less those with a denied value."""
    events = Tables(spark, root).topic_feed.where("topic = 'event'").dropDuplicates(["seq"])
    return routing.filter_by_tag(events, key, denied).select("seq", "received_at", F.col("payload").alias("name"), "tags")
