"""Plans over the polled item feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import gauges, records, windows
from vigil.plans import common


def ingest_oid_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Typed polled item samples."""
    return common.oid_samples(spark, root)


def load_ratio(spark: SparkSession, root: str, size="5 s") -> DataFrame:
    """1-minute over 5-minute load per ip and window."""
    return gauges.load_ratio(common.oid_samples(spark, root), size)


def first_per_window(spark: SparkSession, root: str, size="5 s") -> DataFrame:
    """First reading per ip, OID and window."""
    return gauges.first_per_window(common.oid_samples(spark, root), size)


def oid_points(spark: SparkSession, root: str) -> DataFrame:
    """Numeric polled items as time-series points."""
    return records.oid_points(common.oid_samples(spark, root))


def text_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Non-numeric polled readings keyed by ip:oid:clock."""
    return records.text_metrics(common.oid_samples(spark, root))


def event_time_windows(spark: SparkSession, root: str, size="5 s", delay="3 s") -> DataFrame:
    """Per ip and window, the times of rows not dropped as late."""
    return windows.event_time_windows(common.oid_samples(spark, root), size, delay)
