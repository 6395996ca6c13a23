"""Plans over the device log feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import records, routing, windows
from vigil.plans import common
from vigil.sources import feeds
from vigil.sources.tables import Tables


def ingest_logs(spark: SparkSession, root: str) -> DataFrame:
    """Typed device logs with all cause lines."""
    return common.logs(spark, root)


def rejected_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log lines that do not parse, with a reason."""
    return feeds.rejected_logs(Tables(spark, root).log_feed)


def filter_log_severity(spark: SparkSession, root: str, min_level: str = "warning") -> DataFrame:
    """Logs at or above a minimum severity."""
    return routing.filter_log_severity(common.logs(spark, root), min_level).select(
        "seq", "ts", "device", "level", "hostname", "message", "cause")


def search_documents(spark: SparkSession, root: str, index: str = "device-log") -> DataFrame:
    """One JSON search document per log."""
    return records.search_documents(common.logs(spark, root), index)


def sliding_totals(spark: SparkSession, root: str, size="1 hour", slide="10 minutes") -> DataFrame:
    """Logs per device kind and level over sliding windows."""
    return windows.sliding_totals(common.logs(spark, root), size, slide)


def latest_log_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Last log of each sliding window, late lines dropped."""
    return windows.latest_log_per_window(common.logs(spark, root))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word token counts over log messages."""
    return windows.token_counts(common.logs(spark, root))


def running_token_counts(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """Running count per token over the log stream."""
    return windows.running_token_counts(common.logs(spark, root), limit)
