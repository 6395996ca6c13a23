"""Shared inputs of the plans: samples, thresholds and alerts from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import routing, rules
from vigil.sources import feeds
from vigil.sources.tables import Tables


def samples(spark: SparkSession, root: str) -> DataFrame:
    """Typed samples of the coded metric feed."""
    return feeds.ingest_coded_metrics(Tables(spark, root).metric_feed)


def switch_samples(spark: SparkSession, root: str) -> DataFrame:
    """Typed samples of the switches' topic, which sends the same messages."""
    return feeds.ingest_coded_metrics(Tables(spark, root).topic_feed.where("topic = 'switch'"))


def gauges_in(spark: SparkSession, root: str) -> DataFrame:
    """Samples in display units, as graded."""
    return routing.convert_units(samples(spark, root))


def rule_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rules.resolve_rules(t.strategy_trigger, t.alarm_strategy, t.asset)


def thresholds(spark: SparkSession, root: str) -> DataFrame:
    return rules.pivot_thresholds(rule_rows(spark, root))


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every graded alert of the converted samples."""
    return rules.grade_alerts(gauges_in(spark, root), thresholds(spark, root))


def oid_samples(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_oid_metrics(Tables(spark, root).oid_feed)


def logs(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_logs(Tables(spark, root).log_feed)
