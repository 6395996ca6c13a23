"""Alert plans: rules, grading, condensed patterns and alarm records.

Each function reads a table folder and returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import patterns, records, rules
from vigil.plans import common
from vigil.sources.tables import Tables


def resolve_rules(spark: SparkSession, root: str) -> DataFrame:
    """Alarm triggers resolved to rule rows with asset, strategy and indicator."""
    return common.rule_rows(spark, root)


def pivot_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """One threshold row per host and metric with t1..t4."""
    return common.thresholds(spark, root)


def grade_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per converted sample that falls in a threshold band."""
    return common.alerts(spark, root)


def alert_bursts(spark: SparkSession, root: str, n: int = 3, within="10 s") -> DataFrame:
    """Non-overlapping bursts of n alerts within a bound, per host and metric."""
    return patterns.alert_bursts(common.alerts(spark, root), n, within)


def alert_escalations(spark: SparkSession, root: str, within="20 s") -> DataFrame:
    """Escalations 1-2-3-4 then 4 within a bound, per host and metric."""
    return patterns.alert_escalations(common.alerts(spark, root), within)


def alert_runs(spark: SparkSession, root: str, level: int = 1, within="3 s") -> DataFrame:
    """Per host, the run of same-level alerts each alert starts."""
    return patterns.alert_runs(common.alerts(spark, root), level, within)


def repeated_failures(spark: SparkSession, root: str, n: int = 3, within="30 s") -> DataFrame:
    """Every nth failure log within a bound of the n-1 before it, per host."""
    return patterns.repeated_failures(common.logs(spark, root), n, within)


def alarm_records(spark: SparkSession, root: str) -> DataFrame:
    """Alarm table records of every graded alert."""
    return records.alarm_records(common.alerts(spark, root))


def grade_with_live_rules(spark: SparkSession, root: str) -> DataFrame:
    """Samples graded against the rules in force at their time."""
    return rules.grade_with_live_rules(common.gauges_in(spark, root), common.rule_rows(spark, root))


def condensed_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Alarm records of the alerts chosen by bursts and escalations, with the pattern."""
    a = common.alerts(spark, root)
    return records.condensed_alarms(a)


def grade_packed_rules(spark: SparkSession, root: str) -> DataFrame:
    """Alerts by the older rules with three packed thresholds."""
    return rules.grade_packed_rules(common.gauges_in(spark, root), Tables(spark, root).packed_rule)
