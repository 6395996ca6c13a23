"""Plan checks: JVM-only execution, pruned scans and pushed-down day filters."""

from __future__ import annotations

import pytest

from vigil.plans import alerting, boards, items, logs, telemetry

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")

QUERIES = [telemetry.ingest_coded_metrics, telemetry.memory_usage, telemetry.linux_network_totals,
           telemetry.counter_bit_rate, telemetry.volume_usage, alerting.grade_alerts, alerting.alert_bursts,
           alerting.alert_escalations, alerting.alert_runs, alerting.repeated_failures, items.event_time_windows,
           logs.running_token_counts, boards.location_health, boards.alarm_backlog]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("q", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plans(spark, small, q):
    text = plan_text(q(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_today_filter_reaches_the_scan(spark, small):
    text = plan_text(boards.alarms_today_by_level(spark, small))
    assert "PushedFilters: [IsNotNull(time_occur), GreaterThanOrEqual(time_occur" in text
    assert "ReadSchema: struct<level_id:int,time_occur:timestamp>" in text


def test_feed_scan_reads_two_columns(spark, small):
    text = plan_text(telemetry.memory_usage(spark, small))
    assert "ReadSchema: struct<seq:bigint,payload:string>" in text
