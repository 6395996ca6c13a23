"""Service-desk, attendance and older-rule queries against DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from vigil.plans import alerting, boards, telemetry


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def duck(folder, sql):
    return duckdb.sql(sql.replace("{", f"'{folder}/").replace("}", ".parquet'")).fetchall()


def test_desk_counts(spark, folder):
    got = boards.user_activity(spark, folder).select("answers", "questions").first()
    steps = "(select unnest(details).operation_desc s from (select distinct on (id) details from {desk_entry} where kind = 'question'))"
    assert tuple(got) == duck(folder, f"select count(*) filter (trim(s) = '回答问题'), count(*) filter (trim(s) = '新建问题') from {steps}")[0]


def test_questions_and_articles(spark, folder):
    assert boards.question_feed(spark, folder).count() == duck(folder, "select count(distinct id) from {desk_entry} where kind = 'question'")[0][0]
    shares = boards.knowledge_share(spark, folder).first()
    n = duck(folder, "select count(*), count(*) filter (type = 2) from (select distinct id, type from {desk_entry} where kind = 'article')")[0]
    assert abs(float(shares.type2.rstrip("%")) - 100 * n[1] / n[0]) <= 0.0051


def test_attendance(spark, folder):
    got = boards.attendance_kpis(spark, folder).first()
    rows = "(select distinct * from {attendance})"
    assert got.checkins_today == duck(folder, f"select count(*) from {rows} where cast(check_time at time zone 'UTC' as date) = date '2026-03-14'")[0][0]


def test_topics(spark, folder):
    kept = telemetry.filter_by_tag(spark, folder)
    sql = """select count(distinct seq) from {topic_feed} where topic = 'event'
             and coalesce(list_filter(tags, lambda t: t.key = 'desc')[1].value, 'usb插入') <> 'usb插入'"""
    assert kept.count() == duck(folder, sql)[0][0] > 0
    assert telemetry.ingest_labelled_metrics(spark, folder).where("host is not null").count() > 0
    assert {r.level for r in alerting.grade_packed_rules(spark, folder).select("level").distinct().collect()} <= {1, 2, 3}
