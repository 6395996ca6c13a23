"""Work-order, staff and workspace boards.

One scan with conditional counts per board; joins to staff and categories
move one small row per person or code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import catalog as C
from vigil.functions.columns import UTC, as_date, as_utc, on_day, percent_text, utc_date
from vigil.operators.sequences import positions

DEFAULT_AS_OF = "2026-03-14 12:00:00"

#: Steps of a question, as the service desk writes them.
ASKED, ANSWERED = "新建问题", "回答问题"


def work_orders_today(work_order: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders whose handling started today, and those of type 2 (change)."""
    t = work_order.where(on_day("handle_start_time", as_utc(as_of)))
    return t.agg(F.count(F.lit(1)).alias("orders_today"),
                 F.count_if(F.col("type") == 2).alias("change_orders_today"))


def work_order_kpis(work_order: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open orders, orders planned today, and alarm (type 4) and task (type 1)
    orders created this week (day -7 or later) and the week before (-14 to -8)."""
    d = as_date(as_utc(as_of))
    cd = utc_date("create_time")
    this_week = cd >= F.lit(d - dt.timedelta(days=7))
    prev_week = (cd >= F.lit(d - dt.timedelta(days=14))) & (cd <= F.lit(d - dt.timedelta(days=8)))
    typ = F.col("type")
    return work_order.agg(
        F.count_if(F.col("state") == 1).alias("open_orders"),
        F.count_if(on_day("predict_start_time", d)).alias("planned_today"),
        F.count_if((typ == 4) & this_week).alias("alarm_orders_week"),
        F.count_if((typ == 4) & prev_week).alias("alarm_orders_prev_week"),
        F.count_if((typ == 1) & this_week).alias("task_orders_week"),
        F.count_if((typ == 1) & prev_week).alias("task_orders_prev_week"))


def attendance_kpis(attendance: DataFrame, staff: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Attendance board: today's check-ins, overtime rows and their difference,
    overtime rows over the last 7 and 30 days, distinct overtime staff over 7
    days, and all staff.

    ``attendance`` has (person, day date, result, overtime); a row is
    overtime when both result and overtime are set and not the text 'null'.
    """
    d = as_date(as_utc(as_of))
    ot = (F.col("result").isNotNull() & (F.col("result") != "null")
          & F.col("overtime").isNotNull() & (F.col("overtime") != "null"))
    day = F.col("day")
    a = attendance.agg(
        F.count_if(day == F.lit(d)).alias("checkins_today"),
        F.count_if((day == F.lit(d)) & ot).alias("overtime_today"),
        F.count_if(ot & (day >= F.lit(d - dt.timedelta(days=7)))).alias("overtime_week"),
        F.count_if(ot & (day >= F.lit(d - dt.timedelta(days=30)))).alias("overtime_month"),
        F.count_distinct(F.when(ot & (day >= F.lit(d - dt.timedelta(days=7))), F.col("person")))
        .alias("overtime_staff_week"))
    s = staff.agg(F.count_distinct("id").alias("staff"))
    return a.crossJoin(s).select(
        "checkins_today", "overtime_today",
        (F.col("checkins_today") - F.col("overtime_today")).alias("regular_today"),
        "overtime_week", "overtime_month", "overtime_staff_week", "staff")


def finished_by_category(work_order: DataFrame, category: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per order code: orders finished today or later, all orders, category name."""
    d = as_utc(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    w = work_order.where(F.col("code").isNotNull())
    g = w.groupBy("code").agg(
        F.count_if(F.col("handle_finish_time") >= F.lit(d)).alias("finished"),
        F.count(F.lit(1)).alias("total")).where(F.col("finished") > 0)
    names = category.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("name").alias("name"))
    return g.join(names, "code", "left").select("code", "name", "finished", "total")


def work_order_type_share(work_order: DataFrame, types=range(1, 8)) -> DataFrame:
    """Share of all orders per type 1-7 as text like '12.50%'; NULL for absent types."""
    g = work_order.agg(F.count(F.lit(1)).alias("_all"),
                       *[F.count_if(F.col("type") == k).alias(f"_t{k}") for k in types])
    return g.select(*[percent_text(f"_t{k}", "_all").alias(f"type{k}") for k in types])


def desk_counts(desk_entry: DataFrame) -> DataFrame:
    """Questions asked and answers given, one row."""
    steps = unique_entries(desk_entry, "question").select(F.explode("details.operation_desc").alias("step"))
    return steps.agg(F.count_if(F.trim("step") == ANSWERED).alias("answers"), F.count_if(F.trim("step") == ASKED).alias("questions"))


def unique_entries(desk_entry: DataFrame, kind: str) -> DataFrame:
    """Service-desk entries of one kind, one row per id."""
    return desk_entry.where(F.col("kind") == kind).dropDuplicates(["id"])


def user_activity(work_order: DataFrame, staff: DataFrame, alarm: DataFrame, desk_entry: DataFrame) -> DataFrame:
    """Per staff member: orders created (by staff id) and assigned (by job
    number), with the counts of all answers, questions, alarms and pending
    (status 0) alarms."""
    created = work_order.groupBy(F.col("create_person_id").alias("id")).agg(F.count(F.lit(1)).alias("created"))
    assigned = work_order.groupBy(F.col("designate_id").alias("job_number")).agg(
        F.count(F.lit(1)).alias("assigned"))
    totals = alarm.agg(F.count(F.lit(1)).alias("alarms"), F.count_if(F.col("status") == 0).alias("pending_alarms"))
    s = staff.select("id", "job_number", "name")
    j = s.join(created, "id", "left").join(assigned, "job_number", "left").crossJoin(totals).crossJoin(desk_counts(desk_entry))
    return j.select(F.col("id").alias("staff_id"), "job_number", "name",
                    F.coalesce("created", F.lit(0)).alias("created"),
                    F.coalesce("assigned", F.lit(0)).alias("assigned"), "answers", "questions", "alarms", "pending_alarms")


def user_work_orders(work_order: DataFrame, staff: DataFrame) -> DataFrame:
    """Work orders with their creator's name (joined on staff id)."""
    s = staff.select(F.col("id").alias("staff_id"), F.col("name").alias("creator"))
    return work_order.join(s, work_order["create_person_id"] == s["staff_id"], "inner").select(
        "staff_id", "title", "type", "creator", "state", "create_time")


def alarm_feed(alarm: DataFrame) -> DataFrame:
    """Alarm name, level label and confirmation time, one row per alarm row."""
    labels = F.create_map(*[F.lit(x) for kv in C.LEVEL_LABELS.items() for x in kv])
    return alarm.select("code", "name", F.element_at(labels, F.col("level_id")).alias("level_label"),
                        "confirm_time")


def assigned_by_type(work_order: DataFrame, staff: DataFrame, types=range(1, 8)) -> DataFrame:
    """Per assignee job number: assigned orders with a code, per type 1-7."""
    s = staff.select("job_number").distinct()
    j = work_order.join(s, work_order["designate_id"] == s["job_number"], "inner")
    return j.groupBy("job_number").agg(
        *[F.count_if((F.col("type") == k) & F.col("code").isNotNull()).alias(f"type{k}") for k in types])


def monthly_trend(work_order: DataFrame, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Named orders whose handling started in this calendar month and each of
    the ``months - 1`` before (UTC); empty months are 0."""
    t = as_utc(as_of)
    start = dt.datetime(t.year, t.month, 1, tzinfo=UTC)
    bounds = [start]
    for _ in range(months):
        y, m = bounds[-1].year, bounds[-1].month - 1
        if m == 0:
            y, m = y - 1, 12
        bounds.append(dt.datetime(y, m, 1, tzinfo=UTC))
    nxt_y, nxt_m = (t.year + 1, 1) if t.month == 12 else (t.year, t.month + 1)
    end = dt.datetime(nxt_y, nxt_m, 1, tzinfo=UTC)
    edges = [end] + bounds[:months]
    h = F.col("handle_start_time")
    named = work_order.where(F.col("name").isNotNull())
    return named.agg(*[F.count_if((h >= F.lit(edges[k + 1])) & (h < F.lit(edges[k]))).alias(f"m{k}")
                       for k in range(months)])


def asset_class_share(mapping: DataFrame, category: DataFrame,
                      classes=("Host", "Physical", "Security", "Storage", "Infrastructure")) -> DataFrame:
    """Share of all mappings under each named parent class, as '12.50%' text."""
    from vigil.operators.dashboards import category_parents
    m = category_parents(mapping, category)
    g = m.agg(F.count(F.lit(1)).alias("_all"),
              *[F.count_if(F.col("parent") == c).alias(f"_c{i}") for i, c in enumerate(classes)])
    rows = F.array(*[F.struct(F.lit(c).alias("parent"), percent_text(f"_c{i}", "_all").alias("share"))
                     for i, c in enumerate(classes)])
    return g.select(F.inline(rows))


def question_feed(questions: DataFrame) -> DataFrame:
    """Question title, author, name and time."""
    return questions.select("title", "launch_person", "name", "ctime")


def knowledge_share(knowledge: DataFrame, types=range(1, 4)) -> DataFrame:
    """Share of knowledge articles per type 1-3 as '12.50%' text."""
    g = knowledge.agg(F.count(F.lit(1)).alias("_all"),
                      *[F.count_if(F.col("type") == k).alias(f"_t{k}") for k in types])
    return g.select(*[percent_text(f"_t{k}", "_all").alias(f"type{k}") for k in types])


def work_order_times(work_order: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per month of creation and type: how many orders started, finished and started late, and
    the median and 90th percentile of the hours they waited and took.

    Percentiles are values that occur.  Each is found by its position, with the
    hours of a month spread over tasks by their length.
    """
    o = work_order.dropDuplicates(["id"])
    created, planned, started, finished = (F.col(c) for c in ("create_time", "predict_start_time", "handle_start_time", "handle_finish_time"))
    key = F.struct(F.trunc(utc_date(created), "month").alias("month"), F.col("type").alias("type")).alias("key")
    late = (started > planned) | (started.isNull() & (planned < F.lit(as_utc(as_of))))
    counts = o.groupBy(key).agg(F.count(F.lit(1)).alias("orders"), F.count("handle_start_time").alias("started"),
                                F.count("handle_finish_time").alias("finished"), F.count_if(late).alias("late"))

    def hours(since, until) -> F.Column:
        return (F.unix_micros(until) - F.unix_micros(since)) / F.lit(3.6e9)

    spans = o.select(key, F.inline(F.array(F.struct(F.lit("wait").alias("span"), hours(created, started).alias("hours")),
                                           F.struct(F.lit("work").alias("span"), hours(started, finished).alias("hours"))))).where("hours >= 0")
    spans = positions(spans.withColumn("_b", F.floor("hours")), ["key", "span"], ["hours"], "_b")
    many = spans.groupBy("key", "span").agg(F.count(F.lit(1)).alias("_n"))
    rank = {p: F.floor((F.col("_n") * p + 99) / 100) - 1 for p in (50, 90)}
    ranked = spans.join(many, ["key", "span"]).where((F.col("pos") == rank[50]) | (F.col("pos") == rank[90]))
    found = ranked.groupBy("key").agg(*[F.max(F.when((F.col("span") == s) & (F.col("pos") == rank[p]), F.col("hours"))).alias(f"{s}_p{p}")
                                        for s in ("wait", "work") for p in (50, 90)])
    return counts.join(found, "key", "left").select("key.*", "orders", "started", "finished", "late", "wait_p50", "wait_p90", "work_p50", "work_p90")
