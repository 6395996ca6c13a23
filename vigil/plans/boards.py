"""Plans of the dashboards, work-order boards and reports.

Each function reads a table folder and returns one result DataFrame.
``as_of`` fixes "today" (UTC date); defaults are the data set's natural day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import utc_date
from vigil.operators import dashboards as D
from vigil.operators import joins, reports, workorders as W
from vigil.sources.tables import Tables

AS_OF = "2026-03-14 12:00:00"


def location_health(spark: SparkSession, root: str) -> DataFrame:
    """Per room, zone and rack: assets, healthy, unclosed and healthy share."""
    t = Tables(spark, root)
    return D.location_health(t.asset, t.alarm)


def rack_status(spark: SparkSession, root: str) -> DataFrame:
    """Per rack: healthy and abnormal assets."""
    t = Tables(spark, root)
    return D.rack_status(t.asset, t.alarm)


def room_status(spark: SparkSession, root: str) -> DataFrame:
    """Per room: healthy and unclosed assets."""
    t = Tables(spark, root)
    return D.room_status(t.asset, t.alarm)


def unclosed_by_location_category(spark: SparkSession, root: str) -> DataFrame:
    """Unclosed assets per room and category."""
    t = Tables(spark, root)
    return D.unclosed_by_location_category(t.asset, t.alarm, t.asset_category_mapping, t.asset_category)


def alarmed_os_share(spark: SparkSession, root: str) -> DataFrame:
    """Operating-system share of alarmed assets per room and zone."""
    t = Tables(spark, root)
    return D.alarmed_os_share(t.asset, t.alarm)


def asset_level_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per located alarmed asset: alarm counts per level."""
    t = Tables(spark, root)
    return D.asset_level_matrix(t.asset, t.alarm)


def alarms_today_by_level(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Today's alarms per level and their sum."""
    return D.alarms_today_by_level(Tables(spark, root).alarm, as_of)


def fleet_status(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """All, healthy and abnormal assets and assets without an alarm closed today."""
    t = Tables(spark, root)
    return D.fleet_status(t.asset, t.alarm, as_of)


def cockpit_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Cockpit header row."""
    t = Tables(spark, root)
    return D.cockpit_summary(t.asset, t.alarm, as_of)


def category_alarm_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per parent category: unclosed mappings over all mappings."""
    t = Tables(spark, root)
    return D.category_alarm_ratio(t.asset_category_mapping, t.asset_category, t.alarm)


def category_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per parent category: mappings in use and offline."""
    t = Tables(spark, root)
    return D.category_usage(t.asset_category_mapping, t.asset_category, t.asset)


def category_board(spark: SparkSession, root: str) -> DataFrame:
    """Alarm and usage figures per parent category."""
    t = Tables(spark, root)
    return D.category_board(t.asset_category_mapping, t.asset_category, t.asset, t.alarm)


def vendor_alarm_share(spark: SparkSession, root: str, as_of=AS_OF, days: int = 1) -> DataFrame:
    """Per vendor: alarmed assets, all assets and share of the period's alarmed assets."""
    t = Tables(spark, root)
    return D.vendor_alarm_share(t.asset, t.manufacturer, t.alarm, as_of, days)


def open_alarms_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Alarms not closed per level and their sum."""
    return D.open_alarms_by_level(Tables(spark, root).alarm)


def asset_lifecycle(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Assets due for maintenance or retirement within six months."""
    return D.asset_lifecycle(Tables(spark, root).asset, as_of)


def wallboard_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Wallboard header: today's orders, open alarms and asset lifecycle."""
    t = Tables(spark, root)
    return (W.work_orders_today(t.work_order, as_of)
            .crossJoin(D.open_alarms_by_level(t.alarm))
            .crossJoin(D.asset_lifecycle(t.asset, as_of)))


def category_level_alarms(spark: SparkSession, root: str, as_of=AS_OF, days: int = 1) -> DataFrame:
    """Alarms per parent category and level over the last days."""
    t = Tables(spark, root)
    return D.category_level_alarms(t.asset_category_mapping, t.asset_category, t.alarm, as_of, days)


def alarmed_subcategories(spark: SparkSession, root: str) -> DataFrame:
    """Per parent and level: leaf categories with alarms on unclosed assets."""
    t = Tables(spark, root)
    return D.alarmed_subcategories(t.asset_category_mapping, t.asset_category, t.alarm)


def category_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Mappings per parent and leaf category."""
    t = Tables(spark, root)
    return D.category_inventory(t.asset_category_mapping, t.asset_category)


def alarmed_root_categories(spark: SparkSession, root: str) -> DataFrame:
    """Alarmed assets mapped directly to each root category."""
    t = Tables(spark, root)
    return D.alarmed_root_categories(t.asset_category_mapping, t.asset_category, t.alarm)


def today_overview(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Today's alarms and the assets without one."""
    t = Tables(spark, root)
    return D.today_overview(t.asset, t.alarm, as_of)


def work_orders_today(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Orders whose handling started today and the change orders among them."""
    return W.work_orders_today(Tables(spark, root).work_order, as_of)


def work_order_kpis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Open, planned, alarm and task order KPIs."""
    return W.work_order_kpis(Tables(spark, root).work_order, as_of)


def finished_by_category(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per order code: finished today or later and all orders."""
    t = Tables(spark, root)
    return W.finished_by_category(t.work_order, t.asset_category, as_of)


def work_order_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders per type as percentage text."""
    return W.work_order_type_share(Tables(spark, root).work_order)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per staff member: orders created and assigned, with counts of all answers, questions and alarms."""
    t = Tables(spark, root)
    return W.user_activity(t.work_order, t.staff, t.alarm, t.desk_entry)


def attendance_kpis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Check-ins today, and overtime by day, week and month."""
    t = Tables(spark, root)
    rows = t.attendance.dropDuplicates(["id"]).select(
        F.col("job_number").alias("person"), utc_date("check_time").alias("day"),
        F.col("check_result").alias("result"), F.col("overtime_duration").alias("overtime"))
    return W.attendance_kpis(rows, t.staff, as_of)


def question_feed(spark: SparkSession, root: str) -> DataFrame:
    """Questions of the service desk with author, name and time."""
    entries = W.unique_entries(Tables(spark, root).desk_entry, "question")
    return W.question_feed(entries.withColumnRenamed("create_time", "ctime"))


def knowledge_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each type of knowledge article."""
    return W.knowledge_share(W.unique_entries(Tables(spark, root).desk_entry, "article"))


def user_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """Work orders with their creator's name."""
    t = Tables(spark, root)
    return W.user_work_orders(t.work_order, t.staff)


def alarm_feed(spark: SparkSession, root: str) -> DataFrame:
    """Alarm names, level labels and confirmation times."""
    return W.alarm_feed(Tables(spark, root).alarm)


def assigned_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per assignee: coded orders per type."""
    t = Tables(spark, root)
    return W.assigned_by_type(t.work_order, t.staff)


def monthly_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Named orders started in this month and the five before."""
    return W.monthly_trend(Tables(spark, root).work_order, as_of)


def asset_class_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of mappings under the five asset classes."""
    t = Tables(spark, root)
    return W.asset_class_share(t.asset_category_mapping, t.asset_category)


def asset_alarm_report(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Named alarms per parent category, leaf category and vendor."""
    t = Tables(spark, root)
    return reports.asset_alarm_report(t.asset_category_mapping, t.asset_category, t.asset, t.alarm,
                                      t.manufacturer, day)


def alarm_handling_report(spark: SparkSession, root: str, day="2026-03-13") -> DataFrame:
    """One day's new, unhandled and handled alarms per level and type."""
    return reports.alarm_handling_report(Tables(spark, root).alarm, day)


def alarm_backlog(spark: SparkSession, root: str, first_day="2026-03-01", last_day="2026-03-14") -> DataFrame:
    """Daily backlog per level and type."""
    return reports.alarm_backlog(Tables(spark, root).alarm, first_day, last_day)


def snapshot_table(spark: SparkSession, root: str, table: str = "alarm") -> DataFrame:
    """A business table read once, exactly as stored."""
    from vigil.sources import replay
    return replay.snapshot_table(spark, root, table)


def broadcast_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Alarms with their asset's code and name."""
    t = Tables(spark, root)
    e = joins.broadcast_enrich(t.alarm, t.asset.withColumnRenamed("code", "asset_code")
                               .withColumnRenamed("name", "asset_name"),
                               "asset_id", "id", ["asset_code", "asset_name"])
    return e.select("code", "asset_id", "level_id", "time_occur", "asset_code", "asset_name")
