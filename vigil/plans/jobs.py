"""Jobs: operators chained into the stored tables the dashboards read.

Every job takes the table folder and an output folder.  When no output
folder is given, a fresh one is created under the cluster's checkpoint
folder (``spark.checkpoint.dir``), never in machine-local temporary space.

* :func:`log_search_job` - the log feed.
* :func:`network_device_job` - switch, router and probe metrics as points.
* Dashboard refreshes and the nightly report upsert day snapshots.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import catalog as C
from vigil.functions.columns import as_date, as_utc, shortest_text
from vigil.operators import counters, gauges, records, reports, routing
from vigil.operators import dashboards as D
from vigil.operators import workorders as W
from vigil.plans import boards, common, stores
from vigil.session import checkpoint_dir
from vigil.sources import feeds
from vigil.sources.tables import Tables
from vigil.streaming.landing import land_feed

AS_OF = "2026-03-14 12:00:00"


def job_dir(spark: SparkSession, name: str, out: str | None = None) -> str:
    """Output folder of a job: ``out`` or a new folder under the checkpoint folder."""
    if out:
        return out.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/vigil-jobs/{name}-{uuid.uuid4().hex[:12]}"


# --- metric feed -------------------------------------------------------------

def gauge_rows(samples: DataFrame, size="2 s") -> DataFrame:
    """Converted Linux and Windows samples plus every derived gauge.

    Derived rows carry NULL instance and name, and their value as text.
    """
    base = routing.convert_units(samples).where(F.col("family").isin(C.LINUX, C.WINDOWS))
    base = base.select("host", "metric", "instance", "name_local", "ts", "seq", "raw_value", "value",
                       "family")
    volumes = gauges.volume_usage(samples)
    derived = [gauges.memory_usage(samples, size), gauges.swap_usage(samples, size),
               gauges.linux_network_totals(samples, size), gauges.windows_network_totals(samples, size),
               gauges.cpu_average(samples, size),
               volumes.select("host", "metric", "value", "ts", "seq"),
               gauges.host_disk_usage(volumes, size)]
    out = base
    for d in derived:
        out = out.unionByName(d.select(
            "host", "metric", F.lit(None).cast("string").alias("instance"),
            F.lit(None).cast("string").alias("name_local"), "ts", "seq",
            shortest_text(F.col("value")).alias("raw_value"), "value",
            F.substring_index(F.col("metric"), "_", 2).alias("family")))
    return out


# --- device logs --------------------------------------------------------------

def log_search_job(spark: SparkSession, root: str, out: str | None = None, min_level: str = "warning",
                   index: str = "device-log") -> DataFrame:
    """Device logs at or above a severity, indexed as JSON documents by index."""
    d = job_dir(spark, "log_search_job", out)
    raw = land_feed(spark, root, "log_feed", f"{d}/landed/log_feed", f"{d}/checkpoints/log_feed")
    stores.append_new(spark, f"{d}/rejected", feeds.rejected_logs(raw), ["seq"])
    logs = routing.filter_log_severity(feeds.ingest_logs(raw), min_level)
    docs = stores.materialize(spark, f"{d}/run_documents", records.search_documents(logs, index))
    stores.append_new(spark, f"{d}/documents", docs, ["index", "id"], ["index"])
    return docs


# --- network devices ----------------------------------------------------------

def network_points_input(samples: DataFrame, size="2 s") -> DataFrame:
    """Switch and probe metrics, port bit rates, router error ratios and named
    ZTE port rates as sample rows ready for :func:`records.series_points`.

    Router error ratios are stored under the direction's counter group with
    operand ``000`` (``102_101_101_102_000`` in, ``102_101_101_103_000`` out).
    """
    cols = ["family", "host", "metric", "instance", "ts", "seq", "value"]
    allowed = routing.select_device_metrics(samples).select(*cols)
    rates = counters.counter_bit_rate(samples).withColumn(
        "family", F.substring_index(F.col("metric"), "_", 2)).select(*cols)
    err = counters.counter_error_ratio(samples, size).select(
        F.lit(C.H3C).alias("family"), "host",
        F.when(F.col("direction") == "in", F.lit("102_101_101_102_000"))
        .otherwise(F.lit("102_101_101_103_000")).alias("metric"),
        "instance", "ts", "seq", "value")
    named = routing.named_port_rates(samples).select(*cols)
    return allowed.unionByName(rates).unionByName(err).unionByName(named)


def network_device_job(spark: SparkSession, root: str, out: str | None = None, size="2 s") -> DataFrame:
    """Network device points and the port registry, from the metric feed and from the switches' topic.

    Both send messages of the same kind.  Each is derived on its own, so rates
    never mix readings of the two.
    """
    d = job_dir(spark, "network_device_job", out)
    sampled = [stores.materialize(spark, f"{d}/{name}_samples", samples(spark, root))
              for name, samples in (("metric", common.samples), ("switch", common.switch_samples))]
    points = [records.series_points(network_points_input(s, size)) for s in sampled]
    pts = stores.materialize(spark, f"{d}/run_points", points[0].unionByName(points[1]))
    stores.write_points(spark, f"{d}/points", pts)
    ports = records.port_registry(sampled[0].unionByName(sampled[1]))
    stores.append_new(spark, f"{d}/port_registry", ports, ["host", "port"])
    return pts.select("series", "ts", "value", "tags")


# --- dashboards and reports ---------------------------------------------------

def upsert_snapshot(spark: SparkSession, root: str, out: str | None = None,
                    as_ofs=("2026-03-13 12:00:00", "2026-03-14 12:00:00", "2026-03-14 18:00:00")) -> DataFrame:
    """Location health upserted as day snapshots for a sequence of refresh times."""
    d = job_dir(spark, "upsert_snapshot", out)
    t = Tables(spark, root)
    for a in as_ofs:
        stores.upsert_snapshot(spark, f"{d}/location_health", D.location_health(t.asset, t.alarm),
                               ["room", "zone", "rack"], a)
    return stores.read_snapshot(spark, f"{d}/location_health")


def location_health_job(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Room, zone and rack health written to three day-snapshot tables."""
    d = job_dir(spark, "location_health_job", out)
    t = Tables(spark, root)
    lh = D.location_health(t.asset, t.alarm).cache()
    parts = {
        "room_health": lh.where(F.col("zone").isNull()),
        "zone_health": lh.where(F.col("zone").isNotNull() & F.col("rack").isNull()),
        "rack_health": lh.where(F.col("rack").isNotNull()),
    }
    for name, rows in parts.items():
        stores.upsert_snapshot(spark, f"{d}/{name}", rows, [], as_of)
    lh.unpersist()
    out_rows = None
    for name in parts:
        r = stores.read_snapshot(spark, f"{d}/{name}", as_date(as_utc(as_of)))
        out_rows = r if out_rows is None else out_rows.unionByName(r)
    return out_rows.select("day", "room", "zone", "rack", "assets", "healthy", "unclosed", "ratio")


def cockpit_dashboard_job(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Cockpit refresh: summary row, category board and vendor board snapshots."""
    d = job_dir(spark, "cockpit_dashboard_job", out)
    t = Tables(spark, root)
    stores.upsert_snapshot(spark, f"{d}/category_board",
                           D.category_board(t.asset_category_mapping, t.asset_category, t.asset, t.alarm),
                           [], as_of)
    stores.upsert_snapshot(spark, f"{d}/vendor_alarm_share",
                           D.vendor_alarm_share(t.asset, t.manufacturer, t.alarm, as_of), [], as_of)
    s = stores.upsert_snapshot(spark, f"{d}/cockpit_summary", D.cockpit_summary(t.asset, t.alarm, as_of),
                               [], as_of)
    return s.drop("computed_at")


def wallboard_dashboard_job(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Wallboard refresh: summary row, category alarms and inventory snapshots."""
    d = job_dir(spark, "wallboard_dashboard_job", out)
    t = Tables(spark, root)
    stores.upsert_snapshot(spark, f"{d}/category_level_alarms",
                           D.category_level_alarms(t.asset_category_mapping, t.asset_category, t.alarm, as_of),
                           [], as_of)
    stores.upsert_snapshot(spark, f"{d}/category_inventory",
                           D.category_inventory(t.asset_category_mapping, t.asset_category),
                           [], as_of)
    s = stores.upsert_snapshot(spark, f"{d}/wallboard_summary", boards.wallboard_summary(spark, root, as_of),
                               [], as_of)
    return s.drop("computed_at")


def work_order_board_job(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Management board refresh: KPIs, finished orders per category, type mix."""
    d = job_dir(spark, "work_order_board_job", out)
    t = Tables(spark, root)
    stores.upsert_snapshot(spark, f"{d}/finished_by_category",
                           W.finished_by_category(t.work_order, t.asset_category, as_of), [], as_of)
    stores.upsert_snapshot(spark, f"{d}/work_order_type_share", W.work_order_type_share(t.work_order), [], as_of)
    s = stores.upsert_snapshot(spark, f"{d}/work_order_kpis", W.work_order_kpis(t.work_order, as_of), [], as_of)
    return s.drop("computed_at")


def user_workspace_job(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Personal workspace refresh: per-user activity, orders, alarms, questions, trend, class and knowledge mix.

    Returns the per-user activity rows of the day.
    """
    d = job_dir(spark, "user_workspace_job", out)
    t = Tables(spark, root)
    stores.upsert_snapshot(spark, f"{d}/user_work_orders", W.user_work_orders(t.work_order, t.staff), [], as_of)
    stores.upsert_snapshot(spark, f"{d}/monthly_trend", W.monthly_trend(t.work_order, as_of), [], as_of)
    stores.upsert_snapshot(spark, f"{d}/asset_class_share",
                           W.asset_class_share(t.asset_category_mapping, t.asset_category), [], as_of)
    stores.upsert_snapshot(spark, f"{d}/alarm_feed", W.alarm_feed(t.alarm), [], as_of)
    stores.upsert_snapshot(spark, f"{d}/question_feed", boards.question_feed(spark, root), [], as_of)
    stores.upsert_snapshot(spark, f"{d}/knowledge_share", boards.knowledge_share(spark, root), [], as_of)
    s = stores.upsert_snapshot(spark, f"{d}/user_activity", boards.user_activity(spark, root), [], as_of)
    return s.drop("computed_at")


def daily_alarm_report_job(spark: SparkSession, root: str, out: str | None = None,
                           first_day="2026-03-01", day="2026-03-14") -> DataFrame:
    """Nightly report for ``day``: alarm counts by category and vendor, and the
    handling counts with the running backlog, upserted as day snapshots.

    Yesterday's stored backlog is carried forward when it exists; otherwise
    the backlog is computed from ``first_day``.  Either way the stored rows
    for ``day`` are the same.
    """
    d = job_dir(spark, "daily_alarm_report_job", out)
    t = Tables(spark, root)
    day = as_date(day)
    stamp = as_utc(day)
    stores.upsert_snapshot(spark, f"{d}/asset_alarm_report",
                           reports.asset_alarm_report(t.asset_category_mapping, t.asset_category, t.asset,
                                                      t.alarm, t.manufacturer, day),
                           ["parent", "leaf", "vendor"], stamp)
    import datetime as dt
    prev = day - dt.timedelta(days=1)
    yesterday = stores.read_snapshot(spark, f"{d}/alarm_backlog", prev) if day > as_date(first_day) else None
    if yesterday is not None:
        today = reports.carry_backlog(reports.alarm_handling_report(t.alarm, day), yesterday, day)
    else:
        today = reports.alarm_backlog(t.alarm, first_day, day).where(F.col("day") == F.lit(day))
    rows = today.select("level_id", "type_id", "new_count", "unhandled", "handled", "backlog")
    s = stores.upsert_snapshot(spark, f"{d}/alarm_backlog", rows, ["level_id", "type_id"], stamp)
    return s.select("day", "level_id", "type_id", "new_count", "unhandled", "handled", "backlog")
