"""Daily alarm reports: counts by category and vendor, handling per level and
type, and the running backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import as_date, on_day, day_range, utc_date
from vigil.operators.dashboards import category_parents

DEFAULT_REPORT_DAY = "2026-03-13"


def asset_alarm_report(mapping: DataFrame, category: DataFrame, asset: DataFrame, alarm: DataFrame,
                       manufacturer: DataFrame, day=None) -> DataFrame:
    """Named alarms per parent category, leaf category and vendor, zeros included.

    Alarms are counted per asset first; every mapping row then adds its
    asset's count to its (parent, leaf, vendor) group.  ``day`` limits the
    alarms to one UTC date.
    """
    a = alarm.where(F.col("name").isNotNull() & F.col("asset_id").isNotNull())
    if day is not None:
        a = a.where(on_day("time_occur", as_date(day)))
    per = a.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_n"))
    m = category_parents(mapping, category)
    vendors = (asset.select(F.col("id").alias("asset_id"), "manufacturer_id")
               .join(manufacturer.select(F.col("id").alias("manufacturer_id"),
                                                     F.col("name").alias("vendor")),
                     "manufacturer_id", "left"))
    j = m.join(vendors, "asset_id", "left").join(per, "asset_id", "left")
    return j.groupBy(
        "parent", F.coalesce(F.col("leaf"), F.lit("Other")).alias("leaf"),
        F.coalesce(F.col("vendor"), F.lit("Other")).alias("vendor")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("alarms"))


def _handling(alarm: DataFrame) -> list:
    unhandled = F.col("status").isNotNull() & (F.col("status") != 2)
    return [F.count(F.lit(1)).alias("new_count"), F.count_if(unhandled).alias("unhandled")]


def alarm_handling_report(alarm: DataFrame, day=DEFAULT_REPORT_DAY) -> DataFrame:
    """For one UTC day, per (level, type): new, unhandled (status set, not 2) and handled."""
    g = alarm.where(on_day("time_occur", as_date(day))).groupBy("level_id", "type_id").agg(*_handling(alarm))
    return g.withColumn("handled", F.col("new_count") - F.col("unhandled"))


def alarm_backlog(alarm: DataFrame, first_day="2026-03-01", last_day="2026-03-14") -> DataFrame:
    """Daily backlog per (level, type) from ``first_day`` to ``last_day``.

    Each key appears from the first day it has alarms; days without alarms
    carry zeros, and the backlog is the running sum of unhandled alarms.
    The day grid is generated per key (``sequence``), not by a cross join.
    """
    f, d = as_date(first_day), as_date(last_day)
    lo, _ = day_range(f)
    _, hi = day_range(d)
    a = alarm.where((F.col("time_occur") >= F.lit(lo)) & (F.col("time_occur") < F.lit(hi)))
    daily = a.groupBy(utc_date("time_occur").alias("day"), "level_id", "type_id").agg(*_handling(alarm))
    keys = daily.groupBy("level_id", "type_id").agg(F.min("day").alias("_first"))
    grid = keys.select("level_id", "type_id",
                       F.explode(F.sequence(F.col("_first"), F.lit(d))).alias("day"))
    dd = daily.select(F.col("day").alias("_d"), F.col("level_id").alias("_l"), F.col("type_id").alias("_t"),
                      F.col("new_count").alias("_n"), F.col("unhandled").alias("_u"))
    cond = ((F.col("day") == F.col("_d")) & F.col("level_id").eqNullSafe(F.col("_l"))
            & F.col("type_id").eqNullSafe(F.col("_t")))
    j = grid.join(dd, cond, "left").select(
        "day", "level_id", "type_id",
        F.coalesce(F.col("_n"), F.lit(0)).alias("new_count"),
        F.coalesce(F.col("_u"), F.lit(0)).alias("unhandled"))
    w = Window.partitionBy("level_id", "type_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("day", "level_id", "type_id", "new_count", "unhandled",
                    (F.col("new_count") - F.col("unhandled")).alias("handled"),
                    F.sum("unhandled").over(w).cast("bigint").alias("backlog"))


def carry_backlog(today: DataFrame, yesterday: DataFrame | None, day) -> DataFrame:
    """Today's backlog from today's handling counts and yesterday's stored backlog.

    Keys only seen yesterday carry over with zero counts; backlog =
    today's unhandled + yesterday's backlog.  Keys are matched null-safely.
    """
    d = as_date(day)
    t = today.select("level_id", "type_id", "new_count", "unhandled", "handled")
    if yesterday is None:
        return t.select(F.lit(d).alias("day"), "*", F.col("unhandled").cast("bigint").alias("backlog"))
    y = yesterday.select(F.col("level_id").alias("_yl"), F.col("type_id").alias("_yt"),
                         F.col("backlog").alias("_yb"))
    cond = t["level_id"].eqNullSafe(y["_yl"]) & t["type_id"].eqNullSafe(y["_yt"])
    j = t.join(y, cond, "full_outer")
    return j.select(
        F.lit(d).alias("day"),
        F.when(F.col("new_count").isNull(), F.col("_yl")).otherwise(F.col("level_id")).alias("level_id"),
        F.when(F.col("new_count").isNull(), F.col("_yt")).otherwise(F.col("type_id")).alias("type_id"),
        F.coalesce("new_count", F.lit(0)).alias("new_count"),
        F.coalesce("unhandled", F.lit(0)).alias("unhandled"),
        F.coalesce("handled", F.lit(0)).alias("handled"),
        (F.coalesce("unhandled", F.lit(0)) + F.coalesce("_yb", F.lit(0))).cast("bigint").alias("backlog"))


