"""Asset and alarm dashboards.

Two shared building blocks carry most boards:

* :func:`asset_flags` - per asset id whether it ever had an alarm
  (``healthy`` when not) and whether it has a closed (status 2) alarm
  (``unclosed`` when not).  Alarms are aggregated per asset first, so the
  join moves one row per alarmed asset, not the alarm rows.
* :func:`category_parents` - each mapping row with its leaf and parent
  category names ('Other' when missing).

Asset ids are unique in the asset table, so assets are never de-duplicated
(that would cost a shuffle).  ``as_of`` fixes "today" as a UTC date; "today" filters are timestamp ranges
so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import as_utc, on_day, ratio3

DEFAULT_AS_OF = "2026-03-14 12:00:00"


def _clean(c) -> F.Column:
    """Trimmed text, NULL when empty."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t != "", t)


def alarm_counts(alarm: DataFrame) -> DataFrame:
    """Per asset id: alarm rows and closed (status 2) alarm rows."""
    return (alarm.where(F.col("asset_id").isNotNull()).groupBy("asset_id")
            .agg(F.count(F.lit(1)).alias("_alarms"), F.count_if(F.col("status") == 2).alias("_closed")))


def asset_flags(asset: DataFrame, alarm: DataFrame) -> DataFrame:
    """Assets with ``healthy`` and ``unclosed`` flags."""
    a = asset
    c = alarm_counts(alarm)
    j = a.join(c, a["id"] == c["asset_id"], "left").drop("asset_id")
    return j.withColumn("healthy", F.col("_alarms").isNull()).withColumn(
        "unclosed", F.coalesce(F.col("_closed"), F.lit(0)) == 0).drop("_alarms", "_closed")


def location_health(asset: DataFrame, alarm: DataFrame) -> DataFrame:
    """Per room, zone and rack (with zone and room subtotals): assets, healthy,
    unclosed and healthy / assets rounded half-up to 3 places."""
    f = asset_flags(asset, alarm).select(
        _clean("room").alias("room"), _clean("zone").alias("zone"), _clean("rack").alias("rack"),
        "healthy", "unclosed")
    f = f.where(F.col("room").isNotNull() & F.col("zone").isNotNull() & F.col("rack").isNotNull())
    g = f.rollup("room", "zone", "rack").agg(
        F.count(F.lit(1)).alias("assets"), F.count_if("healthy").alias("healthy"),
        F.count_if("unclosed").alias("unclosed"), F.grouping_id().alias("_g"))
    return g.where(F.col("_g") != 7).select(
        "room", "zone", "rack", "assets", "healthy", "unclosed",
        ratio3("healthy", "assets").alias("ratio"))


def rack_status(asset: DataFrame, alarm: DataFrame) -> DataFrame:
    """Per fully located rack: healthy and abnormal (= assets - healthy)."""
    f = asset_flags(asset, alarm).select(
        _clean("room").alias("room"), _clean("zone").alias("zone"), _clean("rack").alias("rack"), "healthy")
    f = f.where(F.col("room").isNotNull() & F.col("zone").isNotNull() & F.col("rack").isNotNull())
    return f.groupBy("room", "zone", "rack").agg(
        F.count_if("healthy").alias("healthy"), F.count_if(~F.col("healthy")).alias("abnormal"))


def room_status(asset: DataFrame, alarm: DataFrame) -> DataFrame:
    """Per room (zone and rack not required): healthy and unclosed assets."""
    f = asset_flags(asset, alarm).select(_clean("room").alias("room"), "healthy", "unclosed")
    return f.where(F.col("room").isNotNull()).groupBy("room").agg(
        F.count_if("healthy").alias("healthy"), F.count_if("unclosed").alias("unclosed"))


def category_parents(mapping: DataFrame, category: DataFrame) -> DataFrame:
    """Mapping rows with ``leaf_id``, ``leaf`` (raw name) and ``parent`` name.

    ``parent`` is the name of the mapped category's parent, 'Other' when the
    mapped category, its parent or the parent's name is missing (a root
    mapped directly has no parent).  Category self-join on a small table.
    """
    leaf = category.select(F.col("id").alias("_lid"), F.col("parent_id").alias("_pid"),
                           F.col("name").alias("leaf"), F.col("code").alias("leaf_code"))
    par = category.select(F.col("id").alias("_ppid"), F.col("name").alias("_pname"))
    j = (mapping.join(leaf, mapping["asset_category_id"] == leaf["_lid"], "left")
         .join(par, F.col("_pid") == F.col("_ppid"), "left"))
    return j.select("asset_id", F.col("asset_category_id").alias("leaf_id"), "leaf",
                    F.coalesce(F.col("_pname"), F.lit("Other")).alias("parent"),
                    F.col("_lid").isNotNull().alias("leaf_known"))


def unclosed_by_location_category(asset: DataFrame, alarm: DataFrame, mapping: DataFrame,
                                  category: DataFrame, with_zone: bool = False) -> DataFrame:
    """Distinct unclosed assets per (room, category name); names as stored."""
    f = asset_flags(asset, alarm).where(F.col("unclosed")).select(
        F.col("id").alias("asset_id"), _clean("room").alias("room"), _clean("zone").alias("zone"))
    cats = mapping.join(category.select(F.col("id").alias("asset_category_id"),
                                                    F.col("name").alias("category")),
                        "asset_category_id", "inner")
    j = f.join(cats, "asset_id", "inner").where(F.col("room").isNotNull() & F.col("category").isNotNull())
    keys = ["room", "zone", "category"] if with_zone else ["room", "category"]
    if with_zone:
        j = j.where(F.col("zone").isNotNull())
    return j.groupBy(*keys).agg(F.count_distinct("asset_id").alias("unclosed"))


def alarmed_os_share(asset: DataFrame, alarm: DataFrame) -> DataFrame:
    """Each operating system's share of the alarmed assets of a room and zone."""
    from pyspark.sql import Window
    f = asset_flags(asset, alarm).where(~F.col("healthy")).select(
        _clean("room").alias("room"), _clean("zone").alias("zone"), "system")
    f = f.where(F.col("room").isNotNull() & F.col("zone").isNotNull())
    g = f.groupBy("room", "zone", "system").agg(F.count(F.lit(1)).alias("n"))
    tot = F.sum("n").over(Window.partitionBy("room", "zone"))
    return g.select("room", "zone", "system", "n", ratio3(F.col("n"), tot).alias("share"))


def asset_level_matrix(asset: DataFrame, alarm: DataFrame) -> DataFrame:
    """Per located asset with alarms of level 1-4: its alarm counts per level."""
    c = (alarm.where(F.col("asset_id").isNotNull() & F.col("level_id").between(1, 4))
         .groupBy("asset_id").agg(*[F.count_if(F.col("level_id") == k).alias(f"level{k}") for k in range(1, 5)]))
    a = asset.select(
        F.col("id").alias("asset_id"), "name", "ipv4", _clean("room").alias("room"),
        _clean("zone").alias("zone"), _clean("rack").alias("rack"))
    a = a.where(F.col("room").isNotNull() & F.col("zone").isNotNull() & F.col("rack").isNotNull())
    return a.join(c, "asset_id", "inner").select(
        "asset_id", "name", "ipv4", "room", "zone", "rack", "level1", "level2", "level3", "level4")


def alarms_today_by_level(alarm: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's alarm rows per level 1-4 and their sum."""
    t = alarm.where(on_day("time_occur", as_utc(as_of)))
    g = t.agg(*[F.count_if(F.col("level_id") == k).alias(f"level{k}") for k in range(1, 5)])
    return g.withColumn("total", F.col("level1") + F.col("level2") + F.col("level3") + F.col("level4"))


def fleet_status(asset: DataFrame, alarm: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All assets, healthy, abnormal and assets without an alarm closed today."""
    closed_today = (alarm.where(on_day("time_occur", as_utc(as_of)) & (F.col("status") == 2)
                                & F.col("asset_id").isNotNull())
                    .select(F.col("asset_id").alias("_ct")).distinct())
    f = asset_flags(asset, alarm)
    f = f.join(closed_today, f["id"] == closed_today["_ct"], "left")
    g = f.agg(F.count(F.lit(1)).alias("all_assets"), F.count_if("healthy").alias("healthy"),
              F.count_if(F.col("_ct").isNull()).alias("not_closed_today"))
    return g.select("all_assets", "healthy", (F.col("all_assets") - F.col("healthy")).alias("abnormal"),
                    "not_closed_today")


def cockpit_summary(asset: DataFrame, alarm: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's alarms by level and fleet status as one nine-column row.

    Both inputs are one-row aggregates; they are combined by
    ``crossJoin`` of two single rows, which cannot grow.
    """
    a = alarms_today_by_level(alarm, as_of).withColumnRenamed("total", "level_total")
    return a.crossJoin(fleet_status(asset, alarm, as_of))


def _mapping_unclosed(mapping: DataFrame, category: DataFrame, alarm: DataFrame) -> DataFrame:
    m = category_parents(mapping, category)
    c = alarm_counts(alarm)
    return m.join(c, "asset_id", "left").withColumn(
        "unclosed", F.coalesce(F.col("_closed"), F.lit(0)) == 0)


def category_alarm_ratio(mapping: DataFrame, category: DataFrame, alarm: DataFrame) -> DataFrame:
    """Per parent category: unclosed mappings, all mappings and their ratio."""
    m = _mapping_unclosed(mapping, category, alarm)
    g = m.groupBy("parent").agg(F.count_if("unclosed").alias("unclosed"), F.count(F.lit(1)).alias("mappings"))
    return g.select("parent", "unclosed", "mappings", ratio3("unclosed", "mappings").alias("ratio"))


def category_usage(mapping: DataFrame, category: DataFrame, asset: DataFrame) -> DataFrame:
    """Per parent category: mappings, in use, offline and offline share."""
    m = category_parents(mapping, category)
    a = asset.select(F.col("id").alias("asset_id"), "status")
    j = m.join(a, "asset_id", "left")
    g = j.groupBy("parent").agg(F.count(F.lit(1)).alias("mappings"),
                                F.count_if(F.col("status") == 0).alias("in_use"),
                                F.count_if(F.col("status") == 2).alias("offline"))
    return g.select("parent", "mappings", "in_use", "offline", ratio3("offline", "mappings").alias("offline_ratio"))


def category_board(mapping: DataFrame, category: DataFrame, asset: DataFrame, alarm: DataFrame) -> DataFrame:
    """Alarm and usage figures per parent category in one grouping."""
    m = _mapping_unclosed(mapping, category, alarm)
    a = asset.select(F.col("id").alias("asset_id"), "status")
    j = m.join(a, "asset_id", "left")
    g = j.groupBy("parent").agg(F.count(F.lit(1)).alias("mappings"), F.count_if("unclosed").alias("unclosed"),
                                F.count_if(F.col("status") == 0).alias("in_use"),
                                F.count_if(F.col("status") == 2).alias("offline"))
    return g.select("parent", "mappings", "unclosed", ratio3("unclosed", "mappings").alias("ratio"),
                    "in_use", "offline", ratio3("offline", "mappings").alias("offline_ratio"))


def vendor_alarm_share(asset: DataFrame, manufacturer: DataFrame, alarm: DataFrame,
                       as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """Per vendor with alarmed assets: alarmed, all assets, and alarmed over the
    assets alarmed in the period (``days`` UTC dates ending with as_of's)."""
    period = (alarm.where(on_day("time_occur", as_utc(as_of), days) & F.col("asset_id").isNotNull())
              .agg(F.count_distinct("asset_id").alias("_period")))
    v = manufacturer.select(F.col("id").alias("manufacturer_id"), _clean("name").alias("vendor"))
    f = asset_flags(asset, alarm).join(v, "manufacturer_id", "inner").where(
        F.col("vendor").isNotNull())
    g = f.groupBy("vendor").agg(F.count_if(~F.col("healthy")).alias("alarmed"),
                                F.count(F.lit(1)).alias("assets")).where(F.col("alarmed") > 0)
    g = g.crossJoin(period)
    share = F.when(F.col("_period") == 0, F.lit(0).cast("decimal(12,3)")).otherwise(
        ratio3("alarmed", "_period", precision=12))
    return g.select("vendor", "alarmed", "assets", share.alias("share"))


def open_alarms_by_level(alarm: DataFrame) -> DataFrame:
    """Alarms not closed (status set and not 2) per level 1-4 and their sum."""
    o = alarm.where(F.col("status").isNotNull() & (F.col("status") != 2))
    g = o.agg(*[F.count_if(F.col("level_id") == k).alias(f"open_level{k}") for k in range(1, 5)])
    return g.withColumn("open_total", F.col("open_level1") + F.col("open_level2")
                        + F.col("open_level3") + F.col("open_level4"))


def asset_lifecycle(asset: DataFrame, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Assets due for maintenance or retirement within ``months``, and the rest.

    Due when ``date - months <= as_of <= date``; an asset due for both is
    subtracted twice from the sound count.
    """
    t = F.lit(as_utc(as_of))

    def due(c):
        d = F.col(c)
        return d.isNotNull() & (d - F.make_ym_interval(F.lit(0), F.lit(months)) <= t) & (t <= d)
    a = asset
    g = a.agg(F.count_if(due("maintenance_time")).alias("due_maintenance"),
              F.count_if(due("waste_time")).alias("due_retirement"),
              F.count(F.lit(1)).alias("all_assets"))
    return g.withColumn("sound", F.col("all_assets") - F.col("due_maintenance") - F.col("due_retirement"))


def category_level_alarms(mapping: DataFrame, category: DataFrame, alarm: DataFrame,
                          as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """Alarms per parent category and level over the last ``days`` UTC dates."""
    a = alarm.where(F.col("level_id").isNotNull() & F.col("asset_id").isNotNull()
                    & on_day("time_occur", as_utc(as_of), days))
    per = a.groupBy("asset_id", "level_id").agg(F.count(F.lit(1)).alias("_n"))
    m = category_parents(mapping, category)
    return m.join(per, "asset_id", "inner").groupBy("parent", "level_id").agg(F.sum("_n").alias("n"))


def alarmed_subcategories(mapping: DataFrame, category: DataFrame, alarm: DataFrame) -> DataFrame:
    """Per parent and level: distinct leaf categories with alarms on unclosed assets."""
    c = alarm_counts(alarm).where(F.col("_closed") == 0).select("asset_id")
    a = (alarm.where(F.col("level_id").isNotNull()).join(c, "asset_id", "left_semi")
         .select("asset_id", "level_id").distinct())
    m = category_parents(mapping, category)
    return m.join(a, "asset_id", "inner").groupBy("parent", "level_id").agg(
        F.count_distinct("leaf_id").alias("leaves"))


def category_inventory(mapping: DataFrame, category: DataFrame) -> DataFrame:
    """Mappings per parent and leaf category; missing names become 'Other'."""
    m = category_parents(mapping, category)
    return m.groupBy("parent", F.coalesce(F.col("leaf"), F.lit("Other")).alias("leaf")).agg(
        F.count(F.lit(1)).alias("n"))


def alarmed_root_categories(mapping: DataFrame, category: DataFrame, alarm: DataFrame) -> DataFrame:
    """Per root category: distinct alarmed assets mapped directly to it."""
    roots = category.where(F.col("parent_id") == 0).select(
        F.col("id").alias("asset_category_id"), F.col("name").alias("root"))
    alarmed = alarm.where(F.col("asset_id").isNotNull()).select("asset_id").distinct()
    j = mapping.join(roots, "asset_category_id", "inner").join(alarmed, "asset_id", "left_semi")
    return j.groupBy("root").agg(F.count_distinct("asset_id").alias("n"))


def today_overview(asset: DataFrame, alarm: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's alarm rows and the assets without an alarm today."""
    today = alarm.where(on_day("time_occur", as_utc(as_of)))
    n = today.agg(F.count(F.lit(1)).alias("alarms_today"))
    hit = today.where(F.col("asset_id").isNotNull()).select("asset_id").distinct()
    a = asset.select(F.col("id").alias("asset_id"))
    quiet = a.join(hit, "asset_id", "left_anti").agg(F.count(F.lit(1)).alias("quiet_assets"))
    return n.crossJoin(quiet)
