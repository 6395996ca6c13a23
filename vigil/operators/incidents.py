"""Alarms seen together: incidents of one machine-room zone, which alarms follow
which, and what a device logged before its alarms.

Zones and devices are cut into time buckets, so none is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import duration_us
from vigil.operators.dashboards import _clean
from vigil.operators.routing import level_rank
from vigil.operators.sequences import last_at_or_before, previous_time, running_totals, time_bucket

ZONE = ["room", "zone"]


def located_alarms(alarm: DataFrame, asset: DataFrame) -> DataFrame:
    """Alarms, once per code, with the trimmed room and zone of their asset; those without either are left out."""
    places = asset.select(F.col("id").alias("asset_id"), _clean("room").alias("room"), _clean("zone").alias("zone"))
    once = alarm.select("code", "asset_id", "indice_id", "level_id", "status", "time_occur").dropDuplicates(["code"])
    return once.join(places.where("room is not null and zone is not null"), "asset_id")


def incident_members(alarms: DataFrame, gap="10 minutes", bucket="1 hour") -> DataFrame:
    """Each located alarm with ``started``, the time at which its incident began.

    An alarm belongs to the incident of the one before it in its zone unless
    more than ``gap`` lies between them.
    """
    order = ("time_occur", "code")
    a = alarms.withColumn("_b", time_bucket("time_occur", bucket))
    a = previous_time(a, ZONE, order, "_b", "_previous")
    apart = F.unix_micros("time_occur") - F.unix_micros("_previous")
    first = F.col("_previous").isNull() | (apart > duration_us(gap))
    return last_at_or_before(a, ZONE, {"started": F.when(first, F.col("time_occur"))}, "_b", order).drop("_b", "_previous")


def alarm_incidents(members: DataFrame) -> DataFrame:
    """One row per incident: its time, alarms, assets, highest level and first alarm."""
    level = F.when(F.col("level_id").between(1, 4), F.col("level_id"))
    return members.groupBy(*ZONE, "started").agg(
        F.max("time_occur").alias("ended"), F.count(F.lit(1)).alias("alarms"), F.count_distinct("asset_id").alias("assets"),
        F.max(level).alias("top_level"), F.count_if(F.col("status") != 2).alias("open_alarms"),
        F.min(F.struct("time_occur", "code")).alias("_first")).select(
        *ZONE, "started", "ended", "alarms", "assets", "top_level", "open_alarms", F.col("_first.code").alias("first_code"))


def _before_alarms(alarms: DataFrame, events: DataFrame, before, bucket) -> DataFrame:
    """Per alarm code: ``n`` and ``serious`` events of its ``key`` in the period that ends with it, and the latest serious one.

    Counts are differences of running totals at both ends of the period, so
    alarms and events that share a device and an hour are never paired.
    """
    span = duration_us(before)
    ends = alarms.select("code", "key", F.explode(F.array(
        F.struct(F.col("time_occur").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.timestamp_micros(F.unix_micros("time_occur") - span - 1).alias("at"), F.lit(-1).alias("sign")))).alias("end"))
    ends = ends.select("key", "end.at", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("serious"),
                       F.lit(None).cast(events.schema["latest"].dataType).alias("latest"), "code", "end.sign")
    both = events.withColumn("code", F.lit(None).cast("string")).withColumn("sign", F.lit(None).cast("int")).unionByName(ends)
    both = running_totals(both.withColumn("_b", time_bucket("at", bucket)), ["key"], "at", sums=["n", "serious"], latest=["latest"], bucket="_b")
    found = both.where("code is not null").groupBy("code").agg(
        F.sum(F.col("n") * F.col("sign")).alias("n"), F.sum(F.col("serious") * F.col("sign")).alias("serious"),
        F.max(F.when(F.col("sign") == 1, F.col("latest"))).alias("latest"))
    return found.withColumn("latest", F.when(F.col("serious") > 0, F.col("latest")))


def alarm_context(alarm: DataFrame, asset: DataFrame, logs: DataFrame, before="30 minutes",
                  min_level: str = "warning", bucket="1 hour") -> DataFrame:
    """Per alarm code, what its asset logged and which other alarms it had in the time before.

    Logs belong to the asset whose name is their hostname.
    """
    once = alarm.select("code", "asset_id", "time_occur").dropDuplicates(["code"])
    named = once.join(asset.select(F.col("id").alias("asset_id"), _clean("name").alias("key")), "asset_id").where("key is not null")
    serious = level_rank(F.col("level")) >= level_rank(F.lit(min_level))
    lines = logs.where(F.col("ts").isNotNull()).select(
        _clean("hostname").alias("key"), F.col("ts").alias("at"), F.lit(1).cast("long").alias("n"),
        F.coalesce(serious, F.lit(False)).cast("long").alias("serious"),
        F.when(serious, F.struct("ts", "seq", "message")).alias("latest")).where("key is not null")
    logged = _before_alarms(named, lines, before, bucket).select("code", F.col("n").alias("logs"), F.col("serious").alias("serious_logs"),
                                                                 F.col("latest.message").alias("last_serious"))
    known = once.where("asset_id is not null").withColumn("key", F.col("asset_id"))
    raised = known.select("key", F.col("time_occur").alias("at"), F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("serious"),
                          F.lit(None).cast(lines.schema["latest"].dataType).alias("latest"))
    others = _before_alarms(known, raised, before, bucket).select("code", (F.col("n") - 1).alias("other_alarms"))
    return once.join(logged, "code", "left").join(others, "code", "left").select(
        "code", "asset_id", "time_occur", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("logs", "serious_logs")],
        "last_serious", F.coalesce("other_alarms", F.lit(0)).cast("long").alias("other_alarms"))


def alarm_sequences(alarms: DataFrame, within="10 minutes") -> DataFrame:
    """How often alarms of one indicator are followed by those of another in the same zone.

    ``alarms`` are located alarms.  ``lift`` compares that share with the share
    of all alarms that the other follows.  Alarms never meet each other in
    pairs: each asks once for every indicator seen nearby, and takes its next
    alarm from a scan against time within a bucket.
    """
    span = duration_us(within)
    back = (-F.unix_micros("time_occur")).alias("at")
    a = alarms.where("indice_id is not null").groupBy(*ZONE, "indice_id", back).agg(F.count(F.lit(1)).alias("n"))
    a = a.withColumn("_b", F.floor(F.col("at") / F.lit(span)).cast("long"))
    series = F.struct(*ZONE, F.col("indice_id").alias("next_id")).alias("series")
    near = a.select(*ZONE, series, F.explode(F.array("_b", F.col("_b") + 1)).alias("_b")).distinct()
    asked = a.join(near, [*ZONE, "_b"]).select("series", "at", "_b", F.lit(0).alias("_kind"), F.col("indice_id").alias("first_id"), "n")
    seen = a.select(series, "at", "_b", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("first_id"), F.lit(0).cast("long").alias("n"))
    # Equal times don't count, so those who ask come first.
    both = last_at_or_before(seen.unionByName(asked), ["series"], {"next_at": F.when(F.col("_kind") == 1, F.col("at"))}, "_b", ("at", "_kind", "first_id"))
    followed = both.where((F.col("_kind") == 0) & (F.col("at") - F.col("next_at") <= span)).groupBy("first_id", F.col("series.next_id").alias("next_id")).agg(F.sum("n").alias("cases"))
    usual = followed.groupBy("next_id").agg(F.sum("cases").alias("_followed")).crossJoin(a.agg(F.sum("n").alias("_all")))
    share, usual_share = F.col("cases") / F.col("alarms"), F.col("_followed") / F.col("_all")
    return (followed.where("first_id != next_id").join(a.groupBy(F.col("indice_id").alias("first_id")).agg(F.sum("n").alias("alarms")), "first_id").join(usual, "next_id")
            .select("first_id", "next_id", "cases", "alarms", share.alias("share"), usual_share.alias("usual_share"), (share / usual_share).alias("lift")))
