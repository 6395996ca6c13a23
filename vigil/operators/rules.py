"""Alarm rules: resolve, pivot per level, and grade samples against them.

Rules are a dimension: they grow with assets and policies, not with
telemetry.  Grading joins the (large) sample stream to the threshold table;
the threshold side is broadcast only after its size has been checked, and
otherwise joined by hash with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def resolve_rules(trigger: DataFrame, strategy: DataFrame, asset: DataFrame) -> DataFrame:
    """Triggers of enabled strategies with comparator '>' and a non-empty code,
    one row per distinct asset of the strategy (asset columns NULL when the
    strategy lists none or the asset is unknown)."""
    t = trigger.where((F.col("code") != "") & (F.col("comparator") == ">"))
    s = strategy.where(F.col("is_enable") == 1).select(
        F.col("id").alias("_sid"), "alarm_level", "up_time",
        F.explode_outer(F.array_compact(F.array_distinct("asset_ids"))).alias("asset_id"))
    a = asset.select(F.col("id").alias("_aid"), "ipv4", F.col("code").alias("asset_code"),
                     F.col("name").alias("asset_name"))
    j = (t.join(s, t["strategy_id"] == s["_sid"], "inner")
         .join(a, F.col("asset_id") == F.col("_aid"), "left"))
    return j.select(
        F.col("id").alias("trigger_id"), "strategy_id", "asset_id", "ipv4", "asset_code",
        "asset_name", "code", "indice_id", "number", "unit", "trigger_kind", "trigger_name",
        "alarm_level", "up_time")


def pivot_thresholds(rules: DataFrame) -> DataFrame:
    """One row per (host, metric) with thresholds t1..t4 per level.

    host is the asset's ipv4 and metric the trigger code, both trimmed.  Of
    assets sharing a host the lowest id holds the rule; of several rules for
    one level the latest ``up_time`` wins, then the lowest threshold.
    """
    r = (rules.where(F.col("ipv4").isNotNull() & F.col("number").isNotNull()
                     & F.col("alarm_level").between(1, 4))
         .withColumn("host", F.trim("ipv4")).withColumn("metric", F.trim("code")))
    first_asset = F.min("asset_id").over(Window.partitionBy("host", "metric"))
    r = r.withColumn("_first", first_asset).where(F.col("asset_id") == F.col("_first"))
    order = F.struct(F.col("up_time"), -F.col("number"))
    aggs = [F.max_by(F.when(F.col("alarm_level") == k, F.col("number")),
                     F.when(F.col("alarm_level") == k, order)).alias(f"t{k}") for k in range(1, 5)]
    return (r.groupBy("host", "metric")
            .agg(F.first("asset_id").alias("asset_id"), F.min("indice_id").alias("indicator_id"),
                 F.first("asset_code").alias("asset_code"), F.first("asset_name").alias("asset_name"),
                 *aggs)
            .select("host", "metric", "asset_id", "indicator_id", "asset_code", "asset_name",
                    "t1", "t2", "t3", "t4"))


def band_level(v, t1, t2, t3, t4):
    """First level i with t_i <= v < next defined threshold; the last has no bound."""
    def fits(t, upper):
        cond = t.isNotNull() & (v >= t)
        return cond & (upper.isNull() | (v < upper)) if upper is not None else cond
    return (F.when(fits(t1, F.coalesce(t2, t3, t4)), 1)
            .when(fits(t2, F.coalesce(t3, t4)), 2)
            .when(fits(t3, t4), 3)
            .when(fits(t4, None), 4))


ALERT_COLUMNS = ["host", "metric", "instance", "name_local", "ts", "seq", "raw_value", "value",
                 "asset_id", "indicator_id", "asset_code", "asset_name", "level", "threshold"]


def grade_alerts(samples: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Grade numeric samples against thresholds matched on (host, metric).

    Samples without a rule or outside every band give no row.
    """
    s = samples.where(F.col("value").isNotNull())
    j = s.join(thresholds, ["host", "metric"], "inner")
    lvl = band_level(F.col("value"), F.col("t1"), F.col("t2"), F.col("t3"), F.col("t4"))
    j = j.withColumn("level", lvl).where(F.col("level").isNotNull())
    thr = F.element_at(F.array("t1", "t2", "t3", "t4"), F.col("level"))
    return j.withColumn("threshold", thr).select(*ALERT_COLUMNS)


def unpack_rules(packed: DataFrame) -> DataFrame:
    """Older rule rows (``ip``, ``code``, ``alarm`` = 't1|t2|t3', ``used``) -> thresholds.

    Only rows with ``used = 'true'`` and exactly three numeric thresholds
    count; they grade levels 1-3.  Rules are keyed by host and metric; of
    several, the one with the largest ``unique_id`` wins.
    """
    parts = F.split(F.col("alarm"), r"\|")
    nums = F.transform(parts, lambda p: F.trim(p).try_cast("double"))
    ok = ((F.trim(F.col("used")) == "true") & (F.size(parts) == 3)
          & F.forall(nums, lambda n: n.isNotNull()))
    r = packed.where(ok).select(
        F.trim("ip").alias("host"), F.trim("code").alias("metric"), F.col("unique_id"),
        nums.alias("t"))
    r = r.groupBy("host", "metric").agg(F.max_by("t", "unique_id").alias("t"))
    return r.select("host", "metric", F.lit(None).cast("bigint").alias("asset_id"),
                    F.lit(None).cast("bigint").alias("indicator_id"),
                    F.lit(None).cast("string").alias("asset_code"),
                    F.lit(None).cast("string").alias("asset_name"),
                    F.col("t")[0].alias("t1"), F.col("t")[1].alias("t2"), F.col("t")[2].alias("t3"),
                    F.lit(None).cast("double").alias("t4"))


def grade_packed_rules(samples: DataFrame, packed: DataFrame) -> DataFrame:
    """Grade samples against the older pipe-packed rule table (levels 1-3)."""
    return grade_alerts(samples, unpack_rules(packed))


def grade_with_live_rules(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Grade each sample against the rules in force at its time.

    A strategy applies to samples at or after its ``up_time``.  Thresholds
    are recomputed per rule version: every distinct ``up_time`` opens a
    version whose thresholds are those of all strategies changed at or
    before it; a sample uses the latest version not after its ``ts``.
    """
    r = (rules.where(F.col("ipv4").isNotNull() & F.col("number").isNotNull()
                     & F.col("alarm_level").between(1, 4))
         .withColumn("host", F.trim("ipv4")).withColumn("metric", F.trim("code")))
    # A (host, metric) rule set changes only when one of its own rows does.
    versions = r.select("host", "metric", F.col("up_time").alias("valid_from")).distinct()
    valid = r.join(versions, ["host", "metric"]).where(F.col("up_time") <= F.col("valid_from"))
    th = _pivot_versions(valid)
    nxt = F.lead("valid_from").over(Window.partitionBy("host", "metric").orderBy("valid_from"))
    th = th.withColumn("valid_to", nxt)
    s = samples.where(F.col("value").isNotNull())
    j = s.join(th, ["host", "metric"], "inner").where(
        (F.col("ts") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to"))))
    lvl = band_level(F.col("value"), F.col("t1"), F.col("t2"), F.col("t3"), F.col("t4"))
    j = j.withColumn("level", lvl).where(F.col("level").isNotNull())
    thr = F.element_at(F.array("t1", "t2", "t3", "t4"), F.col("level"))
    return j.withColumn("threshold", thr).select(
        "host", "metric", "instance", "ts", "seq", "value", "asset_id", "level", "threshold")


def _pivot_versions(valid: DataFrame) -> DataFrame:
    """pivot_thresholds per rule version ``valid_from``."""
    r = valid
    first_asset = F.min("asset_id").over(Window.partitionBy("valid_from", "host", "metric"))
    r = r.withColumn("_first", first_asset).where(F.col("asset_id") == F.col("_first"))
    order = F.struct(F.col("up_time"), -F.col("number"))
    aggs = [F.max_by(F.when(F.col("alarm_level") == k, F.col("number")),
                     F.when(F.col("alarm_level") == k, order)).alias(f"t{k}") for k in range(1, 5)]
    return (r.groupBy("valid_from", "host", "metric")
            .agg(F.first("asset_id").alias("asset_id"), *aggs))
