"""Which assets report, and which addresses report without being registered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import as_utc, duration_us
from vigil.operators.dashboards import _clean


def last_seen(readings: list[DataFrame], as_of) -> DataFrame:
    """Latest ``ts`` up to ``as_of`` per ``key`` over several feeds; each is summed up before they meet."""
    end = F.lit(as_utc(as_of))
    each = [r.where((F.col("ts") <= end) & _clean("key").isNotNull()).groupBy(_clean("key").alias("key")).agg(F.max("ts").alias("ts")) for r in readings]
    return reduce(DataFrame.unionByName, each).groupBy("key").agg(F.max("ts").alias("ts"))


def monitoring_coverage(asset: DataFrame, metrics: list[DataFrame], logs: DataFrame, as_of, silent_after="24 hours") -> DataFrame:
    """One row per asset with its last signs of life, and one per reporting address that no asset has.

    ``metrics`` are readings with an address as ``key``; those of ``logs`` have
    the device's name.  Assets that share an address share its readings.
    """
    by_address = last_seen(metrics, as_of).select(F.col("key").alias("address"), F.col("ts").alias("last_metric"))
    by_name = last_seen([logs], as_of).select(F.col("key").alias("_name"), F.col("ts").alias("last_log"))
    assets = asset.select(F.col("id").alias("asset_id"), _clean("ipv4").alias("address"), _clean("name").alias("_name"))
    known = assets.join(by_address, "address", "left").join(by_name, "_name", "left")
    seen = F.greatest("last_metric", "last_log")
    quiet = F.unix_micros(F.lit(as_utc(as_of))) - F.unix_micros(seen) > duration_us(silent_after)
    status = F.when(seen.isNull(), "never").when(quiet, "silent").otherwise("reporting")
    known = known.select("asset_id", "address", "last_metric", "last_log", seen.alias("last_seen"), status.alias("status"))
    strangers = by_address.join(assets, "address", "left_anti").select(
        F.lit(None).cast("long").alias("asset_id"), "address", "last_metric", F.lit(None).cast("timestamp").alias("last_log"),
        F.col("last_metric").alias("last_seen"), F.lit("unregistered").alias("status"))
    return known.unionByName(strangers)
