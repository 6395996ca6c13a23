"""What readings do over time: summaries per minute, hour and day, readings out of
their usual range, and when a volume will be full.

A series is one host, metric and instance; without an instance it is a series of
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import as_utc, duration_us, window_start
from vigil.operators.sequences import positions, time_bucket

SERIES = ["host", "metric", "instance"]
GRAINS = {"minute": "1 minute", "hour": "1 hour", "day": "1 day"}

#: A summary that can be merged with others of its series.
SUMMARY = ("host string, metric string, instance string, bucket_start timestamp, samples long, total double, "
           "min_value double, max_value double, latest struct<ts: timestamp, seq: long, value: double>")


def summed(samples: DataFrame, grain: str = "minute") -> DataFrame:
    """Summaries of numeric samples per series and bucket of their own time."""
    s = samples.where(F.col("value").isNotNull())
    return s.groupBy(*SERIES, window_start("ts", GRAINS[grain]).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum("value").alias("total"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.max(F.struct("ts", "seq", "value")).alias("latest"))


def merged(summaries: DataFrame, grain: str) -> DataFrame:
    """Summaries of a longer grain from those of shorter ones."""
    return summaries.groupBy(*SERIES, window_start("bucket_start", GRAINS[grain]).alias("bucket_start")).agg(
        F.sum("samples").alias("samples"), F.sum("total").alias("total"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.max("latest").alias("latest"))


def charted(summaries: DataFrame, grain: str) -> DataFrame:
    """Summaries as charts read them, with the mean and the latest value."""
    return summaries.select(F.lit(grain).alias("grain"), *SERIES, "bucket_start", "samples", "min_value", "max_value",
                            (F.col("total") / F.col("samples")).alias("avg_value"), F.col("latest.value").alias("last_value"))


def unusual_readings(samples: DataFrame, n: int = 20, k: float = 3.0, least_share: float = 0.01,
                     chunk_rows: int = 8192, bucket="1 hour") -> DataFrame:
    """Samples that leave the range of the ``n`` before them in their series.

    A sample is unusual if it differs from their mean by more than ``k`` times
    their standard deviation and by more than ``least_share`` of the mean.  Each
    series is cut into chunks of positions, which begin with the last ``n``
    samples of the chunk before, so no task holds a long series.
    """
    s = samples.where(F.col("value").isNotNull()).select("seq", F.struct(*SERIES).alias("series"), "ts", "value")
    s = positions(s.withColumn("_b", time_bucket("ts", bucket)), ["series"], ["ts", "seq"], "_b").drop("_b", "_cnt")
    chunk = F.floor(F.col("pos") / F.lit(chunk_rows))
    last = F.floor((F.col("pos") + n) / F.lit(chunk_rows))
    s = s.withColumn("_own", chunk).withColumn("_chunk", F.explode(F.sequence(chunk, last)))
    before = Window.partitionBy("series", "_chunk").orderBy("pos").rowsBetween(-n, -1)
    s = s.withColumn("baseline", F.avg("value").over(before)).withColumn("spread", F.stddev_samp("value").over(before))
    off = F.abs(F.col("value") - F.col("baseline"))
    s = s.where((F.col("_own") == F.col("_chunk")) & (F.col("pos") >= n)
                & (off > k * F.col("spread")) & (off > least_share * F.abs("baseline")))
    return s.select("seq", "series.*", "ts", "value", "baseline", "spread",
                    F.when(F.col("value") > F.col("baseline"), "high").otherwise("low").alias("direction"))


def capacity_forecast(usage: DataFrame, as_of, days: int = 7) -> DataFrame:
    """When each volume will be full, from the least-squares line through its latest ``days``.

    ``usage`` has host, metric, instance, ts, seq and value, the used share.  A
    volume read at one time only has no trend and no row.
    """
    end = F.lit(as_utc(as_of))
    age = (F.unix_micros("ts") - F.unix_micros(end)) / F.lit(duration_us("1 day"))
    recent = usage.where(F.col("value").isNotNull() & (F.col("ts") <= end) & (F.col("ts") > end - F.expr(f"INTERVAL {int(days)} DAYS")))
    v = recent.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("readings"), F.max_by("value", F.struct("ts", "seq")).alias("usage"),
        F.round(F.regr_slope("value", age), 6).alias("growth_per_day"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    left = (F.when(F.col("usage") >= 1, F.lit(0.0))
            .when(F.col("growth_per_day") > 0, (1 - F.col("usage")) / F.col("growth_per_day")))
    return v.where("_first < _last").select(*SERIES, "readings", "usage", "growth_per_day", left.alias("days_left"))
