"""Streaming forms of windowed operators.

* :func:`top_hosts_stream` - sample counts per host and tumbling window with
  a watermark; each window is ranked once, after it closes.
* :func:`keyed_windows_stream` - per key and window, the event times of the
  rows that were not late, emitted once when the watermark passes the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import duration_us
from vigil.plans.stores import append_new


def _spark_duration(size) -> str:
    return f"{duration_us(size) // 1000} milliseconds"


def top_hosts_stream(samples: DataFrame, target: str, checkpoint: str, size="1 hour", n: int = 3,
                     delay="10 minutes", available_now: bool = True):
    """Busiest hosts per closed window: counts in append mode, ranked per batch.

    Append mode emits a window's counts once, after the watermark passes its
    end; the ranking then only sees complete windows.
    """
    spark = samples.sparkSession
    counts = (samples.withWatermark("ts", _spark_duration(delay))
              .groupBy(F.window("ts", _spark_duration(size)).alias("w"), "host")
              .agg(F.count(F.lit(1)).alias("samples")))

    def rank_batch(df: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("window_start").orderBy(F.col("samples").desc(), F.col("host").asc())
        ranked = (df.select(F.col("w.start").alias("window_start"), "host", "samples")
                  .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
                  .select("window_start", "rank", "host", "samples"))
        append_new(spark, target, ranked, ["window_start", "rank"])

    q = (counts.writeStream.outputMode("append").foreachBatch(rank_batch)
         .option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="5 seconds")
    return q.start()


def keyed_windows_stream(items: DataFrame, target: str, checkpoint: str, key: str = "ip", size="5 s",
                         delay="3 s", available_now: bool = True):
    """Per key and tumbling window: sorted event times, once the window closes."""
    out = (items.withWatermark("ts", _spark_duration(delay))
           .groupBy(key, F.window("ts", _spark_duration(size)).alias("w"))
           .agg(F.array_sort(F.collect_list("ts")).alias("timestamps"))
           .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "timestamps"))
    q = out.writeStream.outputMode("append").format("parquet").option("path", target).option(
        "checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="5 seconds")
    return q.start()
