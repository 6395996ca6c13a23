"""Polled items of a running feed: points, load ratios and text readings that late readings correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import gauges, records
from vigil.plans.buckets import BucketTable
from vigil.plans.jobs import job_dir
from vigil.sources import feeds
from vigil.streaming.landing import feed_stream


class ItemTables:
    """Messages by the day of their own time, and what follows from them.

    No window or key reaches over midnight, so a batch derives the days anew for
    which it has readings, and each day equals one run over all its messages.
    """

    def __init__(self, spark: SparkSession, path: str, size="5 s"):
        def table(name: str, schema: str, at: str = "ts") -> BucketTable:
            return BucketTable(spark, f"{path}/{name}", schema, at, "1 day")

        self.size = size
        self.messages = table("messages", "seq long, payload string, ts timestamp")
        self.points = table("points", "series string, ts timestamp, value double, tags map<string,string>, seq long")
        self.ratios = table("load_ratio", "ip string, window_start timestamp, value double, ts timestamp, seq long", "window_start")
        self.texts = table("text_metrics", "row_key string, value string, ts timestamp")

    def take(self, raw: DataFrame) -> None:
        """Add raw messages and bring every table up to date; rejected ones are left out."""
        times = feeds.ingest_oid_metrics(raw).select("seq", "ts")
        days = self.messages.add(raw.select("seq", "payload").join(times, "seq"))
        if not days:
            return
        items = feeds.ingest_oid_metrics(self.messages.read(days)).persist()
        self.points.replace(records.oid_points(gauges.first_per_window(items, self.size)), days)
        self.ratios.replace(gauges.load_ratio(items, self.size), days)
        clock = F.timestamp_seconds(F.substring_index("row_key", ":", -1).cast("long"))
        self.texts.replace(records.text_metrics(items).withColumn("ts", clock), days)
        items.unpersist()


def zabbix_item_job(spark: SparkSession, root: str, out: str | None = None, size="5 s", max_files_per_trigger: int | None = None) -> DataFrame:
    """Polled items since the last run: text readings by key, load ratios, and points of the first reading per window.

    Returns the points of the whole feed so far.
    """
    d = job_dir(spark, "zabbix_item_job", out)
    tables = ItemTables(spark, d, size)
    stream = feed_stream(spark, root, "oid_feed", max_files_per_trigger).writeStream.foreachBatch(lambda batch, _: tables.take(batch))
    stream.option("checkpointLocation", f"{d}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return tables.points.read().select("series", "ts", "value", "tags")
