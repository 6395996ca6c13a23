"""Landing a feed with Structured Streaming.

A feed is read as a stream with a fixed schema and every micro-batch is
written to its own folder of a landing table, keyed by the batch id.  The
checkpoint records which batches are committed, so a stopped query resumes
where it left off; a batch folder that already carries its ``_SUCCESS``
marker is never written again, so a replayed batch adds nothing.  Jobs then
derive their tables from the landed rows, which makes the final result
independent of how the stream was cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.plans.stores import exists

# Fixed schemas of the raw feeds.
FEED_SCHEMAS = {
    "metric_feed": "seq long, topic_partition int, received_at timestamp, payload string",
    "oid_feed": "seq long, received_at timestamp, payload string",
    "log_feed": "seq long, received_at timestamp, line string",
}


def feed_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of one feed table in ``root`` (``<table>*.parquet``) as a stream."""
    r = spark.readStream.schema(FEED_SCHEMAS[table]).option("pathGlobFilter", f"{table}*.parquet")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(root)


def land(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
         processing_time: str | None = None):
    """Write each micro-batch of ``stream`` to ``target/batch=<id>``; returns the query.

    With ``available_now`` the query processes what is there and stops;
    otherwise it runs every ``processing_time``.
    """
    spark = stream.sparkSession

    def write_batch(df: DataFrame, batch_id: int) -> None:
        path = f"{target}/batch={batch_id:09d}"
        if exists(spark, f"{path}/_SUCCESS"):
            return
        df.write.mode("overwrite").parquet(path)

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "5 seconds")
    return w.start()


def land_feed(spark: SparkSession, root: str, table: str, target: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Land everything available of a feed, wait for it, and return the landed rows."""
    q = land(feed_stream(spark, root, table, max_files_per_trigger), target, checkpoint)
    q.awaitTermination()
    return landed(spark, target, table)


def landed(spark: SparkSession, target: str, table: str) -> DataFrame:
    """All landed rows of a feed (empty with the feed schema when none)."""
    if not exists(spark, target):
        return spark.createDataFrame([], FEED_SCHEMAS[table])
    return spark.read.schema(FEED_SCHEMAS[table]).parquet(target).select(
        *[c.split()[0] for c in FEED_SCHEMAS[table].split(", ")])
