"""Streaming jobs equal their batch definition across micro-batches and a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import rows
from vigil.operators import records
from vigil.plans import jobs
from vigil.sources import feeds
from vigil.streaming.landing import land_feed


def split_feed(src_root, dst_root, table, parts):
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dst_root, f"{table}-{i}.parquet"))


def test_landing_survives_restart(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    t = pq.read_table(os.path.join(odd, "metric_feed.parquet"))
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(src, "metric_feed-0.parquet"))
    out = os.path.join(scratch_dir, "landed")
    ck = os.path.join(scratch_dir, "ck")
    first = land_feed(spark, src, "metric_feed", out, ck, max_files_per_trigger=1).count()
    assert first == half
    pq.write_table(t.slice(half, t.num_rows - half), os.path.join(src, "metric_feed-1.parquet"))
    # Restart from the same checkpoint: only the new file is read, the old batch is kept.
    landed = land_feed(spark, src, "metric_feed", out, ck, max_files_per_trigger=1)
    assert landed.count() == t.num_rows
    again = land_feed(spark, src, "metric_feed", out, ck)
    assert again.count() == t.num_rows


def test_log_search_job(spark, small, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    os.makedirs(root)
    split_feed(small, root, "log_feed", 2)
    docs = jobs.log_search_job(spark, root, os.path.join(scratch_dir, "job"))
    logs = feeds.ingest_logs(spark.read.parquet(os.path.join(small, "log_feed.parquet")))
    from vigil.operators import routing
    expect = records.search_documents(routing.filter_log_severity(logs, "warning"))
    assert rows(docs, "index", "id", "json") == rows(expect, "index", "id", "json")


def test_top_hosts_stream_ranks_closed_windows(spark, small, scratch_dir):
    from vigil.operators import counters
    from vigil.plans import common
    from vigil.streaming.queries import top_hosts_stream
    s = common.samples(spark, small)
    src = os.path.join(scratch_dir, "samples")
    s.write.parquet(src)
    # a made-up sentinel sample two days after the data closes every real window
    last = s.agg(F.max("ts")).collect()[0][0]
    sentinel = s.limit(1).withColumn("ts", F.lit(last) + F.expr("INTERVAL 2 DAYS")).withColumn(
        "host", F.lit("sentinel"))
    sentinel.write.mode("append").parquet(src)
    stream = spark.readStream.schema(s.schema).parquet(src)
    out = os.path.join(scratch_dir, "top")
    top_hosts_stream(stream, out, os.path.join(scratch_dir, "ck"), "1 hour", 3, "10 minutes").awaitTermination()
    got = spark.read.parquet(out)
    expect = counters.top_n_per_window(s, "1 hour", 3)
    cols = ("window_start", "rank", "host", "samples")
    assert rows(got, *cols) == rows(expect, *cols)
