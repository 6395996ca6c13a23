"""Tables of polled items after late readings and a restart equal one run over the whole feed."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import rows
from vigil.operators import gauges, records
from vigil.plans import common, item_stream


def test_items_that_arrive_in_any_order(spark, odd, scratch_dir):
    feed, root, out = pq.read_table(f"{odd}/oid_feed.parquet"), f"{scratch_dir}/tables", f"{scratch_dir}/job"
    os.makedirs(root)
    for part in range(2):
        keep = [i for i in range(feed.num_rows) if i % 3 == part or i % 3 == 2 or i % 20 == 0]  # a third arrives twice
        pq.write_table(feed.take(keep[::-1]), f"{root}/oid_feed-{part}.parquet")
        found = item_stream.zabbix_item_job(spark, root, out)
    items = common.oid_samples(spark, odd)
    points = records.oid_points(gauges.first_per_window(items))
    assert rows(found.withColumn("host", F.col("tags.oid")), "series", "ts", "value", "host") == rows(
        points.withColumn("host", F.col("tags.oid")), "series", "ts", "value", "host")
    tables = item_stream.ItemTables(spark, out)
    columns = ["ip", "window_start", "value", "ts", "seq"]
    assert rows(tables.ratios.read(), *columns) == rows(gauges.load_ratio(items), *columns) != []
    assert rows(tables.texts.read(), "row_key", "value") == rows(records.text_metrics(items), "row_key", "value") != []
