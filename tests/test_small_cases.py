"""Hand-written cases of single rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import at, feed, payload
from vigil.functions.columns import shortest_text
from vigil.operators.dashboards import asset_lifecycle
from vigil.plans import stores
from vigil.sources import feeds, replay


def test_text_after_the_object_is_not_json(spark):
    good = payload("101_101_101_101_101")
    raw = feed(spark, [good, good + " x", good + good, good + "}", good + "]", f" {good}\n", "[1]"])
    assert [r.seq for r in feeds.ingest_coded_metrics(raw).orderBy("seq").collect()] == [1, 6]
    assert [r.reason for r in feeds.quarantine_records(raw).collect()] == ["invalid_json"] * 5


def test_filters_act_before_the_shuffle(spark):
    raw = feed(spark, [payload("101_101_101_101_101")])
    plan = feeds.ingest_coded_metrics(raw).where("metric = '101_101_101_101_101'")._jdf.queryExecution().executedPlan().toString()
    assert "Filter" in plan.split("Exchange")[-1] and "metric" not in plan.split("Exchange")[0].split("HashAggregate")[0]


def test_lifecycle_keeps_the_time_of_day(spark):
    due = dt.datetime(2026, 9, 14, 18)
    asset = spark.createDataFrame([(1, due, None)], "id long, maintenance_time timestamp, waste_time timestamp")
    assert asset_lifecycle(asset, "2026-03-14 12:00:00").first().due_maintenance == 0
    assert asset_lifecycle(asset, "2026-03-14 18:00:00").first().due_maintenance == 1


def test_plain_decimal_text(spark):
    values = spark.createDataFrame([(1e7,), (0.0005,), (92.5,), (80.0,), (None,)], "x double")
    assert [r[0] for r in values.select(shortest_text("x")).collect()] == ["10000000.0", "0.0005", "92.5", "80.0", None]


def test_a_refresh_replaces_the_day(spark, scratch_dir):
    rows = spark.createDataFrame([("K1",), ("K2",)], "rack string")
    stores.upsert_snapshot(spark, f"{scratch_dir}/racks", rows, [], "2026-03-14 12:00:00")
    stores.upsert_snapshot(spark, f"{scratch_dir}/racks", rows.where("rack = 'K2'"), [], "2026-03-14 13:00:00")
    assert [r.rack for r in stores.read_snapshot(spark, f"{scratch_dir}/racks").collect()] == ["K2"]


def test_a_replayed_stream_keeps_late_records(spark, scratch_dir):
    raw = feed(spark, ["a", "b", "c"]).withColumn("received_at", F.when(F.col("seq") == 3, F.lit(at(-9 * 86400))).otherwise(F.col("received_at")))
    for seq in (1, 2, 3, 2):
        raw.where(F.col("seq") == seq).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    stream = replay.replay_stream(spark, f"{scratch_dir}/feed", raw.schema, options={"maxFilesPerTrigger": "1"})
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True).start(f"{scratch_dir}/out")
    query.awaitTermination(120)
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == [1, 2, 3]
