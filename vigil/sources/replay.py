"""Replaying a feed from a point in time, in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import as_utc


def replay_batch(raw: DataFrame, from_ts=None) -> DataFrame:
    """Rows received at or after ``from_ts`` (all when None), one per offset."""
    r = raw if from_ts is None else raw.where(F.col("received_at") >= F.lit(as_utc(from_ts)))
    return r.dropDuplicates(["seq"])


def replay_stream(spark: SparkSession, source: str, schema, from_ts=None, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """Read a feed as a stream from ``from_ts`` (or the latest position when None).

    For a message bus (``fmt='kafka'``) the start is ``startingTimestamp``
    or ``startingOffsets=latest``; for files, a filter on ``received_at``.
    Copies of one offset are dropped however late they come, so the state
    keeps all offsets seen; use the RocksDB state store for long feeds.
    """
    reader = spark.readStream.format(fmt)
    opts = dict(options or {})
    if fmt == "kafka":
        if from_ts is None:
            opts.setdefault("startingOffsets", "latest")
        else:
            opts.setdefault("startingTimestamp", str(int(as_utc(from_ts).timestamp() * 1000)))
    else:
        reader = reader.schema(schema)
    for k, v in opts.items():
        reader = reader.option(k, v)
    s = reader.load(source)
    if fmt != "kafka" and from_ts is not None:
        s = s.where(F.col("received_at") >= F.lit(as_utc(from_ts)))
    return s.dropDuplicates(["seq"])


def snapshot_table(spark: SparkSession, source: str, table: str | None = None, slices: int = 8,
                   jdbc_options: dict | None = None, partition_column: str | None = None) -> DataFrame:
    """Read a business table once, in parallel slices, exactly as stored.

    A relational source is read with ``partitionColumn`` bounds so each slice
    is one range query; a Parquet table is read by file splits.
    """
    if jdbc_options is not None:
        r = spark.read.format("jdbc").options(**jdbc_options).option("dbtable", table)
        if partition_column:
            b = (spark.read.format("jdbc").options(**jdbc_options)
                 .option("query", f"select min({partition_column}) lo, max({partition_column}) hi from {table}")
                 .load().collect()[0])
            if b["lo"] is not None:
                r = (r.option("partitionColumn", partition_column).option("lowerBound", str(b["lo"]))
                     .option("upperBound", str(b["hi"])).option("numPartitions", str(slices)))
        return r.load()
    path = source if table is None else f"{source.rstrip('/')}/{table}.parquet"
    return spark.read.parquet(path)
