"""Stored tables in time buckets, which late data can correct.

Rows are written into new folders only, and a small log says which folders hold
the current rows of a bucket.  A write counts once it is in the log, so one that
breaks off is never seen, and nothing that may be read is changed.

Layout: ``<path>/rows/part=<id>/bucket=<n>/`` and ``<path>/log/``.  One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import duration_us
from vigil.plans.stores import _subdirs, exists

LOG = "version long, bucket long, folder string, replaces boolean"


class BucketTable:
    """A table of ``schema`` whose column ``at`` tells the bucket of ``size`` that a row is in."""

    def __init__(self, spark: SparkSession, path: str, schema: str, at: str = "ts", size="1 hour"):
        self.spark, self.path, self.schema, self.at, self.size = spark, path.rstrip("/"), schema, at, size

    def bucket_of(self, ts: Column) -> Column:
        return F.floor(F.unix_micros(ts) / F.lit(duration_us(self.size))).cast("long")

    def _log(self) -> DataFrame:
        if not exists(self.spark, f"{self.path}/log"):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log")

    def _write(self, rows: DataFrame, buckets: Iterable[int] | None) -> list[int]:
        folder = f"{self.path}/rows/part={uuid.uuid4().hex}"
        # Few files per bucket, yet a large bucket is written by several tasks.
        dealt = rows.withColumn("bucket", self.bucket_of(F.col(self.at))).hint("rebalance", F.col("bucket"))
        dealt.write.partitionBy("bucket").parquet(folder)
        found = {int(b) for b in _subdirs(self.spark, folder, "bucket=")}
        named = found if buckets is None else found | set(buckets)
        version = (self._log().agg(F.max("version")).first()[0] or 0) + 1
        entries = [(version, b, f"{folder}/bucket={b}" if b in found else None, buckets is not None) for b in sorted(named)]
        if entries:
            self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return sorted(named)

    def add(self, rows: DataFrame) -> list[int]:
        """Store more rows beside those there are; returns the buckets that got some."""
        return self._write(rows, None)

    def replace(self, rows: DataFrame, buckets: Iterable[int]) -> None:
        """Store ``rows`` in place of all that the buckets hold; a bucket without new rows ends up empty."""
        self._write(rows, buckets)

    def buckets(self) -> list[int]:
        """Every bucket that ever got rows."""
        return sorted(r["bucket"] for r in self._log().select("bucket").distinct().collect())

    def within(self, rows: DataFrame, buckets: Iterable[int]) -> DataFrame:
        """Those of ``rows`` whose time is in the buckets."""
        return rows.where(self.bucket_of(F.col(self.at)).isin(*buckets))

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows, of some buckets or of all; only their folders are read."""
        log = self._log()
        since = log.groupBy("bucket").agg(F.coalesce(F.max(F.when(F.col("replaces"), F.col("version"))), F.lit(0)).alias("since"))
        current = (F.col("version") >= F.col("since")) & (F.lit(True) if buckets is None else F.col("bucket").isin(*buckets))
        entries = log.where("folder is not null").join(since, "bucket").select("folder", current.alias("current")).collect()
        wanted, rest = {r["folder"] for r in entries if r["current"]}, {r["folder"].rsplit("/", 1)[0] for r in entries if not r["current"]}
        whole = {f.rsplit("/", 1)[0] for f in wanted} - rest  # read as one, which spares a listing for each bucket
        parts = {f for f in wanted if f.rsplit("/", 1)[0] in rest}
        if not wanted:
            return self._empty()
        found = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*sorted(whole | parts))
        return found.select(*[f.name for f in self._empty().schema])

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)
