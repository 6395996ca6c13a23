"""Stored tables: day snapshots with versioned upserts, idempotent appends.

Snapshot layout: ``<target>/day=YYYY-MM-DD/v=NNNNNN/`` Parquet folders.  An
upsert for one day reads the day's current version, replaces the rows with
the same keys, and writes the result as the next version; a version is
current once its ``_SUCCESS`` marker exists.  Nothing that may be read is
ever overwritten, and re-running an upsert yields the same content.

Appends (alarm records, points, quarantine) first drop rows whose keys are
already stored, so a re-run or a replayed micro-batch adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import as_date, as_utc


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _subdirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def _current_version(spark: SparkSession, day_dir: str) -> int | None:
    done = [int(v) for v in _subdirs(spark, day_dir, "v=") if exists(spark, f"{day_dir}/v={v}/_SUCCESS")]
    return max(done) if done else None


def snapshot_days(spark: SparkSession, target: str) -> list[dt.date]:
    return [dt.date.fromisoformat(d) for d in _subdirs(spark, target, "day=")]


def read_snapshot(spark: SparkSession, target: str, day=None) -> DataFrame | None:
    """Current rows of one day (or of every day) of a snapshot table."""
    days = [as_date(day)] if day is not None else snapshot_days(spark, target)
    paths = []
    for d in days:
        day_dir = f"{target}/day={d.isoformat()}"
        v = _current_version(spark, day_dir)
        if v is not None:
            paths.append(f"{day_dir}/v={v:06d}")
    if not paths:
        return None
    return spark.read.parquet(*paths)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def upsert_snapshot(spark: SparkSession, target: str, rows: DataFrame, keys: list[str], as_of,
                    computed_at=None) -> DataFrame:
    """Write ``rows`` as the day snapshot of ``as_of``, replacing rows with the
    same (day, keys), or the whole day without keys; stamps ``day`` and ``computed_at``.  Returns the day's
    new current rows."""
    t = as_utc(as_of)
    day = t.date()
    stamped = rows.select(F.lit(day).alias("day"), *rows.columns,
                          F.lit(as_utc(computed_at) if computed_at else t).alias("computed_at"))
    day_dir = f"{target}/day={day.isoformat()}"
    cur_v = _current_version(spark, day_dir)
    if cur_v is not None:
        cur = spark.read.parquet(f"{day_dir}/v={cur_v:06d}")
        kept = cur.join(stamped, _null_safe_keys(cur, stamped, keys), "left_anti") if keys else cur.limit(0)
        merged = kept.unionByName(stamped)
    else:
        merged = stamped
    new_v = (cur_v or 0) + 1
    versions = [int(v) for v in _subdirs(spark, day_dir, "v=")]
    if versions:
        new_v = max(new_v, max(versions) + 1)
    merged.write.mode("errorifexists").parquet(f"{day_dir}/v={new_v:06d}")
    return spark.read.parquet(f"{day_dir}/v={new_v:06d}")


def append_new(spark: SparkSession, target: str, rows: DataFrame, keys: list[str],
               partition_by: list[str] | None = None) -> None:
    """Append rows whose keys are not stored yet (null-safe key match)."""
    if exists(spark, f"{target}/_SUCCESS") or (exists(spark, target) and _has_parquet(spark, target)):
        cur = spark.read.parquet(target).select(*keys)
        rows = rows.join(cur, _null_safe_keys(rows, cur, keys), "left_anti")
    w = rows.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)


def _has_parquet(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    while it.hasNext():
        if it.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def materialize(spark: SparkSession, target: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new version of a working table and read it back.

    Cuts the lineage for intermediate tables that several outputs share;
    each run writes a fresh version folder, so nothing being read is
    replaced.
    """
    versions = [int(v) for v in _subdirs(spark, target, "v=")]
    path = f"{target}/v={(max(versions) + 1) if versions else 1:06d}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def latest_version(spark: SparkSession, target: str) -> DataFrame | None:
    """The working table that :func:`materialize` wrote last, if any."""
    v = _current_version(spark, target)
    return None if v is None else spark.read.parquet(f"{target}/v={v:06d}")


def append_changed(spark: SparkSession, target: str, rows: DataFrame, keys: list[str],
                   values: list[str], order: str = "ts") -> None:
    """Append rows whose ``values`` differ from the latest stored row of their key.

    The store keeps every change; its current state is the latest row per
    key by ``order``.  Unchanged rows write nothing.
    """
    if exists(spark, target) and _has_parquet(spark, target):
        cur = spark.read.parquet(target)
        latest = cur.groupBy(*keys).agg(*[F.max_by(v, order).alias(f"_cur_{v}") for v in values])
        j = rows.join(latest, [rows[k].eqNullSafe(latest[k]) for k in keys], "left")
        same = F.lit(True)
        for v in values:
            same = same & F.col(v).eqNullSafe(F.col(f"_cur_{v}"))
        has_cur = F.coalesce(*[F.col(f"_cur_{v}").isNotNull() for v in values])
        rows = j.where(~(same & has_cur)).select(*[rows[c] for c in rows.columns])
    rows.write.mode("append").parquet(target)


def write_points(spark: SparkSession, target: str, points: DataFrame) -> None:
    """Append time-series points partitioned by UTC day, once per (series, ts, seq)."""
    from vigil.functions.columns import utc_date
    p = points.withColumn("day", utc_date("ts"))
    keys = [k for k in ("series", "ts", "seq") if k in p.columns]
    append_new(spark, target, p, keys, ["day"])
