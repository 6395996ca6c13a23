"""Distributed building blocks for ordered scans over keyed sequences.

A window over ``PARTITION BY key ORDER BY ts`` sends every row of a key to
one task; a key that holds a third of the data would then hold a third of
the work.  These helpers spread a key over time buckets instead:

* :func:`positions` - 0-based position of each row within its key, as
  row numbers inside (key, bucket) plus the counts of the key's earlier
  buckets (a small per-key table).
* :func:`attach_offset` - columns of the row ``k`` positions later, by an
  equi-join on (key, position), which hash-partitions on the position too.
* :func:`next_position` - the nearest later position where a condition
  holds: inside the bucket by a reverse running ``last``, else the first
  such position of any later bucket (again a small per-key table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import duration_us


def time_bucket(ts, bucket) -> F.Column:
    """Bucket number of a timestamp for buckets of ``bucket`` duration."""
    return F.floor(F.unix_micros(ts) / F.lit(duration_us(bucket))).cast("long")


def positions(df: DataFrame, keys: list[str], order: list[str], bucket: str, out: str = "pos") -> DataFrame:
    """Add ``out``: 0-based position within ``keys`` by ``order`` (rows spread by ``bucket``)."""
    local = F.row_number().over(Window.partitionBy(*keys, bucket).orderBy(*order))
    d = df.withColumn("_local", local)
    per = d.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_cnt"))
    before = F.coalesce(F.sum("_cnt").over(Window.partitionBy(*keys).orderBy(bucket)
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per = per.select(*keys, bucket, before.alias("_before"))
    return (d.join(per, [*keys, bucket], "inner")
            .withColumn(out, (F.col("_before") + F.col("_local") - 1).cast("long"))
            .drop("_local", "_before"))


def attach_offset(df: DataFrame, keys: list[str], k: int, cols: list[str], prefix: str,
                  pos: str = "pos") -> DataFrame:
    """Add ``prefix + col`` for each col: the value at position ``pos + k`` of the same key."""
    right = df.select(*keys, (F.col(pos) - F.lit(k)).alias(pos), *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(right, [*keys, pos], "left")


def next_position(df: DataFrame, keys: list[str], cond, bucket: str, out: str, pos: str = "pos") -> DataFrame:
    """Add ``out``: smallest position after this row's where ``cond`` holds (NULL if none)."""
    flagged = df.withColumn("_hit", F.when(cond, F.col(pos)))
    later_rows = (Window.partitionBy(*keys, bucket).orderBy(F.col(pos).desc())
                  .rowsBetween(Window.unboundedPreceding, -1))
    flagged = flagged.withColumn("_in", F.last("_hit", ignorenulls=True).over(later_rows))
    firsts = flagged.groupBy(*keys, bucket).agg(F.min("_hit").alias("_first"))
    later_buckets = (Window.partitionBy(*keys).orderBy(F.col(bucket).desc())
                     .rowsBetween(Window.unboundedPreceding, -1))
    firsts = firsts.select(*keys, bucket, F.min("_first").over(later_buckets).alias("_after"))
    return (flagged.join(firsts, [*keys, bucket], "inner")
            .withColumn(out, F.coalesce("_in", "_after")).drop("_hit", "_in", "_after"))


def last_at_or_before(df: DataFrame, keys: list[str], values: dict, bucket: str,
                      order: tuple = ("ts", "seq")) -> DataFrame:
    """Add, for each ``name: column`` of ``values``, the latest non-NULL value of
    the column at or before each row by ``order``.

    Inside a (key, bucket) partition a running ``last``; rows whose bucket has
    none yet take the last value of the key's earlier buckets (a small
    per-key table of per-bucket last values).  All values share one pass.
    """
    names = list(values)
    d = df.select("*", *[values[n].alias(f"_v_{n}") for n in names])
    upto = (Window.partitionBy(*keys, bucket).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0))
    d = d.select("*", *[F.last(f"_v_{n}", ignorenulls=True).over(upto).alias(f"_in_{n}") for n in names])
    stamp = F.struct(*order)
    lasts = d.groupBy(*keys, bucket).agg(
        *[F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), stamp)).alias(f"_bl_{n}") for n in names])
    earlier = (Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    lasts = lasts.select(*keys, bucket, *[F.last(f"_bl_{n}", ignorenulls=True).over(earlier).alias(f"_pr_{n}")
                                          for n in names])
    out = d.join(lasts, [*keys, bucket], "inner")
    out = out.select("*", *[F.coalesce(f"_in_{n}", f"_pr_{n}").alias(n) for n in names])
    return out.drop(*[f"{p}{n}" for n in names for p in ("_v_", "_in_", "_pr_")])


def count_ahead(df: DataFrame, keys: list[str], span_us: int, out: str, bucket_us: int | None = None) -> DataFrame:
    """Add ``out``: rows of the same key with ts in [ts, ts + span).

    Rows are bucketed by time (buckets at least ``span`` long); each bucket
    also receives the early rows of the next bucket that its rows can reach,
    so a range window inside (key, bucket) sees everything it needs.
    """
    b_us = max(bucket_us or 0, span_us, 1)
    us = F.unix_micros("ts")
    core = df.withColumn("_us", us).withColumn("_bk", F.floor(F.col("_us") / F.lit(b_us)).cast("long")) \
        .withColumn("_core", F.lit(True))
    halo = (core.where(F.col("_us") - F.col("_bk") * F.lit(b_us) < F.lit(span_us))
            .withColumn("_bk", F.col("_bk") - 1).withColumn("_core", F.lit(False)))
    both = core.unionByName(halo)
    w = Window.partitionBy(*keys, "_bk").orderBy("_us").rangeBetween(0, span_us - 1)
    return (both.withColumn(out, F.count(F.lit(1)).over(w)).where(F.col("_core"))
            .drop("_us", "_bk", "_core"))


def previous_time(df: DataFrame, keys: list[str], order: tuple, bucket: str, out: str) -> DataFrame:
    """Add ``out``: ``order[0]`` of the row before in its key (NULL for the first).

    The first row of a bucket takes the last time of the key's earlier buckets.
    """
    at = order[0]
    d = df.withColumn("_lag", F.lag(at).over(Window.partitionBy(*keys, bucket).orderBy(*order)))
    per = df.groupBy(*keys, bucket).agg(F.max(at).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(*keys, bucket, F.max("_last").over(earlier).alias("_earlier"))
    return d.join(per, [*keys, bucket]).withColumn(out, F.coalesce("_lag", "_earlier")).drop("_lag", "_earlier")


def running_totals(df: DataFrame, keys: list[str], at: str, sums: list[str], latest: list[str], bucket: str) -> DataFrame:
    """Replace columns by what they come to over all rows of the key at or before each row's time.

    ``sums`` are added up; of ``latest`` the greatest is taken.  Totals run
    inside (key, bucket) and start from those of the key's earlier buckets.
    """
    upto = Window.partitionBy(*keys, bucket).orderBy(at)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per = df.groupBy(*keys, bucket).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums], *[F.max(c).alias(f"_t_{c}") for c in latest])
    per = per.select(*keys, bucket, *[F.sum(f"_t_{c}").over(earlier).alias(f"_e_{c}") for c in sums],
                     *[F.max(f"_t_{c}").over(earlier).alias(f"_e_{c}") for c in latest])
    kept = [c for c in df.columns if c not in sums and c not in latest]
    d = df.select(*kept, *[F.sum(c).over(upto).alias(c) for c in sums], *[F.max(c).over(upto).alias(c) for c in latest])
    return d.join(per, [*keys, bucket]).select(
        *kept, *[(F.col(c) + F.coalesce(f"_e_{c}", F.lit(0))).alias(c) for c in sums],
        *[F.coalesce(c, f"_e_{c}").alias(c) for c in latest])
