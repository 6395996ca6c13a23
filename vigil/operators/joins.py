"""Join helpers: enrichment, window join and co-group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import latest, window_start


def broadcast_enrich(rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                     columns: list[str]) -> DataFrame:
    """Add looked-up columns by key; NULL when the key is NULL or unknown.

    Row count equals that of ``rows``: the lookup is made unique by key first.
    """
    lk = lookup.select(F.col(lookup_key).alias("_lk"), *columns).dropDuplicates(["_lk"])
    return rows.join(lk, rows[key] == lk["_lk"], "left").drop("_lk")


def window_join(left: DataFrame, right: DataFrame, size, key: str = "host") -> DataFrame:
    """Every pair of a left and a right row with equal key and tumbling window."""
    l = left.select(F.col(key), window_start("ts", size).alias("window_start"),
                    F.col("seq").alias("left_seq"), F.col("value").alias("left_value"))
    r = right.select(F.col(key), window_start("ts", size).alias("window_start"),
                     F.col("seq").alias("right_seq"), F.col("value").alias("right_value"))
    return l.join(r, [key, "window_start"], "inner").select(
        key, "window_start", "left_seq", "right_seq", "left_value", "right_value")


def window_cogroup(left: DataFrame, right: DataFrame, size, key: str = "host") -> DataFrame:
    """One row per key and window seen on either side: each side's latest value and count.

    One shuffle: both sides are tagged, unioned and aggregated together,
    which equals a full outer join of the two per-side summaries.
    """
    def tag(df, side):
        return df.select(
            F.col(key), window_start("ts", size).alias("window_start"), "ts", "seq", "value",
            F.lit(side).alias("_side"))
    u = tag(left, "l").unionByName(tag(right, "r"))
    is_l = F.col("_side") == "l"
    is_r = F.col("_side") == "r"
    return u.groupBy(key, "window_start").agg(
        latest("value", when=is_l).alias("left_value"),
        latest("value", when=is_r).alias("right_value"),
        F.count_if(is_l).alias("left_n"),
        F.count_if(is_r).alias("right_n"))
