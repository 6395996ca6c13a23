"""What devices measured just before they logged a fault, and the patterns of their logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import day_range, duration_us, on_day
from vigil.operators.dashboards import _clean
from vigil.operators.sequences import last_at_or_before, time_bucket
from vigil.operators.trends import SERIES
from vigil.sources.feeds import parse_log_lines


def fault_readings(lines: DataFrame, samples: DataFrame, asset: DataFrame, before="30 minutes") -> DataFrame:
    """Per log line, the latest reading of every series of its device in the time ``before`` it.

    The device's addresses are those of the assets named like the line's
    hostname.  A line without readings has one row with NULLs.  Lines meet the
    series that reported in their time bucket or the one before, never the
    single samples, and each series is ordered within a bucket only.
    """
    addresses = asset.select(_clean("name").alias("_name"), _clean("ipv4").alias("host")).where("_name is not null and host is not null").distinct()
    asked = lines.select("seq", "ts", _clean("hostname").alias("_name")).join(addresses, "_name").withColumn("_b", time_bucket("ts", before))
    s = samples.where(F.col("value").isNotNull()).select(F.struct(*SERIES).alias("series"), "ts", "seq", "value", time_bucket("ts", before).alias("_b"))
    near = s.select("series", F.explode(F.array("_b", F.col("_b") + 1)).alias("_b")).distinct().withColumn("host", F.col("series.host"))
    points = asked.join(near, ["host", "_b"]).select("series", "ts", "seq", F.lit(None).cast("double").alias("value"), "_b", F.lit(1).alias("_line"))
    # A reading at the very time of the line counts, so lines come after it.
    both = last_at_or_before(s.withColumn("_line", F.lit(0)).unionByName(points), ["series"],
                             {"reading": F.when(F.col("_line") == 0, F.struct("ts", "value"))}, "_b", ("ts", "_line", "seq"))
    recent = F.unix_micros("ts") - F.unix_micros("reading.ts") <= duration_us(before)
    found = both.where((F.col("_line") == 1) & recent).select(F.col("seq").alias("log_seq"), "series.*", F.col("reading.ts").alias("reading_ts"), "reading.value")
    return lines.select(F.col("seq").alias("log_seq"), F.col("ts").alias("log_ts"), "hostname", "message").join(found, "log_seq", "left")


def log_patterns(raw: DataFrame, day) -> DataFrame:
    """Log messages up to ``day`` (UTC) summed up by pattern: the message with '#' for every number.

    A pattern is new if its first line came on that day; its example is the
    message of that first line.
    """
    today = on_day("received_at", day)
    so_far = raw.where(F.col("received_at") < F.lit(day_range(day)[1]))
    # Rows sharing an offset are copies.
    p = parse_log_lines(so_far.select("seq", "received_at", "line")).where("reason is null").select("seq", "received_at", "hostname", "message").distinct()
    pattern = F.trim(F.regexp_replace(F.regexp_replace("message", "[0-9]+", "#"), r"[ \t\r\n]+", " "))
    return p.groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(today).alias("lines_today"),
        F.count_distinct(F.when(F.col("hostname") != "", F.col("hostname"))).alias("hosts"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.min_by("message", F.struct("received_at", "seq")).alias("example")).select(
        "pattern", "lines", "lines_today", "hosts", "first_received", "last_received", on_day("first_received", day).alias("is_new"), "example")
