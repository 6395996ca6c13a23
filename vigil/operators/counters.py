"""Counter rates and per-window rankings.

Rates compare successive readings of one series with ``lag`` over the
series ordered by (ts, seq); a counter reset or a non-positive interval
gives no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import catalog as C
from vigil.functions.columns import duration_us, latest, utc_date, window_start
from vigil.operators.sequences import attach_offset, positions, time_bucket


def counter_bit_rate(samples: DataFrame, series: dict | None = None, bucket="1 day") -> DataFrame:
    """Per (host, counter, instance): 8 * delta bytes / delta seconds."""
    return held_bit_rates(samples, series, bucket).drop("ts_prev")


def held_bit_rates(samples: DataFrame, series: dict | None = None, bucket="1 day") -> DataFrame:
    """Bit rates with ``ts_prev``, the time of the reading before, from which each holds.

    ``series`` maps a byte-counter code to the metric the rate is stored as.
    The previous reading of a series is found by position (spread over time
    buckets) and an equi-join, so one long series is not one task.
    """
    series = C.BIT_RATE_SERIES if series is None else series
    out = F.create_map(*[F.lit(x) for kv in series.items() for x in kv])
    s = samples.where(F.col("value").isNotNull() & F.col("metric").isin(list(series)))
    s = s.select("host", "metric", "instance", "ts", "seq", "value").withColumn("_b", time_bucket("ts", bucket))
    key = ["host", "metric", "instance"]
    s = positions(s.withColumn("instance", F.coalesce("instance", F.lit("\u0000"))), key, ["ts", "seq"], "_b")
    s = attach_offset(s, key, -1, ["value", "ts"], "_p").withColumnRenamed("_pvalue", "_pv") \
        .withColumnRenamed("_pts", "_pt")
    s = s.withColumn("instance", F.when(F.col("instance") != "\u0000", F.col("instance")))
    secs = (F.unix_micros("ts") - F.unix_micros("_pt")) / F.lit(1_000_000.0)
    s = s.where(F.col("_pv").isNotNull() & (F.col("value") >= F.col("_pv")) & (secs > 0))
    return s.select("host", F.element_at(out, F.col("metric")).alias("metric"), "instance",
                    (F.lit(8.0) * (F.col("value") - F.col("_pv")) / secs).alias("value"), "ts", "seq", F.col("_pt").alias("ts_prev"))


def counter_error_ratio(samples: DataFrame, size="2 s", counters: dict | None = None) -> DataFrame:
    """Per router port and direction: error share of packets between successive
    complete counter sets (errors, unicast, multicast, broadcast).

    A window with the latest reading of all four counters is a complete set;
    each complete set after the first of its series is compared with the
    previous one.  A negative delta or a zero denominator gives no row.
    """
    counters = C.ROUTER_COUNTERS if counters is None else counters
    direction = None
    for d, codes in counters.items():
        cond = F.col("metric").isin(codes)
        direction = F.when(cond, F.lit(d)) if direction is None else direction.when(cond, F.lit(d))
    slot = None
    for codes in counters.values():
        for i, code in enumerate(codes):
            cond = F.col("metric") == code
            slot = F.when(cond, F.lit(i)) if slot is None else slot.when(cond, F.lit(i))
    all_codes = [c for codes in counters.values() for c in codes]
    s = (samples.where(F.col("value").isNotNull() & F.col("metric").isin(all_codes))
         .withColumn("direction", direction).withColumn("_slot", slot)
         .withColumn("window_start", window_start("ts", size)))
    def pick(i):
        return latest(F.struct("value", "ts", "seq"), when=F.col("_slot") == i)
    g = s.groupBy("host", "instance", "direction", "window_start").agg(*[pick(i).alias(f"p{i}") for i in range(4)])
    g = g.where(F.col("p0").isNotNull() & F.col("p1").isNotNull() & F.col("p2").isNotNull()
                & F.col("p3").isNotNull())
    g = g.select("host", "instance", "direction", "window_start",
                 *[F.col(f"p{i}.value").alias(f"v{i}") for i in range(4)],
                 F.greatest(*[F.struct(F.col(f"p{i}.ts").alias("ts"), F.col(f"p{i}.seq").alias("seq"))
                              for i in range(4)]).alias("st"))
    w = Window.partitionBy("host", "instance", "direction").orderBy("window_start")
    d = [F.col(f"v{i}") - F.lag(f"v{i}").over(w) for i in range(4)]
    g = g.select("host", "instance", "direction", "window_start", "st", *[x.alias(f"d{i}") for i, x in enumerate(d)])
    den = F.col("d0") + F.col("d1") + F.col("d2") + F.col("d3")
    ok = F.col("d0").isNotNull()
    for i in range(4):
        ok = ok & (F.col(f"d{i}") >= 0)
    return g.where(ok & (den != 0)).select(
        "host", "instance", "direction", "window_start", (F.col("d0") / den).alias("value"),
        "st.ts", "st.seq")


def top_n_per_window(samples: DataFrame, size="1 hour", n: int = 3) -> DataFrame:
    """Per window, the n hosts with the most samples (ties by host ascending).

    Counting is a partial aggregate; the ranking window partitions by window
    start, which holds one row per host and window.
    """
    counts = (samples.withColumn("window_start", window_start("ts", size))
              .groupBy("window_start", "host").agg(F.count(F.lit(1)).alias("samples")))
    w = Window.partitionBy("window_start").orderBy(F.col("samples").desc(), F.col("host").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "host", "samples"))


def port_traffic(rates: DataFrame, max_gap="10 minutes", slot="5 minutes") -> DataFrame:
    """Monthly traffic of each port from its :func:`held_bit_rates`: bytes, peak and 95th-percentile rate.

    A rate counts in every slot in which it holds, by the time for which it
    does; one that holds for more than ``max_gap`` is left out.
    """
    size = duration_us(slot)
    start, end = F.unix_micros("ts_prev"), F.unix_micros("ts")
    r = rates.where(end - start <= duration_us(max_gap)).select(
        "host", "metric", "instance", "value", start.alias("_from"), end.alias("_to"),
        F.explode(F.sequence(F.floor(start / size), F.floor((end - 1) / size))).alias("_slot"))
    secs = (F.least("_to", (F.col("_slot") + 1) * size) - F.greatest("_from", F.col("_slot") * size)) / F.lit(1e6)
    slots = r.withColumn("_secs", secs).groupBy("host", "metric", "instance", "_slot").agg(
        F.sum(F.col("value") * F.col("_secs")).alias("_bits"), F.sum("_secs").alias("_secs"))
    month = F.trunc(utc_date(F.timestamp_micros(F.col("_slot") * size)), "month")
    rate = F.col("_bits") / F.col("_secs")
    # A month has fewer than 9,000 slots, so a port's rates fit in one group.
    return slots.withColumn("_rate", rate).groupBy(month.alias("month"), "host", "metric", "instance").agg(
        F.count(F.lit(1)).alias("slots"), (F.sum("_bits") / 8).alias("bytes"), F.max("_rate").alias("peak_rate"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY _rate)").alias("p95_rate"))
