"""Event-time windows with watermarks, sliding counts and token counts.

The batch forms here reproduce what a streaming query with a watermark
emits.  The watermark a row sees is the largest event time of the rows that
arrived before it; that running maximum over arrival order is computed as a
distributed prefix (per arrival chunk, then over the small table of chunk
maxima), never as one unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import duration_us, window_start


def max_before(df: DataFrame, order: str, value: str, out: str, chunk: int = 1 << 20) -> DataFrame:
    """Add ``out`` = max(value) over rows with a smaller ``order`` (NULL for the first).

    Rows are cut into chunks of ``chunk`` consecutive ``order`` values.
    Inside a chunk a running max (partitioned by chunk); across chunks the
    exclusive prefix max of the per-chunk maxima, a table with one row per
    chunk joined back by broadcast.
    """
    c = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    local = F.max(value).over(Window.partitionBy("_chunk").orderBy(order)
                              .rowsBetween(Window.unboundedPreceding, -1))
    c = c.withColumn("_local", local)
    maxima = c.groupBy("_chunk").agg(F.max(value).alias("_cmax"))
    prior = maxima.select("_chunk", F.max("_cmax").over(
        Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    c = c.join(F.broadcast(prior), "_chunk", "left")
    return c.withColumn(out, F.greatest("_local", "_prior")).drop("_chunk", "_local", "_prior")


def _window_starts(ts, size, slide) -> F.Column:
    """Array of the starts of every epoch-aligned window [start, start + size) holding ts."""
    s_us, k_us = duration_us(size), duration_us(slide)
    n = -(-s_us // k_us)
    us = F.unix_micros(ts)
    last = us - F.pmod(us, F.lit(k_us))
    starts = [last - F.lit(i * k_us) for i in range(n)]
    return F.filter(F.array(*starts), lambda st: st + F.lit(s_us) > us)


def event_time_windows(items: DataFrame, size="5 s", delay="3 s", key: str = "ip") -> DataFrame:
    """Per key and tumbling window, the kept rows' times in ascending order.

    A row is late, and dropped, when its window ends at or before the
    watermark it sees (largest earlier-arrived ts minus ``delay``).
    """
    s = items.select(key, "ts", "seq").where(F.col("ts").isNotNull())
    s = max_before(s, "seq", "ts", "_seen")
    wstart = window_start("ts", size)
    wend = F.timestamp_micros(F.unix_micros(wstart) + F.lit(duration_us(size)))
    wm = F.timestamp_micros(F.unix_micros("_seen") - F.lit(duration_us(delay)))
    s = s.select(key, "ts", wstart.alias("window_start"), wend.alias("window_end"), wm.alias("_wm"))
    kept = s.where(F.col("_wm").isNull() | (F.col("window_end") > F.col("_wm")))
    return kept.groupBy(key, "window_start", "window_end").agg(
        F.array_sort(F.collect_list("ts")).alias("timestamps"))


def latest_log_per_window(logs: DataFrame, size="10 s", slide="5 s", delay="10 s") -> DataFrame:
    """Last log line by (ts, seq) of each unkeyed sliding window; late rows dropped."""
    s = logs.where(F.col("ts").isNotNull()).select("seq", "ts", "hostname", "level", "message")
    s = max_before(s, "seq", "ts", "_seen")
    s = s.withColumn("_start", F.explode(_window_starts(F.col("ts"), size, slide)))
    end_us = F.col("_start") + F.lit(duration_us(size))
    wm_us = F.unix_micros("_seen") - F.lit(duration_us(delay))
    kept = s.where(F.col("_seen").isNull() | (end_us > wm_us))
    g = kept.groupBy("_start").agg(
        F.max_by(F.struct("seq", "ts", "hostname", "level", "message"), F.struct("ts", "seq")).alias("r"))
    return g.select(F.timestamp_micros("_start").alias("window_start"), "r.seq", "r.ts", "r.hostname",
                    "r.level", "r.message")


def sliding_totals(logs: DataFrame, size="1 hour", slide="10 minutes", keys=("device", "level")) -> DataFrame:
    """Rows per sliding window and key (device kind and level by default)."""
    s = logs.where(F.col("ts").isNotNull()).select(*keys, F.explode(
        _window_starts(F.col("ts"), size, slide)).alias("_start"))
    g = s.groupBy("_start", *keys).agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.timestamp_micros("_start").alias("window_start"),
                    F.timestamp_micros(F.col("_start") + F.lit(duration_us(size))).alias("window_end"),
                    *keys, "n")


TOKEN_SPLIT = "[^a-z0-9_]+"


def tokens(text) -> F.Column:
    """Lower-cased maximal runs of ASCII letters, digits and underscore."""
    return F.filter(F.split(F.lower(text), TOKEN_SPLIT), lambda t: t != "")


def token_counts(logs: DataFrame, column: str = "message") -> DataFrame:
    """Occurrences of each word token over all messages."""
    return (logs.select(F.explode(tokens(F.col(column))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def running_count(df: DataFrame, key: str, order: list[str], chunk_col: str, out: str) -> DataFrame:
    """``out`` = 1-based count of rows with the same key up to this one in ``order``.

    Distributed prefix: row numbers within (key, chunk) plus the counts of the
    key's earlier chunks, so a hot key is spread over its chunks.
    """
    local = F.row_number().over(Window.partitionBy(key, chunk_col).orderBy(*order))
    d = df.withColumn("_local", local)
    per = d.groupBy(key, chunk_col).agg(F.count(F.lit(1)).alias("_cnt"))
    before = F.coalesce(F.sum("_cnt").over(Window.partitionBy(key).orderBy(chunk_col)
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per = per.select(key, chunk_col, before.alias("_before"))
    return d.join(per, [key, chunk_col], "inner").withColumn(
        out, (F.col("_before") + F.col("_local")).cast("bigint")).drop("_local", "_before")


def running_token_counts(logs: DataFrame, limit: int = 5, control: DataFrame | None = None,
                         column: str = "message", chunk: int = 1 << 16) -> DataFrame:
    """Running count per token in (seq, position) order, skipping long tokens.

    ``pos`` counts every token of the message, skipped ones included.
    ``control`` (``seq``, ``limit``) changes the limit for rows at or after
    ``seq``; without it ``limit`` holds throughout.
    """
    t = logs.select("seq", F.posexplode(tokens(F.col(column))).alias("_p", "token"))
    t = t.withColumn("pos", (F.col("_p") + 1).cast("int")).drop("_p")
    if control is None:
        t = t.where(F.length("token") <= limit)
    else:
        c = control.select(F.col("seq").alias("_from"), F.col("limit").alias("_limit"))
        c = c.withColumn("_to", F.lead("_from").over(Window.orderBy("_from")))
        t = t.join(F.broadcast(c), (F.col("seq") >= F.col("_from"))
                   & (F.col("_to").isNull() | (F.col("seq") < F.col("_to"))), "left")
        t = t.where(F.length("token") <= F.coalesce(F.col("_limit"), F.lit(limit))).drop("_from", "_to", "_limit")
    t = t.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
    r = running_count(t, "token", ["seq", "pos"], "_chunk", "running_n")
    return r.select("seq", "pos", "token", "running_n")
