"""Sequence patterns over ordered alerts and logs.

* :func:`alert_bursts` - n successive alerts within a bound, non-overlapping.
* :func:`alert_escalations` - adjacent levels 1, 2, 3, 4 then another 4.
* :func:`repeated_failures` - every nth failure within a bound (overlapping).
* :func:`alert_runs` - run length of same-level alerts within a bound.

Most are window functions over ``(key) ORDER BY ts, seq``.  The burst scan
is the only one whose result depends on earlier matches; it runs as a
finite-state scan in bounded chunks (see :func:`alert_bursts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import duration_us
from vigil.session import checkpoint_dir
from vigil.operators.sequences import attach_offset, count_ahead, next_position, positions, time_bucket

BURST_COLUMNS = ["host", "metric", "instance", "ts", "seq", "level", "value", "asset_id", "last_ts"]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the cluster's checkpoint folder.

    The keyed scans read their input several times (positions, offsets,
    chunk scans); checkpointing it once keeps the upstream plan from being
    recomputed for every use.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _span_us(a, b):
    return F.unix_micros(b) - F.unix_micros(a)


def alert_bursts(alerts: DataFrame, n: int = 3, within="10 s", chunk_rows: int = 2048,
                 bucket="1 hour") -> DataFrame:
    """Per (host, metric): n successive alerts spanning less than ``within``.

    Scanning alerts in (ts, seq) order from the first: at position i, when
    alerts i..i+n-1 exist and span less than ``within``, alert i is emitted
    and the scan resumes at i+n; otherwise at i+1.  ``last_ts`` is the time
    of alert i+n-1.

    Positions come from :func:`positions` (rows spread over ``bucket`` time
    buckets) and the time of alert i+n-1 from an equi-join on position, so
    no key is processed by a single task.  The greedy skip is a finite-state scan whose only carried state is how far
    the last match reaches past a position (0..n-1).  Each key's sequence is
    cut into chunks of ``chunk_rows`` positions; every chunk is scanned once
    per possible entry state with an ``aggregate`` over its sorted rows, and
    the chunk exit states are then chained per key over the small table of
    chunk transitions.  No group holds more than one chunk of alerts, and
    everything runs in the JVM.
    """
    key = ["host", "metric"]
    span = duration_us(within)
    a = cut_lineage(alerts.select(*BURST_COLUMNS[:-1]).withColumn("_b", time_bucket("ts", bucket)))
    a = positions(a, key, ["ts", "seq"], "_b")
    a = attach_offset(a, key, n - 1, ["ts"], "_end_").withColumnRenamed("_end_ts", "last_ts")
    a = a.withColumn("cand", F.col("last_ts").isNotNull() & (_span_us(F.col("ts"), F.col("last_ts")) < span))
    a = a.withColumn("chunk", (F.col("pos") / F.lit(chunk_rows)).cast("long"))
    row = F.struct("pos", "cand", *BURST_COLUMNS[2:])
    per = a.groupBy(*key, "chunk").agg(F.array_sort(F.collect_list(row)).alias("_rows"),
                                       F.min("pos").alias("_base"), F.count(F.lit(1)).alias("_size"))
    empty = F.array().cast(f"array<{per.schema['_rows'].dataType.elementType.simpleString()}>")

    def scan(entry: int):
        def step(acc, x):
            at_next = x["pos"] == acc["next"]
            take = F.struct((acc["next"] + n).alias("next"), F.concat(acc["picks"], F.array(x)).alias("picks"))
            skip = F.struct((acc["next"] + 1).alias("next"), acc["picks"].alias("picks"))
            return F.when(at_next & x["cand"], take).when(at_next, skip).otherwise(acc)
        init = F.struct((F.col("_base") + entry).alias("next"), empty.alias("picks"))
        return F.aggregate("_rows", init, step)

    scans = per.select(*key, "chunk", "_base", "_size", *[scan(e).alias(f"_s{e}") for e in range(n)])
    scans = scans.select(
        *key, "chunk",
        F.array(*[(F.col(f"_s{e}.next") - F.col("_base") - F.col("_size")).cast("int") for e in range(n)])
        .alias("_exit"),
        F.array(*[F.col(f"_s{e}.picks") for e in range(n)]).alias("_picks"))
    # Chain the chunks of each key: entry(c + 1) = exit of chunk c entered at entry(c).
    trans = scans.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("chunk", "_exit"))).alias("_t"))
    chained = F.aggregate(
        "_t",
        F.struct(F.lit(0).alias("state"), F.array().cast("array<int>").alias("entries")),
        lambda acc, t: F.struct(F.element_at(t["_exit"], acc["state"] + 1).alias("state"),
                                F.concat(acc["entries"], F.array(acc["state"])).alias("entries")))
    entries = trans.select(*key, F.posexplode(chained["entries"]).alias("chunk", "entry"))
    entries = entries.withColumn("chunk", F.col("chunk").cast("long"))
    picked = scans.join(entries, [*key, "chunk"], "inner").select(
        *key, F.explode(F.element_at("_picks", F.col("entry") + 1)).alias("p"))
    return picked.select(*key, *[F.col(f"p.{c}").alias(c) for c in BURST_COLUMNS[2:]])


ESCALATION_COLUMNS = ["host", "metric", "instance", "ts", "seq", "level", "value", "asset_id", "first_ts"]


def alert_escalations(alerts: DataFrame, within="20 s", bucket="1 hour") -> DataFrame:
    """Per (host, metric): adjacent levels 1, 2, 3, 4, then the next level-4
    alert, all within ``within``; the final alert is emitted with ``first_ts``.

    Candidates are taken by first alert; one is kept only when it starts
    after the final alert of the last kept one.  A candidate can only overlap
    its neighbours (its final alert is the first level 4 after its own 4),
    so in every chain of overlapping candidates the 1st, 3rd, ... are kept.

    Positions, the levels of the next three alerts and the next level-4
    alert are computed over (key, time bucket) partitions and equi-joins on
    position, so a hot key is spread over many tasks; only the candidates,
    a small subset, are ordered per key to resolve overlaps.
    """
    key = ["host", "metric"]
    span = duration_us(within)
    a = cut_lineage(alerts.select(*ESCALATION_COLUMNS[:-1]).withColumn("_b", time_bucket("ts", bucket)))
    a = positions(a, key, ["ts", "seq"], "_b")
    ahead = a.select(*key, "level", F.explode(F.array(*[
        F.struct((F.col("pos") - F.lit(k)).alias("p"), F.lit(k).alias("k")) for k in (1, 2, 3)])).alias("x"))
    ahead = ahead.groupBy(*key, F.col("x.p").alias("pos")).agg(
        *[F.max(F.when(F.col("x.k") == k, F.col("level"))).alias(f"_l{k}") for k in (1, 2, 3)])
    starts = (a.where(F.col("level") == 1).join(ahead, [*key, "pos"], "inner")
              .where((F.col("_l1") == 2) & (F.col("_l2") == 3) & (F.col("_l3") == 4)))
    nxt = next_position(a, key, F.col("level") == 4, "_b", "_next4").select(
        *key, (F.col("pos") - F.lit(3)).alias("pos"), "_next4")
    starts = starts.join(nxt, [*key, "pos"], "inner").where(F.col("_next4").isNotNull())
    final = a.select(*key, F.col("pos").alias("_next4"),
                     F.struct("pos", "instance", "ts", "seq", "level", "value", "asset_id").alias("final"))
    c = starts.join(final, [*key, "_next4"], "inner").where(_span_us(F.col("ts"), F.col("final.ts")) < span)
    wc = Window.partitionBy(*key).orderBy("pos")
    prev_final = F.lag("final.pos").over(wc)
    c = c.withColumn("_new", F.when(prev_final.isNull() | (F.col("pos") > prev_final), 1).otherwise(0))
    c = c.withColumn("_chain", F.sum("_new").over(wc.rowsBetween(Window.unboundedPreceding, 0)))
    c = c.withColumn("_k", F.row_number().over(Window.partitionBy(*key, "_chain").orderBy("pos")))
    kept = c.where(F.col("_k") % 2 == 1)
    return kept.select("host", "metric", F.col("final.instance").alias("instance"),
                       F.col("final.ts").alias("ts"), F.col("final.seq").alias("seq"),
                       F.col("final.level").alias("level"), F.col("final.value").alias("value"),
                       F.col("final.asset_id").alias("asset_id"), F.col("ts").alias("first_ts"))


def repeated_failures(logs: DataFrame, n: int = 3, within="30 s", word: str = "fail",
                      bucket="1 hour") -> DataFrame:
    """Per hostname, every nth failure within ``within`` of the n-1 before it.

    Failures are logs with a time whose message contains ``word`` in any
    letter case.  Matches may share rows.  Positions are spread over time
    buckets and the failure n-1 back is found by an equi-join on position.
    """
    f = logs.where(F.col("ts").isNotNull() & F.lower(F.col("message")).contains(word.lower()))
    f = cut_lineage(f.select("hostname", "seq", "ts", "message").withColumn("_b", time_bucket("ts", bucket)))
    f = positions(f, ["hostname"], ["ts", "seq"], "_b")
    f = attach_offset(f, ["hostname"], -(n - 1), ["ts"], "_first_").withColumnRenamed("_first_ts", "first_ts")
    return f.where(F.col("first_ts").isNotNull()
                   & (_span_us(F.col("first_ts"), F.col("ts")) < duration_us(within))).select(
        "hostname", "seq", "ts", "first_ts", "message")


def alert_runs(alerts: DataFrame, level: int = 1, within="3 s") -> DataFrame:
    """Per host, for each alert of ``level``: alerts of that level in [ts, ts + within).

    A range count inside (host, time bucket) partitions, each bucket carrying
    the reachable start of the next one.
    """
    a = cut_lineage(alerts.where(F.col("level") == level).select("host", "seq", "ts", "metric"))
    return count_ahead(a, ["host"], duration_us(within), "run_length", duration_us("1 hour")).select(
        "host", "seq", "ts", "metric", "run_length")
