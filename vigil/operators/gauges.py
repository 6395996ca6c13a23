"""Derived gauges over epoch-aligned tumbling windows.

Every derivation is one ``groupBy(host, window)`` with conditional
``max_by`` aggregates that pick the latest operand by (ts, seq): partial
aggregation runs map-side, so a shuffle moves one small row per host,
window and task instead of the samples.  Interface-level derivations add a
second, equally small, group by host and window.

Derived rows are ``(host, window_start, metric, value, ts, seq)``, stamped
with the latest contributing sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import catalog as C
from vigil.functions.columns import latest, window_start

GAUGE_COLUMNS = ["host", "window_start", "metric", "value", "ts", "seq"]


def _windowed(samples: DataFrame, size, family: str | None = None, metrics=None) -> DataFrame:
    s = samples.where(F.col("value").isNotNull())
    if family is not None:
        s = s.where(F.col("family") == family)
    if metrics is not None:
        s = s.where(F.col("metric").isin(list(metrics)))
    return s.withColumn("window_start", window_start("ts", size))


def _pick(code: str) -> Column:
    """Latest (value, ts, seq) of one metric code in the group."""
    return latest(F.struct("value", "ts", "seq"), when=F.col("metric") == code)


def _latest_stamp(*structs: Column) -> Column:
    """(ts, seq) of the latest of several picked structs."""
    stamps = [F.struct(s["ts"].alias("ts"), s["seq"].alias("seq")) for s in structs]
    return stamps[0] if len(stamps) == 1 else F.greatest(*stamps)


def _rows(items: list[tuple[str, Column]]) -> Column:
    """Array of (metric, value) structs, exploded into one row each."""
    return F.array(*[F.struct(F.lit(code).alias("metric"), v.cast("double").alias("value"))
                     for code, v in items])


def memory_usage(samples: DataFrame, size="2 s") -> DataFrame:
    """Linux memory per host and window: seven rows when all four operands exist.

    total, available, buffers and cached in MB (value / 1024) and used =
    (total - available - buffers - cached) / 1024, rounded half-even to 4
    places; used % and free % unrounded, NULL when total is 0.
    """
    codes = [C.MEM_TOTAL, C.MEM_AVAILABLE, C.MEM_BUFFERS, C.MEM_CACHED]
    g = _windowed(samples, size, C.LINUX, codes).groupBy("host", "window_start").agg(
        *[_pick(c).alias(f"o{i}") for i, c in enumerate(codes)])
    g = g.where(F.col("o0").isNotNull() & F.col("o1").isNotNull() & F.col("o2").isNotNull()
                & F.col("o3").isNotNull())
    tot, av, buf, cac = (F.col(f"o{i}.value") for i in range(4))
    used = tot - av - buf - cac
    pct = F.when(tot != 0, used / tot * 100)
    items = [(C.MEM_TOTAL, F.bround(tot / 1024, 4)), (C.MEM_AVAILABLE, F.bround(av / 1024, 4)),
             (C.MEM_BUFFERS, F.bround(buf / 1024, 4)), (C.MEM_CACHED, F.bround(cac / 1024, 4)),
             (C.MEM_USED, F.bround(used / 1024, 4)), (C.MEM_USED_PCT, pct),
             (C.MEM_FREE_PCT, F.lit(100.0) - pct)]
    stamp = _latest_stamp(*(F.col(f"o{i}") for i in range(4)))
    return g.select("host", "window_start", stamp.alias("_st"), F.inline(_rows(items))).select(
        "host", "window_start", "metric", "value", "_st.ts", "_st.seq")


def swap_usage(samples: DataFrame, size="2 s") -> DataFrame:
    """Linux swap per host and window: total, used, free in MB and used %, to 4 places."""
    g = _windowed(samples, size, C.LINUX, [C.SWAP_TOTAL, C.SWAP_USED]).groupBy(
        "host", "window_start").agg(_pick(C.SWAP_TOTAL).alias("t"), _pick(C.SWAP_USED).alias("u"))
    g = g.where(F.col("t").isNotNull() & F.col("u").isNotNull())
    tot, used = F.col("t.value"), F.col("u.value")
    items = [(C.SWAP_TOTAL, F.bround(tot / 1024, 4)), (C.SWAP_USED, F.bround(used / 1024, 4)),
             (C.SWAP_FREE, F.bround((tot - used) / 1024, 4)),
             (C.SWAP_USED_PCT, F.bround(F.when(tot != 0, used / tot * 100), 4))]
    return g.select("host", "window_start", _latest_stamp(F.col("t"), F.col("u")).alias("_st"),
                    F.inline(_rows(items))).select("host", "window_start", "metric", "value",
                                                    "_st.ts", "_st.seq")


def _interface_sums(samples: DataFrame, size, family: str, count_code: str,
                    outputs: dict[str, tuple[list[str], float]], emit_count: bool) -> DataFrame:
    """Sums over interfaces once exactly ``count`` interfaces have all inputs.

    Stage 1: latest of every input code per (host, window, interface).
    Stage 2: per (host, window), the latest interface count, and per output
    the number of complete interfaces, their sum and latest stamp.
    """
    inputs = sorted({c for codes, _ in outputs.values() for c in codes})
    s = _windowed(samples, size, family, inputs + [count_code])
    cnt = (s.where(F.col("metric") == count_code).groupBy("host", "window_start")
           .agg(latest(F.struct("value", "ts", "seq")).alias("c")))
    per_if = (s.where(F.col("metric").isin(inputs))
              .groupBy("host", "window_start", "instance")
              .agg(*[_pick(c).alias(f"i{n}") for n, c in enumerate(inputs)]))
    idx = {c: n for n, c in enumerate(inputs)}
    aggs, names = [], []
    for k, (out, (codes, div)) in enumerate(outputs.items()):
        picks = [F.col(f"i{idx[c]}") for c in codes]
        complete = F.lit(True)
        for p in picks:
            complete = complete & p.isNotNull()
        total = picks[0]["value"]
        for p in picks[1:]:
            total = total + p["value"]
        stamp = _latest_stamp(*picks)
        aggs += [F.count_if(complete).alias(f"n{k}"),
                 F.sum(F.when(complete, total)).alias(f"s{k}"),
                 F.max(F.when(complete, stamp)).alias(f"st{k}")]
        names.append((out, div))
    g = per_if.groupBy("host", "window_start").agg(*aggs).join(cnt, ["host", "window_start"], "inner")
    c = F.col("c.value")
    ok = [(c > 0) & (F.col(f"n{k}") == c) for k in range(len(names))]
    items = [F.when(ok[k], F.struct(F.lit(out).alias("metric"), (F.col(f"s{k}") / F.lit(div)).alias("value"),
                                     F.col(f"st{k}").alias("st")))
             for k, (out, div) in enumerate(names)]
    arr = F.filter(F.array(*items), lambda x: x.isNotNull())
    if emit_count:
        any_sum = F.size(arr) > 0
        own = F.struct(F.col("c.ts").alias("ts"), F.col("c.seq").alias("seq"))
        count_row = F.when(any_sum, F.struct(F.lit(count_code).alias("metric"), c.alias("value"),
                                             own.alias("st")))
        arr = F.filter(F.concat(arr, F.array(count_row)), lambda x: x.isNotNull())
    return g.select("host", "window_start", F.inline(arr)).select(
        "host", "window_start", "metric", "value", "st.ts", "st.seq")


def linux_network_totals(samples: DataFrame, size="2 s") -> DataFrame:
    """Linux network sums over interfaces, once all interfaces have reported."""
    return _interface_sums(samples, size, C.LINUX, C.LINUX_IF_COUNT, C.LINUX_NET_SUMS, emit_count=False)


def windows_network_totals(samples: DataFrame, size="2 s") -> DataFrame:
    """Windows interface count and six network sums, once all interfaces reported."""
    outputs = {code: ([code], div) for code, div in C.WIN_NET_SUMS.items()}
    return _interface_sums(samples, size, C.WINDOWS, C.WIN_IF_COUNT, outputs, emit_count=True)


def cpu_average(samples: DataFrame, size="2 s", code: str = C.WIN_CPU) -> DataFrame:
    """Mean CPU load over a host's cores (latest per core) per window."""
    s = _windowed(samples, size, metrics=[code])
    per_core = s.groupBy("host", "window_start", "instance").agg(
        latest(F.struct("value", "ts", "seq")).alias("p"))
    return per_core.groupBy("host", "window_start").agg(
        F.avg("p.value").alias("value"),
        F.max(F.struct(F.col("p.ts").alias("ts"), F.col("p.seq").alias("seq"))).alias("st")).select(
        "host", "window_start", F.lit(code).alias("metric"), "value", "st.ts", "st.seq")


def volume_usage(samples: DataFrame, bucket="1 day") -> DataFrame:
    """Usage fraction of each Windows volume per used-blocks sample.

    Block size and block count are the latest of the volume at or before the
    sample by (ts, seq) - an as-of lookup: a running ``last(ignorenulls)``
    inside (volume, time bucket) partitions, falling back to the volume's
    earlier buckets, so one long-lived volume is not one task.
    """
    from vigil.operators.sequences import last_at_or_before, time_bucket
    s = samples.where((F.col("family") == C.WINDOWS) & F.col("value").isNotNull()
                      & F.col("instance").isNotNull()
                      & F.col("metric").isin(C.WIN_BLOCK_SIZE, C.WIN_BLOCKS, C.WIN_BLOCKS_USED))
    s = s.select("host", "instance", "metric", "value", "ts", "seq").withColumn("_b", time_bucket("ts", bucket))
    key = ["host", "instance"]
    s = last_at_or_before(s, key, {"_bs": F.when(F.col("metric") == C.WIN_BLOCK_SIZE, F.col("value")),
                                   "_nb": F.when(F.col("metric") == C.WIN_BLOCKS, F.col("value"))}, "_b")
    s = s.where(
        (F.col("metric") == C.WIN_BLOCKS_USED) & F.col("_bs").isNotNull() & F.col("_nb").isNotNull())
    cap = F.col("_bs") * F.col("_nb")
    used = F.col("value") * F.col("_bs")
    return s.select("host", "instance", F.lit(C.WIN_VOLUME_USAGE).alias("metric"),
                    F.when(cap == 0, F.lit(0.0)).otherwise(used / cap).alias("value"),
                    cap.alias("capacity"), used.alias("used_bytes"), "ts", "seq")


def host_disk_usage(volumes: DataFrame, size="2 s") -> DataFrame:
    """Used bytes over capacity across a host's volumes per window (latest per volume)."""
    v = volumes.withColumn("window_start", window_start("ts", size))
    per_vol = v.groupBy("host", "window_start", "instance").agg(
        latest(F.struct("used_bytes", "capacity", "ts", "seq")).alias("p"))
    g = per_vol.groupBy("host", "window_start").agg(
        F.sum("p.used_bytes").alias("u"), F.sum("p.capacity").alias("c"),
        F.max(F.struct(F.col("p.ts").alias("ts"), F.col("p.seq").alias("seq"))).alias("st"))
    return g.select("host", "window_start", F.lit(C.WIN_HOST_DISK_USAGE).alias("metric"),
                    F.when(F.col("c") == 0, F.lit(0.0)).otherwise(F.col("u") / F.col("c")).alias("value"),
                    "st.ts", "st.seq")


def window_mean(samples: DataFrame, size="2 s") -> DataFrame:
    """Mean of Windows readings that no other derivation consumes, per metric and window."""
    tail = F.substring_index(F.col("metric"), "_", -3)
    s = _windowed(samples, size, C.WINDOWS).where(
        ~(tail.startswith("101_") | tail.startswith("103_") | tail.startswith("104_")))
    return s.groupBy("host", "metric", "window_start").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n"))


def operand_ratio(samples: DataFrame, specs: dict | None = None, size="2 s",
                  sliding: str | None = None) -> DataFrame:
    """Per host, spec and window: b/a, 100*b/a or 1 - b/a of the latest operands.

    ``specs`` maps a name to (code a, code b, form).  With ``sliding`` the
    windows of ``size`` start every ``sliding`` and a sample counts in each
    window containing it.
    """
    specs = C.OPERAND_SPECS if specs is None else specs
    codes = sorted({c for a, b, _ in specs.values() for c in (a, b)})
    s = samples.where(F.col("value").isNotNull() & F.col("metric").isin(codes))
    if sliding is None:
        s = s.withColumn("window_start", window_start("ts", size))
    else:
        s = s.withColumn("window_start", F.window("ts", _spark_duration(size), _spark_duration(sliding)).start)
    g = s.groupBy("host", "window_start").agg(*[_pick(c).alias(f"c{i}") for i, c in enumerate(codes)])
    idx = {c: i for i, c in enumerate(codes)}
    rows = []
    for name, (a, b, form) in specs.items():
        pa, pb = F.col(f"c{idx[a]}"), F.col(f"c{idx[b]}")
        av, bv = pa["value"], pb["value"]
        value = {"b/a": bv / av, "100*b/a": F.lit(100.0) * bv / av, "1-b/a": F.lit(1.0) - bv / av}[form]
        rows.append(F.when(pa.isNotNull() & pb.isNotNull(), F.struct(
            F.lit(name).alias("spec"), F.when(av != 0, value).alias("value"),
            _latest_stamp(pa, pb).alias("st"))))
    arr = F.filter(F.array(*rows), lambda x: x.isNotNull())
    return g.select("host", "window_start", F.inline(arr)).select(
        "host", "spec", "window_start", "value", "st.ts", "st.seq")


def _spark_duration(size) -> str:
    from vigil.functions.columns import duration_us
    return f"{duration_us(size)} microseconds"


def packet_loss_ratio(samples: DataFrame, size="2 s", codes=C.PACKET_LOSS,
                      family: str = C.LINUX) -> DataFrame:
    """Per interface and window: drops / (packets a + packets b) of the latest readings."""
    c, a, b = codes
    s = _windowed(samples, size, family, [c, a, b])
    g = s.groupBy("host", "instance", "window_start").agg(
        _pick(c).alias("pc"), _pick(a).alias("pa"), _pick(b).alias("pb"))
    g = g.where(F.col("pc").isNotNull() & F.col("pa").isNotNull() & F.col("pb").isNotNull())
    den = F.col("pa.value") + F.col("pb.value")
    st = _latest_stamp(F.col("pc"), F.col("pa"), F.col("pb"))
    return g.select("host", "instance", "window_start",
                    F.when(den != 0, F.col("pc.value") / den).alias("value"),
                    st["ts"].alias("ts"), st["seq"].alias("seq"))


def load_ratio(items: DataFrame, size="5 s") -> DataFrame:
    """Per ip and window: latest 1-minute load over latest 5-minute load."""
    s = items.where(F.col("value").isNotNull() & F.col("oid").isin(C.OID_LOAD_1, C.OID_LOAD_5))
    s = s.withColumn("window_start", window_start("ts", size))
    def pick(o):
        return latest(F.struct("value", "ts", "seq"), when=F.col("oid") == o)
    g = s.groupBy("ip", "window_start").agg(pick(C.OID_LOAD_1).alias("l1"), pick(C.OID_LOAD_5).alias("l5"))
    g = g.where(F.col("l1").isNotNull() & F.col("l5").isNotNull())
    st = _latest_stamp(F.col("l1"), F.col("l5"))
    return g.select("ip", "window_start",
                    F.when(F.col("l5.value") != 0, F.col("l1.value") / F.col("l5.value")).alias("value"),
                    st["ts"].alias("ts"), st["seq"].alias("seq"))


def first_per_window(items: DataFrame, size="5 s", keys=("ip", "oid")) -> DataFrame:
    """Downsample to the first reading by (ts, seq) per key and window."""
    s = items.where(F.col("value").isNotNull()).withColumn("window_start", window_start("ts", size))
    first = F.min_by(F.struct("host", "name", "item_id", "ts", "seq", "value"), F.struct("ts", "seq"))
    g = s.groupBy(*keys, "window_start").agg(first.alias("f"))
    return g.select(*keys, "window_start", "f.host", "f.name", "f.item_id", "f.ts", "f.seq", "f.value")


def global_window_sum(samples: DataFrame, code: str, size="2 s") -> DataFrame:
    """Unkeyed tumbling sum and count of one metric across all hosts."""
    s = _windowed(samples, size, metrics=[code])
    return s.groupBy("window_start").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
