"""Shapes of the stored tables: time-series points, alarm records, labels,
text readings, port registry, raw archive and search documents.

These build the rows; :mod:`vigil.plans.stores` writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import catalog as C
from vigil.functions.columns import shortest_text
from vigil.operators import patterns

# Families whose series name puts the instance after the host, and that carry a type tag.
_TYPED_FAMILIES = [C.H3C, C.ZTE, C.DPI]


def series_points(samples: DataFrame) -> DataFrame:
    """Numeric samples -> points named and tagged by device family.

    Value rounded half-even to 2 places.  Series: metric-host-instance for
    H3C, ZTE and DPI; metric-instance-host for Windows with an instance;
    otherwise metric-host (a NULL instance is skipped).  Tags: host always;
    type = family for those four families; lastcode = instance for Windows.
    """
    fam, inst = F.col("family"), F.col("instance")
    win_inst = (fam == C.WINDOWS) & inst.isNotNull()
    series = (F.when(fam.isin(_TYPED_FAMILIES), F.concat_ws("-", "metric", "host", "instance"))
              .when(win_inst, F.concat_ws("-", "metric", "instance", "host"))
              .otherwise(F.concat_ws("-", "metric", "host")))
    tags = F.map_filter(
        F.create_map(F.lit("host"), F.col("host"),
                     F.lit("type"), F.when(fam.isin(_TYPED_FAMILIES + [C.WINDOWS]), fam),
                     F.lit("lastcode"), F.when(win_inst, inst)),
        lambda k, v: v.isNotNull())
    return samples.where(F.col("value").isNotNull()).select(
        series.alias("series"), "ts", F.bround("value", 2).alias("value"), tags.alias("tags"), "seq")


def oid_points(items: DataFrame) -> DataFrame:
    """Numeric polled items -> points 'ip_name' tagged with host, oid and name."""
    oid = F.trim(F.col("oid"))
    tags = F.map_filter(F.create_map(
        F.lit("host"), F.trim("host"),
        F.lit("oid"), F.when(oid == "", F.lit("no-oid")).otherwise(oid),
        F.lit("name"), F.trim("name")), lambda k, v: v.isNotNull())
    return items.where(F.col("value").isNotNull()).select(
        F.concat(F.col("ip"), F.lit("_"), F.trim("name")).alias("series"), "ts", "value",
        tags.alias("tags"), "seq")


def alert_code(*cols) -> F.Column:
    """Stable record code of an alert: a hash of its identifying columns."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def alarm_records(alerts: DataFrame, keep=()) -> DataFrame:
    """Graded alerts -> alarm table records with description and rule text.

    ``keep`` names extra alert columns to carry in front.
    """
    a = alerts.withColumn("_us", F.unix_micros("ts"))
    return a.select(
        *keep, "host", "metric", "instance", "ts",
        alert_code("host", "metric", "instance", "_us", "level").alias("code"),
        F.col("name_local").alias("name"),
        "asset_id",
        F.col("indicator_id").alias("indice_id"),
        F.col("value").alias("indice_val"),
        F.col("level").alias("level_id"),
        F.concat(F.col("asset_code"), F.lit("("), F.col("asset_name"), F.lit(")的"),
                 F.col("name_local"), F.lit("是"), F.col("raw_value")).alias("description"),
        F.concat(F.col("name_local"), F.lit("是"), F.col("raw_value"), F.lit(",而阈值是:"),
                 shortest_text(F.col("threshold"))).alias("rule"),
        F.col("ts").alias("time_occur"),
    )


def condensed_alarms(alerts: DataFrame, burst_n: int = 3, burst_within="10 s",
                     escalation_within="20 s") -> DataFrame:
    """Alarm records of alerts chosen by bursts and by escalations, with ``pattern``."""
    key = ["host", "metric", "instance", "ts", "seq", "level"]
    alerts = patterns.cut_lineage(alerts)
    b = patterns.alert_bursts(alerts, burst_n, burst_within).select(*key).withColumn("pattern", F.lit("burst"))
    e = patterns.alert_escalations(alerts, escalation_within).select(*key).withColumn(
        "pattern", F.lit("escalation"))
    chosen = b.unionByName(e).select(*[F.col(k).alias(f"_c_{k}") for k in key], "pattern")
    cond = F.lit(True)
    for k in key:
        cond = cond & alerts[k].eqNullSafe(chosen[f"_c_{k}"])
    recs = alarm_records(alerts.join(chosen, cond, "inner"), keep=["pattern"])
    return recs.dropDuplicates(["pattern", "host", "metric", "instance", "ts", "level_id"])


def disk_labels(samples: DataFrame, code: str = C.WIN_VOLUME_LABEL) -> DataFrame:
    """Latest label of each Windows volume, exactly as sent."""
    s = samples.where((F.col("metric") == code) & F.col("instance").isNotNull())
    order = F.struct("ts", "seq")
    return s.groupBy("host", "instance").agg(
        F.max_by("raw_value", order).alias("label"), F.max_by("ts", order).alias("ts"))


def text_metrics(items: DataFrame) -> DataFrame:
    """Non-numeric polled readings under 'ip:oid:clock'; the largest offset wins."""
    t = items.where(F.col("value").isNull())
    key = F.concat_ws(":", F.col("ip"), F.col("oid"), F.unix_seconds("ts").cast("string"))
    return t.groupBy(key.alias("row_key")).agg(F.max_by("raw_value", "seq").alias("value"))


def port_registry(samples: DataFrame, markers=None) -> DataFrame:
    """Distinct (host, port) seen on the port marker metrics."""
    markers = C.PORT_MARKERS if markers is None else markers
    return (samples.where(F.col("metric").isin(markers) & F.col("instance").isNotNull())
            .select("host", F.col("instance").alias("port")).distinct())


def archive_raw(raw: DataFrame) -> DataFrame:
    """Every raw message keyed by its source offset, malformed ones included."""
    return raw.dropDuplicates(["seq"]).select(
        F.col("seq").cast("string").alias("row_key"), F.col("payload").alias("value"), "received_at")


def scan_keyed_store(store: DataFrame, prefix: str) -> DataFrame:
    """Entries of a keyed store whose value starts with ``prefix``."""
    return store.where(F.col("value").startswith(prefix)).select("row_key", "value")


def search_documents(logs: DataFrame, index: str = "device-log") -> DataFrame:
    """One JSON document per log; NULL fields are omitted."""
    doc = F.to_json(F.struct(F.col("raw_time").alias("time"), "device", "level", "hostname",
                             "message", "cause"))
    return logs.select(F.lit(index).alias("index"), F.col("seq").cast("string").alias("id"),
                       doc.alias("json"))
