"""Projections, filters and routing over samples and logs.

All row-local: no shuffle, one code-generated stage after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vigil.functions import catalog as C


def route_by_family(samples: DataFrame, kinds=None) -> DataFrame:
    """Label samples with their device kind; drop unknown families.

    ``kinds`` selects some of windows, linux, h3c, huawei, zte, dpi
    (default all).  The union of single-kind results equals the all-kinds
    result, because each family has exactly one kind.
    """
    mapping = F.create_map(*[F.lit(x) for kv in C.FAMILY_KINDS.items() for x in kv])
    kinds = list(C.FAMILY_KINDS.values()) if kinds is None else (
        [kinds] if isinstance(kinds, str) else list(kinds))
    families = [f for f, k in C.FAMILY_KINDS.items() if k in kinds]
    return (samples.where(F.col("family").isin(families))
            .withColumn("device_kind", F.element_at(mapping, F.col("family"))))


def split_numeric_text(samples: DataFrame) -> DataFrame:
    """Mark samples numeric (value reads as a finite number) or text."""
    return samples.withColumn("is_numeric", F.col("value").isNotNull())


def convert_units(samples: DataFrame, divisors: dict | None = None,
                  idle_as_busy: bool = False) -> DataFrame:
    """Display units per metric: ``value / divisor`` from the catalog.

    Metrics not in the catalog pass unchanged; NULL stays NULL.  With
    ``idle_as_busy`` (the older catalog) idle CPU is shown as ``100 - value``.
    """
    divisors = C.UNIT_DIVISORS if divisors is None else divisors
    v = F.col("value")
    expr = None
    for code, div in divisors.items():
        expr = (F.when(F.col("metric") == code, v / F.lit(div)) if expr is None
                else expr.when(F.col("metric") == code, v / F.lit(div)))
    if idle_as_busy:
        expr = expr.when(F.col("metric") == C.IDLE_CPU, F.lit(100.0) - v)
    return samples.withColumn("value", expr.otherwise(v))


def select_device_metrics(samples: DataFrame, allow: dict | None = None) -> DataFrame:
    """Keep allow-listed numeric metrics of H3C, ZTE and DPI devices."""
    allow = C.DEVICE_ALLOW if allow is None else allow
    keys = [f"{fam}_{tail}" for fam, tails in allow.items() for tail in tails]
    tail = F.concat_ws("_", F.col("family"), F.substring_index(F.col("metric"), "_", -3))
    return samples.where(F.col("value").isNotNull() & tail.isin(keys))


def named_port_rates(samples: DataFrame, codes=None) -> DataFrame:
    """Re-key ZTE port rates by port name.

    The instance is dot-separated decimal character codes (1-127); the port
    is the decoded text with '/' replaced by '.': ``103.101.49.47.50`` is
    ``ge1.2``.  Instances with a non-numeric part or a code out of range are
    dropped.
    """
    codes = C.ZTE_PORT_RATES if codes is None else codes
    parts = F.split(F.col("instance"), r"\.")
    nums = F.transform(parts, lambda p: F.when(p.rlike("^[0-9]+$"), p.try_cast("int")))
    valid = F.forall(nums, lambda n: n.isNotNull() & (n >= 1) & (n <= 127))
    name = F.array_join(F.transform(nums, lambda n: F.char(n)), "")
    return (samples.where(F.col("metric").isin(codes) & F.col("value").isNotNull()
                          & F.col("instance").isNotNull())
            .where(valid)
            .withColumn("instance", F.translate(name, "/", ".")))


_UPTIME = r"^(?:([0-9]+) days?, )?([0-9]+):([0-9]{2}):([0-9]{2})$"


def host_uptime(samples: DataFrame, code: str = C.LINUX_UPTIME) -> DataFrame:
    """Uptime table from text like '3 days, 4:05:06': days and hours."""
    t = F.trim(F.col("raw_value"))
    days = F.regexp_extract(t, _UPTIME, 1)
    return (samples.where((F.col("metric") == code) & t.rlike(_UPTIME))
            .select("seq", "host", "ts",
                    F.when(days == "", F.lit(0)).otherwise(days.try_cast("bigint")).cast("bigint").alias("days"),
                    F.regexp_extract(t, _UPTIME, 2).try_cast("int").alias("hours")))


def level_rank(level) -> "F.Column":
    """Rank of a log level name (0 = info); unknown names rank with info."""
    names = F.array(*[F.lit(x) for x in C.LOG_LEVELS])
    pos = F.array_position(names, F.lower(F.trim(level)))
    return F.greatest(pos - 1, F.lit(0)).cast("int")


def filter_log_severity(logs: DataFrame, min_level: str = "warning") -> DataFrame:
    """Keep logs whose level ranks at or above ``min_level``."""
    floor = C.LOG_LEVELS.index(min_level.strip().lower()) if min_level.strip().lower() in C.LOG_LEVELS else 0
    return logs.where(F.coalesce(level_rank(F.col("level")), F.lit(0)) >= F.lit(floor))


def filter_by_tag(events: DataFrame, key: str, denied=None, tags: str = "tags") -> DataFrame:
    """Drop events without tag ``key`` or whose value for it is denied.

    ``denied`` is a list of values, or a one-column DataFrame of values that
    is joined (left anti) so that it may be large.
    """
    if isinstance(events.schema[tags].dataType, ArrayType):  # (key, value) pairs; the first of a key counts
        values = F.transform(F.filter(F.col(tags), lambda t: t["key"] == key), lambda t: t["value"])
        v = F.try_element_at(values, F.lit(1))
    else:
        v = F.try_element_at(F.col(tags), F.lit(key))
    has = events.where(v.isNotNull())
    if denied is None:
        return has
    if isinstance(denied, DataFrame):
        d = denied.select(F.col(denied.columns[0]).alias("_denied")).distinct()
        return (has.withColumn("_v", v)
                .join(d, F.col("_v") == F.col("_denied"), "left_anti").drop("_v"))
    return has.where(~v.isin(list(denied)))
