"""Feed parsers: raw bus messages to typed rows.

Three feeds arrive as text: coded metric messages (JSON with a
``A_B_C_D_E[.instance]`` code), polled item values (JSON) and syslog-style
lines.  Parsing is one ``select`` of built-in expressions per feed; rows that
cannot become samples are kept aside with a reason instead of being lost.

Copies of one source offset (``seq``) are identical, so every per-record
view drops them first.  Samples are additionally made unique by payload
text: a message redelivered under a new offset is one sample, stamped with
its smallest offset.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import finite_double

# Payload fields of a coded metric message (all sent as strings).
CODED_SCHEMA = ("time string, code string, host string, nameCN string, nameEN string, "
                "name_CN string, name_EN string, value string")

# Payload fields of a polled item.
OID_SCHEMA = ("ip string, host string, oid string, name string, english string, "
              "clock string, ns string, id string, value string")

SAMPLE_COLUMNS = ["family", "host", "metric", "instance", "name_local", "name_en",
                  "ts", "seq", "raw_value", "value"]

# Last instant representable as a calendar time (9999-12-31 23:59:59.999).
_MAX_MS = 253402300799999
_TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _message_time(t: Column) -> Column:
    """Epoch milliseconds as digits, or 'yyyy-MM-dd HH:mm:ss' in UTC."""
    ms = t.try_cast("bigint")
    from_ms = F.when(t.rlike("^[0-9]+$") & (ms <= F.lit(_MAX_MS)),
                     F.timestamp_micros(ms * F.lit(1000)))
    from_text = F.when(t.rlike(_TEXT_TIME), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
    return F.coalesce(from_ms, from_text)


def parse_coded(raw: DataFrame, sep: str = "_") -> DataFrame:
    """Parse coded metric messages; keeps every input row, with ``reason``.

    ``reason`` is NULL for a valid sample, else the first rule it breaks:
    'empty', 'invalid_json', 'missing_host', 'missing_code', 'bad_code',
    'bad_time'.  ``sep`` separates the five code parts ('_' in the current
    feed, '|' in the older one).
    """
    parsed = parse_once(raw, "payload", CODED_SCHEMA, "_j")
    j = F.col("_j")
    code = F.trim(j["code"])
    parts = F.transform(F.split(F.substring_index(code, ".", 1), re.escape(sep)), lambda x: F.trim(x))
    df = parsed.select(
        "*",
        code.alias("_code"),
        F.trim(j["host"]).alias("_host"),
        parts.alias("_parts"),
        _message_time(j["time"]).alias("_ts"),
    )
    p = F.col("payload")
    inst = F.when(F.instr(F.col("_code"), ".") > 0,
                  F.trim(F.expr("substring(_code, instr(_code, '.') + 1)")))
    # from_json may keep fields parsed before a syntax error, so validity is tested apart.
    is_object = is_whole_object(p)
    reason = (
        F.when(p.isNull() | (F.trim(p) == ""), "empty")
        .when(~is_object, "invalid_json")
        .when(F.col("_host").isNull() | (F.col("_host") == ""), "missing_host")
        .when(F.col("_code").isNull(), "missing_code")
        .when((F.size("_parts") != 5) | F.exists("_parts", lambda x: x == ""), "bad_code")
        .when(F.col("_ts").isNull(), "bad_time")
    )
    return df.select(
        *raw.columns,
        reason.alias("reason"),
        F.concat_ws("_", F.col("_parts")[0], F.col("_parts")[1]).alias("family"),
        F.col("_host").alias("host"),
        F.array_join("_parts", "_").alias("metric"),
        F.when(~inst.isin("", "000"), inst).alias("instance"),
        F.coalesce(F.col("_j.nameCN"), F.col("_j.name_CN")).alias("name_local"),
        F.coalesce(F.col("_j.nameEN"), F.col("_j.name_EN")).alias("name_en"),
        F.col("_ts").alias("ts"),
        F.col("_j.value").alias("raw_value"),
        finite_double(F.col("_j.value")).alias("value"),
    )


def is_whole_object(text: Column) -> Column:
    """True for text that is one JSON object and nothing after it.

    Spark's readers stop at the end of the first value, so the text is read
    as a member with another behind it.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"text":'), text, F.lit(',"end":0}')))
    return text.rlike(r"^\s*\{") & F.coalesce(keys == F.array(F.lit("text"), F.lit("end")), F.lit(False))


def parse_once(df: DataFrame, column: str, schema: str, alias: str) -> DataFrame:
    """Add the parsed JSON struct of ``column`` as ``alias``, parsed once per row.

    The struct comes out of a one-row generator.  Filters on fields derived
    from it then stay above the generator: they are neither pushed into an
    earlier stage nor re-parse the text once per referenced field.
    """
    return df.select("*", F.inline(F.array(F.struct(F.from_json(F.col(column), schema).alias(alias)))))


def unique_offsets(raw: DataFrame) -> DataFrame:
    """One row per source offset; rows sharing an offset are copies."""
    return raw.dropDuplicates(["seq"])


def ingest_coded_metrics(raw: DataFrame, sep: str = "_") -> DataFrame:
    """Coded metric messages -> typed samples.

    Columns: family, host, metric, instance, name_local, name_en, ts, seq,
    raw_value, value.  ``value`` is the trimmed text as a finite double, NULL
    for text readings.  Rejected messages go to :func:`quarantine_records`.
    """
    return unique_samples(parse_coded(raw.select("payload", "seq"), sep).where(F.col("reason").isNull()), SAMPLE_COLUMNS)


def unique_samples(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct payload text, with its smallest offset.

    All columns but the offset follow from the text, so they are grouping keys:
    filters on them then act before the shuffle, and the text stays behind.
    """
    fields = [c for c in columns if c != "seq"]
    return parsed.groupBy(F.xxhash64("payload").alias("_payload"), *fields).agg(F.min("seq").alias("seq")).select(*columns)


def samples_from_parsed(parsed: DataFrame) -> DataFrame:
    """Samples from rows already parsed per offset (:func:`parse_coded`).

    Same result as :func:`ingest_coded_metrics`: one sample per distinct
    payload text, stamped with its smallest offset; the parsed fields depend
    only on the payload, so the text is not parsed again.
    """
    fields = [c for c in SAMPLE_COLUMNS if c != "seq"]
    g = (parsed.where(F.col("reason").isNull()).groupBy("payload")
         .agg(F.min("seq").alias("seq"), F.min_by(F.struct(*fields), F.col("seq")).alias("_f")))
    return g.select(*[F.col(f"_f.{c}").alias(c) if c != "seq" else F.col("seq") for c in SAMPLE_COLUMNS])


def quarantine_records(raw: DataFrame, sep: str = "_") -> DataFrame:
    """Messages that cannot become samples, one per offset, with a reason."""
    parsed = parse_coded(raw.select("seq", "received_at", "payload"), sep)
    return unique_offsets(parsed.where(F.col("reason").isNotNull()).select("seq", "received_at", "payload", "reason"))


def ingest_quality(raw: DataFrame) -> DataFrame:
    """Received, failed, good (numeric) and bad (text) records per family and in total.

    Counts distinct offsets; a redelivered copy under another offset counts
    again.  The total row has family NULL.
    """
    parsed = parse_coded(unique_offsets(raw.select("seq", "payload")))
    flags = parsed.select(
        F.when(F.col("reason").isNull(), F.col("family")).alias("family"),
        F.col("reason").isNotNull().alias("failed"),
        (F.col("reason").isNull() & F.col("value").isNotNull()).alias("good"),
        (F.col("reason").isNull() & F.col("value").isNull()).alias("bad"),
    )
    agg = flags.rollup("family").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("failed").alias("failed"),
        F.count_if("good").alias("good"),
        F.count_if("bad").alias("bad"),
        F.grouping("family").alias("_g"),
    )
    # rollup's per-family rows exclude failed records (family NULL for them).
    return agg.where((F.col("_g") == 1) | F.col("family").isNotNull()).select(
        "family", "received", "failed", "good", "bad")


def ingest_piped_metrics(raw: DataFrame, sep: str = "|") -> DataFrame:
    """The older feed whose code parts are separated by ``sep``.

    Same parsing, rejection and duplicate rules as coded metrics; the metric
    is the five trimmed parts joined by '_'.  This feed carries no names.
    """
    out = ingest_coded_metrics(raw, sep)
    return out.withColumn("name_local", F.lit(None).cast("string")).withColumn(
        "name_en", F.lit(None).cast("string"))


def ingest_oid_metrics(raw: DataFrame) -> DataFrame:
    """Polled item JSON -> item samples keyed by ip and OID; time in epoch seconds.

    Rejects invalid JSON, a missing or blank ip and a missing clock.  One row
    per distinct payload text with its smallest offset.
    """
    df = parse_once(raw.select("payload", "seq"), "payload", OID_SCHEMA, "j")
    clock = F.col("j.clock").try_cast("bigint")
    ok = (is_whole_object(F.col("payload"))
          & F.trim(F.col("j.ip")).isNotNull() & (F.trim(F.col("j.ip")) != "")
          & clock.isNotNull() & (F.abs(clock) <= F.lit(_MAX_MS // 1000)))
    return unique_samples(df.where(ok).select(
        "payload",
        F.trim(F.col("j.ip")).alias("ip"),
        F.trim(F.col("j.host")).alias("host"),
        F.trim(F.col("j.oid")).alias("oid"),
        F.col("j.name").alias("name"),
        F.col("j.english").alias("name_en"),
        F.col("j.id").try_cast("bigint").alias("item_id"),
        F.timestamp_seconds(clock).alias("ts"),
        F.col("seq"),
        F.col("j.value").alias("raw_value"),
        finite_double(F.col("j.value")).alias("value"),
    ), ["ip", "host", "oid", "name", "name_en", "item_id", "ts", "seq", "raw_value", "value"])


_ISO_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def parse_log_lines(raw: DataFrame, field_sep: str = "$$", cause_sep: str = "$CAUSE$") -> DataFrame:
    """Split log lines; keeps every input row with ``reason`` NULL when it parses."""
    pieces = F.split(F.col("line"), re.escape(cause_sep))
    fields = F.split(pieces[0], re.escape(field_sep))
    df = raw.select("*", pieces.alias("_pieces"), fields.alias("_f"))
    raw_time = F.trim(F.col("_f")[0])
    message = F.array_join(F.concat(F.array(F.trim(F.col("_f")[4])), F.slice(F.col("_f"), 6, 1 << 30)), field_sep)
    causes = F.slice(F.col("_pieces"), 2, 1 << 30)
    return df.select(
        *raw.columns,
        F.when(F.col("line").isNull(), "empty").when(F.size("_f") < 5, "too_few_fields").alias("reason"),
        F.when(raw_time.rlike(_ISO_ZONED), F.try_to_timestamp(raw_time)).alias("ts"),
        raw_time.alias("raw_time"),
        F.trim(F.col("_f")[1]).alias("device"),
        F.trim(F.col("_f")[2]).alias("level"),
        F.trim(F.col("_f")[3]).alias("hostname"),
        message.alias("message"),
        F.when(F.size(causes) > 0,
               F.array_join(F.transform(causes, lambda x: F.trim(x)), "\n")).alias("cause"),
    )


LOG_COLUMNS = ["seq", "ts", "raw_time", "device", "level", "hostname", "message", "cause"]


def ingest_logs(raw: DataFrame, field_sep: str = "$$", cause_sep: str = "$CAUSE$") -> DataFrame:
    """Device log lines -> typed logs, keeping every cause line.

    Five ``field_sep`` fields (time, device, level, hostname, message; later
    fields belong to the message), then cause lines each starting with
    ``cause_sep``.  The time must carry a zone ('Z' or an offset) and is
    stored as UTC; an unreadable time leaves ``ts`` NULL but keeps the row.
    """
    p = parse_log_lines(raw.select("seq", "line"), field_sep, cause_sep)
    # Rows sharing an offset are copies; as distinct rows, filters act before the shuffle.
    return p.where(F.col("reason").isNull()).select(*LOG_COLUMNS).distinct()


def rejected_logs(raw: DataFrame, field_sep: str = "$$", cause_sep: str = "$CAUSE$") -> DataFrame:
    """Log lines that do not parse, one per offset, with a reason."""
    p = parse_log_lines(raw.select("seq", "received_at", "line"), field_sep, cause_sep)
    return unique_offsets(p.where(F.col("reason").isNotNull()).select("seq", "received_at", "line", "reason"))


# Exporter metrics: {"name", "timestamp", "value", "labels": {...}}.
LABELLED_SCHEMA = "name string, timestamp string, value string, labels map<string,string>"


def ingest_labelled_metrics(raw: DataFrame) -> DataFrame:
    """Labelled exporter metrics -> samples.

    The name splits at its first '_' into system (family) and metric ('0'
    when there is no '_'); the host is the ``instance`` label without its
    port; the time is ISO-8601 with a zone.  Rejects invalid JSON, a missing
    name and an unreadable time.  One row per distinct payload text.
    """
    df = parse_once(raw.select("payload", "seq"), "payload", LABELLED_SCHEMA, "j")
    name = F.trim(F.col("j.name"))
    parts = F.split(name, "_", 2)
    t = F.trim(F.col("j.timestamp"))
    ts = F.coalesce(
        F.when(t.rlike("^[0-9]+$"), _message_time(t)),
        F.when(t.rlike(_ISO_ZONED), F.try_to_timestamp(t)))
    inst = F.try_element_at(F.col("j.labels"), F.lit("instance"))
    host = F.regexp_replace(F.trim(inst), r":[0-9]+$", "")
    ok = is_whole_object(F.col("payload")) & name.isNotNull() & (name != "") & ts.isNotNull()
    parsed = df.where(ok).select(
        F.xxhash64("payload").alias("_payload"),
        parts[0].alias("family"),
        host.alias("host"),
        F.when(F.size(parts) > 1, parts[1]).otherwise(F.lit("0")).alias("metric"),
        F.lit(None).cast("string").alias("instance"),
        F.lit(None).cast("string").alias("name_local"),
        name.alias("name_en"),
        ts.alias("ts"),
        F.col("seq"),
        F.col("j.value").alias("raw_value"),
        finite_double(F.col("j.value")).alias("value"),
        F.col("j.labels").alias("labels"),
    )
    # As with the other feeds, fields are grouping keys; labels can't be one.
    keys = [c for c in SAMPLE_COLUMNS if c != "seq"]
    return parsed.groupBy("_payload", *keys).agg(F.min("seq").alias("seq"), F.any_value("labels").alias("labels")).select(
        "family", "host", "metric", "instance", "name_local", "name_en", "ts", "seq", "raw_value", "value", "labels")
