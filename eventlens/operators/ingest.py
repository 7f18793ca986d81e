"""Decoding, validation and reshaping of topic records.

Everything here is a per-row projection (``from_json``, ``when``, casts), so it
runs inside whole-stage code generation and works unchanged on a batch
DataFrame or a stream.  The only shuffles are the keyed reductions
(``dedupe_latest``, ``dedupe_first``, primary-key counts), which are grouping
aggregates with map-side combine, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import event_time
from eventlens.schemas import (
    ACTIVITY_TOPIC,
    ACTIVITY_WIRE,
    DEVICE_TYPES,
    EVENT_TYPES,
    SENSOR_WIRE,
    TRANSACTION_WIRE,
)

ACTIVITY_REQUIRED = ("event_id", "user_id", "session_id", "timestamp", "event_type", "page_url")
SENSOR_REQUIRED = ("sensor_id", "timestamp", "location", "readings")
TRANSACTION_REQUIRED = ("transaction_id", "user_id", "timestamp", "product_id", "amount",
                        "payment_method")


def value_text(value: Column) -> Column:
    """Record bytes as UTF-8 text, with invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


CORRUPT = "_corrupt_record"


def _as_sent(kind: T.DataType) -> T.DataType:
    """``kind`` with texts as variants, which remember what JSON type a value had."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_sent(f.dataType)) for f in kind.fields])
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def parse_json(text: Column, wire: T.StructType) -> Column:
    """``from_json`` of ``wire`` plus a corrupt-record field; ``typed`` reads its fields.

    A record that parses cleanly is a JSON object exactly when its text starts
    with ``{`` and nothing follows the object; ``is_json_object`` parses a second
    time only what the parser flags (broken JSON, or an object with a number of the
    wrong JSON type) or what may hold more than one value.
    """
    schema = T.StructType(_as_sent(wire).fields + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                                      "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def typed(parsed: Column, field: T.StructField) -> Column:
    """A field of a parsed record; null where the JSON value had another type than text, number and so on.

    ``timestamp`` may be a number or text and becomes event time.
    """
    value = parsed.getField(field.name)
    if field.name == "timestamp":
        return event_time(value.cast("string"))
    if isinstance(field.dataType, T.StructType):
        return F.when(value.isNotNull(), F.struct(*(typed(value, f).alias(f.name) for f in field.dataType.fields)))
    if isinstance(field.dataType, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return value


def is_json_object(text: Column, corrupt: Column) -> Column:
    """Whether ``text`` is one JSON object and nothing else; ``corrupt`` is what its parse flagged."""
    bare = F.trim(text, F.lit(" \t\n\r"))
    unsure = corrupt.isNotNull() | ~bare.endswith("}") | bare.rlike(r"\}\s*\{")
    alone = F.from_json(F.concat(F.lit("["), F.when(unsure, bare), F.lit("]")), "array<map<string,string>>",
                        {"allowSingleQuotes": "false"})
    return F.coalesce(bare.startswith("{") & (~unsure | (F.size(alone) == 1)), F.lit(False))


def decode(envelope: DataFrame, wire: T.StructType, *, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each record's value as a JSON object of ``wire`` shape.

    One row per input row.  ``_is_object`` tells whether the value is a JSON
    object at all; a non-object gives null in every field.  ``timestamp`` is
    turned into event time (epoch milliseconds or ISO-8601 text).
    """
    text = F.col("value").cast("string")
    # The parse and the object test go through generators so that they run once per
    # record: a later filter on decoded fields (say, on validity) cannot be pushed
    # below a generator, whereas pushed through a plain projection it would repeat
    # ``from_json`` once for every field the filter mentions.
    staged = envelope.select(
        *keep,
        F.col("key").cast("string").alias("key_text"),
        F.col("timestamp").alias("processing_time"),
        *([] if "value" in keep else ["value"]),
        F.inline(F.array(F.struct(parse_json(text, wire).alias("_j")))),
    )
    is_object = is_json_object(F.col("value").cast("string"), F.col(f"_j.{CORRUPT}"))
    # event time tests its text in several ways; apart from the other fields, it compiles to faster code
    at = [typed(F.col("_j"), f).alias("_at") for f in wire.fields if f.name == "timestamp"]
    tested = staged.select("*", F.inline(F.array(F.struct(is_object.alias("_is_object"), *at))))
    value = lambda f: F.col("_at") if f.name == "timestamp" else typed(F.col("_j"), f)
    fields = [F.when(F.col("_is_object"), value(f)).alias(f.name) for f in wire.fields]
    return tested.select(*keep, "key_text", *fields, "processing_time", "_is_object")


def decode_events(envelope: DataFrame) -> DataFrame:
    """Activity envelopes to typed event rows; bad JSON yields nulls, not a dropped row."""
    acts = envelope.filter(F.col("topic") == ACTIVITY_TOPIC)
    return decode(acts, ACTIVITY_WIRE, keep=["topic", "partition", "offset"]).drop("_is_object")


def _reasons(required: Sequence[str], extra: Sequence[Column] = ()) -> Column:
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in required]
    return F.when(~F.col("_is_object"), F.array(F.lit("unparsable"))).otherwise(
        F.array_compact(F.array(*missing, *extra)))


def activity_reasons() -> Column:
    """Contract rules an activity record breaks, in order; empty when valid."""
    et, dt = F.col("event_type"), F.col("device_info.device_type")
    return _reasons(ACTIVITY_REQUIRED, [
        F.when(et.isNotNull() & ~et.isin(*EVENT_TYPES), F.lit("bad_event_type")),
        F.when(dt.isNotNull() & ~dt.isin(*DEVICE_TYPES), F.lit("bad_device_type")),
    ])


def sensor_reasons() -> Column:
    return _reasons(SENSOR_REQUIRED)


def transaction_reasons() -> Column:
    return _reasons(TRANSACTION_REQUIRED)


def tag_activity(envelope: DataFrame) -> DataFrame:
    """Decoded activity with ``reasons`` and ``valid`` columns."""
    acts = envelope.filter(F.col("topic") == ACTIVITY_TOPIC)
    decoded = decode(acts, ACTIVITY_WIRE, keep=["topic", "partition", "offset", "value"])
    return (decoded.withColumn("reasons", activity_reasons())
            .withColumn("valid", F.size("reasons") == 0).drop("_is_object"))


def validate_contract(envelope: DataFrame) -> DataFrame:
    """Per activity record: ``valid`` and the ordered list of broken rules."""
    return tag_activity(envelope).select("topic", "partition", "offset", "valid", "reasons")


def quarantine(tagged: DataFrame) -> DataFrame:
    """Invalid records with their raw text and reasons, for the quarantine table."""
    return tagged.filter(~F.col("valid")).select(
        "topic", "partition", "offset", value_text(F.col("value")).alias("value_text"),
        "reasons", "processing_time")


def _decimal(c: Column, precision: int, scale: int) -> Column:
    """Half-away-from-zero rounding to a decimal; a value that does not fit is null."""
    return c.try_cast(T.DecimalType(precision, scale))


FLAT_FIELDS = ["event_id", "user_id", "session_id", "timestamp", "event_type", "page_url",
               "referrer_url"]


def flatten_activity(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nested activity events to the 21 flat serving columns.

    Struct fields are lifted under their leaf names; coordinates and price
    become decimals and the attribute map becomes JSON object text.
    """
    return events.select(
        *keep, *FLAT_FIELDS,
        "device_info.device_type", "device_info.browser", "device_info.os",
        "device_info.screen_resolution",
        "geo_data.ip_address", "geo_data.country", "geo_data.city",
        _decimal(F.col("geo_data.latitude"), 10, 8).alias("latitude"),
        _decimal(F.col("geo_data.longitude"), 11, 8).alias("longitude"),
        "product_id", "product_category",
        _decimal(F.col("product_price"), 10, 2).alias("product_price"),
        "quantity",
        F.to_json("custom_attributes").alias("custom_attributes"),
    )


def flatten_valid_activity(envelope: DataFrame) -> DataFrame:
    tagged = tag_activity(envelope).filter(F.col("valid"))
    return flatten_activity(tagged, keep=["topic", "partition", "offset"])


# Column length limits of the serving activity table.
MAX_LENGTHS = {
    "event_id": 36, "user_id": 50, "session_id": 50, "event_type": 20, "device_type": 20,
    "browser": 20, "os": 20, "screen_resolution": 20, "ip_address": 45, "country": 2,
    "city": 100, "product_id": 50, "product_category": 50,
}
NOT_NULL = ACTIVITY_REQUIRED


def enforce_constraints(activity: DataFrame, key: str = "event_id") -> DataFrame:
    """Rows breaking each not-null, length and primary-key constraint, one row per constraint.

    The not-null and length counts share one scan; the key count is a
    grouping aggregate by key whose per-key counts never leave the executors.
    """
    counts = {f"not_null:{c}": F.count_if(F.col(c).isNull()) for c in NOT_NULL}
    counts.update({f"max_length:{c}": F.count_if(F.char_length(c) > n)
                   for c, n in MAX_LENGTHS.items()})
    names = list(counts)
    scan = activity.agg(F.count(F.lit(1)).alias("_total"),
                        *[c.alias(f"_c{i}") for i, c in enumerate(counts.values())])
    rows = scan.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.col(f"_c{i}").alias("violating_rows"),
                 F.col("_total").alias("total_rows")) for i, n in enumerate(names)])))
    per_key = activity.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    pk = per_key.agg(
        F.lit(f"primary_key:{key}").alias("constraint_name"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("violating_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"))
    return rows.unionByName(pk)


def _json_value(df: DataFrame) -> Column:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_millis(c)
        elif isinstance(f.dataType, T.StructType):
            c = F.struct(*[
                (F.when(~F.isnan(c.getField(s.name)), c.getField(s.name))
                 if isinstance(s.dataType, (T.DoubleType, T.FloatType)) else c.getField(s.name)
                 ).alias(s.name) for s in f.dataType.fields])
            c = F.when(F.col(f"`{f.name}`").isNotNull(), c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


KEY_PRECEDENCE = ("user_id", "sensor_id", "transaction_id")


def to_keyed_records(df: DataFrame, topic: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows as keyed JSON records for a topic.

    The key is the first column present of ``user_id``, ``sensor_id``,
    ``transaction_id`` (so transactions are keyed by user), else a random UUID.
    """
    present = [c for c in KEY_PRECEDENCE if c in df.columns]
    key = F.col(present[0]) if present else F.expr("uuid()")
    return df.select(F.lit(topic).alias("topic"), key.cast("string").alias("key"),
                     _json_value(df).alias("value"), *keep)


def dedupe_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the one with the smallest ``order`` (ties broken by the other columns)."""
    rest = [c for c in df.columns if c not in (key, order)]
    picked = df.groupBy(key).agg(F.min(F.struct(order, *rest)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (ties broken by the other columns)."""
    rest = [c for c in df.columns if c not in (*keys, order)]
    picked = df.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)


def dedupe_events(activity: DataFrame) -> DataFrame:
    """One row per event ID: the copy landed first (smallest ``created_at``)."""
    return dedupe_first(activity, "event_id", "created_at")


def decode_sensors(envelope: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return decode(envelope, SENSOR_WIRE, keep=keep)


def decode_transactions(envelope: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return decode(envelope, TRANSACTION_WIRE, keep=keep)


_TOPIC_SHAPES = {
    "user-activity": (ACTIVITY_WIRE, activity_reasons),
    "iot-sensors": (SENSOR_WIRE, sensor_reasons),
    "transactions": (TRANSACTION_WIRE, transaction_reasons),
}


def tag_records(envelope: DataFrame, topic: str, keep: Sequence[str] = ("topic", "partition",
                                                                      "offset", "value")) -> DataFrame:
    """Decoded records of one topic with ``reasons`` and ``valid``."""
    wire, reasons = _TOPIC_SHAPES[topic]
    decoded = decode(envelope.filter(F.col("topic") == topic), wire, keep=list(keep))
    return (decoded.withColumn("reasons", reasons())
            .withColumn("valid", F.size("reasons") == 0).drop("_is_object"))


def topic_validity(envelope: DataFrame) -> DataFrame:
    """Every record with ``valid`` under its own topic's contract, in one pass.

    Each record is parsed only with its topic's shape (a ``CASE`` on the
    topic), so all topics share one scan.  Records of other topics are
    dropped.
    """
    text = F.col("value").cast("string")
    required = {"user-activity": ACTIVITY_REQUIRED, "iot-sensors": SENSOR_REQUIRED,
                "transactions": TRANSACTION_REQUIRED}

    def needed(topic: str, wire: T.StructType) -> T.StructType:
        # only the fields the contract reads, so the parser skips the rest
        names = set(required[topic]) | ({"device_info"} if topic == ACTIVITY_TOPIC else set())
        return T.StructType([f for f in wire.fields if f.name in names])

    staged = envelope.filter(F.col("topic").isin(*_TOPIC_SHAPES)).select(
        "topic", F.col("timestamp").alias("processing_time"), "value",
        F.inline(F.array(F.struct(*[
            F.when(F.col("topic") == t, parse_json(text, needed(t, wire))).alias(f"_j{i}")
            for i, (t, (wire, _)) in enumerate(_TOPIC_SHAPES.items())]))))
    corrupt = F.coalesce(*[F.col(f"_j{i}.{CORRUPT}") for i in range(len(_TOPIC_SHAPES))])
    parsed = staged.select("*", F.inline(F.array(F.struct(is_json_object(text, corrupt).alias("_is_object")))))
    valid = F.lit(False)
    for i, t in reversed(list(enumerate(_TOPIC_SHAPES))):
        j = F.col(f"_j{i}")
        ok = F.col("_is_object")
        fields = {f.name: typed(j, f) for f in needed(t, _TOPIC_SHAPES[t][0]).fields}
        for c in required[t]:
            ok = ok & fields[c].isNotNull()
        if t == ACTIVITY_TOPIC:
            et, dt = fields["event_type"], fields["device_info"].getField("device_type")
            ok = ok & et.isin(*EVENT_TYPES) & (dt.isNull() | dt.isin(*DEVICE_TYPES))
        valid = F.when(F.col("topic") == t, ok).otherwise(valid)
    return parsed.select("topic", "processing_time", valid.alias("valid"))
