"""Typed events: conform JSON records, encode and decode Avro (binary and JSON forms).

Records and messages are validated strictly and every row carries a
``status`` (``ok`` / ``empty`` / ``error``) and a ``reason`` instead of being
dropped; rejected rows keep their raw input so they can be quarantined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from tidepool.functions import avro as A
from tidepool.functions import avrocolumns as C
from tidepool.functions import jsontypes as J
from tidepool.session import ship_package
from tidepool.schemas import (COORDINATES, EVENT_AVRO_SCHEMA, EVENT_COLUMNS, EVENT_FIELDS, KEY_AVRO_SCHEMA,
                              KEY_SCHEMA_ID, VALUE_SCHEMA_ID)

# Epoch milliseconds whose microseconds fit 64 bits, which is what a Spark timestamp can hold.
MIN_MS, MAX_MS = -(2**63 // 1000), (2**63 - 1) // 1000

EVENT_VALUE_SUBJECT = "event-value"
EVENT_KEY_SUBJECT = "event-key"


def _typed_event_fields(v: Column) -> dict[str, Column]:
    """Event fields read from a validated plain-JSON VARIANT."""
    return {
        "event_id": F.try_variant_get(v, "$.event_id", "string"),
        "children": F.try_variant_get(v, "$.children", "array<struct<key:string,value:string>>"),
        "event_parent_id": F.try_variant_get(v, "$.event_parent_id", "string"),
        "is_awesome": F.try_variant_get(v, "$.event_record.is_awesome", "boolean"),
        "some_array": F.try_variant_get(v, "$.some_array", "array<string>"),
        "created": millis_to_timestamp(F.try_variant_get(v, "$.created", "bigint")),
    }


def millis_in_range(ms: Column) -> Column:
    """Epoch milliseconds that a Spark timestamp can hold (about 290,000 years either way)."""
    return ms.between(F.lit(MIN_MS), F.lit(MAX_MS))


def millis_to_timestamp(ms: Column) -> Column:
    return F.when(millis_in_range(ms), F.timestamp_millis(ms))


def _child_ok(x: Column) -> Column:
    return J.is_object(x) & J.is_string(J.member(x, "$.key")) & J.is_string(J.member(x, "$.value"))


def _strings_ok(arr: Column) -> Column:
    return J.all_elements(arr, lambda x: J.is_string(x))


def event_json_reason(text: Column, v: Column) -> Column:
    """Why JSON text (parsed as ``v``) is not a valid event; null when it is."""
    eid, rec = J.member(v, "$.event_id"), J.member(v, "$.event_record")
    awesome = J.member(v, "$.event_record.is_awesome")
    children, parent = J.member(v, "$.children"), J.member(v, "$.event_parent_id")
    arr, created = J.member(v, "$.some_array"), J.member(v, "$.created")
    optional = J.is_absent_or_null
    reason = (
        F.when(v.isNull(), F.lit("invalid_json"))
        .when(~J.looks_like_object(text), F.lit("not_object"))
        .when(eid.isNull() | (J.type_of(eid) == "VOID"), F.lit("missing_event_id"))
        .when(~J.is_string(eid), F.lit("event_id_not_string"))
        .when(optional(rec), F.lit("missing_event_record"))
        .when(~J.is_object(rec), F.lit("event_record_not_object"))
        .when(optional(awesome), F.lit("missing_is_awesome"))
        .when(~J.is_boolean(awesome), F.lit("is_awesome_not_boolean"))
        .when(~optional(children) & ~J.is_array(children), F.lit("children_not_array"))
        .when(~optional(children) & ~J.all_elements(J.elements(children), _child_ok), F.lit("bad_child"))
        .when(~optional(parent) & ~J.is_string(parent), F.lit("event_parent_id_not_string"))
        .when(~optional(arr) & ~J.is_array(arr), F.lit("some_array_not_array"))
        .when(~optional(arr) & ~_strings_ok(J.elements(arr)), F.lit("some_array_bad_element"))
        .when(~optional(created) & ~J.is_integer(created), F.lit("created_not_integer"))
        .when(~optional(created) & ~millis_in_range(F.try_variant_get(created, "$", "bigint")),
              F.lit("created_out_of_range"))
    )
    return reason


def conform_events(files: DataFrame) -> DataFrame:
    """Read landed JSON records as typed events, strictly. Keeps ``record`` for quarantine."""
    parsed = J.bind(files, ["file_name", "line_no", "record"], {"v": J.parse(F.col("record"))})
    v = F.col("v")
    reason = event_json_reason(F.col("record"), v)
    fields = _typed_event_fields(v)
    staged = parsed.select("file_name", "line_no", "record", reason.alias("reason"),
                          *[fields[c].alias(c) for c in EVENT_COLUMNS])
    ok = F.col("reason").isNull()
    return staged.select("file_name", "line_no", "record",
                         F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"), "reason",
                         *[F.when(ok, F.col(c)).alias(c) for c in EVENT_COLUMNS])


def event_struct(prefix: str = "") -> Column:
    """The event as a struct in Avro field order (``event_record`` nested), from flat columns."""
    def c(name: str) -> Column:
        return F.col(prefix + name)
    return F.struct(c("children").alias("children"), c("event_id").alias("event_id"),
                    c("event_parent_id").alias("event_parent_id"),
                    F.struct(c("is_awesome").alias("is_awesome")).alias("event_record"),
                    c("some_array").alias("some_array"), c("created").alias("created"))


def avro_json(events: DataFrame) -> Column:
    """Avro JSON encoding of flat event columns: non-null union values wrapped in their branch name."""
    def wrap(col: Column, branch: str) -> Column:
        return F.when(col.isNotNull(), F.struct(col.alias(branch)))
    doc = F.struct(wrap(F.col("children"), "array").alias("children"), F.col("event_id"),
                   wrap(F.col("event_parent_id"), "string").alias("event_parent_id"),
                   F.struct("is_awesome").alias("event_record"),
                   wrap(F.col("some_array"), "array").alias("some_array"),
                   wrap(F.unix_millis("created"), "long").alias("created"))
    return F.to_json(doc, {"ignoreNullFields": "false"})


def avro_json_value(value: Column, schema) -> Column:
    """A decoded value in the form of Avro's JSON encoding under its schema, ready for ``to_json``."""
    kind = A.type_name(schema)
    if kind == "union":
        branch = next(b for b in schema if A.type_name(b) != "null")
        name = branch.get("name", branch["type"]) if isinstance(branch, dict) else branch
        return F.when(value.isNotNull(), F.struct(avro_json_value(value, branch).alias(name)))
    if kind == "record":
        return F.struct(*(avro_json_value(value[f["name"]], f["type"]).alias(f["name"]) for f in schema["fields"]))
    return F.transform(value, lambda x: avro_json_value(x, schema["items"])) if kind == "array" else value


def events_to_avro_json(conformed: DataFrame) -> DataFrame:
    ok = conformed.filter(F.col("status") == "ok")
    return ok.select("file_name", "line_no", avro_json(ok).alias("json"))


def _wrapped(v: Column, branch: str) -> tuple[Column, Column]:
    """(is a single-member object named ``branch``, the wrapped value)."""
    names = J.member_names(v)
    ok = F.coalesce((F.size(names) == 1) & (names[0] == F.lit(branch)), F.lit(False))
    return ok, J.member(v, f"$.{branch}")


def avro_json_reason(value: Column) -> Column:
    """Validate an Avro-JSON event value (a VARIANT); null when valid."""
    children, eid = J.member(value, "$.children"), J.member(value, "$.event_id")
    parent, rec = J.member(value, "$.event_parent_id"), J.member(value, "$.event_record")
    arr, created = J.member(value, "$.some_array"), J.member(value, "$.created")
    def is_null(x: Column) -> Column:
        return J.type_of(x) == "VOID"
    ch_ok, ch_inner = _wrapped(children, "array")
    pa_ok, pa_inner = _wrapped(parent, "string")
    ar_ok, ar_inner = _wrapped(arr, "array")
    cr_ok, cr_inner = _wrapped(created, "long")
    return (
        F.when(~J.is_object(value), F.lit("value_not_object"))
        .when(children.isNull() | eid.isNull() | parent.isNull() | rec.isNull() | arr.isNull() | created.isNull(),
              F.lit("missing_field"))
        .when(~is_null(children) & ~(ch_ok & J.is_array(ch_inner)
                                     & J.all_elements(J.elements(ch_inner), _child_ok)), F.lit("bad_children"))
        .when(~J.is_string(eid), F.lit("bad_event_id"))
        .when(~is_null(parent) & ~(pa_ok & J.is_string(pa_inner)), F.lit("bad_event_parent_id"))
        .when(~(J.is_object(rec) & J.is_boolean(J.member(rec, "$.is_awesome"))), F.lit("bad_event_record"))
        .when(~is_null(arr) & ~(ar_ok & J.is_array(ar_inner) & _strings_ok(J.elements(ar_inner))),
              F.lit("bad_some_array"))
        .when(~is_null(created) & ~(cr_ok & J.is_integer(cr_inner)
                                    & millis_in_range(F.try_variant_get(cr_inner, "$", "bigint"))),
              F.lit("bad_created"))
    )


def _avro_json_fields(value: Column) -> dict[str, Column]:
    return {
        "event_id": F.try_variant_get(value, "$.event_id", "string"),
        "children": F.try_variant_get(value, "$.children.array", "array<struct<key:string,value:string>>"),
        "event_parent_id": F.try_variant_get(value, "$.event_parent_id.string", "string"),
        "is_awesome": F.try_variant_get(value, "$.event_record.is_awesome", "boolean"),
        "some_array": F.try_variant_get(value, "$.some_array.array", "array<string>"),
        "created": millis_to_timestamp(F.try_variant_get(value, "$.created.long", "bigint")),
    }


def proxy_records(requests: DataFrame) -> DataFrame:
    """One row per record of each proxy request body (or one error row for an unusable body).

    Columns: request_id, record_index, status, reason, key (the record's key
    when it is a string), the event fields, and the parsed ``body`` VARIANT.
    """
    requests = J.bind(requests, ["request_id", "content_type", "body"], {"body_v": J.parse(F.col("body"))})
    body = F.col("body_v")
    records = J.member(body, "$.records")
    body_reason = (F.when(body.isNull(), F.lit("invalid_body"))
                   .when(~J.looks_like_object(F.col("body")), F.lit("body_not_object"))
                   .when(~J.is_array(records), F.lit("missing_records")))
    staged = requests.select("request_id", "content_type", "body_v", body_reason.alias("body_reason"),
                             J.elements(records).alias("records"))
    exploded = staged.select("request_id", "content_type", "body_v", "body_reason",
                             F.posexplode_outer(F.when(F.col("body_reason").isNull(), F.col("records")))
                             .alias("record_index", "rec"))
    value = J.member(F.col("rec"), "$.value")
    key = J.member(F.col("rec"), "$.key")
    rec_reason = F.when(F.col("rec").isNull(), F.lit(None)).otherwise(
        F.when(value.isNull(), F.lit("missing_value")).otherwise(avro_json_reason(value)))
    reason = F.coalesce(F.col("body_reason"), rec_reason)
    fields = _avro_json_fields(value)
    ok = reason.isNull() & F.col("rec").isNotNull()
    return exploded.select(
        "request_id", "content_type", "body_v",
        F.col("record_index").cast(T.IntegerType()).alias("record_index"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, F.lit(None)).otherwise(F.coalesce(reason, F.lit("empty_records"))).alias("reason"),
        F.when(J.is_string(key), F.try_variant_get(key, "$", "string")).alias("key"),
        *[F.when(ok, fields[c]).alias(c) for c in EVENT_COLUMNS])


def events_from_avro_json(requests: DataFrame) -> DataFrame:
    recs = proxy_records(requests)
    # A body whose records array is empty yields no record rows, and is not an error.
    recs = recs.filter(~((F.col("reason") == "empty_records") & F.col("record_index").isNull()
                         & J.is_array(J.member(F.col("body_v"), "$.records"))))
    return recs.select("request_id", "record_index", "status", "reason", *EVENT_COLUMNS)


def encode_event_key(event_id: Column, schema_id: int = KEY_SCHEMA_ID) -> Column:
    return A.encode_tagged(event_id, KEY_AVRO_SCHEMA, schema_id)


def encode_event_value(prefix: str = "", schema=EVENT_AVRO_SCHEMA, schema_id: int = VALUE_SCHEMA_ID) -> Column:
    return A.encode_tagged(event_struct(prefix), schema, schema_id)


def events_to_avro(conformed: DataFrame) -> DataFrame:
    ok = conformed.filter(F.col("status") == "ok")
    return ok.select("file_name", "line_no", encode_event_key(F.col("event_id")).alias("key"),
                     encode_event_value().alias("value"))


# ------------------------------------------------------------ decoding the topic


class SchemaCatalog:
    """Registered Avro schemas by id: the value schemas of the event subject and the key schema."""

    def __init__(self, value_schemas: dict[int, object], key_schema_id: int = KEY_SCHEMA_ID,
                 key_schema=KEY_AVRO_SCHEMA):
        self.value_schemas = value_schemas
        self.key_schema_id = key_schema_id
        self.key_schema = key_schema

    @classmethod
    def from_table(cls, schemas: DataFrame) -> "SchemaCatalog":
        """Load the versions of the event subjects from the catalog table."""
        own = schemas.filter(F.col("subject").isin(EVENT_VALUE_SUBJECT, EVENT_KEY_SUBJECT))
        rows = own.select("schema_id", "subject", "definition").collect()
        values = {r.schema_id: A.parse_schema(r.definition) for r in rows if r.subject == EVENT_VALUE_SUBJECT}
        keys = {r.schema_id: A.parse_schema(r.definition) for r in rows if r.subject == EVENT_KEY_SUBJECT}
        key_id = KEY_SCHEMA_ID if KEY_SCHEMA_ID in keys else (min(keys) if keys else KEY_SCHEMA_ID)
        return cls(values, key_id, keys.get(key_id, KEY_AVRO_SCHEMA))


DECODED_FIELDS = [
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("schema_id", T.IntegerType()), T.StructField("key_id", T.StringType()),
    *EVENT_FIELDS.fields,
]

#: Why a message is not an event, in the order in which it is checked.
REASONS = ["empty", "short_header", "bad_magic", "unknown_schema", "bad_body", "bad_key", "not_as_reader_schema"]

#: The event as the analytics read it: what a schema version lacks is null.
EVENT_READER = {**EVENT_AVRO_SCHEMA, "fields": [
    {**f, "default": None} if isinstance(f["type"], list) else f for f in EVENT_AVRO_SCHEMA["fields"]]}


def _decode_values(column: pa.Array, schemas: dict[int, object], reader) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """Status of each tagged message as a place in ``REASONS`` (-1: fine), whether it has a header, its schema id, and its value."""
    bodies = C.Bodies(column)
    size = np.where(bodies.bad, 0, bodies.end - bodies.at)
    tagged, number = bodies.split_headers()
    reason = np.select([size == 0, size < A.HEADER_BYTES, ~tagged, ~np.isin(number, list(schemas))], [0, 1, 2, 3], -1)
    parts, places = [pa.nulls(0, C.arrow_type(reader))], [np.zeros(0, np.int64)]
    for schema_id, writer in schemas.items():
        rows = np.flatnonzero((reason < 0) & (number == schema_id))
        if len(rows):
            parts.append(C.read_all(C.resolve(writer, reader), bodies, rows))
            places.append(rows)
    reason[(reason < 0) & bodies.bad] = 4
    return reason, tagged, number, C.scattered(parts, places, len(column))


def decode_event_messages(messages: DataFrame, catalog: SchemaCatalog, keep_value: bool = False,
                          keep_key: bool = False, reader=None) -> DataFrame:
    """Decode tagged Avro keys and values of the event topic, one output row per input message.

    ``messages`` holds one row per message. Each Arrow batch is decoded column by column on
    the executors. With ``reader``, a consumer's own Avro schema, ``event`` holds usable events under that
    schema; it is checked against every registered one before anything is read.
    """
    ship_package(messages.sparkSession)
    passthrough = [*COORDINATES, "timestamp"] + ["value"] * keep_value + ["key"] * keep_key
    in_cols = list(dict.fromkeys([*passthrough, "key", "value"]))
    src = messages.select(*in_cols)
    own = []
    if reader is not None:
        for schema in catalog.value_schemas.values():
            C.resolve(schema, reader)
        own = [T.StructField("event", from_arrow_type(C.arrow_type(reader)))]
    out_schema = T.StructType([*[src.schema[c] for c in passthrough], *DECODED_FIELDS, *own])
    arrow_schema = to_arrow_schema(out_schema)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        reason, tagged, number, event = _decode_values(batch["value"], catalog.value_schemas, EVENT_READER)
        bad_key, _, _, key = _decode_values(batch["key"], {catalog.key_schema_id: catalog.key_schema}, "string")
        bad_key = bad_key >= 0
        fields = dict(zip((f.name for f in event.type), event.flatten(), strict=True))
        created = fields["created"].fill_null(0).to_numpy()
        reason[(reason < 0) & ((created < MIN_MS) | (created > MAX_MS))] = REASONS.index("bad_body")
        reason[(reason < 0) & bad_key & batch["key"].is_valid().to_numpy(zero_copy_only=False)] = REASONS.index("bad_key")
        columns = {}
        if reader is not None:
            broken, _, _, columns["event"] = _decode_values(batch["value"], catalog.value_schemas, reader)
            reason[(reason < 0) & (broken >= 0)] = REASONS.index("not_as_reader_schema")
        ok = pa.array(reason < 0)
        millis = pa.array(np.where(reason < 0, created, 0) * 1000, pa.int64())
        fields["created"] = pc.if_else(fields["created"].is_valid(), millis, None)
        fields["is_awesome"] = fields.pop("event_record").field("is_awesome")
        columns |= fields
        columns = {name: pc.if_else(ok, column, pa.nulls(len(batch), column.type)) for name, column in columns.items()}
        columns |= {name: batch[name] for name in passthrough} | {
            "status": pa.array(np.select([reason < 0, reason == 0], ["ok", "empty"], "error")),
            "reason": pa.array(REASONS).take(pa.array(reason, mask=reason < 0)),
            "schema_id": pa.array(number.astype(np.uint32).view(np.int32), mask=~tagged),
            "key_id": pc.if_else(pa.array(~bad_key), key, None)}
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in arrow_schema], schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(decode, batches)

    return src.mapInArrow(run, out_schema)


def value_schema_id(value: Column) -> Column:
    """Schema id from a message value's header: null when the value is null, shorter than 5 bytes or not magic 0.

    The four bytes are read as a signed number, so every id has a value.
    """
    valid = F.coalesce((F.length(value) >= 5) & (F.hex(F.substring(value, 1, 1)) == "00"), F.lit(False))
    number = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast(T.LongType())
    signed = F.when(number >= 2**31, number - 2**32).otherwise(number)
    return F.when(valid, signed).cast(T.IntegerType())


def schema_id_usage(messages: DataFrame) -> DataFrame:
    """Messages per topic, partition and value schema id, with the first and last arrival."""
    return messages.groupBy("topic", "partition", value_schema_id(F.col("value")).alias("schema_id")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))


def route_records(decoded: DataFrame) -> DataFrame:
    return decoded.select(*COORDINATES, "status", "value")


def event_key_mismatch(decoded: DataFrame) -> DataFrame:
    ok = decoded.filter(F.col("status") == "ok")
    return ok.filter(F.col("key_id").isNull() | (F.col("key_id") != F.col("event_id"))).select(
        *COORDINATES, "key_id", "event_id")


def event_decode_errors(decoded: DataFrame) -> DataFrame:
    bad = decoded.filter(F.col("status") != "ok")
    return bad.groupBy("topic", "partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def event_children_flatten(decoded: DataFrame) -> DataFrame:
    ok = decoded.filter(F.col("status") == "ok")
    flat = ok.select(*COORDINATES, F.posexplode("children").alias("position", "child"))
    return flat.select(*COORDINATES, F.col("position").cast(T.IntegerType()),
                       F.col("child.key").alias("child_key"), F.col("child.value").alias("child_value"))


def proxy_publish(requests: DataFrame, content_type: str = "application/vnd.kafka.avro.v2+json",
                  value_schema_id: int = VALUE_SCHEMA_ID, key_schema_id: int = KEY_SCHEMA_ID) -> DataFrame:
    """Validate proxy requests as a whole and encode every record of an accepted request.

    Returns one row per record with ``accepted`` and ``request_reason`` (the
    first problem of its request), plus tagged Avro key and value bytes.
    """
    recs = proxy_records(requests)
    body = F.col("body_v")
    vsid = J.member(body, "$.value_schema_id")
    ksid = J.member(body, "$.key_schema_id")
    kschema = J.member(body, "$.key_schema")
    kschema_v = J.parse(F.try_variant_get(kschema, "$", "string"))
    inline_key_ok = (J.is_string(kschema) & J.is_object(kschema_v)
                     & F.coalesce(F.size(J.member_names(kschema_v)) == 1, F.lit(False))
                     & F.coalesce(F.try_variant_get(kschema_v, "$.type", "string") == "string", F.lit(False))
                     & J.is_string(J.member(kschema_v, "$.type")))
    key_ok = ((J.is_integer(ksid) & (F.try_variant_get(ksid, "$", "bigint") == key_schema_id))
              | (ksid.isNull() & inline_key_ok))
    # A request without records is accepted and publishes nothing.
    record_problem = F.when(F.col("reason") != "empty_records", F.col("reason")).when(
        F.col("record_index").isNotNull() & F.col("key").isNull(), F.lit("key_not_string"))
    request_problem = (
        F.when(F.col("content_type") != content_type, F.lit("bad_content_type"))
        .when(body.isNull() | ~J.is_object(body), F.lit("invalid_body"))
        .when(~(J.is_integer(vsid) & (F.try_variant_get(vsid, "$", "bigint") == value_schema_id)),
              F.lit("bad_value_schema_id"))
        .when(~key_ok, F.lit("bad_key_schema"))
    )
    staged = recs.withColumn("problem", F.coalesce(request_problem, record_problem))
    # Records of one request share a row of input, so each window group is one request body.
    per_request = Window.partitionBy("request_id")
    staged = staged.withColumn("request_reason", F.first("problem", ignorenulls=True).over(
        per_request.orderBy(F.col("problem").isNull(), "record_index").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)))
    accepted = F.col("request_reason").isNull() & F.col("record_index").isNotNull()
    return staged.select("request_id", "record_index", accepted.alias("accepted"), "request_reason",
                         *EVENT_COLUMNS,
                         F.when(accepted, encode_event_key(F.col("key"), key_schema_id)).alias("key"),
                         F.when(accepted, encode_event_value(schema_id=value_schema_id)).alias("value"))


def migrate_values(decoded: DataFrame, schema, schema_id: int) -> DataFrame:
    """Event messages and deletions with every value under one schema: coordinates, key, value.

    ``decoded`` keeps raw keys and values. Values already under the schema keep
    their bytes; fields that an older value lacks are null. Messages that carry
    neither an event nor a deletion by key are left out.
    """
    event = event_struct()
    own = {"children", "event_id", "event_parent_id", "event_record", "some_array", "created"}
    for field in schema["fields"]:
        if field["name"] not in own:
            event = event.withField(field["name"], F.lit(None).cast("string"))
    ok = F.col("status") == "ok"
    deletion = F.col("value").isNull() & F.col("key_id").isNotNull()
    value = F.when(~ok | (F.col("schema_id") == schema_id), F.col("value")).otherwise(
        A.encode_tagged(event, schema, schema_id))
    return decoded.filter(ok | deletion).select(*COORDINATES, "key", value.alias("value"))


def avro_json_records(decoded: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Events and deletions as JSON records: key, value under the schema that wrote it, partition and offset.

    ``decoded`` has raw values, and ``event`` under a schema with the fields of all registered ones.
    """
    def record(value: Column) -> Column:
        members = F.struct(F.col("key_id").alias("key"), value.alias("value"), "partition", "offset")
        return F.to_json(members, {"ignoreNullFields": "false"})

    text = F.when(F.col("value").isNull() & F.col("key_id").isNotNull(), record(F.lit(None).cast("string")))
    for schema_id, schema in catalog.value_schemas.items():
        text = text.when((F.col("status") == "ok") & (F.col("schema_id") == schema_id), record(avro_json_value(F.col("event"), schema)))
    return decoded.select(*COORDINATES, text.alias("record")).filter("record is not null")


def partition_for_key(key: Column, partitions: int) -> Column:
    """Topic partition of a keyed message: a hash of the key bytes, modulo the partition count."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast(T.IntegerType())



def child_key_variants(decoded: DataFrame) -> DataFrame:
    """Child keys of usable events grouped by their trimmed, lower-cased form.

    For each normalised key: the distinct raw spellings seen (sorted), how often
    the key occurs and in how many messages. Spellings per key are few, so the
    per-group set stays small however many events carry the key.
    """
    ok = decoded.filter(F.col("status") == "ok")
    kids = ok.select(*COORDINATES, F.explode("children").alias("child")).select(
        *COORDINATES, F.col("child.key").alias("raw_key"))
    normalised = kids.withColumn("key", F.lower(F.trim(F.col("raw_key"))))
    per_message = normalised.groupBy("key", *COORDINATES).agg(F.count(F.lit(1)).alias("n"))
    spellings = normalised.groupBy("key").agg(F.array_sort(F.collect_set("raw_key")).alias("spellings"))
    counts = per_message.groupBy("key").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("messages"))
    return spellings.join(counts, "key").select("key", "spellings", "occurrences", "messages")
