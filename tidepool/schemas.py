"""Declared schemas of the topic envelope, posts and events."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a message as a Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]
COORDINATES = ["topic", "partition", "offset"]

# The fields of a post that the analytics read; everything else in the JSON is ignored.
POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    ])),
])

CHILD = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

# A decoded event, flattened: event_record.is_awesome becomes is_awesome.
EVENT_FIELDS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("children", T.ArrayType(CHILD)),
    T.StructField("event_parent_id", T.StringType()),
    T.StructField("is_awesome", T.BooleanType()),
    T.StructField("some_array", T.ArrayType(T.StringType())),
    T.StructField("created", T.TimestampType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS.fields]

# The event value schema (Avro), as registered under subject event-value.
EVENT_AVRO_SCHEMA = {
    "type": "record", "name": "Event", "namespace": "demo.stream",
    "fields": [
        {"name": "children", "type": [{"type": "array", "items": {
            "type": "record", "name": "Child",
            "fields": [{"name": "key", "type": "string"}, {"name": "value", "type": "string"}]}}, "null"]},
        {"name": "event_id", "type": "string"},
        {"name": "event_parent_id", "type": ["string", "null"]},
        {"name": "event_record", "type": {"type": "record", "name": "EventRecord",
                                          "fields": [{"name": "is_awesome", "type": "boolean"}]}},
        {"name": "some_array", "type": [{"type": "array", "items": "string"}, "null"]},
        {"name": "created", "type": [{"type": "long", "logicalType": "timestamp-millis"}, "null"]},
    ],
}
KEY_AVRO_SCHEMA = {"type": "string"}

KEY_SCHEMA_ID = 1
VALUE_SCHEMA_ID = 2
