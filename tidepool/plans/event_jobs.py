"""Event jobs: conform and encode landed records, publish them, decode and audit the event topic.

Each function takes a session and the folder of landed tables. Publishing
jobs write to a topic folder (or a Kafka topic with the same rows) under a
fresh folder of the session's checkpoint root, send rejected input to a
quarantine folder beside it, and return what was published, read back.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import jsontext
from tidepool.functions.text import mentions_any
from tidepool.operators import eventgraph as G
from tidepool.operators import events as E
from tidepool.operators import history
from tidepool.operators.offsets import log_extents
from tidepool.operators.posts import classify_posts
from tidepool.operators.terms import mentioned_terms, terms_table
from tidepool.plans.post_analytics import ok_posts
from tidepool.schemas import COORDINATES, EVENT_COLUMNS, VALUE_SCHEMA_ID
from tidepool.session import fresh_folder
from tidepool.sources.log import distinct_messages, read_table, start_offset_condition
from tidepool.streaming.sinks import read_written, write_topic_folder

log = logging.getLogger(__name__)

CONFORM_COLUMNS = ["file_name", "line_no", "status", "reason", *EVENT_COLUMNS]


def conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed JSON records checked against the event schema, raw text kept."""
    return E.conform_events(read_table(spark, base_dir, "event_files"))


def catalog(spark: SparkSession, base_dir: str) -> E.SchemaCatalog:
    """The registered schemas, loaded from the schema table."""
    return E.SchemaCatalog.from_table(read_table(spark, base_dir, "schemas"))


def conform_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed events from landed JSON records; error records go with raw text and reason to a quarantine."""
    out_dir = out_dir or fresh_folder(spark, "conform_events")
    conf = conformed(spark, base_dir).checkpoint(eager=True)
    conf.filter(F.col("status") == "error").select("file_name", "line_no", "record", "reason").write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine")
    return conf.select(*CONFORM_COLUMNS)


def events_to_avro_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed events written in Avro's JSON encoding (union values wrapped in their branch)."""
    return E.events_to_avro_json(conformed(spark, base_dir))


def events_from_avro_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Avro-JSON events read from proxy request bodies, each record ok or error."""
    return E.events_from_avro_json(read_table(spark, base_dir, "proxy_requests"))


def _encoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ok conformed records with key bytes (id 1) and value bytes under the registered schema of id 2."""
    cat = catalog(spark, base_dir)
    value_schema = cat.value_schemas[VALUE_SCHEMA_ID]
    ok = conformed(spark, base_dir).filter(F.col("status") == "ok")
    return ok.select("file_name", "line_no", "event_id",
                     E.encode_event_key(F.col("event_id"), cat.key_schema_id).alias("key"),
                     E.encode_event_value(schema=value_schema, schema_id=VALUE_SCHEMA_ID).alias("value"))


def events_to_avro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed events as tagged Avro bytes: key under schema 1, value under schema 2."""
    return _encoded(spark, base_dir).select("file_name", "line_no", "key", "value")


def compact_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed JSON records minified, and escaped for embedding in a JSON string."""
    files = read_table(spark, base_dir, "event_files")
    out = files.select("file_name", "line_no", jsontext.compact_json(F.col("record")).alias("compact"))
    return out.withColumn("escaped", jsontext.escape_for_json_string(F.col("compact")))


def event_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event topic reduced to one row per message."""
    log = read_table(spark, base_dir, "event_log")
    return distinct_messages(log, [*COORDINATES, "timestamp", "key", "value"])


def decoded_events(spark: SparkSession, base_dir: str, keep_value: bool = False) -> DataFrame:
    """Every event message decoded with the schema named in its header, with status and reason."""
    return E.decode_event_messages(event_messages(spark, base_dir), catalog(spark, base_dir), keep_value)


DECODED_COLUMNS = [*COORDINATES, "timestamp", "status", "reason", "schema_id", "key_id", *EVENT_COLUMNS]


def events_from_avro(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event topic decoded: ok, empty or error per message, with the event fields."""
    return decoded_events(spark, base_dir).select(*DECODED_COLUMNS)


def route_records(spark: SparkSession, base_dir: str, out_dir: str | None = None, mode: str = "keep") -> DataFrame:
    """Split decoded messages into a main output (ok) and a quarantine (errors with raw bytes and reason).

    Returns every message with its status and raw value. ``mode="fail"``
    raises at the first error instead of quarantining it.
    """
    decoded = decoded_events(spark, base_dir, keep_value=True)
    if mode == "fail":
        decoded = decoded.withColumn("status", F.when(
            F.col("status") == "error",
            F.raise_error(F.concat(F.lit("undecodable message at offset "), F.col("offset").cast("string"),
                                   F.lit(": "), F.col("reason")))).otherwise(F.col("status")))
    out_dir = out_dir or fresh_folder(spark, "route_records")
    decoded = decoded.checkpoint(eager=True) if mode == "keep" else decoded
    decoded.filter(F.col("status") == "ok").select(*DECODED_COLUMNS).write.mode("overwrite").parquet(
        f"{out_dir}/ok")
    decoded.filter(F.col("status") == "error").select(*COORDINATES, "timestamp", "reason", "value").write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine")
    return E.route_records(decoded)


def event_key_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable event messages whose key does not name the event they carry."""
    return E.event_key_mismatch(decoded_events(spark, base_dir))


def event_decode_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty and undecodable event messages per partition and reason."""
    return E.event_decode_errors(decoded_events(spark, base_dir))


def schema_id_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per value schema id, partition and time span."""
    # Only the header of each value is needed.
    log = read_table(spark, base_dir, "event_log").withColumn("value", F.substring("value", 1, 5))
    return E.schema_id_usage(distinct_messages(log, [*COORDINATES, "timestamp", "value"]))


def event_children_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per child key and value of every usable event message."""
    return E.event_children_flatten(decoded_events(spark, base_dir))


def event_upsert_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       earlier: str | None = None) -> DataFrame:
    """Merge the event topic into a table keyed by event id, written to ``out_dir``; return it read back.

    With the folder of an ``earlier`` merge, only messages beyond the offsets it
    reached are decoded and applied to its table, as upserts and deletions. The
    result is the same as one pass. Deletions stay in the stored table as rows with ``deleted`` set.
    """
    out_dir = out_dir or fresh_folder(spark, "event_upsert_merge")
    log, state = event_messages(spark, base_dir), None
    reached = log_extents(read_table(spark, base_dir, "event_log")).select(
        "topic", "partition", F.col("log_end").alias("next_offset"))
    if earlier:
        applied = spark.read.schema(reached.schema).parquet(f"{earlier}/reached")
        log = log.join(applied, ["topic", "partition"], "left").filter(
            "next_offset is null or offset >= next_offset").drop("next_offset")
        reached = reached.unionByName(applied).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
    decoded = E.decode_event_messages(log, catalog(spark, base_dir), keep_value=True)
    if earlier:
        state = read_written(G.upsert(None, decoded), f"{earlier}/table")
    merged = G.upsert(state, decoded)
    merged.repartition("event_id").sortWithinPartitions("event_id").write.mode("overwrite").partitionBy(
        "deleted").parquet(f"{out_dir}/table")
    reached.write.mode("overwrite").parquet(f"{out_dir}/reached")
    return G.current_events(read_written(merged, f"{out_dir}/table"))


def event_history_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, earlier: str | None = None) -> DataFrame:
    """Keep the event topic as a history table in ``<out_dir>/history``: the fields of every event, and from when to when it had them.

    With the folder of an ``earlier`` run, its messages count too; late ones take their place in the history. Read
    all events of a moment with ``history.events_as_of``.
    """
    out_dir = out_dir or fresh_folder(spark, "event_history_job")
    decoded = decoded_events(spark, base_dir, keep_value=True)
    states = history.event_states(decoded)
    if earlier:
        states = history.event_states(decoded, read_written(states, f"{earlier}/states"))
    states.write.parquet(f"{out_dir}/states")
    periods = history.event_history(read_written(states, f"{out_dir}/states"))
    periods.repartitionByRange("event_id", "valid_from").sortWithinPartitions("event_id", "valid_from").write.parquet(f"{out_dir}/history")
    return read_written(periods, f"{out_dir}/history")


def event_schema_migrate_job(spark: SparkSession, base_dir: str, partitions: int = 1,
                             out_dir: str | None = None) -> DataFrame:
    """Republish the event topic with every value under the newest registered event schema.

    Messages go to ``<out_dir>/topic``: equal keys share a partition and keep their
    source order. Undecodable ones go with raw bytes and reason to ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or fresh_folder(spark, "event_schema_migrate_job")
    versions = read_table(spark, base_dir, "schemas").filter(F.col("subject") == E.EVENT_VALUE_SUBJECT)
    newest = versions.agg(F.max_by("schema_id", "version")).first()[0]
    cat = catalog(spark, base_dir)
    decoded = E.decode_event_messages(event_messages(spark, base_dir), cat, keep_value=True, keep_key=True)
    decoded = decoded.checkpoint(eager=True)
    decoded.filter(F.col("status") == "error").select(*COORDINATES, "timestamp", "reason", "key", "value").write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine")
    moved = E.migrate_values(decoded, cat.value_schemas[newest], newest)
    target = E.partition_for_key(F.col("key"), partitions)
    moved = moved.withColumnRenamed("partition", "source_partition").withColumn("partition", target)
    written = write_topic_folder(moved, f"{out_dir}/topic", order_within_partition=["source_partition", "offset"])
    return written.select("topic", F.col("source_partition").alias("partition"), "offset", "key", "value")


def event_tree_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root, depth and missing-parent and cycle flags of every current event."""
    return G.tree_roots(event_upsert_merge(spark, base_dir))


def orphan_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current events whose parent id names no current event."""
    return G.orphan_events(event_upsert_merge(spark, base_dir))


# ------------------------------------------------------------------ publishing


def publish_raw(spark: SparkSession, base_dir: str, topic: str = "twitter", out_dir: str | None = None) -> DataFrame:
    """Append every feed line unchanged, as UTF-8 bytes with no key, to a topic folder; return it read back."""
    out_dir = out_dir or fresh_folder(spark, "publish_raw")
    lines = read_table(spark, base_dir, "feed_lines")
    msgs = lines.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                        F.lit(None).cast(T.BinaryType()).alias("key"),
                        F.encode(F.col("payload"), "UTF-8").alias("value"))
    return write_topic_folder(msgs, out_dir).select("topic", "key", "value")


def publish_keyed_events(spark: SparkSession, base_dir: str, partitions: int = 1,
                         out_dir: str | None = None) -> DataFrame:
    """Publish conformed events keyed by event id, partition chosen by a hash of the key bytes."""
    out_dir = out_dir or fresh_folder(spark, "publish_keyed_events")
    enc = _encoded(spark, base_dir)
    msgs = enc.select(F.lit("event").alias("topic"), E.partition_for_key(F.col("key"), partitions).alias("partition"),
                      "key", "value", "file_name", "line_no")
    written = write_topic_folder(msgs, out_dir, order_within_partition=["file_name", "line_no"])
    return written.select("key", "value", F.col("partition").cast(T.IntegerType()))


def event_publish_job(spark: SparkSession, base_dir: str, partitions: int = 1,
                      out_dir: str | None = None) -> DataFrame:
    """Conform landed JSON records, encode key and value as tagged Avro and publish them keyed.

    Invalid records go with their raw text and reason to ``<out>/quarantine``;
    messages go to ``<out>/topic`` partitioned by a hash of the key, in
    (file_name, line_no) order within each partition.
    """
    out_dir = out_dir or fresh_folder(spark, "event_publish_job")
    conf = conformed(spark, base_dir).checkpoint(eager=True)
    conf.filter(F.col("status") == "error").select("file_name", "line_no", "record", "reason").write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine")
    cat = catalog(spark, base_dir)
    ok = conf.filter(F.col("status") == "ok")
    key = E.encode_event_key(F.col("event_id"), cat.key_schema_id)
    msgs = ok.select(F.lit("event").alias("topic"), "file_name", "line_no", "event_id", key.alias("key"),
                     E.encode_event_value(schema=cat.value_schemas[VALUE_SCHEMA_ID]).alias("value"))
    msgs = msgs.withColumn("partition", E.partition_for_key(F.col("key"), partitions))
    written = write_topic_folder(msgs, f"{out_dir}/topic", order_within_partition=["file_name", "line_no"])
    return written.select("file_name", "line_no", "event_id", "key", "value")


def proxy_publish_job(spark: SparkSession, base_dir: str, partitions: int = 1,
                      out_dir: str | None = None) -> DataFrame:
    """Validate proxy request bodies as a whole and publish the records of accepted ones.

    Rejected requests go to ``<out>/quarantine`` with one reason each.
    """
    out_dir = out_dir or fresh_folder(spark, "proxy_publish_job")
    staged = E.proxy_publish(read_table(spark, base_dir, "proxy_requests")).checkpoint(eager=True)
    (staged.filter("request_reason is not null").groupBy("request_id").agg(F.first("request_reason").alias("reason"))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    acc = staged.filter(F.col("accepted"))
    msgs = acc.select(F.lit("event").alias("topic"), E.partition_for_key(F.col("key"), partitions).alias("partition"),
                      "request_id", "record_index", "event_id", "key", "value")
    written = write_topic_folder(msgs, f"{out_dir}/topic", order_within_partition=["request_id", "record_index"])
    return written.select(
        "request_id", F.col("record_index").cast(T.IntegerType()), "event_id", "key", "value")


def feed_ingest_job(spark: SparkSession, base_dir: str, terms: Iterable[str] = ("python",),
                    languages: Iterable[str] = ("en",), n: int = 100, topic: str = "twitter",
                    out_dir: str | None = None) -> DataFrame:
    """Keep feed lines that are posts on a tracked term in a listed language and publish the first ``n``.

    Lines are taken in arrival order (received_at, stream_id, line_no); the
    payload is published unchanged with a null key. The number published is logged.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n <= 0:
        raise ValueError(f"n must be a positive integer, not {n!r}")
    out_dir = out_dir or fresh_folder(spark, "feed_ingest_job")
    lines = read_table(spark, base_dir, "feed_lines")
    checked = classify_posts(lines, "payload", ["received_at", "stream_id", "line_no"])
    qualifies = (F.col("reason").isNull() & F.col("lang").isin(list(languages))
                 & mentions_any(F.col("text"), list(terms)))
    head = (checked.filter(qualifies).select("received_at", "stream_id", "line_no", "payload")
            .orderBy("received_at", "stream_id", "line_no").limit(n))
    from pyspark.sql import Window
    seq = F.row_number().over(Window.orderBy("received_at", "stream_id", "line_no")).cast(T.IntegerType())
    chosen = head.select(seq.alias("seq"), "stream_id", "line_no", F.encode("payload", "UTF-8").alias("value"))
    msgs = chosen.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                         F.lit(None).cast(T.BinaryType()).alias("key"), "value", "seq", "stream_id",
                         "line_no")
    written = write_topic_folder(msgs, out_dir, order_within_partition=["seq"])
    log.info("feed ingest published %s messages to %s", written.count(), topic)
    return written.select(F.col("seq").cast(T.IntegerType()), "stream_id", "line_no", "value")


def feed_fanout_job(spark: SparkSession, base_dir: str, subscriptions: Iterable[str] | DataFrame | None = None,
                    languages: Iterable[str] = ("en",), topic: str = "subscriptions", partitions: int = 16,
                    out_dir: str | None = None) -> DataFrame:
    """Publish every received post once for each tracked term that it mentions, keyed by the term.

    Terms come as a list or as a table with a column ``term``, by default all hashtags of the post topic. A
    subscriber of a term reads the messages with its key; the payload is published unchanged.
    """
    out_dir = out_dir or fresh_folder(spark, "feed_fanout_job")
    if subscriptions is None:
        subscriptions = ok_posts(spark, base_dir, ["hashtags"]).select(F.explode("hashtags").alias("term"))
    line = ["stream_id", "line_no"]
    checked = classify_posts(read_table(spark, base_dir, "feed_lines"), "payload", line)
    received = checked.filter(F.col("reason").isNull() & F.col("lang").isin(list(languages))).select(*line, "text", "payload").distinct()
    received = received.checkpoint(eager=True)  # read once for the words and for the payloads
    found = mentioned_terms(received.select(*line, "text"), line, terms_table(spark, subscriptions))
    key = F.encode("term", "UTF-8")
    messages = found.join(received, line).select(
        F.lit(topic).alias("topic"), E.partition_for_key(key, partitions).alias("partition"), key.alias("key"),
        F.encode("payload", "UTF-8").alias("value"), *line, "term")
    return write_topic_folder(messages, f"{out_dir}/topic", order_within_partition=["term", *line]).select(*line, "term")


def proxy_consume_job(spark: SparkSession, base_dir: str, positions: Mapping[int, int] | None = None, out_dir: str | None = None) -> DataFrame:
    """The event topic as JSON records, for clients that can't decode Avro: events, and deletions with a null value.

    ``positions`` maps partitions to the next offset to read, so that a client goes on after the last record it was given. Messages that
    hold neither go with their reason to ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or fresh_folder(spark, "proxy_consume_job")
    cat = catalog(spark, base_dir)
    messages = event_messages(spark, base_dir).filter(start_offset_condition(positions or {}))
    newest = cat.value_schemas[max(cat.value_schemas)]
    decoded = E.decode_event_messages(messages, cat, keep_value=True, reader=newest).checkpoint(eager=True)
    decoded.filter("status = 'error'").select(*COORDINATES, "reason", "value").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return E.avro_json_records(decoded, cat)


def analytics_schema(registered: dict) -> dict:
    """An event schema as a consumer of its own wants it: fields renamed, the children left out, a channel added."""
    renamed = {"event_id": "id", "event_parent_id": "parent", "some_array": "tags"}
    changed = []
    for field in registered["fields"]:
        name = field["name"]
        if name == "created":
            field = {**field, "type": ["double", "null"]}
        if name in renamed:
            field = {**field, "name": renamed[name], "aliases": [name]}
        changed.append(field)
    channel = {"name": "channel", "type": "string", "default": "none"}
    return {**registered, "fields": [f for f in changed if f["name"] != "children"] + [channel]}


def event_reader_job(spark: SparkSession, base_dir: str, reader: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """The event topic under a consumer's own Avro schema, whatever version each message was written with.

    ``reader`` is a parsed schema, by default ``analytics_schema`` of the newest version. If it can't be resolved with every
    registered version, the job fails before it reads anything. Messages that hold no usable event go with their reason to
    ``<out_dir>/quarantine``. Fields of nested records become columns.
    """
    out_dir = out_dir or fresh_folder(spark, "event_reader_job")
    cat = catalog(spark, base_dir)
    reader = reader or analytics_schema(cat.value_schemas[max(cat.value_schemas)])
    decoded = E.decode_event_messages(event_messages(spark, base_dir), cat, keep_value=True, reader=reader)
    messages = decoded.select(*COORDINATES, "status", "reason", "schema_id", "event", F.when(F.col("status") == "error", F.col("value")).alias("value"))
    messages.write.mode("overwrite").parquet(f"{out_dir}/messages")
    messages = read_written(messages, f"{out_dir}/messages")
    messages.filter("status = 'error'").select(*COORDINATES, "reason", "value").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    fields = [f"event.{f.name}.*" if isinstance(f.dataType, T.StructType) else f"event.{f.name}" for f in messages.schema["event"].dataType.fields]
    return messages.filter("status = 'ok'").select(*COORDINATES, "schema_id", *fields)


# DuckDB SQL (tables registered as views under their names) for
# schema_id_usage; the test suite compares it with the query.
SCHEMA_ID_USAGE = """
SELECT topic, "partition",
       CASE WHEN octet_length("value") >= 5 AND substring(hex("value"), 1, 2) = '00'
            THEN CAST(('0x' || substring(hex("value"), 3, 8))::BIGINT AS INTEGER) END AS schema_id,
       count(*) AS messages, timezone('UTC', min("timestamp")) AS first_timestamp,
       timezone('UTC', max("timestamp")) AS last_timestamp
FROM (SELECT DISTINCT * FROM event_log) GROUP BY ALL
"""


def child_key_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child keys grouped by normalised form, with the spellings seen."""
    return E.child_key_variants(decoded_events(spark, base_dir))


def event_versions_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event id, the fields changed between consecutive versions of a re-published event.

    The decoded versions are read by three branches (pairs within a block, the
    block's first version, each block's latest); they are written once under the
    session's checkpoint folder so the log is decoded once.
    """
    decoded = decoded_events(spark, base_dir)
    versions = decoded.filter(F.col("status") == "ok").select(*COORDINATES, "timestamp", "status", *EVENT_COLUMNS)
    return G.version_changes(versions.checkpoint(eager=True))
