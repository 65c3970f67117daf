"""Structured Streaming jobs over topic logs.

Every job takes a stream of envelopes (``sources.log.read_log_stream`` or
``read_kafka_stream``), keeps its state in a checkpoint folder
and writes through an idempotent sink, so a stop and restart with the same
checkpoint continues where it left off: nothing lost, nothing counted twice.

Stateful aggregates run in update mode and write only changed keys per
micro-batch into a ``keyedtable``, which is read back as the latest row per key. Messages are de-duplicated on (topic, partition, offset)
with streaming state before anything is counted. That state grows with the
number of distinct messages unless ``redelivery_bound`` limits it; for long-running
jobs also use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.text import tokens
from tidepool.operators import counts, events, windows
from tidepool.operators.posts import explode_hashtags, parse_posts, split_words
from tidepool.schemas import COORDINATES, EVENT_COLUMNS, EVENT_FIELDS
from tidepool.sources.log import table_path
from tidepool.streaming.keyedtable import batch_writer, read_latest

PARSED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])


def _start(df: DataFrame, name: str, checkpoint: str, sink=None, output_mode: str = "update",
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    return writer.start()


def distinct_message_stream(log: DataFrame, redelivery_bound: str | None = None) -> DataFrame:
    """A stream of envelopes reduced to distinct messages.

    By default every coordinate seen is kept in state, which is exact for any
    redelivery delay. ``redelivery_bound`` (for example ``"1 hour"``) keeps a
    coordinate only until the watermark passes it, bounding state for
    long-running jobs at the cost of counting a copy that lands later than that.
    """
    if redelivery_bound:
        return log.withWatermark("timestamp", redelivery_bound).dropDuplicatesWithinWatermark(COORDINATES)
    return log.dropDuplicates(COORDINATES)


def ok_post_stream(log: DataFrame, redelivery_bound: str | None = None) -> DataFrame:
    """One row per ok post. Messages are parsed where they are read, so only the fields in use are shuffled to drop copies, not the raw JSON."""
    parsed = parse_posts(log.select(*COORDINATES, "timestamp", "value"))
    return distinct_message_stream(parsed, redelivery_bound).filter(F.col("status") == "ok")


# ----------------------------------------------------------- running totals


def start_running_word_counts(log: DataFrame, checkpoint: str, sink: str, redelivery_bound: str | None = None,
                              available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Running total of every token, kept as streaming state; changed totals are written per batch.

    ``processing_time`` (for example ``"1 second"``) runs it as a live job with
    a fixed batch interval instead of draining the available input.
    """
    words = split_words(ok_post_stream(log, redelivery_bound))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    return _start(totals, f"word_totals_{abs(hash(sink)) % 10**8}", checkpoint, batch_writer(sink, ["word"]),
                  available_now=available_now, processing_time=processing_time)


def read_running_totals(spark: SparkSession, sink: str, key: str = "word") -> DataFrame:
    """The totals so far, one row per key."""
    return read_latest(spark, sink, [key])


def start_running_hashtag_counts(log: DataFrame, checkpoint: str, sink: str, redelivery_bound: str | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    tags = explode_hashtags(ok_post_stream(log, redelivery_bound))
    totals = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("total"))
    return _start(totals, f"hashtag_totals_{abs(hash(sink)) % 10**8}", checkpoint, batch_writer(sink, ["hashtag"]),
                  available_now=available_now)


def start_ingest_count(log: DataFrame, checkpoint: str, sink: str, redelivery_bound: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Messages per topic over a stream of envelopes; each batch's new messages are observed as ``ingest``."""
    msgs = distinct_message_stream(log, redelivery_bound).observe("ingest", F.count(F.lit(1)).alias("messages"))
    totals = msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    return _start(totals, f"ingest_count_{abs(hash(sink)) % 10**8}", checkpoint, batch_writer(sink, ["topic"]),
                  available_now=available_now)


def start_stream_progress(log: DataFrame, checkpoint: str, sink: str, redelivery_bound: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep a record of every one-second batch of the post topic: its messages by status, and the words of its posts.

    A record is written with the micro-batch that brings its messages, and again when a late message joins it.
    """
    msgs = distinct_message_stream(log, redelivery_bound)
    parsed = parse_posts(msgs.select(*COORDINATES, "timestamp", "value"))
    status, words = F.col("status"), F.size(tokens(F.col("text")))
    progress = parsed.groupBy(counts.batch_end(F.col("timestamp")).alias("batch_time")).agg(
        F.count(F.lit(1)).alias("messages"), *(F.count_if(status == s).alias(s) for s in ("ok", "empty", "error")),
        F.sum(F.when(status == "ok", words).otherwise(0)).alias("words"))
    return _start(progress, f"progress_{abs(hash(sink)) % 10**8}", checkpoint, batch_writer(sink, ["batch_time"]), available_now=available_now)


def read_stream_progress(spark: SparkSession, sink: str) -> DataFrame:
    """The records so far, each with the number of messages in all batches up to its own."""
    return counts.running_total(read_latest(spark, sink, ["batch_time"]), "batch_time", "messages", "published")


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Let a live query run for a fixed time, then stop it (its checkpoint keeps the progress)."""
    query.awaitTermination(seconds)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their input, surfacing any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


# ----------------------------------------------------------- the post stream job


@dataclass
class PostStreamOutputs:
    """Folders of one post stream job: its landing of parsed messages and each sink."""
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


#: The stateful outputs of the post stream job and their keys.
OUTPUT_KEYS = {"word_totals": ["word"], "sliding": ["ws"], "panes": ["pane"], "hashtags": ["batch_time", "word"],
               "offsets": ["batch_time", "topic", "partition"]}


def read_output(spark: SparkSession, out: PostStreamOutputs, name: str) -> DataFrame:
    """What one of the stateful outputs holds so far."""
    return read_latest(spark, out.path(name), OUTPUT_KEYS[name])


def start_post_landing(log: DataFrame, out: PostStreamOutputs, redelivery_bound: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Parse the post topic once: each distinct message lands with status, text and hashtags (file sink, exactly once)."""
    msgs = distinct_message_stream(log, redelivery_bound)
    parsed = parse_posts(msgs.select(*COORDINATES, "timestamp", "value"))
    landed = parsed.select(*[f.name for f in PARSED_SCHEMA.fields])
    writer = (landed.writeStream.format("parquet").outputMode("append")
              .option("path", out.path("landing")).option("checkpointLocation", out.path("checkpoints/landing")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_post_outputs(spark: SparkSession, out: PostStreamOutputs, available_now: bool = True) -> list[StreamingQuery]:
    """The stateful outputs over the landed posts: word totals, window and pane counts, hashtags, offsets."""
    landed = spark.readStream.schema(PARSED_SCHEMA).parquet(out.path("landing"))
    ok = landed.filter(F.col("status") == "ok")
    tagged = ok.withColumn("batch_time", counts.batch_end(F.col("timestamp")))
    word_totals = split_words(ok).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    win = F.window("timestamp", "60 seconds", "5 seconds")
    sliding = ok.groupBy(win.alias("w")).agg(F.count(F.lit(1)).alias("total")).select(
        F.unix_micros("w.start").alias("ws"), "total")
    panes = ok.groupBy(windows.pane_start(F.col("timestamp"), 5 * windows.US).alias("pane")).agg(
        F.count(F.lit(1)).alias("total"))
    hashtags = explode_hashtags(tagged, keep=["batch_time"]).groupBy(
        "batch_time", F.col("hashtag").alias("word")).agg(F.count(F.lit(1)).alias("total"))
    offsets = landed.withColumn("batch_time", counts.batch_end(F.col("timestamp"))).groupBy(
        "batch_time", "topic", "partition").agg(F.min("offset").alias("from_offset"),
                                                (F.max("offset") + 1).alias("until_offset"))
    outputs = {"word_totals": word_totals, "sliding": sliding, "panes": panes, "hashtags": hashtags,
               "offsets": offsets}
    tag = abs(hash(out.root)) % 10**8
    return [_start(df, f"{name}_{tag}", out.path(f"checkpoints/{name}"), batch_writer(out.path(name), OUTPUT_KEYS[name]),
                   available_now=available_now)
            for name, df in outputs.items()]


def run_post_stream_job(log: DataFrame, out: PostStreamOutputs, redelivery_bound: str | None = None) -> None:
    """Drain the post topic through the landing and every output (one availableNow run)."""
    run_to_end(start_post_landing(log, out, redelivery_bound))
    run_to_end(*start_post_outputs(log.sparkSession, out))


def post_stream_top_words(spark: SparkSession, out: PostStreamOutputs, k: int = 10) -> DataFrame:
    return counts.top_words(read_running_totals(spark, out.path("word_totals")), k)


def post_stream_union_counts(spark: SparkSession, out: PostStreamOutputs) -> DataFrame:
    """The two window counts from the job's sinks, idle windows filled when reading them."""
    length_us, slide_us = 60 * windows.US, 5 * windows.US
    sliding = read_output(spark, out, "sliding")
    sliding = windows.fill_idle(sliding, slide_us, length_us)
    panes = read_output(spark, out, "panes")
    spread = panes.select(F.explode(windows.window_starts_of_pane(F.col("pane"), length_us, slide_us, slide_us))
                          .alias("ws"), "total")
    rolling = windows.fill_idle(spread.groupBy("ws").agg(F.sum("total").alias("total")), slide_us, length_us)
    return windows.union_counts(sliding, rolling)


def post_stream_hashtags(spark: SparkSession, out: PostStreamOutputs) -> DataFrame:
    return read_output(spark, out, "hashtags")


def post_stream_offsets(spark: SparkSession, out: PostStreamOutputs) -> DataFrame:
    return read_output(spark, out, "offsets")


# ----------------------------------------------------------- persisting decoded events


def validate_size(size) -> int:
    """A chunk size must be a positive ``int`` (text such as ``"100"`` is rejected)."""
    if isinstance(size, bool) or not isinstance(size, int) or size <= 0:
        raise ValueError(f"size must be a positive integer, not {size!r}")
    return size


#: What the event consumer writes: ok events with their chunk, rejected messages with reason and raw value.
CONSUMED = T.StructType([
    *PARSED_SCHEMA.fields[:4], T.StructField("reason", T.StringType()), T.StructField("value", T.BinaryType()),
    T.StructField("chunk", T.LongType()), *EVENT_FIELDS.fields, T.StructField("status", T.StringType())])


def start_event_consumer(log: DataFrame, catalog: events.SchemaCatalog, checkpoint: str, sink: str, size: int = 100,
                         topics: str = "event", redelivery_bound: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Consume event topics from the earliest offset, decode, and persist ok events in chunks of at most ``size``.

    Rejected messages land beside them with their reason. The file sink lists finished files in its log, which readers
    of the folder follow: they see all files of a micro-batch or none, also while one is repeated.
    """
    size = validate_size(size)
    msgs = distinct_message_stream(log.filter(F.col("topic").isin(topics.split(","))), redelivery_bound)
    decoded = events.decode_event_messages(msgs.select(*COORDINATES, "timestamp", "key", "value"), catalog,
                                           keep_value=True).filter("status != 'empty'")
    rows = decoded.withColumn("chunk", F.floor(F.col("offset") / F.lit(size)).cast(T.LongType())).withColumn(
        "value", F.when(F.col("status") == "error", F.col("value")))
    # All rows of a chunk go to one task, so each chunk lies in one file.
    whole = rows.select(*CONSUMED.names).repartition("topic", "partition", "chunk")
    writer = whole.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.partitionBy("status")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_chunks(spark: SparkSession, sink: str) -> DataFrame:
    """The events persisted so far, with their chunks."""
    rows = spark.read.schema(CONSUMED).parquet(sink).filter("status = 'ok'")
    return rows.select(*COORDINATES, "chunk", *EVENT_COLUMNS)


def read_rejected(spark: SparkSession, sink: str) -> DataFrame:
    """Messages that could not be decoded, with reason and raw value."""
    return spark.read.schema(CONSUMED).parquet(sink).filter("status = 'error'").select(*COORDINATES, "timestamp", "reason", "value")


# ----------------------------------------------------------- scans and console output


def stored_start_offsets(spark: SparkSession, checkpoint: str, offsets: dict[int, int]) -> dict[int, int]:
    """Start offsets for a topic scan: those recorded in the checkpoint folder, else ``offsets`` (then recorded).

    On the first start the given offsets are written beside the stream's
    checkpoint; a restart reads them back and ignores the argument, as a
    Kafka source does once a checkpoint exists. One row per partition.
    """
    from pyspark.errors import AnalysisException

    path = f"{checkpoint.rstrip('/')}/start_offsets"
    schema = "partition INT, start BIGINT"
    try:
        rows = spark.read.schema(schema).json(path).collect()
        return {r.partition: r.start for r in rows}
    except AnalysisException:
        spark.createDataFrame(sorted(offsets.items()), schema).coalesce(1).write.mode("errorifexists").json(path)
        return dict(offsets)


def scan_stream(log: DataFrame, checkpoint: str, topic: str = "twitter", offsets: dict[int, int] | None = None,
                redelivery_bound: str | None = None) -> DataFrame:
    """A topic read as a stream from per-partition start offsets; a checkpoint's recorded offsets win."""
    from tidepool.schemas import ENVELOPE_COLUMNS
    from tidepool.sources.log import start_offset_condition
    starts = stored_start_offsets(log.sparkSession, checkpoint, {0: 0} if offsets is None else offsets)
    scoped = log.filter((F.col("topic") == topic) & start_offset_condition(starts))
    return distinct_message_stream(scoped, redelivery_bound).select(*ENVELOPE_COLUMNS)


def start_console(df: DataFrame, checkpoint: str, num_rows: int = 20, output_mode: str = "complete",
                  available_now: bool = True) -> StreamingQuery:
    """Print the head of each micro-batch's result to the driver's console."""
    writer = (df.writeStream.format("console").outputMode(output_mode).option("numRows", int(num_rows))
              .option("truncate", "false").option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ranked_console(log: DataFrame, checkpoint: str, k: int = 10) -> StreamingQuery:
    """The running word totals, ranked, with the first ``k`` lines printed after each batch."""
    words = split_words(ok_post_stream(log))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    ranked = totals.orderBy(F.desc("total"), F.asc("word")).select(
        F.concat(F.col("word"), F.lit(" ("), F.col("total").cast("string"), F.lit(")")).alias("line"))
    return start_console(ranked, checkpoint, num_rows=k)


# ----------------------------------------------------------- live feed ingest

FEED_LINES = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("payload", T.StringType()),
])


def start_feed_ingest(spark: SparkSession, feed_folder: str, checkpoint: str, sink: str, n: int = 100,
                      terms: Iterable[str] = ("python",), languages: Iterable[str] = ("en",),
                      topic: str = "twitter", table: str = "feed_lines",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish qualifying feed lines as they arrive until ``n`` messages are out.

    The cap is a streaming ``limit``: its count lives in the checkpoint, so
    across micro-batches and restarts exactly ``n`` messages are published and
    later lines are read but not published. Within one micro-batch the lines
    taken are not ordered; the batch job ``feed_ingest_job`` gives the first
    ``n`` in arrival order.
    """
    from tidepool.functions.text import mentions_any
    from tidepool.operators.posts import classify_posts

    if isinstance(n, bool) or not isinstance(n, int) or n <= 0:
        raise ValueError(f"n must be a positive integer, not {n!r}")
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.parquet(table_path(feed_folder, table))
    checked = classify_posts(lines, "payload", ["received_at", "stream_id", "line_no"])
    qualifies = (F.col("reason").isNull() & F.col("lang").isin(list(languages))
                 & mentions_any(F.col("text"), list(terms)))
    msgs = checked.filter(qualifies).limit(n).select(
        F.lit(topic).alias("topic"), F.lit(None).cast(T.BinaryType()).alias("key"),
        F.encode("payload", "UTF-8").alias("value"), "stream_id", "line_no", "received_at")
    msgs = msgs.observe("published", F.count(F.lit(1)).alias("messages"))
    return (msgs.writeStream.format("parquet").outputMode("append").option("path", sink)
            .option("checkpointLocation", checkpoint).partitionBy("topic").trigger(availableNow=True).start())
