"""Topic logs: landed envelopes read as batch tables or streams.

A landed log may hold several copies of one message (redelivery into the
landing table). A message is identified by (topic, partition, offset) and its
copies are identical, so every job that counts messages first reduces the log
with :func:`distinct_messages`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.schemas import COORDINATES, ENVELOPE, ENVELOPE_COLUMNS



def table_path(base_dir: str, name: str) -> str:
    """A landed table by name: one file, a folder of part files, or several of either that start with the name."""
    return f"{base_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, name))


def read_log(spark: SparkSession, base_dir: str, tables: Iterable[str] = ("post_log", "event_log")) -> DataFrame:
    """The envelope rows of one or more landed topic logs, with the declared envelope schema."""
    frames = [read_table(spark, base_dir, t).select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])
              for t in tables]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_log_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic log read as a stream of envelope rows.

    ``folder`` can hold several logs; files and folders are selected as in ``table_path``.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(table_path(folder, table))


def kafka_stream_options(bootstrap_servers: str, topics: str | None = None,
                         offsets: Mapping[str, Mapping[int, int]] | None = None) -> dict:
    """Options for reading the same envelopes from a live Kafka cluster with ``format("kafka")``.

    Either subscribe to a comma-separated topic list from the earliest offsets,
    or assign explicit per-partition start offsets. Once a query has a
    checkpoint, Spark takes offsets from it and ignores these.
    """
    import json
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if offsets:
        opts["assign"] = json.dumps({t: sorted(int(p) for p in parts) for t, parts in offsets.items()})
        opts["startingOffsets"] = json.dumps({t: {str(p): int(o) for p, o in parts.items()}
                                              for t, parts in offsets.items()})
    else:
        opts["subscribe"] = topics or "event"
        opts["startingOffsets"] = "earliest"
    return opts


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str | None = None,
                      offsets: Mapping[str, Mapping[int, int]] | None = None) -> DataFrame:
    """Live topics as a stream of the same envelope rows (needs Spark's Kafka package)."""
    options = kafka_stream_options(bootstrap_servers, topics, offsets)
    return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def distinct_messages(log: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per message (topic, partition, offset).

    Landed copies of a message are identical rows, so a plain ``distinct`` over
    the projected columns is exact; it plans as a hash aggregate with a
    map-side partial step (a key-only ``dropDuplicates`` would keep binary
    columns through a sort-based aggregate). Project first so the shuffle
    carries only what the caller uses.
    """
    cols = list(columns) if columns is not None else list(log.columns)
    for c in COORDINATES:
        if c not in cols:
            cols.append(c)
    return log.select(*cols).distinct()


def _topic_filter(topics: Iterable[str]) -> Column:
    return F.col("topic").isin(list(topics))


def topic_subscribe(log: DataFrame, topics: str = "event") -> DataFrame:
    """Every message of a comma-separated topic list, from the earliest offset.

    Names are matched exactly (no trimming, case-sensitive); unknown names add nothing.
    """
    names = topics.split(",")
    return distinct_messages(log.filter(_topic_filter(names)), ENVELOPE_COLUMNS).select(*ENVELOPE_COLUMNS)


def start_offset_condition(offsets: Mapping[int, int]) -> Column:
    """True for rows at or after the start offset of their partition; partitions not named start at 0."""
    if not offsets:
        return F.lit(True)
    starts = F.create_map(*[x for p, o in sorted(offsets.items()) for x in (F.lit(int(p)), F.lit(int(o)))])
    start = F.element_at(starts, F.col("partition"))
    return start.isNull() | (F.col("offset") >= start)


def topic_scan(log: DataFrame, topic: str = "twitter",
               offsets: Mapping[int, int] | DataFrame | None = None) -> DataFrame:
    """Messages of one topic from explicit per-partition start offsets.

    Every partition is read: a named partition from its start offset, any other
    from its beginning. (The default names partition 0 at offset 0.) Offsets may also
    come as a table of (topic, partition, start_offset).
    """
    scoped = log.filter(F.col("topic") == topic)
    if isinstance(offsets, DataFrame):
        starts = offsets.filter(F.col("topic") == topic).groupBy("partition").agg(F.max("start_offset").alias("start_offset"))
        scoped = scoped.join(starts, "partition", "left").filter("start_offset is null or offset >= start_offset")
    else:
        scoped = scoped.filter(start_offset_condition({0: 0} if offsets is None else offsets))
    return distinct_messages(scoped.select(*ENVELOPE_COLUMNS), ENVELOPE_COLUMNS).select(*ENVELOPE_COLUMNS)


def replay_offset_range(log: DataFrame, topic: str, ranges: Mapping[int, tuple[int, int]]) -> DataFrame:
    """Messages of a topic inside a half-open offset range per named partition."""
    if not ranges:
        return distinct_messages(log.filter(F.lit(False)), ENVELOPE_COLUMNS).select(*ENVELOPE_COLUMNS)
    cond = F.lit(False)
    for p, (lo, hi) in sorted(ranges.items()):
        cond = cond | ((F.col("partition") == int(p)) & (F.col("offset") >= int(lo)) & (F.col("offset") < int(hi)))
    scoped = log.filter((F.col("topic") == topic) & cond)
    return distinct_messages(scoped, ENVELOPE_COLUMNS).select(*ENVELOPE_COLUMNS)


def replay_head(log: DataFrame, topic: str = "twitter", n: int = 42) -> DataFrame:
    """The first ``n`` messages of a topic from its beginning, ordered by offset then partition.

    Their coordinates are picked first, so only the payloads of those ``n`` messages are shuffled.
    """
    scoped = log.filter(F.col("topic") == topic).select(*ENVELOPE_COLUMNS)
    head = scoped.select(*COORDINATES).distinct().orderBy("offset", "partition").limit(int(n))
    # The head holds at most n rows, so numbering it in one ordered frame is bounded.
    w = Window.orderBy("offset", "partition")
    head = head.withColumn("seq", F.row_number().over(w).cast(T.IntegerType()))
    return scoped.join(head, COORDINATES).select(*ENVELOPE_COLUMNS, "seq").distinct()
