"""Message sinks: a topic folder (Parquet, ``topic=``/``partition=`` directories) or a live Kafka topic.

Writes are idempotent where a retry can repeat them: a micro-batch writes into
its own ``batch_id=`` directory with overwrite, so a replayed batch replaces
its earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["topic", "partition", "key", "value"]


def write_topic_folder(messages: DataFrame, folder: str, mode: str = "append",
                       order_within_partition: list[str] | None = None) -> DataFrame:
    """Write (topic, partition, key, value[, ...]) rows as a folder partitioned by topic and partition; return it read back.

    Rows of one topic partition are written in ``order_within_partition``, the
    order a broker would assign offsets in: by many tasks, whose files follow each other by name.
    """
    out = messages
    if order_within_partition:
        order = ["topic", "partition", *order_within_partition]
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    out.write.mode(mode).partitionBy("topic", "partition").parquet(folder)
    return read_written(messages, folder)


def read_written(frame: DataFrame, folder: str) -> DataFrame:
    """What was written from ``frame``, with its types: none is guessed from folder names or missing files."""
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Publish (key, value[, topic, partition]) rows to Kafka with Spark's Kafka sink."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={int(batch_id)}"


def idempotent_batch_writer(folder: str, partition_by: list[str] | None = None,
                            max_records_per_file: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own directory, overwriting on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(batch_folder(folder, batch_id))
    return write


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Everything written by an idempotent batch writer, with its ``batch_id`` column."""
    reader = spark.read.option("basePath", folder)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/batch_id=*")
