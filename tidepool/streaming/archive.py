"""Topics archived as hourly files that batch jobs and streams read in place of the log.

Files lie in ``topic=/partition=/day=/hour=`` folders by the UTC hour of their messages, so a late message
joins its own hour. They are written by Spark's file sink: its log names the files of each finished
increment, and readers follow it, so they see all of an increment or nothing of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.counts import utc_floor
from tidepool.schemas import ENVELOPE, ENVELOPE_COLUMNS
from tidepool.streaming.jobs import distinct_message_stream

HOUR_US = 3_600_000_000
ARCHIVED = T.StructType([*ENVELOPE.fields, T.StructField("day", T.DateType()), T.StructField("hour", T.IntegerType())])


def start_archive(log: DataFrame, folder: str, redelivery_bound: str | None = None, messages_per_file: int = 1_000_000,
                  available_now: bool = True) -> StreamingQuery:
    """Add the messages of a stream of envelopes to the archive in ``folder``, each once.

    An hour of a partition is written by one task for every ``messages_per_file`` offsets.
    """
    hours = F.floor(F.unix_micros("timestamp") / F.lit(HOUR_US))
    rows = distinct_message_stream(log, redelivery_bound).select(
        *ENVELOPE_COLUMNS, F.date_from_unix_date(F.floor(hours / 24).cast("int")).alias("day"), F.pmod(hours, F.lit(24)).cast("int").alias("hour"))
    files = rows.repartition("topic", "partition", "day", "hour", F.floor(F.col("offset") / messages_per_file))
    writer = files.writeStream.format("parquet").outputMode("append").partitionBy("topic", "partition", "day", "hour")
    writer = writer.option("path", f"{folder}/messages").option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived messages as envelopes; ``day`` and ``hour`` select files."""
    return spark.read.schema(ARCHIVED).parquet(f"{folder}/messages").select(*ENVELOPE_COLUMNS, "day", "hour")


def read_archive_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive as a stream of envelopes, which can stop and resume between files."""
    reader = spark.readStream.schema(ARCHIVED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder}/messages").select(*ENVELOPE_COLUMNS)


def archive_manifest(archived: DataFrame) -> DataFrame:
    """What each hour of each topic partition holds."""
    hour = utc_floor(F.col("timestamp"), HOUR_US).alias("hour")
    return archived.groupBy("topic", "partition", hour).agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")).alias("value_bytes"))
