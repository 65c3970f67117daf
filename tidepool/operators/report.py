"""Report lines: the text the project prints for its results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Printed line prefixes, per kind of result.
SLIDING_PREFIX = "Num tweets: "
ROLLING_PREFIX = "Tweets total (1-min rolling): "
OFFSETS_PREFIX = "Offset range:"

def _text(c: str) -> Column:
    return F.col(c).cast("string")


def word_line() -> Column:
    return F.concat(F.col("word"), F.lit(" ("), _text("total"), F.lit(")"))


def format_lines(top: DataFrame, union: DataFrame, offsets: DataFrame) -> DataFrame:
    """Report rows of four kinds: ``word``, ``sliding``, ``rolling`` and ``offsets``."""
    null_ts = F.lit(None).cast(T.TimestampType())
    null_int = F.lit(None).cast(T.IntegerType())
    words = top.select(F.lit("word").alias("kind"), null_ts.alias("at"), null_int.alias("partition"),
                       F.col("rank").cast(T.IntegerType()).alias("rank"), word_line().alias("line"))
    windows = union.select(
        F.col("metric").alias("kind"), F.col("window_end").alias("at"), null_int.alias("partition"),
        null_int.alias("rank"),
        F.concat(F.when(F.col("metric") == "sliding", F.lit(SLIDING_PREFIX))
                 .otherwise(F.lit(ROLLING_PREFIX)), _text("total")).alias("line"))
    ranges = offsets.select(
        F.lit("offsets").alias("kind"), F.col("batch_time").alias("at"),
        F.col("partition").cast(T.IntegerType()).alias("partition"), null_int.alias("rank"),
        F.concat_ws(" ", F.lit(OFFSETS_PREFIX), F.col("topic"), _text("partition"), _text("from_offset"),
                    _text("until_offset")).alias("line"))
    return words.unionByName(windows).unionByName(ranges)
