"""Sliding post counts of a live stream whose watermark drops late posts, and the posts it drops.

The watermark belongs to each topic partition: the greatest timestamp of its earlier offsets, less a bound. A
post is dropped from the windows that the watermark has passed and counted in its others. This depends on offsets alone, so results
are the same however the stream is cut into batches.

State per partition is its last offset, its greatest timestamp and the counts of windows that can still
take posts; a window leaves the state when the watermark passes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.operators import windows
from tidepool.operators.posts import parse_posts
from tidepool.schemas import COORDINATES
from tidepool.session import ship_package
from tidepool.streaming.keyedtable import batch_writer, read_latest

US = windows.US
STATE = "last long, greatest long, starts array<long>, totals array<long>"
#: ``total`` is a window's count so far in one partition. Rows with an offset are posts dropped from a window.
OUTPUT = "topic string, partition int, ws long, total long, offset long, lateness_ms long"
OUTPUT_COLUMNS = ["topic", "partition", "ws", "total", "offset", "lateness_ms"]
KEYS = ["topic", "partition", "ws", "offset"]


def count_partition(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, bound_us: int, length_us: int, slide_us: int) -> Iterator[pd.DataFrame]:
    """Take in a micro-batch's messages (offset, us, ok) of one topic partition."""
    last, greatest, starts, totals = state.get if state.exists else (-1, None, [], [])
    rows = pd.concat(chunks).sort_values("offset").drop_duplicates("offset")
    # Offsets up to the last one are copies that landed again.
    rows = rows[rows["offset"] > last]
    if rows.empty:
        return
    offset, us, ok = rows["offset"].to_numpy(), rows["us"].to_numpy(), rows["ok"].to_numpy(bool)
    before = np.maximum.accumulate(np.append(np.iinfo(np.int64).min // 2 if greatest is None else greatest, us))
    greatest, before = int(before[-1]), before[:-1]

    steps = np.arange(-(-length_us // slide_us)) * slide_us
    start = (us[ok] // slide_us * slide_us)[:, None] - steps
    holds = start + length_us > us[ok][:, None]
    dropped = holds & (start + length_us <= before[ok][:, None] - bound_us)
    post, _ = np.nonzero(dropped)
    late = pd.DataFrame({"ws": start[dropped], "offset": offset[ok][post], "lateness_ms": (before[ok] - us[ok])[post] // 1000})

    changed, added = np.unique(start[holds & ~dropped], return_counts=True)
    counts = dict(zip(starts, totals, strict=True))
    for ws, n in zip(changed.tolist(), added.tolist(), strict=True):
        counts[ws] = counts.get(ws, 0) + n
    now = pd.DataFrame({"ws": changed, "total": [counts[ws] for ws in changed.tolist()]})
    still_open = {ws: n for ws, n in counts.items() if ws + length_us > greatest - bound_us}
    state.update((int(offset[-1]), greatest, list(still_open), list(still_open.values())))
    out = pd.concat([now, late]).assign(topic=key[0], partition=key[1])
    yield out.reindex(columns=OUTPUT_COLUMNS).astype({"ws": "int64", "total": "Int64", "offset": "Int64", "lateness_ms": "Int64"})


def start_watermarked_count(log: DataFrame, checkpoint: str, sink: str, bound_s: float = 60, length_s: int = 60, slide_s: int = 5,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Count posts per window over a stream of envelopes, each partition in offset order; ``bound_s`` is how late a post may be."""
    ship_package(log.sparkSession)
    sizes = [round(s * US) for s in (bound_s, length_s, slide_s)]

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return count_partition(key, chunks, state, *sizes)

    messages = parse_posts(log.select(*COORDINATES, "timestamp", "value")).select(
        *COORDINATES, F.unix_micros("timestamp").alias("us"), (F.col("status") == "ok").alias("ok"))
    counted = messages.groupBy("topic", "partition").applyInPandasWithState(step, OUTPUT, STATE, "update", GroupStateTimeout.NoTimeout)
    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_writer(sink, KEYS))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_dropped_posts(spark: SparkSession, sink: str) -> DataFrame:
    """Every post that was dropped from a window: its coordinates, the window and how late it was."""
    rows = read_latest(spark, sink, KEYS).filter("offset is not null")
    return rows.select(*COORDINATES, F.timestamp_micros("ws").alias("window_start"), "lateness_ms")


def read_watermarked_count(spark: SparkSession, sink: str, length_s: int = 60, slide_s: int = 5) -> DataFrame:
    """Posts counted in and dropped from every window so far, idle windows included."""
    rows = read_latest(spark, sink, KEYS)
    per_window = rows.groupBy("ws").agg(
        F.sum("total").alias("total"), F.count("offset").alias("dropped"), F.max("lateness_ms").alias("max_lateness_ms"))
    return windows.fill_idle(per_window, slide_s * US, length_s * US, ["total", "dropped"])
