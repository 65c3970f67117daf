"""Posting sessions: runs of an author's posts with no silence of ``gap`` or more.

A session is a maximal run of one author's posts, in time order, where each
post arrives less than ``gap`` seconds after the previous one. Sessions split
the bursts of relay accounts, which post without pause, from steady posters.

Sessionising is sequential per author, and one author may hold a large share
of all posts, so the work is not grouped by author alone:

1. Each author's timeline is cut into UTC minute blocks, and sessions are found
   within each (author, block) by a window over that block only. A hot author
   is spread over as many tasks as it has active minutes.
2. Sessions strictly between the first and the last of their block cannot
   touch another block, so they are final.
3. Only the first and last session of every block (at most two rows per
   author-minute, whatever the posting rate) are stitched across blocks by a
   window per author, and stitched runs are summed.

Posts without a timestamp cannot be placed in time; each forms its own session
with null bounds, so every post is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.counts import MINUTE_US, SECOND_US, utc_floor


def _starts_new(ts, prev_end, gap_us: int):
    """True where ``ts`` opens a session: no earlier post, no time, or a silence of at least ``gap_us``."""
    return (ts.isNull() | prev_end.isNull()
            | ((F.unix_micros(ts) - F.unix_micros(prev_end)) >= F.lit(gap_us)))


def author_activity_sessions(posts: DataFrame, gap_seconds: int = 300, block_us: int = MINUTE_US) -> DataFrame:
    """One row per posting session: ``author, session_start, session_end, posts``.

    ``session_start`` and ``session_end`` are the first and last post times of
    the session; ``posts`` counts its posts (duplicates of one post included if
    the input holds them). Authors are compared as exact strings; a null author
    is its own author.
    """
    if isinstance(gap_seconds, bool) or not isinstance(gap_seconds, int) or gap_seconds <= 0:
        raise ValueError("gap_seconds must be a positive integer")
    gap_us = gap_seconds * SECOND_US
    ts = F.col("timestamp")
    timed = posts.select("author", ts.alias("ts"), utc_floor(ts, block_us).alias("block"))

    in_block = Window.partitionBy("author", "block").orderBy("ts")
    flagged = timed.withColumn("new", _starts_new(F.col("ts"), F.lag("ts").over(in_block), gap_us).cast("int"))
    numbered = flagged.withColumn("sid", F.sum("new").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    local = numbered.groupBy("author", "block", "sid").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("posts"))
    # Same partitioning as the block window above, so this adds no shuffle.
    per_block = Window.partitionBy("author", "block")
    local = local.withColumn("last_sid", F.max("sid").over(per_block))

    columns = ["author", "session_start", "session_end", "posts"]
    is_edge = (F.col("sid") == 1) | (F.col("sid") == F.col("last_sid"))
    inner = local.where(~is_edge).select(*columns)

    edges = local.where(is_edge)
    along_author = Window.partitionBy("author").orderBy(F.col("session_start").asc_nulls_first(), "block", "sid")
    prev_end = F.lag("session_end").over(along_author)
    stitched = (edges.withColumn("new", _starts_new(F.col("session_start"), prev_end, gap_us).cast("int"))
                .withColumn("run", F.sum("new").over(along_author.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("author", "run")
                .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                     F.sum("posts").alias("posts")))
    return inner.unionByName(stitched.select(*columns))
