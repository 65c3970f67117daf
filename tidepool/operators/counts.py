"""Counts over posts: per-batch and running totals, rankings and top-k.

All counts are hash aggregates with a map-side partial step, so a hot word or
author is pre-combined in every task before the shuffle. Rankings never pull
the whole vocabulary into one task: top-k uses Spark's per-task top-k
(``TakeOrderedAndProject`` / ``WindowGroupLimit``) and the full ranking is a
range-partitioned sort with per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.posts import explode_hashtags, split_words
from tidepool.schemas import COORDINATES

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US


def utc_floor(ts: Column, unit_us: int) -> Column:
    """Start of the UTC minute, hour (or other unit) holding ``ts``, whatever the session time zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def batch_end(ts: Column, interval_us: int = SECOND_US) -> Column:
    """End of the half-open interval ``[s, s + interval)`` holding ``ts``; intervals are aligned to the epoch."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(interval_us)) + F.lit(interval_us))


def running_total(rows: DataFrame, time: str, amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows up to each row's ``time``, which no two rows share.

    Only hourly sums are added up in one frame; within an hour each task adds up its own rows.
    """
    hour = utc_floor(F.col(time), HOUR_US).alias("hour")
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(hour).agg(F.sum(amount).alias("sum")).select("hour", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"))
    own = F.sum(amount).over(Window.partitionBy("hour").orderBy(time))
    return rows.select("*", hour).withColumn("own", own).join(starts, "hour").withColumn(name, F.col("own") + F.col("before")).drop("hour", "own", "before")


def micro_batches(posts: DataFrame, interval_us: int = SECOND_US) -> DataFrame:
    """Tag each post with the end of its arrival batch (one-second batches by default)."""
    return posts.select(*COORDINATES, batch_end(F.col("timestamp"), interval_us).alias("batch_time"))


def batch_word_counts(posts: DataFrame, interval_us: int = SECOND_US) -> DataFrame:
    """Occurrences of each token within each batch."""
    words = split_words(posts.withColumn("batch_time", batch_end(F.col("timestamp"), interval_us)),
                        keep=["batch_time"])
    return words.groupBy("batch_time", "word").agg(F.count(F.lit(1)).alias("total"))


def batch_hashtag_counts(posts: DataFrame, interval_us: int = SECOND_US) -> DataFrame:
    """Occurrences of each hashtag (case-sensitive) within each batch, in a column named ``word``."""
    tags = explode_hashtags(posts.withColumn("batch_time", batch_end(F.col("timestamp"), interval_us)),
                            keep=["batch_time"])
    return tags.groupBy("batch_time", F.col("hashtag").alias("word")).agg(F.count(F.lit(1)).alias("total"))


def word_totals(posts: DataFrame) -> DataFrame:
    """Total occurrences of every token over all posts (the batch form of the running totals)."""
    return split_words(posts).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def hashtag_totals(posts: DataFrame) -> DataFrame:
    return explode_hashtags(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("total"))


def rank_order() -> list[Column]:
    """Total descending, then word ascending (UTF-8 byte order)."""
    return [F.desc("total"), F.asc("word")]


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """Exact 1-based position of every row in a total order, computed without a single-task sort.

    Rows are range-partitioned on the order (the partitioner splits even one
    huge tie group by the later sort keys), sorted within each partition and
    numbered locally. The result is checkpointed so that the per-partition row
    counts, a table with one row per partition, and the rows agree; the
    offsets are then broadcast back.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    numbered = ranged.withColumn("_mid", mid)
    numbered = numbered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    from tidepool.session import checkpoint_root
    checkpoint_root(spark)
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: a bounded, broadcastable table.
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_base"))
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_base") + F.col("_local") + 1).drop("_mid", "_part", "_local", "_base")


def ranked_words(totals: DataFrame) -> DataFrame:
    """Every word with its rank: total descending, then word ascending by UTF-8 bytes."""
    ranked = global_row_number(totals.select("word", "total"), rank_order(), "rank")
    return ranked.select(F.col("rank").cast(T.LongType()), "word", "total")


def top_words(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest totals, ranked 1..k with ties broken by word (a per-task top-k, then a merge)."""
    head = totals.select("word", "total").orderBy(*rank_order()).limit(int(k))
    w = Window.orderBy(*rank_order())
    return head.select(F.row_number().over(w).cast(T.IntegerType()).alias("rank"), "word", "total")


def top_k_per_group(counts: DataFrame, group: list[str], k: int = 10, value: str = "total",
                    label: str = "word") -> DataFrame:
    """Rows ranked 1..k within each group by ``value`` descending then ``label`` ascending.

    The ``row_number() <= k`` filter lets Spark insert a partial per-task group
    limit before the shuffle, so a hot group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(value), F.asc(label))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= int(k)).withColumn("rank", F.col("rank").cast(T.IntegerType()))


def top_words_per_language(posts: DataFrame, k: int = 10) -> DataFrame:
    counts = split_words(posts, keep=["lang"]).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("total"))
    return top_k_per_group(counts, ["lang"], k).select("lang", "rank", "word", "total")


def top_words_per_minute(posts: DataFrame, k: int = 10) -> DataFrame:
    minute = posts.withColumn("minute", utc_floor(F.col("timestamp"), MINUTE_US))
    counts = split_words(minute, keep=["minute"]).groupBy("minute", "word").agg(F.count(F.lit(1)).alias("total"))
    return top_k_per_group(counts, ["minute"], k).select("minute", "rank", "word", "total")


def approx_vocabulary_size(posts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact tokens and an HLL++ estimate of distinct tokens per hour of arrival."""
    hourly = split_words(posts.withColumn("hour", utc_floor(F.col("timestamp"), HOUR_US)), keep=["hour"])
    return hourly.groupBy("hour").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", relative_sd).cast(T.DoubleType()).alias("distinct_words"))


def post_delivery_lag_percentiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour of arrival: posts carrying a creation time, and approximate lag percentiles in ms.

    ``parsed`` is ``parse_posts(..., extras=["timestamp_ms"])`` filtered to ok rows.
    Lag is arrival minus creation; the percentile sketch is merged across tasks.
    """
    created = F.expr("try_cast(timestamp_ms AS BIGINT)")
    lagged = (parsed.filter(F.col("timestamp_ms").isNotNull())
              .select(utc_floor(F.col("timestamp"), HOUR_US).alias("hour"),
                      (F.unix_millis("timestamp") - created).alias("lag"))
              .filter(F.col("lag").isNotNull()))
    pct = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    agg = lagged.groupBy("hour").agg(F.count(F.lit(1)).alias("posts"), pct.alias("p"))
    return agg.select("hour", "posts", *[F.col("p")[i].cast(T.DoubleType()).alias(name)
                                         for i, name in enumerate(["p50", "p90", "p99"])])


def approx_top_hashtags(posts: DataFrame, share: float = 0.0075) -> DataFrame:
    """Heavy-hitter hashtags: those holding at least ``share`` of all hashtag occurrences.

    Counts come from a partially aggregated group-by; the total is a scalar
    subquery, so nothing is collected. The default share sits between the
    1% that must be reported and the 0.5% that must not.
    """
    counts = hashtag_totals(posts)
    total = counts.agg(F.sum("total")).scalar()
    return (counts.filter(F.col("total") >= total * F.lit(share))
            .select("hashtag", F.col("total").cast(T.DoubleType()).alias("estimated_count")))


def language_mix_per_hour(posts: DataFrame) -> DataFrame:
    """Posts per language (null as its own group) in each hour of arrival, with the language's share of the hour."""
    hourly = posts.select(utc_floor(F.col("timestamp"), HOUR_US).alias("hour"), "lang")
    counted = hourly.groupBy("hour", "lang").agg(F.count(F.lit(1)).alias("posts"))
    totals = hourly.groupBy("hour").agg(F.count(F.lit(1)).alias("hour_posts"))
    # One row per hour on the right: a small table whose broadcast Spark decides by size.
    joined = counted.join(totals, "hour")
    return joined.select("hour", "lang", "posts",
                         (F.col("posts") / F.col("hour_posts")).cast(T.DoubleType()).alias("share"))


def keyword_share_per_hour(posts: DataFrame, terms=("python",)) -> DataFrame:
    """Per hour and language: posts, posts mentioning a tracked term, and the matching share."""
    from tidepool.functions.text import mentions_any
    flagged = posts.select(utc_floor(F.col("timestamp"), HOUR_US).alias("hour"), "lang",
                           mentions_any(F.col("text"), list(terms)).cast(T.LongType()).alias("hit"))
    agg = flagged.groupBy("hour", "lang").agg(F.count(F.lit(1)).alias("posts"), F.sum("hit").alias("matching"))
    return agg.withColumn("share", (F.col("matching") / F.col("posts")).cast(T.DoubleType()))
