"""Per-batch head of the ranked running word totals, as a console would print it after each batch.

For every batch b the wanted rows are the top k of all running totals at b.
Because totals only grow, a word in that top k was in the top k of the words
updated at its last update. So with U(b) = the top k among words updated at b
(with their new totals), the head at b is the top k of the union of U(b') for
b' <= b, keeping each word's largest total. That "top k of a union" is
associative, which makes it a parallel prefix scan:

1. U(b) per batch, from running totals per word. They are summed within
   (word, day) and each day gets the word's total of earlier days, so a word
   that is in every batch is spread over its days.
2. A top-k summary per hour block and per day; each block gets a carry-in,
   the top k of everything before it: from day to day by a scan over the day
   summaries (k rows a day), from hour to later hours within a day.
3. Within a block, a short ordered scan in Arrow batches (at most k rows per
   batch second plus the carry-in) emits the head for each batch.

No step holds more than one block of k-row lists, whatever the input size.
Most counts never matter for a head: :func:`can_lead` tells which do, before they are shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.counts import HOUR_US, MINUTE_US, batch_word_counts, top_k_per_group, top_words, utc_floor, word_totals
from tidepool.session import checkpoint_root, ship_package, task_count

DAY_US = 24 * HOUR_US
# Bounds the memory of a task that sorts counts to add them up.
COUNTS_PER_TASK = 500_000

# Times pass through pandas as epoch microseconds, which no time zone changes.
HEAD_SCHEMA = T.StructType([
    T.StructField("batch_time", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("word", T.StringType()), T.StructField("total", T.LongType()),
])


def _top_k(df: DataFrame, group: str, k: int) -> DataFrame:
    best = df.groupBy(group, "word").agg(F.max("total").alias("total"))
    return top_k_per_group(best, [group], k).drop("rank")


def _scan_block(k: int, before: bool = False):
    """Scan the updates of a block in time order and give the head after each time, or ``before`` it. One without a word only names a time."""
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        carry = pdf[pdf["kind"] == 0]
        state = dict(zip(carry["word"].tolist(), carry["total"].tolist()))
        updates = pdf[pdf["kind"] == 1].sort_values("batch_time", kind="stable")
        times = updates["batch_time"].tolist()
        words = updates["word"].tolist()
        totals = updates["total"].tolist()
        out_time, out_rank, out_word, out_total = [], [], [], []
        i, n = 0, len(times)
        while i < n:
            batch_time = times[i]
            earlier = list(state.items())
            while i < n and times[i] == batch_time:
                if words[i] is not None and totals[i] > state.get(words[i], -1):
                    state[words[i]] = totals[i]
                i += 1
            head = sorted(state.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]
            state = dict(head)
            for rank, (word, total) in enumerate(earlier if before else head, start=1):
                out_time.append(batch_time)
                out_rank.append(rank)
                out_word.append(word)
                out_total.append(int(total))
        # Types are given, as a block may have no rows.
        return pd.DataFrame({"batch_time": pd.Series(out_time, dtype="int64"), "rank": pd.Series(out_rank, dtype="int32"),
                             "word": pd.Series(out_word, dtype=object), "total": pd.Series(out_total, dtype="int64")})
    return scan


def running_totals(batch_counts: DataFrame) -> DataFrame:
    """The total of each word up to and including each batch that holds it: batch_time, word, total.

    A task gets about ``COUNTS_PER_TASK`` rows at most, and all rows of a word and day.
    """
    spark = batch_counts.sparkSession
    daily = batch_counts.select("batch_time", "word", "total", utc_floor(F.col("batch_time"), DAY_US).alias("day"))
    # Two branches read the counts; writing them once saves parsing the log twice.
    checkpoint_root(spark)
    daily = daily.checkpoint(eager=True)
    earlier_days = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.groupBy("word", "day").agg(F.sum("total").alias("in_day"), F.count(F.lit(1)).alias("batches")).select(
        "word", "day", "batches", F.coalesce(F.sum("in_day").over(earlier_days), F.lit(0)).alias("total")).checkpoint(eager=True)
    rows = carried.agg(F.sum("batches")).first()[0] or 0
    # What a word had before a day is a row without a time, the first of that day. A join would broadcast or sort the whole vocabulary.
    before = carried.filter("total > 0").select(F.lit(None).cast("timestamp").alias("batch_time"), "word", "total", "day")
    within = Window.partitionBy("word", "day").orderBy(F.asc_nulls_first("batch_time")).rowsBetween(Window.unboundedPreceding, 0)
    dealt = daily.unionByName(before).repartition(task_count(spark, rows, COUNTS_PER_TASK), "word", "day")
    return dealt.select("batch_time", "word", F.sum("total").over(within).alias("total")).filter("batch_time is not null and word is not null")


def can_lead(posts: DataFrame, k: int = 10) -> Column:
    """A condition on the batch word counts of ``posts``: false where a word is in no top ``k`` of that batch or a later one.

    Once ``k`` words have more than another word has in the end, that word is in no head any more. So for some numbers of
    the most frequent words, all others are left out from the minute on in which the top ``k`` have passed them.
    """
    sizes = [2 * k, 8 * k, 32 * k]
    ranked = sorted(top_words(word_totals(posts), sizes[-1] + 1).collect())
    most_of_others = {size: ranked[size].total for size in sizes if size < len(ranked) and ranked[size].total < ranked[k - 1].total}
    if not most_of_others:
        return F.lit(True)
    leaders = batch_word_counts(posts, MINUTE_US).filter(F.col("word").isin([r.word for r in ranked[:k]]))
    so_far = leaders.withColumn("total", F.sum("total").over(Window.partitionBy("word").orderBy("batch_time")))
    passed = so_far.groupBy("word").agg(*(
        F.min(F.when(F.col("total") > most, F.unix_micros("batch_time"))).alias(f"past_{size}") for size, most in most_of_others.items()))
    all_passed = passed.agg(*(F.max(f"past_{size}").alias(f"past_{size}") for size in most_of_others)).first()
    condition = F.lit(True)
    for size in most_of_others:
        frequent = F.col("word").isin([r.word for r in ranked[:size]])
        condition &= frequent | (F.unix_micros("batch_time") <= all_passed[f"past_{size}"])
    return condition


def running_heads(batch_counts: DataFrame, k: int = 10, batches: DataFrame | None = None) -> DataFrame:
    """Top ``k`` running totals after each batch: batch_time, rank, word, total.

    ``batch_counts`` has one row per (batch_time, word) with that batch's ``total``. Where it holds only words that
    :func:`can_lead`, ``batches`` gives the ``batch_time`` of every batch, as some may have no such word.
    Blocks are hours inside days: a block's scan reads at most ``k`` rows per
    batch second of that hour plus its carry-in.
    """
    updated = top_k_per_group(running_totals(batch_counts), ["batch_time"], k).drop("rank")
    if batches is not None:
        updated = updated.unionByName(batches.select("batch_time", F.lit(None).cast("string").alias("word"), F.lit(0).alias("total")))
    updated = updated.withColumn("block", utc_floor(F.col("batch_time"), HOUR_US)).withColumn(
        "day", utc_floor(F.col("batch_time"), DAY_US))
    # At most k rows per batch: every later step reads this small table, so it is
    # written once (which also cuts the lineage back to the raw log).
    updated = updated.checkpoint(eager=True)
    block_sum = _top_k(updated.filter("word is not null"), "block", k).withColumn("day", utc_floor(F.col("block"), DAY_US))
    day_sum = _top_k(block_sum, "day", k)
    one_hour = F.expr("INTERVAL 1 HOUR")
    last_hour_of_day = F.col("day") + F.expr("INTERVAL 23 HOURS")
    ship_package(batch_counts.sparkSession)
    # Carry-in of a day: the top k of all earlier days.
    days = day_sum.select(F.lit(0).alias("block"), F.lit(1).alias("kind"), F.unix_micros("day").alias("batch_time"), "word", "total")
    day_carry = days.groupBy("block").applyInPandas(_scan_block(k, before=True), HEAD_SCHEMA).select(
        F.timestamp_micros("batch_time").alias("day"), "word", "total")
    # Carry-in of an hour: its day's carry-in and the earlier hours of the same day.
    from_day = day_carry.select(F.explode(F.sequence(F.col("day"), last_hour_of_day, one_hour)).alias("block"),
                                "word", "total")
    within_day = block_sum.filter(F.col("block") < last_hour_of_day).select(
        F.explode(F.sequence(F.col("block") + one_hour, last_hour_of_day, one_hour)).alias("block"),
        "word", "total")
    carry = _top_k(from_day.unionByName(within_day), "block", k)
    busy = updated.select("block").distinct()
    carry = carry.join(busy, "block", "left_semi")
    rows = (carry.select("block", F.lit(None).cast(T.LongType()).alias("batch_time"), "word", "total",
                         F.lit(0).alias("kind"))
            .unionByName(updated.select("block", F.unix_micros("batch_time").alias("batch_time"), "word", "total", F.lit(1).alias("kind"))))
    heads = rows.groupBy("block").applyInPandas(_scan_block(k), HEAD_SCHEMA)
    return heads.withColumn("batch_time", F.timestamp_micros("batch_time"))


def console_preview(batch_counts: DataFrame, k: int = 10, batches: DataFrame | None = None) -> DataFrame:
    """The report lines ``word (total)`` of the top ``k`` running totals after each batch."""
    heads = running_heads(batch_counts, k, batches)
    line = F.concat(F.col("word"), F.lit(" ("), F.col("total").cast("string"), F.lit(")"))
    return heads.select("batch_time", "rank", line.alias("line"))
