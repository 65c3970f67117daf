"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import running_totals, stored


def assign_shards(sizes: DataFrame, shards: int, order: list[Column | str], size_column: str = "size") -> DataFrame:
    """Cut rows in the given order into ``shards`` runs of nearly equal total size.

    Every row starts at the total size of all rows before it, added up from
    per-partition totals. It goes to the shard in whose equal share of the
    whole the middle of the row lies, so a shard misses its share by at most one row's size.
    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).
    Sizes must not be negative; if all are 0, all rows go to shard 0. Ties in the order are
    broken by nothing, so the order should be unique for reruns to agree.
    """
    placed = stored(running_totals(sizes.withColumn("_one", F.lit(1)), order, {"_start": size_column, "_rank": "_one"}, "sizes"), "starts")
    total = placed.agg(F.sum(size_column)).first()[0] or 1
    middle = 2 * F.col("_start") + F.col(size_column)
    share = F.floor(middle * F.lit(shards) / F.lit(2 * total))
    placed = placed.withColumn("shard", F.least(share, F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *sizes.columns, "shard", (F.col("_rank") - F.col("_first")).alias("slot"))
