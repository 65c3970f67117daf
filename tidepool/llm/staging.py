"""Intermediate tables in shared storage, and global running totals built from per-partition ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import fresh_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back: later
    steps start from the files, also after an executor is lost."""
    folder = fresh_folder(frame.sparkSession, label)
    frame.write.mode("overwrite").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def running_totals(frame: DataFrame, order: list, amounts: dict[str, str], label: str) -> DataFrame:
    """Add global running totals over a total order without a global sort in one task.

    ``amounts`` maps new columns to the columns they add up; a row gets the sum over
    all rows before it. Rows are range-partitioned by ``order`` and stored with their
    partition's number. Each partition's total is one row, and a running sum over those
    rows gives every partition its start. Columns named ``_part`` must not exist.
    """
    ranged = stored(frame.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), label)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part").agg(*(F.sum(c).alias(f"_{new}") for new, c in amounts.items())).select(
        "_part", *(F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in amounts))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.select("*", *(F.coalesce(F.sum(c).over(within), F.lit(0)).alias(new) for new, c in amounts.items()))
    joined = inner.join(starts, "_part")
    return joined.select(*frame.columns, *((F.col(new) + F.col(f"_{new}")).cast("long").alias(new) for new in amounts))
