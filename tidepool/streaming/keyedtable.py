"""A table of running results that a stream updates batch by batch.

Every micro-batch writes the rows that changed. A reader wants the latest row of each key, and should neither
open the files of every batch so far nor see half a batch. So when ten batches have come together they are merged
into one folder, ten of those into a larger one, and so on, and a manifest names the folders that count.

Folders are never changed once written. The manifest has two slots which are written in turn, so the one before
stays readable, and a batch that is repeated after a failure starts again from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "version long, batch_id long, level int, data string"


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for every key."""
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *(c for c in values if c != "batch_id"))).alias("latest"))
    return latest.select(*keys, "latest.*")


def _manifests(spark: SparkSession, folder: str) -> list[list[tuple]]:
    """Both manifests as rows of (version, batch_id, level, data), the newest first; a folder is (level, data) up to a batch."""
    try:
        rows = spark.read.schema(MANIFEST).option("ignoreMissingFiles", "true").parquet(f"{folder}/manifest/slot=*").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    versions = sorted({r.version for r in rows}, reverse=True)
    return [sorted(tuple(r) for r in rows if r.version == version) for version in versions]


def _read(spark: SparkSession, folders: list[tuple]) -> DataFrame:
    return spark.read.parquet(*(data for *_, data in folders))


def batch_writer(folder: str, keys: Sequence[str], fan_in: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the changed rows of each batch, and merges ``fan_in`` folders of a level at a time."""
    folder = folder.rstrip("/")

    def stored(rows: DataFrame) -> str:
        data = f"{folder}/data/{uuid.uuid4().hex}"
        rows.write.parquet(data)
        return data

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        manifests = _manifests(spark, folder)
        # A repeated batch finds itself in the newest manifest and goes on from the one before.
        before = next((m for m in manifests if m[-1][1] < batch_id), [])
        if manifests and not before and batch_id > 0:
            raise ValueError(f"{folder} already holds later batches than {batch_id}")
        held = [*before, (0, batch_id, 0, stored(batch.withColumn("batch_id", F.lit(batch_id).cast("long"))))]
        while len(held) >= fan_in and len({level for _, _, level, _ in held[-fan_in:]}) == 1:
            merged = latest_per_key(_read(spark, held[-fan_in:]), keys)
            held[-fan_in:] = [(0, batch_id, held[-1][2] + 1, stored(merged))]
        version = manifests[0][0][0] + 1 if manifests else 0
        if before and version % 2 == before[0][0] % 2:
            version += 1
        rows = spark.createDataFrame([(version, *rest) for _, *rest in held], MANIFEST)
        rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/manifest/slot={version % 2}")

    return write


def read_latest(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key, from a number of folders that grows with the logarithm of the number of batches."""
    manifests = _manifests(spark, folder.rstrip("/"))
    if not manifests:
        raise ValueError(f"no batch has been written to {folder}")
    return latest_per_key(_read(spark, manifests[0]), keys).drop("batch_id")
