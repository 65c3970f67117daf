"""Audit replicas of web archives with hash trees.

Every record is hashed. The hashes of the records in one range of offsets are hashed
together, then those of neighbouring ranges, up to one root per file. Two
replicas are compared from the roots down, and only below ranges that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import stored


def hash_tree(records: DataFrame, span: int, fanout: int, levels: int) -> DataFrame:
    """All nodes (level, file, place, digest) of the trees of all files.

    ``records`` has (file, offset, payload). A node of level 0 is an offset, one of level 1 a
    range of ``span`` bytes, and each further level joins ``fanout`` ranges. So no node gathers more
    than ``span`` or ``fanout`` hashes of distinct places. Repeated records count, in any order.
    """
    record = F.sha2(F.coalesce(F.col("payload").cast("binary"), F.lit(b"")), 256)
    level = records.select("file", F.col("offset").cast("long").alias("place"), record.alias("digest"))
    nodes = None
    for k in range(levels):
        width = {0: 1, 1: span}.get(k, fanout)
        parts = F.array_sort(F.collect_list(F.struct("place", "digest")))
        text = F.concat_ws(",", F.transform(parts, lambda p: F.concat_ws(":", p["place"].cast("string"), p["digest"])))
        level = stored(level.groupBy("file", F.floor(F.col("place") / width).alias("above")).agg(F.sha2(text, 256).alias("digest")).select(
            "file", F.col("above").alias("place"), "digest"), "tree")
        own = level.select(F.lit(k).alias("level"), "*")
        nodes = own if nodes is None else nodes.union(own)
    return nodes


def audit_replicas(original: DataFrame, replica: DataFrame, span: int = 1 << 20, fanout: int = 16) -> DataFrame:
    """Records that differ between two copies of the same files.

    Both have (file, offset, payload). Returns file, offset and ``fault``: ``changed``, ``missing`` (only in
    the original) or ``extra`` (only in the replica). A null payload counts as empty; rows without file or offset are left out.
    """
    known = "file is not null and offset >= 0"
    original, replica = (r.select("file", "offset", "payload").filter(known) for r in (original, replica))
    end = max((r.agg(F.max("offset")).first()[0] or 0) for r in (original, replica))
    levels, width = 2, span
    while width <= end:
        levels, width = levels + 1, width * fanout
    left, right = (hash_tree(r, span, fanout, levels) for r in (original, replica))
    open_ranges = None
    for k in reversed(range(levels)):
        a, b = (t.filter(F.col("level") == k).select("file", "place", F.col("digest").alias(name)) for t, name in ((left, "a"), (right, "b")))
        if open_ranges is not None:
            below = F.floor(F.col("place") / {0: span}.get(k, fanout)).alias("above")
            a, b = (t.select("*", below).join(open_ranges, ["file", "above"], "left_semi").drop("above") for t in (a, b))
        differing = a.join(b, ["file", "place"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
        if k:
            open_ranges = stored(differing.select("file", F.col("place").alias("above")), "differing")
    fault = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return differing.select("file", F.col("place").alias("offset"), fault.alias("fault"))
