"""Current events as a table keyed by event id, and the parent links between them.

The merged table is built by an associative reduction (latest candidate per
id, summed versions), so applying the log in increments gives the same table
as one pass. Parent chains are resolved by pointer doubling: each round joins
every unfinished event with its current ancestor, halving the remaining
distance, so a chain of length d takes about log2(d) rounds of distributed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.schemas import EVENT_COLUMNS

MERGED_COLUMNS = [*EVENT_COLUMNS, "versions", "last_partition", "last_offset", "last_timestamp"]
STATE_COLUMNS = ["event_id", "deleted", *[c for c in MERGED_COLUMNS if c != "event_id"]]
_PAYLOAD = [c for c in EVENT_COLUMNS if c != "event_id"]


def merge_candidates(decoded: DataFrame) -> DataFrame:
    """Upsert candidates from decoded event messages in the state layout.

    Ok rows are versions of ``event_id``; a null value with a decodable key is
    a deletion of ``key_id``. Zero-length values and errors are ignored.
    """
    ok = decoded.filter(F.col("status") == "ok").select(
        "event_id", F.lit(False).alias("deleted"), *_PAYLOAD, F.lit(1).cast(T.LongType()).alias("versions"),
        F.col("partition").alias("last_partition"), F.col("offset").alias("last_offset"),
        F.col("timestamp").alias("last_timestamp"))
    deletions = decoded.filter(F.col("value").isNull() & F.col("key_id").isNotNull()).select(
        F.col("key_id").alias("event_id"), F.lit(True).alias("deleted"),
        *[F.lit(None).cast(ok.schema[c].dataType).alias(c) for c in _PAYLOAD],
        F.lit(0).cast(T.LongType()).alias("versions"),
        F.col("partition").alias("last_partition"), F.col("offset").alias("last_offset"),
        F.col("timestamp").alias("last_timestamp"))
    return ok.unionByName(deletions)


def reduce_state(candidates: DataFrame) -> DataFrame:
    """Latest candidate per id by (timestamp, partition, offset); versions summed. Keeps tombstones."""
    latest = F.max(F.struct(F.col("last_timestamp"), F.col("last_partition"), F.col("last_offset"),
                            F.col("deleted"), *[F.col(c) for c in _PAYLOAD]))
    agg = candidates.groupBy("event_id").agg(latest.alias("m"), F.sum("versions").alias("versions"))
    return agg.select("event_id", "m.deleted", *[F.col(f"m.{c}").alias(c) for c in _PAYLOAD], "versions",
                      "m.last_partition", "m.last_offset", "m.last_timestamp")


def upsert(state: DataFrame | None, decoded_increment: DataFrame) -> DataFrame:
    """Apply one increment of decoded messages to a merge state (or start one)."""
    cands = merge_candidates(decoded_increment)
    if state is not None:
        cands = state.select(*STATE_COLUMNS).unionByName(cands)
    return reduce_state(cands)


def current_events(state: DataFrame) -> DataFrame:
    """The merged table: one row per id whose latest candidate is a version, not a deletion."""
    return state.filter(~F.col("deleted")).select(*MERGED_COLUMNS)


def orphan_events(events: DataFrame) -> DataFrame:
    """Events whose parent id names no current event."""
    ids = events.select(F.col("event_id").alias("event_parent_id"))
    with_parent = events.filter(F.col("event_parent_id").isNotNull()).select("event_id", "event_parent_id")
    return with_parent.join(ids, "event_parent_id", "left_anti").select("event_id", "event_parent_id")


def tree_roots(events: DataFrame, checkpoint=None) -> DataFrame:
    """Root, depth and flags for every current event by following parent links.

    State per event: ``ptr`` (the ancestor reached), ``dist`` (links followed)
    and, once finished, ``root``/``missing``. An event is finished when its
    ancestor is a root or names a missing parent. Each round an unfinished
    event jumps to its ancestor's ancestor. When a round finishes no new event,
    every event still unfinished lies on or leads into a cycle.
    ``checkpoint`` cuts the lineage of each round (``DataFrame.checkpoint`` by default).
    """
    cut = checkpoint or (lambda df: df.checkpoint(eager=True))

    def settle(df: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
        """Cut the lineage of a round; its finished and open events, and how many there are of each."""
        seen = Observation()
        df = cut(df.observe(seen, F.count("root").alias("done"), F.count_if(F.col("root").isNull()).alias("open")))
        return df.filter(F.col("root").isNotNull()), df.filter(F.col("root").isNull()), seen.get["done"], seen.get["open"]

    nodes = events.select("event_id", "event_parent_id")
    ids = nodes.select(F.col("event_id").alias("pid"), F.lit(True).alias("known"))
    first = nodes.join(ids, nodes["event_parent_id"] == ids["pid"], "left")
    # An event with no parent is its own root; a parent that is not a current event makes this event a root.
    finished, active, done, still_open = settle(first.select(
        "event_id",
        F.when(F.col("known"), F.col("event_parent_id")).alias("ptr"),
        F.when(F.col("known"), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.when(~F.coalesce(F.col("known"), F.lit(False)), F.col("event_id")).alias("root"),
        F.when(F.col("event_parent_id").isNull(), F.lit(False))
        .when(~F.coalesce(F.col("known"), F.lit(False)), F.lit(True)).alias("missing")))
    while done and still_open:
        anc = finished.unionByName(active).select(
            F.col("event_id").alias("a_id"), F.col("ptr").alias("a_ptr"), F.col("dist").alias("a_dist"),
            F.col("root").alias("a_root"), F.col("missing").alias("a_missing"))
        stepped = active.join(anc, active["ptr"] == anc["a_id"], "inner")
        ancestor_done = F.col("a_root").isNotNull()
        # Only open events are written again; finished ones stay where their round wrote them.
        newly, active, done, still_open = settle(stepped.select(
            "event_id",
            F.when(ancestor_done, F.lit(None)).otherwise(F.col("a_ptr")).alias("ptr"),
            (F.col("dist") + F.col("a_dist")).alias("dist"),
            F.when(ancestor_done, F.col("a_root")).alias("root"),
            F.when(ancestor_done, F.col("a_missing")).alias("missing")))
        finished = finished.unionByName(newly)
    cyclic = F.col("root").isNull()
    return finished.unionByName(active).select(
        "event_id", F.col("root").alias("root_id"),
        F.when(cyclic, F.lit(None)).otherwise(F.col("dist")).cast(T.IntegerType()).alias("depth"),
        F.when(cyclic, F.lit(None)).otherwise(F.col("missing")).cast(T.BooleanType()).alias("parent_missing"),
        cyclic.alias("cyclic"))


def version_changes(decoded: DataFrame, block_us: int = 60_000_000) -> DataFrame:
    """Each ok version of an event with the payload fields changed since its previous version.

    Versions of one id are ordered by (timestamp, partition, offset), the order
    the merged table uses. ``changed`` lists the payload fields whose values
    differ (null-safe) from the previous version, in schema order; it is null
    for an id's first version. Deletions are not versions and are skipped.

    One id may be re-published very often, so versions are paired within
    (id, UTC minute) blocks; the first version of a block takes its predecessor
    from a per-(id, block) summary of each block's latest version, which holds
    one row per id and active minute whatever the publishing rate.
    """
    from tidepool.operators.counts import utc_floor

    order = ["timestamp", "partition", "offset"]
    versions = decoded.filter(F.col("status") == "ok").select(
        "event_id", *order, *_PAYLOAD, utc_floor(F.col("timestamp"), block_us).alias("block"))
    snapshot = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in _PAYLOAD])

    in_block = Window.partitionBy("event_id", "block").orderBy(*order)
    paired = (versions.withColumn("prev", F.lag(snapshot).over(in_block))
              .withColumn("is_last", F.lead(F.lit(True)).over(in_block).isNull()))

    # Each block's last version, read off the same window: the decoded log is shuffled once.
    latest = paired.filter(F.col("is_last")).select("event_id", "block", snapshot.alias("last"))
    along_id = Window.partitionBy("event_id").orderBy(F.col("block").asc_nulls_first())
    before_block = latest.select("event_id", "block", F.lag("last").over(along_id).alias("before"))

    firsts = paired.filter(F.col("prev").isNull()).drop("prev", "is_last").join(
        before_block, ["event_id", "block"], "left").withColumnRenamed("before", "prev")
    rest = paired.filter(F.col("prev").isNotNull()).drop("is_last")
    both = rest.unionByName(firsts)

    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev.{c}")), F.lit(c)) for c in _PAYLOAD]),
                       lambda name: name.isNotNull())
    return both.select("event_id", *order,
                       F.col("prev.partition").alias("previous_partition"),
                       F.col("prev.offset").alias("previous_offset"),
                       F.when(F.col("prev").isNotNull(), changed).alias("changed"))
