"""The history of every event: which fields it had, and from when to when.

An event changes with each of its messages, and a deletion ends it until it is published again. Messages
are compared with their neighbours in time within (id, UTC minute) blocks, and across blocks
through one row per id and active minute, so an event that is published very often never lies in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.counts import utc_floor
from tidepool.operators.eventgraph import merge_candidates
from tidepool.schemas import EVENT_COLUMNS

MINUTE_US = 60_000_000
_PAYLOAD = [c for c in EVENT_COLUMNS if c != "event_id"]
_ORDER = ["last_partition", "last_offset"]
HISTORY_COLUMNS = ["event_id", "valid_from", "valid_to", *_PAYLOAD]


def event_states(decoded: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The state (fields, or deleted) that each event took on at each time: the last message of that time.

    ``earlier`` states are taken in too. As the last one is a maximum, messages may come late, in any order and repeatedly.
    """
    found = merge_candidates(decoded).select(
        "event_id", F.col("last_timestamp").alias("valid_from"), *_ORDER, F.struct("deleted", *_PAYLOAD).alias("state"))
    if earlier is not None:
        found = found.unionByName(earlier)
    last = F.max(F.struct(*_ORDER, "state")).alias("last")
    return found.groupBy("event_id", "valid_from").agg(last).select("event_id", "valid_from", "last.*")


def _with_neighbour(rows: DataFrame, value: str, name: str, later: bool) -> DataFrame:
    """Add ``value`` of the event's row before each row, or of the one after it; null where there is none."""
    step = F.lead if later else F.lag
    within = Window.partitionBy("event_id", "block").orderBy("valid_from")
    along = Window.partitionBy("event_id").orderBy("block")
    edge = (F.min_by if later else F.max_by)(value, "valid_from").alias("edge")
    beyond = rows.groupBy("event_id", "block").agg(edge).select("event_id", "block", step("edge").over(along).alias("beyond"))
    near = rows.withColumn("near", step(value).over(within))
    return near.join(beyond, ["event_id", "block"]).withColumn(name, F.coalesce("near", "beyond")).drop("near", "beyond")


def event_history(states: DataFrame) -> DataFrame:
    """A row for every period in which an event existed with the same fields; ``valid_to`` is null while it still does."""
    blocks = states.select("event_id", "valid_from", "state", utc_floor(F.col("valid_from"), MINUTE_US).alias("block"))
    changes = _with_neighbour(blocks, "state", "before", later=False).filter(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    periods = _with_neighbour(changes, "valid_from", "valid_to", later=True)
    return periods.filter("not state.deleted").select("event_id", "valid_from", "valid_to", *[f"state.{c}" for c in _PAYLOAD])


def events_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """All events as they stood at a moment."""
    at = F.lit(moment)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*EVENT_COLUMNS)
