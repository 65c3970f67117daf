"""Received posts as a table keyed by post id that honours the feed's notices.

A store has three parts: ``posts`` (the earliest delivery of every post that no
notice deletes), ``deletions`` (deleted post ids) and ``withdrawals`` (per user,
the greatest post id whose position is withdrawn). Notices are kept because they
may come before their post. Each part is merged by a minimum, a union or a
maximum, so lines may be taken in any order, in any increments, and repeatedly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import jsontypes as J
from tidepool.operators.posts import classify_posts, line_status
from tidepool.session import checkpoint_root

POST_COLUMNS = ["id", "timestamp", "author", "lang", "text", "hashtags", "latitude", "longitude"]
_DELIVERY = ["timestamp", "partition", "offset", "topic"]
_KEPT = ["author", "lang", "text", "hashtags", "user_id", "latitude", "longitude"]
_MEMBERS = {"user_id": "user.id", "position": "geo.coordinates", "deleted_id": "delete.status.id",
            "scrub_user": "scrub_geo.user_id", "scrub_up_to": "scrub_geo.up_to_status_id"}


@dataclass(frozen=True)
class PostStore:
    posts: DataFrame
    deletions: DataFrame
    withdrawals: DataFrame

    def write(self, folder: str) -> "PostStore":
        """Write the three parts below a new folder; return the store read from there."""
        # Each table is clustered by its key, so that a lookup reads few row groups.
        self.posts.repartitionByRange("id").sortWithinPartitions("id").write.parquet(f"{folder}/posts")
        self.deletions.write.parquet(f"{folder}/deletions")
        self.withdrawals.write.parquet(f"{folder}/withdrawals")
        return PostStore.read(self.posts.sparkSession, folder)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "PostStore":
        return cls(*[spark.read.parquet(f"{folder}/{part}") for part in ("posts", "deletions", "withdrawals")])


def _integer(name: str) -> Column:
    """A member's value when it is a JSON integer."""
    member = F.col(f"m_{name}")
    return F.when(J.is_integer(member), F.try_variant_get(member, "$", "bigint"))


def _coordinate(position: int) -> Column:
    """One of the two numbers of a position; null unless it is an array of exactly two numbers."""
    both = J.elements(F.col("m_position"))
    number = lambda v: J.type_of(v).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$")
    return F.when((F.size(both) == 2) & J.all_elements(both, number),
                  F.try_variant_get(F.col("m_position"), f"$[{position}]", "double"))


def received_lines(messages: DataFrame, notice_lines: DataFrame) -> DataFrame:
    """Posts and notices among the messages of the post topic and the lines of notice connections, parsed once."""
    text = F.col("value").cast("string")
    sent = messages.select(*_DELIVERY, F.when(F.is_valid_utf8(text), text).alias("line"))
    noticed = notice_lines.select(*[F.lit(None).cast(sent.schema[c].dataType).alias(c) for c in _DELIVERY],
                                  F.col("payload").alias("line"))
    lines = classify_posts(sent.unionByName(noticed), "line", _DELIVERY, _MEMBERS)
    typed = lines.select(*_DELIVERY, line_status("line").alias("kind"), "id", "author", "lang", "text", "hashtags",
                         *[_integer(n).alias(n) for n in ("user_id", "deleted_id", "scrub_user", "scrub_up_to")],
                         _coordinate(0).alias("latitude"), _coordinate(1).alias("longitude"))
    # Posts of notice connections have no coordinates in the topic and are not deliveries.
    delivered = (F.col("kind") == "post") & F.col("id").isNotNull() & F.col("topic").isNotNull()
    return typed.filter(delivered | (F.col("kind") == "notice"))


def take_in(lines: DataFrame, store: PostStore | None = None) -> PostStore:
    """A store with more received lines taken in (a new store by default)."""
    checkpoint_root(lines.sparkSession)
    lines = lines.checkpoint(eager=True)  # parsed once for the three parts
    notices = lines.filter("kind = 'notice'")
    deletions = notices.filter("deleted_id is not null").select(F.col("deleted_id").alias("id"))
    withdrawals = notices.filter("scrub_user is not null and scrub_up_to is not null").select(
        F.col("scrub_user").alias("user_id"), F.col("scrub_up_to").alias("up_to_id"))
    posts = lines.filter("kind = 'post'").select("id", *_DELIVERY, *_KEPT)
    if store is not None:
        deletions = deletions.unionByName(store.deletions)
        withdrawals = withdrawals.unionByName(store.withdrawals)
        posts = posts.unionByName(store.posts)
    deletions = deletions.distinct()
    withdrawals = withdrawals.groupBy("user_id").agg(F.max("up_to_id").alias("up_to_id"))
    first = posts.groupBy("id").agg(F.min(F.struct(*_DELIVERY, *_KEPT)).alias("first")).select("id", "first.*")
    held = first.join(deletions, "id", "left_anti").join(withdrawals, "user_id", "left")
    withdrawn = F.coalesce(F.col("id") <= F.col("up_to_id"), F.lit(False))
    cleared = [F.when(~withdrawn, F.col(c)).alias(c) for c in ("latitude", "longitude")]
    kept = held.select("id", *_DELIVERY, *[c for c in _KEPT if c not in ("latitude", "longitude")], *cleared)
    return PostStore(kept, deletions, withdrawals)
