"""Authors ranked by who reposts them: the stationary score of a reader who follows reposts.

Scores are proportional to ``y = 1 + damping * sum(y(b) / out(b))`` over the authors b
that repost a. Authors whom nobody reposts have y = 1, so what they pass on is
summed once, and only reposted authors take part in the rounds. Rounds raise y from
below. If one raises no author by more than ``tolerance``, every y is at most that
share below its limit, because all later rises are then bounded by ``tolerance * y``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


def author_influence(posts: DataFrame, damping: float = 0.85, tolerance: float = 2e-4, steps: int = 4) -> DataFrame:
    """author, reposted_by and score for every author of ``posts`` (author, reposted) and every reposted one.

    Repeated reposts of one author by another count once, reposts of oneself never.
    The scores sum to 1. ``steps`` rounds run between two checkpoints.
    """
    checkpoint_root(posts.sparkSession)
    pairs = posts.select("author", "reposted").distinct().checkpoint(eager=True)
    links = pairs.filter("reposted is not null and author != reposted")
    out = links.groupBy("author").agg(F.count(F.lit(1)).alias("out"))
    reposted = links.groupBy("reposted").agg(F.count(F.lit(1)).alias("reposted_by"))
    shares = links.join(out, "author").join(reposted.select(F.col("reposted").alias("author"), F.lit(True).alias("ranked")), "author", "left")
    shares = shares.select("author", "reposted", (damping / F.col("out")).alias("share"), "ranked").checkpoint(eager=True)
    once = shares.groupBy("reposted").agg(
        F.count(F.lit(1)).alias("reposted_by"),
        (1 + F.coalesce(F.sum(F.when(F.col("ranked").isNull(), F.col("share"))), F.lit(0.0))).alias("base"))
    once = once.withColumnRenamed("reposted", "author").checkpoint(eager=True)
    among = shares.filter("ranked").select("author", "reposted", "share")

    scores, rise = once.select("author", F.col("base").alias("y")), None
    while rise is None or rise > tolerance:
        before = scores.select("author", F.col("y").alias("before"))
        for _ in range(steps):
            passed = among.join(scores.select("author", "y"), "author").groupBy(F.col("reposted").alias("author")).agg(
                F.sum(F.col("share") * F.col("y")).alias("passed"))
            scores = once.join(passed, "author", "left").select(
                "author", (F.col("base") + F.coalesce("passed", F.lit(0.0))).alias("y"))
        seen = Observation()
        scores = scores.join(before, "author").observe(seen, F.max(F.col("y") - F.col("before")).alias("rise"))
        scores = scores.select("author", "y").checkpoint(eager=True)
        rise = seen.get["rise"] or 0.0

    everyone = pairs.select("author").union(links.select("reposted")).distinct()
    ranked = everyone.join(once.select("author", "reposted_by"), "author", "left").join(scores, "author", "left")
    ranked = ranked.select("author", F.coalesce("reposted_by", F.lit(0)).cast("bigint").alias("reposted_by"),
                           F.coalesce("y", F.lit(1.0)).alias("y")).checkpoint(eager=True)
    total = ranked.agg(F.sum("y")).first()[0] or 1.0
    return ranked.select("author", "reposted_by", (F.col("y") / total).alias("score"))


def repost_spread(posts: DataFrame) -> DataFrame:
    """How far and how fast each reposted post travelled.

    ``posts`` has a row per delivery: id, timestamp, partition, offset, topic, author, ``reposted`` (the id of the post it
    repeats, or null) and ``followers`` of its author. Only the first delivery of a post counts. ``audience`` adds up
    the greatest number of followers of each reposter; ``half_ms`` is the time from the first repost until half of them were made.
    """
    delivery = F.struct("timestamp", "partition", "offset", "topic", "author", "reposted", "followers")
    first = posts.filter("id is not null").groupBy("id").agg(F.min(delivery).alias("first")).select("id", "first.*")
    checkpoint_root(posts.sparkSession)
    first = first.checkpoint(eager=True)
    reposts = first.filter("reposted is not null").withColumn("us", F.unix_micros("timestamp"))
    # A post that very many authors repost is added up per author first.
    authors = reposts.groupBy("reposted", "author").agg(F.max(F.coalesce("followers", F.lit(0))).alias("followers"), F.count(F.lit(1)).alias("n"))
    reach = authors.groupBy("reposted").agg(F.sum("n").alias("reposts"), F.count(F.lit(1)).alias("reposters"), F.sum("followers").alias("audience"))
    half = F.expr("percentile_disc(0.5) within group (order by us)").cast("long")
    pace = reposts.groupBy("reposted").agg(F.min("us").alias("start"), half.alias("half"))
    known = first.select(F.col("id").alias("reposted"), F.lit(True).alias("known"))
    return reach.join(pace, "reposted").join(known, "reposted", "left").select(
        F.col("reposted").alias("post_id"), F.coalesce("known", F.lit(False)).alias("received"), "reposts", "reposters", "audience",
        F.timestamp_micros("start").alias("first_repost"), F.floor((F.col("half") - F.col("start")) / 1000).alias("half_ms"))
