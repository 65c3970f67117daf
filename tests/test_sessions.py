"""Posting sessions against a brute-force walk over each author's sorted posts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from tidepool.operators.counts import MINUTE_US, SECOND_US
from tidepool.operators.sessions import author_activity_sessions
from tidepool.plans import post_analytics

SCHEMA = T.StructType([T.StructField("author", T.StringType()), T.StructField("timestamp", T.TimestampType())])
T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def brute_force(rows, gap_seconds):
    by_author = defaultdict(list)
    for author, ts in rows:
        by_author[author].append(ts)
    out = []
    for author, times in by_author.items():
        untimed = [t for t in times if t is None]
        out.extend((author, None, None, 1) for _ in untimed)
        run = []
        for t in sorted(t for t in times if t is not None):
            if run and (t - run[-1]) >= dt.timedelta(seconds=gap_seconds):
                out.append((author, run[0], run[-1], len(run)))
                run = []
            run.append(t)
        if run:
            out.append((author, run[0], run[-1], len(run)))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def collected(df):
    rows = [(r.author, r.session_start, r.session_end, r.posts) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def edge_rows():
    s = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    return [
        ("a", s(0)), ("a", s(59.999)), ("a", s(60.5)),   # one run across a minute edge
        ("a", s(360.5)),                                 # exactly the gap later: a new session
        ("a", s(660.499)), ("a", s(660.499)),            # just under the gap, with a repeated time
        ("b", s(30)),                                    # a lone post
        (None, s(10)), (None, s(200)),                   # a null author is its own author
        ("c", None), ("c", None), ("c", s(5)),           # posts without a time stand alone
        ("A", s(0)),                                     # authors compare case-sensitively
    ]


def hot_rows(seed=7):
    rng = random.Random(seed)
    rows, t = [], 0.0
    for _ in range(3000):                                # one author posting almost without pause
        t += rng.choice([0.0, 0.5, 3.0, 40.0, 299.0, 300.0, 301.0, 900.0])
        rows.append(("hot", T0 + dt.timedelta(seconds=t)))
    for i in range(200):
        rows.append((f"u{i % 17}", T0 + dt.timedelta(seconds=rng.uniform(0, 20000))))
    return rows


@pytest.mark.parametrize("block_us", [MINUTE_US, SECOND_US, 7 * MINUTE_US])
@pytest.mark.parametrize("gap_seconds", [300, 1])
def test_sessions_match_brute_force(spark, block_us, gap_seconds):
    rows = edge_rows() + hot_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert collected(author_activity_sessions(df, gap_seconds, block_us)) == brute_force(rows, gap_seconds)


def test_every_post_is_in_one_session(spark):
    rows = edge_rows() + hot_rows(11)
    got = author_activity_sessions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.posts for r in got) == len(rows)


def test_rejects_a_non_positive_gap(spark):
    df = spark.createDataFrame(edge_rows(), SCHEMA)
    with pytest.raises(ValueError):
        author_activity_sessions(df, 0)


def test_sessions_on_landed_posts_match_brute_force(spark, sf01):
    posts = post_analytics.ok_posts(spark, sf01, ["author"]).collect()
    rows = [(p.author, p.timestamp) for p in posts]
    assert collected(post_analytics.author_activity_sessions(spark, sf01)) == brute_force(rows, 300)
