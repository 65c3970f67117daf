"""Matching many terms by an index of words, against the rule applied term by term."""

from __future__ import annotations

import random

import pytest
import regex
from pyspark.sql import functions as F

from tests.helpers import at, envelopes, post
from tidepool.functions.text import mentions_any
from tidepool.operators.terms import mentioned_terms, terms_table
from tidepool.plans import event_jobs


def by_rule(texts, terms):
    """(id, term) pairs by looking for each term on its own."""
    word = r"[\p{L}\p{N}_]"
    patterns = {t.lower(): regex.compile(f"(?<!{word}){regex.escape(t.lower())}(?!{word})") for t in terms if t}
    return {(i, t) for i, text in texts if text is not None for t, p in patterns.items() if p.search(text.lower())}


def by_index(spark, texts, terms):
    frame = spark.createDataFrame(texts, "id long, text string")
    rows = mentioned_terms(frame, ["id"], terms_table(spark, terms)).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    return {tuple(r) for r in rows}


def test_odd_terms_and_texts(spark):
    terms = ["data", "Data", "data-lake", "lake", "c++", "++", "c", "#tag", "tag", "a b", "🎉", "é", "\\E", "x\\Ey", "a.c", " ", "", None, "_", "日本", "!!", "data lake data"]
    texts = ["Data-Lake!", "data lake data", "c++ rocks", "c+", "(++)", "#TAG", "my_data", "dataé", "party🎉🎉", "ÉCOLE é", "x\\Ey", "\\E", "abc a.c", "a  b", "a b", "", None, "_", "日本 語", "日本語", "wow!!", "x" * 100_000]
    texts = list(enumerate(texts))
    assert by_index(spark, texts, terms) == by_rule(texts, [t for t in terms if t])


def test_ten_thousand_terms_match_as_the_pattern_does(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeé1_", k=rng.randrange(1, 5))) for _ in range(6000)]
    terms = [rng.choice(["{}", "#{}", "{} {}", "{}-{}", "{}+"]).format(*rng.choices(words, k=2)) for _ in range(10_000)]
    texts = [(i, rng.choice([" ", "-", " #", "+ "]).join(rng.choices(words, k=rng.randrange(12)))) for i in range(400)]
    found = by_index(spark, texts, terms)
    assert found == by_rule(texts, terms)
    frame = spark.createDataFrame(texts, "id long, text string")
    assert {i for i, _ in found} == {r.id for r in frame.filter(mentions_any(F.col("text"), terms)).collect()}


@pytest.mark.parametrize("given", [True, False])
def test_feed_is_published_per_term(spark, scratch, given):
    """Made-up feed lines, one of them replayed, and hashtags that stand in for subscriptions."""
    payloads = {1: post("Spark and #data-lake"), 2: post("spark spark"), 3: post("spark", lang="de"), 4: b"{cut", 5: post("nothing"), 6: post("Spark and #data-lake"), 7: None}
    lines = [("s", n, at(n), p and p.decode()) for n, p in payloads.items()]
    spark.createDataFrame(lines, "stream_id string, line_no long, received_at timestamp, payload string").write.parquet(f"{scratch}/feed_lines.parquet")
    envelopes(spark, [(0, 0, at(0), post("x", tags=["SPARK", "spark", "data"])), (0, 1, at(0), post("x", tags=["data-lake", ""]))]).write.parquet(f"{scratch}/post_log.parquet")
    terms = ["data", "Spark", "data-lake"] if given else None
    found = event_jobs.feed_fanout_job(spark, scratch, terms, out_dir=f"{scratch}/out")
    expected = {(n, t) for n in (1, 6) for t in ("spark", "data", "data-lake")} | {(2, "spark")}
    assert sorted((r.line_no, r.term) for r in found.collect()) == sorted(expected)
    messages = spark.read.parquet(f"{scratch}/out/topic").collect()
    assert {(r.line_no, bytes(r.key).decode(), bytes(r.value)) for r in messages} == {(n, t, payloads[n]) for n, t in expected}
