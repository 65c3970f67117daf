"""The post store, its search index, and author ranks, against plain Python readings of the same rows."""

from __future__ import annotations

import json
import math
import os
import re

import numpy as np
import pytest

from tests.helpers import at, envelopes, post
from tidepool.operators import influence, search
from tidepool.operators.poststore import PostStore, received_lines, take_in

NOTICE = "stream_id string, line_no long, received_at timestamp, payload string"


def positioned(pid, user, coordinates, text="hi"):
    """A made-up post with a position."""
    return post(text, pid=pid, user={"id": user, "screen_name": f"u{user}"},
                geo={"type": "Point", "coordinates": coordinates})


MESSAGES = [
    (0, 0, at(0), positioned(1, 7, [1.5, 2])), (0, 1, at(1), positioned(2, 7, [3, 4])),
    (0, 2, at(2), positioned(3, 8, [5, 6])), (0, 3, at(3), positioned(4, 8, [5, 6, 7])),
    (0, 4, at(4), positioned(5, 8, ["5", 6])), (0, 5, at(9), positioned(1, 7, [9, 9], "later copy")),
    (0, 6, at(5), json.dumps({"delete": {"status": {"id": 3, "user_id": 8}}}).encode()),
    (0, 7, at(6), b"\xff\xfe"), (0, 8, at(7), None), (0, 9, at(8), post("no id")),
]
# Made-up notices: a withdrawal, a deletion by a text id (ignored), one of a post not received, and cut-off JSON.
NOTICES = [json.dumps({"scrub_geo": {"user_id": 7, "up_to_status_id": 1}}),
           json.dumps({"delete": {"status": {"id": "2"}}}), json.dumps({"delete": {"status": {"id": 99}}}),
           '{"delete":{"status":{"id":2}', "\r\n"]
EXPECTED = [(1, "hi", None, None), (2, "hi", 3.0, 4.0), (4, "hi", None, None), (5, "hi", None, None)]


def table(store):
    return sorted((r.id, r.text, r.latitude, r.longitude) for r in store.posts.collect())


def notice_lines(spark, payloads):
    return spark.createDataFrame([("s", i, at(i), p) for i, p in enumerate(payloads)], NOTICE)


def test_store_is_the_same_in_any_order_and_increments(spark, scratch):
    none = notice_lines(spark, [])
    whole = take_in(received_lines(envelopes(spark, MESSAGES), notice_lines(spark, NOTICES)))
    assert table(whole) == EXPECTED
    store = take_in(received_lines(envelopes(spark, []), notice_lines(spark, NOTICES))).write(os.path.join(scratch, "v0"))
    assert table(store) == []
    for i, part in enumerate([MESSAGES[5:], MESSAGES[:6], MESSAGES[3:]], 1):
        store = take_in(received_lines(envelopes(spark, part), none), store).write(os.path.join(scratch, f"v{i}"))
    assert table(store) == EXPECTED
    assert table(PostStore.read(spark, os.path.join(scratch, "v3"))) == EXPECTED


def test_search_scores(spark, scratch):
    texts = {1: "Python python! streaming", 2: "no match", 3: "STREAMING_x streaming", 4: None, 5: "", 6: "π python"}
    search.write_index(spark.createDataFrame(list(texts.items()), "id long, text string"), os.path.join(scratch, "i"))
    words = {i: re.findall(r"\w+", (t or "").lower()) for i, t in texts.items()}
    mean = sum(map(len, words.values())) / len(words)
    expected = {}
    for term in ("python", "streaming"):
        n = sum(term in w for w in words.values())
        for i, w in words.items():
            if f := w.count(term):
                expected[i] = expected.get(i, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (
                    f + 1.2 * (0.25 + 0.75 * len(w) / mean))
    got = {r.id: r.score for r in search.search(spark, os.path.join(scratch, "i"), "Streaming PYTHON, python").collect()}
    assert got == pytest.approx(expected)
    assert search.search(spark, os.path.join(scratch, "i"), " ?! ").count() == 0


def test_influence_solves_the_equations(spark):
    pairs = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "b"), ("d", "d"), ("d", None), ("e", "f"), ("B", "a")]
    got = {r.author: r for r in influence.author_influence(spark.createDataFrame(pairs, "author string, reposted string")).collect()}
    names = sorted({n for p in pairs for n in p if n})
    links = {(a, b) for a, b in pairs if b and a != b}
    assert sorted(got) == names
    size = len(names)
    step = np.full((size, size), 1 / size)
    for j, b in enumerate(names):
        targets = [names.index(t) for a, t in links if a == b]
        if targets:
            step[:, j] = 0
            step[targets, j] = 1 / len(targets)
    exact = np.linalg.solve(np.eye(size) - 0.85 * step, np.full(size, 0.15 / size))
    for name, score in zip(names, exact, strict=True):
        assert got[name].score == pytest.approx(score, rel=1e-3)
        assert got[name].reposted_by == len({a for a, b in links if b == name})


def test_influence_without_reposts(spark):
    rows = influence.author_influence(spark.createDataFrame([("a", None), ("b", "b")], "author string, reposted string")).collect()
    assert sorted((r.author, r.reposted_by, r.score) for r in rows) == [("a", 0, 0.5), ("b", 0, 0.5)]
    assert influence.author_influence(spark.createDataFrame([], "author string, reposted string")).count() == 0
