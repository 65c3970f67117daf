"""The shared ranked search against scores worked out one by one, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from tidepool.llm import shared_search


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked_one_by_one(documents, queries, k):
    counted = [(i, Counter(terms_of(text))) for i, text in documents if terms_of(text)]
    number, length = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    wanted = {}
    for query, text in queries:
        wanted.setdefault(query, set()).update(terms_of(text))
    rows = []
    for query, terms in wanted.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * number // length
            scores.append((-sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t]), i))
        best = sorted((s, i) for s, i in scores if s and i is not None)[:k]
        rows += [(query, place, i, -score) for place, (score, i) in enumerate(best, 1)]
    return rows


def test_ranking(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(80)] + ["Ärger", "ÄRGER", "x_y", "é1"]
    text = lambda most: " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(len(vocabulary))], k=rng.randrange(most)))
    documents = [(i, text(60)) for i in range(300)] + [(400 + i, "W1 w2 w70") for i in range(30)] + [(500, None), (501, ""), (502, "?!"), (None, "w70 w71"), (503, text(60) + " tail" * 50_000)]
    queries = [(i, text(25)) for i in range(40)] + [(50, None), (51, " "), (52, "unknown words"), (3, "w70 w71"), (53, "W70, w70 tail"), (None, "w5 w6")]
    expected = sorted(ranked_one_by_one(documents, [q for q in queries if q[1]], 10), key=str)
    docs = spark.createDataFrame([(*r, 1) for r in documents], "id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "query long, text string, rank int")
    assert sorted(map(tuple, shared_search.rank_documents(docs, asked).collect()), key=str) == expected
    # Several passes over the documents and few sums at a time give the same.
    monkeypatch.setattr(shared_search, "PASS_BYTES", 400)
    monkeypatch.setattr(shared_search, "HELD_SUMS", 1000)
    assert sorted(map(tuple, shared_search.rank_documents(docs, asked).collect()), key=str) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string, query long")
    one = spark.createDataFrame([(1, "a b", 1)], "id long, text string, query long")
    assert shared_search.rank_documents(none, one).count() == shared_search.rank_documents(one, none).count() == 0
    assert [tuple(r) for r in shared_search.rank_documents(one, one).collect()] == ranked_one_by_one([(1, "a b")], [(1, "a b")], 10)


def test_shared_sums_give_the_same_totals():
    rng = np.random.default_rng(4)
    groups = [rng.choice(200, 12, replace=False) for _ in range(6)]
    queries = [np.unique(np.concatenate([groups[i % 6], groups[(i * i) % 6], rng.choice(200, 5)])) for i in range(50)]
    number = np.repeat(np.arange(50), [len(q) for q in queries])
    shared = shared_search.share_terms(number, np.concatenate(queries), 200)
    impacts = rng.integers(0, 1000, (200, 7))
    assert (shared_search.add_up(shared, impacts) == np.array([impacts[q].sum(axis=0) for q in queries])).all()
    # Adding each query up by itself would take more steps.
    assert shared.sums - 200 + len(shared.parts) < 0.7 * len(number)
