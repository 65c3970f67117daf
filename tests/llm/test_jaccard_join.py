"""Near-duplicate classes against a brute-force comparison of all pairs of small texts."""

import random
import re

import pytest

from tidepool.llm import jaccard_join
from tidepool.llm.jaccard_join import near_duplicate_classes

SCHEMA = "doc_id long, text string, n long, digest string"


def brute_force(rows, size=5, percent=75):
    sets = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append((doc_id, {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()))
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(sets):
        groups.setdefault(find(i), []).append(doc_id)
    return sorted(((doc_id, len(s), min(groups[find(i)])) for i, (doc_id, s) in enumerate(sets)), key=str)


def classes(spark, rows):
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    return sorted((tuple(r) for r in near_duplicate_classes(frame).collect()), key=str)


@pytest.mark.parametrize("small_group", [2, 40])
def test_matches_brute_force_on_edited_copies(spark, monkeypatch, small_group):
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", small_group)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([4, 5, 6, 9, 40, 120, 300]))]
        for _ in range(rng.choice([1, 3, 14])):
            copy = list(text)
            for _ in range(rng.randrange(1 + len(text) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 3 + 1, rng.choice([" ", "\n", "\t "]).join(copy)))
    common = " ".join(words[:60])
    rows += [(1000 + i, common + " " + " ".join(rng.choice(words) for _ in range(10 + i))) for i in range(25)]
    rng.shuffle(rows)
    assert classes(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("small_group", [2, 40])
def test_pages_of_one_template(spark, monkeypatch, small_group):
    """Pages share most words; with few of their own they are linked, with more they are not."""
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", small_group)
    rng = random.Random(11)
    template = [f"t{i}" for i in range(80)]
    rows = [(i, " ".join(template[:40] + [f"w{rng.randrange(9999)}" for _ in range(i % 24)] + template[40:])) for i in range(150)]
    assert classes(spark, rows) == brute_force(rows)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "É a b c d e"),
            (8, "é a b c d e"), (9, "x" * 3_000_000), (10, "x" * 3_000_000), (11, "a b"), (12, "a b")]
    assert classes(spark, rows) == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    found = classes(spark, [(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "q r s")])
    assert sorted(found, key=str) == sorted([(5, 1, 5), (5, 1, 5), (None, 1, 5), (None, 1, None)], key=str)


def test_empty_table(spark):
    assert classes(spark, []) == []


def test_connected_nodes(spark):
    """A long chain, a star, a ring and repeated links."""
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 30)] + [(40, 41), (41, 42), (42, 40), (41, 40), (50, 50)]
    found = jaccard_join.connected(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(10, 30))} | {40: 40, 41: 40, 42: 40}
    rows = found.collect()
    assert {r.node: r.root for r in rows} == expected and len(rows) == len(expected)
    assert jaccard_join.connected(spark.createDataFrame([], "a long, b long")).count() == 0
