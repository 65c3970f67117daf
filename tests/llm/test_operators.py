"""Corpus operators on small tables made up for the tests, with odd rows."""

import json
import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import bucket_digest, byte_shards, fixity, leak_search, source_mix, string_kernel, tool_links, toxicity, url_markov

ODD = [None, "", " \n", "\u0000", "x" * 200_000, "12 34 !"]


def texts_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def words(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n))


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    alphabets = {"aa": "abcdeé", "zz": "uvwxyz", "mm": "klmnoß"}
    rows = [(i, words(rng, letters, rng.choice([3, 40, 400])), lang, 1) for i in range(90) for lang, letters in [list(alphabets.items())[i % 3]]]
    frame = spark.createDataFrame(rows + [(500, None, "aa", 1), (501, "12", "aa", 1), (502, "abc", None, 1)], "doc_id long, text string, lang string, best int")
    model = string_kernel.fit(frame.filter("doc_id % 4 != 2"))
    assert model.languages == ["aa", "mm", "zz"]
    found = {r.doc_id: r for r in frame.select("doc_id", "lang", string_kernel.language_of(model, F.col("text")).alias("f")).collect()}
    assert all(found[i].f.language == lang and 0 <= found[i].f.score <= 1 for i, _, lang, _ in rows)
    assert found[500].f.language == found[501].f.language == "und"
    odd = texts_of(spark, ODD).select(string_kernel.language_of(model, F.col("text")).alias("f")).collect()
    assert [r.f.language == "und" for r in odd] == [True, True, True, True, False, True]
    assert string_kernel.fit(frame.limit(0)).languages == []


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    bad = ["grobnik", "flurz"]  # made up for the test
    rows = []
    for i in range(600):
        toxic = i % 6 == 0
        text = words(rng, "abcdefgh", 30).split() + (bad if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text).upper() if i % 5 else " ".join(text), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame.select("doc_id", "toxic").filter("doc_id < 400"))
    scores = frame.withColumn("score", toxicity.toxicity_of(model, F.col("text"))).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in scores)
    odd = texts_of(spark, ODD).select(toxicity.toxicity_of(model, F.col("text")).alias("s")).collect()
    assert all(0 <= r.s < 0.3 for r in odd)
    assert toxicity.fit(frame, frame.select("doc_id", "toxic").limit(0)).score(frame.select("text").toArrow()["text"].combine_chunks()).max() < 0.01


def test_a_toxic_passage_counts_in_long_texts_and_for_every_word(spark):
    """Two hundred toxic words (made up for the test), each in a few texts; a long clean text around the passage changes nothing."""
    rng = random.Random(5)
    bad = words(rng, "rstuvwxyz", 200).split()
    rows = []
    for i in range(1600):
        toxic = i % 8 == 0
        passage = rng.sample(bad, 10) if toxic else []
        rows.append((i, " ".join(words(rng, "abcdefgh", 20).split() + passage), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame.select("doc_id", "toxic"), evidence=5.0)
    assert len(model.words) > 100
    clean = words(rng, "abcdefgh", 20000)
    scores = model.score(pa.array([clean, f"{clean} {' '.join(bad[:10])} {clean}"]))
    assert scores[0] < 0.3 <= scores[1]


def test_toxicity_scores_equal_the_sum_over_a_texts_features():
    texts = pa.array([None, "", "one two one", "walking walked " * 3, "walking" + " x" * 200 + " walked", "Tie tie TIE"])
    features = dict(toxicity.text_features(texts))
    known = np.unique(np.concatenate(list(features.values())))
    model = toxicity.ToxicityModel(known, np.linspace(-1, 1, len(known)), 0.25)
    for row, score in enumerate(model.score(texts)):
        total = 0.25 + sum(model.weights[np.searchsorted(known, f)] for f in features.get(row, []))
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_inflected_toxic_words_are_learned(spark):
    """No toxic form is common, but their beginning recurs; clean texts hold it once at most."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        toxic = i % 6 == 0
        forms = [f"grobni{words(rng, 'abcdefgh', 1)}" for _ in range(3 if toxic else i % 6 == 1)]  # made up for the test
        text = words(rng, "abcdefgh", 80).split() + forms
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame.select("doc_id", "toxic").filter("doc_id < 400"))
    scores = frame.filter("doc_id >= 400").withColumn("score", toxicity.toxicity_of(model, F.col("text"))).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in scores)


def test_fingerprints(spark):
    rng = random.Random(3)
    texts = [words(rng, "abcdefghijklmnop", 300) for _ in range(20)]
    edited = [t[:len(t) * 9 // 10] + "changed here" for t in texts]
    rows = spark.createDataFrame(list(zip(texts + ODD, edited + ODD, texts[1:] + ODD + texts[:1], strict=True)), "a string, b string, c string")
    prints = rows.select(*(bucket_digest.fingerprint_of(F.col(c)).alias(c) for c in "abc"))
    got = prints.select("a", "b", bucket_digest.likeness(F.col("a"), F.col("b")).alias("near"), bucket_digest.likeness(F.col("a"), F.col("c")).alias("far")).collect()
    assert all(r.near > r.far for r in got[:19]) and all(r.near == 1 and r.a == r.b for r in got[20:])
    assert got[20].a == got[21].a and all(len(r.a) == 130 and 0 <= r.far <= 1 for r in got)


@pytest.mark.parametrize("sizes", [[5] * 100, [1, 900, 1, 1, 50], [0, 0], [], [7]])
def test_shards_are_contiguous_and_balanced(spark, sizes):
    frame = spark.createDataFrame([(i, s, "x") for i, s in enumerate(sizes)], "id long, size long, start string")
    rows = sorted(byte_shards.assign_shards(frame, 4, ["id"]).collect())
    assert [r.id for r in rows] == list(range(len(sizes)))
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(sizes) / 4) <= max(sizes) or len(sizes) < 4


def test_index_permutations():
    for size in (1, 2, 3, 17, 1000):
        found = source_mix.permuted(np.arange(size), np.full(size, size), np.full(size, 99, np.uint64))
        assert sorted(found) == list(range(size))


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    docs = [(i, rng.choice(["a", "b", None]), rng.choice([0, 3, 90, 700])) for i in range(300)]
    frame = spark.createDataFrame(docs, "id long, source string, size long")
    held = Counter()
    for _, source, size in docs:
        held[source] += size
    table = spark.createDataFrame([("a", held["a"], 8), ("b", held["b"], 1), (None, held[None], 1)], "source string, source_size long, weight int")
    targets = source_mix.source_targets(table, 1.2)
    goal = {r.source: r.target for r in targets.collect()}
    assert goal["a"] == 2 * held["a"] and abs(sum(goal.values()) - 1.2 * sum(held.values())) < 1e-6 * sum(held.values())
    pieces = source_mix.mix_sources(frame, targets, 16, shard_slots=100)
    first, again = sorted(map(tuple, pieces.collect()), key=str), sorted(map(tuple, pieces.collect()), key=str)
    assert first == again
    taken = Counter()
    for _, _, _, source, doc_id, size, start, count in first:
        assert size == docs[doc_id][2]
        taken[source] += count
        taken[doc_id] += count
        assert 0 <= start and count > 0 and start + count <= docs[doc_id][2]
    assert all(abs(taken[s] - goal[s]) <= 32 for s in goal)
    assert all(taken[i] <= 2 * size for i, _, size in docs)
    assert source_mix.mix_sources(frame.limit(0), targets.limit(0), 16).count() == 0


def test_small_sources_give_their_targets(spark):
    sizes = {"tiny": 3, "small": 70, "odd": 2100, "large": 9000}
    goals = {"tiny": 6, "small": 140, "odd": 4200, "large": 100}
    frame = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "id long, source string, size long")
    targets = spark.createDataFrame([(s, n, float(goals[s])) for s, n in sizes.items()], "source string, source_size long, target double")
    for block_words in (64, 2048):
        taken = source_mix.mix_sources(frame, targets, block_words).groupBy("source").agg(F.sum("words").alias("n")).collect()
        assert {r.source: r.n for r in taken} == goals


def test_slots_hold_the_goal():
    rng = np.random.default_rng(1)
    size, goal, key = rng.integers(1, 300, 2000), rng.integers(0, 700, 2000), rng.integers(-(1 << 62), 1 << 62, 2000)
    slots, last = source_mix.slots_for(size, goal, key, 16)
    for n, wanted, k, count, end in zip(size, goal, key, slots, last, strict=True):
        blocks = -(-n // 16)
        slot = np.arange(count)
        order = source_mix.permuted(slot % blocks, np.full(count, blocks), source_mix._pass_keys(np.full(count, k), slot // blocks))
        held = np.minimum(16, n - order * 16)
        assert held[:-1].sum() + end == wanted and (not count or 0 < end <= held[-1])


def test_neighbouring_pieces_are_one_text(spark):
    pieces = [(6, 1), (0, 2), (2, 2), (4, 1)]
    frame = spark.createDataFrame([("a  b\nc d e f g\t", pieces), (" a b ", [(0, 2)])], "text string, p array<struct<first_word:long,words:long>>")
    runs = frame.select("text", F.explode(source_mix.joined_pieces(F.col("p"))).alias("p"))
    found = runs.select(source_mix.text_of_piece(F.col("text"), source_mix.word_count(F.col("text")), F.col("p"))).collect()
    assert [r[0] for r in found] == ["a  b\nc d e ", "g\t", " a b "]


def test_url_rules_and_models(spark):
    rules = [url_markov.Rule("allow", "org", "/"), url_markov.Rule("block", "bad.org", "/x")]
    urls = [f"https://news{i}.org/story/{i}" for i in range(40)] + [f"http://A.bad.org/xxqq{i}?q" for i in range(40)]
    odd = ["http://news7.com/story/7", "http://zz.com/xxqq9", None, "", "no scheme", "://", "http://x.org", "http://q.net/" + "y" * 100_000]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    found = {r.page_id: r for r in url_markov.judge_urls(pages, rules).collect()}
    assert len(found) == 88 and all(found[i].rule == "org/" and found[i].verdict == "allow" for i in range(40))
    assert all(found[i].rule == "bad.org/x" and found[i].host == "a.bad.org" and found[i].path == f"/xxqq{i - 40}" for i in range(40, 80))
    assert (found[80].verdict, found[81].verdict) == ("allow", "block") and found[86].rule is None
    assert all((found[i].host, found[i].path) == ("", "") for i in (82, 83, 84, 85))
    assert url_markov.judge_urls(pages.limit(0), rules).count() == 0


def test_leaks_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = words(rng, "abcdefgh", 500).split()
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, line(rng.randrange(12, 60)) + ("\n" + line(7) if i % 2 else "")) for i in range(60)]
    docs = []
    for i in range(200):
        text = line(rng.choice([5, 100, 900]))
        docs.append((i, f"{text} {items[i % 60][1].upper()} {text}" if i % 5 == 0 else text))
    frame = spark.createDataFrame(docs + [(1000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    table = spark.createDataFrame([*items, (900, None), (901, "")], "item_id long, text string")
    found = frame.select("doc_id", F.inline(leak_search.leaked_items(spark, table, F.col("text")))).collect()
    assert {(r.doc_id, r.item) for r in found} == {(i, i % 60) for i in range(0, 200, 5)}
    assert frame.select(F.size(leak_search.leaked_items(spark, table.limit(0), F.col("text"))).alias("n")).filter("n > 0").count() == 0


@pytest.mark.parametrize("change", ["replace", "leave out", "add"])
def test_edited_items_are_found(spark, change):
    """One word of short items and two of longer ones are edited; texts of the same frequent words are no leaks."""
    rng = random.Random(10)
    vocabulary = words(rng, "abcdefgh", 600).split()
    line = lambda n: rng.choices(vocabulary, [1 / (k + 3) for k in range(len(vocabulary))], k=n)
    items = [line(rng.randrange(15, 60)) for _ in range(80)]
    texts = []
    for item in items:
        item = list(item)
        for _ in range(1 if len(item) < 24 else 2):
            k = rng.randrange(1, len(item))
            item[k:k + (change != "add")] = [] if change == "leave out" else ["edited"]
        texts.append(" ".join(line(40) + item + line(70)))
    frame = texts_of(spark, texts + [" ".join(line(300)) for _ in range(200)])
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item) for r in frame.select("doc_id", F.inline(leak_search.leaked_items(spark, table, F.col("text")))).collect()}
    assert found <= {(i, i) for i in range(80)} and len(found) >= 72


def test_long_items_are_compared_in_parts(monkeypatch):
    rng = np.random.default_rng(3)
    wanted, passage = rng.integers(0, 9, 50), rng.integers(0, 9, 80)
    passage[20:60] = wanted[5:45]
    whole = leak_search._in_place(wanted, passage)
    monkeypatch.setattr(leak_search, "COMPARED", 500)
    assert whole == leak_search._in_place(wanted, passage) >= 40
    assert leak_search._in_place(wanted[:0], passage) == 0


def test_retrieval_finds_every_item_above_the_score():
    rng = random.Random(6)
    vocabulary = words(rng, "abcd", 80).split()
    index = leak_search.build_index([(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for i in range(100)], least=0.4)
    for _ in range(50):
        terms = sorted(rng.sample(range(len(index.terms)), 20))
        scores = Counter()
        for t in terms:
            for item, impact in zip(*index.postings[t][:2], strict=True):
                scores[item] += impact
        assert [i for i, _ in leak_search.block_max_wand(index, terms)] == sorted(i for i, s in scores.items() if s >= 0.4)


def test_large_benchmarks_have_small_indexes():
    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.randrange(50_000)}" for _ in range(12))) for i in range(5000)]
    index = leak_search.build_index(items)
    assert len(pickle.dumps(index)) < 200 * 12 * len(items)
    wanted = np.unique(leak_search._words(items[4321][1]))
    assert [i for i, _ in leak_search.block_max_wand(index, np.searchsorted(index.terms, wanted).tolist())] == [4321]


def test_leak_scores_do_not_depend_on_parts(spark, monkeypatch):
    rng = random.Random(9)
    items = [(i, words(rng, "abcdefgh", rng.randrange(12, 40))) for i in range(30)]
    table = spark.createDataFrame(items, "item_id long, text string")
    # The last tenth of each item is missing, so scores are below 1.
    frame = texts_of(spark, [" ".join(t.split()[:len(t.split()) * 9 // 10]) for _, t in items])
    search = lambda: sorted(tuple(r) for r in frame.select("doc_id", F.inline(leak_search.leaked_items(spark, table, F.col("text")))).collect())
    whole = search()
    monkeypatch.setattr(leak_search, "INDEX_WORDS", 300)
    parts = search()
    assert len(whole) >= 25 and [r[:2] for r in parts] == [r[:2] for r in whole]
    assert np.allclose([r[2] for r in parts], [r[2] for r in whole])


def test_damage_is_located(spark):
    rows = [("f", i * 1000, f"record {i}") for i in range(300)] + [("g", 0, None), ("g", 5, ""), ("g", 5, "")]
    left = spark.createDataFrame(rows, "file string, offset long, payload string")
    changed = [r for r in rows if r[1] != 7000] + [("f", 7001, "new"), ("h", 1, "more")]
    changed[20] = (*changed[20][:2], "rotten")
    right = spark.createDataFrame(changed, left.schema)
    found = {tuple(r) for r in fixity.audit_replicas(left, right, span=4096, fanout=4).collect()}
    assert found == {("f", 7000, "missing"), ("f", 7001, "extra"), ("h", 1, "extra"), ("f", changed[20][1], "changed")}
    assert fixity.audit_replicas(left, left).count() == 0 and fixity.audit_replicas(left.limit(0), left.limit(0)).count() == 0


def test_calls_are_ordered_checked_and_written(spark):
    calls = spark.createDataFrame([
        (1, "c", "b", "find", '{"q": "x", "n": 2}'), (1, "b", "a", "find", '{"n":1}'), (1, "a", None, "find", '{"q":'),
        (1, "z", "y", "find", "{}"), (1, "y", "z", "find", "{}"), (2, "a", "gone", "other", None), (2, "b", None, "find", '{"q":"é\\n"}'), (None, "a", None, "find", "{}"),
    ], "conv_id long, call_id string, parent_id string, tool string, arguments string")
    results = spark.createDataFrame([
        (1, "c", 5, "late"), (1, "c", 1, 'say "hi"'), (1, "c", 5, "late"), (1, "x", 0, "lost"), (3, "a", None, None), (None, "a", 0, "x")], "conv_id long, call_id string, place int, content string")
    tools = spark.createDataFrame([("find", [("q", "STRING", True), ("n", "BIGINT", False)])], tool_links.SCHEMA)
    rows = sorted(tool_links.link_calls(calls, results, tools).collect(), key=lambda r: (r.conv_id, r.position))
    assert [(r.conv_id, r.position, r.call_id, r.status) for r in rows] == [
        (1, 0, "a", "invalid json"), (1, 1, "b", "invalid arguments"), (1, 2, "c", "ok"), (1, 3, "y", "cycle"), (1, 4, "z", "cycle"),
        (1, 5, "c", "further result"), (1, 6, "c", "further result"), (1, 7, "x", "no call"),
        (2, 0, "a", "unknown tool"), (2, 1, "b", "no result"), (3, 0, "a", "no call")]
    assert rows[2].line == '{"arguments":{"n":2,"q":"x"},"id":"c","name":"find","result":"say \\"hi\\""}'
    assert json.loads(rows[0].line)["arguments"] == '{"q":' and json.loads(rows[9].line)["arguments"] == {"q": "é\n"}
    assert rows[7].line == '{"id":"x","result":"lost"}'
    repeated = calls.filter("call_id = 'c'").union(calls.filter("call_id = 'c'"))
    assert [r.status for r in tool_links.link_calls(repeated, results.filter("place = 1"), tools).collect()] == ["ok", "ok"]
    assert tool_links.link_calls(calls.limit(0), results.limit(0), tools).count() == 0
