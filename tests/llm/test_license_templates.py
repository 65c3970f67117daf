"""License templates against a word-by-word comparison, on texts made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidepool.llm import queries
from tidepool.llm.license_templates import COMMON_NOTICES, Template, compile_templates, notices_in


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def found_in(spark, templates, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return [r.found for r in frame.select("id", notices_in(spark, templates, F.col("text")).alias("found")).orderBy("id").collect()]


def test_markup_against_patterns(spark):
    """Each template has a regular expression of the same meaning; texts are random words of both."""
    templates = {
        Template("plain", "a b c"): "a b c ", Template("optional", "a [b c] d"): "a (?:b c )?d ", Template("free", "a <2> c"): r"a (?:\w+ ){0,2}c ",
        Template("both", "b [a <1>] d"): r"b (?:a (?:\w+ )?)?d ", Template("last", "c d [a]"): "c d (?:a )?"}
    rng = random.Random(3)
    texts = [" ".join(rng.choices("aabbccddx", k=rng.randrange(60))) for _ in range(200)]
    expected = []
    for text in texts:
        own = words_of(text)
        found = []
        for start in range(len(own)):
            rest = own[start:start + 6]
            for number, pattern in enumerate(templates.values()):
                lengths = [n for n in range(1, len(rest) + 1) if re.fullmatch(pattern, " ".join(rest[:n]) + " ")]
                if lengths:
                    found.append((number, start, max(lengths)))
        expected.append(found)
    got = found_in(spark, list(templates), texts)
    assert [[tuple(n) for n in r.notices] for r in got] == expected
    covered = [len({k for _, start, n in found for k in range(start, start + n)}) for found in expected]
    assert [(r.words, r.covered) for r in got] == [(len(words_of(t)), c) for t, c in zip(texts, covered, strict=True)]


def test_common_notices(spark):
    texts = {
        "Released under the terms of the MIT License.": {"mit"}, "under the MIT-licensed": set(), "Apache License, Version 2.0": {"apache-2"},
        "the GNU General Public License as published by the Free Software Foundation, either version 3 of": {"gpl-3"},
        "Copyright (c) 2020 Example Authors. All rights reserved.": {"all-rights-reserved"}, "Copyright " + "x " * 9 + "all rights reserved": set(),
        "GNU General Public License, version 1": set()}
    got = found_in(spark, COMMON_NOTICES, list(texts))
    assert [{COMMON_NOTICES[n.template].label for n in r.notices} for r in got] == list(texts.values())


def test_documents_with_odd_rows(spark, scratch):
    phrase = "Under the MIT license"
    texts = [None, "", " \n", phrase, "x" * 100_000 + f" {phrase}. {phrase}", "CC BY-NC 4.0, Apache License, Version 2.0", "under the mit", "İ under the mit license",
             "under_the mit license", phrase, "word " * 150_000 + phrase]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, phrase, "x")], "doc_id long, text string, found string")
    frame.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_licenses(spark, scratch).collect()}
    phrases = {t.label: words_of(t.markup) for t in queries.LICENSE_PHRASES}
    for doc_id, text in [*enumerate(texts), (None, phrase)]:
        own, row = words_of(text), got[doc_id]
        places = [(k, label) for label, wanted in phrases.items() for k in range(len(own)) if own[k:k + len(wanted)] == wanted]
        starts = [k for k, _ in places]
        labels = sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(labels) and set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    frame.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert queries.document_licenses(spark, f"{scratch}/none").count() == 0


def test_template_without_words_is_refused():
    with pytest.raises(ValueError, match="need no word"):
        compile_templates([Template("any", "[a b]")])
