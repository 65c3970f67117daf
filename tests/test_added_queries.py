"""Queries beyond the core set, checked by brute force over the landed tables."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests import avro_rows
from tidepool.plans import event_jobs, post_analytics


def test_keyword_share_matches_python_rule(spark, sf01):
    posts = post_analytics.ok_posts(spark, sf01, ["text", "lang"]).collect()
    pattern = re.compile(r"(?<!\w)python(?!\w)")
    expect = defaultdict(lambda: [0, 0])
    for p in posts:
        key = (p.timestamp.replace(minute=0, second=0, microsecond=0), p.lang)
        expect[key][0] += 1
        expect[key][1] += 1 if pattern.search(p.text.lower()) else 0
    got = {(r.hour, r.lang): [r.posts, r.matching] for r in post_analytics.keyword_share_per_hour(spark, sf01).collect()}
    assert got == dict(expect)


def test_child_key_variants_match_decoder(spark, sf01):
    catalog = {r["schema_id"]: json.loads(r["definition"])
               for r in pq.read_table(os.path.join(sf01, "schemas.parquet")).to_pylist() if r["subject"] == "event-value"}
    rows = pq.read_table(os.path.join(sf01, "event_log.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen[(r["partition"], r["offset"])] = r
    spellings, occurrences, messages = defaultdict(set), Counter(), defaultdict(set)
    for (partition, offset), r in seen.items():
        problem, sid, body = avro_rows.split_header(r["value"])
        if problem or sid not in catalog:
            continue
        try:
            event = avro_rows.decode(body, catalog[sid])
        except avro_rows.AvroDecodeError:
            continue
        if r["key"] is not None:
            k_problem, k_id, k_body = avro_rows.split_header(r["key"])
            try:
                if k_problem or k_id != 1 or not isinstance(avro_rows.decode(k_body, {"type": "string"}), str):
                    continue
            except avro_rows.AvroDecodeError:
                continue
        for child in event["children"] or []:
            key = child["key"].strip(" ").lower()
            spellings[key].add(child["key"])
            occurrences[key] += 1
            messages[key].add((partition, offset))
    got = {r.key: (r.spellings, r.occurrences, r.messages) for r in event_jobs.child_key_variants(spark, sf01).collect()}
    assert got == {k: (sorted(spellings[k]), occurrences[k], len(messages[k])) for k in spellings}


def test_event_versions_diff_pairs_consecutive_versions(spark, sf01):
    payload = ["children", "event_parent_id", "is_awesome", "some_array", "created"]
    decoded = [r.asDict(recursive=True) for r in event_jobs.events_from_avro(spark, sf01).collect() if r.status == "ok"]
    by_id = defaultdict(list)
    for r in decoded:
        by_id[r["event_id"]].append(r)
    expect = set()
    for eid, versions in by_id.items():
        versions.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        for prev, cur in zip([None, *versions], versions):
            changed = None if prev is None else tuple(c for c in payload if cur[c] != prev[c])
            expect.add((eid, cur["partition"], cur["offset"], prev and prev["offset"], changed))
    got = {(r.event_id, r.partition, r.offset, r.previous_offset, None if r.changed is None else tuple(r.changed))
           for r in event_jobs.event_versions_diff(spark, sf01).collect()}
    assert got == expect and len(expect) == len(decoded)
