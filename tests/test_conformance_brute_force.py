"""Event conformance against an independent Python reading of the rules, on the landed (dirty) records."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests import avro_rows
from tidepool.plans import event_jobs

EPOCH = dt.datetime(1970, 1, 1)


class Reject(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("duplicate member")
    return dict(pairs)


def _constant(name):
    raise Reject(name)


def is_str(x):
    return isinstance(x, str)


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def conform(text):
    """(status, fields) by the rules: strict JSON, required and optional members, exact JSON types."""
    try:
        doc = json.loads(text, object_pairs_hook=_pairs, parse_constant=_constant)
    except (ValueError, RecursionError):
        return "error", None
    if not isinstance(doc, dict) or not is_str(doc.get("event_id")):
        return "error", None
    rec = doc.get("event_record")
    if not isinstance(rec, dict) or not isinstance(rec.get("is_awesome"), bool):
        return "error", None
    children, parent = doc.get("children"), doc.get("event_parent_id")
    arr, created = doc.get("some_array"), doc.get("created")
    if children is not None and not (isinstance(children, list) and all(
            isinstance(c, dict) and is_str(c.get("key")) and is_str(c.get("value")) for c in children)):
        return "error", None
    if parent is not None and not is_str(parent):
        return "error", None
    if arr is not None and not (isinstance(arr, list) and all(is_str(x) for x in arr)):
        return "error", None
    if created is not None and not is_int(created):
        return "error", None
    return "ok", (doc["event_id"], None if children is None else [(c["key"], c["value"]) for c in children],
                  parent, rec["is_awesome"], arr,
                  None if created is None else EPOCH + dt.timedelta(milliseconds=created))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_conform_matches_python_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {(r.file_name, r.line_no): r for r in event_jobs.conform_events(spark, folder).collect()}
    records = spark.read.parquet(f"{folder}/event_files.parquet").select("file_name", "line_no", "record").collect()
    assert len(got) == len(records)
    for rec in records:
        status, fields = conform(rec.record)
        row = got[(rec.file_name, rec.line_no)]
        assert row.status == status, rec.record
        if status == "ok":
            kids = None if row.children is None else [(c.key, c.value) for c in row.children]
            assert (row.event_id, kids, row.event_parent_id, row.is_awesome, row.some_array, row.created) == fields
        else:
            assert row.reason and row.event_id is None


def _wrapped(value, branch, check):
    return value is None or (isinstance(value, dict) and list(value) == [branch] and check(value[branch]))


def avro_json_event(value):
    """Event fields of an Avro-JSON record value, or None when it does not decode."""
    if not isinstance(value, dict):
        return None
    needed = ("children", "event_id", "event_parent_id", "event_record", "some_array", "created")
    if any(k not in value for k in needed):
        return None
    children, rec = value["children"], value["event_record"]
    ok = (_wrapped(children, "array", lambda a: isinstance(a, list) and all(
              isinstance(c, dict) and is_str(c.get("key")) and is_str(c.get("value")) for c in a))
          and is_str(value["event_id"])
          and _wrapped(value["event_parent_id"], "string", is_str)
          and isinstance(rec, dict) and isinstance(rec.get("is_awesome"), bool)
          and _wrapped(value["some_array"], "array", lambda a: isinstance(a, list) and all(is_str(x) for x in a))
          and _wrapped(value["created"], "long", is_int))
    if not ok:
        return None
    created = None if value["created"] is None else value["created"]["long"]
    return (value["event_id"],
            None if children is None else [(c["key"], c["value"]) for c in children["array"]],
            None if value["event_parent_id"] is None else value["event_parent_id"]["string"],
            rec["is_awesome"], None if value["some_array"] is None else value["some_array"]["array"],
            None if created is None else EPOCH + dt.timedelta(milliseconds=created))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_avro_json_matches_python_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {(r.request_id, r.record_index): r for r in event_jobs.events_from_avro_json(spark, folder).collect()}
    expect = {}
    for req in spark.read.parquet(f"{folder}/proxy_requests.parquet").select("request_id", "body").collect():
        try:
            body = json.loads(req.body, object_pairs_hook=_pairs, parse_constant=_constant)
        except (ValueError, RecursionError):
            body = None
        if not isinstance(body, dict) or not isinstance(body.get("records"), list):
            expect[(req.request_id, None)] = None
            continue
        for i, rec in enumerate(body["records"]):
            expect[(req.request_id, i)] = avro_json_event(rec.get("value") if isinstance(rec, dict) else None)
    assert set(got) == set(expect)
    for key, fields in expect.items():
        row = got[key]
        if fields is None:
            assert row.status == "error" and row.reason, key
        else:
            kids = None if row.children is None else [(c.key, c.value) for c in row.children]
            assert row.status == "ok", key
            assert (row.event_id, kids, row.event_parent_id, row.is_awesome, row.some_array, row.created) == fields


def accepted_records(content_type, text):
    """Records a proxy request publishes: all of them when the whole request is valid, else none."""
    if content_type != "application/vnd.kafka.avro.v2+json":
        return []
    try:
        body = json.loads(text, object_pairs_hook=_pairs, parse_constant=_constant)
    except (ValueError, RecursionError):
        return []
    if not isinstance(body, dict) or not (is_int(body.get("value_schema_id")) and body["value_schema_id"] == 2):
        return []
    if "key_schema_id" in body:
        key_ok = is_int(body["key_schema_id"]) and body["key_schema_id"] == 1
    else:
        try:
            key_ok = is_str(body.get("key_schema")) and json.loads(body["key_schema"]) == {"type": "string"}
        except ValueError:
            key_ok = False
    records = body.get("records")
    if not key_ok or not isinstance(records, list):
        return []
    out = []
    for i, rec in enumerate(records):
        if not isinstance(rec, dict) or not is_str(rec.get("key")):
            return []
        fields = avro_json_event(rec.get("value"))
        if fields is None:
            return []
        out.append((i, rec["key"], fields[0]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_proxy_publish_matches_python_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {(r.request_id, r.record_index): r for r in event_jobs.proxy_publish_job(spark, folder).collect()}
    expect = {}
    for req in spark.read.parquet(f"{folder}/proxy_requests.parquet").collect():
        for i, key, event_id in accepted_records(req.content_type, req.body):
            expect[(req.request_id, i)] = (key, event_id)
    assert set(got) == set(expect)
    for k, (key, event_id) in expect.items():
        row = got[k]
        problem, sid, body = avro_rows.split_header(bytes(row.key))
        assert problem is None and sid == 1 and avro_rows.decode(body, {"type": "string"}) == key
        assert row.event_id == event_id
