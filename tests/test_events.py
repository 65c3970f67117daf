"""Events: strict JSON conformance, Avro JSON both ways, Avro bytes, decoding the topic, minified JSON."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import avro_rows
from tests.helpers import envelopes
from tidepool.functions.jsontext import compact
from tidepool.operators import events as E
from tidepool.schemas import EVENT_AVRO_SCHEMA

UTC0 = dt.datetime(1970, 1, 1)


def files(spark, records):
    rows = [("f.jsonl", i + 1, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "file_name string, line_no long, record string")


def conform(spark, records):
    return {r.line_no: r for r in E.conform_events(files(spark, records)).collect()}


BASE = {"event_id": "e1", "event_record": {"is_awesome": True}}


def rec(**changes):
    doc = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            doc.pop(k, None)
        else:
            doc[k] = v
    return json.dumps(doc)


def test_conform_rules(spark):
    out = conform(spark, [
        rec(),                                              # 1 minimal
        rec(event_parent_id="null"),                         # 2 the text "null"
        rec(extra={"x": 1}, children=[{"key": "k", "value": "v", "more": 1}]),   # 3 unknown members dropped
        rec(event_id=...),                                   # 4 missing id
        rec(event_id=5),                                     # 5 wrong type
        rec(some_array=["x", None]),                         # 6 null element
        rec(created=1.5),                                    # 7 fractional
        rec(created=1234, some_array=["é"]),                 # 8 millis
        '{"event_id":"e1","event_id":"e2","event_record":{"is_awesome":true}}',   # 9 duplicate name
        rec(event_record={"is_awesome": "true"}),            # 10 string for boolean
        rec(children={"k": "v"}),                            # 11 object for array
        '  {"event_id": "", "event_record": {"is_awesome": false}}\n',  # 12 padded, empty id allowed
        '{"event_id": "e1", "event_record": {"is_aw',        # 13 cut off
        rec(created=1e3),                                    # 14 exponent
        rec(event_parent_id=None, children=None, some_array=None, created=None),   # 15 explicit nulls
    ])
    assert out[1].status == "ok" and out[1].event_parent_id is None and out[1].is_awesome is True
    assert out[2].event_parent_id == "null"
    assert out[3].status == "ok" and [tuple(c) for c in out[3].children] == [("k", "v")]
    for i in (4, 5, 6, 7, 9, 10, 11, 13, 14):
        assert out[i].status == "error" and out[i].reason and out[i].event_id is None, i
    assert out[8].created == UTC0 + dt.timedelta(milliseconds=1234) and out[8].some_array == ["é"]
    assert out[12].status == "ok" and out[12].event_id == ""
    assert out[15].status == "ok" and out[15].children is None


def test_avro_json_encoding(spark):
    conf = E.conform_events(files(spark, [
        json.dumps({"event_id": "e0", "event_record": {"is_awesome": False}}),
        json.dumps({"children": [], "event_id": "e1", "event_parent_id": "e0", "event_record": {"is_awesome": False},
                    "some_array": ["click"], "created": 1704067432824}),
    ]))
    got = [json.loads(r.json, object_pairs_hook=list) for r in E.events_to_avro_json(conf).orderBy("line_no")
           .collect()]
    assert got[0] == json.loads('{"children":null,"event_id":"e0","event_parent_id":null,'
                                '"event_record":{"is_awesome":false},"some_array":null,"created":null}',
                                object_pairs_hook=list)
    assert got[1] == json.loads('{"children":{"array":[]},"event_id":"e1","event_parent_id":{"string":"e0"},'
                                '"event_record":{"is_awesome":false},"some_array":{"array":["click"]},'
                                '"created":{"long":1704067432824}}', object_pairs_hook=list)


def proxy(spark, bodies):
    rows = [(f"r{i}", UTC0, "application/vnd.kafka.avro.v2+json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, content_type string, body string")


GOOD_VALUE = {"children": {"array": [{"key": "k", "value": "v"}]}, "event_id": "e9",
              "event_parent_id": {"string": "e1"}, "event_record": {"is_awesome": True},
              "some_array": {"array": ["a"]}, "created": {"long": 5}}


def test_avro_json_round_trip_and_errors(spark):
    bad_wrap = dict(GOOD_VALUE, created={"int": 5})
    unwrapped = dict(GOOD_VALUE, event_parent_id="e1")
    missing = {k: v for k, v in GOOD_VALUE.items() if k != "created"}
    body = {"key_schema_id": 1, "value_schema_id": 2,
            "records": [{"key": "e9", "value": GOOD_VALUE}, {"key": "x", "value": bad_wrap},
                        {"key": "x", "value": unwrapped}, {"key": "x", "value": missing}]}
    out = E.events_from_avro_json(proxy(spark, [json.dumps(body), "", "not json", '{"records": 5}']))
    rows = {(r.request_id, r.record_index): r for r in out.collect()}
    ok = rows[("r0", 0)]
    assert ok.status == "ok" and ok.event_id == "e9" and ok.event_parent_id == "e1" and ok.created == \
        UTC0 + dt.timedelta(milliseconds=5)
    assert [rows[("r0", i)].status for i in (1, 2, 3)] == ["error"] * 3
    for rid in ("r1", "r2", "r3"):
        assert rows[(rid, None)].status == "error" and rows[(rid, None)].reason


def test_avro_bytes_match_known_encodings(spark):
    ts = UTC0 + dt.timedelta(milliseconds=1234)
    rows = [([("type", "view")], "e2", "e1", True, ["é"], ts), (None, "e0", None, False, None, None),
            ([], "", "null", False, [], UTC0 - dt.timedelta(milliseconds=1))]
    df = spark.createDataFrame(rows, "children array<struct<key:string,value:string>>, event_id string, "
                                     "event_parent_id string, is_awesome boolean, some_array array<string>, "
                                     "created timestamp")
    got = [r.v.hex() for r in df.select(E.encode_event_value().alias("v")).collect()]
    assert got == ["0000000002" + h for h in (
        "000208747970650876696577000465320004653101000204c3a90000a413", "0204653002000202",
        "00000000086e756c6c0000000001")]


events_strategy = st.fixed_dictionaries({
    "children": st.none() | st.lists(st.tuples(st.text(max_size=5), st.text(max_size=5)), max_size=3),
    "event_id": st.text(max_size=8),
    "event_parent_id": st.none() | st.text(max_size=6),
    "is_awesome": st.booleans(),
    "some_array": st.none() | st.lists(st.text(max_size=4), max_size=4),
    "created": st.none() | st.integers(min_value=-10**12, max_value=10**13),
})


@settings(max_examples=5, deadline=None)
@given(st.lists(events_strategy, min_size=1, max_size=25))
def test_avro_round_trip_property(spark, evs):
    def ts(ms):
        return None if ms is None else UTC0 + dt.timedelta(milliseconds=ms)
    rows = [(e["children"], e["event_id"], e["event_parent_id"], e["is_awesome"], e["some_array"],
             ts(e["created"])) for e in evs]
    df = spark.createDataFrame(rows, "children array<struct<key:string,value:string>>, event_id string, "
                                     "event_parent_id string, is_awesome boolean, some_array array<string>, "
                                     "created timestamp")
    for e, r in zip(evs, df.select(E.encode_event_value().alias("v")).collect()):
        problem, sid, body = avro_rows.split_header(bytes(r.v))
        assert problem is None and sid == 2
        back = avro_rows.decode(body, EVENT_AVRO_SCHEMA)
        assert back["event_id"] == e["event_id"] and back["created"] == e["created"]
        assert back["some_array"] == e["some_array"] and back["event_record"]["is_awesome"] == e["is_awesome"]
        kids = None if back["children"] is None else [(c["key"], c["value"]) for c in back["children"]]
        assert kids == (None if e["children"] is None else [tuple(c) for c in e["children"]])


def test_decode_topic_statuses(spark):
    catalog = E.SchemaCatalog({2: EVENT_AVRO_SCHEMA})
    good = bytes.fromhex("0000000002" + "0204653002000202")
    key = bytes.fromhex("0000000001" + "046530")
    t = UTC0
    rows = [(0, 0, t, good, key), (0, 1, t, None, key), (0, 2, t, b"", key), (0, 3, t, b"\x00\x00", key),
            (0, 4, t, b"\x01" + good[1:], key), (0, 5, t, bytes.fromhex("0000000009") + good[5:], key),
            (0, 6, t, good[:-1], key), (0, 7, t, good + b"\x00", key), (0, 8, t, good, b"raw-text-key"),
            (0, 9, t, good, None), (0, 10, t, good, bytes.fromhex("0000000001046531"))]
    out = {r.offset: r for r in E.decode_event_messages(envelopes(spark, rows, topic="event"), catalog).collect()}
    assert out[0].status == "ok" and out[0].event_id == "e0" and out[0].key_id == "e0" and out[0].schema_id == 2
    assert out[1].status == "empty" and out[1].key_id == "e0"
    assert out[2].status == "empty"
    expect = {3: "short_header", 4: "bad_magic", 5: "unknown_schema", 6: "bad_body", 7: "bad_body", 8: "bad_key"}
    for off, reason in expect.items():
        assert out[off].status == "error" and out[off].reason == reason and out[off].event_id is None, off
    assert out[5].schema_id == 9 and out[4].schema_id is None
    assert out[9].status == "ok" and out[9].key_id is None
    assert out[10].status == "ok" and out[10].key_id == "e1"
    mism = E.event_key_mismatch(E.decode_event_messages(envelopes(spark, rows, topic="event"), catalog))
    assert sorted(r.offset for r in mism.collect()) == [9, 10]


def test_compact_json_examples():
    assert compact('{"z": 1.0, "a": "\\u00e9 b"}') == '{"z":1.0,"a":"é b"}'
    assert compact('{"a":1,"a":2}') == '{"a":1,"a":2}'
    assert compact('[1E5, -0.0, "t\\tn\\u0001\\/"]') == '[1E5,-0.0,"t\\tn\\u0001/"]'
    assert compact('"top"') == '"top"'
    for bad in ('{"a":', '{"a":1} x', 'nul', 'NaN', ''):
        assert compact(bad) is None


def test_compact_json_of_odd_texts(spark):
    """With and without escapes; both ways give what the tokenizer gives."""
    from tidepool.functions.jsontext import compact_json
    texts = [None, "", " ", "5", ' "a  b" ', '{ "a" : [ 1 , "x  y" ] ,\n"a":2.50}', '{"a": ' + "7" * 5000 + "}", "[1", "[1] 2", "[1]]", "{'a':1}", "[NaN]", "null",
             '["\\u00e9", "b" ]', "[1.0E+5, -0]", "[01]", '["\tx"]', '[{"b": {} }, [ ]]', '{"a": "' + "z " * 50_000 + '"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.c for r in df.select("i", compact_json(F.col("t")).alias("c")).orderBy("i").collect()]
    assert got == [compact(t) for t in texts]
    assert got[5] == '{"a":[1,"x  y"],"a":2.50}' and got[6] == '{"a":' + "7" * 5000 + "}"


def test_compact_json_laws(spark):
    # Made-up records holding quotes, backslashes and control characters.
    texts = ['{"q": "say \\"hi\\" \\\\ bye", "n": [1, 2.50, {"x": null}]}', '{ "k" : "tab\\there" }', '{bad']
    df = spark.createDataFrame([(t,) for t in texts], "record string")
    from tidepool.functions.jsontext import compact_json, escape_for_json_string
    out = df.select("record", compact_json(F.col("record")).alias("c")).withColumn(
        "e", escape_for_json_string(F.col("c"))).collect()
    for r in out:
        if r.c is None:
            assert r.record == "{bad"
            continue
        assert json.loads(r.c) == json.loads(r.record)
        assert json.loads('"' + r.e + '"') == r.c


def test_created_outside_timestamp_range_is_an_error_row(spark):
    out = conform(spark, [rec(created=10**17), rec(created=-(10**17)), rec(created=253402300799999)])
    assert out[1].status == "error" and out[2].status == "error"
    assert out[3].status == "ok" and out[3].created.year == 9999


def test_created_after_the_year_9999_is_kept(spark):
    files = spark.createDataFrame([("f", 1, rec(created=253402300800000))], "file_name string, line_no long, record string")
    row = E.conform_events(files).select("status", F.unix_millis("created").alias("ms")).first()
    assert (row.status, row.ms) == ("ok", 253402300800000)


@pytest.mark.parametrize("tail", ["}", ' {"b": 2}', " x", ',"y"', "]"])
def test_text_after_a_record_is_an_error(spark, tail):
    assert conform(spark, [rec() + tail])[1].status == "error"


def test_schema_ids_above_31_bits_have_a_number(spark):
    messages = spark.createDataFrame([(bytearray(b"\x00\xff\xff\xff\xffx"),), (bytearray(b"\x00\x00\x00\x00\x02x"),)], "value binary")
    assert sorted(r[0] for r in messages.select(E.value_schema_id(F.col("value"))).collect()) == [-1, 2]


def test_padding_and_trailing_text(spark):
    out = conform(spark, ['\n\t {"event_id": "a", "event_record": {"is_awesome": true}}\r\n',
                          '{"event_id": "a", "event_record": {"is_awesome": true}} trailing'])
    assert out[1].status == "ok"
    assert out[2].status == "error"


def test_compact_json_laws_on_landed_records(spark, sf01):
    from tidepool.plans import event_jobs

    def no_constants(name):
        raise ValueError(f"not JSON: {name}")

    def strict(text):
        return json.loads(text, object_pairs_hook=list, parse_constant=no_constants)

    rows = {(r.file_name, r.line_no): r for r in event_jobs.compact_json(spark, sf01).collect()}
    records = spark.read.parquet(f"{sf01}/event_files.parquet").select("file_name", "line_no", "record").collect()
    assert len(rows) == len(records)
    for rec_row in records:
        out = rows[(rec_row.file_name, rec_row.line_no)]
        try:
            expected = strict(rec_row.record)
        except ValueError:
            assert out.compact is None and out.escaped is None
            continue
        assert strict(out.compact) == expected
        assert json.loads('"' + out.escaped + '"') == out.compact
        assert not any(ch in out.compact for ch in "\n\t")
