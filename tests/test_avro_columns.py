"""Reading Avro by column: against reading value by value, and under readers' own schemas. All values are made up."""

from __future__ import annotations

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from tidepool.functions.avro import parse_schema, type_name

EVERYTHING = {"type": "record", "name": "demo.All", "fields": [
    {"name": "flag", "type": "boolean"}, {"name": "small", "type": "int"}, {"name": "large", "type": ["null", "long"]}, {"name": "text", "type": "string"},
    {"name": "raw", "type": {"type": "fixed", "name": "Two", "size": 2}}, {"name": "half", "type": "float"}, {"name": "whole", "type": ["double", "null"]},
    {"name": "parts", "type": {"type": "array", "items": {"type": "record", "name": "Part", "fields": [
        {"name": "names", "type": {"type": "array", "items": "string"}}, {"name": "size", "type": ["long", "null"]}]}}},
    {"name": "sizes", "type": {"type": "map", "values": "long"}}, {"name": "data", "type": "bytes"}]}


def number(n):
    n, out = (n << 1) ^ (n >> 63), b""
    while n > 0x7F:
        out, n = out + bytes([n & 0x7F | 0x80]), n >> 7
    return out + bytes([n])


def encoded(value, schema, rng):
    """Avro bytes of a value; arrays are cut into blocks at random, with and without sizes."""
    kind = type_name(schema)
    if kind == "union":
        place = next(i for i, branch in enumerate(schema) if (type_name(branch) == "null") == (value is None))
        return number(place) + encoded(value, schema[place], rng)
    if kind == "record":
        return b"".join(encoded(value[f["name"]], f["type"], rng) for f in schema["fields"])
    if kind in ("array", "map"):
        items = [encoded(v, schema["items"], rng) for v in value] if kind == "array" else [
            encoded(k, "string", rng) + encoded(v, schema["values"], rng) for k, v in value.items()]
        out = b""
        while items:
            n = rng.randint(1, len(items))
            block, items = b"".join(items[:n]), items[n:]
            out += (number(-n) + number(len(block)) if rng.random() < 0.5 else number(n)) + block
        return out + number(0)
    if kind in ("string", "bytes"):
        data = value.encode() if kind == "string" else value
        return number(len(data)) + data
    return {"null": lambda v: b"", "boolean": lambda v: bytes([v]), "int": number, "long": number, "fixed": bytes,
            "float": lambda v: struct.pack("<f", v), "double": lambda v: struct.pack("<d", v)}[kind](value)


def anything(schema, rng):
    kind = type_name(schema)
    if kind == "union":
        return anything(rng.choice(schema), rng)
    if kind == "record":
        return {f["name"]: anything(f["type"], rng) for f in schema["fields"]}
    text = "".join(rng.choices("aé日🎉 ", k=rng.choice([0, 1, 5, 200])))
    return {"null": None, "boolean": rng.random() < 0.5, "int": rng.choice([0, -1, 2**31 - 1, -2**31]), "long": rng.choice([0, 5, 2**63 - 1, -2**63]),
            "string": text, "bytes": text.encode(), "fixed": b"\x00\xff", "float": 0.5, "double": -1e300,
            "array": kind == "array" and [anything(schema["items"], rng) for _ in range(rng.choice([0, 1, 4]))],
            "map": kind == "map" and {str(k): anything(schema["values"], rng) for k in range(rng.choice([0, 1, 4]))}}[kind]


def test_named_types_are_written_out():
    schema = parse_schema('{"type":"record","name":"a.R","fields":[{"name":"x","type":{"type":"enum","name":"E","symbols":["s"]}},{"name":"y","type":["null","a.E"]}]}')
    assert schema["fields"][1]["type"][1] == schema["fields"][0]["type"]
