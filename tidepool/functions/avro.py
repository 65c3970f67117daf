"""Avro binary encoding of table rows, with a schema-id header.

Encoding is a Spark column expression built from the Avro schema: every value
becomes hex text (zig-zag varints via ``bin``/``conv``, strings via
``hex(encode(s))``), the pieces are concatenated and ``unhex`` turns the result
into bytes. It runs JVM-side inside whole-stage code generation.

Decoding walks variable-length data, which built-in expressions cannot do; see
``avrocolumns``.

Header: one zero byte, then the schema id as 4 bytes big-endian.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = 0
HEADER_BYTES = 5


def zigzag(v: Column) -> Column:
    """Zig-zag map of a signed long: 0, -1, 1, -2 ... -> 0, 1, 2, 3 ..."""
    v = v.cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def varint_hex(zz: Column) -> Column:
    """Hex of the base-128 varint of an unsigned 64-bit value (low 7-bit group first)."""
    bits = F.bin(zz)
    width = (F.ceil(F.length(bits) / F.lit(7)) * 7).cast("int")
    padded = F.lpad(bits, width, "0")
    groups = F.reverse(F.regexp_extract_all(padded, F.lit("(.{7})"), 1))
    n = F.size(groups)

    def one(g, i):
        flag = F.when(i < n - 1, F.lit("1")).otherwise(F.lit("0"))
        return F.lpad(F.conv(F.concat(flag, g), 2, 16), 2, "0")

    return F.array_join(F.transform(groups, one), "")


def long_hex(v: Column) -> Column:
    return varint_hex(zigzag(v))


def string_hex(s: Column) -> Column:
    data = F.encode(s, "UTF-8")
    return F.concat(long_hex(F.octet_length(data)), F.hex(data))


def _branch_hex(index: int) -> Column:
    return F.lit(f"{index * 2:02X}")


def type_name(schema) -> str:
    if isinstance(schema, str):
        return schema
    if isinstance(schema, list):
        return "union"
    return schema["type"]


def encode_hex(value: Column, schema) -> Column:
    """Hex text of the Avro binary encoding of ``value`` under ``schema`` (a parsed Avro schema).

    Supported: null, boolean, int, long (``timestamp-millis`` from a timestamp
    column), string, record (from a struct), array, and unions (from a nullable column).
    """
    kind = type_name(schema)
    if kind == "union":
        branches = list(schema)
        non_null = [i for i, b in enumerate(branches) if type_name(b) != "null"]
        if len(non_null) != 1 or len(branches) != 2:
            raise ValueError(f"only [T, null] unions are supported, got {schema!r}")
        null_index = 1 - non_null[0]
        return (F.when(value.isNull(), _branch_hex(null_index))
                .otherwise(F.concat(_branch_hex(non_null[0]), encode_hex(value, branches[non_null[0]]))))
    if kind == "null":
        return F.lit("")
    if kind == "boolean":
        return F.when(value, F.lit("01")).otherwise(F.lit("00"))
    if kind in ("int", "long"):
        if isinstance(schema, dict) and schema.get("logicalType") == "timestamp-millis":
            value = F.unix_millis(value)
        return long_hex(value)
    if kind == "string":
        return string_hex(value)
    if kind == "record":
        return F.concat(*[encode_hex(value.getField(f["name"]), f["type"]) for f in schema["fields"]])
    if kind == "array":
        items = F.array_join(F.transform(value, lambda x: encode_hex(x, schema["items"])), "")
        return (F.when(F.size(value) == 0, F.lit("00"))
                .otherwise(F.concat(long_hex(F.size(value)), items, F.lit("00"))))
    raise ValueError(f"unsupported Avro type {kind!r}")


def header_hex(schema_id: int) -> str:
    return f"{MAGIC:02X}{schema_id:08X}"


def encode_tagged(value: Column, schema, schema_id: int) -> Column:
    """Avro bytes of ``value`` prefixed by the schema-id header."""
    return F.unhex(F.concat(F.lit(header_hex(schema_id)), encode_hex(value, schema)))


def parse_schema(definition: str):
    """A schema from its JSON text, with each later mention of a named type replaced by its definition."""
    named: dict = {}

    def whole(schema):
        if isinstance(schema, str):
            return named.get(schema.rpartition(".")[2], schema)
        if isinstance(schema, list):
            return [whole(branch) for branch in schema]
        out = dict(schema)
        if not isinstance(schema["type"], str) or schema["type"] in named:
            return whole(schema["type"])
        if schema["type"] == "record":
            out["fields"] = [{**f, "type": whole(f["type"])} for f in schema["fields"]]
        for part in ("items", "values"):
            if part in schema:
                out[part] = whole(schema[part])
        if "name" in schema:
            named[schema["name"].rpartition(".")[2]] = out
        return out

    return whole(json.loads(definition))
