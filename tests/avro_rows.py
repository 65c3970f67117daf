"""Avro read value by value, to compare the column-wise reader with."""

from __future__ import annotations

import struct

from tidepool.functions.avro import MAGIC, type_name


class AvroDecodeError(ValueError):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise AvroDecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint longer than 10 bytes")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    n, pos = _read_long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise AvroDecodeError("bad length")
    return buf[pos:pos + n], pos + n


def _read(schema, buf: bytes, pos: int):
    kind = type_name(schema)
    if kind == "union":
        idx, pos = _read_long(buf, pos)
        if idx < 0 or idx >= len(schema):
            raise AvroDecodeError("bad union index")
        return _read(schema[idx], buf, pos)
    if kind == "null":
        return None, pos
    if kind == "boolean":
        if pos >= len(buf):
            raise AvroDecodeError("truncated boolean")
        if buf[pos] > 1:
            raise AvroDecodeError("bad boolean")
        return buf[pos] == 1, pos + 1
    if kind in ("int", "long", "enum"):
        return _read_long(buf, pos)
    if kind in ("float", "double"):
        size, fmt = (4, "<f") if kind == "float" else (8, "<d")
        if pos + size > len(buf):
            raise AvroDecodeError("truncated number")
        return struct.unpack_from(fmt, buf, pos)[0], pos + size
    if kind == "bytes":
        return _read_bytes(buf, pos)
    if kind == "fixed":
        size = schema["size"]
        if pos + size > len(buf):
            raise AvroDecodeError("truncated fixed")
        return buf[pos:pos + size], pos + size
    if kind == "string":
        raw, pos = _read_bytes(buf, pos)
        try:
            return raw.decode("utf-8"), pos
        except UnicodeDecodeError as exc:
            raise AvroDecodeError("bad utf-8") from exc
    if kind == "record":
        out = {}
        for field in schema["fields"]:
            out[field["name"]], pos = _read(field["type"], buf, pos)
        return out, pos
    if kind in ("array", "map"):
        items = []
        while True:
            count, pos = _read_long(buf, pos)
            if count == 0:
                break
            if count < 0:
                count = -count
                _, pos = _read_long(buf, pos)
            if count > len(buf) - pos + 1:
                raise AvroDecodeError("impossible block count")
            for _ in range(count):
                if kind == "map":
                    k, pos = _read(("string"), buf, pos)
                    val, pos = _read(schema["values"], buf, pos)
                    items.append((k, val))
                else:
                    val, pos = _read(schema["items"], buf, pos)
                    items.append(val)
        return (dict(items) if kind == "map" else items), pos
    raise AvroDecodeError(f"unsupported type {kind}")


def decode(buf: bytes, schema):
    """Decode exactly one datum; truncated input or trailing bytes raise :class:`AvroDecodeError`."""
    value, pos = _read(schema, buf, 0)
    if pos != len(buf):
        raise AvroDecodeError("trailing bytes")
    return value


def split_header(buf: bytes | None) -> tuple[str | None, int | None, bytes | None]:
    """Check the header of a tagged message: returns (problem, schema_id, body)."""
    if buf is None or len(buf) == 0:
        return "empty", None, None
    if len(buf) < 5:
        return "short_header", None, None
    if buf[0] != MAGIC:
        return "bad_magic", None, None
    return None, int.from_bytes(buf[1:5], "big"), bytes(buf[5:])
