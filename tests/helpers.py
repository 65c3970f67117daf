"""Builders for small envelope tables used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from tidepool.schemas import ENVELOPE

EPOCH = dt.datetime(1970, 1, 1)
BASE = dt.datetime(2026, 5, 4, 6, 0, 0)


def at(seconds: float, base: dt.datetime = BASE) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def post(text, author="amy", tags=(), lang="en", pid=None, **extra) -> bytes:
    """A post as UTF-8 JSON bytes (made-up content for the tests)."""
    doc = {"text": text, "user": {"screen_name": author}, "entities": {"hashtags": [{"text": t} for t in tags]},
           "lang": lang}
    if pid is not None:
        doc["id"] = pid
    doc.update(extra)
    return json.dumps(doc).encode("utf-8")


def envelopes(spark, rows, topic="twitter"):
    """Rows of (partition, offset, timestamp, value[, key]) as an envelope DataFrame."""
    data = []
    for r in rows:
        partition, offset, ts, value = r[:4]
        key = r[4] if len(r) > 4 else None
        data.append((key, value, topic, partition, offset, ts, 0))
    return spark.createDataFrame(data, ENVELOPE)
