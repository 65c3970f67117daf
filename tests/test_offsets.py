"""Offsets and log housekeeping against brute force on built logs, and against DuckDB SQL on landed tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest

from tests.conftest import rows_of
from tests.helpers import BASE, envelopes
from tidepool.plans import event_jobs

TABLES = ["post_log", "event_log", "group_offsets", "schemas"]


def random_log(spark, seed=1):
    rnd = random.Random(seed)
    rows, kept = [], []
    for p in range(3):
        t = BASE
        for o in range(200):
            if rnd.random() < 0.2:
                continue
            t = t + dt.timedelta(milliseconds=rnd.randrange(0, 2000))
            ts = t - dt.timedelta(seconds=rnd.randrange(0, 60)) if rnd.random() < 0.1 else t
            rows.append((p, o, ts, b"v" * rnd.randrange(0, 5) if rnd.random() > 0.1 else None))
            kept.append(rows[-1])
            if rnd.random() < 0.05:
                rows.append(rows[-1])
    return envelopes(spark, rows), rows, kept


SQL_CHECKS = [
    ("schema_id_usage", event_jobs.schema_id_usage, event_jobs.SCHEMA_ID_USAGE),
]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(rows):
    def norm(x):
        if isinstance(x, (bytes, bytearray, memoryview)):
            return bytes(x)
        if isinstance(x, dt.datetime):
            return x.replace(tzinfo=None)
        return x
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", SQL_CHECKS, ids=[r[0] for r in SQL_CHECKS])
def test_matches_duckdb_sql(spark, data_root, scale, name, query, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = query(spark, folder)
    expect = duck(folder).sql(sql).fetchall()
    assert normalise(rows_of(got)) == normalise(expect)
