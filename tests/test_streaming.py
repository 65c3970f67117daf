"""Streaming jobs: stream equals batch, restart from a checkpoint, idempotent chunked persistence."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import envelopes, post
from tidepool.operators import counts, events as E
from tidepool.operators import posts as P
from tidepool.schemas import EVENT_AVRO_SCHEMA
from tidepool.sources.log import read_log_stream
from tidepool.streaming import jobs as S

BASE = dt.datetime(2026, 5, 4, 6, 0, 0)
ARROW_ENVELOPE = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                            ("partition", pa.int32()), ("offset", pa.int64()),
                            ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def land(folder, name, rows, topic="twitter"):
    """Write envelope rows (partition, offset, seconds, value[, key]) as one landed Parquet file."""
    cols = {f: [] for f in ARROW_ENVELOPE.names}
    for r in rows:
        partition, offset, secs, value = r[:4]
        cols["key"].append(r[4] if len(r) > 4 else None)
        cols["value"].append(value)
        cols["topic"].append(topic)
        cols["partition"].append(partition)
        cols["offset"].append(offset)
        cols["timestamp"].append((BASE + dt.timedelta(seconds=secs)).replace(tzinfo=dt.timezone.utc))
        cols["timestampType"].append(0)
    pq.write_table(pa.table(cols, schema=ARROW_ENVELOPE), os.path.join(folder, name))


def post_rows(start, n):
    texts = ["a b a", "a c", "the  end", "b\tb", ""]
    rows = [(i % 2, i, i * 0.7, post(texts[i % len(texts)], tags=["T", "t"][: i % 3])) for i in range(start, start + n)]
    rows.append((0, start, start * 0.7, post(texts[start % len(texts)], tags=["T", "t"][: start % 3])))  # copy
    rows.append((1, 10_000 + start, start * 0.7, b"{broken"))
    return rows


def batch_totals(spark, folder):
    log = spark.read.parquet(*[os.path.join(folder, f) for f in sorted(os.listdir(folder))])
    parsed = P.parse_posts(log.dropDuplicates(["topic", "partition", "offset"]))
    return {r.word: r.total for r in counts.word_totals(P.ok_posts(parsed)).collect()}


def test_copies_are_dropped_without_shuffling_whole_messages(spark):
    rows = [(0, 0, BASE, post("a b")), (0, 0, BASE, post("a b")), (1, 0, BASE, post("a b")), (0, 1, BASE, None), (0, 2, BASE, b"{broken")]
    texts = S.ok_post_stream(envelopes(spark, rows)).select("text")
    assert [r.text for r in texts.collect()] == ["a b", "a b"]
    plan = texts._jdf.queryExecution().optimizedPlan().toString()
    assert "first(text" in plan and "first(value" not in plan


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    land(logs, "post_log-000.parquet", post_rows(0, 40))
    ckpt, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink")
    S.run_to_end(S.start_running_word_counts(read_log_stream(spark, logs, "post_log", 1), ckpt, sink))
    first = {r.word: r.total for r in S.read_running_totals(spark, sink).collect()}
    assert first == batch_totals(spark, logs)
    # more input lands while the job is down, including a redelivered copy of an old message
    land(logs, "post_log-001.parquet", post_rows(40, 30) + [(0, 3, 2.1, post_rows(3, 1)[0][3])])
    # lose the last commit: the batch is replayed and the idempotent sink overwrites it
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    S.run_to_end(S.start_running_word_counts(read_log_stream(spark, logs, "post_log", 1), ckpt, sink))
    final = {r.word: r.total for r in S.read_running_totals(spark, sink).collect()}
    assert final == batch_totals(spark, logs)
    assert os.path.isdir(ckpt)


def encoded_events(spark, n, partition=0):
    rows = [(None, f"e{i}", None, i % 2 == 0, [f"x{i}"], None) for i in range(n)]
    df = spark.createDataFrame(rows, "children array<struct<key:string,value:string>>, event_id string, "
                                     "event_parent_id string, is_awesome boolean, some_array array<string>, "
                                     "created timestamp")
    return [(partition, i, i * 0.5, bytes(r.v), bytes(r.k)) for i, r in enumerate(
        df.select(E.encode_event_value().alias("v"), E.encode_event_key(F.col("event_id")).alias("k")).collect())]


def test_persist_chunks_exactly_once(spark, scratch):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    rows = encoded_events(spark, 250)
    land(logs, "event_log-000.parquet", rows[:120], topic="event")
    land(logs, "event_log-001.parquet", rows[100:] + [(0, 250, 1.0, b"\x01badbytes"), (0, 251, 1.0, None)],
         topic="event")
    catalog = E.SchemaCatalog({2: EVENT_AVRO_SCHEMA})
    ckpt, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "messages")
    q = S.start_event_consumer(read_log_stream(spark, logs, "event_log", 1), catalog, ckpt, sink, size=100)
    S.run_to_end(q)
    out = S.read_chunks(spark, sink).collect()
    assert sorted(r.offset for r in out) == list(range(250))
    sizes = {}
    for r in out:
        sizes[r.chunk] = sizes.get(r.chunk, 0) + 1
    assert sizes == {0: 100, 1: 100, 2: 50}
    quarantined = S.read_rejected(spark, sink).collect()
    assert [(r.offset, r.reason) for r in quarantined] == [(250, "bad_magic")]
    with pytest.raises(ValueError):
        S.start_event_consumer(read_log_stream(spark, logs, "event_log"), catalog, ckpt + "2", sink + "2", size="100")


def test_ingest_count_stream(spark, scratch):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    land(logs, "post_log-000.parquet", post_rows(0, 20))
    land(logs, "event_log-000.parquet", encoded_events(spark, 7), topic="event")
    ckpt, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink")
    q = S.start_ingest_count(
        read_log_stream(spark, logs, "post_log").unionByName(read_log_stream(spark, logs, "event_log")), ckpt, sink)
    S.run_to_end(q)
    got = {r.topic: r.total for r in S.read_running_totals(spark, sink, "topic").collect()}
    assert got == {"twitter": 21, "event": 7}
    observed = [p["observedMetrics"].get("ingest") for p in q.recentProgress if p.get("observedMetrics")]
    assert sum(m["messages"] for m in observed if m) == 28


def test_topic_scan_start_offsets(spark):
    rows = [(p, o, BASE + dt.timedelta(seconds=o), b"{}") for p in (0, 1, 2) for o in range(4)]
    log = envelopes(spark, rows)
    from tidepool.sources.log import topic_scan
    got = sorted((r.partition, r.offset) for r in topic_scan(log, "twitter", {0: 2, 1: 0}).collect())
    assert got == [(0, 2), (0, 3)] + [(1, o) for o in range(4)] + [(2, o) for o in range(4)]
    assert topic_scan(log, "twitter", {0: 99}).filter(F.col("partition") == 0).count() == 0
    assert topic_scan(log, "event").count() == 0


def test_scan_stream_keeps_recorded_offsets(spark, scratch):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    land(logs, "post_log-000.parquet", [(p, o, o * 1.0, b"{}") for p in (0, 1) for o in range(4)])
    ckpt = os.path.join(scratch, "ckpt")

    def run(offsets, sink):
        df = S.scan_stream(read_log_stream(spark, logs, "post_log"), ckpt, "twitter", offsets)
        q = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt + "/q") \
            .trigger(availableNow=True).start()
        S.run_to_end(q)
        return sorted((r.partition, r.offset) for r in spark.read.parquet(sink).collect())

    first = run({0: 2}, os.path.join(scratch, "out"))
    assert first == [(0, 2), (0, 3)] + [(1, o) for o in range(4)]
    land(logs, "post_log-001.parquet", [(0, 0, 9.0, b"{}"), (0, 7, 9.0, b"{}")])
    second = run({0: 0}, os.path.join(scratch, "out"))
    assert second == sorted(first + [(0, 7)])


def test_ranked_console_prints_head(spark, scratch, capfd):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    land(logs, "post_log-000.parquet", post_rows(0, 10))
    q = S.start_ranked_console(read_log_stream(spark, logs, "post_log"), os.path.join(scratch, "ckpt"), k=2)
    S.run_to_end(q)
    assert q.lastProgress["numInputRows"] > 0


def test_bounded_dedupe_matches_exact_when_copies_are_prompt(spark, scratch):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    land(logs, "post_log-000.parquet", post_rows(0, 30))
    out = os.path.join(scratch, "out")
    q = (S.distinct_message_stream(read_log_stream(spark, logs, "post_log"), redelivery_bound="10 minutes")
         .select("topic", "partition", "offset").writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    S.run_to_end(q)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted({("twitter", r[0], r[1]) for r in post_rows(0, 30)})


def test_bounded_state_shrinks_once_the_watermark_passes(spark, scratch):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    ckpt, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink")
    kept = []
    for i, hours in enumerate((0, 2, 4)):
        land(logs, f"post_log-00{i}.parquet", [(0, 100 * i + j, 3600 * hours + j, post("a b")) for j in range(20 - 5 * i)])
        q = S.start_running_word_counts(read_log_stream(spark, logs, "post_log"), ckpt, sink, redelivery_bound="10 minutes")
        S.run_to_end(q)
        kept.append(min(op["numRowsTotal"] for p in q.recentProgress for op in p["stateOperators"]
                        if op["operatorName"] == "dedupeWithinWatermark"))
    assert kept[-1] < 20
    assert {r.word: r.total for r in S.read_running_totals(spark, sink).collect()} == {"a": 45, "b": 45}


def test_live_feed_ingest_publishes_exactly_n(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    schema = pa.schema([("stream_id", pa.string()), ("line_no", pa.int64()),
                        ("received_at", pa.timestamp("us", tz="UTC")), ("payload", pa.string())])

    def land_lines(name, start, count):
        # Made-up feed lines: tracked posts, other posts and keep-alives.
        payloads = [post(f"python {i}").decode() if i % 3 else (post("nothing").decode() if i % 2 else "\r\n")
                    for i in range(start, start + count)]
        pq.write_table(pa.table({"stream_id": ["s"] * count, "line_no": list(range(start, start + count)),
                                 "received_at": [BASE.replace(tzinfo=dt.timezone.utc)] * count,
                                 "payload": payloads}, schema=schema), os.path.join(feed, name))

    land_lines("feed_lines-000.parquet", 0, 30)
    ckpt, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink")
    S.run_to_end(S.start_feed_ingest(spark, feed, ckpt, sink, n=25, max_files_per_trigger=1))
    assert spark.read.parquet(sink).count() == 20
    land_lines("feed_lines-001.parquet", 30, 30)
    S.run_to_end(S.start_feed_ingest(spark, feed, ckpt, sink, n=25, max_files_per_trigger=1))
    out = spark.read.parquet(sink).collect()
    assert len(out) == 25
    assert all(r.key is None and b"python" in bytes(r.value) and r.topic == "twitter" for r in out)


def test_live_trigger_runs_for_a_time_then_resumes(spark, scratch):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    land(logs, "post_log-000.parquet", post_rows(0, 25))
    ckpt, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink")
    live = S.start_running_word_counts(read_log_stream(spark, logs, "post_log"), ckpt, sink, available_now=False, processing_time="1 second")
    live.processAllAvailable()
    S.run_for(live, 1)
    land(logs, "post_log-001.parquet", post_rows(25, 10))
    S.run_to_end(S.start_running_word_counts(read_log_stream(spark, logs, "post_log"), ckpt, sink))
    final = {r.word: r.total for r in S.read_running_totals(spark, sink).collect()}
    assert final == batch_totals(spark, logs)


def test_per_batch_sql_on_a_stream(spark, scratch):
    from tidepool.operators.batchsql import batch_sql_writer
    from tidepool.streaming.sinks import idempotent_batch_writer, read_batches
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    land(logs, "post_log-000.parquet", post_rows(0, 40))
    tagged = S.ok_post_stream(read_log_stream(spark, logs, "post_log")).select(
        counts.batch_end(F.col("timestamp")).alias("batch_time"), F.explode("hashtags").alias("word"))
    sink = os.path.join(scratch, "sink")
    q = (tagged.writeStream.foreachBatch(batch_sql_writer(
            "SELECT word, COUNT(1) AS total FROM words GROUP BY word", idempotent_batch_writer(sink)))
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    S.run_to_end(q)
    got = sorted(tuple(r) for r in read_batches(spark, sink).select("batch_time", "word", "total").collect())
    log = spark.read.parquet(os.path.join(logs, "post_log-000.parquet"))
    ok = P.ok_posts(P.parse_posts(log.dropDuplicates(["topic", "partition", "offset"])))
    assert got == sorted(tuple(r) for r in counts.batch_hashtag_counts(ok).collect())


def test_kafka_options():
    from tidepool.sources.log import kafka_stream_options
    sub = kafka_stream_options("broker:9092", topics="twitter,event")
    assert sub == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "twitter,event",
                   "startingOffsets": "earliest"}
    assign = kafka_stream_options("broker:9092", offsets={"twitter": {0: 5, 2: 0}})
    assert json.loads(assign["assign"]) == {"twitter": [0, 2]}
    assert json.loads(assign["startingOffsets"]) == {"twitter": {"0": 5, "2": 0}}
