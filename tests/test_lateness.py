"""The watermarked window count against a reading of the log message by message, however the stream is cut."""

from __future__ import annotations

from collections import defaultdict

from tests.helpers import at, envelopes, post
from tidepool.plans import post_analytics
from tidepool.sources.positioned import read_log_positions
from tidepool.streaming import jobs, lateness

US = 1_000_000


def counted_one_by_one(messages, bound_s):
    """Windows of (topic, partition, offset, microseconds, ok) messages: start -> total, dropped, greatest lateness."""
    greatest, found = {}, defaultdict(lambda: [0, 0, None])
    for topic, partition, _, us, ok in sorted(set(messages)):
        before = greatest.get((topic, partition))
        for k in range(12) if ok else ():
            start = us // (5 * US) * 5 * US - k * 5 * US
            if before is not None and start + 60 * US <= before - bound_s * US:
                late = (before - us) // 1000
                found[start][1] += 1
                found[start][2] = max(late, found[start][2] or 0)
            else:
                found[start][0] += 1
        greatest[topic, partition] = us if before is None else max(before, us)
    return {s: tuple(found.get(s, (0, 0, None))) for s in range(min(found), max(found) + 1, 5 * US)} if found else {}


def by_window(frame):
    epoch = at(0).replace(year=1970, month=1, day=1, hour=0)
    return {round((r.window_start - epoch).total_seconds() * US): (r.total, r.dropped, r.max_lateness_ms) for r in frame.collect()}


def landed(spark, folder):
    parsed = post_analytics.landed_posts(spark, folder)
    rows = parsed.selectExpr("topic", "partition", "offset", "unix_micros(timestamp)", "status = 'ok'").collect()
    return [tuple(r) for r in rows]


def test_late_copies_and_odd_messages(spark, scratch):
    """Files land one after the other; copies of earlier messages land again with later ones."""
    ok, bad = post("made up"), b"{"
    first = [(0, 1, at(100), ok), (0, 2, at(300), bad), (0, 5, at(170), ok), (1, 1, at(-1000), ok), (0, 1, at(100), ok)]
    second = [(0, 5, at(170), ok), (0, 9, at(235), ok), (0, 10, at(900), ok), (1, 4, at(-1000), None), (0, 11, at(100), ok), (0, 2, at(300), bad)]
    whole = []
    for k, rows in enumerate([first, second]):
        frame = envelopes(spark, rows)
        frame.coalesce(1).write.parquet(f"{scratch}/logs/post_log-{k}.parquet")
        log = read_log_positions(spark, f"{scratch}/logs", "post_log")
        jobs.run_to_end(lateness.start_watermarked_count(log, f"{scratch}/checkpoint", f"{scratch}/sink"))
        whole += [(r[0], r[1], r[2], r[3], r[4]) for r in frame.selectExpr("topic", "partition", "offset", "unix_micros(timestamp)", "length(value) > 1").collect()]
        messages = [(*m[:4], bool(m[4])) for m in whole]
        assert by_window(lateness.read_watermarked_count(spark, f"{scratch}/sink")) == counted_one_by_one(messages, 60)
