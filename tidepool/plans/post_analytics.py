"""Post analytics over a landed post topic log, as batch jobs.

Each function takes a session and the folder holding the landed tables, and
returns a DataFrame. They all start from :func:`parsed_posts`, which reduces
the log to one row per message and classifies it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import jsontypes as J
from tidepool.operators import counts, influence, posts, poststore, search, sessions, windows
from tidepool.schemas import COORDINATES
from tidepool.session import checkpoint_root, fresh_folder, task_count
from tidepool.sources.log import read_table

POST_LOG = "post_log"
# Bounds the memory of a task that counts words per time: it holds nearly every word of its posts.
POSTS_PER_TASK = 50_000


def landed_posts(spark: SparkSession, base_dir: str, mode: str = "keep", extras: Iterable[str] = ()) -> DataFrame:
    """Every landed row of the post topic, classified (copies included)."""
    log = read_table(spark, base_dir, POST_LOG).select(*COORDINATES, "timestamp", "value")
    return posts.parse_posts(log, mode=mode, extras=list(extras))


def parsed_posts(spark: SparkSession, base_dir: str, mode: str = "keep", extras: Iterable[str] = ()) -> DataFrame:
    """One classified row per message."""
    return landed_posts(spark, base_dir, mode, extras).distinct()


def ok_posts(spark: SparkSession, base_dir: str, fields: Iterable[str] = posts.POST_FIELDS,
             extras: Iterable[str] = ()) -> DataFrame:
    """One row per ok post with its coordinates, timestamp and the requested fields.

    Posts are parsed where they landed and only the requested fields travel
    through the de-duplicating shuffle, not the raw JSON.
    """
    ok = posts.ok_posts(landed_posts(spark, base_dir, extras=extras))
    return ok.select(*COORDINATES, "timestamp", *fields, *extras).distinct()


def ok_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ok post with its coordinates, timestamp and text, about ``POSTS_PER_TASK`` in a task at most."""
    landed = read_table(spark, base_dir, POST_LOG).count()
    ok = posts.ok_posts(landed_posts(spark, base_dir)).select(*COORDINATES, "timestamp", "text")
    # Copies of a message share its coordinates, so they meet in one task.
    return ok.repartition(task_count(spark, landed, POSTS_PER_TASK), *COORDINATES).distinct()


def parse_posts(spark: SparkSession, base_dir: str, mode: str = "keep", out_dir: str | None = None) -> DataFrame:
    """Every message of the post topic once: status (ok, empty, error), reason for non-ok rows, post fields.

    Non-ok messages go with raw value and reason to ``<out_dir>/quarantine``.
    ``mode="fail"`` raises at the first of them instead.
    """
    log = read_table(spark, base_dir, POST_LOG).select(*COORDINATES, "timestamp", "value")
    columns = [*COORDINATES, "timestamp", "status", "reason", *posts.POST_FIELDS]
    if mode == "fail":
        return posts.parse_posts(log, mode).distinct().select(*columns)
    out_dir = out_dir or fresh_folder(spark, "parse_posts")
    # The log is read once: rejected messages keep their value, and both results come from what is written.
    parsed = posts.parse_posts(log, keep_value=True).withColumn("value", F.when(F.col("status") != "ok", F.col("value")))
    parsed.distinct().write.mode("overwrite").parquet(f"{out_dir}/messages")
    messages = spark.read.schema(parsed.schema).parquet(f"{out_dir}/messages")
    messages.filter("status != 'ok'").select(*COORDINATES, "timestamp", "status", "reason", "value").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine")
    return messages.select(*columns)


def track_keywords(spark: SparkSession, base_dir: str, terms: Iterable[str] = ("python",)) -> DataFrame:
    """Ok posts whose text mentions a tracked term as a whole word, case-insensitively (the feed's keyword filter)."""
    return posts.track_keywords(ok_posts(spark, base_dir, ["id", "text"]), terms).select(*COORDINATES, "id", "text")


def filter_languages(spark: SparkSession, base_dir: str, codes: Iterable[str] = ("en",)) -> DataFrame:
    """Ok posts whose language code is exactly one of the listed codes (the feed's language filter)."""
    return posts.filter_languages(ok_posts(spark, base_dir, ["id", "lang"]), codes).select(*COORDINATES, "id", "lang")


def post_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The author screen name of every ok post, repeats kept."""
    return posts.post_authors(ok_posts(spark, base_dir, ["author"]))


def post_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered hashtags of every ok post, from its entities, empty when it has none."""
    return posts.post_hashtags(ok_posts(spark, base_dir, ["hashtags"]))


def split_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per space-separated token of every ok post, empty tokens included."""
    out = posts.split_words(ok_posts(spark, base_dir, ["text"]))
    return out.select(*COORDINATES, F.col("position").cast(T.IntegerType()), "word")


def explode_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hashtag entity of every ok post."""
    out = posts.explode_hashtags(ok_posts(spark, base_dir, ["hashtags"]))
    return out.select(*COORDINATES, F.col("position").cast(T.IntegerType()), "hashtag")


def capped_ingest(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The first n posts passing the keyword and language filters, in arrival order."""
    return posts.capped_ingest(ok_posts(spark, base_dir, ["id", "text", "lang"]), n)


def dedupe_posts_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post id: its earliest delivery and how many times the post was delivered."""
    return posts.dedupe_posts_by_id(ok_posts(spark, base_dir, ["id"]))


def author_post_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, first and last arrival per author."""
    return posts.author_post_counts(ok_posts(spark, base_dir, ["author"]))


def feed_line_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each received feed line classified as post, keep-alive, control notice or error."""
    return posts.feed_line_status(read_table(spark, base_dir, "feed_lines"))


def stored_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 earlier: str | None = None) -> poststore.PostStore:
    """Take the post topic and the notice connections into a store written to ``out_dir``, upon an ``earlier`` one's folder."""
    out_dir = out_dir or fresh_folder(spark, "post_store")
    lines = poststore.received_lines(read_table(spark, base_dir, POST_LOG), read_table(spark, base_dir, "notice_lines"))
    store = poststore.take_in(lines, poststore.PostStore.read(spark, earlier) if earlier else None)
    return store.write(out_dir)


def post_store_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, earlier: str | None = None) -> DataFrame:
    """Received posts by id, without deleted posts and withdrawn positions."""
    return stored_posts(spark, base_dir, out_dir, earlier).posts.select(*poststore.POST_COLUMNS)


def post_search(spark: SparkSession, base_dir: str, q: str = "python streaming", out_dir: str | None = None) -> DataFrame:
    """Index the stored posts and return those that hold a term of ``q``, scored by relevance.

    ``operators.search.search`` answers further queries from the index in ``out_dir``.
    """
    out_dir = out_dir or fresh_folder(spark, "post_search")
    search.write_index(stored_posts(spark, base_dir).posts, out_dir)
    return search.search(spark, out_dir, q)


def author_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors ranked by how widely others repost them; reposts by influential authors weigh more."""
    log = read_table(spark, base_dir, POST_LOG).select(*COORDINATES, "timestamp", "value")
    parsed = posts.ok_posts(posts.parse_posts(log, members={"reposted": "retweeted_status.user.screen_name"}))
    name = F.when(J.is_string(F.col("m_reposted")), F.try_variant_get("m_reposted", "$", "string"))
    return influence.author_influence(parsed.select("author", name.alias("reposted")))


def repost_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far and how fast each reposted post travelled: reposts, reposters, their audience, time to half of the reposts."""
    log = read_table(spark, base_dir, POST_LOG).select(*COORDINATES, "timestamp", "value")
    members = {"reposted": "retweeted_status.id", "followers": "user.followers_count"}
    parsed = posts.ok_posts(posts.parse_posts(log, members=members))
    numbers = [F.when(J.is_integer(F.col(f"m_{name}")), F.try_variant_get(f"m_{name}", "$", "bigint")).alias(name) for name in members]
    return influence.repost_spread(parsed.select(*COORDINATES, "timestamp", "id", "author", *numbers))


def trending_hashtags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The hashtags of each sliding minute that most exceed their own pace of the hour before."""
    return windows.trending_hashtags(ok_posts(spark, base_dir, ["hashtags"]), k)


def micro_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ok post tagged with the end of its one-second arrival batch."""
    return counts.micro_batches(ok_posts(spark, base_dir, []))


def batch_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts within each one-second batch."""
    return counts.batch_word_counts(ok_texts(spark, base_dir))


def batch_hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts within each one-second batch, case-sensitive and not cumulative."""
    return counts.batch_hashtag_counts(ok_posts(spark, base_dir, ["hashtags"]))


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total occurrences of every token over all ok posts."""
    return counts.word_totals(ok_posts(spark, base_dir, ["text"]))


def ranked_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token with its rank by total (descending) then by the token's bytes."""
    return counts.ranked_words(word_totals(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent tokens over the post topic."""
    return counts.top_words(word_totals(spark, base_dir), k)


def top_words_per_language(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent tokens within each post language."""
    return counts.top_words_per_language(ok_posts(spark, base_dir, ["text", "lang"]), k)


def top_words_per_minute(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent tokens in each minute of arrival."""
    return counts.top_words_per_minute(ok_texts(spark, base_dir), k)


def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact tokens and an estimate of distinct tokens per hour of arrival."""
    return counts.approx_vocabulary_size(ok_posts(spark, base_dir, ["text"]))


def post_delivery_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles per hour of how long posts took from creation to the topic."""
    return counts.post_delivery_lag_percentiles(ok_posts(spark, base_dir, [], extras=["timestamp_ms"]))


def approx_top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags holding a large share of all hashtag occurrences, with their counts."""
    return counts.approx_top_hashtags(ok_posts(spark, base_dir, ["hashtags"]))


def sliding_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per 60-second window sliding by 5 seconds, idle windows reported as 0."""
    return windows.sliding_count(ok_posts(spark, base_dir, []))


def rolling_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same sliding count kept incrementally from 5-second panes."""
    return windows.rolling_count(ok_posts(spark, base_dir, []))


def union_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sliding and rolling window counts as one labelled bag."""
    # Both counts need only the arrival times; writing these once saves parsing the log twice.
    checkpoint_root(spark)
    arrivals = ok_posts(spark, base_dir, []).select("timestamp").checkpoint(eager=True)
    return windows.union_counts(windows.sliding_count(arrivals), windows.rolling_count(arrivals))


def keyword_sliding_count(spark: SparkSession, base_dir: str, terms: Iterable[str] = ("python",),
                          codes: Iterable[str] = ("en",)) -> DataFrame:
    """The sliding window count of posts that pass the keyword and language filters."""
    kept = posts.filter_languages(posts.track_keywords(ok_posts(spark, base_dir, ["text", "lang"]), terms), codes)
    return windows.sliding_count(kept)


def distinct_authors_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct authors in each busy sliding window."""
    return windows.distinct_authors_per_window(ok_posts(spark, base_dir, ["author"]))


def approx_distinct_authors_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors in each busy sliding window, from mergeable sketches."""
    return windows.approx_distinct_authors_per_window(ok_posts(spark, base_dir, ["author"]))


def sliding_hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each hashtag in each sliding window."""
    return windows.sliding_hashtag_counts(ok_posts(spark, base_dir, ["hashtags"]))


def format_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report lines of the top words, both window counts and the per-batch offset ranges."""
    from tidepool.operators import offsets, report
    from tidepool.sources.log import read_log
    top = top_words(spark, base_dir)
    union = union_counts(spark, base_dir)
    ranges = offsets.offset_ranges(read_log(spark, base_dir, ("post_log",)))
    return report.format_lines(top, union, ranges)


# DuckDB SQL (landed tables registered as views under their names)
# stating what the post queries return; the test suite compares them. The
# checks run in the same order as the parser's, so reasons match too.

# Why a JSON text (column js, already known to be valid JSON or null) is not a post; null when it is one.
_POST_CHECKS = """
        WHEN js IS NULL THEN 'invalid_json'
        WHEN json_type(js) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce(json_type(js, '$.text'), 'NULL') = 'NULL' THEN 'missing_text'
        WHEN json_type(js, '$.text') <> 'VARCHAR' THEN 'text_not_string'
        WHEN coalesce(json_type(js, '$.user.screen_name'), 'NULL') = 'NULL' THEN 'missing_screen_name'
        WHEN json_type(js, '$.user.screen_name') <> 'VARCHAR' THEN 'screen_name_not_string'
        WHEN coalesce(json_type(js, '$.entities.hashtags'), 'NULL') = 'NULL' THEN 'missing_hashtags'
        WHEN json_type(js, '$.entities.hashtags') <> 'ARRAY' THEN 'hashtags_not_array'
        WHEN NOT coalesce(list_bool_and(list_transform(json_extract(js, '$.entities.hashtags[*]'),
               lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.text'), 'NULL') = 'VARCHAR')), true)
             THEN 'bad_hashtag'
        WHEN coalesce(json_type(js, '$.id'), 'NULL') <> 'NULL'
             AND json_type(js, '$.id') NOT IN ('BIGINT', 'UBIGINT') THEN 'id_not_integer'
        WHEN coalesce(json_type(js, '$.lang'), 'NULL') <> 'NULL' AND json_type(js, '$.lang') <> 'VARCHAR'
             THEN 'lang_not_string'
"""

PARSED_POSTS = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", "value" FROM post_log),
d AS (SELECT *, CASE WHEN "value" IS NULL OR octet_length("value") = 0 THEN NULL
                     ELSE try(decode("value")) END AS s FROM m),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s END AS js FROM d),
r AS (SELECT *, CASE
        WHEN "value" IS NULL OR octet_length("value") = 0 THEN 'empty'
        WHEN s IS NULL THEN 'not_utf8'
        {_POST_CHECKS}
      END AS reason FROM j)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       CASE WHEN reason = 'empty' THEN 'empty' WHEN reason IS NULL THEN 'ok' ELSE 'error' END AS status, reason,
       CASE WHEN reason IS NULL THEN CAST(json_extract(js, '$.id') AS BIGINT) END AS id,
       CASE WHEN reason IS NULL THEN json_extract_string(js, '$.text') END AS text,
       CASE WHEN reason IS NULL THEN json_extract_string(js, '$.lang') END AS lang,
       CASE WHEN reason IS NULL THEN json_extract_string(js, '$.user.screen_name') END AS author,
       CASE WHEN reason IS NULL THEN list_transform(json_extract(js, '$.entities.hashtags[*]'),
                                                    lambda x: json_extract_string(x, '$.text')) END AS hashtags
FROM r
"""

FEED_LINE_STATUS = f"""
WITH j AS (SELECT stream_id, line_no, payload, CASE WHEN json_valid(payload) THEN payload END AS js FROM feed_lines),
r AS (SELECT *, CASE {_POST_CHECKS} END AS reason FROM j)
SELECT stream_id, line_no, CASE
    WHEN regexp_full_match(payload, '[ \r\n]*') THEN 'keepalive'
    WHEN reason IS NULL THEN 'post'
    WHEN js IS NOT NULL AND json_type(js) = 'OBJECT'
         AND json_type(js, '$.text') IS NULL AND json_type(js, '$.user') IS NULL
         AND json_type(js, '$.entities') IS NULL
         AND (json_type(js, '$.limit') IS NOT NULL OR json_type(js, '$.delete') IS NOT NULL
              OR json_type(js, '$.scrub_geo') IS NOT NULL OR json_type(js, '$.warning') IS NOT NULL
              OR json_type(js, '$.disconnect') IS NOT NULL) THEN 'notice'
    ELSE 'error' END AS status
FROM r
"""

TOP_WORDS = f"""
WITH w AS (SELECT unnest(string_split(text, ' ')) AS word FROM ({PARSED_POSTS}) WHERE status = 'ok'),
c AS (SELECT word, count(*) AS total FROM w GROUP BY word)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank, word, total FROM c)
WHERE rank <= 10
"""

AUTHOR_POST_COUNTS = f"""
SELECT author, count(*) AS posts, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM ({PARSED_POSTS}) WHERE status = 'ok' GROUP BY author
"""

BATCH_HASHTAG_COUNTS = f"""
WITH p AS (SELECT make_timestamp((epoch_us("timestamp") // 1000000 + 1) * 1000000) AS batch_time, hashtags
           FROM ({PARSED_POSTS}) WHERE status = 'ok')
SELECT batch_time, word, count(*) AS total FROM (SELECT batch_time, unnest(hashtags) AS word FROM p) GROUP BY ALL
"""

_OK_POSTS = f"(SELECT * FROM ({PARSED_POSTS}) WHERE status = 'ok')"

FILTER_LANGUAGES_EN = f'SELECT topic, "partition", "offset", id, lang FROM {_OK_POSTS} WHERE lang = \'en\''

POST_AUTHORS = f'SELECT topic, "partition", "offset", author FROM {_OK_POSTS}'

POST_HASHTAGS = f'SELECT topic, "partition", "offset", hashtags FROM {_OK_POSTS}'

SPLIT_WORDS = f"""
SELECT topic, "partition", "offset", CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS position,
       unnest(parts) AS word
FROM (SELECT *, string_split(text, ' ') AS parts FROM {_OK_POSTS})
"""

EXPLODE_HASHTAGS = f"""
SELECT topic, "partition", "offset", CAST(generate_subscripts(hashtags, 1) - 1 AS INTEGER) AS position,
       unnest(hashtags) AS hashtag
FROM {_OK_POSTS} WHERE len(hashtags) > 0
"""

MICRO_BATCHES = f"""
SELECT topic, "partition", "offset", make_timestamp((epoch_us("timestamp") // 1000000 + 1) * 1000000) AS batch_time
FROM {_OK_POSTS}
"""

BATCH_WORD_COUNTS = f"""
WITH p AS (SELECT make_timestamp((epoch_us("timestamp") // 1000000 + 1) * 1000000) AS batch_time, text
           FROM {_OK_POSTS})
SELECT batch_time, word, count(*) AS total
FROM (SELECT batch_time, unnest(string_split(text, ' ')) AS word FROM p) GROUP BY ALL
"""

RANKED_WORDS = f"""
WITH c AS (SELECT word, count(*) AS total
           FROM (SELECT unnest(string_split(text, ' ')) AS word FROM {_OK_POSTS}) GROUP BY word)
SELECT row_number() OVER (ORDER BY total DESC, word) AS rank, word, total FROM c
"""

TOP_WORDS_PER_LANGUAGE = f"""
WITH c AS (SELECT lang, word, count(*) AS total
           FROM (SELECT lang, unnest(string_split(text, ' ')) AS word FROM {_OK_POSTS}) GROUP BY ALL)
SELECT * FROM (SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY total DESC, word) AS INTEGER) AS rank,
                      word, total FROM c) WHERE rank <= 10
"""

TOP_WORDS_PER_MINUTE = f"""
WITH c AS (SELECT minute, word, count(*) AS total
           FROM (SELECT date_trunc('minute', "timestamp") AS minute, unnest(string_split(text, ' ')) AS word
                 FROM {_OK_POSTS}) GROUP BY ALL)
SELECT * FROM (SELECT minute, CAST(row_number() OVER (PARTITION BY minute ORDER BY total DESC, word) AS INTEGER)
                      AS rank, word, total FROM c) WHERE rank <= 10
"""

DEDUPE_POSTS_BY_ID = f"""
SELECT id, topic, "partition", "offset", "timestamp", deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY id) AS deliveries
  FROM {_OK_POSTS} WHERE id IS NOT NULL) WHERE rn = 1
"""

_WINDOW_TOTALS = f"""
SELECT ws, count(*) AS total FROM (
  SELECT unnest(generate_series(epoch_us("timestamp") // 5000000 * 5000000 - 55000000,
                                epoch_us("timestamp") // 5000000 * 5000000, 5000000)) AS ws
  FROM {_OK_POSTS}) GROUP BY ws
"""

SLIDING_COUNT = f"""
WITH w AS ({_WINDOW_TOTALS}),
g AS (SELECT unnest(generate_series(min(ws), max(ws), 5000000)) AS ws FROM w)
SELECT make_timestamp(g.ws) AS window_start, make_timestamp(g.ws + 60000000) AS window_end,
       coalesce(w.total, 0) AS total
FROM g LEFT JOIN w ON g.ws = w.ws
"""

UNION_COUNTS = f"""
SELECT window_end, 'sliding' AS metric, total FROM ({SLIDING_COUNT})
UNION ALL SELECT window_end, 'rolling' AS metric, total FROM ({SLIDING_COUNT})
"""

DISTINCT_AUTHORS_PER_WINDOW = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(DISTINCT author) AS distinct_authors
FROM (SELECT unnest(generate_series(epoch_us("timestamp") // 5000000 * 5000000 - 55000000,
                                    epoch_us("timestamp") // 5000000 * 5000000, 5000000)) AS ws, author
      FROM {_OK_POSTS}) GROUP BY ws
"""

SLIDING_HASHTAG_COUNTS = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, hashtag, count(*) AS total
FROM (SELECT unnest(generate_series(epoch_us("timestamp") // 5000000 * 5000000 - 55000000,
                                    epoch_us("timestamp") // 5000000 * 5000000, 5000000)) AS ws, hashtag
      FROM (SELECT "timestamp", unnest(hashtags) AS hashtag FROM {_OK_POSTS})) GROUP BY ALL
"""

WORD_TOTALS = f"""
SELECT word, count(*) AS total FROM (SELECT unnest(string_split(text, ' ')) AS word FROM {_OK_POSTS}) GROUP BY word
"""

HASHTAG_TOTALS = f"""
SELECT hashtag, count(*) AS total FROM (SELECT unnest(hashtags) AS hashtag FROM {_OK_POSTS}) GROUP BY hashtag
"""


def language_mix_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per language in each hour of arrival, with each language's share of the hour."""
    return counts.language_mix_per_hour(ok_posts(spark, base_dir, ["lang"]))


def keyword_share_per_hour(spark: SparkSession, base_dir: str, terms: Iterable[str] = ("python",)) -> DataFrame:
    """Per hour and language, posts and those mentioning a tracked term."""
    return counts.keyword_share_per_hour(ok_posts(spark, base_dir, ["text", "lang"]), terms)


LANGUAGE_MIX_PER_HOUR = f"""
WITH h AS (SELECT date_trunc('hour', "timestamp") AS hour, lang FROM {_OK_POSTS})
SELECT hour, lang, count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY hour) AS share
FROM h GROUP BY hour, lang
"""

_OFFSET_RANGES = """
SELECT make_timestamp((epoch_us("timestamp") // 1000000 + 1) * 1000000) AS batch_time, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM post_log GROUP BY ALL
"""

FORMAT_LINES = f"""
SELECT 'word' AS kind, CAST(NULL AS TIMESTAMP) AS "at", CAST(NULL AS INTEGER) AS "partition", rank,
       word || ' (' || CAST(total AS VARCHAR) || ')' AS line FROM ({TOP_WORDS})
UNION ALL
SELECT metric, window_end, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER),
       CASE WHEN metric = 'sliding' THEN 'Num tweets: ' ELSE 'Tweets total (1-min rolling): ' END
       || CAST(total AS VARCHAR) FROM ({UNION_COUNTS})
UNION ALL
SELECT 'offsets', batch_time, "partition", CAST(NULL AS INTEGER),
       'Offset range: ' || topic || ' ' || CAST("partition" AS VARCHAR) || ' ' || CAST(from_offset AS VARCHAR) || ' '
       || CAST(until_offset AS VARCHAR) FROM ({_OFFSET_RANGES})
"""



def author_activity_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Posting sessions per author: runs of posts with no silence of ``gap_seconds`` or more."""
    return sessions.author_activity_sessions(ok_posts(spark, base_dir, ["author"]), gap_seconds)


AUTHOR_ACTIVITY_SESSIONS = f"""
WITH p AS (SELECT author, "timestamp" AS ts FROM {_OK_POSTS}),
f AS (SELECT author, ts, lag(ts) OVER (PARTITION BY author ORDER BY ts) AS prev FROM p),
g AS (SELECT author, ts, sum(CASE WHEN ts IS NULL OR prev IS NULL OR epoch_us(ts) - epoch_us(prev) >= 300000000
                                  THEN 1 ELSE 0 END)
                          OVER (PARTITION BY author ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT author, min(ts) AS session_start, max(ts) AS session_end, count(*) AS posts FROM g GROUP BY author, sid
"""
