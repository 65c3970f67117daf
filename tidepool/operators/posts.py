"""Posts: parse the post topic and derive per-post rows.

Every message is classified ``ok``, ``empty`` or ``error`` before any
analytics; non-ok rows keep their coordinates and a reason so that nothing is
silently lost. Analytics read ``ok`` rows only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import jsontypes as J
from tidepool.functions.text import mentions_any, tokens
from tidepool.schemas import COORDINATES, POST

NOTICE_FIELDS = ("limit", "delete", "scrub_geo", "warning", "disconnect")


POST_MEMBERS = {"text": "variant", "user.screen_name": "variant", "entities.hashtags": "array<struct<text:variant>>",
                "id": "variant", "lang": "variant", "timestamp_ms": "variant"}
POST_FIELDS = ["id", "text", "lang", "author", "hashtags"]


def classify_posts(df: DataFrame, text_col: str, keep: list[str], members: dict[str, str] | None = None) -> DataFrame:
    """Validate JSON text as a post and extract its fields.

    Adds ``reason`` (null when the text is a valid post), the fields ``id``,
    ``text``, ``lang``, ``author``, ``hashtags`` and ``timestamp_ms`` (creation
    time in epoch ms when the post carries it as a string of digits), ``is_object``
    (the text is one JSON object) and ``m_<name>`` VARIANTs for ``members``, which maps names to paths.
    The text is read once, and only the named members of it.
    """
    members = members or {}
    read = J.read_members(F.col(text_col), POST_MEMBERS | {path: "variant" for path in members.values()})
    parsed = J.bind(df, [*keep, text_col], {"p": read})
    text, author, tags = F.col("p.text"), F.col("p.user.screen_name"), F.col("p.entities.hashtags")

    def malformed(name: str, is_type) -> Column:
        # A null member is absent, or could not be read at all.
        value = F.col(f"p.{name}")
        return F.when(value.isNull(), J.has_member(F.col(text_col), name)).otherwise(~J.is_absent_or_null(value) & ~is_type(value))

    reason = (
        F.when(F.col("p").isNull(), F.when(J.is_json(F.col(text_col)), F.lit("not_object")).otherwise(F.lit("invalid_json")))
        .when(J.is_absent_or_null(text), F.lit("missing_text"))
        .when(~J.is_string(text), F.lit("text_not_string"))
        .when(J.is_absent_or_null(author), F.lit("missing_screen_name"))
        .when(~J.is_string(author), F.lit("screen_name_not_string"))
        .when(tags.isNull(), F.lit("missing_hashtags"))
        .when(~F.forall(tags, lambda tag: J.is_string(tag["text"])), F.lit("bad_hashtag"))
        .when(malformed("id", J.is_integer), F.lit("id_not_integer"))
        .when(malformed("lang", J.is_string), F.lit("lang_not_string"))
    )
    created = F.try_variant_get("p.timestamp_ms", "$", "string")
    return parsed.select(
        *keep, text_col, reason.alias("reason"),
        F.try_variant_get("p.id", "$", "bigint").alias("id"),
        F.try_variant_get("p.text", "$", "string").alias("text"),
        F.try_variant_get("p.lang", "$", "string").alias("lang"),
        F.try_variant_get("p.user.screen_name", "$", "string").alias("author"),
        F.transform(tags, lambda tag: F.try_variant_get(tag["text"], "$", "string")).alias("hashtags"),
        F.when(J.is_string(F.col("p.timestamp_ms")) & created.rlike("^[0-9]+$"), created).alias("timestamp_ms"),
        F.col("p").isNotNull().alias("is_object"), *[F.col(f"p.{path}").alias(f"m_{name}") for name, path in members.items()])


def parse_posts(messages: DataFrame, mode: str = "keep", keep_value: bool = False,
                extras: Iterable[str] = (), members: dict[str, str] | None = None) -> DataFrame:
    """Classify each landed message of the post topic and extract the post fields.

    ``status`` is ``empty`` for a null or zero-length value, ``error`` for a
    value that is not UTF-8, not a JSON object or not a post, else ``ok``.
    Fields are null on non-ok rows. Rows are not de-duplicated here: landed
    copies parse identically, so callers reduce to distinct messages after
    projecting the few fields they need. ``mode="fail"`` makes the query raise
    at the first non-ok row instead of keeping it. ``extras`` may ask for
    ``timestamp_ms``; ``members`` maps names to paths of further members, given as VARIANT columns ``m_<name>``.
    """
    if mode not in ("keep", "fail"):
        raise ValueError(f"mode must be 'keep' or 'fail', not {mode!r}")
    raw = F.col("value")
    empty = raw.isNull() | (F.length(raw) == 0)
    utf8 = F.coalesce(F.is_valid_utf8(raw.cast("string")), F.lit(False))
    base = [*COORDINATES, "timestamp"] + (["value"] if keep_value else [])
    staged = messages.select(*base, F.when(empty, F.lit("empty")).when(~utf8, F.lit("not_utf8")).alias("pre"),
                             F.when(~empty & utf8, raw.cast("string")).alias("json_text"))
    checked = classify_posts(staged, "json_text", [*base, "pre"], members)
    reason = F.coalesce(F.col("pre"), F.col("reason"))
    status = F.when(F.col("pre") == "empty", F.lit("empty")).when(reason.isNull(), F.lit("ok")).otherwise(
        F.lit("error"))
    if mode == "fail":
        status = F.when(status != "ok", F.raise_error(F.concat(
            F.lit("non-ok post at "), F.col("topic"), F.lit("/"), F.col("partition").cast("string"), F.lit("/"),
            F.col("offset").cast("string"), F.lit(": "), reason))).otherwise(status)
    ok = reason.isNull()
    fields = [F.when(ok, F.col(c)).alias(c) for c in POST_FIELDS + list(extras)]
    cols = [*COORDINATES, "timestamp", status.alias("status"), reason.alias("reason"), *fields]
    if keep_value:
        cols.append("value")
    return checked.select(*cols, *[f"m_{name}" for name in members or ()])


def ok_posts(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == "ok")


def track_keywords(posts: DataFrame, terms: Iterable[str] = ("python",)) -> DataFrame:
    """Posts whose text mentions a tracked term as a whole word, case-insensitively, taken literally."""
    return posts.filter(mentions_any(F.col("text"), list(terms)))


def filter_languages(posts: DataFrame, codes: Iterable[str] = ("en",)) -> DataFrame:
    """Posts whose language code is exactly one of ``codes`` (null never matches)."""
    return posts.filter(F.col("lang").isin(list(codes)))


def post_authors(posts: DataFrame) -> DataFrame:
    return posts.select(*COORDINATES, "author")


def post_hashtags(posts: DataFrame) -> DataFrame:
    return posts.select(*COORDINATES, F.coalesce("hashtags", F.array().cast("array<string>")).alias("hashtags"))


def split_words(posts: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per space-separated token: coordinates, 0-based position, word (plus ``keep`` columns)."""
    return posts.select(*COORDINATES, *keep, F.posexplode(tokens(F.col("text"))).alias("position", "word"))


def explode_hashtags(posts: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per hashtag entity of a post; posts without hashtags give no rows."""
    return posts.select(*COORDINATES, *keep, F.posexplode("hashtags").alias("position", "hashtag"))


def capped_ingest(posts: DataFrame, n: int = 100, terms: Iterable[str] = ("python",),
                  codes: Iterable[str] = ("en",)) -> DataFrame:
    """The first ``n`` posts passing both filters, by (timestamp, partition, offset); ``seq`` is 1-based.

    ``orderBy().limit(n)`` plans as a per-task top-n, so only ``n`` rows per
    task reach the final merge.
    """
    n = _positive_int(n, "n")
    kept = filter_languages(track_keywords(posts, terms), codes)
    head = kept.select(*COORDINATES, "timestamp", "id", "text").orderBy("timestamp", "partition", "offset").limit(n)
    w = Window.orderBy("timestamp", "partition", "offset")
    return head.select(*COORDINATES, F.row_number().over(w).cast(T.IntegerType()).alias("seq"), "id", "text")


def dedupe_posts_by_id(posts: DataFrame) -> DataFrame:
    """One row per post id: the earliest delivery (timestamp, partition, offset) and the number of deliveries."""
    first = F.min(F.struct("timestamp", "partition", "offset", "topic"))
    agg = (posts.filter(F.col("id").isNotNull())
           .groupBy("id").agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries")))
    return agg.select("id", "first.topic", "first.partition", "first.offset", "first.timestamp", "deliveries")


def author_post_counts(posts: DataFrame) -> DataFrame:
    """Posts, first and last arrival per author (exact, case-sensitive string)."""
    return posts.groupBy("author").agg(F.count(F.lit(1)).alias("posts"),
                                       F.min("timestamp").alias("first_seen"),
                                       F.max("timestamp").alias("last_seen"))


def line_status(text_col: str) -> Column:
    """``keepalive``, ``post``, ``notice`` or ``error`` for classified lines."""
    names = F.json_object_keys(text_col)
    is_notice = F.col("is_object") & F.arrays_overlap(names, F.array(*map(F.lit, NOTICE_FIELDS))) & ~F.arrays_overlap(
        names, F.array(*map(F.lit, ("text", "user", "entities"))))
    return (F.when(F.col(text_col).rlike("^[ \\r\\n]*$"), F.lit("keepalive"))
            .when(F.col("reason").isNull(), F.lit("post"))
            .when(is_notice, F.lit("notice"))
            .otherwise(F.lit("error")))


def feed_line_status(lines: DataFrame) -> DataFrame:
    """Classify raw feed lines: ``keepalive``, ``post``, ``notice`` or ``error``."""
    checked = classify_posts(lines, "payload", ["stream_id", "line_no"])
    return checked.select("stream_id", "line_no", line_status("payload").alias("status"))


def _positive_int(value, name: str) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{name} must be a positive integer, not {value!r}")
    return value
