"""Which of many tracked terms does each text mention?

One pattern of all terms would be tried at every character of every text. Instead each term is filed under
its longest word, and texts are joined with the terms by the words they hold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import WORD_CHAR, term_keys


def terms_table(spark: SparkSession, terms: Iterable[str] | DataFrame) -> DataFrame:
    """Distinct lower-cased terms (``term``), each with the ``key`` it is filed under; empty and null terms are dropped."""
    if not isinstance(terms, DataFrame):
        terms = spark.createDataFrame([(t,) for t in terms], "term string")
    lowered = terms.select(F.lower("term").alias("term")).filter("term != ''").distinct()
    # Any word is rarer than a blank or a punctuation mark.
    rated = F.transform(term_keys(F.col("term")), lambda k: F.struct(k.rlike(WORD_CHAR).alias("word"), F.length(k).alias("length"), k.alias("key")))
    return lowered.select("term", F.array_max(rated)["key"].alias("key"))


def mentioned_terms(texts: DataFrame, ids: list[str], terms: DataFrame) -> DataFrame:
    """One row (``ids``, ``term``) for each text and each of its terms, by the whole-word rule of ``text.mentions_any``.

    ``texts`` has the columns ``ids``, which name a text, and ``text``; ``terms`` comes from ``terms_table``.
    """
    lowered = texts.select(*ids, F.lower("text").alias("text"))
    # Texts travel only with candidates of several words; one word is the key itself.
    keys = lowered.select(*ids, F.explode(term_keys(F.col("text"))).alias("key"))
    found = keys.join(terms, "key")
    single = F.col("term").rlike(f"^{WORD_CHAR}+$")
    quoted = F.concat(F.lit("\\Q"), F.replace("term", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    whole = F.regexp_like("text", F.concat(F.lit(f"(?<!{WORD_CHAR})"), quoted, F.lit(f"(?!{WORD_CHAR})")))
    checked = found.filter(~single).join(lowered, ids).filter(whole)
    return found.filter(single).select(*ids, "term").unionByName(checked.select(*ids, "term"))
