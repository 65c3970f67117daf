"""Prepare the documents of a folder of tables for training, stage by stage.

Every stage is a function of (spark, documents, folder) and works on all documents that the
stage before it kept. All return the columns of ``documents``; the last adds each one's shard and place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import jaccard_join, leak_search, queries, source_mix, string_kernel
from tidepool.llm.staging import stored


def with_row(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells documents with null or repeated ids apart: the file and the place in it.

    Documents that do not come straight from files are written first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", place.alias("_row"))
    except AnalysisException:
        return stored(docs, "rows").select("*", place.alias("_row"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language: those without a letter, and those that score
    clearly below labelled documents of their length. Without labelled documents, all with a letter stay."""
    written = docs.filter(F.col("text").rlike(string_kernel.LETTER))
    model = string_kernel.fit(docs.filter(~queries.held_out()))
    if not model.languages:
        return written
    level = string_kernel.least_scores(model, docs)
    found = string_kernel.language_of(model, F.col("text"))
    return written.select("*", found.alias("_found")).filter(F.col("_found.score") >= level(F.col("text"))).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id, null last."""
    # Ids may be null or repeated, so groups are made of row numbers, which are fixed once written.
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    classes = jaccard_join.near_duplicate_classes(docs, "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = classes.join(docs.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return docs.join(kept, "_row", "left_semi").drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = leak_search.leaked_items(spark, queries.table(spark, sf_dir, "benchmark"), F.col("text"))
    return docs.select("*", F.size(leaks).alias("_leaks")).filter("_leaks = 0").drop("_leaks")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source as many words as its weight gives it, in blocks of 2,048 words.

    A text stays whole where the mix takes all of it, else it is cut at the end of a block. What the mix takes twice
    is two documents of the same id. Documents of which nothing is taken go. ``n_chars`` is counted again, if there is one.
    """
    docs = with_row(docs)
    sizes = stored(docs.select(F.struct("doc_id", "_row").alias("id"), "source", source_mix.word_count(F.col("text")).alias("size")), "words")
    pieces = source_mix.mix_sources(sizes, queries.weighted_sources(sizes, 1.5), block_words=2048)
    taken = pieces.groupBy("id", "turn").agg(F.first("size").alias("_size"), F.collect_list(F.struct("first_word", "words")).alias("pieces"))
    taken = taken.select("id._row", "_size", F.explode(source_mix.joined_pieces(F.col("pieces"))).alias("_piece"))
    text = source_mix.text_of_piece(F.col("text"), F.col("_size"), F.col("_piece"))
    mixed = docs.join(taken, "_row").withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.drop("_row").columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into 24 contiguous shards of nearly equal byte size.

    Adds ``shard`` and ``slot``, the document's place in its shard, in place of columns of these names.
    """
    docs = with_row(docs.drop("shard", "slot"))
    places = queries.placed_in_shards(docs, ["_row"]).select("_row", "shard", "slot")
    return docs.join(places, "_row").drop("_row")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result before the next one reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
