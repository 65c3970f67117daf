"""The corpus operators applied to a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import byte_shards, filter_audit, jaccard_join, leak_search, license_templates, shared_search, source_mix, string_kernel, toxicity, url_markov
from tidepool.llm.staging import running_totals, stored

#: Rules for URLs of pages.
URL_RULES = [
    url_markov.Rule("allow", "org", "/"),
    url_markov.Rule("block", "example.org", "/es/"),
    url_markov.Rule("block", "example.org", "/en/1"),
    url_markov.Rule("allow", "com", "/fr/"),
    url_markov.Rule("block", "com", "/de/"),
]

#: Exact license phrases, which are counted and placed in every document.
LICENSE_PHRASES = [
    license_templates.Template("mit", "under the mit license"),
    license_templates.Template("apache-2", "apache license version 2"),
    license_templates.Template("cc-by-nc", "cc by nc"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, on which no model is fitted."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and near-duplicate group (five-word shingles, similarity 0.75)."""
    return jaccard_join.near_duplicate_classes(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with a model fitted on documents that are not held out."""
    documents = table(spark, folder, "documents")
    model = string_kernel.fit(documents.filter(~held_out()))
    found = string_kernel.language_of(model, F.col("text"))
    return documents.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from confirmed toxic ones that are not held out."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit(documents, table(spark, folder, "labels").filter(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_of(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def mixed_document_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times all documents takes from each of them.

    Sources weigh 3, 1, 2, 3, 1, 2, ... in the order of their names.
    """
    sizes = stored(table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), "source", source_mix.word_count(F.col("text")).alias("size")), "words")
    targets = weighted_sources(sizes, 1.5)
    taken = source_mix.mix_sources(sizes, targets, block_words=64).groupBy("id").agg(F.sum("words").alias("taken"))
    return sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).join(taken, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def weighted_sources(sizes: DataFrame, share: float) -> DataFrame:
    """Targets of all sources, which weigh 3, 1 and 2 in turn by name, null last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    ranked = running_totals(sources, [F.col("source").asc_nulls_last()], {"rank": "one"}, "sources")
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.col("rank") % 3 + 1).cast("int"))
    return stored(source_mix.source_targets(stored(ranked.select("source", "source_size", weight.alias("weight")), "weights"), share), "targets")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal size: UTF-8 bytes and 8 more for each document."""
    placed = placed_in_shards(table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def placed_in_shards(documents: DataFrame, keys: Sequence[str] = (), shards: int = 24) -> DataFrame:
    """Size, checksum, shard and slot of every document; ``keys`` are further columns to keep, which break ties."""
    text = F.col("text").cast("binary")
    sizes = documents.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), *keys)
    return byte_shards.assign_shards(sizes, shards, ["doc_id", "text_crc32", "size", *keys])


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page."""
    return url_markov.judge_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its score and how much of question and answer was found."""
    found = leak_search.leaked_items(spark, table(spark, folder, "benchmark"), F.col("text"))
    return table(spark, folder, "documents").select("doc_id", F.inline(found)).withColumnRenamed("item", "item_id")


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each source, at every step of every order.

    A: under 50 words. B: under 65 % distinct words. C: over 5 % capital letters. D: a character of markup or code.
    E: the text of a document with a smaller id. A null text is empty, a null source is named ''. Of repeated labels, any that is set counts.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.split(F.trim(text, F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    n_words = F.when(words[0] == "", 0).otherwise(F.size(words))
    failing = [
        n_words < 50,
        100 * F.size(F.array_distinct(words)) < 65 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    # Only these few columns are joined with the labels, not the texts.
    documents = table(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), filter_audit.failed_filters(failing).alias("failed"), F.sha2(text, 256).alias("digest"))
    flags = ["good_lost", "toxic_lost"]
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias(flags[0]), F.max(F.col("toxic") == 1).alias(flags[1]))
    judged = documents.join(labels, "doc_id", "left").withColumn("rank", F.col("doc_id"))
    counts = filter_audit.failure_counts(judged, len(failing), flags)
    steps = filter_audit.steps_of_orders(filter_audit.edge_removals(counts, len(failing) + 1, flags), "ABCDE")
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *flags, "shapley")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names: by exact phrases (counted, with their first and last place), and by all templates.

    The score is the share of the document's words that lie in a notice.
    """
    templates = LICENSE_PHRASES + license_templates.COMMON_NOTICES
    names = F.array(*(F.lit(t.label) for t in templates))
    found = license_templates.notices_in(spark, templates, F.col("text"))
    notices = F.col("found.notices")
    exact = F.filter(notices, lambda n: n["template"] < len(LICENSE_PHRASES))

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda n: names[n["template"]]))), ",")

    return table(spark, folder, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", F.col("found.words").alias("n_words"), F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["start"]).alias("first_word"), F.array_max(exact["start"]).alias("last_word"),
        labels(exact).alias("base_labels"), labels(notices).alias("labels"),
        F.when(F.col("found.words") > 0, F.col("found.covered") / F.col("found.words")).otherwise(0.0).alias("score"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    documents = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    items = table(spark, folder, "benchmark").select(F.col("item_id").alias("query"), "text")
    return shared_search.rank_documents(documents, items).select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
