"""Full-text search: an index of terms that answers any query without reading the texts again.

The index has one posting per (term, text), sorted by term and spread over files by
ranges of (term, id), so a query reads the row groups of its terms only and a very
common term lies in many files. Scores are BM25 with k1 = 1.2 and b = 0.75.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

K1, B = 1.2, 0.75


def terms(text: Column) -> Column:
    """The longest runs of letters, digits and underscores of a lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))


def write_index(texts: DataFrame, folder: str, id_column: str = "id", text_column: str = "text") -> None:
    """Write the postings and the collection's totals below a new folder. A null text has no terms."""
    listed = texts.select(F.col(id_column).alias("id"), F.coalesce(terms(F.col(text_column)), F.array()).alias("terms"))
    listed = listed.withColumn("length", F.size("terms"))
    postings = listed.select("id", "length", F.explode("terms").alias("term")).groupBy("term", "id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.first("length").alias("length"))
    postings.repartitionByRange("term", "id").sortWithinPartitions("term", "id").write.parquet(f"{folder}/postings")
    listed.agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length")).write.parquet(f"{folder}/totals")


def search(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """Every indexed text that holds a term of ``query``, with its relevance: id, score."""
    wanted = spark.range(1).select(F.explode(F.array_distinct(terms(F.lit(query)))).alias("term")).toPandas()["term"]
    totals = spark.read.parquet(f"{folder}/totals").first()
    found = spark.read.parquet(f"{folder}/postings").filter(F.col("term").isin(list(wanted)))
    holding = found.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (totals.texts - F.col("n") + 0.5) / (F.col("n") + 0.5))
    f, length = F.col("occurrences"), F.col("length") / F.lit(totals.mean_length)
    weight = rarity * (K1 + 1) * f / (f + K1 * (1 - B + B * length))
    # One row per term of the query.
    return found.join(F.broadcast(holding), "term").groupBy("id").agg(F.sum(weight).alias("score"))
