"""Rank all documents for many queries at once, sharing the work that queries have in common.

A document's score for a query is a sum over the query's terms. Sets of terms that several queries share
are mined first. In each document a shared set is added up once, from two smaller sets or terms, and the
scores of all queries are put together from these sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import running_totals, stored
from tidepool.llm.textbytes import ALPHANUMERIC, blocks, word_hashes
from tidepool.session import ship_package

#: Integer BM25: how slowly repeated terms saturate (tenths), and how much the length of a document counts (per cent).
SATURATION, LENGTH_SHARE = 8, 90

#: Bytes of queries that are answered in one pass over the documents (a longer query has a pass of its own).
PASS_BYTES = 1 << 21

#: Sums that a task holds at once.
HELD_SUMS = 1 << 22


@dataclass
class SharedSums:
    """How to add up queries. Sums 0 to ``terms`` - 1 are single terms; each round adds new sums of two earlier ones,
    ``rounds`` has their places. A query is the total of ``parts[starts[q]:starts[q + 1]]``."""

    terms: int
    rounds: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    starts: np.ndarray

    @property
    def sums(self) -> int:
        return self.terms + sum(len(left) for left, _ in self.rounds)


def share_terms(query: np.ndarray, term: np.ndarray, terms: int) -> SharedSums:
    """Mine the term sets that queries share, from distinct (query, term) pairs; every query from 0 on has a term.

    Each query lists its terms from the most to the least common one, so that shared terms are neighbours. Neighbours
    that occur in two queries or more become one sum, round by round, until no two are left.
    """
    common = np.bincount(term, minlength=terms)
    order = np.lexsort((term, -common[term], query))
    query, part = query[order], term[order].astype(np.int64)
    rounds, total = [], terms
    while len(part) > 1:
        beside = np.flatnonzero(query[1:] == query[:-1])
        pairs, own, count = np.unique(part[beside] * total + part[beside + 1], return_inverse=True, return_counts=True)
        taken, chosen = np.zeros(total, bool), np.full(len(pairs), -1)
        new = 0
        # A part joins one pair a round, the most frequent first, so no two replacements overlap.
        for pair in np.argsort(-count, kind="stable"):
            if count[pair] < 2:
                break
            left, right = divmod(int(pairs[pair]), total)
            if not taken[left] and not taken[right]:
                taken[left] = taken[right] = True
                chosen[pair] = new
                new += 1
        if not new:
            break
        used = np.flatnonzero(chosen >= 0)
        used = used[np.argsort(chosen[used])]
        rounds.append((pairs[used] // total, pairs[used] % total))
        replaced = chosen[own] >= 0
        part[beside[replaced]] = total + chosen[own[replaced]]
        kept = np.ones(len(part), bool)
        kept[beside[replaced] + 1] = False
        query, part, total = query[kept], part[kept], total + new
    starts = np.searchsorted(query, np.arange(query[-1] + 2 if len(query) else 1))
    return SharedSums(terms, rounds, part, starts)


def add_up(shared: SharedSums, impacts: np.ndarray) -> np.ndarray:
    """Scores (queries x documents) from the impact of every term in every document (terms x documents)."""
    sums = np.empty((shared.sums, impacts.shape[1]), impacts.dtype)
    sums[:shared.terms] = impacts
    first = shared.terms
    for left, right in shared.rounds:
        np.add(sums[left], sums[right], out=sums[first:first + len(left)])
        first += len(left)
    return np.add.reduceat(sums[shared.parts], shared.starts[:-1])


def _highest(rows: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k best rows of (query, score, id) for each query, equal scores by id."""
    query, score, name = rows
    order = np.lexsort((name, -score, query))
    query, score, name = query[order], score[order], name[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return [query[place < k], score[place < k], name[place < k]]


def _count_terms(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each document with a word: id, ``size`` in words, and the places and counts of the given terms."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for first, data, bounds in blocks(batch.column(1)):
                words, limits = word_hashes(data, bounds, ALPHANUMERIC)
                sizes = np.diff(limits)
                place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                real = terms[place] == words
                row = np.repeat(np.arange(len(sizes)), sizes)
                found, times = np.unique(row[real] * len(terms) + place[real], return_counts=True)
                offsets = pa.array(np.searchsorted(found, np.arange(len(sizes) + 1) * len(terms)), pa.int32())
                out = pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)), pa.array(sizes),
                    pa.ListArray.from_arrays(offsets, pa.array(found % len(terms), pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))], ["id", "size", "terms", "times"])
                yield out.filter(pa.array(sizes > 0))

    return documents.mapInArrow(count, "id long, size long, terms array<int>, times array<long>")


def _rank_part(documents: DataFrame, pairs: pa.Table, k: int) -> DataFrame:
    """Rank the documents for queries given as distinct (query, term) pairs."""
    spark = documents.sparkSession
    names = pairs["query"].unique().to_pylist()
    numbers = {name: i for i, name in enumerate(names)}
    query = np.array([numbers[name] for name in pairs["query"].to_pylist()], np.int64)
    terms, term = np.unique(pairs["term"].to_numpy().view(np.uint64), return_inverse=True)
    shared = share_terms(query, term, len(terms))

    counted = stored(_count_terms(documents, terms), "term-counts")
    n_documents, n_words = counted.agg(F.count(F.lit(1)), F.sum("size")).first()
    holding = np.zeros(len(terms), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * (n_documents or 0) + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    plan = spark.sparkContext.broadcast((shared, weights, names))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, weights, names = plan.value
        width = max(1, HELD_SUMS // (shared.sums + len(shared.parts)))
        best = [np.zeros(0, np.int64)] * 3
        least = np.ones(len(names), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, width):
                own = batch.slice(first, width)
                size = own["size"].to_numpy()
                row = np.repeat(np.arange(len(size)), own["terms"].value_lengths().to_numpy())
                term, times = own["terms"].flatten().to_numpy(), own["times"].flatten().to_numpy()
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * size * n_documents // n_words
                impacts = np.zeros((shared.terms, len(size)), np.int64)
                impacts[term, row] = weights[term] * (1_000_000_000 * times // (1000 * times + SATURATION * length[row]))
                scores = add_up(shared, impacts)
                # Only documents that reach a query's lowest place so far can enter its list.
                query, at = np.nonzero(scores >= least[:, None])
                best = _highest([np.concatenate(c) for c in zip(best, (query, scores[query, at], own["id"].to_numpy()[at]), strict=True)], k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(names)) == k)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array([names[q] for q in best[0]], pa.int64()), pa.array(best[2]), pa.array(best[1])], ["query", "id", "score"])

    return counted.filter("id is not null").mapInArrow(rank, "query long, id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: query, ``rank`` (from 1), id and score.

    ``documents`` has (id, text), ``queries`` has (query, text); names are whole numbers. A term is a run of letters and digits, without
    regard to the case of A-Z. Scores are BM25 in whole numbers, so they are the same on every machine; equal scores rank by id, and
    documents that score 0 are left out. Rows that share a query's name are one query. Documents without an id count as text
    but are not ranked. Every task keeps its k best documents for each query, whatever number it reads.
    """
    ship_package(documents.sparkSession)
    queries = queries.select(F.col("query").cast("long").alias("query"), "text").filter("text is not null")
    sizes = queries.groupBy("query").agg(F.sum(F.octet_length("text")).alias("bytes"))
    placed = running_totals(sizes, ["query"], {"before": "bytes"}, "queries").select(
        F.struct("query").alias("name"), F.floor(F.col("before") / PASS_BYTES).alias("pass"))

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in blocks(batch.column(2)):
                words, limits = word_hashes(data, bounds, ALPHANUMERIC)
                row = pa.array(np.repeat(np.arange(first, first + len(limits) - 1), np.diff(limits)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), pa.array(words.view(np.int64))], ["pass", "query", "term"])

    texts = queries.withColumn("name", F.struct("query")).join(placed, "name").select("pass", "query", "text")
    pairs = stored(texts.mapInArrow(terms_of, "pass long, query long, term long").distinct(), "query-terms")
    documents = documents.select(F.col("id").cast("long").alias("id"), "text")
    found = None
    for row in pairs.select("pass").distinct().orderBy("pass").collect():
        own = _rank_part(documents, pairs.filter(F.col("pass") == row["pass"]).select("query", "term").orderBy("query", "term").toArrow(), k)
        found = own if found is None else found.unionByName(own)
    if found is None:
        found = documents.sparkSession.createDataFrame([], "query long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query", "rank", "id", "score")
