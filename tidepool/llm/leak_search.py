"""Find benchmark items in training text.

The items are the indexed side: an inverted index with BM25 impacts, scaled so that a
passage with every word of an item scores 1 for it. Each training passage is a query, and
all items that reach a score are retrieved with block-max WAND. An item counts as leaked
if the passage then also holds most words of its question and answer in their places.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.source_mix import word_count
from tidepool.llm.staging import running_totals, stored
from tidepool.llm.textbytes import SPACES, blocks, word_hashes
from tidepool.session import ship_package

K1, B = 1.2, 0.75

#: The type of what is found in a text.
FOUND = "array<struct<item:bigint,score:double,question:double,answer:double>>"

#: Items per block of a posting list; each block knows its highest impact.
BLOCK_ITEMS = 4

#: The share of an item's words that must stand in their places, and by how many words places may shift within a text.
OVERLAP, SHIFT = 0.75, 2

#: Words, and so postings at most, in one index (a longer item is an index of its own). More items are searched index by index.
INDEX_WORDS = 1 << 20

#: Pairs of words that are compared at once.
COMPARED = 1 << 22

#: (term, item) pairs that are added up at once when passages are sifted.
SIFTED_PAIRS = 1 << 21


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), ~SPACES)[0]


def _in_place(wanted: np.ndarray, passage: np.ndarray) -> int:
    """How many of the wanted words stand in the passage as they follow each other, wherever they begin.

    A changed word costs one; after an added or left out word the others still count, up to ``SHIFT`` of these.
    """
    held = np.zeros(len(wanted) + len(passage) + SHIFT, np.int64)
    step = max(1, COMPARED // max(1, len(passage)))
    for first in range(0, len(wanted), step):
        place, at = np.nonzero(wanted[first:first + step, None] == passage)
        begin = len(wanted) - 1 + at - first - place
        # Each word counts once for a beginning, whichever of its shifted places holds it.
        found = np.unique((begin[:, None] + np.arange(SHIFT + 1)) * step + place[:, None])
        np.add.at(held, found // step, 1)
    return int(held.max(initial=0))


@dataclass
class Postings:
    """The posting lists of all terms, one after the other, with the highest impact in each block that holds the term."""

    starts: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    highest: np.ndarray
    block_starts: np.ndarray
    block_numbers: np.ndarray
    block_highest: np.ndarray

    def __getitem__(self, term: int) -> tuple[memoryview, memoryview, memoryview, memoryview, float]:
        """Items, impacts, numbers of the blocks, their highest impacts, and the highest of all."""
        own = slice(self.starts[term], self.starts[term + 1])
        held = slice(self.block_starts[term], self.block_starts[term + 1])
        return (memoryview(self.items[own]), memoryview(self.impacts[own]), memoryview(self.block_numbers[held]),
                memoryview(self.block_highest[held]), float(self.highest[term]))


@dataclass
class Corpus:
    """Sorted terms with the number of items that hold each, the number of items, and their mean length in words."""

    terms: np.ndarray
    frequency: np.ndarray
    items: int
    mean: float


@dataclass
class ItemIndex:
    """Items, their posting lists by term, and what is needed to skip passages unseen."""

    ids: list[int]
    parts: list[tuple[np.ndarray, np.ndarray]]
    terms: np.ndarray
    postings: Postings
    least: float
    longest: int
    rare: np.ndarray
    rare_bound: float
    rare_starts: np.ndarray
    rare_items: np.ndarray
    rare_impacts: np.ndarray


def build_index(items: list[tuple[int, str]], least: float = 0.6, corpus: Corpus | None = None) -> ItemIndex:
    """Index (id, text) pairs. Null and empty texts are left out.

    The last line of an item with several lines is its answer, the rest its question.
    ``corpus`` describes all items if these are only a part of them.
    """
    kept, words = [], []
    for i, text in items:
        if text and len(own := _words(text)):
            kept.append((i, text))
            words.append(own)
    parts = [tuple(_words(p) for p in (t.strip().rpartition("\n")[::2] if "\n" in t.strip() else (t, ""))) for _, t in kept]
    counted = [np.unique(w, return_counts=True) for w in words]
    held = np.concatenate([found for found, _ in counted] or [np.zeros(0, np.uint64)])
    tf = np.concatenate([n for _, n in counted] or [np.zeros(0, np.int64)])
    item = np.repeat(np.arange(len(kept)), [len(found) for found, _ in counted])
    lengths = np.array([len(w) for w in words], np.int64)
    terms, term, own_frequency = np.unique(held, return_inverse=True, return_counts=True)
    if corpus is None:
        corpus = Corpus(terms, own_frequency, len(kept), lengths.mean() if len(kept) else 1.0)
    frequency = corpus.frequency[np.searchsorted(corpus.terms, terms)]
    idf = np.log1p((corpus.items - frequency + 0.5) / (frequency + 0.5))
    impact = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / corpus.mean))
    impact /= np.bincount(item, impact, len(kept))[item]

    order = np.argsort(term, kind="stable")
    term, item, impact = term[order], item[order], impact[order]
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    new_block = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(item // BLOCK_ITEMS, prepend=-1))
    highest = lambda begins: np.maximum.reduceat(impact, begins) if len(begins) else np.zeros(0)
    postings = Postings(starts, item, impact, highest(starts[:-1]), np.searchsorted(term[new_block], np.arange(len(terms) + 1)),
                        item[new_block] // BLOCK_ITEMS, highest(new_block))
    # The most frequent terms of an item together give it no more than a quarter of the least score, so a
    # passage needs the rest from its rare ones.
    by_item = np.lexsort((term, -frequency[term], item))
    given = np.cumsum(impact[by_item])
    first = np.searchsorted(item[by_item], np.arange(len(kept)))
    given -= (given[first] - impact[by_item][first])[item[by_item]]
    rare = np.zeros(len(term), bool)
    rare[by_item] = given > least / 4
    rare_starts = np.searchsorted(term[rare], np.arange(len(terms) + 1))
    return ItemIndex([i for i, _ in kept], parts, terms, postings, least, max(lengths.tolist(), default=1), np.diff(rare_starts) > 0, 0.75 * least,
                     rare_starts, item[rare], impact[rare])


def block_max_wand(index: ItemIndex, terms: list[int]) -> list[tuple[int, float]]:
    """All (item, score) with at least the index's least score for a passage with these distinct terms."""
    cursors = [[own[0][0], 0, own] for own in map(index.postings.__getitem__, terms)]
    found, least = [], index.least - 1e-9
    while cursors:
        cursors.sort(key=lambda c: c[0])
        bound, pivot = 0.0, None
        for c in cursors:
            bound += c[2][4]
            if bound >= least:
                pivot = c[0]
                break
        if pivot is None:
            return found
        block = pivot // BLOCK_ITEMS
        if sum(_highest_in(c[2], block) for c in cursors if c[0] < (block + 1) * BLOCK_ITEMS) < least:
            target = (block + 1) * BLOCK_ITEMS
        elif cursors[0][0] == pivot:
            score = sum(c[2][1][c[1]] for c in cursors if c[0] == pivot)
            if score >= least:
                found.append((pivot, score))
            target = pivot + 1
        else:
            target = pivot
        for c in cursors:
            if c[0] < target:
                own = c[2][0]
                c[1] = bisect_left(own, target, c[1])
                c[0] = own[c[1]] if c[1] < len(own) else -1
        cursors = [c for c in cursors if c[0] >= 0]
    return found


def _highest_in(postings: tuple, block: int) -> float:
    numbers, highest = postings[2:4]
    place = bisect_left(numbers, block)
    return highest[place] if place < len(numbers) and numbers[place] == block else 0.0


def _likely(index: ItemIndex, words: np.ndarray, row: np.ndarray, limits: np.ndarray, table: np.ndarray) -> list[tuple[int, int]]:
    """(row, passage) where the passage's rare terms reach their part of the least score for some item; only these are worth a query."""
    hits = np.flatnonzero(table[words >> np.uint64(44)])
    place = np.minimum(np.searchsorted(index.terms, words[hits]), len(index.terms) - 1)
    real = (index.terms[place] == words[hits]) & index.rare[place]
    hits, place = hits[real], place[real]
    if not len(hits):
        return []
    stretch = (hits - limits[row[hits]]) // index.longest
    # Passages are two stretches long and overlap by one, so that each item lies within one.
    passage = row[hits] * np.int64(1 << 32) + stretch
    passage = np.concatenate([passage, passage[stretch > 0] - 1])
    place = np.concatenate([place, place[stretch > 0]])
    numbers, passage = np.unique(passage, return_inverse=True)
    pairs = np.unique(passage * len(index.terms) + place)
    passage, place = pairs // len(index.terms), pairs % len(index.terms)
    sizes = index.rare_starts[place + 1] - index.rare_starts[place]
    # Runs of whole passages, so that memory does not grow with the lists.
    ends = np.append(np.flatnonzero(np.diff(passage)) + 1, len(passage))
    total = np.cumsum(sizes)
    good, first = [], 0
    while first < len(passage):
        before = total[first - 1] if first else 0
        fitting = ends[:np.searchsorted(total[ends - 1], before + SIFTED_PAIRS, "right")]
        last = fitting[-1] if len(fitting) and fitting[-1] > first else ends[np.searchsorted(ends, first, "right")]
        own_sizes, own_starts = sizes[first:last], index.rare_starts[place[first:last]]
        within = np.arange(own_sizes.sum()) - np.repeat(np.cumsum(own_sizes) - own_sizes, own_sizes)
        at = np.repeat(own_starts, own_sizes) + within
        keys, own = np.unique(np.repeat(passage[first:last], own_sizes) * len(index.ids) + index.rare_items[at], return_inverse=True)
        bound = np.bincount(own, index.rare_impacts[at])
        good.append(keys[bound >= index.rare_bound - 1e-9])
        first = last
    likely = numbers[np.unique(np.concatenate(good) // len(index.ids))]
    return list(zip((likely >> 32).tolist(), (likely & 0xFFFFFFFF).tolist(), strict=True))


def _search(index: ItemIndex, texts: pa.Array, table: np.ndarray) -> list[dict[int, tuple[float, float, float]]]:
    """For every text the leaked items with score and overlap of question and answer."""
    out: list[dict] = [{} for _ in range(len(texts))]
    for first, data, bounds in blocks(texts):
        words, limits = word_hashes(data, bounds, ~SPACES)
        if not len(words):
            continue
        row = np.repeat(np.arange(len(limits) - 1), np.diff(limits))
        for r, passage in _likely(index, words, row, limits, table):
            begin = limits[r] + passage * index.longest
            own = words[begin:min(begin + 2 * index.longest, limits[r + 1])]
            distinct = np.unique(own)
            place = np.minimum(np.searchsorted(index.terms, distinct), len(index.terms) - 1)
            for item, score in block_max_wand(index, place[index.terms[place] == distinct].tolist()):
                sizes = [len(wanted) for wanted in index.parts[item]]
                held = [_in_place(wanted, own) for wanted in index.parts[item]]
                if sum(held) >= OVERLAP * sum(sizes) and score > out[first + r].get(item, (0.0,))[0]:
                    out[first + r][item] = (score, *(h / size if size else 1.0 for h, size in zip(held, sizes, strict=True)))
    return out


def leaked_items(spark, items: DataFrame, text: Column, id_column: str = "item_id", text_column: str = "text",
                 least: float = 0.6) -> Column:
    """The benchmark items that a text column holds, as an array of structs (item, score, question, answer).

    Items are indexed in parts of up to ``INDEX_WORDS`` words, one at a time on the driver, and every text is searched in
    every part. Scores do not depend on the parts: how frequent terms are is counted over all items.
    Case does not matter. A text without items, an empty or a null text gives an empty array.
    """
    ship_package(spark)
    wanted = items.select(F.col(id_column).cast("long").alias("id"), F.lower(text_column).alias("text"))
    wanted = wanted.withColumn("size", word_count(F.col("text"))).filter("size > 0")
    placed = stored(running_totals(wanted, ["id", "text"], {"before": "size"}, "items").withColumn(
        "part", F.floor(F.col("before") / INDEX_WORDS)), "items")

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = np.unique(_words(text)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), part)), pa.array(found)], ["part", "term"])

    held = placed.select("part", "text").mapInArrow(distinct_terms, "part long, term long").groupBy("part", "term").count()
    held = stored(held, "terms")
    frequency = held.groupBy("term").agg(F.sum("count").alias("frequency"))
    count, mean = placed.agg(F.count("*"), F.avg("size")).first()
    parts = [r.part for r in placed.select("part").distinct().orderBy("part").collect()]
    if len(parts) > 1:
        frequency = stored(frequency, "frequency")
    found = []
    for part in parts:
        own = held.filter(F.col("part") == part).select("term")
        rows = (frequency.join(own, "term", "left_semi") if len(parts) > 1 else frequency).toArrow()
        terms = rows["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        corpus = Corpus(terms[order], rows["frequency"].to_numpy()[order], count, mean)
        texts = [tuple(r) for r in placed.filter(F.col("part") == part).select("id", "text").collect()]
        found.append(_searcher(spark, build_index(sorted(texts, key=str), least, corpus))(F.lower(text)))
    if not found:
        return F.array().cast(FOUND)
    return found[0] if len(found) == 1 else F.concat(*found)


def _searcher(spark, built: ItemIndex):
    shared = spark.sparkContext.broadcast(built)

    @F.arrow_udf(FOUND)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = shared.value
        table = np.zeros(1 << 20, bool)
        table[index.terms[index.rare] >> np.uint64(44)] = True
        kind = pa.list_(pa.struct({"item": pa.int64(), "score": pa.float64(), "question": pa.float64(), "answer": pa.float64()}))
        for batch in texts:
            found = _search(index, batch, table) if len(index.terms) else [{}] * len(batch)
            yield pa.array([[{"item": index.ids[i], "score": s, "question": q, "answer": a}
                             for i, (s, q, a) in sorted(own.items())] for own in found], kind)

    return search
