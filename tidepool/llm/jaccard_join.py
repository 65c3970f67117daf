"""Near-duplicate texts by an exact Jaccard join on word n-grams.

Two texts are linked when their sets of distinct word n-grams have a Jaccard
similarity of at least a threshold. Every set is put in one global order, rare
n-grams first; linked sets then share an n-gram within short prefixes of that
order. Sets are joined on prefix n-grams, candidates pass length, positional and
suffix filters, and the intersection of those left is counted once per pair.

Copies (equal sets) are collapsed before the join. Where many sets share an n-gram,
those that already hang together are not compared again, so a group of n copies that
differ a little costs about n comparisons and not n squared, while every link between
two groups is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import stored
from tidepool.llm.textbytes import SPACES, blocks, shingle_hashes, word_hashes
from tidepool.session import ship_package

#: Counters for n-gram frequency. They only choose the order of n-grams, never the result.
COUNTER_BITS = 19

#: Slots into which a set is split for the suffix filter.
SLOTS = 128

#: An n-gram's group of up to this many sets is paired outright; a larger one first
#: compares every set with one member, so that near copies come together cheaply.
SMALL_GROUP = 40


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of every text with a word; shorter texts are one n-gram."""
    for first, data, bounds in blocks(texts):
        words, limits = word_hashes(data, bounds, ~SPACES)
        grams = shingle_hashes(words, size)
        for row, (a, b) in enumerate(zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True), first):
            if b - a >= size:
                found = np.sort(grams[a:b - size + 1])
                yield row, found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                yield row, shingle_hashes(words[a:b], b - a) + np.uint64(b - a)


def _digest(grams: np.ndarray) -> int:
    return int((grams * (grams | np.uint64(1))).sum(dtype=np.uint64).view(np.int64))


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _digests(size: int):
    """Per text its id, set size, set digest and the numbers of n-grams per slot; per task
    how many n-grams fell on each counter."""
    names = ["id", "n", "digest", "slots", "counter"]

    def run(batches):
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            n, digest = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            slots = np.zeros((len(batch), SLOTS), np.int32)
            for row, grams in _sets(batch.column(1), size):
                n[row], digest[row] = len(grams), _digest(grams)
                slots[row] = np.bincount((grams >> np.uint64(20)).astype(np.int64) % SLOTS, minlength=SLOTS)
                np.add.at(counts, _counter(grams), 1)
            rows = pa.ListArray.from_arrays(np.arange(0, slots.size + 1, SLOTS, dtype=np.int32), slots.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(digest), rows, pa.nulls(len(batch), pa.int64())], names)
        used = np.flatnonzero(counts)
        nothing = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [nothing, pa.array(counts[used]), nothing, pa.nulls(len(used), pa.list_(pa.int32())), pa.array(used)], names)
    return run


def _prefixes(size: int, percent: int, frequency):
    """The prefix n-grams of each distinct set, each set once per task.

    ``spread`` cuts the group of an n-gram that is far more frequent than most into parts.
    """
    def run(batches):
        counts = frequency.value
        level = (np.log2(counts + 1) * 64).astype(np.uint64) << np.uint64(52)
        parts = np.maximum(1, counts // (4 * max(1, int(np.median(counts))) + 1000))
        seen = set()
        for batch in batches:
            out, waiting = [], 0
            for _, grams in _sets(batch.column(0), size):
                digest, n = _digest(grams), len(grams)
                if (digest, n) in seen:
                    continue
                seen.add((digest, n))
                counter = _counter(grams)
                keys = level[counter] | (grams & np.uint64((1 << 52) - 1))
                keep = n - -(-percent * n // 100) + 1
                order = np.argsort(keys)[:keep]
                out.append((keys[order].view(np.int64), digest, n, parts[counter[order]]))
                waiting += len(order)
                if waiting > 1 << 18:
                    yield from _entries(out)
                    out, waiting = [], 0
            yield from _entries(out)
    return run


def _entries(found):
    if found:
        lengths = [len(x[0]) for x in found]
        digests = np.repeat(np.array([x[1] for x in found], np.int64), lengths)
        parts = np.concatenate([x[3] for x in found])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([x[0] for x in found])), pa.array(digests),
            pa.array(np.repeat(np.array([x[2] for x in found], np.int32), lengths)),
            pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])),
            pa.array(np.where(parts > 1, 1 + digests % parts, 0).astype(np.int32)),
        ], ["gram", "digest", "n", "place", "spread"])


def _whole_sets(size: int):
    """The digest and n-grams of each text."""
    def run(batches):
        for batch in batches:
            for _, grams in _sets(batch.column(0), size):
                yield pa.RecordBatch.from_arrays([
                    pa.array([_digest(grams)], pa.int64()), pa.array([grams.view(np.int64)], pa.list_(pa.int64()))],
                    ["digest", "grams"])
    return run


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it hangs together with.

    Alternates two star steps until only stars are left: neighbours above a node are
    hung on its smallest neighbour, then neighbours below it are. No step gathers
    a component in one place.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(hung.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low).filter("u > v").distinct(), "links")
        # A node that hangs on two others, or on one and has others below it, is not part of a star yet.
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("v", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 0 and up + down > 1").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def near_duplicate_classes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           size: int = 5, percent: int = 75) -> DataFrame:
    """Group texts whose word n-gram sets reach the similarity, directly or through others.

    Words are runs of bytes other than white space, A-Z lower-cased. A text with fewer
    than ``size`` words is one n-gram. Returns a row per document: the id, ``n_shingles``
    (set size) and ``component_id`` (the smallest id of its group). A text that is null
    or has no word has size 0 and its own id. Repeated ids stay as rows; a null id never
    names a group that holds another id. Extra columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    read = stored(texts.mapInArrow(
        _digests(size), "id long, n long, digest long, slots array<int>, counter long"), "digests")
    sets = read.filter("counter is null").select("id", "n", "digest")

    counted = read.filter("counter is not null").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    frequency = spark.sparkContext.broadcast(counts)

    entries = texts.select("text").mapInArrow(
        _prefixes(size, percent, frequency), "gram long, digest long, n int, place int, spread int")
    together = F.count("*").over(Window.partitionBy("gram", "spread"))
    large = (F.col("spread") > 0) | (F.col("members") > SMALL_GROUP)
    shared = stored(entries.withColumn("members", together).filter("members > 1 or spread > 0").select(
        "gram", "digest", "n", "place", large.alias("large")), "prefixes")

    slots = read.filter("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("slots", True).alias("slots"))
    small, large = shared.filter("not large"), shared.filter("large")
    near = stored(_bounded(_all_pairs(small, percent), slots, percent), "near")

    wanted = near.select(F.col("a").alias("digest")).union(near.select("b")).union(large.select("digest")).distinct()
    wanted = slots.select("digest", F.col("id").alias("holder")).join(wanted, "digest").select("holder").distinct()
    bodies = stored(texts.join(wanted, F.col("id").eqNullSafe(F.col("holder")), "left_semi").select("text").mapInArrow(
        _whole_sets(size), "digest long, grams array<long>"), "sets")

    links = _links(near, bodies, percent)
    if not large.isEmpty():
        near = stored(_bounded(_hub_pairs(large, percent), slots, percent), "near")
        links = stored(links.union(_links(near, bodies, percent)), "found")
        placed = large.join(connected(links), F.col("digest") == F.col("node"), "left").select(
            *large.columns, F.coalesce("root", "digest").alias("root"))
        near = stored(_bounded(_all_pairs(placed, percent), slots, percent), "near")
        links = links.union(_links(near, bodies, percent))
    roots = connected(links)
    root = F.coalesce("root", "digest")
    placed = sets.filter("n > 0").join(roots, F.col("digest") == F.col("node"), "left").select("id", "n", root.alias("root"))
    smallest = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    out = placed.join(smallest, "root").select("id", "n", "component_id").union(
        sets.filter("n = 0").select("id", "n", F.col("id").alias("component_id")))
    return out.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def _pairs(left: DataFrame, right: DataFrame, apart, percent: int) -> DataFrame:
    """Pairs of sets with a common prefix n-gram that pass the length and positional filters."""
    rest = F.least(F.col("n") - F.col("place"), F.col("n_2") - F.col("place_2"))
    return left.join(right, "gram").filter(
        apart
        & (100 * F.least("n", "n_2") >= percent * F.greatest("n", "n_2"))
        & ((100 + percent) * rest >= percent * (F.col("n") + F.col("n_2")))
    ).select(F.least("digest", "digest_2").alias("a"), F.greatest("digest", "digest_2").alias("b")).distinct()


def _indexed(percent: int):
    """Whether an entry belongs to the shorter prefix that is enough for the smaller set of a pair.

    Texts on one template share its n-grams, which lie behind this prefix unless the texts are alike, so these are not paired.
    """
    return F.col("place") <= F.col("n") - F.ceil(F.lit(2 * percent) * F.col("n") / (100 + percent))


def _renamed(entries: DataFrame) -> DataFrame:
    return entries.select("gram", *(F.col(c).alias(f"{c}_2") for c in entries.columns if c != "gram"))


def _all_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs within an n-gram's group, or all pairs across roots where the entries have one."""
    smaller = F.struct("n", "digest") < F.struct("n_2", "digest_2")
    if "root" in entries.columns:
        mixed = entries.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
        entries = entries.join(mixed.select("gram"), "gram", "left_semi")
        smaller &= F.col("root") != F.col("root_2")
    return _pairs(entries.filter(_indexed(percent)), _renamed(entries), smaller, percent)


def _hub_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Each set with one set of each n-gram's group: that with the fewest rarer n-grams, which
    is the least edited one in a group of near copies."""
    other = _renamed(entries)
    first = F.struct("place_2", "digest_2", "n_2")
    hubs = other.groupBy("gram").agg(F.min(first).alias("hub")).select("gram", "hub.*")
    return _pairs(entries, hubs, F.col("digest") != F.col("digest_2"), percent)


def _bounded(pairs: DataFrame, slots: DataFrame, percent: int) -> DataFrame:
    """The suffix filter: two sets share at most the smaller of their counts in every slot."""
    total = lambda c: F.aggregate(c, F.lit(0), lambda s, x: s + x)
    most = total(F.zip_with("x", "y", lambda x, y: F.least(x, y)))
    return _with_both(pairs, slots, "slots").filter(
        (100 + percent) * most >= percent * (total(F.col("x")) + total(F.col("y")))).select("a", "b")


def _links(pairs: DataFrame, bodies: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the similarity, by the size of their intersection."""
    common = F.size(F.array_intersect("x", "y"))
    return _with_both(pairs, bodies, "grams").filter(
        (100 + percent) * common >= percent * (F.size("x") + F.size("y"))).select("a", "b")


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    left = sets.select(F.col("digest").alias("a"), F.col(column).alias("x"))
    right = sets.select(F.col("digest").alias("b"), F.col(column).alias("y"))
    return pairs.join(left, "a").join(right, "b")
