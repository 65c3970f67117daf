"""Mix text sources to target weights.

The words of each source, in document order, are cut into blocks of fixed length; the last one
may be shorter. The mix has as many slots per source as its target needs, and the last slot takes only the
beginning of its block, so that every source gives exactly its target. How many of them each output
shard gets is drawn from a multinomial distribution, and a slot's number leads through the source's own
pseudorandom permutation to a block. The mix is only a table of
block numbers until it is joined with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import running_totals, stored
from tidepool.llm.textbytes import mix as scramble
from tidepool.session import ship_package

#: A word is a run of characters other than white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of sources (source, source_size, weight).

    Targets add up to ``share`` times all sizes, in proportion to the weights. None exceeds
    ``most`` times its source's size; what is cut off goes to the other sources by weight until none is above.
    """
    cap = most * F.col("source_size")
    goal = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        above = cap <= level * F.col("weight")
        now = sources.agg(F.count_if(above), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).first()
        if now[0] == capped or not now[2]:
            break
        capped, level = now[0], max(0.0, goal - (now[1] or 0.0)) / now[2]
    level = level if now[2] else float("inf")
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")).cast("double"))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray, back: bool = False) -> np.ndarray:
    """Send each index below its size to another one, one to one for every key; with ``back``, the other way.

    Four rounds of a Feistel network permute the next even power of two; results outside the size go round again.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, size = index.astype(np.uint64), size.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        if back:
            left, right = right, left
        for step in reversed(range(4)) if back else range(4):
            turned = scramble(right + key[todo] * np.uint64(2 * step + 1) + np.uint64(step))
            left, right = right, left ^ (turned & m)
        if back:
            left, right = right, left
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _pass_keys(key: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The permutation key of each numbered pass over a source."""
    return scramble(key.view(np.uint64) + number.astype(np.uint64))


def slots_for(size: np.ndarray, goal: np.ndarray, key: np.ndarray, block_words: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots give ``goal`` words of sources with ``size`` words (over 0), and how many words the last slot takes.

    Slots are whole passes over the source's blocks and a part of one more pass, in which the short last block may come.
    """
    blocks = -(-size // block_words)
    missing = blocks * block_words - size
    passes, rest = goal // size, goal % size
    # A goal of whole passes ends with the last slot of the pass before.
    whole = (rest == 0) & (passes > 0)
    passes, rest = passes - whole, np.where(whole, size, rest)
    short_at = permuted(blocks - 1, blocks, _pass_keys(key, passes), back=True)
    count = -(-rest // block_words)
    count = np.where(count > short_at, -(-(rest + missing) // block_words), count)
    before = (count - 1) * block_words - np.where(count - 1 > short_at, missing, 0)
    return passes * blocks + count, np.where(count > 0, rest - before, 0)


def mix_sources(documents: DataFrame, targets: DataFrame, block_words: int, shard_slots: int = 4096, seed: int = 0) -> DataFrame:
    """The pieces of documents that make up a mix.

    ``documents`` has (id, source, size) with sizes in words, ``targets`` has (source,
    source_size, target). Returns a row per piece: ``shard``, ``slot`` (number of the
    block within its source's part of the mix), ``turn`` (how often the source was gone through before), source, id, ``size`` of
    the document, ``first_word`` and ``words``.
    A source that needs more blocks than it has is gone through again in
    another order, so no block is used more than once more often than another. A null source is a source. Documents
    without words are in no piece. Every source gives its target, rounded to whole words. The same input, seed and settings give the same mix.
    """
    spark = documents.sparkSession
    ship_package(spark)
    order = [F.col("source").asc_nulls_last(), F.col("id")]
    placed = running_totals(documents.filter("size > 0").select("id", "source", "size"), order, {"start": "size"}, "sizes")
    # Structs of a null source are equal, so such a source can be joined by name.
    placed = stored(placed.select("id", F.struct("source").alias("name"), "size", "start"), "starts")
    # Written, so that Spark knows its size: a row for each source.
    starts = stored(placed.groupBy("name").agg(F.min("start").alias("source_start")), "source-starts")

    @F.arrow_udf("struct<slots:bigint,last_words:bigint>")
    def needed(rows: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for row in rows:
            yield pa.StructArray.from_arrays([*map(pa.array, slots_for(*map(np.asarray, row), block_words))], ["slots", "last_words"])

    plan = targets.filter("source_size > 0").select(
        F.struct("source").alias("name"), F.col("source_size").cast("long").alias("source_size"),
        F.round("target").cast("long").alias("goal"), F.xxhash64("source", F.lit(seed)).alias("key"))
    plan = plan.select("name", F.ceil(F.col("source_size") / block_words).alias("blocks"), needed("source_size", "goal", "key").alias("needed"), "key")
    plan = stored(plan.select("name", "blocks", "needed.*", "key"), "plan")
    total = plan.agg(F.sum("slots")).first()[0] or 0
    shards = max(1, -(-total // shard_slots))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rng = np.random.default_rng(row["key"] & (2**63 - 1))
                left, first = row["slots"], 0
                for shard in range(0, shards, 4096):
                    # The shards of this run get their part of what is left, each with equal chance.
                    width = min(4096, shards - shard)
                    part = rng.binomial(left, width / (shards - shard))
                    counts = rng.multinomial(part, np.full(width, 1 / width))
                    begins = first + np.cumsum(counts) - counts
                    used = counts > 0
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["name"]] * int(used.sum()), pa.struct({"source": pa.string()})), pa.array(np.flatnonzero(used) + shard),
                        pa.array(begins[used]), pa.array(counts[used])], ["name", "shard", "first", "count"])
                    left, first = left - part, first + part

    @F.arrow_udf("long")
    def block_at(rows: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for slot, blocks, key in rows:
            slot, blocks = np.asarray(slot), np.asarray(blocks)
            yield pa.array(permuted(slot % blocks, blocks, _pass_keys(np.asarray(key), slot // blocks)))

    counts = plan.mapInArrow(draw, "name struct<source:string>, shard long, first long, count long")
    slots = counts.repartition("name", "shard").withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)))
    slots = slots.join(plan, "name").select(
        "name", "shard", "slot", F.floor(F.col("slot") / F.col("blocks")).alias("turn"), block_at("slot", "blocks", "key").alias("block"),
        F.when(F.col("slot") == F.col("slots") - 1, F.col("last_words")).otherwise(block_words).alias("wanted"))
    begin = F.col("start") - F.col("source_start")
    pieces = placed.join(starts, "name").select("id", "name", "size", begin.alias("begin"))
    first, last = F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words)
    pieces = pieces.withColumn("block", F.explode(F.sequence(first, last))).withColumn("from", F.greatest(F.col("block") * block_words, "begin"))
    pieces = pieces.select(
        "name", "block", "id", "size", (F.col("from") - F.col("begin")).alias("first_word"), (F.col("from") - F.col("block") * block_words).alias("place"),
        (F.least((F.col("block") + 1) * block_words, F.col("begin") + F.col("size")) - F.col("from")).alias("words"))
    # Both sides grow with the documents, so neither is sent to every task, however small it seems when compressed.
    return slots.join(pieces.hint("merge"), ["name", "block"]).filter("place < wanted").select(
        "shard", "slot", "turn", "name.source", "id", "size", "first_word", F.least("words", F.col("wanted") - F.col("place")).alias("words"))


def joined_pieces(pieces: Column) -> Column:
    """Pieces of one document, an array of (first_word, words), with neighbouring ones made one."""
    kind = "array<struct<first_word:bigint,words:bigint>>"

    def add(runs: Column, piece: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(last["first_word"].alias("first_word"), (last["words"] + piece["words"]).alias("words"))
        follows = F.coalesce(last["first_word"] + last["words"] == piece["first_word"], F.lit(False))
        return F.when(follows, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(piece)))

    return F.aggregate(F.array_sort(pieces).cast(kind), F.array().cast(kind), add)


def text_of_piece(text: Column, size: Column, piece: Column) -> Column:
    """The part of a text, which has ``size`` words, from a word on: so many words with the white space after each."""
    words = F.regexp_extract_all(text, F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    part = F.slice(words, (piece["first_word"] + 1).cast("int"), piece["words"].cast("int"))
    return F.when(piece["words"] == size, text).otherwise(F.array_join(part, ""))
