"""Language identification with a string kernel.

Two texts are compared by the n-grams of bytes (all lengths up to ``LONGEST``) that
occur in both, however often: a blended-spectrum presence kernel, normalised by
the number of n-grams of each. A Nystrom map over landmark texts turns it into a
few hundred features, and kernel ridge regression gives one score per language.
Scoring is one matrix product per batch of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.textbytes import LETTERS, blocks
from tidepool.session import ship_package

#: n-grams are hashed to this many features (a power of two) and have up to LONGEST bytes.
FEATURES, LONGEST = 1 << 13, 4

#: Label of a text without a letter, and the pattern that finds a letter.
UNDETERMINED, LETTER = "und", r"\p{L}"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[~LETTERS] = 32


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows (in order) of 0/1 features scaled to length 1: which n-grams occur.

    Letters are compared without regard to A-Z case; every other byte counts as a space.
    """
    for _, data, bounds in blocks(texts):
        rows = len(bounds) - 1
        for start in range(0, rows, 256):
            own = bounds[start:start + 257]
            found = np.zeros((len(own) - 1, FEATURES), np.float32)
            codes = _FOLD[data[own[0]:own[-1]]]
            row = np.repeat(np.arange(len(own) - 1) * FEATURES, np.diff(own))
            gram = np.zeros(len(codes), np.uint32)
            for n in range(1, LONGEST + 1):
                if len(codes) < n:
                    break
                gram = gram[:len(codes) - n + 1] * np.uint32(257) + codes[n - 1:]
                slot = ((gram * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - 13)).astype(np.int64)
                same = row[:len(gram)] == row[n - 1:]
                found.ravel()[(slot + row[:len(gram)])[same]] = 1
            norms = np.sqrt(found.sum(1, keepdims=True))
            yield found / np.maximum(norms, 1)


@dataclass(frozen=True)
class StringKernelModel:
    """Languages and the weight of every n-gram feature for each of them."""

    languages: list[str]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its score between 0 and 1 for every text."""
        values = [features @ self.weights for features in presence(texts)]
        values = np.clip(np.concatenate(values), 0, 1) if values else np.zeros((0, len(self.languages)), np.float32)
        best = values.argmax(1)
        return best, values[np.arange(len(best)), best]


def fit(documents: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
        per_language: int = 150, landmarks_per_language: int = 50, ridge: float = 1e-2) -> StringKernelModel:
    """Fit the model on up to ``per_language`` labelled texts of each language.

    The texts are those with the smallest hashed ids, so a refit picks the same ones.
    Rows without a language, or without a letter in the text, are left out. Features
    are made on the executors; the driver gets ``per_language`` short vectors for each
    language. Without any usable row the model has no language.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("id", "lang").withColumn(
        "place", F.row_number().over(order)).filter(F.col("place") <= per_language).select("id", "lang").distinct()
    texts = rows.join(F.broadcast(chosen), ["id", "lang"]).select("id", "lang", "text")

    def vectors(batches):
        for batch in batches:
            for start, bits in _packed(batch.column(2)):
                part = batch.slice(start, len(bits))
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.string()), part.column(1), pa.array(bits, pa.binary())], ["id", "lang", "bits"])

    sample = texts.mapInArrow(vectors, "id string, lang string, bits binary").toArrow().sort_by([("lang", "ascending"), ("id", "ascending")])
    labels = np.array(sample["lang"].to_pylist(), object)
    languages = sorted(set(labels))
    if not languages:
        return StringKernelModel([], np.zeros((FEATURES, 0), np.float32))
    bits = np.frombuffer(b"".join(sample["bits"].to_pylist()), np.uint8).reshape(len(labels), -1)
    features = np.unpackbits(bits, axis=1).astype(np.float64)
    features /= np.sqrt(np.maximum(features.sum(1, keepdims=True), 1))
    marks = features[np.concatenate([np.flatnonzero(labels == name)[:landmarks_per_language] for name in languages])]
    values, vectors_ = np.linalg.eigh(marks @ marks.T)
    keep = values > 1e-6 * values[-1]
    to_map = marks.T @ (vectors_[:, keep] / np.sqrt(values[keep]))
    mapped = features @ to_map
    share = np.array([1 / np.sum(labels == name) for name in labels])[:, None]
    target = (labels[:, None] == np.array(languages, object)[None, :]).astype(float)
    solved = np.linalg.solve((mapped * share).T @ mapped + ridge * np.eye(mapped.shape[1]), (mapped * share).T @ target)
    return StringKernelModel(languages, (to_map @ solved).astype(np.float32))


def _packed(texts: pa.Array):
    start = 0
    for features in presence(texts):
        bits = np.packbits(features > 0, axis=1)
        yield start, [row.tobytes() for row in bits]
        start += len(bits)


def language_of(model: StringKernelModel, text: Column) -> Column:
    """A struct (language, score) for a text column.

    A null text or one without a letter is ``und`` with score 0, as is every text if
    the model has no language.
    """
    kind = "struct<best:int,score:double>"

    @F.arrow_udf(kind)
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            best, value = model.score(batch)
            yield pa.StructArray.from_arrays([pa.array(best.astype(np.int32)), pa.array(value.astype(float))], ["best", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    names = F.array(*map(F.lit, model.languages))
    known = F.transform(F.array(score(text)), lambda s: F.struct(
        F.element_at(names, s["best"] + 1).alias("language"), s["score"].alias("score")))[0]
    return F.when(text.rlike(LETTER), known).otherwise(nothing)


def least_scores(model: StringKernelModel, documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                 share: float = 0.001, margin: float = 0.7) -> Callable[[Column], Column]:
    """The score below which a text is in none of the model's languages, as a function of the text.

    Short texts score low in any language, so the level depends on the length, in steps of powers of two. It is
    ``margin`` times the score that all but ``share`` of the labelled texts of that length or of any greater one
    reach. Texts longer than all labelled ones have the level of the longest; without labelled texts it is 0.
    """
    band = lambda text: F.floor(F.log2(F.octet_length(text) + F.lit(1))).cast("int")
    text = F.col(text_column)
    scored = documents.filter(F.col(language_column).isNotNull() & text.rlike(LETTER)).select(
        band(text).alias("band"), language_of(model, text)["score"].alias("score"))
    lowest = {r.band: r.low for r in scored.groupBy("band").agg(F.percentile_approx("score", F.lit(share), F.lit(10_000)).alias("low")).collect()}
    levels = [margin * min(low for own, low in lowest.items() if own >= b) for b in range(max(lowest, default=-1) + 1)] or [0.0]
    return lambda text: F.element_at(F.array(*map(F.lit, levels)), F.least(band(text), F.lit(len(levels) - 1)) + 1)
