"""Toxicity scores from confirmed toxic texts and unlabelled text.

Few texts are ever confirmed as toxic and the rest is a mix. The classifier is
trained on both with a non-negative risk estimator: the risk on clean text is the
risk on unlabelled text less the share that toxic text has in it, and where that
difference turns negative (a sign of over-fitting) the step is taken back.

A text's features are its words and the word beginnings that recur in it. The latter
find toxic words of languages that inflect and compound, where no single form is common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import stored
from tidepool.llm.textbytes import LETTERS, blocks, word_hashes
from tidepool.session import ship_package


#: Bytes of a word's beginning, and the number of words within which it must come again to count.
BEGINNING, NEARBY = 6, 100

#: Sets the hashes of beginnings apart from those of whole words.
_MARK = np.uint64(0xA5A5A5A5A5A5A5A5)


def _hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a block's words and of their beginnings, and each row's bounds among them."""
    words, limits = word_hashes(data, bounds, LETTERS)
    return words, word_hashes(data, bounds, LETTERS, BEGINNING)[0] ^ _MARK, limits


def _recurring(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The distinct keys that come again within ``NEARBY`` places, however long the text is; places ascend."""
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    return np.unique(keys[1:][(keys[1:] == keys[:-1]) & (np.diff(places) <= NEARBY)])


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, hashes of the distinct words and recurring beginnings) of every text; words are runs of letters, A-Z lower-cased."""
    for first, data, bounds in blocks(texts):
        words, beginnings, limits = _hashes(data, bounds)
        for row, (a, b) in enumerate(zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True), first):
            yield row, np.concatenate([np.unique(words[a:b]), _recurring(beginnings[a:b], np.arange(b - a))])


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the score's offset."""

    words: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.offset)
        if len(self.words):
            known = np.zeros(1 << 16, bool)
            known[self.words >> np.uint64(48)] = True
            for first, data, bounds in blocks(texts):
                words, beginnings, limits = _hashes(data, bounds)
                for found in (np.unique(self._occurring(words, limits, known)[0]), _recurring(*self._occurring(beginnings, limits, known))):
                    row, feature = np.divmod(found, len(self.words))
                    total += np.bincount(first + row, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def _occurring(self, hashes: np.ndarray, limits: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the model's features occur among the hashes of a block: row and feature as one number, and the place."""
        hits = np.flatnonzero(known[hashes >> np.uint64(48)])
        feature = np.minimum(np.searchsorted(self.words, hashes[hits]), len(self.words) - 1)
        real = self.words[feature] == hashes[hits]
        rows = np.searchsorted(limits, hits[real], "right") - 1
        return rows * len(self.words) + feature[real], hits[real]


def _train(row: np.ndarray, feature: np.ndarray, features: int, toxic: np.ndarray, prior: float, steps: int, rate: float, decay: float) -> np.ndarray:
    """Weights and offset of a logistic model that minimise the non-negative risk (Adam steps).

    Text ``row[i]`` has the feature ``feature[i]``; ``toxic`` tells confirmed texts from unlabelled ones.
    """
    weights = np.zeros(features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    # A confirmed text stands for its part of the toxic share, an unlabelled one for its part of all text.
    part = np.where(toxic, prior / toxic.sum(), 1 / (~toxic).sum())
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[feature], len(toxic)) + weights[-1], -30, 30)))
        sign = np.where(toxic, -part, part)
        clean_risk = -(sign * np.log1p(-np.minimum(score, 1 - 1e-9))).sum()
        slope = sign * score
        slope = slope + np.where(toxic, part * (score - 1), 0) if clean_risk >= 0 else -slope
        slope = np.append(np.bincount(feature, slope[row], features), slope.sum())
        slope[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", toxic_texts: int = 4000, unlabelled_texts: int = 8000,
        evidence: float = 10.0, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fit the model on bounded samples of confirmed toxic and of unlabelled texts.

    ``labels`` confirms some ids as toxic (1); its 0 rows serve only to estimate the share
    of toxic text. Rows are taken by smallest hashed id, so a refit picks the same ones, and texts with the
    same features count once. The model uses every feature that occurs in more toxic texts than its
    frequency in unlabelled text explains, by a log-likelihood ratio of at least ``evidence``; the ratio must
    outweigh the number of features tried, or words of single texts would count as toxic. So the vocabulary grows with
    the confirmed texts. ``decay`` keeps the many weak features from adding up in long clean texts.
    Without a confirmed toxic text the model scores every text 0.
    """
    ship_package(documents.sparkSession)
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).filter("id is not null and toxic in (0, 1)")
    marked = marked.groupBy("id").agg(F.max("toxic").alias("toxic"))
    prior = marked.agg(F.avg("toxic")).first()[0] or 0.0
    order = [F.xxhash64("id"), "id"]
    positive = marked.filter("toxic = 1").orderBy(*order).limit(toxic_texts).select("id", F.lit(True).alias("toxic"))
    mixed = documents.select(F.col(id_column).alias("id")).filter("id is not null").distinct().orderBy(*order).limit(unlabelled_texts)
    chosen = positive.union(mixed.select("id", F.lit(False).alias("toxic")))

    def words(batches):
        for batch in batches:
            found = list(text_features(batch.column(2)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.string()), batch.column(1),
                pa.array([w.view(np.int64) for _, w in found], pa.list_(pa.int64()))], ["id", "toxic", "words"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    sets = texts.select("id", "toxic", "text").mapInArrow(words, "id string, toxic boolean, words array<long>")
    sets = stored(sets.withColumn("same", F.xxhash64("words")).dropDuplicates(["toxic", "same"]), "words")
    # The driver gets only features that tell toxic texts, and which sampled texts hold them.
    counts = sets.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("toxic").alias("in_toxic"), F.count_if(~F.col("toxic")).alias("in_mixed"))
    size = sets.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    toxic_size, mixed_size = int(size.get(True, 0)), int(size.get(False, 0))
    if not toxic_size or not mixed_size or not 0 < prior < 1:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0 if prior < 1 else 30.0)
    a, b = F.col("in_toxic") / toxic_size, F.greatest("in_mixed", F.lit(0.5)) / mixed_size
    ratio = F.col("in_toxic") * F.log(a / b) - toxic_size * (a - b)
    telling = stored(counts.filter((F.col("in_toxic") > 1) & (a > b) & (ratio >= evidence)).select("word"), "vocabulary")
    vocabulary = np.sort(telling.toArrow()["word"].to_numpy().astype(np.int64).view(np.uint64))
    rows = sets.select("toxic", "same").toPandas().sort_values(["toxic", "same"], ignore_index=True)
    held = sets.select("toxic", "same", F.explode("words").alias("word")).join(telling, "word").toPandas().merge(rows.reset_index(), on=["toxic", "same"])
    feature = np.searchsorted(vocabulary, held["word"].to_numpy(np.int64).view(np.uint64))
    order = np.lexsort([feature, held["index"]])  # a refit adds up in the same order
    weights = _train(held["index"].to_numpy()[order], feature[order], len(vocabulary), rows["toxic"].to_numpy(bool), prior, steps, rate, decay)
    return ToxicityModel(vocabulary, weights[:-1], float(weights[-1]))


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """The score (0 to 1) of a text column; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(model.score(batch))

    return score(text)
