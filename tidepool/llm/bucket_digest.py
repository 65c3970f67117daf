"""Short fingerprints of whole texts that stay alike when the text is edited.

All runs of three bytes are hashed into ``BUCKETS`` counters. The fingerprint
says for each counter in which quartile of the counters it lies (two bits) and, in its
first byte, the text's length on a logarithmic scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.llm.textbytes import blocks

BUCKETS = 256

#: Difference at which two fingerprints count as wholly unlike. Quartiles of unrelated
#: texts differ by 1.25 on average.
UNLIKE = 1.25 * BUCKETS


def _fingerprint(data: np.ndarray) -> str:
    codes = data.astype(np.uint32)
    triplets = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    counts = np.bincount((triplets * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS)
    cuts = np.partition(counts, (63, 127, 191))[[63, 127, 191]]
    quartiles = ((counts > cuts[0]).astype(np.uint8) + (counts > cuts[1]) + (counts > cuts[2])).reshape(-1, 4)
    packed = (quartiles << np.array([6, 4, 2, 0], np.uint8)).sum(1, dtype=np.uint8)
    length = min(255, int(8 * np.log2(len(data) + 1)))
    return f"{length:02x}{packed.tobytes().hex()}"


def fingerprint_of(text: Column) -> Column:
    """The fingerprint (130 hex digits) of a text column; null counts as an empty text."""
    @F.arrow_udf("string")
    def digest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([
                _fingerprint(data[a:b]) for _, data, bounds in blocks(batch)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.string())

    return digest(text)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are: 1 if they are equal, 0 from the difference of
    unrelated texts on; null if one is null.

    The difference adds up the distances of all quartiles and of the lengths, where a text
    twice as long counts 8.
    """
    @F.arrow_udf("double")
    def compare(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in pairs:
            known = np.array(a.is_valid()) & np.array(b.is_valid())
            x, y = (_unpacked(side.filter(pa.array(known))) for side in (a, b))
            difference = np.abs(x[0] - y[0]) + np.abs(x[1] - y[1]).sum(1)
            out = np.zeros(len(known))
            out[known] = 1 - np.minimum(difference, UNLIKE) / UNLIKE
            yield pa.array(out, mask=~known)

    return compare(left, right)


def _unpacked(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and quartiles of fingerprints."""
    if not len(prints):
        return np.zeros(0, np.int64), np.zeros((0, BUCKETS), np.int64)
    raw = np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), np.uint8).reshape(len(prints), -1).astype(np.int64)
    quartiles = (raw[:, 1:, None] >> np.array([6, 4, 2, 0])) & 3
    return raw[:, 0], quartiles.reshape(len(prints), -1)
