"""Compact document fingerprints whose likeness estimates how many shingles two texts share.

One-permutation MinHash: every shingle is hashed once, the upper bits choose a bin and each bin keeps
its least value. An empty bin copies the value of a filled one, tried in an order that depends only
on the bin, so that texts with equal filled bins copy alike. Of every value only the low-order bits
are stored; equal bits by chance are corrected for when two fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from shoplytics.llm.texts import mix, text_slices, word_hashes

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: What `word_hashes` sees: bytes as they are, with ASCII white space between words.
ANY_BYTE = np.arange(256, dtype=np.uint16) + 1
ANY_BYTE[[9, 10, 11, 12, 13, 32]] = 0


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of `size` words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    hashes = words[:n]
    for i in range(1, size):
        hashes = mix(hashes) + words[i:i + n]
    return mix(hashes)


def _turns(n: int) -> np.ndarray:
    """For each bin, the bins to copy from in turn: a fixed pseudo-random walk."""
    steps = np.arange(n, dtype=np.uint64)[None, :] + np.arange(1, 65, dtype=np.uint64)[:, None] * np.uint64(1 << 32)
    return (mix(steps) % np.uint64(n)).astype(np.int64)


TURNS = _turns(BINS)


def least_values(hashes: np.ndarray) -> np.ndarray:
    """The least hash of every bin, empty bins filled from others; all EMPTY without hashes."""
    values = np.full(BINS, EMPTY)
    if not len(hashes):
        return values
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    np.minimum.at(values, bins, hashes)
    filled = values != EMPTY
    out = values.copy()
    open_bins = np.flatnonzero(~filled)
    for turn in TURNS:
        if not len(open_bins):
            return out
        source = turn[open_bins]
        found = filled[source]
        out[open_bins[found]] = values[source[found]]
        open_bins = open_bins[~found]
    # Very few filled bins: the next filled one after the last bin tried.
    places = np.flatnonzero(filled)
    nearest = np.searchsorted(places, TURNS[-1][open_bins]) % len(places)
    out[open_bins] = values[places[nearest]]
    return out


def pack(values: np.ndarray) -> bytes:
    """The low-order bits of scrambled bin values, two to a byte."""
    low = (mix(values) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (low[::2] << np.uint8(BITS) | low[1::2]).tobytes()


def fingerprint(words: np.ndarray) -> bytes:
    """The fingerprint of a text given as the hashes of its words; equal texts have equal ones."""
    return pack(least_values(shingle_hashes(words)))


def fingerprint_of(text: bytes) -> bytes:
    """The fingerprint of one UTF-8 text, whose words are runs of anything but ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    return fingerprint(word_hashes(data, np.array([0, len(data)]), ANY_BYTE)[0])


def fingerprinted(docs: DataFrame, texts: list[str]) -> DataFrame:
    """`docs` with every column named in `texts` replaced by its text's fingerprint (binary).

    Null and empty texts share one fingerprint, like no other text's. All rows and other columns stay.
    """
    schema = StructType([StructField(f.name, BinaryType()) if f.name in texts else f for f in docs.schema])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, texts[0]):
            columns = [
                pa.array([fingerprint_of(t or b"") for t in c.cast(pa.binary()).to_pylist()], pa.binary())
                if name in texts else c for name, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(hashed, schema)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of shingles in common, 0 to 1, corrected for bits that agree by chance."""
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
    differ = left ^ right
    halves = (differ >> BITS != 0).sum(axis=1) + (differ & ((1 << BITS) - 1) != 0).sum(axis=1)
    chance = 1 / (1 << BITS)
    return pd.Series((1 - halves / BINS - chance) / (1 - chance)).clip(0.0, 1.0)
