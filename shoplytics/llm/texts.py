"""Texts of Arrow batches as flat byte arrays, and hashes of the words in them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled together in a task, in bytes; a longer text is handled alone.
SLICE_BYTES = 2 << 20

#: Byte to lower-case letter, 0 for what separates words: all of ASCII but letters and digits.
LETTERS = np.zeros(256, np.uint8)
LETTERS[128:] = np.arange(128, 256)
for _first, _last in (b"az", b"09"):
    LETTERS[_first:_last + 1] = np.arange(_first, _last + 1)
LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about `limit` bytes, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, bounds: np.ndarray,
                letters: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words before each text and after the last.

    A word is a longest run of bytes that `letters` does not map to 0; the mapped bytes count.
    """
    kept = letters[data]
    inside = kept != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[firsts] = inside[firsts]
    starts = np.flatnonzero(opens)
    counts = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    places = np.flatnonzero(inside)
    word = np.cumsum(opens[places]) - 1
    codes = ((places - starts[word]).astype(np.uint64) << np.uint64(9)) | kept[places]
    sums = np.add.reduceat(mix(codes + np.uint64(1)), np.searchsorted(places, starts))
    return mix(sums), counts
