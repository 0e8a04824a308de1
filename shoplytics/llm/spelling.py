"""Grouping words that differ by one letter under the form that is used most.

Every word's edits, one letter left out or replaced by another, are probed against Bloom filters of the
vocabulary. The filters are sharded by word length and blocked, so a probe reads one 64-bit block. Only
edits that a filter lets through are exchanged, and an exact join with the vocabulary removes the false
ones. Letters are only ever replaced by later ones and never added, so each pair is found once, from
one side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.texts import mix, text_slices
from shoplytics.session import stored

#: Letters that words consist of: Latin ones with and without accents.
WORDS = r"[A-Za-z\u00C0-\u00FF]+"
COUNTED_TOGETHER = 400_000
#: Words for each block of 64 bits and bits that each sets in it.
BLOCK_WORDS, BITS = 3, 4
#: Blocks sent to all machines at once; a larger vocabulary takes several passes.
SENT_BLOCKS = 1 << 22
#: Edits probed at a time in a task, and words of a task.
PROBED = 1 << 20
TASK_WORDS = 50_000

BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 1 << 64)


def word_counts(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """word and n, how often each word of at least `least_letters` letters occurs in the texts of `docs`.

    Only A to Z are lower-cased. Null and empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, found = re.compile(WORDS).findall, Counter()

        def rows() -> pa.RecordBatch:
            kept = [(w, n) for w, n in found.items() if len(w) >= least_letters]
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for batch in text_slices(batches):
            for text in batch.column("text").to_pylist():
                if text:
                    found.update(find(text.encode().lower().decode()))
            if len(found) > COUNTED_TOGETHER:
                yield rows()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the words' places and their letters as a matrix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        text = "".join([words[i] for i in places.tolist()])
        yield places, np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(places), length).astype(np.uint64)


def _hashes(letters: np.ndarray) -> np.ndarray:
    return (letters * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _block_bits(blocks: int) -> int:
    return max(0, (blocks - 1).bit_length())


class Filter:
    """Blocks `first` onwards of the Bloom filter, of 2 ** size blocks, for the words of one length."""

    def __init__(self, size: int, first: int, blocks: np.ndarray):
        self.size, self.first, self.blocks = size, first, blocks

    @staticmethod
    def place(mixed: np.ndarray, size: int) -> np.ndarray:
        return (mixed >> np.uint64(64 - size) if size else np.zeros(len(mixed), np.uint64)).astype(np.int64)

    def passed(self, hashes: np.ndarray) -> np.ndarray:
        """The places of the hashes that may belong to words."""
        mixed = mix(hashes)
        block = self.place(mixed, self.size) - self.first
        left = np.arange(len(hashes))
        if len(self.blocks) < 1 << self.size:
            left = np.flatnonzero((block >= 0) & (block < len(self.blocks)))
        bits, mixed = self.blocks[block[left]], mixed[left]
        for _ in range(BITS):
            hit = np.flatnonzero(bits >> (mixed & np.uint64(63)) & np.uint64(1))
            left, bits, mixed = left[hit], bits[hit], mixed[hit] >> np.uint64(6)
        return left


def _filters(words: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """length, block and bits of the filters, one row for each block that is not empty."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column("word").to_pylist()):
                mixed = mix(_hashes(letters))
                bits = np.zeros(len(mixed), np.uint64)
                for i in range(BITS):
                    bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
                length = letters.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(mixed), length, np.int32)), pa.array(Filter.place(mixed, sizes[length])),
                     pa.array(bits.view(np.int64))], ["length", "block", "bits"])

    return words.select("word").mapInArrow(place, "length int, block long, bits long").groupBy("length", "block").agg(
        F.bit_or("bits").alias("bits"))


def passes(sizes: dict[int, int], limit: int) -> list[list[tuple[int, int, int]]]:
    """Parts of the filters, as (length, first block, end), in passes of at most `limit` blocks each."""
    out, room = [], 0
    for length, size in sorted(sizes.items()):
        first = 0
        while first < 1 << size:
            if not room:
                out.append([])
                room = limit
            end = min(1 << size, first + room)
            out[-1].append((length, first, end))
            room -= end - first
            first = end
    return out


def edits(words: list[str], filters: dict[int, Filter], alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words' places and their edits that the filters let through: a letter less, or a later letter."""
    for places, letters in _by_length(words):
        length = letters.shape[1]
        powers, hashes = _powers(length), _hashes(letters)
        if shorter := filters.get(length - 1):
            before = np.zeros(len(letters), np.uint64)
            for i in range(length):
                after = before + letters[:, i] * powers[i]
                # Of equal letters in a row only the first is left out.
                rows = np.flatnonzero(letters[:, i] != letters[:, i - 1]) if i else np.arange(len(letters))
                hit = rows[shorter.passed(before[rows] + (hashes[rows] - after[rows]) * np.uint64(BACK))]
                own = places[hit]
                yield own, [words[w][:i] + words[w][i + 1:] for w in own.tolist()]
                before = after
        if same := filters.get(length):
            step = max(1, PROBED // len(alphabet))
            for first in range(0, len(letters), step):
                part = letters[first:first + step]
                for i in range(length):
                    row, letter = np.nonzero(alphabet[None, :] > part[:, i, None])
                    changed = hashes[first + row] + (alphabet[letter] - part[row, i]) * powers[i]
                    hit = same.passed(changed)
                    own = places[first + row[hit]]
                    new = alphabet[letter[hit]].tolist()
                    yield own, [words[w][:i] + chr(c) + words[w][i + 1:] for w, c in zip(own.tolist(), new)]


def near_words(words: DataFrame, sent_blocks: int = SENT_BLOCKS) -> DataFrame:
    """Pairs of words that differ by one letter: word, n, near and near_n, each pair once.

    `words` has distinct words and n. The filters hold 3 words for every 64 bits and are sent in passes of
    at most `sent_blocks` blocks, so what a machine holds does not grow with the vocabulary.
    """
    spark = words.sparkSession
    counts = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    sizes = {length: _block_bits(-(-n // BLOCK_WORDS)) for length, n in counts.items()}

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            seen.update(*batch.column("word").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(sorted(map(ord, seen)), pa.int64())], ["letter"])

    alphabet = np.array(sorted(r[0] for r in words.select("word").mapInArrow(
        letters, "letter long").distinct().collect()), np.uint64)
    blocks = stored(_filters(words, sizes), "word-filters")
    dealt = words.select("word", "n").repartition(max(1, -(-sum(counts.values()) // TASK_WORDS)), "word")
    found = None
    for parts in passes(sizes, sent_blocks):
        chosen = F.lit(False)
        for length, first, end in parts:
            chosen |= (F.col("length") == length) & (F.col("block") >= first) & (F.col("block") < end)
        held = blocks.where(chosen).toPandas()
        filters = {}
        for length, first, end in parts:
            own = held[(held["length"] == length) & (held["block"] >= first) & (held["block"] < end)]
            bits = np.zeros(end - first, np.uint64)
            bits[own["block"].to_numpy(np.int64) - first] = own["bits"].to_numpy(np.int64).view(np.uint64)
            filters[length] = Filter(sizes[length], first, bits)
        sent = spark.sparkContext.broadcast(filters)

        def probe(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("word").to_pylist()
                for own, edited in edits(texts, sent.value, alphabet):
                    if len(own):
                        chosen = batch.take(pa.array(own))
                        yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(edited, pa.string())], ["word", "n", "near"])

        some = dealt.mapInArrow(probe, "word string, n long, near string")
        found = some if found is None else found.union(some)
    if found is None:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def roots(forms: DataFrame) -> DataFrame:
    """word and root, the last form that is reached from word to form to form.

    `forms` (word, form) has no circles. Every round doubles the steps taken.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = now.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                   F.col("next").isNotNull().alias("moved"))
        after = stored(ahead, "roots")
        moved = after.where("moved").limit(1).count()
        now = after.drop("moved")
        if not moved:
            return now


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of `words` (distinct words and n).

    Words are near if they differ by one letter added, left out or replaced. A word's form is its near
    word of largest n, the first in code-point order among equals, if that is at least `times` times
    its own n, else null; its root is the last form reached from it, or the word itself. n_near counts
    near words. An empty table gives none.
    """
    if times < 2:
        raise ValueError("a form must be used at least twice as often as the word")
    words = words.select("word", "n")
    pairs = near_words(words)
    sides = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    both = pairs.select(F.inline(sides)).select(
        "word", "n", F.struct((-F.col("near_n")).alias("rank"), F.col("near")).alias("best"))
    every = words.select("word", "n", F.lit(None).cast(both.schema["best"].dataType).alias("best"))
    near = both.union(every).groupBy("word").agg(
        F.max("n").alias("n"), F.count("best").alias("n_near"), F.min("best").alias("best"))
    used = -F.col("best.rank") >= times * F.col("n")
    near = stored(near.select("word", "n", "n_near", F.when(used, F.col("best.near")).alias("form"),
                              F.when(used, -F.col("best.rank")).alias("form_n")), "near-words")
    last = roots(near.where("form IS NOT NULL"))
    return near.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
