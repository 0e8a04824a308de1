"""Counting the tokens of texts without producing their ids.

A piece of text starts as one symbol per byte, kept in a linked list, with the ranks of all adjacent pairs
in a heap. The pair of lowest rank is merged again and again until none is left that the tokenizer
merges; the count is the number of symbols at the start less the merges. Pieces of words recur all
the time, so a task remembers the counts of those it met.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from shoplytics.llm.texts import text_slices

#: Unicode's white space, which is more than and different from what Python's \s means.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Below this code point no character combines with others, so pieces can be cut without normalizing.
PLAIN_END = 0x300
REMEMBERED = 1_000_000
PLACE_BITS = 40


def _class(kind: str) -> str:
    """The characters below PLAIN_END of a general category, for use within brackets."""
    return "".join(re.escape(chr(c)) for c in range(PLAIN_END) if unicodedata.category(chr(c))[0] == kind)


LETTERS, DIGITS = _class("L"), _class("N")
#: Lower-case text in pieces: contractions, runs of letters, single digits and runs of other signs.
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^{SPACE}{LETTERS}{DIGITS}]+").findall
CHUNKS = re.compile(f"[^{SPACE}]+").findall
WIDE = re.compile(f"[^\\x00-{chr(PLAIN_END - 1)}]").search


class Counter:
    """Numbers of tokens by a tokenizer file of merges whose last symbols carry a word-end suffix.

    Counts are those of the `tokenizers` library without added tokens at the ends; special strings
    inside a text are one token each, as the library has them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(path)
        model = json.loads(whole.to_str())["model"]
        self.normalize, self.cut = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        special = [re.escape(t.content) for t in whole.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None
        ends = model["end_of_word_suffix"] or ""
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        others = [b for b in range(256) if b not in plain]
        self.byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        number: dict[str, int] = {}
        self.first, self.last = [0] * 256, [0] * 256
        for letter, b in self.byte_of.items():
            self.first[b] = number.setdefault(letter, len(number))
            self.last[b] = number.setdefault(letter + ends, len(number))
        #: Rank of each pair of symbols that merges, and the symbol that each rank makes.
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, (a, b) in enumerate(model["merges"]):
            self.made.append(number.setdefault(a + b, len(number)))
            self.ranks[number[a], number[b]] = rank
        self.known: dict[str, int] = {}

    def merged(self, piece: bytes) -> int:
        """The number of tokens of one piece."""
        n = len(piece)
        symbols = [self.first[b] for b in piece]
        symbols[-1] = self.last[piece[-1]]
        ranks, made = self.ranks.get, self.made
        heap = [rank << PLACE_BITS | i for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := ranks(pair)) is not None]
        if not heap:
            return n
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        symbols.append(-1)
        left = n
        while heap:
            top = heappop(heap)
            i, rank = top & (1 << PLACE_BITS) - 1, top >> PLACE_BITS
            j = after[i]
            # A pair that an earlier merge changed is out of date.
            if ranks((symbols[i], symbols[j])) != rank:
                continue
            symbols[i], symbols[j] = made[rank], -1
            left -= 1
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if (rank := ranks((symbols[i], symbols[j]))) is not None:
                    heappush(heap, rank << PLACE_BITS | i)
            if (h := before[i]) >= 0 and (rank := ranks((symbols[h], symbols[i]))) is not None:
                heappush(heap, rank << PLACE_BITS | h)
        return left

    def _learn(self, piece: str) -> int:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[piece] = n = self.merged(piece.encode())
        return n

    def _plain(self, text: str) -> int:
        known = self.known.get
        return sum([known(p) or self._learn(p) for p in PIECES(text.lower())])

    def _wide(self, chunk: str) -> int:
        """The tokens of text without white space, normalized and cut by the tokenizer's own rules."""
        return sum(self.merged(bytes(map(self.byte_of.__getitem__, piece)))
                   for piece, _ in self.cut(self.normalize(chunk)) if piece)

    def __call__(self, text: str) -> int:
        parts, found = [text], 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            found = len(parts) - 1
        for part in parts:
            if WIDE(part):
                found += sum(self._wide(c) if WIDE(c) else self._plain(c) for c in CHUNKS(part))
            else:
                found += self._plain(part)
        return found


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`docs` (any columns, with text) with n_bytes, the size in UTF-8, and n_tokens of every text.

    `tokenizer` is the path of a `tokenizers` file that all machines can read, of byte-level merges with
    a word-end suffix. Null and empty texts have no bytes and no tokens. All rows stay, repeated ones
    too, and columns of these names are replaced.
    """
    own = docs.drop("n_bytes", "n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(tokenizer)
        for batch in text_slices(batches):
            text = batch.column("text")
            sizes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            found = np.array([counter(t) if t else 0 for t in text.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, sizes, pa.array(found)], [*batch.schema.names, "n_bytes", "n_tokens"])

    added = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    return own.mapInArrow(count, StructType([*own.schema.fields, *added]))
