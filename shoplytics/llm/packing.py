"""Packing tokenized documents into training sequences of a fixed length.

Documents are laid end to end and the line of tokens is cut at every multiple of the length. The
first pass tokenizes each partition once and notes every document's place in its partition; the
partitions' token totals, summed in order, then turn those places into global offsets, and every
document cuts itself where a sequence boundary crosses it. No row is ever shuffled or sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.texts import text_slices
from shoplytics.session import stored

#: How byte-level BPE cuts a text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space. Pieces never cross from other characters into it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Longer texts are encoded in parts of about so many characters.
PART_LETTERS = 1 << 18
#: Texts with longer runs of white space are left to the slower `tokenizers` library.
LONGEST_GAP = 50_000


def _byte_letters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes.

    Printable bytes stand for themselves; the others, in order, are written from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Token ids of texts by a byte-level BPE tokenizer file, as packed little-endian 32-bit numbers.

    Long texts are cut where white space begins, which no token crosses. The ids are those that the
    `tokenizers` library gives for the whole text without added special tokens.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(path)
        added = {t.content: i for i, t in whole.get_added_tokens_decoder().items()}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in whole.get_vocab(with_added_tokens=False).items() if token not in added}
        self.encoding = tiktoken.Encoding("bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)
        self.whole = whole
        self.cut = re.compile(f"(?<=[^{SPACE}])[{SPACE}]").search
        self.gap = re.compile(f"[{SPACE}]{{{LONGEST_GAP}}}").search

    def _parts(self, text: str) -> Iterator[str]:
        first = 0
        while found := self.cut(text, first + PART_LETTERS):
            yield text[first:found.start()]
            first = found.start()
        yield text[first:]

    def __call__(self, text: str) -> bytes:
        if len(text) > LONGEST_GAP and self.gap(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts = self._parts(text) if len(text) > PART_LETTERS else [text]
        return b"".join([self.encoding.encode_to_numpy(part, allowed_special="all").astype("<u4", copy=False).tobytes()
                         for part in parts])


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, part, place (ids before the document in its part), doc_tokens, ids; each text once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, place = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            ids = [encoder(text or "") + end for text in batch.column("text").to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            places = place + np.cumsum(sizes) - sizes
            place += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int64)),
                 pa.array(places), pa.array(sizes), pa.array(ids, pa.binary())],
                ["doc_id", "part", "place", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, part long, place long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents in sequences of `length` tokens.

    `docs` has doc_id and text; `tokenizer` is the path of a byte-level BPE tokenizer file that all
    machines can read; `end_id` follows every document, so a null or empty text is one piece of one
    token. Rows with equal doc_id are separate documents.

    Returns doc_id, start (the document's ids before the piece), length, ids (packed little-endian
    32-bit numbers), doc_tokens, sequence_id, offset (in the sequence) and padded_length. Only the
    last sequence can be short; it is padded to `length` unless its size is a power of two.
    """
    rows = stored(tokenized(docs, tokenizer, end_id), "tokens")
    totals = sorted(rows.groupBy("part").agg(F.sum("doc_tokens")).collect())
    ends = list(accumulate(n for _, n in totals))
    total = ends[-1] if ends else 0
    # One row per partition of the first pass.
    before = docs.sparkSession.createDataFrame(
        [(part, end - n) for (part, n), end in zip(totals, ends)], "part long, before long")
    short = total % length
    padded = short if short & (short - 1) == 0 else length

    begin = F.col("before") + F.col("place")
    end = begin + F.col("doc_tokens")
    size = F.lit(length).cast("long")

    def piece(sequence):
        first = F.greatest(sequence * size, begin)
        n = F.least((sequence + 1) * size, end) - first
        return F.struct(
            (first - begin).alias("start"), n.alias("length"),
            F.substr("ids", ((first - begin) * 4 + 1).cast("int"), (n * 4).cast("int")).alias("ids"),
            F.col("doc_tokens"), sequence.alias("sequence_id"),
            (first - sequence * size).alias("offset"),
            F.when((sequence == total // length) & (short > 0), padded).otherwise(length)
            .cast("long").alias("padded_length"))

    crossed = F.sequence(F.floor(begin / size), F.floor((end - 1) / size))
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", F.explode(F.transform(crossed, piece)).alias("piece"))
            .select("doc_id", "piece.*"))
