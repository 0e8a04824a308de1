"""Removing strings of a given length that already occur earlier in a corpus.

A suffix array of the whole corpus is built block by block and never held whole. Suffixes are dealt to
buckets by the least hash of the short strings in their first bytes, so suffixes that begin alike share
a bucket, and neighbours mostly do too and travel as one run of text. Each bucket is sorted by itself
(see `suffixes`) and reports which strings repeat an earlier one.

Most text never repeats and is not sent anywhere: a first pass exchanges only the least hashes, and
runs are sent only if their hash occurs elsewhere too, or at several positions of the run itself. Runs
that are copies within a part of the documents are settled there, so a passage that very many documents
share reaches its bucket once from each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from shoplytics.llm.suffixes import repeated_earlier
from shoplytics.llm.texts import mix, utf8

LENGTH = 100
#: Bytes of the short strings whose least hash picks the bucket.
SEED = 32
#: Text of a part of the documents and of a bucket, about.
PART_BYTES = 1 << 20
BUCKET_BYTES = 2 << 20
NO_ID = -(1 << 63)
RESULTS = ("n_bytes", "n_removed", "n_spans", "kept")


def _windows(values: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """What `pick`, minimum or maximum, takes from every `window` neighbouring values."""
    size = 1
    while size < window:
        step = min(size, window - size)
        values, size = pick(values[:-step], values[step:]), size + step
    return values


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the SEED-byte string at every position."""
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < SEED:
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]
        hashes ^= hashes >> np.uint64(31)
        size *= 2
    return mix(hashes)


def runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Every run of strings with one least hash of the SEED-byte strings in them.

    Given are its document, start, number of strings, least hash and whether it may repeat a string itself.
    """
    none = tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, bool))
    if len(data) < length:
        return none
    hashes, window = seed_hashes(data), length - SEED + 1
    least = _windows(hashes, window, np.minimum)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = np.flatnonzero(doc[:len(least)] == doc[length - 1:])
    if not len(places):
        return none
    opens = np.ones(len(places), bool)
    opens[1:] = (np.diff(places) > 1) | (least[places[1:]] != least[places[:-1]]) | (doc[places[1:]] != doc[places[:-1]])
    first = np.flatnonzero(opens)
    start, count = places[first], np.diff(np.append(first, len(places)))
    return doc[start], start, count, least[start], _recurs(hashes, least, start, start + count + window - 1)


def _recurs(hashes: np.ndarray, least: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which runs, with their hashes from `start` to `end`, have their least hash at several positions.

    Only these can hold a string twice. The positions are at most a window apart, so no other position
    that is the least of some window lies between two of them.
    """
    window = len(hashes) - len(least) + 1
    edge = np.zeros(window - 1, np.uint64)
    chosen = np.flatnonzero(hashes == _windows(np.concatenate([edge, least, edge]), window, np.maximum))
    twins = np.concatenate([[0], np.cumsum(hashes[chosen[1:]] == hashes[chosen[:-1]])])
    return twins[np.searchsorted(chosen, end) - 1] > twins[np.searchsorted(chosen, start)]


class Part:
    """The distinct documents of a part in the corpus's order, and their runs."""

    def __init__(self, table: pa.Table, length: int):
        ids, ties = (table.column(c).to_numpy() for c in ("_id", "_tie"))
        self.order = np.lexsort((ties, ids))
        new = np.ones(len(ids), bool)
        new[1:] = (np.diff(ids[self.order]) != 0) | (np.diff(ties[self.order]) != 0)
        #: For each row in order, the number of its document; rows that repeat one share it.
        self.number = np.cumsum(new) - 1
        chosen = self.order[new]
        self.ids, self.ties = ids[chosen], ties[chosen]
        texts = table.column("text").take(pa.array(chosen)).combine_chunks()
        self.data, self.bounds = utf8(texts)
        self.doc, self.start, self.count, self.least, self.recurs = runs(self.data, self.bounds, length)


def _grouped(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every distinct key with its places, in order."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for places in np.split(order, cuts) if len(order) else []:
        yield int(keys[places[0]]), places


def _by_bucket(least: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its hashes."""
    return _grouped((mix(least) % np.uint64(buckets)).astype(np.int64))


def _joined(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Packed arrays of all rows in one, and the row each element came from."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return np.concatenate([np.empty(0, kind), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _table(rows: list[list], names: str) -> pa.Table:
    """Rows of part or bucket numbers and packed arrays as a table."""
    fields = names.split()
    kinds = [pa.int64() if n in ("part", "bucket", "home") else pa.binary() for n in fields]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=fields)


def _schema(names: str) -> StructType:
    return StructType([StructField(n, LongType() if n in ("part", "bucket", "home") else BinaryType())
                       for n in names.split()])


HASHES = "bucket part hashes"
SHARED = "part hashes"
RUNS = "bucket part home doc ids ties starts counts text"
MARKS = "part doc starts ends"


def _copies(texts: list[bytes]) -> np.ndarray:
    """Which texts equal an earlier one."""
    seen: set[bytes] = set()
    out = np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        if text in seen:
            out[i] = True
        else:
            seen.add(text)
    return out


def _spans(start: np.ndarray, again: np.ndarray, run: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Run, first and last byte (exclusive) of every stretch of repeated strings in a run."""
    places = np.flatnonzero(again)
    if not len(places):
        return (np.empty(0, np.int64),) * 3
    opens = np.ones(len(places), bool)
    opens[1:] = (np.diff(places) > 1) | (run[places[1:]] != run[places[:-1]])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(places)) - 1
    return run[places[first]], start[places[first]], start[places[last]] + length


def sort_bucket(table: pa.Table, length: int) -> list[list]:
    """Marks of the repeated strings in the runs of one bucket, a row for each part they came from."""
    column = {n: _joined(table.column(n), k)[0] for n, k in (
        ("doc", "<i4"), ("ids", "<i8"), ("ties", "<i8"), ("starts", "<i8"), ("counts", "<i4"))}
    row = _joined(table.column("counts"), "<i4")[1]
    blob = b"".join(table.column("text").to_pylist())
    size = column["counts"].astype(np.int64) + length - 1
    ends = np.cumsum(size)
    order = np.lexsort((column["starts"], column["ties"], column["ids"]))
    copied = np.zeros(len(order), bool)
    copied[order] = _copies([blob[ends[i] - size[i]:ends[i]] for i in order.tolist()])
    kept = order[~copied[order]]
    # The distinct runs one after another, in the corpus's order: a smaller place starts earlier.
    data = np.frombuffer(b"".join([blob[ends[i] - size[i]:ends[i]] for i in kept.tolist()]), np.uint8)
    first = np.cumsum(size[kept]) - size[kept]
    count = column["counts"][kept].astype(np.int64)
    run = np.repeat(np.arange(len(kept)), count)
    within = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    again = repeated_earlier(data, first[run] + within, length)
    part, low, high = _spans(within, again, run, length)
    place = np.concatenate([kept[part], np.flatnonzero(copied)])
    low = np.concatenate([low, np.zeros(copied.sum(), np.int64)]) + column["starts"][place]
    high = np.concatenate([high, size[copied]]) + column["starts"][place]
    home = table.column("part").to_numpy()[row[place]]
    return [[number, column["doc"][place[own]].astype("<i4").tobytes(), low[own].astype("<i8").tobytes(),
             high[own].astype("<i8").tobytes()] for number, own in _grouped(home)]


def remove_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """`docs` with n_bytes, n_removed, n_spans and kept, the bytes of text that remain.

    A byte goes if a string of `length` bytes covers it that also starts earlier: in a document with a
    smaller doc_id, or further up in the same one. Strings never cross documents and are judged on the
    texts as given. n_spans counts the longest removed stretches. Null texts are empty. Among rows with
    equal doc_id and other texts a fixed order decides; rows with equal text too count as one document
    and fare alike. Null doc_ids come first. All rows and columns stay. With `as_text` kept is a string, less
    what is left of characters that were cut in two.
    """
    if length < SEED + 17:
        raise ValueError(f"strings shorter than {SEED + 17} bytes are not supported")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = max(1, -(-total // PART_BYTES)), max(1, -(-total // BUCKET_BYTES))
    own = docs.drop(*RESULTS)
    text = F.coalesce("text", F.lit(""))
    keyed = own.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_tie": F.xxhash64(text)})
    keyed = keyed.withColumn("_part", F.pmod(F.xxhash64("_id", "_tie"), F.lit(parts)))

    def offer(table: pa.Table) -> pa.Table:
        part, number = Part(table, length), table.column("_part")[0].as_py()
        least = np.unique(part.least)
        return _table([[b, number, least[p].tobytes()] for b, p in _by_bucket(least, buckets)], HASHES)

    def meet(table: pa.Table) -> pa.Table:
        hashes, row = _joined(table.column("hashes"), "<u8")
        _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = times[place] > 1
        found, home = hashes[shared], table.column("part").to_numpy()[row[shared]]
        return _table([[number, found[own].tobytes()] for number, own in _grouped(home)], SHARED)

    def send(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table([], RUNS)
        part, number = Part(table, length), table.column("_part")[0].as_py()
        known = _joined(shared.column("hashes"), "<u8")[0]
        values, place, times = np.unique(part.least, return_inverse=True, return_counts=True)
        alive = np.flatnonzero((np.isin(values, known) | (times > 1))[place] | part.recurs)
        blob, size = part.data.tobytes(), part.count + length - 1
        copied = _copies([blob[a:a + n] for a, n in zip(part.start[alive].tolist(), size[alive].tolist())])
        inside = part.start - part.bounds[part.doc]
        out = []
        for bucket, places in _by_bucket(part.least[alive[~copied]], buckets):
            i = alive[~copied][places]
            text = b"".join([blob[a:a + n] for a, n in zip(part.start[i].tolist(), size[i].tolist())])
            out.append([bucket, number, 0, part.doc[i].astype("<i4").tobytes(), part.ids[part.doc[i]].tobytes(),
                        part.ties[part.doc[i]].tobytes(), inside[i].astype("<i8").tobytes(),
                        part.count[i].astype("<i4").tobytes(), text])
        if copied.any():
            # Settled here already; the row only passes through a bucket.
            i = alive[copied]
            out.append([number % buckets, number, 1, part.doc[i].astype("<i4").tobytes(), b"", b"",
                        inside[i].astype("<i8").tobytes(), (inside[i] + size[i]).astype("<i8").tobytes(), b""])
        return _table(out, RUNS)

    def sort(table: pa.Table) -> pa.Table:
        settled = np.asarray(table.column("home").to_numpy(), bool)
        out = [[r["part"], r["doc"], r["starts"], r["counts"]] for r in table.filter(pa.array(settled)).to_pylist()]
        rest = table.filter(pa.array(~settled))
        return _table(out + (sort_bucket(rest, length) if rest.num_rows else []), MARKS)

    final = StructType([f for f in keyed.schema if f.name not in ("_id", "_tie", "_part")] + [
        StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
        StructField("n_spans", LongType()), StructField("kept", StringType() if as_text else BinaryType())])

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        rows = table.drop_columns(["_id", "_tie", "_part"])
        if not table.num_rows:
            return added(rows, [[]] * len(RESULTS))
        part = Part(table, length)
        (doc, _), (low, _), (high, _) = (_joined(marks.column(n), k) for n, k in (
            ("doc", "<i4"), ("starts", "<i8"), ("ends", "<i8")))
        edge = np.zeros(len(part.data) + 1, np.int64)
        np.add.at(edge, part.bounds[doc] + low, 1)
        np.add.at(edge, part.bounds[doc] + high, -1)
        gone = np.cumsum(edge[:-1]) > 0
        found = []
        for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist()):
            lost = gone[a:b]
            spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
            left = part.data[a:b][~lost].tobytes()
            found.append((b - a, int(lost.sum()), spans, left.decode(errors="ignore") if as_text else left))
        number = np.empty(len(part.order), np.int64)
        number[part.order] = part.number
        results = list(zip(*[found[i] for i in number.tolist()]))
        return added(rows, results)

    def added(rows: pa.Table, results: list) -> pa.Table:
        for name, values in zip(RESULTS, results):
            rows = rows.append_column(name, pa.array(list(values), pa.int64() if name != "kept" else pa.string() if as_text else pa.binary()))
        return rows

    offered = keyed.groupBy("_part").applyInArrow(offer, _schema(HASHES))
    shared = offered.groupBy("bucket").applyInArrow(meet, _schema(SHARED))
    sent = keyed.groupBy("_part").cogroup(shared.groupBy("part")).applyInArrow(send, _schema(RUNS))
    marks = sent.groupBy("bucket").applyInArrow(sort, _schema(MARKS))
    return keyed.groupBy("_part").cogroup(marks.groupBy("part")).applyInArrow(cut, final)
