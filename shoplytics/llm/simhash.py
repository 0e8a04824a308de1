"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Equal fingerprints are one point. Points are split by their Hamming distance to vantage points, near
ones to one side and far ones to the other, until a shard is small; the vantage points and the
distances to split at come from a bounded sample, which affects only how even the shards are. A
point also visits every shard whose region comes within the link distance of it, so every close pair
meets in some shard. Shards above a stated size are split again by Spark before any task holds one. A
shard splits its own points further in the same way and compares only within
the parts that the triangle inequality leaves. It returns links that join what it found close, never
all pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.components import components
from shoplytics.llm.texts import text_slices
from shoplytics.session import stored

#: Points of a shard on average, of a part compared in full, and of the sample for each shard.
SHARD_POINTS = 8192
LEAF_POINTS = 256
SAMPLED_FOR_SHARD = 32
#: Splits that a sample on the driver decides, so at most 4,096 shards.
MAX_DEPTH = 12
#: Points, visiting ones included, that a task compares; larger shards are split further as tables.
SHARD_LIMIT = 1 << 20


def simhash(text: str, words: int = 3) -> int:
    """The 64-bit fingerprint of a text: the bits set in over half of its shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Shingles are `words`
    words joined by spaces, repeats included; a shorter text is one shingle and an empty one is 0.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(sizes) - 1
    starts = (ends - sizes + 1)[:max(1, len(parts) - words + 1)].tolist()
    stops = ends[min(words, len(parts)) - 1:].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(line[a:b], 42) for a, b in zip(starts, stops)], ">u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        some = hashes[first:first + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and fingerprint, the SimHash as a signed 64-bit number, of every row of `docs`."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([simhash(t or "", words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(
        hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def distance(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ other)


class Tree:
    """The top of a vantage-point tree: node i splits at `edges[i]` from `pivots[i]`; children 2i, 2i+1."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.pivots = np.zeros(1 << depth, np.uint64)
        self.edges = np.zeros(1 << depth, np.int64)
        parts = {1: sample}
        for node in range(1, 1 << depth):
            part = parts.pop(node)
            if len(part):
                self.pivots[node] = part[0]
                near = distance(part, part[0])
                self.edges[node] = np.median(near)
                parts[2 * node], parts[2 * node + 1] = part[near <= self.edges[node]], part[near > self.edges[node]]
            else:
                parts[2 * node] = parts[2 * node + 1] = part

    def visits(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index, shard and whether it lives there, for every point and shard within `reach` of it."""
        which, node = np.arange(len(points)), np.ones(len(points), np.int64)
        home = np.ones(len(points), bool)
        for _ in range(self.depth):
            away = distance(points[which], self.pivots[node]).astype(np.int64) - self.edges[node]
            near, far = away - reach <= 0, away + reach > 0
            home = np.concatenate([home[near] & (away[near] <= 0), home[far] & (away[far] > 0)])
            node = np.concatenate([2 * node[near], 2 * node[far] + 1])
            which = np.concatenate([which[near], which[far]])
        return which, node, home


def _split(own: np.ndarray, guests: np.ndarray, points: np.ndarray, reach: int) -> list | None:
    """Two parts by distance to a vantage point, with who may be close from the other side as guests."""
    pivot = points[own[len(own) // 2]]
    near = distance(points[own], pivot).astype(np.int64)
    edge = min(int(np.median(near)), int(near.max()) - 1)
    inner = near <= edge
    if min(inner.sum(), (~inner).sum()) < len(own) // 32 and len(own) <= 32 * LEAF_POINTS:
        return None
    met = distance(points[guests], pivot).astype(np.int64)
    return [(own[inner], np.concatenate([guests[met - reach <= edge], own[~inner & (near - reach <= edge)]])),
            (own[~inner], np.concatenate([guests[met + reach > edge], own[inner & (near + reach > edge)]]))]


def _least_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the least that the links (a, b) reach."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def close_links(points: np.ndarray, home: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what a chain of close pairs joins in a shard of distinct `points`.

    Pairs count if one of the two lives in the shard (`home`). Each part that is compared in full
    links its points to the least one they are joined to. Within two bits a point has at most 2,080
    others, so the pairs of a part grow with its points, however alike they are.
    """
    left, right = [], []
    todo = [(np.flatnonzero(home), np.flatnonzero(~home))]
    while todo:
        own, guests = todo.pop()
        parts = _split(own, guests, points, reach) if len(own) > LEAF_POINTS else None
        if parts:
            todo += parts
            continue
        everyone = np.concatenate([own, guests])
        near = points[everyone]
        pairs = []
        block = max(1, (1 << 21) // max(1, len(everyone)))
        for first in range(0, len(own), block):
            a, b = np.nonzero(distance(near[first:min(first + block, len(own)), None], near[None, :]) <= reach)
            pairs.append(np.stack([a + first, b])[:, a + first != b])
        if pairs and (linked := np.concatenate(pairs, axis=1)).size:
            least = _least_reached(*linked, len(everyone))
            moved = np.flatnonzero(least != np.arange(len(everyone)))
            left.append(near[moved])
            right.append(near[least[moved]])
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _halved(visits: DataFrame, large: DataFrame, reach: int) -> DataFrame:
    """The points of the shards in `large` (shard, points, pivot), split at the median distance to the pivot."""
    away = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("pivot"))).cast("int")
    met = visits.drop("parent").join(large, "shard").withColumn("away", away)
    own = F.when(F.col("home"), F.col("away"))
    edges = met.groupBy("shard").agg(
        F.greatest(F.lit(0), F.least(F.percentile_approx(own, 0.5), F.max(own) - 1)).alias("edge"))
    inner = F.col("away") <= F.col("edge")
    near = F.when(F.col("away") - reach <= F.col("edge"), F.struct(
        (F.col("shard") * 2).alias("shard"), (F.col("home") & inner).alias("home")))
    far = F.when(F.col("away") + reach > F.col("edge"), F.struct(
        (F.col("shard") * 2 + 1).alias("shard"), (F.col("home") & ~inner).alias("home")))
    return met.join(edges, "shard").select(
        "fingerprint", F.col("points").alias("parent"), F.explode(F.array_compact(F.array(near, far))).alias("to")
    ).select("to.shard", "fingerprint", "to.home", "parent")


def _in_cells(visits: DataFrame, dense: DataFrame) -> DataFrame:
    """The points of the shards in `dense` (shard, points), dealt so that any two of a shard share a cell."""
    blocks = F.ceil(F.col("points") * 3 / SHARD_LIMIT)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return visits.join(dense.select("shard", blocks.alias("blocks")), "shard").select(
        "shard", F.explode(cells).alias("cell"), "fingerprint", "home")


def bounded_shards(visits: DataFrame, reach: int) -> DataFrame:
    """shard, cell, fingerprint and home of all `visits`, with at most about SHARD_LIMIT rows to a cell.

    Larger shards are halved until they fit, each round as a table, so no task ever holds one. Where
    the points lie so close that a half keeps over 7/8 of its shard, blocks of the shard's points
    meet two at a time instead.
    """
    done = []
    now = stored(visits.withColumn("parent", F.lit(None).cast("long")), "shards")
    while True:
        first = F.min(F.when(F.col("home"), F.struct(F.xxhash64("fingerprint").alias("lot"), "fingerprint")))
        sizes = stored(now.groupBy("shard").agg(
            F.count("*").alias("points"), F.first("parent").alias("parent"), first["fingerprint"].alias("pivot"),
        ).where("pivot IS NOT NULL"), "shard-sizes")
        stuck = F.coalesce(F.col("points") * 8 > F.col("parent") * 7, F.lit(False))
        large = sizes.where(F.col("points") > SHARD_LIMIT)
        fitting = sizes.where(F.col("points") <= SHARD_LIMIT).select("shard")
        n_large, n_stuck = large.agg(F.count("*"), F.count_if(stuck)).first()
        kept = now.join(fitting, "shard", "left_semi") if n_large or done else now
        done.append(kept.select("shard", F.lit(0).cast("long").alias("cell"), "fingerprint", "home"))
        if n_stuck:
            done.append(_in_cells(now, large.where(stuck)))
        if n_large == n_stuck:
            return reduce(DataFrame.union, done)
        now = stored(_halved(now, large.where(~stuck).select("shard", "points", "pivot"), reach), "shards")


def linked_points(points: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) between distinct values of `points` (fingerprint) at most `reach` bits apart.

    They join exactly the values that a chain of such pairs joins.
    """
    n = points.count()
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(1, n / SHARD_POINTS))))))
    tree = None
    if depth:
        lot = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30))
        share = min(1.0, (SAMPLED_FOR_SHARD << depth) / n)
        sample = points.where(lot < int(share * (1 << 30))).select("fingerprint").toPandas()
        tree = Tree(np.sort(sample["fingerprint"].to_numpy(np.int64).view(np.uint64)), depth)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            which, shard, home = (tree.visits(values, reach) if tree else
                                  (np.arange(len(values)), np.ones(len(values), np.int64), np.ones(len(values), bool)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(values[which].view(np.int64)), pa.array(home)],
                ["shard", "fingerprint", "home"])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = close_links(shard["fingerprint"].to_numpy(np.int64).view(np.uint64),
                           shard["home"].to_numpy(bool), reach)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    visits = points.select("fingerprint").mapInArrow(spread, "shard long, fingerprint long, home boolean")
    return bounded_shards(visits, reach).groupBy("shard", "cell").applyInPandas(link, "a long, b long")


def near_copies(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents are linked if their fingerprints differ in at most `max_bits` bits; component_id is the
    least doc_id that links reach, the document's own if it has none. Null and empty texts have
    fingerprint 0 and link like any others. Repeated rows are kept, and an empty table gives none.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    points = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "points")
    groups = components(linked_points(points, max_bits))
    placed = points.join(groups, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    placed = stored(placed, "placed")
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = placed.join(stored(least, "least-ids"), "component").select("fingerprint", "component_id")
    return marked.join(stored(ids, "component-ids"), "fingerprint").select("doc_id", "fingerprint", "component_id")
