"""Exact nearest vectors by inner product, with shards cut by position and a KD-tree in each.

Space is cut into regions at the medians of a bounded sample, and every region keeps the tight box
around all its vectors. The largest inner product that a box allows bounds everything in it. A query
visits its most promising region first, takes its kth score from there, and then visits only regions
whose boxes can still beat it. A region is dealt to shards of bounded size, however many vectors lie
at one place. Inside a shard a tree halves the vectors further, and the search goes down the best
boxes first and stops when none left can beat the kth score.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import stored

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
LEAF_VECTORS = 64
SEED_VECTORS = 2048
#: Cuts that lead to a region, so at most 4,096 regions, and the sampled vectors for each.
MAX_DEPTH = 12
SAMPLED_FOR_REGION = 16
#: Inner products below this are exact as doubles.
EXACT = 2.0 ** 52


def quantized(vector: str, scale: int = 1024) -> Column:
    """Components as floor(scale * x), x as double; null if any is null, NaN or infinite."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(parts, lambda x: F.floor(x * scale).cast("long")))


class Tree:
    """Vectors in the order of a KD-tree's leaves; node i covers `spans[i]`, its children are `below[i]`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.spans: list[tuple[int, int]] = []
        self.below: list[tuple[int, int] | None] = []
        low, high = [], []

        def grow(first: int, last: int) -> int:
            node, part = len(self.spans), vectors[self.order[first:last]]
            self.spans.append((first, last))
            self.below.append(None)
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            widest = int(np.argmax(high[node] - low[node])) if part.shape[1] else 0
            if last - first > LEAF_VECTORS and part.shape[1] and high[node][widest] > low[node][widest]:
                middle = (last - first) // 2
                split = np.argpartition(part[:, widest], middle)
                self.order[first:last] = self.order[first:last][split]
                self.below[node] = grow(first, first + middle), grow(first + middle, last)
            return node

        grow(0, len(ids))
        self.low, self.high = np.stack(low), np.stack(high)
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def best(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> list[tuple]:
        """Up to k (score, -id) of other rows than `own`, best first; rows scoring below `floor` may miss."""
        found: list[tuple] = []
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heappop(open_nodes)
            if -bound < floor:
                break
            if self.below[node]:
                for child in self.below[node]:
                    if bounds[child] >= floor:
                        heappush(open_nodes, (-bounds[child], child))
                continue
            first, last = self.spans[node]
            scores = self.vectors[first:last] @ query
            near = np.flatnonzero((scores >= floor) & (self.ids[first:last] != own))
            if len(near):
                found += zip(scores[near].tolist(), (-self.ids[first:last][near]).tolist())
                found = sorted(found, reverse=True)[:k]
                if len(found) == k:
                    floor = max(floor, found[-1][0])
        return found


def _numbers(vectors: pd.Series) -> np.ndarray:
    """Vectors as a matrix of doubles where every inner product is exact in them, else of integers."""
    whole = np.stack(vectors.to_numpy()).astype(np.int64)
    most = float(np.abs(whole.astype(np.float64)).max(initial=0))
    return whole.astype(np.float64) if most * most * whole.shape[1] < EXACT else whole


def search(shard: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[tuple]:
    """(row, query_id, vec_id, score) of the k best rows of `shard` for every query, itself left out."""
    tree, asked = Tree(shard["vec_id"].to_numpy(np.int64), _numbers(shard["vector"])), _numbers(queries["vector"])
    if asked.dtype != tree.vectors.dtype:
        asked, tree.vectors = asked.astype(np.int64), tree.vectors.astype(np.int64)
    # The most that the query's inner product can be in each box.
    bounds = np.maximum(asked, 0) @ tree.high.T + np.minimum(asked, 0) @ tree.low.T
    asking = zip(queries["row"].tolist(), queries["vec_id"].tolist(), asked, bounds, queries["floor"].tolist())
    for row, own, query, most, floor in asking:
        for score, other in tree.best(own, query, most, k, floor):
            yield row, own, -other, int(score)


def first_floors(queries: pd.DataFrame, sample: pd.DataFrame, k: int) -> np.ndarray:
    """A score that at least k rows reach for each query, from the sample; -inf if it has fewer."""
    asked, seeds = _numbers(queries["vector"]), _numbers(sample["vector"])
    if len(sample) <= k or asked.dtype.kind == "i" or seeds.dtype.kind == "i":
        return np.full(len(queries), -np.inf)
    scores = asked @ seeds.T
    scores[queries["vec_id"].to_numpy()[:, None] == sample["vec_id"].to_numpy()[None, :]] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


class Regions:
    """Cuts of space at the medians of a sample, each along the component in which its part is widest."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth if sample.shape[1] else 0
        self.axes, self.cuts = np.zeros(1 << self.depth, np.int64), np.zeros(1 << self.depth)
        parts = {1: sample}
        for node in range(1, 1 << self.depth):
            part = parts.pop(node)
            if len(part):
                self.axes[node] = np.argmax(part.max(axis=0) - part.min(axis=0))
                along = part[:, self.axes[node]]
                below = along[along < along.max()]
                self.cuts[node] = min(np.median(along), below.max()) if len(below) else along[0]
            above = part[:, self.axes[node]] > self.cuts[node]
            parts[2 * node], parts[2 * node + 1] = part[~above], part[above]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The region of each vector, numbered from 0."""
        node = np.ones(len(vectors), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (vectors[np.arange(len(vectors)), self.axes[node]] > self.cuts[node])
        return node - (1 << self.depth)


def in_regions(rows: DataFrame, regions: dict[int, Regions]) -> DataFrame:
    """`rows` with the region of each vector; vectors of a length without cuts lie in region 0."""

    def placed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for width, some in part.groupby("width"):
                yield some.assign(region=regions[width].of(np.stack(some["vector"].to_numpy())) if width in regions else 0)

    return rows.mapInPandas(placed, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", region long")


def region_boxes(rows: DataFrame, widths: list[int]) -> dict[int, pd.DataFrame]:
    """For each of `widths` the regions with the least and largest value of every component in them."""
    sides = rows.where(F.col("width").isin(widths)).select("width", "region", F.posexplode("vector")).groupBy(
        "width", "region", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high"))
    boxes = sides.groupBy("width", "region").agg(F.array_sort(F.collect_list(F.struct("pos", "low", "high"))).alias("sides"))
    # One row for each region.
    found = boxes.select("width", "region", "sides.low", "sides.high").toPandas()
    return dict(list(found.groupby("width")))


def visits(questions: DataFrame, boxes: dict[int, pd.DataFrame], best: bool) -> DataFrame:
    """`questions` once for each region to search: the most promising one, or all others that can reach `floor`."""

    def routed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for width, some in part.groupby("width"):
                if width not in boxes:
                    if best:
                        yield some.assign(region=0)
                    continue
                asked = _numbers(some["vector"])
                low, high = _numbers(boxes[width]["low"]), _numbers(boxes[width]["high"])
                most = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
                first = most.argmax(axis=1)
                if best:
                    which, to = np.arange(len(some)), first
                else:
                    exact = all(m.dtype.kind == "f" for m in (asked, low, high))
                    reached = most >= some["floor"].to_numpy()[:, None] if exact else np.ones(most.shape, bool)
                    reached[np.arange(len(some)), first] = False
                    which, to = np.nonzero(reached)
                numbers = boxes[width]["region"].to_numpy()
                for at in range(0, len(which), QUERY_BLOCK):
                    yield some.iloc[which[at:at + QUERY_BLOCK]].assign(region=numbers[to[at:at + QUERY_BLOCK]])

    return questions.mapInPandas(routed, "row long, vec_id long, vector array<long>, width int, floor double, region long")


def _answers(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """row, query_id, vec_id and score of the k best rows of every shard that a query visits.

    Vectors of a region go to shards of bounded size, its queries to blocks of bounded size; vectors
    that nobody visits stay where they are.
    """
    place = ["width", "region"]
    plan = rows.groupBy(*place).agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards")).join(
        asked.groupBy(*place).agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks")), place)
    zero = F.lit(0).cast("long")
    held = rows.join(plan, place).select(
        *place, "vec_id", "vector", F.pmod(F.xxhash64("row"), "shards").alias("shard"),
        F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("block"))
    sent = asked.join(plan, place).select(
        *place, "row", "vec_id", "vector", "floor", F.pmod(F.xxhash64("row", F.lit(5)), "blocks").alias("block"),
        F.explode(F.sequence(zero, F.col("shards") - 1)).alias("shard"))

    def answer(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = list(search(shard, queries, k)) if len(shard) and len(queries) else []
        return pd.DataFrame(found, columns=["row", "query_id", "vec_id", "score"]).astype("int64")

    keys = [*place, "shard", "block"]
    return held.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(
        answer, "row long, query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The k rows with the largest inner products for every row of `vectors` that `queries` selects.

    `vectors` has vec_id and vector (array of long); null vectors take no part, and vectors meet only
    those of their own length. A query's own row is no candidate, nor is another row with its vec_id.
    Returns query_id, rank from 1, vec_id and score, ties to the smaller vec_id; fewer rows if there are
    fewer candidates. A repeated query row is answered each time.
    """
    rows = stored(vectors.where("vector IS NOT NULL AND vec_id IS NOT NULL").select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "vector", F.size("vector").alias("width"),
        queries.alias("asked")), "vectors")
    n = rows.count()
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(1, n / SHARD_VECTORS))))))
    wanted = max(SEED_VECTORS, SAMPLED_FOR_REGION << depth)
    lot = F.pmod(F.xxhash64("row", F.lit(7)), F.lit(1 << 30))
    # About `wanted` rows, which follows from the constants above.
    sample = rows.where(lot < int(min(1.0, wanted / max(1, n)) * (1 << 30))).select("vec_id", "vector", "width").toPandas()
    sampled = dict(list(sample.groupby("width")))
    regions = {width: Regions(np.stack(some["vector"].to_numpy()), depth) for width, some in sampled.items()}
    seeds = {width: some[:SEED_VECTORS] for width, some in sampled.items()}
    if depth:
        rows = stored(in_regions(rows, regions), "vectors-in-regions")
    else:
        rows = rows.withColumn("region", F.lit(0).cast("long"))
    boxes = region_boxes(rows, list(regions)) if depth else {}

    def with_floor(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for width, some in part.groupby("width"):
                yield some.assign(floor=first_floors(some, seeds[width], k) if width in seeds else -np.inf)

    questions = rows.where("asked").select("row", "vec_id", "vector", "width").mapInPandas(
        with_floor, "row long, vec_id long, vector array<long>, width int, floor double")
    if not depth:
        return _ranked(_answers(rows, visits(questions, boxes, best=True), k), k).select("query_id", "rank", "vec_id", "score")
    questions = stored(questions, "questions")
    found = stored(_ranked(_answers(rows, visits(questions, boxes, best=True), k), k), "first-answers").drop("rank")
    reached = found.groupBy("row").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(
        (F.col("n") == k) & (F.abs("kth") < EXACT)).select("row", "kth")
    questions = questions.join(reached, "row", "left").withColumn("floor", F.greatest("floor", F.col("kth").cast("double")))
    others = stored(visits(questions.drop("kth"), boxes, best=False), "visits")
    return _ranked(found.union(_answers(rows, others, k)), k).select("query_id", "rank", "vec_id", "score")
