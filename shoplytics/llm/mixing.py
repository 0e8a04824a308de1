"""Mixing sources to target weights without repeating any source too often.

Water-filling sets the targets: every source gets its weight's share of the budget, a source whose
share exceeds its cap is clamped there, and the rest is shared among the others until none is above.
A source is then taken as often as its target holds it whole, and the fraction left over is a seeded
sample of its documents.

The sample takes documents in the order of a hash until their sizes reach the fraction. The place
where that happens is found from sums over hash ranges, twice, so no source is ever sorted or
gathered, and a source of any size misses its target by less than one document as a rule.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.sampling import with_position
from shoplytics.session import stored

WORDS = r"[^ \t-\r]+"
#: Hash ranges summed at each of the two steps.
CELLS = 4096


def word_count(text: str = "text") -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """`sources` with a weight each: `weights` in turn, by the source's code points, null last."""
    placed = with_position(sources, [F.col("source").asc_nulls_last()], "place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    return placed.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double")).drop("place")


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """`sources` (source_size, weight) with `target`: shares of `budget` * all sizes under the caps.

    Only the level, the target per unit of weight, passes through the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    for step in count():
        full = (cap <= F.lit(level) * F.col("weight")) if step else F.lit(False)
        total, clamped, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not total or not weight:
            break
        higher = (budget * total - (clamped or 0.0)) / weight
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def _cell(key: Column, seed: int, step: int) -> Column:
    """The key's hash range at each step; the second step divides the ranges of the first."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 52 - 12 * step).bitwiseAND(F.lit(CELLS - 1))


def _threshold(sized: DataFrame, plan: DataFrame, seed: int, step: int) -> DataFrame:
    """`plan` with `cut<step>`, the first hash range that no longer fits, and `room` left before it."""
    within = sized.join(plan, sized.source.eqNullSafe(plan.source)).select(
        plan.source, *[c for c in plan.columns if c != "source"], "doc_id", "size")
    if step:
        within = within.where(_cell(F.col("doc_id"), seed, 0) == F.col("cut0"))
    cells = within.groupBy(*plan.columns, _cell(F.col("doc_id"), seed, step).alias("cell")).agg(
        F.sum("size").alias("held"))
    # At most CELLS rows for each source.
    so_far = F.sum("held").over(Window.partitionBy("source").orderBy("cell"))
    fits = F.col("so_far") <= F.col("room")
    cuts = cells.withColumn("so_far", so_far).groupBy("source").agg(
        F.coalesce(F.min(F.when(~fits, F.col("cell"))), F.lit(CELLS)).alias(f"cut{step}"),
        F.coalesce(F.max(F.when(fits, F.col("so_far"))), F.lit(0)).alias("used"),
        F.min_by("held", F.when(~fits, F.col("cell"))).alias("next"))
    joined = plan.join(cuts.withColumnRenamed("source", "of"), plan.source.eqNullSafe(F.col("of")), "left")
    room = F.col("room") - F.coalesce("used", F.lit(0))
    return joined.select(
        "source", *[c for c in plan.columns if c not in ("source", "room")],
        F.coalesce(f"cut{step}", F.lit(CELLS)).alias(f"cut{step}"), room.alias("room"),
        # The range at the edge goes in if that brings the source nearer to its target.
        *([(F.coalesce("next", F.lit(0)) < 2 * room).alias("edge")] if step else []))


def mixture(docs: DataFrame, weights: list[float], budget: float = 1.5, max_epochs: float = 2.0,
            seed: int = 17) -> DataFrame:
    """How to take every source: source, source_size, weight, target, whole, cut0, cut1, edge.

    `docs` has doc_id, text and source. Sources are weighed by `cycled_weights` and share `budget`
    times the words of all documents; none is taken more than `max_epochs` times. An empty table has
    no sources. Reruns give the same mixture.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(cycled_weights(totals, weights), "sources")
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    plan = fill_targets(sources, budget, max_epochs).withColumn("whole", F.floor(ratio + 1e-9))
    plan = plan.withColumn(
        "room", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    for step in (0, 1):
        plan = stored(_threshold(sized, plan, seed, step), "mixture")
    return plan.drop("room")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """`docs` with source_size and target of the source and `copies`, how often the mix takes the row.

    Documents with equal doc_id are taken alike. No row is lost, whatever the source.
    """
    own = docs.drop("source_size", "target", "copies")
    first, second = _cell(own["doc_id"], seed, 0), _cell(own["doc_id"], seed, 1)
    part = (first < plan["cut0"]) | ((first == plan["cut0"]) & (
        (second < plan["cut1"]) | ((second == plan["cut1"]) & plan["edge"])))
    return own.join(plan, own["source"].eqNullSafe(plan["source"])).select(
        own["*"], plan["source_size"], plan["target"],
        (plan["whole"] + part.cast("long")).alias("copies"))
