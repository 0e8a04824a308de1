"""Repeatable sampling and global positions that do not depend on how rows are partitioned.

* Hash sampling keeps a row when a hash of its values, its occurrence number among identical
  rows and a seed falls below the fraction. Identical rows are counted first, so a group of
  copies is numbered without sorting it; large groups are cut into chunks that spread over tasks.
* Global positions number rows in a total order without a single-partition window: rows are
  range-partitioned on the order key, numbered inside each range, and shifted by the sizes of
  the ranges before them (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import stored

OCCURRENCE_CHUNK = 10_000
HASH_BUCKETS = 1 << 30


def with_occurrence(df: DataFrame, cols: list[str] | None = None,
                    name: str = "occurrence", chunk: int = OCCURRENCE_CHUNK) -> DataFrame:
    """Every row with its 1-based occurrence number among rows identical on `cols`.

    The output holds the same multiset of rows. Groups of copies are counted with a partial
    aggregate, then expanded chunk by chunk so that a very large group is spread over tasks.
    """
    cols = list(cols or df.columns)
    copies = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
    chunks = copies.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk))))
    spread = chunks.repartition(*cols, "_chunk") if chunk > 0 else chunks
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk)
    return (spread.withColumn(name, F.explode(F.sequence(first, last)))
            .drop("_copies", "_chunk"))


def hash_fraction(cols: list[Column], seed: int) -> Column:
    """A value in [0, 1) determined by the columns and the seed alone."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(HASH_BUCKETS)) / F.lit(float(HASH_BUCKETS))


def hash_sample(df: DataFrame, fraction: float, seed: int,
                cols: list[str] | None = None) -> DataFrame:
    """Each row, repeats as separate rows, kept with probability `fraction`, repeatably."""
    cols = list(cols or df.columns)
    numbered = with_occurrence(df, cols, name="_occurrence")
    keep = hash_fraction([F.col(c) for c in cols] + [F.col("_occurrence")], seed) < fraction
    return numbered.where(keep).drop("_occurrence")


def hash_split(df: DataFrame, weights: list[float], seed: int,
               cols: list[str] | None = None) -> list[DataFrame]:
    """Splits rows by weight with hash sampling; the parts are disjoint and cover every row."""
    cols = list(cols or df.columns)
    total = float(sum(weights))
    numbered = with_occurrence(df, cols, name="_occurrence")
    u = hash_fraction([F.col(c) for c in cols] + [F.col("_occurrence")], seed)
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = 1.0 if i == len(weights) - 1 else lo + w / total
        parts.append(numbered.where((u >= lo) & (u < hi)).drop("_occurrence"))
        lo = hi
    return parts


def with_position(df: DataFrame, order_cols: list, name: str = "position") -> DataFrame:
    """Rows numbered from 1 in the total order of `order_cols` (ascending, nulls first).

    Rows tied on every order column must be interchangeable for the numbering to be fixed. The
    sorted rows are written once, so range sizes and rows always come from the same ranges.
    """
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    rows = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "positions")
    # The id holds the partition in its upper bits and the row within it in the lower 33.
    local = (rows.withColumn("_part", F.shiftright("_row", 33))
             .withColumn("_local", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = local.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    # One row per partition of the range exchange, so the table is bounded by the partition count.
    positioned = local.join(F.broadcast(offsets), "_part")
    return (positioned.withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_row", "_local", "_offset"))


def every_nth(df: DataFrame, n: int, order_cols: list, name: str = "position") -> DataFrame:
    """Rows at positions n, 2n, 3n, ... of the total order (1-based); n <= 0 keeps every row."""
    positioned = with_position(df, order_cols, name)
    if n <= 1:
        return positioned
    return positioned.where(F.col(name) % n == 0)
