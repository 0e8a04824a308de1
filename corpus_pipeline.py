"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and all documents that the stage before it kept. `run` writes
every stage's result and reads it back for the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import jobs, mixing, packing, repeats, simhash, toxicity
from shoplytics.session import stored
from shoplytics.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, source and text, with the other columns aside in one, so that no stage replaces them."""
    aside = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_own")
    return docs.select(aside, "doc_id", "text", *[c for c in ("source",) if c in docs.columns])


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs`, with the text of `rows`."""
    own = F.col("_own")
    return rows.select(*[F.col("text") if c == "text" else own.getField(c).alias(c) for c in docs.columns])


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic, judged by what `labels` marks."""
    scores = toxicity.toxicity_scores(_packed(docs), read_table(spark, folder, "labels"), keep=["_own", "text"])
    return _unpacked(scores.where(F.col("score") < jobs.LIKELY), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near copies: that with the least doc_id, or any such row if several have it.

    A row without doc_id stays only if its whole group has none.
    """
    # Written first, so that a row keeps its number wherever it is read.
    rows = stored(_packed(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_copies(rows.select(F.col("_row").alias("doc_id"), "text"), words=3, max_bits=2)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = rows.select("doc_id", "_row").join(groups.hint("merge"), "_row").groupBy("component_id").agg(
        F.min(order).alias("first")).select("first._row")
    return _unpacked(rows.join(first.hint("merge"), "_row", "left_semi"), docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less every string of 100 bytes that occurs earlier; n_chars follows the text."""
    left = repeats.remove_repeats(_packed(docs), as_text=True).withColumn("text", F.col("kept"))
    found = _unpacked(left, docs)
    sized = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return found if sized is None else found.withColumn("n_chars", sized)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    plan = mixing.mixture(docs, jobs.SOURCE_WEIGHTS)
    taken = mixing.with_copies(_packed(docs), plan).where("copies > 0")
    return _unpacked(taken.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated strings", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
