"""Interaction tables, the shop vocabulary and user payment vectors with their export formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import interactions as ix
from shoplytics.operators import vectors as vec
from shoplytics.operators.shops import vocabulary
from shoplytics.operators.spread import spread
from shoplytics.plans.common import Inputs, run_dir
from shoplytics.sources.textio import write_lines


def user_shop_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Payment rows per user and shop, whatever their time."""
    return ix.interaction_counts(Inputs(spark, tables).pay)


def user_shop_map(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's map from shop to payment count."""
    return ix.interaction_map(Inputs(spark, tables).pay)


def visited_shops(spark: SparkSession, tables: str) -> DataFrame:
    """Which shops each user has ever paid at."""
    return ix.visited(Inputs(spark, tables).pay)


def pair_payment_counts(spark: SparkSession, tables: str) -> DataFrame:
    """For every user/shop pair seen in views, that user's payments at that shop (0 if none)."""
    inp = Inputs(spark, tables)
    return ix.pair_counts(inp.pay, inp.view.select("user_id", "shop_id").distinct())


def top_user_shop_pairs(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The k user/shop pairs with the most payments, in a total order."""
    return ix.top_pairs(Inputs(spark, tables).pay, k)


def shop_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Each known shop's slot in the user vectors."""
    return vocabulary(Inputs(spark, tables).shops)


def vectors_of(inp: Inputs) -> DataFrame:
    return vec.user_vectors(inp.pay, vocabulary(inp.shops))


def user_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Each paying user's sparse payment-count vector over the known shops."""
    return vectors_of(Inputs(spark, tables))


def _lines(vectors: DataFrame) -> DataFrame:
    line = vec.vector_line(F.col("user_id"), F.col("size"), F.col("indices"), F.col("values"))
    return spread(vectors).select("user_id", line.alias("line"))


def user_vector_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Dense `id:v0 v1 ...` lines, written as text and read back.

    Nearly every value is zero, so compressed files take a small part of the text's length.
    """
    path = write_lines(_lines(vectors_of(Inputs(spark, tables))),
                       run_dir(spark, "user_vector_export", out), compression="gzip")
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.select(F.substring_index("line", ":", 1).cast("long").alias("user_id"), "line")


def user_vector_roundtrip(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Vectors written as `id:v0 v1 ...` lines and parsed back into sparse vectors."""
    path = write_lines(_lines(vectors_of(Inputs(spark, tables))),
                       run_dir(spark, "user_vector_roundtrip", out), compression="gzip")
    uid, pieces = vec.parse_vector_line(F.col("value"))
    parsed = spark.read.text(path).select(uid.alias("user_id"), pieces.alias("pieces"))
    size, entries = vec.sparse_from_pieces(F.col("pieces"))
    read = parsed.select("user_id", size.alias("size"), entries.alias("entries"))
    return read.select("user_id", "size", F.col("entries.slot").alias("indices"), F.col("entries.value").alias("values"))


def wide_user_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One JSON document per paying user with a count for every known shop, zeros included.

    Every document repeats the whole shop list, so the files are compressed.
    """
    inp = Inputs(spark, tables)
    vocab = vocabulary(inp.shops)
    vectors = spread(vec.user_vectors(inp.pay, vocab))
    dense = vec.dense_counts(F.col("size"), F.col("indices"), F.col("values"))
    # One array as long as the shop list, which every exported document is too.
    keys = vocab.select(F.sort_array(F.collect_list(F.struct("slot", "shop_id")))["shop_id"]).scalar()
    docs = vectors.select("user_id", F.map_from_arrays(keys, dense).alias("counts"))
    path = run_dir(spark, "wide_user_export", out)
    docs.write.mode("error").json(path, compression="gzip")
    back = spark.read.schema("user_id bigint, counts map<string,bigint>").json(path)
    return back.select("user_id", F.transform_keys("counts", lambda k, v: k.cast("long")).alias("counts"))


def similar_shops(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """For each known shop, the k others that share most of its buyers."""
    return ix.similar_shops(Inputs(spark, tables).known_pay, k)
