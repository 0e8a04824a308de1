"""The corpus operators applied to the tables of a folder; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import mixing, packing, quality, repeats, simhash, tokencounts, topk, toxicity, urls, warc
from shoplytics.llm.labelled import fold
from shoplytics.sources.tables import read_table

SOURCE_WEIGHTS = [3, 1, 2]
#: Score from which a document counts as label 1.
LIKELY = 0.3
#: host, path and verdict of the URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


#: Tokens that a training sequence holds at most.
SEQUENCE_TOKENS = 2048


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, storing repeated payloads once, and list the records read back."""
    return warc.archive_pages(read_table(spark, folder, "pages"), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and checksum every piece."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
        "padded_length")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, none more than twice."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    plan = mixing.mixture(docs, SOURCE_WEIGHTS)
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.with_copies(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints over three-word shingles differ in at most two bits."""
    found = simhash.near_copies(read_table(spark, folder, "documents"), words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the largest inner products."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", topk.quantized("embedding").alias("vector"))
    return topk.nearest(vectors, F.col("vec_id") % 100 == 0, k=10)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents; a fifth of the labels is held out for testing."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 5) == 0
    found = quality.quality_scores(docs, read_table(spark, folder, "labels").where(~held_out))
    return _judged(found, held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of all documents; a quarter of the labels is held out for testing."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 4) == 2
    found = toxicity.toxicity_scores(docs, read_table(spark, folder, "labels").where(~held_out))
    return _judged(found, held_out)


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 100 bytes that occurs earlier and checksum what is left."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a training sequence."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return tokencounts.count_tokens(docs, tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))
