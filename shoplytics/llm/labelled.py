"""What the text classifiers share: labelled training rows, and scores from margins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplytics.llm.texts import text_slices, utf8
from shoplytics.session import stored


def fold(key: str, folds: int) -> Column:
    """The part, 0 to folds - 1, that the checksum of the key's digits puts a row in."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def gather(docs: DataFrame, labels: DataFrame, label: str, codes_of: Callable[[np.ndarray], np.ndarray],
           n_codes: int, sampled: int) -> tuple[np.ndarray, DataFrame]:
    """How often each code occurs in the texts of each label, and a sample of those texts' codes.

    `labels` has doc_id and the column `label`; rows other than 0 and 1 and such without a document do
    not count. `codes_of` turns a text's bytes into codes below `n_codes`. All labelled texts are
    counted, in one pass that also writes about `sampled` texts of each label, chosen by a hash of
    doc_id, as rows of doc_id, label and codes (packed 32-bit numbers).
    """
    known = labels.where(F.col(label).isin(0, 1)).select(
        F.col("doc_id").alias("of"), F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    lot = F.pmod(F.xxhash64("of"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("label") == 1, sampled / sizes.get(1, 1)).otherwise(sampled / sizes.get(0, 1))
    known = known.withColumn("chosen", lot < share)
    # Labels grow with the corpus, so they are never sent whole to every machine.
    texts = docs.select("doc_id", "text").join(known.hint("merge"), F.col("doc_id") == F.col("of"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_codes), np.int64)
        for batch in text_slices(batches):
            data, bounds = utf8(batch.column("text"))
            kept = []
            for i, (own, chosen) in enumerate(zip(batch.column("label").to_pylist(), batch.column("chosen").to_pylist())):
                codes = codes_of(data[bounds[i]:bounds[i + 1]])
                np.add.at(counts[own], codes, 1)
                if chosen:
                    kept.append((batch.column("doc_id")[i].as_py(), own, -1, 0, codes.astype("<u4").tobytes()))
            if kept:
                yield rows(*zip(*kept))
        for own in (0, 1):
            for codes in np.array_split(np.flatnonzero(counts[own]), 16):
                n = len(codes)
                yield rows([None] * n, np.full(n, own), codes, counts[own][codes], [None] * n)

    def rows(*columns) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["doc_id", "label", "code", "n", "codes"])

    found = stored(texts.select("doc_id", "text", "label", "chosen").mapInArrow(
        count, "doc_id long, label int, code int, n long, codes binary"), "label-counts")
    # At most one row for each label and code.
    totals = found.where("code >= 0").groupBy("label", "code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, n_codes), np.int64)
    counts[totals["label"].to_numpy(np.int64), totals["code"].to_numpy(np.int64)] = totals["n"].to_numpy()
    return counts, found.where("code < 0").select("doc_id", "label", "codes")


def calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits labels to margins, the slope at least 0.

    Targets are drawn in a little from 0 and 1, so that perfectly parted classes give a finite slope.
    """
    ones = labels.sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    spread = margins.std() or 1.0
    x = np.stack([(margins - margins.mean()) / spread, np.ones(len(margins))], axis=1)
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (target - p) - 1e-6 * fit)
        fit += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    slope = max(0.0, fit[0]) / spread
    return float(slope), float(fit[1] - slope * margins.mean())


def score(margins: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + offset, -500, 500)))


def score_texts(docs: DataFrame, margins_of: Callable[[list[np.ndarray]], np.ndarray], slope: float,
                offset: float, keep: list[str]) -> DataFrame:
    """The columns `keep` of every row of `docs` and score, how likely label 1 is, from the text alone."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            data, bounds = utf8(batch.column("_text"))
            found = margins_of([data[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(score(found, slope, offset), pa.float64())], [*keep, "score"])

    keep = [c for c in keep if c != "score"]
    rows = docs.select(*keep, F.col("text").alias("_text"))
    return rows.mapInArrow(judge, StructType([*rows.schema.fields[:-1], StructField("score", DoubleType())]))
