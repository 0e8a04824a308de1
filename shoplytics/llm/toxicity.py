"""Judging toxicity with a Kneser-Ney word model for each class.

Toxic and ordinary texts each have a model of the words they use. Rare words fall back on a model that
both classes share, counted by Kneser-Ney's rule: not how often a word occurs but in how many texts. The
discounts are set so that both classes leave the same mass to it; a word too rare to tell then weighs
nothing. Toxic texts are mostly ordinary too, so they are modelled as ordinary words with a small share
from the toxic model. A text's margin is its toxic log-likelihood less its ordinary one, per word.

The counts are a table that grows with the labelled texts. Only words that weigh something are sent to
score texts, a bounded number at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.labelled import calibrated
from shoplytics.llm.texts import text_slices, utf8, word_hashes
from shoplytics.session import stored

#: Share of a toxic text's words that the toxic model explains.
TOXIC_SHARE = 0.01
#: What is taken off the counts of the class that has less mass to spare.
DISCOUNT = 0.75
MOST_DISCOUNT = 1 << 12
#: Texts of each label that turn margins into probabilities.
CALIBRATED_TEXTS = 1000
#: Words counted in a task before they are merged, and words sent at once.
MERGED_WORDS = 2_000_000
SENT_WORDS = 4_000_000


def _merged(words: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """The distinct words in order, with their counts added up."""
    if not len(words):
        return [words, *counts]
    order = np.argsort(words)
    words = words[order]
    first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
    return [words[first], *[np.add.reduceat(c[order], first) for c in counts]]


def counted(hashes: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> list[np.ndarray]:
    """Distinct words, how often ordinary and toxic texts have them, and how many texts do.

    `text` is the number of each word's text, in ascending order, and `toxic` the label of every text.
    """
    order = np.argsort(hashes, kind="stable")
    words, text = hashes[order], text[order]
    new = np.ones(len(words), np.int64)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    own = toxic[text]
    return _merged(words, 1 - own, own, new)


def text_means(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The mean of each text's values, 0 without any. `ends` are the values before each text and after the last."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(np.diff(ends), 1)


@dataclass
class Model:
    """What the counts of single words are compared by: totals, discounts and the shared mass."""

    ordinary: int
    toxic: int
    texts: int
    words: int
    discounts: tuple[float, float] = (DISCOUNT, DISCOUNT)
    shared: float = 0.5

    def probabilities(self, ordinary, toxic, texts, most=np.maximum) -> tuple:
        """How likely each class has a word with these counts. Counts are arrays, or columns with their `most`."""
        common = self.shared * (texts + 0.5) / (self.texts + 0.5 * self.words + 0.5)
        return tuple(most(n - less, n * 0) / max(1, total) + common for n, less, total in zip(
            (ordinary, toxic), self.discounts, (self.ordinary, self.toxic)))

    def weight(self, ordinary, toxic, texts, log=np.log, most=np.maximum):
        """log of how much likelier toxic texts have a word than ordinary ones."""
        usual, worse = self.probabilities(ordinary, toxic, texts, most)
        return log(worse / usual * TOXIC_SHARE + (1 - TOXIC_SHARE))

    def set_discounts(self, tallies: dict[int, list[tuple[int, int]]]) -> None:
        """Make both classes leave the same mass; `tallies` has (count, words with it) of each class."""
        totals = self.ordinary, self.toxic

        def left(own: int, discount: float) -> float:
            return sum(min(n, discount) * words for n, words in tallies[own]) / max(1, totals[own])

        own = int(left(1, DISCOUNT) > left(0, DISCOUNT))
        self.shared = left(own, DISCOUNT) or 0.5
        low, high = 0.0, float(MOST_DISCOUNT)
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if left(1 - own, middle) < self.shared else (low, middle)
        self.discounts = (DISCOUNT, high) if own == 0 else (high, DISCOUNT)


def count_words(docs: DataFrame, known: DataFrame) -> DataFrame:
    """word, ordinary, toxic and texts: the counts of all words of labelled texts. `known` has of and label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[np.ndarray]] = []
        for batch in text_slices(batches):
            data, bounds = utf8(batch.column("text"))
            hashes, ends = word_hashes(data, bounds)
            toxic = batch.column("label").to_numpy().astype(np.int64)
            found.append(counted(hashes, np.repeat(np.arange(len(toxic)), np.diff(ends)), toxic))
            if sum(len(f[0]) for f in found) > MERGED_WORDS:
                found = [_merged(*map(np.concatenate, zip(*found)))]
                if len(found[0][0]) > MERGED_WORDS // 2:
                    yield rows(found.pop())
        if found:
            yield rows(_merged(*map(np.concatenate, zip(*found))))

    def rows(columns: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns],
                                          ["word", "ordinary", "toxic", "texts"])

    # Labels grow with the corpus, so they are never sent whole to every machine.
    texts = docs.select("doc_id", "text").join(known.hint("merge"), F.col("doc_id") == F.col("of"))
    return texts.select("text", "label").mapInArrow(count, "word long, ordinary long, toxic long, texts long").groupBy(
        "word").agg(*[F.sum(c).alias(c) for c in ("ordinary", "toxic", "texts")])


def fit(counts: DataFrame) -> Model:
    model = Model(*[n or 0 for n in counts.agg(F.sum("ordinary"), F.sum("toxic"), F.sum("texts"), F.count("*")).first()])
    tallies = {}
    for own, name in enumerate(("ordinary", "toxic")):
        tally = counts.where(F.col(name) > 0).groupBy(F.least(F.col(name), F.lit(MOST_DISCOUNT))).count()
        # At most MOST_DISCOUNT rows.
        tallies[own] = [tuple(r) for r in tally.collect()]
    model.set_discounts(tallies)
    return model


def _margins_left_out(docs: DataFrame, known: DataFrame, counts: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Labels and margins of about CALIBRATED_TEXTS texts of each label, judged as if not counted."""
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    lot = F.pmod(F.xxhash64("of"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("label") == 1, CALIBRATED_TEXTS / sizes.get(1, 1)).otherwise(CALIBRATED_TEXTS / sizes.get(0, 1))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, ends = word_hashes(*utf8(batch.column("text")))
            codes = [hashes[a:b].view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(codes, pa.list_(pa.int64()))], ["label", "codes"])

    # The sample is bounded, so it may go to every machine.
    chosen = docs.select("doc_id", "text").join(F.broadcast(known.where(lot < share)), F.col("doc_id") == F.col("of"))
    sample = stored(chosen.select("text", "label").mapInArrow(code, "label int, codes array<long>"), "judged-sample")
    # Fetched as Arrow columns: as Python objects the numbers would take many times their size on the driver.
    used = counts.join(sample.select(F.explode("codes").alias("word")).distinct(), "word").toArrow().sort_by("word")
    table = {c: used[c].to_numpy() for c in used.column_names}
    judged = sample.toArrow()
    found = []
    for label, codes in zip(judged["label"].to_pylist(), judged["codes"]):
        codes = codes.values.to_numpy()
        words, times = np.unique(codes, return_counts=True)
        at = np.searchsorted(table["word"], words)
        own = [table["ordinary"][at] - times * (label == 0), table["toxic"][at] - times * (label == 1), table["texts"][at] - 1]
        found.append((float((model.weight(*own) * times).sum() / len(codes)) if len(codes) else 0.0, label))
    # In an order that does not depend on how Spark dealt the rows.
    found.sort()
    return np.array([label for _, label in found], np.int64), np.array([margin for margin, _ in found])


def _scored(docs: DataFrame, weights: DataFrame, slope: float, offset: float, keep: list[str]) -> DataFrame:
    """The columns `keep` and score, from the words' `weights` (word, part, weight).

    If there are several parts, rows carry the margin so far from one to the next.
    """
    context = docs.sparkSession.sparkContext
    parts = [r[0] for r in weights.select("part").distinct().orderBy("part").collect()] or [0]
    rows = docs.select(*keep, F.col("text").alias("_text"), F.lit(0.0).alias("_margin"))
    for part in parts:
        # At most about SENT_WORDS words.
        held = weights.where(F.col("part") == part).select("word", F.col("weight").cast("float")).toArrow().sort_by("word")
        sent = context.broadcast((held["word"].to_numpy(), held["weight"].to_numpy()))
        del held

        def judge(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            words, weight = sent.value
            for batch in text_slices(batches, "_text"):
                hashes, ends = word_hashes(*utf8(batch.column("_text")))
                margins = batch.column("_margin").to_numpy()
                if len(words) and len(hashes):
                    codes = hashes.view(np.int64)
                    at = np.minimum(np.searchsorted(words, codes), len(words) - 1)
                    margins = margins + text_means(np.where(words[at] == codes, weight[at], np.float32(0)), ends)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(margins)], batch.schema.names)

        rows = rows.mapInArrow(judge, rows.schema)
        if part != parts[-1]:
            # Written, so that a machine holds one part at a time.
            rows = stored(rows, "partly-scored")
    return rows.select(*keep, (1 / (1 + F.exp(-(F.col("_margin") * slope + offset)))).alias("score"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                    keep: Sequence[str] = ("doc_id",), sent_words: int = SENT_WORDS) -> DataFrame:
    """The columns `keep` of every row of `docs` (doc_id, text) and score, how likely label 1 is.

    `labels` (doc_id and the column `label`, 0 or 1) holds the rows to learn from; the models count all
    of their texts. Margins become probabilities by a curve fitted to about 1,000 texts of each label,
    each judged as if it had not been counted. Null and empty texts are scored like others; with labels
    of one kind only, all texts get that kind's score, and without labels 0.5. A column named score is
    replaced.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("of"), F.col(label).cast("int").alias("label"))
    counts = stored(count_words(docs, known), "word-counts")
    model = fit(counts)
    own, margins = _margins_left_out(docs, known, counts, model)
    slope, offset = 0.0, 0.0
    if len(set(own)) == 2:
        slope, offset = calibrated(margins, own)
    elif len(own):
        offset = 6.0 if own[0] else -6.0

    def most(a: Column, b: Column) -> Column:
        return F.greatest(a, b.cast("double"))

    weighs = (F.col("ordinary") > model.discounts[0]) | (F.col("toxic") > model.discounts[1])
    weight = model.weight(F.col("ordinary"), F.col("toxic"), F.col("texts"), F.log, most)
    parts = -(-counts.where(weighs).count() // sent_words) or 1
    weights = counts.where(weighs).select("word", F.pmod(F.xxhash64("word"), F.lit(parts)).alias("part"), weight.alias("weight"))
    return _scored(docs, weights, slope, offset, [c for c in keep if c != "score"])
