"""Judging text quality with naive Bayes features and a linear support vector machine.

Features say which byte 4-grams a text holds, hashed to a fixed number of slots. Counts over all
labelled texts give every slot its class log-count ratio, which scales the slot's indicator; a linear
hinge-loss model is then fitted to the scaled features by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from shoplytics.llm.labelled import calibrated, gather, score_texts
from shoplytics.llm.texts import mix

SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
GRAM = 4
#: Labelled texts that the linear model is fitted to at most; the counts cover all of them.
FITTED_TEXTS = 6000


def present(data: np.ndarray) -> np.ndarray:
    """The slots of a text's byte 4-grams, each once and in order; none for shorter texts."""
    if len(data) < GRAM:
        return np.empty(0, np.int64)
    n = len(data) - GRAM + 1
    code = np.zeros(n, np.uint64)
    for i in range(GRAM):
        code = code << np.uint64(8) | data[i:i + n]
    seen = np.zeros(SLOTS, bool)
    seen[(mix(code) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = True
    return np.flatnonzero(seen)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """log of how much more of all label-1 slots each slot makes up than of the label-0 ones."""
    shares = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0,
              rounds: int = 20, seed: int = 3) -> np.ndarray:
    """Weights of a linear model with squared hinge loss, by dual coordinate descent.

    A row has the values `scale` at its slots, brought to length 1, and a constant in the last slot.
    Both classes get the same total cost. The result applies to rows of plain `scale` values.
    """
    weights = np.zeros(SLOTS + 1)
    values = [scale[r] / (np.linalg.norm(scale[r]) or 1.0) for r in rows]
    signs = np.where(labels > 0, 1.0, -1.0)
    costs = cost * len(labels) / (2 * np.maximum(1, np.where(labels > 0, labels.sum(), (1 - labels).sum())))
    damp = 1 / (2 * costs)
    length = np.array([v @ v for v in values]) + 1 + damp
    alpha, order = np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1 + damp[i] * alpha[i]
            new = max(0.0, alpha[i] - slope / length[i])
            step, alpha[i] = new - alpha[i], new
            if step:
                weights[rows[i]] += step * signs[i] * values[i]
                weights[-1] += step * signs[i]
                moved = max(moved, abs(step))
        if moved < 1e-4:
            break
    return weights


def margins(rows: list[np.ndarray], weights: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.array([weights[r] @ scale[r] / (np.linalg.norm(scale[r]) or 1.0) + weights[-1] for r in rows])


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality",
                   fitted_texts: int = FITTED_TEXTS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every row of `docs` (doc_id, text) and score, how likely label 1 is.

    `labels` (doc_id and the column `label`, 0 or 1) holds the rows to learn from. Log-count ratios come
    from all of them; the linear model is fitted to about `fitted_texts`, half of each label, of which
    a fifth is kept back to turn margins into probabilities. Null and empty texts are scored like others;
    with labels of one kind only, all texts get that kind's score, and without labels 0.5.
    """
    counts, sample = gather(docs, labels, label, present, SLOTS, fitted_texts // 2)
    scale = log_count_ratios(counts)
    chosen = sample.toPandas().sort_values(["doc_id", "codes"])
    rows = [np.frombuffer(s, "<u4").astype(np.int64) for s in chosen["codes"]]
    own = chosen["label"].to_numpy(np.int64)
    weights, slope, offset = np.zeros(SLOTS + 1), 0.0, 0.0
    if len(set(own)) == 2:
        aside = np.arange(len(rows)) % 5 == 0
        if len(set(own[aside])) < 2 or len(set(own[~aside])) < 2:
            aside = np.zeros(len(rows), bool)
        weights = fit_hinge([r for r, out in zip(rows, aside) if not out], own[~aside], scale)
        seen = aside if aside.any() else ~aside
        slope, offset = calibrated(margins([r for r, x in zip(rows, seen) if x], weights, scale), own[seen])
    elif len(own):
        offset = 6.0 if own[0] else -6.0
    # Two arrays of SLOTS numbers, whatever the corpus holds.
    sent = docs.sparkSession.sparkContext.broadcast((weights, scale))
    return score_texts(docs, lambda texts: margins([present(t) for t in texts], *sent.value), slope, offset, list(keep))
