"""Classifiers learn what marks a class from made-up texts and judge texts they have not seen."""

import re
from collections import Counter

import numpy as np
import pytest

from shoplytics.llm import toxicity
from shoplytics.llm.quality import quality_scores
from shoplytics.llm.texts import word_hashes
from shoplytics.llm.toxicity import toxicity_scores


def made_up(n, seed):
    """Texts of random words; every third holds marked ones and has label 1."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(list("aeilnorst"), 5)) for _ in range(rng.integers(20, 80))]
        if i % 3 == 0:
            words[::8] = ["grumblish"] * len(words[::8])
        rows.append((i, " ".join(words), int(i % 3 == 0), "x"))
    return rows


@pytest.mark.parametrize("scores", [quality_scores, toxicity_scores])
def test_unseen_texts_are_judged_right(spark, scores):
    rows = made_up(600, 2)
    docs = spark.createDataFrame([(*r[:2], r[3]) for r in rows] + [(None, None, "y"), (601, "", "y"), (601, "", "y")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 4] + [(1, None), (10_000, 1)], "doc_id long, mark int")
    got = scores(docs, labels, "mark", keep=["doc_id", "text"]).collect()
    found = {r.doc_id: r.score for r in got}
    unseen = [r for r in rows if r[0] % 4 == 0]
    assert len(got) == 603 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(found[r[0]] >= 0.5) == r[2] for r in unseen]) > 0.97
    assert {r.score for r in scores(docs, labels.limit(0), "mark").collect()} == {0.5}
    assert scores(docs.limit(0), labels, "mark").count() == 0


def test_word_models_match_a_direct_calculation(spark):
    # Made-up texts; probabilities follow from counting words by hand.
    texts = ["the cat sat on the mat", "the dog ran", "a cat", "Bad BAD dog, bad cat!", "bad dog"]
    toxic = [0, 0, 0, 1, 1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(list(enumerate(toxic)), "of long, label int")
    counts = toxicity.count_words(docs, known)
    model = toxicity.fit(counts)
    words = [re.findall("[a-z]+", t.lower()) for t in texts]
    seen = [Counter(w for ws, y in zip(words, toxic) if y == own for w in ws) for own in (0, 1)]
    within = Counter(w for ws in words for w in set(ws))
    for own, discount in enumerate(model.discounts):
        left = sum(min(n, discount) for n in seen[own].values()) / sum(seen[own].values())
        assert left == pytest.approx(model.shared) and discount >= toxicity.DISCOUNT

    def probability(own, word):
        common = (within[word] + 0.5) / (sum(within.values()) + 0.5 * len(within) + 0.5)
        return max(seen[own][word] - model.discounts[own], 0) / sum(seen[own].values()) + model.shared * common

    # What is left is for words that no text has.
    assert sum(probability(0, w) for w in within) + probability(0, "new") == pytest.approx(1)
    got = {r.word: model.probabilities(r.ordinary, r.toxic, r.texts) for r in counts.collect()}
    for word in within:
        data = np.frombuffer(word.encode(), np.uint8)
        code = int(word_hashes(data, np.array([0, len(data)]))[0].view(np.int64)[0])
        assert got[code] == pytest.approx((probability(0, word), probability(1, word)))


def test_words_sent_in_parts_give_the_same_scores(spark):
    rows = made_up(200, 3)
    docs = spark.createDataFrame([(*r[:2],) for r in rows] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    whole, parts = ({r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels, sent_words=n).collect()} for n in (10**6, 40))
    assert whole == pytest.approx(parts) and len(whole) == 201


def test_word_counts_reach_the_driver_as_columns(spark, monkeypatch):
    # Rows of Python objects would take many times the size of the numbers.
    rows = made_up(60, 3)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    monkeypatch.setattr(type(docs), "toPandas", None)
    assert toxicity_scores(docs, labels).count() == 60
