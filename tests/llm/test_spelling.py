"""Spelling variants agree with comparing every two words."""

import random

import pytest

from shoplytics.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts, times=2):
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(c, key=lambda v: (-counts[v], v)) if c else None for w, c in close.items()}
    form = {w: f if f and counts[f] >= times * counts[w] else None for w, f in form.items()}
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(close[word]), counts.get(form[word])))
    return out


@pytest.mark.parametrize("sent", [spelling.SENT_BLOCKS, 5])
def test_variants_match_all_pairs(spark, sent, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (sent,))
    monkeypatch.setattr(spelling, "TASK_WORDS", 100)
    rng = random.Random(8)
    counts = {"".join(rng.choices("abéÿ", k=rng.randrange(1, 7))): rng.choice([1, 1, 2, 3, 5, 9, 40]) for _ in range(500)}
    counts |= {"a" * i: 3 ** i for i in range(7, 18)} | {"😀bcde": 4, "😀bcdf": 9, "": 2}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == brute(counts) and got.count() == len(counts)


def test_words_are_counted_in_whole_texts(spark):
    # Made-up texts: capitals with and without accents, signs between words, nulls and repeated rows.
    texts = ["Straße STRASSE straße", "École école", "naïve-naïve naïve1naïve", None, "", "same words", "same words"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    # Only A to Z are lower-cased.
    assert got == {"straße": 2, "strasse": 1, "École": 1, "école": 1, "naïve": 4, "words": 2}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
