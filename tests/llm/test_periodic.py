"""Periodic runs agree with comparing every word with the one a period further, for every period."""

import random

from shoplytics.llm import periodic


def brute(words, least=12):
    n, out = len(words), []
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            part = words[start:start + length]
            if i > start and length >= max(least, 2 * q) and all(part[:-r] != part[r:] for r in range(1, q)):
                out.append((start, length, q))
            i += i == start
    return sorted(out)


def made_up(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(70))]
    first, period = rng.randrange(len(words) + 1), rng.randrange(1, 14)
    if rng.random() < 0.5 and len(words) - first > period:
        words[first:] = (words[first:first + period] * 70)[:len(words) - first]
    return words


def test_runs_match_every_period():
    rng = random.Random(6)
    for _ in range(1500):
        words = made_up(rng)
        assert periodic.periodic_runs(words) == brute(words)
        assert periodic.periodic_runs(words, 4) == brute(words, 4)
        assert periodic.runs_of([b"%d" % w for w in words]) == brute(words)


def test_long_texts_of_one_run():
    assert periodic.periodic_runs([0] * 30_000) == [(0, 30_000, 1)]
    half = list(range(20_000))
    assert periodic.periodic_runs(half + half) == [(0, 40_000, 20_000)]


def test_rows_and_collapsed_texts(spark):
    # Made-up texts: runs within and at the ends, odd white space, nulls and repeated rows.
    rows = [(1, "a b\tc " + "no  yes\x0b" * 9 + "end", 1), (2, None, 2), (3, "", 3), (4, "x " * 11, 4), (5, "x\n" * 12, 5),
            (5, "x\n" * 12, 5), (None, "é\xa0é " * 12, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = periodic.find_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    found = {(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in got.collect()}
    assert found == {(1, ((3, 18, 2),), "a b c no yes end"), (2, (), ""), (3, (), ""), (4, (), " ".join("x" * 11)),
                     (5, ((0, 12, 1),), "x"), (None, ((0, 12, 1),), "é\xa0é")}
    assert got.count() == len(rows) and periodic.find_runs(docs.limit(0)).count() == 0
