"""Removing repeated strings agrees with looking every string up among all earlier ones."""

import numpy as np

from shoplytics.llm import repeats
from shoplytics.llm.suffixes import repeated_earlier


def brute(docs, length):
    """Kept bytes and number of removed stretches for (doc_id, text) in order of doc_id."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone[i:i + length] = True
            seen.add(string)
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), int((gone[1:] & ~gone[:-1]).sum() + gone[0]))
    return out


def made_up_docs(n, seed):
    """Texts of random words with shared passages, periodic stretches, copies and edited copies."""
    rng = np.random.default_rng(seed)
    def words(k):
        return " ".join("".join(rng.choice(list("abcdeé"), rng.integers(1, 8))) for _ in range(k))
    passages = [words(k) for k in (15, 30, 60, 120)]
    docs = []
    for i in range(n):
        text = words(rng.integers(1, 80)) + passages[rng.integers(4)][:rng.integers(1, 500)] + words(9)
        if i % 7 == 0:
            text += "ab" * int(rng.integers(1, 200))
        if i % 5 == 0 and docs:
            old = docs[rng.integers(len(docs))][1]
            at = rng.integers(len(old) + 1)
            text = old[:at] + ("x" if i % 2 else "") + old[at:]
        docs.append((int(i * 3 % n + i // n), text))
    return list(dict(docs).items())


def test_repeated_strings_of_a_block():
    rng = np.random.default_rng(5)
    data = np.concatenate([rng.integers(0, 2, 3000), np.tile([0, 1, 1], 200), rng.integers(0, 2, 40)]).astype(np.uint8)
    data = np.concatenate([data, data[500:1500], data[100:2600]])
    starts = rng.permutation(len(data) - 99)
    seen, want = set(), []
    for s in starts:
        want.append(data[s:s + 100].tobytes() in seen)
        seen.add(data[s:s + 100].tobytes())
    assert repeated_earlier(data, starts, 100).tolist() == want


def test_matches_lookup_of_every_string(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 9000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 20000)
    docs = made_up_docs(200, 4)
    want = brute(docs, 100)
    df = spark.createDataFrame([(i, t, f"s{i}") for i, t in docs], "doc_id long, text string, kept string")
    got = repeats.remove_repeats(df)
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in got.collect()} == want
    assert sum(len(t.encode()) for _, t in docs) == sum(r.n_removed + len(r.kept) for r in got.collect())


def test_odd_rows(spark):
    # Made-up text, long enough to repeat.
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(2, text), (2, text), (1, None), (3, ""), (4, "short"), (5, text + "!"), (None, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(df).collect())
    n = len(text)
    assert got == [(0, 5, 0, 0), (1, 0, 0, 0), (2, n, 0, 0), (2, n, 0, 0), (3, 0, 0, 0), (4, 5, 0, 0), (5, n + 1, n, 1)]
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_periodic_stretches_of_one_document(spark):
    # Made-up texts: each stretch occurs in one document only.
    stretches = ["der " * 60, "-" * 150, "x" * 101, "".join(map(chr, range(40, 109))) * 3, "no repeat at all " * 6]
    docs = [(i, f"{i} begins " + s + f" and ends {i}") for i, s in enumerate(stretches)]
    got = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in got} == brute(docs, 100)
    assert sum(r.n_removed > 0 for r in got) == 4
