"""Source mixing meets its targets, and packing is an exact round trip of all tokens."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.llm import mixing, packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def filled(sizes, weights, budget, cap):
    """Water-filling one clamp at a time."""
    free, left, out = set(sizes), budget, {}
    while free:
        total = sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / total > cap * sizes[s]}
        if not over:
            return out | {s: left * weights[s] / total for s in free}
        for s in over:
            out[s] = cap * sizes[s]
            left -= out[s]
            free.remove(s)
    return out


def test_mix_meets_targets(spark):
    # Made-up sources: a very large one, small ones, one without words, and null.
    rows = [(i, "w " * (i % 50 + 1), "big" if i % 3 else f"s{i % 7}", i) for i in range(6000)]
    rows += [(9001, None, "empty", 0), (9002, " \t", "empty", 0), (9003, "a\x0bb c d", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    plan = mixing.mixture(docs, [3, 1, 2])
    sized = docs.withColumn("size", mixing.word_count())
    got = mixing.with_copies(sized, plan).toPandas()
    assert len(got) == len(rows) and got["copies"].max() <= 2 and got["copies"].min() >= 0
    assert set(got[got["doc_id"] == 9003]["size"]) == {3}
    sizes = {s: int(part["size"].sum()) for s, part in got.assign(source=got["source"].fillna("~")).groupby("source")}
    weights = {s: [3, 1, 2][i % 3] for i, s in enumerate(sorted(sizes))}
    want = filled(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for source, part in got.assign(source=got["source"].fillna("~")).groupby("source"):
        assert part["target"].iloc[0] == pytest.approx(want[source])
        assert abs((part["size"] * part["copies"]).sum() - want[source]) <= 50
    again = mixing.with_copies(sized.repartition(5), mixing.mixture(docs.repartition(3), [3, 1, 2])).toPandas()
    assert (again.set_index("doc_id")["copies"].sort_index() == got.set_index("doc_id")["copies"].sort_index()).all()


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.with_copies(docs, mixing.mixture(docs, [1])).count() == 0


TEXTS = ["a   b", "  a\n\n b  ", "x<|endoftext|>  y", " \t\n", "a\x1c b!\x1c", " don't  we'll　 z", "", None,
         "same text", "same text", "long words " * 3000,
         "gap" + " " * 60_000 + "\n end"]


@pytest.mark.parametrize("part", [packing.PART_LETTERS, 5])
def test_encoder_agrees_with_the_tokenizer(part, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "PART_LETTERS", part)
    whole, parts = Tokenizer.from_file(TOKENIZER), packing.Encoder(TOKENIZER)
    for text in TEXTS:
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(parts(text or ""), "<u4").tolist() == want, text


def test_packing_keeps_every_token(spark):
    encoder = packing.Encoder(TOKENIZER)
    want = {i: np.frombuffer(encoder(t or ""), "<u4").tolist() + [1] for i, t in enumerate(TEXTS)}
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, part int")
    rows = packing.pack(docs.repartition(3), TOKENIZER, length=256).orderBy("sequence_id", "offset").collect()
    found, line = {}, 0
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(found.get(r.doc_id, [])) and r.doc_tokens == len(want[r.doc_id])
        found.setdefault(r.doc_id, []).extend(ids)
    assert found == want
    for r in rows:
        assert r.sequence_id * 256 + r.offset == line
        line += r.length
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_only_a_short_last_sequence_is_padded(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    assert {r.padded_length for r in packing.pack(docs, TOKENIZER, length=16).collect()} == {16, 4}
    assert {r.padded_length for r in packing.pack(docs.limit(19), TOKENIZER, length=16).collect()} == {16}
