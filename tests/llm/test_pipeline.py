"""Stages of the corpus pipeline on repeated rows, rows without doc_id and columns named like their results."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, source string, n_chars int, score string, kept int, n_bytes string, target int, "
          "copies string, _row int, `a.b` string")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with made-up documents, of which some are toxic, and their labels; and one without rows."""
    rng, rows, labels = np.random.default_rng(5), [], []
    passage = " ".join(f"shared{i}" for i in range(60))
    for i in range(120):
        words = ["".join(rng.choice(list("aeilnorst"), 6)) for _ in range(60)]
        if i % 4 == 0:
            words[::9] = ["grumblish"] * len(words[::9])
        text = " ".join(words) + (" " + passage if i % 5 == 1 else "")
        labels.append((i, int(i % 4 == 0)))
        rows.append((i, text, f"s{i % 3}"))
    rows += [rows[1], rows[1], (500, rows[2][1], "s0"), (None, None, None), (None, "lost words", None), (501, "", "s1")]
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "own", 7, "own", 8, "own", 9, "own") for r in rows], SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    for name, some in (("all", lambda d: d), ("none", lambda d: d.limit(0))):
        some(docs).write.parquet(str(folder / name / "documents.parquet"))
        some(marks).write.parquet(str(folder / name / "labels.parquet"))
    return folder


def test_stages_keep_columns_and_act_on_texts(spark, corpus):
    docs = spark.read.parquet(str(corpus / "all/documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(corpus / "all"))
        assert kept.schema == docs.schema
        rows = kept.collect()
        assert {tuple(r)[4:] for r in rows} == {("own", 7, "own", 8, "own", 9, "own")}
        assert all(r.n_chars == len(r.text or "") for r in rows)
        seen[name] = rows
        docs = spark.createDataFrame(rows, docs.schema)
    # The labelled toxic texts go, and hardly any other.
    assert not any("grumblish" in (r.text or "") for r in seen["toxicity"]) and len(seen["toxicity"]) >= 90
    # Each of the repeated and copied texts stays once, and so do all rows without words as one.
    texts = [r.text for r in seen["near copies"]]
    assert len(texts) == len(set(texts)) and {r.doc_id for r in seen["near copies"]} >= {1, 2} and 500 not in {
        r.doc_id for r in seen["near copies"]}
    assert sum("shared30" in (r.text or "") for r in seen["repeated strings"]) == 1
    assert len(seen["repeated strings"]) == len(seen["near copies"])


def test_a_whole_run_and_one_without_documents(spark, corpus):
    pieces = corpus_pipeline.run(spark, str(corpus / "all")).orderBy("sequence_id", "offset").collect()
    ends = [(r.sequence_id * 2048 + r.offset, r.length) for r in pieces]
    assert ends[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(ends, ends[1:]))
    assert corpus_pipeline.run(spark, str(corpus / "none")).count() == 0


def test_one_row_of_every_group_of_near_copies_stays(spark):
    # Made-up texts: groups with a repeated row, a doc_id that another group has too, and no doc_id at all.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(300)) for name in ("ash", "birch", "cedar", "date"))
    rows = [(5, a, "x"), (3, a, "x"), (3, a, "x"), (None, a, "x"), (3, b, "y"), (2, b, "y"), (None, c, "z"),
            (None, c, "z"), (9, d, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.without_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [(3, a, "x"), (2, b, "y"), (None, c, "z"), (9, d, "z")]
    assert corpus_pipeline.without_near_copies(spark, docs.limit(0), "").count() == 0
