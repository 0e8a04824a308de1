"""Token counts are those of the tokenizers library."""

import os
import random

from shoplytics.llm.tokencounts import Counter, count_tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made-up texts: signs, scripts, special strings, odd white space, combining marks and final sigmas.
TEXTS = ["", None, " ", "Don't  STOP 1234!!", "x<|endoftext|>y <|startoftext|><|endoftext|>", "a\x1c!\x1f b", "é Élève",
         "ΟΔΟΣ οδος Σ", "İstanbul ı", "日本語 텍스트 ½²x", "a b c　́d", "🙂👍🏽 ok", "ß ẞ ǅ ﬁ", "aaaa" * 4000, "\x00\x7f\x85z",
         "same text", "same text", "it'S we'LL ''s", "<|endoftext|", "Å K"]


def library():
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(TOKENIZER)
    return lambda text: len(whole.encode(text or "", add_special_tokens=False).ids)


def test_counts_match_the_library():
    want, got = library(), Counter(TOKENIZER)
    rng = random.Random(4)
    signs = "abcdeEtThs'’.,!? 12\n\tßÀéİΣσЖ中́̈ \x1c½|<>🙂"
    texts = TEXTS[2:] + ["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(3000)]
    assert [t for t in texts if got(t) != want(t)] == []


def test_every_row_is_counted(spark):
    want = library()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "one", None)] * 2,
                                 "doc_id long, text string, n_tokens string")
    got = count_tokens(docs, TOKENIZER).collect()
    assert len(got) == len(TEXTS) + 2
    assert all(r.n_tokens == want(r.text) and r.n_bytes == len((r.text or "").encode()) for r in got)
    assert count_tokens(docs.limit(0), TOKENIZER).count() == 0
