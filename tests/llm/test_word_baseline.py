import math
import re
from collections import Counter

import pytest

from zonecast.llm import language_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_word_counts_equal_a_plain_count(spark, monkeypatch):
    """Null, empty, repeated and very long texts, and words that only texts outside the training rows hold."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(language_model, "PART_BYTES", 30_000)
    texts = [None, "", "  \t", "One two TWO", "One two TWO", "naïve word\vnext", "x " * 40_000, "unseen words, One"]
    texts += [f"row {i % 7} of {i}" for i in range(60)]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc"]: r for r in language_model.score_texts(frame, "doc_id % 7 != 0").collect()}
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 7 for w in t)
    total = sum(counts.values())
    assert sorted(got) == [i for i, _ in rows]
    for i, words in enumerate(tokens):
        base = math.fsum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-11) and got[i]["score"] < 0
