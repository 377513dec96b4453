import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from zonecast.llm import byte_bpe, chat, corpus, language_model, packing, quality, span_hashes, toxicity


@pytest.fixture(scope="module")
def tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f]


def test_bpe_equals_tiktoken_and_decodes(spark, documents, tokens):
    known = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    rng = random.Random(3)
    texts = ["", None, " ", "  \n\n x ", "a" * 700, "It's 12  naïve\tcafés 😀", "<|endoftext|>", "a \u00a0 \u00a0 b"]
    texts += ["".join(rng.choice("the anering  's12\n.ñ\u00a0") for _ in range(50)) for _ in range(50)]
    rows = documents(list(enumerate(texts)))
    encoded = rows.select("doc_id", byte_bpe.encode_column(spark, F.col("text"), tokens).alias("ids"))
    got = encoded.select("doc_id", "ids", byte_bpe.decode_column(spark, F.col("ids"), tokens).alias("back")).collect()
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == known.encode_ordinary(text)
        assert bytes(r["back"]).decode() == text


def test_chat_survives_control_strings(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json")) as f:
        form = chat.ChatFormat(f.read())
    rng = random.Random(2)
    # Made-up turns that imitate the template's marks and its escapes.
    bits = ["<|im_end|>", "<\\|", "\\", "<", "|", " ", "\n", "ñandú", "the", "😀", "<|endoftext|>"]
    for _ in range(100):
        turns = [
            (rng.choice(["user", "assistant", "a<|im_sep|>"]), "".join(rng.choices(bits, k=rng.randint(0, 8))))
            for _ in range(rng.randint(0, 5))
        ]
        done = form.format(turns)
        assert form.turns(done) == turns
        assert form.learned_texts(done) == [t for r, t in turns if r == "assistant" and t]


def test_packing_places_everything_once(documents):
    lengths = [0, 1, 5, 40, 64, 65, 200, None, 30, 30, 30]
    costs = packing.SequenceCosts((16, 32, 64), fixed=4)
    docs = documents([(i, None) for i in range(len(lengths))])
    length = F.element_at(F.array(*[F.lit(n) for n in lengths]), (F.col("doc_id") + 1).cast("int"))
    rows = packing.pack_sequences(docs, "doc_id", length, costs).collect()
    for i, n in enumerate(lengths):
        spans = sorted((r["start"], r["length"]) for r in rows if r["doc_id"] == i)
        assert sum(s[1] for s in spans) == (n or 0) and [s[0] for s in spans] == [64 * k for k in range(len(spans))]
    for sequence in {r["sequence"] for r in rows}:
        own = sorted((r["offset"], r["length"], r["sequence_length"]) for r in rows if r["sequence"] == sequence)
        end = 0
        for offset, n, _ in own:
            assert offset == end
            end += n
        assert own[0][2] == min(c for c in costs.lengths if c >= end)
    assert packing.pack_sequences(documents([]), "doc_id", F.lit(3)).count() == 0


def test_fingerprints_tell_how_much_agrees():
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh ñ") for _ in range(5000))
    other = "".join(rng.choice("abcdefgh ñ") for _ in range(5000))
    of = lambda t: span_hashes.PrefixHashes(t).fingerprint()
    assert span_hashes.likeness(of(text), of(text)) == 1
    assert abs(span_hashes.likeness(of(text), of(text[:3750] + other[:1250])) - 0.75) < 0.03
    assert span_hashes.likeness(of(text), of(other)) < 0.05
    assert span_hashes.likeness(of(""), of("a")) == 0
    a, b = span_hashes.PrefixHashes("xxabcdefgh"), span_hashes.PrefixHashes("abcdefzz")
    assert a.common_extension(2, b, 0) == 6 and not a.equal(2, b, 0, 7)


def test_language_model_is_a_distribution_and_learns(documents):
    rng = random.Random(4)
    words = ["the", "cat", "dog", "sat", "on", "mat", "ran"]
    rows = [(i, " ".join(rng.choices(words, k=30))) for i in range(60)] + [(60, None), (61, ""), (62, "zzqq xx")]
    got = {r["doc"]: r for r in language_model.score_texts(documents(rows), "doc_id < 40").collect()}
    assert len(got) == 63 and got[60]["score"] == got[61]["score"] < 0 and got[60]["n_tokens"] == 1
    assert sum(got[i]["score"] for i in range(40, 60)) > 3 * sum(got[i]["base_score"] for i in range(40, 60))
    # All 256 bytes after one context have probabilities that add up to one.
    import numpy as np

    contexts, _ = language_model._contexts([t.encode() for _, t in rows[:40]])
    keys, counts = np.unique(contexts, return_counts=True)
    tree = language_model.Subtrees(keys, counts)
    name, zeros, ones, log_prob = tree.roots
    tables = np.zeros((3, 65_536))
    for row, values in zip(tables, (zeros, ones, log_prob), strict=True):
        np.add.at(row, ((name >> np.uint64(16) << np.uint64(8)) | name & np.uint64(255)).astype(int), values)
    top = language_model.Top(*tables.reshape(3, 256, 256))
    every = (keys[17] >> np.uint64(8) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
    assert abs((10 ** tree.log10(every, top)).sum() - 1) < 1e-9
    assert language_model.score_texts(documents([]), "true").count() == 0


def test_classifiers_on_held_out_texts(spark, documents):
    rng = random.Random(6)
    common = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 6))) for _ in range(300)]
    marked = ["wicked", "horrid", "beastly"]  # made-up stand-ins for abusive words

    def text(bad):
        words = rng.choices(common, k=80)
        return " ".join(words[:40] + ([rng.choice(marked)] if bad else []) + words[40:])

    sample = [(text(k % 2), k % 2) for k in range(400)]
    model = toxicity.fit_toxicity(sample)
    rows = documents([(k, text(k % 2)) for k in range(100)] + [(100, None), (102, "")])
    got = {r[0]: r[1] for r in rows.select("doc_id", toxicity.toxicity_score(spark, F.col("text"), model)).collect()}
    assert sum((got[k] >= 0.7) == bool(k % 2) for k in range(100)) > 95 and got[100] == got[102] < 0.7
    loud = [(" ".join(w.upper() + "!!" for w in rng.choices(common, k=50)) if k % 2 else text(0), 1 - k % 2) for k in range(300)]
    good = quality.fit_quality(loud[:200])
    scores = good.score([t for t, _ in loud[200:]])
    assert sum((s >= 0.5) == bool(y) for s, (_, y) in zip(scores, loud[200:], strict=True)) > 97
    assert good.score(["", "a"]).tolist() == [sum(y for _, y in loud[:200]) / 200] * 2
    assert quality.fit_quality([]).score(["a", ""]).tolist() == [1, 1] and toxicity.fit_toxicity([]).score([9, 9]) < 1e-9


def test_toxic_word_beginnings_are_told_from_their_halves():
    """Made-up syllables: a toxic text holds words that begin with one pair, whose halves are common everywhere."""
    rng = random.Random(12)
    ends = ["lich", "keit", "ung", "ver", "ber", "tzt", "pfa", "ein", "zu", "auf"]

    def text(toxic):
        words = ["".join(rng.choices(["ach", *ends], k=rng.randint(1, 3))) for _ in range(80)]
        words = [w for w in words if not w.startswith("achlich")]
        return " ".join(words + ["achlich" + rng.choice(ends) for _ in range(4 * toxic)])

    model = toxicity.fit_toxicity([(text(k % 2), k % 2) for k in range(400)])
    gains = toxicity._Gains(model.dictionaries)
    assert sum((model.score(gains.of(text(k % 2))) >= 0.7) == bool(k % 2) for k in range(200)) >= 190


def test_labelled_sample_takes_a_piece_of_a_long_text(spark, documents):
    long = "".join(f"w{i} " for i in range(5000))
    rows = documents([(1, long), (2, "short é"), (3, None), (4, ""), (5, "no label")])
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0), (5, None)], "doc_id long, toxic int")
    got = {y: t for t, y in corpus.labelled_sample(rows, labels, "toxic", text_bytes=400)}
    assert got[0] == "short é" and len(got[1]) == 100 and got[1] in long and set(got) == {0, 1}
