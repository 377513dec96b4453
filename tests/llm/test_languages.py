import random

from pyspark.sql import functions as F

from zonecast.llm import language_id

# Made-up languages: each has its own usual syllables.
SYLLABLES = {"xa": ["ka", "ri", "mo", "tu"], "xb": ["ße", "og", "ün", "ka"], "xc": ["lle", "ño", "ri", "esa"]}


def _text(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize()


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_held_out_texts_of_any_length(spark):
    rng = random.Random(1)
    train = [(i, _text(rng, lang), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    odd = [(900, None, "xa"), (901, "", "xb"), (902, "12 !!", "xc"), (903, _text(rng, "xa"), None)]
    sample = language_id.labelled_windows(_table(spark, [(*r, "x") for r in train + odd]), per_language=60, windows=1)
    assert {lang: sum(s[1] == lang for s in sample) for lang in SYLLABLES} == dict.fromkeys(SYLLABLES, 60)
    model = language_id.fit_language_model(sample)
    held = [(i, _text(rng, lang, rng.choice([3, 40, 3000])), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=100))]
    found = _table(spark, [(*r, "x") for r in held + odd]).withColumn("p", language_id.predicted_language(spark, F.col("text"), model))
    got = {r["doc_id"]: (r["p"]["lang"], r["p"]["score"]) for r in found.collect()}
    assert sum(got[i][0] == lang for i, _, lang in held) >= 97
    assert all(0 <= score <= 1 for _, score in got.values())
    assert [got[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3 and got[903][0] == "xa"


def test_nothing_to_learn_from(spark):
    none = _table(spark, [(1, "word", None, "x"), (2, None, "xa", "x")])
    model = language_id.fit_language_model(language_id.labelled_windows(none))
    found = none.select(language_id.predicted_language(spark, F.col("text"), model).alias("p"))
    assert [tuple(r["p"]) for r in found.collect()] == [("und", 0.0)] * 2


def test_slopes_equal_differences():
    import numpy as np

    rng = np.random.default_rng(3)
    model = language_id.fit_language_model([(bytes(rng.integers(1, 99, 128, np.uint8)), k) for k in "abab"])
    windows, wanted = rng.integers(0, 256, (5, 128), np.uint8), np.array([0, 1, 1, 0, 1])
    slopes = language_id._slopes(model, windows, wanted)
    loss = lambda: -np.log(model.probabilities(windows)[np.arange(5), wanted]).mean()
    for p, slope in ((model.tables[1], slopes[1]), (model.weights, slopes[-2])):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, p[at] = p[at], p[at] + 1e-2
        up, p[at] = loss(), before - 1e-2
        down, p[at] = loss(), before
        assert abs((up - down) / 2e-2 - slope[at]) < 0.05 * abs(slope[at]) + 1e-4
