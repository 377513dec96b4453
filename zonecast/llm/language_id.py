"""Language of a text, from a small convolutional network over its bytes.

Filters of several widths slide over windows of fixed length.  Each filter's
highest response in the window enters a softmax over the languages.  The network
is trained here, in numpy, on windows of a bounded sample of labelled texts.
Whole texts are scored: all their windows vote, each with its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a window; shorter texts are filled up with zero bytes.
WINDOW = 128
#: Bytes that a filter covers, and filters of each width.
WIDTHS, FILTERS = (2, 3, 4), 16
#: Labelled texts per language that the network learns from, at most, and windows taken from each.
SAMPLE_PER_LANGUAGE, SAMPLE_WINDOWS = 2_000, 2
#: Training passes over the sample, steps at least, windows in a step, and step size.
PASSES, LEAST_STEPS, BATCH, RATE = 6, 800, 64, 0.003
#: Windows scored at once.
BLOCK = 256
#: Language of texts without any letter.
UNDETERMINED = "und"


def _responses(tables: list[np.ndarray], windows: np.ndarray) -> list[np.ndarray]:
    """Response of each filter at each place, by width.

    A filter holds one weight for each byte value at each of its places, so its
    response is a sum of looked-up weights.
    """
    out = []
    for table in tables:
        places = windows.shape[1] - len(table) + 1
        total = np.take(table[0], windows[:, :places], axis=0)
        for j in range(1, len(table)):
            total += np.take(table[j], windows[:, j : j + places], axis=0)
        out.append(total)
    return out


@dataclass
class LanguageModel:
    """Filters by width (width, 256, filters), and the softmax layer over their highest responses."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window of bytes."""
        highest = np.concatenate([r.max(axis=1) for r in _responses(self.tables, windows)], axis=1)
        return _softmax(np.maximum(highest, 0) @ self.weights + self.bias)

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability, averaged over the text's windows."""
        votes = np.zeros((len(texts), len(self.languages)))
        windows, sizes, owners = np.zeros((BLOCK, WINDOW), np.uint8), np.zeros(BLOCK), np.zeros(BLOCK, np.int64)
        filled = 0

        def count() -> None:
            np.add.at(votes, owners[:filled], self.probabilities(windows[:filled]) * sizes[:filled, None])

        for i, text in enumerate(texts):
            for at in range(0, max(1, len(text)), WINDOW):
                part = text[at : at + WINDOW]
                windows[filled] = 0
                windows[filled, : len(part)] = np.frombuffer(part, np.uint8)
                sizes[filled], owners[filled] = max(1, len(part)), i
                filled += 1
                if filled == BLOCK:
                    count()
                    filled = 0
        if filled:
            count()
        best = votes.argmax(axis=1)
        share = votes[np.arange(len(texts)), best] / np.maximum(votes.sum(axis=1), 1e-12)
        return [self.languages[b] for b in best], np.clip(share, 0.0, 1.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(sample: list[tuple[bytes, str]]) -> LanguageModel:
    """Train the network on (window, language) pairs; the same sample gives the same network."""
    languages = sorted({lang for _, lang in sample})
    rng = np.random.default_rng(0)
    tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    parameters = [*tables, weights, np.zeros(len(languages), np.float32)]
    model = LanguageModel(languages, parameters[:-2], *parameters[-2:])
    windows = np.zeros((len(sample), WINDOW), np.uint8)
    for i, (text, _) in enumerate(sample):
        windows[i, : min(WINDOW, len(text))] = np.frombuffer(text[:WINDOW], np.uint8)
    wanted = np.array([languages.index(lang) for _, lang in sample])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    passes = max(PASSES, -(-LEAST_STEPS * BATCH // max(1, len(sample))))
    for _ in range(passes if len(languages) > 1 else 0):
        order = rng.permutation(len(sample))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            batch = windows[rows].copy()
            # A third of the windows are cut short, so that the network also learns short texts.
            for k in np.flatnonzero(rng.random(len(rows)) < 1 / 3):
                batch[k, rng.integers(6, WINDOW) :] = 0
            step += 1
            for p, (mean, square), g in zip(parameters, moments, _slopes(model, batch, wanted[rows]), strict=True):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def _slopes(model: LanguageModel, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """How the mean loss over the windows changes with each parameter."""
    responses = _responses(model.tables, windows)
    places = [r.argmax(axis=1) for r in responses]
    highest = np.concatenate([r.max(axis=1) for r in responses], axis=1)
    active = np.maximum(highest, 0)
    error = _softmax(active @ model.weights + model.bias)
    error[np.arange(len(wanted)), wanted] -= 1
    error /= len(wanted)
    back = (error @ model.weights.T) * (highest > 0)
    out = []
    for i, (table, place) in enumerate(zip(model.tables, places, strict=True)):
        slope, own = np.zeros_like(table), back[:, i * FILTERS : (i + 1) * FILTERS]
        rows, filters = np.indices(place.shape)
        for j in range(len(table)):
            np.add.at(slope[j], (windows[rows, place + j], filters), own)
        out.append(slope)
    return [*out, active.T @ error, error.sum(axis=0)]


def labelled_windows(
    docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, windows: int = SAMPLE_WINDOWS
) -> list[tuple[bytes, str]]:
    """Windows of at most ``per_language`` texts of each language in ``docs``, from anywhere in the text.

    Texts without a letter or a language are left out.  The choice follows a
    hash, so it is the same in every run.  Languages are few, so what reaches
    the driver is bounded by the sample.
    """
    known = docs.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    draw = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30))
    # A few more than needed are drawn; the rest goes below.
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(min(1.0, 1.2 * per_language / n + 50 / n) * (1 << 30)))])
    text = as_bytes(F.col("text"))
    start = [1 + F.pmod(F.xxhash64("text", F.lit(k)), F.greatest(F.octet_length(text) - WINDOW + 1, F.lit(1))) for k in range(windows)]
    drawn = known.where(draw < share[F.col("lang")]).select(
        "lang", draw.alias("draw"), F.array(*[F.substring(text, s.cast("int"), F.lit(WINDOW)) for s in start]).alias("parts")
    )
    rows = sorted(drawn.limit(2 * (per_language + 50) * len(counts)).collect(), key=lambda r: (r["draw"], r["lang"], bytes(r["parts"][0])))
    taken: dict[str, int] = {}
    out = []
    for r in rows:
        taken[r["lang"]] = taken.get(r["lang"], 0) + 1
        if taken[r["lang"]] <= per_language:
            out += [(part, r["lang"]) for part in dict.fromkeys(bytes(p) for p in r["parts"])]
    return out


def has_letter(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")


def as_bytes(text: Column) -> Column:
    """The lower-cased text's UTF-8 bytes, which the network reads."""
    return F.lower(text).cast("binary")


def predicted_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``(lang, score)`` of each whole text; ``und`` with score 0 if it is null or has no letter, or nothing was learned."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known, out = texts.notna(), pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=texts.index)
            if shared.value.languages and known.any():
                langs, scores = shared.value.predict([bytes(t) for t in texts[known]])
                out.loc[known, "lang"], out.loc[known, "score"] = langs, scores
            yield out

    return predict(F.when(has_letter(text), as_bytes(text)))
