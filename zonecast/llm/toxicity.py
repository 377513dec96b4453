"""Toxicity scores from compression distances.

Two zstandard dictionaries are built, one from toxic and one from ordinary
labelled text.  Both hold the same common words; each adds the passages that
are usual in its own class and rare in the other.  A window of text that takes
fewer bytes with the toxic dictionary than with the ordinary one is evidence of
toxicity.  What each number of saved bytes counts for, and from what sum a
document counts as toxic, is calibrated on labelled texts that neither
dictionary was built from.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Bytes of a passage piece, and the shortest match that zstandard may use.
PIECE, MIN_MATCH = 7, 6
#: Blanks on both sides of a word, so that its first or last five letters make a piece of their own.
EDGE = b"  "
#: A piece belongs to a class only if chance explains its count there this badly (see ``_surprise``):
#: long pieces are so many that some turn up in a few texts of one class by accident.
LEAST_SURPRISE = 12.0
#: A window is one word; longer runs without white space are cut to this many bytes.
WINDOW_BYTES = 64
#: Window gains that a worker remembers; the memory is emptied when full.
REMEMBERED = 1_000_000
#: Windows that save this many bytes or more count alike; those that save fewer than the latter don't count.
MOST_GAIN, LEAST_GAIN = 10, 1
#: How many ordinary texts each labelled ordinary text stands for in the
#: calibration: the sample holds both classes in like numbers, a corpus doesn't.
ORDINARY_WEIGHT = 4

# Both dictionaries end with this text and every window begins with it, so that
# a window of a few bytes is compressed rather than stored as it is.
_LEAD = b"\n" + bytes(range(128, 168)) + b"\n"
# zstandard looks for no match that starts in the last eight bytes.
_TAIL = b"\n" * 8


def windows(text: str) -> list[bytes]:
    """The text's words, lower-cased, with runs over ``WINDOW_BYTES`` cut into windows."""
    out = []
    for word in text.encode("utf-8", "surrogatepass").lower().split():
        if len(word) <= WINDOW_BYTES:
            out.append(word)
        else:
            out.extend(word[i : i + WINDOW_BYTES] for i in range(0, len(word), WINDOW_BYTES))
    return out


def _pieces(word: bytes) -> list[bytes]:
    padded = EDGE + word + EDGE
    return [padded[i : i + PIECE] for i in range(len(padded) - PIECE + 1)]


def _shares(texts: list[list[bytes]], pieces: dict[bytes, list[bytes]]) -> Counter:
    """In how many of the texts each piece occurs."""
    seen: Counter = Counter()
    for words in texts:
        seen.update({p for w in set(words) for p in pieces[w]})
    return seen


def _surprise(count: int, other: int, share: float) -> float:
    """How badly chance explains that so many of a piece's texts are in a class that holds this share of all texts.

    This is the log likelihood ratio of the observed split to the expected one.
    """
    both = count + other
    return count * math.log(count / (both * share)) + (other * math.log(other / (both * (1 - share))) if other else 0.0)


def _passages(words: set[bytes], weight: dict[bytes, float], pieces: dict, size: int) -> list[bytes]:
    """Passages that cover the heaviest pieces, heaviest first, up to ``size`` bytes."""

    covered: set[bytes] = set()

    def worth(word: bytes) -> float:
        return sum(weight.get(p, 0.0) for p in set(pieces[word]) - covered)

    heap = [(-v, w) for w in words if (v := worth(w)) > 0]
    heapq.heapify(heap)
    out: list[bytes] = []
    while heap and size > 0:
        _, word = heapq.heappop(heap)
        value = worth(word)
        if value <= 0:
            continue
        if heap and value < -heap[0][0] - 1e-12:
            heapq.heappush(heap, (-value, word))
            continue
        places = [i for i, p in enumerate(pieces[word]) if p in weight]
        out.append((EDGE + word + EDGE)[places[0] : places[-1] + PIECE])
        size -= len(out[-1])
        covered.update(pieces[word])
    return out


def build_dictionaries(ordinary: list[str], toxic: list[str]) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary's content."""
    texts = [[windows(t) for t in side] for side in (ordinary, toxic)]
    words = [Counter(w for t in side for w in set(t)) for side in texts]
    pieces = {w: _pieces(w) for side in words for w in side}
    seen = [_shares(side, pieces) for side in texts]
    own = []
    for k in (0, 1):
        n, m = max(1, len(texts[k])), max(1, len(texts[1 - k]))
        weight = {}
        for piece, count in seen[k].items():
            other = seen[1 - k].get(piece, 0)
            usual = count / n >= 8 * (other + 0.5) / m
            if usual and _surprise(count, other, n / (n + m)) >= LEAST_SURPRISE:
                weight[piece] = count / n
        own.append(b"".join(reversed(_passages(set(words[k]), weight, pieces, 8192))))
    both = Counter({w: min(words[0][w], words[1][w]) * len(w) for w in words[0] if w in words[1]})
    common, size = [], 2048
    for word, _ in sorted(both.items(), key=lambda x: (-x[1], x[0])):
        if size <= 0:
            break
        common.append(EDGE + word + EDGE)
        size -= len(common[-1])
    tail = b"".join(reversed(common)) + _LEAD
    return own[0] + tail, own[1] + tail


class _Gains:
    """Bytes that a window saves with the toxic dictionary against the ordinary one."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        settings = zstandard.ZstdCompressionParameters(
            window_log=15, chain_log=13, hash_log=13, search_log=4, min_match=MIN_MATCH, target_length=64,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        self._compress = []
        for content in dictionaries:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            self._compress.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings).compress)
        self._known: dict[bytes, int] = {}

    def of(self, text: str) -> list[int]:
        known, (ordinary, toxic) = self._known, self._compress
        if len(known) > REMEMBERED:
            known.clear()
        out = []
        for window in windows(text):
            gain = known.get(window)
            if gain is None:
                framed = _LEAD + EDGE + window + EDGE + _TAIL
                gain = known[window] = len(ordinary(framed)) - len(toxic(framed))
            out.append(gain)
        return out


@dataclass
class ToxicityModel:
    """Dictionaries, what a window counts for by the bytes it saves, and a logistic curve over sum and length."""

    dictionaries: tuple[bytes, bytes]
    weights: list[float]
    curve: tuple[float, float, float]

    def score(self, gains: list[int]) -> float:
        """Probability of toxicity for a text whose windows save these bytes."""
        at = sum(c * x for c, x in zip(self.curve, _features(self.weights, gains), strict=True))
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, at))))


def _features(weights: list[float], gains: list[int]) -> tuple[float, float, float]:
    return 1.0, sum(weights[min(g, MOST_GAIN)] for g in gains if g >= LEAST_GAIN), len(gains) / 1000


def _fit_curve(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull towards zero."""
    curve = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ curve, -60, 60)))
        slope = features.T @ (weight * (p - toxic)) + 0.01 * curve
        bend = (features.T * (weight * p * (1 - p))) @ features + 0.01 * np.eye(len(curve))
        step = np.linalg.solve(bend, slope)
        curve -= step * min(1.0, 5.0 / np.abs(step).max())
    return curve


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Build the dictionaries on half of the labelled texts and calibrate on the other half.

    With fewer than two texts of either class nothing can be learned: every
    text then scores next to 0.
    """
    halves = [[[t for t, y in sample if y == k][h::2] for k in (0, 1)] for h in (0, 1)]
    if not all(texts for half in halves for texts in half):
        return ToxicityModel((b" " * 8 + _LEAD, b" " * 8 + _LEAD), [0.0] * (MOST_GAIN + 1), (-60.0, 0.0, 0.0))
    dictionaries = build_dictionaries(*halves[0])
    gains = _Gains(dictionaries)
    held = [[gains.of(t) for t in texts] for texts in halves[1]]
    counts = [Counter(min(g, MOST_GAIN) for doc in side for g in doc if g >= LEAST_GAIN) for side in held]
    size = [sum(map(len, side)) for side in held]
    weights = [
        max(0.0, math.log((counts[1][g] + 0.5) / size[1]) - math.log((counts[0][g] + 0.5) / size[0]))
        for g in range(MOST_GAIN + 1)
    ]
    features = np.array([_features(weights, doc) for side in held for doc in side])
    toxic = np.repeat([0.0, 1.0], [len(side) for side in held])
    curve = _fit_curve(features, toxic, np.where(toxic, 1.0, ORDINARY_WEIGHT))
    return ToxicityModel(dictionaries, weights, tuple(curve.tolist()))


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text, 0 to 1, higher for toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        gains = _Gains(known.dictionaries)
        for texts in batches:
            yield pd.Series([known.score(gains.of(t)) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
