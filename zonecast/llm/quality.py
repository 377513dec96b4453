"""Text quality by a vote of the most similar labelled texts.

Texts become vectors of byte-pair counts, weighted by how telling each pair is
and projected on the directions that matter most in a labelled sample (latent
semantic analysis).  The sample's vectors go to every worker; their number and
width are fixed, so their size is too.  Each text is compared with all of them,
exactly, in blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Slots that the 65,536 byte pairs are hashed to.
SLOTS = 2048
#: Terms of a text: the slots, and one for words that only repeat the word before.
TERMS = SLOTS + 1
#: Width of a latent vector.
WIDTH = 48
#: Neighbours that vote.
NEIGHBOURS = 15
#: Texts compared with the labelled vectors at once.
BLOCK = 512

_SLOT_OF_PAIR = ((np.arange(65_536, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(53)).astype(np.int32)


def counts(text: str) -> np.ndarray:
    """Share of each slot in the text's byte pairs, and of repeated words in its words, damped by a square root.

    An empty text has zeros.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    out = np.zeros(TERMS)
    for at in range(0, len(raw) - 1, 1 << 20):
        part = raw[at : at + (1 << 20) + 1].astype(np.int32)
        out[:SLOTS] += np.bincount(_SLOT_OF_PAIR[(part[:-1] << 8) | part[1:]], minlength=SLOTS)
    out /= max(1.0, out.sum())
    words = text.split()
    out[SLOTS] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(out)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """The projection of weighted terms, the labelled latent vectors and their votes.

    A text that is like no labelled one, such as an empty text, gets the share of
    good texts in the sample.
    """

    projection: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray

    def latent(self, texts: list[str]) -> np.ndarray:
        return _unit(np.stack([counts(t) for t in texts]).astype(np.float32) @ self.projection)

    def score(self, texts: list[str]) -> np.ndarray:
        """Weighted share of good neighbours; without labelled texts every text scores 1."""
        if not len(self.votes):
            return np.ones(len(texts))
        out = []
        for at in range(0, len(texts), BLOCK):
            close = self.latent(texts[at : at + BLOCK]) @ self.vectors.T
            k = min(NEIGHBOURS, close.shape[1])
            near = np.argpartition(-close, k - 1, axis=1)[:, :k]
            force = np.maximum(np.take_along_axis(close, near, axis=1), 0).astype(np.float64) ** 8
            total = force.sum(axis=1)
            vote = (force * self.votes[near]).sum(axis=1) / np.where(total > 0, total, 1)
            out.append(np.where(total > 0, vote, self.votes.mean()))
        return np.clip(np.concatenate(out), 0.0, 1.0)


def fit_quality(sample: list[tuple[str, int]]) -> QualityModel:
    """Latent space and labelled vectors of a bounded sample of (text, label)."""
    if not sample:
        return QualityModel(np.zeros((TERMS, WIDTH), np.float32), np.zeros((0, WIDTH), np.float32), np.zeros(0))
    table = np.stack([counts(t) for t, _ in sample]).astype(np.float32)
    telling = np.log((1 + len(table)) / (1 + (table > 0).sum(axis=0))) + 0.1
    weighted = table * telling
    # The right singular vectors, from the slots' product matrix of fixed size.
    _, directions = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    projection = (telling[:, None] * directions[:, ::-1][:, :WIDTH]).astype(np.float32)
    votes = np.array([y for _, y in sample], np.float64)
    return QualityModel(projection, _unit(table @ projection), votes)


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Score of each whole text, 0 to 1, higher for good text; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(list(texts)) if len(texts) else [], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
