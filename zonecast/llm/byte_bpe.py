"""Byte-level BPE encoding and decoding by published merge ranks.

A text is split by the vocabulary's pattern and each part is merged by itself.
The pairs of neighbouring tokens of a part are the leaves of a segment tree
whose root names the leftmost pair of least rank.  A merge changes the pairs at
two places and removes one, each with one walk to the root.  Many parts of like
length are merged side by side.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the published byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space with white space of any kind beside it.
TOUCHING_SPACE = r" \s|\s "
#: Distinct words that a worker remembers; the memory is emptied when full.
REMEMBERED = 600_000
#: Tree leaves that are worked on at once.
CELLS = 1 << 16

_NONE = np.int64(1 << 62)


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens by rank from a rank file, one base64 token and its rank per line."""
    if "://" not in path:
        path = f"file://{path}"
    raw = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, raw.splitlines()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without a gap")
    return [token for _, token in ranked]


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {t: i for i, t in enumerate(tokens)}
        self._byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (self.rank[t[:k]] << 32 | self.rank[t[k:]], i)
            for i, t in enumerate(tokens)
            for k in range(1, len(t))
            if t[:k] in self.rank and t[k:] in self.rank
        )
        self._pairs = np.array([p for p, _ in pairs] + [_NONE], np.int64)
        self._merged = np.array([i for _, i in pairs] + [0], np.int64)
        a, b = np.divmod(np.arange(65_536), 256)
        self._first_rank = self._pair_rank(self._byte[a], self._byte[b])
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._touching = regex.compile(TOUCHING_SPACE).search
        # Ids, as 32-bit integers, of words as they stand and of words after a space.
        self._known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self._pairs, key)
        return np.where(self._pairs[at] == key, self._merged[at], _NONE)

    def _merge_all(self, parts: list[bytes], width: int) -> list[list[int]]:
        """Tokens of parts of 2 to ``width`` bytes, ``width`` being a power of two."""
        n = len(parts)
        size = np.array([len(p) for p in parts])
        row = np.repeat(np.arange(n), size)
        place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        # One column more than the width stands for "no neighbour".
        token = np.full((n, width + 1), -1, np.int64)
        raw = np.frombuffer(b"".join(parts), np.uint8)
        token[row, place] = self._byte[raw]
        after = np.broadcast_to(np.minimum(np.arange(1, width + 2), width), (n, width + 1)).copy()
        before = np.broadcast_to(np.r_[width, np.arange(width)], (n, width + 1)).copy()
        # Leaf: rank and place of the pair that starts here, so that the least leaf is the leftmost least rank.
        tree = np.full((n, 2 * width), _NONE, np.int64)
        rank = self._first_rank[raw[:-1].astype(np.int64) << 8 | raw[1:]]
        pair = np.flatnonzero((row[1:] == row[:-1]) & (rank != _NONE))
        tree[row[pair], width + place[pair]] = rank[pair] * width + place[pair]
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half

        def update(rows: np.ndarray, places: np.ndarray, value: np.ndarray) -> None:
            node = places + width
            tree[rows, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        def pair_at(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
            left, right = token[rows, places], token[rows, after[rows, places]]
            rank = self._pair_rank(left, np.maximum(right, 0))
            return np.where((right >= 0) & (rank != _NONE), rank * width + places, _NONE)

        live = np.flatnonzero(tree[:, 1] != _NONE)
        while len(live):
            best = tree[live, 1]
            at = best % width
            gone = after[live, at]
            token[live, at] = best // width
            following = after[live, gone]
            after[live, at] = following
            before[live, following] = at
            token[live, gone] = -1
            update(live, gone, np.full(len(live), _NONE))
            update(live, at, pair_at(live, at))
            previous = before[live, at]
            has = previous < width
            if has.any():
                update(live[has], previous[has], pair_at(live[has], previous[has]))
            live = live[tree[live, 1] != _NONE]
        kept = token[:, :-1] >= 0
        flat, ends = token[:, :-1][kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_parts(self, parts: list[bytes]) -> list[list[int]]:
        """Tokens of each part; a part that is a token itself is not merged."""
        out: list[list[int]] = [[self.rank[p]] if p in self.rank else [] for p in parts]
        by_width: dict[int, list[int]] = {}
        for i, part in enumerate(parts):
            if part and not out[i]:
                by_width.setdefault(1 << (len(part) - 1).bit_length(), []).append(i)
        for width, places in by_width.items():
            step = max(1, CELLS // width)
            for at in range(0, len(places), step):
                some = places[at : at + step]
                for i, ids in zip(some, self._merge_all([parts[i] for i in some], width), strict=True):
                    out[i] = ids
        return out

    def _learn(self, words: set[str], spaced: bool) -> None:
        """Remember the ids of new words."""
        known = self._known[spaced]
        new = [w for w in words if w not in known]
        split = [self._split(" " + w if spaced else w) for w in new]
        parts = list({p for word in split for p in word})
        ids = dict(zip(parts, self.encode_parts([p.encode("utf-8", "replace") for p in parts]), strict=True))
        for word, own in zip(new, split, strict=True):
            known[word] = np.array([i for p in own for i in ids[p]], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens.

        No part of the pattern reaches over a space that stands alone between
        two words, so words are looked up whole.  White space in a row, no-break
        spaces and line ends included, can be one part; texts where a space
        touches other white space are cut by the pattern itself.
        """
        for known in self._known:
            if len(known) > REMEMBERED:
                known.clear()
        first, rest = [], []
        for text in texts:
            if self._touching(text):
                first.append(self._split(text))
                rest.append([])
            else:
                words = text.split(" ")
                first.append(words[:1])
                rest.append(words[1:])
        self._learn(set(chain.from_iterable(first)), False)
        self._learn(set(chain.from_iterable(rest)), True)
        plain, spaced = self._known[0].__getitem__, self._known[1].__getitem__
        return [
            np.frombuffer(b"".join(chain(map(plain, a), map(spaced, b))), np.int32)
            for a, b in zip(first, rest, strict=True)
        ]


@lru_cache(maxsize=1)
def _worker_bpe(tokens: tuple[bytes, ...]) -> ByteBpe:
    """A worker keeps its encoder, and the words it knows, from one task to the next."""
    return ByteBpe(list(tokens))


def encode_column(spark: SparkSession, text: Column, tokens: list[bytes]) -> Column:
    """Token ids of each whole text as an array; null counts as empty."""
    shared = spark.sparkContext.broadcast(tuple(tokens))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _worker_bpe(shared.value)
        for batch in batches:
            done: list[np.ndarray] = []
            for at in range(0, len(batch), 500):
                done += bpe.encode(batch.slice(at, 500).to_pylist())
            ends = np.cumsum([0, *map(len, done)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(done) if done else np.zeros(0, np.int32)))

    # Several columns are made from the ids; this keeps the optimizer from encoding once for each.
    return encode.asNondeterministic()(F.coalesce(text, F.lit("")))


def decode_column(spark: SparkSession, ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that an array of token ids stands for; null stays null."""
    shared = spark.sparkContext.broadcast(tuple(tokens))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pa.array(shared.value, pa.binary())
        for batch in batches:
            # The tokens of all rows lie one after another; a row's bytes end where its last token does.
            ends = np.cumsum(batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            taken = vocabulary.take(batch.flatten())
            token_ends = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1, 4 * taken.offset)
            data = pa.py_buffer(token_ends[np.r_[0, ends].astype(np.int64)].tobytes())
            rows = pa.Array.from_buffers(pa.binary(), len(batch), [None, data, taken.buffers()[2]])
            yield pc.if_else(batch.is_valid(), rows, pa.scalar(None, pa.binary()))

    return decode(ids)
