"""A byte-level language model by context-tree weighting.

Each byte is eight binary decisions.  For every decision there is a tree of
contexts, the bytes before it; each node estimates the next bit from its own
counts (Krichevsky-Trofimov) and mixes this with what its longer contexts say,
weighted by how well either foretold the training text.

The corpus is dealt into blocks.  A block sends its distinct contexts with
their counts to the part of the tree that they belong to, and gets back the log
probability of each.  So neither the tree nor the counts are ever in one place,
and both grow with the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.corpus import saved

#: Bytes of context.
DEPTH = 5
#: Bytes of text in a block and per part of the tree, on average.
BLOCK_BYTES, PART_BYTES = 6 << 20, 24 << 20

_EDGE = 0xFF  # never occurs in UTF-8: stands before a text's first byte and ends it
_U8, _BYTE = np.uint64(8), np.uint64(255)
_ROWS = "kind int, part int, block int, keys binary, counts binary"


def _contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and text end: the bytes before it, latest first, and itself, as one number; and each text's share."""
    edge = bytes([_EDGE])
    raw = np.frombuffer(b"".join(edge * DEPTH + t + edge for t in texts), np.uint8)
    size = np.array([len(t) + 1 for t in texts], np.int64)
    n = len(raw) - DEPTH
    key = np.zeros(max(0, n), np.uint64)
    for back in range(1, DEPTH + 1):
        key <<= _U8
        key |= raw[DEPTH - back : len(raw) - back]
    key <<= _U8
    key |= raw[DEPTH:]
    # The joined texts also give contexts that reach into the next text's lead-in; these are left out.
    keep = np.ones(len(key), bool)
    ends = np.cumsum(size + DEPTH)[:-1] - DEPTH
    keep[(ends[:, None] + np.arange(DEPTH)).ravel()] = False
    return key[keep], size


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])


def _packed(ordered: np.ndarray) -> bytes:
    """Ordered numbers as differences, whose many zero bytes compress well."""
    return np.diff(ordered, prepend=np.uint64(0)).tobytes()


def _unpacked(differences: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(differences, np.uint64), dtype=np.uint64)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5."""
    shift = np.zeros_like(x)
    x = x.copy()
    for _ in range(8):
        small = x < 8
        shift[small] -= np.log(x[small])
        x[small] += 1
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, *(np.bincount(at, v, minlength=len(distinct)) for v in values)


class Subtrees:
    """The nodes of depth 2 to ``DEPTH`` for the contexts of one part."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.nodes = []
        log_children = None
        for depth in range(DEPTH, 1, -1):
            context = keys >> np.uint64(8 * (DEPTH - depth) + 8)
            pairs, n = _summed(context << _U8 | keys & _BYTE, counts)
            following = pairs & _BYTE
            node = [(pairs >> _U8 << _U8) | np.uint64(1 << j) | following >> np.uint64(8 - j) for j in range(8)]
            bit = np.concatenate([(following >> np.uint64(7 - j) & np.uint64(1)).astype(np.float64) for j in range(8)])
            n = np.tile(n, 8)
            name, zeros, ones = _summed(np.concatenate(node), n * (1 - bit), n * bit)
            own = _estimate(zeros, ones)
            if log_children is None:
                share, log_prob = np.ones(len(name)), own
            else:
                below, log_below = log_children
                at = np.searchsorted(name, (below >> np.uint64(16) << _U8) | below & _BYTE)
                deeper = np.bincount(at, log_below, minlength=len(name))
                share = 1 / (1 + np.exp(np.clip(deeper - own, -700, 700)))
                log_prob = math.log(0.5) + np.logaddexp(own, deeper)
            self.nodes.append((name, (ones + 0.5) / (zeros + ones + 1), share))
            log_children = name, log_prob
        self.roots = name, zeros, ones, log_prob

    def log10(self, keys: np.ndarray, top: Top) -> np.ndarray:
        """Log probability of each key's last byte after the bytes before it."""
        total = np.zeros(len(keys))
        following, latest = keys & _BYTE, (keys >> np.uint64(8 * DEPTH)).astype(np.int64)
        for j in range(8):
            node = np.uint64(1 << j) | following >> np.uint64(8 - j)
            one, seen = np.full(len(keys), 0.5), np.zeros(len(keys), bool)
            for depth, (name, estimate, share) in zip(range(DEPTH, 1, -1), self.nodes, strict=True):
                if not len(name):
                    continue
                wanted = (keys >> np.uint64(8 * (DEPTH - depth) + 8) << _U8) | node
                at = np.minimum(np.searchsorted(name, wanted), len(name) - 1)
                hit = name[at] == wanted
                # A context without longer ones that were seen answers for itself.
                one = np.where(hit, np.where(seen, share[at] * estimate[at] + (1 - share[at]) * one, estimate[at]), one)
                seen |= hit
            one = top.mix(latest, node.astype(np.int64), one, seen)
            total += np.log10(np.where(following >> np.uint64(7 - j) & np.uint64(1), one, 1 - one))
        return total


class Top:
    """The nodes of depth 0 and 1: 256 decisions after 256 bytes at most."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, log_below: np.ndarray):
        """Tables by latest byte and decision: counts, and the log probability of all longer contexts together."""
        n = zeros + ones
        own = _estimate(zeros, ones)
        self.estimate, self.seen = (ones + 0.5) / (n + 1), n > 0
        self.share = 1 / (1 + np.exp(np.clip(log_below - own, -700, 700)))
        log_prob = np.where(self.seen, math.log(0.5) + np.logaddexp(own, log_below), 0.0).sum(axis=0)
        root = _estimate(zeros.sum(axis=0), ones.sum(axis=0))
        self.root_estimate = (ones.sum(axis=0) + 0.5) / (n.sum(axis=0) + 1)
        self.root_share = 1 / (1 + np.exp(np.clip(log_prob - root, -700, 700)))

    def mix(self, latest: np.ndarray, node: np.ndarray, below: np.ndarray, seen: np.ndarray) -> np.ndarray:
        share, estimate = self.share[latest, node], self.estimate[latest, node]
        first = np.where(seen, share * estimate + (1 - share) * below, estimate)
        root, root_share = self.root_estimate[node], self.root_share[node]
        return np.where(self.seen[latest, node], root_share * root + (1 - root_share) * first, root)


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of the tree by the two latest bytes."""
    return ((keys >> np.uint64(8 * DEPTH - 8)) * np.uint64(40_503) % np.uint64(65_537) % np.uint64(parts)).astype(np.int64)


def _texts(table: pa.Table) -> tuple[pa.Table, list[bytes]]:
    table = table.sort_by([("doc", "ascending"), ("text", "ascending")])
    return table, [t.encode("utf-8", "replace").lower() for t in table.column("text").to_pylist()]


def _words_by_part(words: list[bytes], parts: int) -> dict[int, list[bytes]]:
    """Distinct words in order, by the part that counts them."""
    out: dict[int, list[bytes]] = {}
    for word in sorted(words):
        out.setdefault(zlib.crc32(word) % parts, []).append(word)
    return out


def score_texts(docs: DataFrame, learn: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all texts by a model of those where the SQL condition ``learn`` holds.

    Returns doc, n_tokens, n_known, train_tokens, base_score and score per row
    of ``docs``.  Texts are lower-cased (A-Z); null counts as empty.  score is
    the log10 probability of the text's bytes and its end.  The base compares
    it with word counts: tokens are words between white space and one end per
    text, with one added to every count.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn")
    )
    size, ends = rows.agg(F.sum(F.octet_length("text") + 1), F.sum(F.col("learn").cast("long"))).first()
    size, ends = size or 0, ends or 0
    blocks, parts = -(-size // BLOCK_BYTES) or 1, -(-size // PART_BYTES) or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int"))

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        """A block's distinct contexts (kind 0) and words (kind 1), with their counts in the texts to learn from."""
        table, texts = _texts(table)
        learned = table.column("learn").to_pylist()
        contexts, n = _contexts(texts)
        # The lowest bit tells whether a text is learned from, so that one sort does for both.
        contexts <<= np.uint64(1)
        contexts |= np.repeat(np.array(learned, bool), n)
        contexts.sort()
        first = _starts(contexts >> np.uint64(1))
        distinct = contexts[first] >> np.uint64(1)
        contexts &= np.uint64(1)
        counts = np.add.reduceat(contexts, first).astype(np.int32)
        del contexts
        part = _part_of(distinct, parts)
        out = [(0, p, _packed(distinct[part == p]), counts[part == p].tobytes()) for p in np.unique(part).tolist()]
        words: Counter = Counter()
        for t, y in zip(texts, learned, strict=True):
            if y:
                words.update(t.split())
        for t, y in zip(texts, learned, strict=True):
            if not y:
                words.update(dict.fromkeys(t.split(), 0))
        for p, own in _words_by_part(list(words), parts).items():
            out.append((1, p, b" ".join(own), np.array([words[w] for w in own], np.int32).tobytes()))
        kind, place, keys, times = map(list, zip(*out, strict=True))
        return pa.table({
            "kind": pa.array(kind, pa.int32()), "part": pa.array(place, pa.int32()),
            "block": pa.array([key[0].as_py()] * len(out), pa.int32()), "keys": pa.array(keys, pa.binary()), "counts": pa.array(times, pa.binary()),
        })

    gathered = saved(dealt.groupBy("block").applyInArrow(gather, _ROWS), "context-counts")
    contexts, words = gathered.where("kind = 0"), gathered.where("kind = 1")

    def subtrees(table: pa.Table) -> tuple[Subtrees, np.ndarray]:
        keys = np.concatenate([_unpacked(k) for k in table.column("keys").to_pylist()])
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32)
        distinct, total = _summed(keys, counts)
        return Subtrees(distinct[total > 0], total[total > 0]), distinct

    def summarize(table: pa.Table) -> pa.Table:
        name, zeros, ones, log_prob = subtrees(table)[0].roots
        place, zeros, ones, log_prob = _summed((name >> np.uint64(16) << _U8) | name & _BYTE, zeros, ones, log_prob)
        return pa.table({"place": place.astype(np.int64), "zeros": zeros, "ones": ones, "below": log_prob})

    # At most 65,536 rows, whatever the corpus.
    summary = (
        contexts.groupBy("part")
        .applyInArrow(summarize, "place long, zeros double, ones double, below double")
        .groupBy("place")
        .agg(F.sum("zeros"), F.sum("ones"), F.sum("below"))
        .collect()
    )
    tables = np.zeros((3, 65_536))
    for place, *values in summary:
        tables[:, place] = values
    top = Top(*tables.reshape(3, 256, 256))

    def rate(table: pa.Table) -> pa.Table:
        """Log probabilities of each block's contexts, in their order."""
        tree, distinct = subtrees(table)
        score = tree.log10(distinct, top).astype(np.float32)
        out = [score[np.searchsorted(distinct, _unpacked(k))].tobytes() for k in table.column("keys").to_pylist()]
        return table.select(["kind", "part", "block"]).append_column("values", pa.array(out, pa.binary()))

    def count(table: pa.Table) -> pa.Table:
        """Corpus counts of each block's words, in their order; the part's tokens and distinct words beside them."""
        keys = [k.split(b" ") for k in table.column("keys").to_pylist()]
        total: Counter = Counter()
        for own, n in zip(keys, table.column("counts").to_pylist(), strict=True):
            for word, times in zip(own, np.frombuffer(n, np.int32).tolist(), strict=True):
                total[word] += times
        out = [np.array([total[w] for w in own], np.float64).tobytes() for own in keys]
        known = [sum(total.values()), sum(map(bool, total.values()))]
        table = table.select(["kind", "part", "block"]).append_column("values", pa.array(out, pa.binary()))
        for name, value in zip(("tokens", "words"), known, strict=True):
            table = table.append_column(name, pa.array([value] * len(out), pa.int64()))
        return table

    counted = saved(
        words.groupBy("part").applyInArrow(count, "kind int, part int, block int, values binary, tokens long, words long"), "word-counts"
    )
    tokens, distinct_words = counted.groupBy("part").agg(F.max("tokens").alias("n"), F.max("words").alias("v")).agg(F.sum("n"), F.sum("v")).first()
    tokens, distinct_words = (tokens or 0) + ends, (distinct_words or 0) + (ends > 0)
    rated = contexts.groupBy("part").applyInArrow(rate, "kind int, part int, block int, values binary")
    answers = rated.unionByName(counted.select("kind", "part", "block", "values"))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, texts = _texts(table)
        known = {
            (a["kind"], a["part"]): np.frombuffer(a["values"], np.float64 if a["kind"] else np.float32)
            for a in answers.to_pylist()
        }
        contexts, n = _contexts(texts)
        # Answers follow the order of the distinct contexts, which are far fewer than the places they occur at.
        at, distinct = pd.factorize(contexts)
        order = np.argsort(distinct)
        part, value = _part_of(distinct[order], parts), np.zeros(len(order))
        for p in np.unique(part).tolist():
            value[order[part == p]] = known[0, p]
        by_place = value[at]
        split = [t.split() for t in texts]
        # Every text's words, then its end, as places in one list of corpus counts that begins with the end's.
        place, times = {None: 0}, [np.array([ends], np.float64)]
        for p, own in _words_by_part(list(set(chain.from_iterable(split))), parts).items():
            place.update(zip(own, range(len(place), len(place) + len(own)), strict=True))
            times.append(known[1, p])
        times = np.concatenate(times)
        logs = np.log10((times + 1) / (tokens + distinct_words + 1))
        n_tokens = np.array([len(t) + 1 for t in split], np.int64)
        first = np.cumsum(n_tokens) - n_tokens
        words = np.fromiter(map(place.__getitem__, chain.from_iterable(chain(t, (None,)) for t in split)), np.int64, n_tokens.sum())
        return pa.table({
            "doc": table.column("doc"), "n_tokens": n_tokens,
            "n_known": np.add.reduceat((times > 0).astype(np.int64)[words], first),
            "train_tokens": pa.array([tokens] * len(split), pa.int64()),
            "base_score": np.add.reduceat(logs[words], first),
            "score": np.add.reduceat(by_place, np.cumsum(n) - n),
        })

    kind = rows.schema["doc"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
