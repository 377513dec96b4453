"""Hard negatives for contrastive training, found with cover trees.

An anchor's positives are the rows of its own label that score highest with it.
Its hard negatives are rows of other labels that score nearly as high as one of
the positives: inside a window below that positive's score.  The score is the
integer inner product.

Candidates are grouped by the nearest of a few pivots and cut into blocks of
bounded size.  An anchor is sent only to blocks whose scores can fall into one
of its windows.  There, the candidates form a cover tree.  One more component
gives all of them the same norm, so that near in space means a high score, and
each node's covering radius bounds the scores below it.  The search takes the
node with the highest bound first, skips nodes outside the windows and computes
the scores in the leaves exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.corpus import saved
from zonecast.llm.vector_search import _matrix, scores

#: Candidates from which the pivots and the first bounds are taken, and pivots among them.
SAMPLE, PIVOTS = 1_024, 32
#: Candidates in a block and anchors searched with it at once, on average.
BLOCK_ROWS, ANCHOR_ROWS = 4_096, 16_384
#: How much smaller the covering radius is on each level, and candidates that need no further level.
STEP, LEAF_ROWS = 1.3, 64
#: Anchors whose scores in a leaf are computed together when the first of them gets there.
TOGETHER = 128
#: Fitting rows of one leaf from which on only the best for each window are looked at one by one.
MANY = 50

LEAST, MOST = -(2**62), 2**62
_ANCHOR = "id long, label long, vector array<long>, lows array<long>, highs array<long>, block long"


class CoverTree:
    """Candidates in nested balls: on each level, centres are further apart than the radius that covers their points.

    ``order`` lists the rows leaf by leaf; a leaf's entry in ``rows`` is its span of that list.
    """

    def __init__(self, vectors: np.ndarray):
        norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(norms.max(initial=0) - norms)])
        self.centres: list[int] = []
        self.radii: list[float] = []
        self.children: list[list[int]] = []
        self.rows: list[slice | None] = []
        leaves, placed = [], 0
        stack = [(np.arange(len(points)), np.inf, None)] if len(points) else []
        while stack:
            rows, reach, parent = stack.pop()
            apart = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
            node, radius = len(self.centres), float(apart.max())
            self.centres.append(int(rows[0]))
            self.radii.append(radius)
            self.children.append([])
            self.rows.append(None)
            if parent is not None:
                self.children[parent].append(node)
            reach = min(reach, radius) / STEP
            parts = self._cover(points, rows, apart, reach) if len(rows) > LEAF_ROWS and radius > 0 else None
            if parts is None:
                leaves.append(np.sort(rows))
                self.rows[node] = slice(placed, placed := placed + len(rows))
            else:
                stack.extend((part, reach, node) for part in parts)
        self.order = np.concatenate(leaves) if leaves else np.zeros(0, np.int64)

    @staticmethod
    def _cover(points: np.ndarray, rows: np.ndarray, apart: np.ndarray, reach: float) -> list[np.ndarray] | None:
        """The rows dealt to centres that lie over ``reach`` apart, or None where that leaves few rows to a centre."""
        parts = []
        while len(rows):
            near = apart <= reach
            parts.append(rows[near])
            rows = rows[~near]
            if len(parts) * LEAF_ROWS > 8 * (len(rows) + sum(map(len, parts))):
                return None
            if len(rows):
                apart = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
        return parts


def _reaches(low: float, high: float, lows: list[int], highs: list[int]) -> bool:
    """Whether scores from ``low`` to ``high`` can fall into any window, allowing for rounding."""
    slack = 1e-6 + 1e-9 * max(abs(low), abs(high))
    return any(high + slack >= least and low - slack <= most for least, most in zip(lows, highs, strict=True))


def search_block(anchors: pd.DataFrame, candidates: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The k best candidates for each anchor and window: (anchor, window, id, score)."""
    found = []
    if len(anchors) and len(candidates):
        ids, labels, vectors = candidates["id"].to_numpy(), candidates["label"].to_numpy(), _matrix(candidates["vector"])
        tree = CoverTree(vectors)
        asked = _matrix(anchors["vector"], vectors.shape[1])
        vectors = _matrix(vectors, asked.shape[1])
        most = float(np.abs(asked).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * asked.shape[1]
        if most < 2.0**53:  # sums are exact in floating point, which is faster
            asked, vectors = asked.astype(np.float64), vectors.astype(np.float64)
        middle = (asked @ vectors[tree.centres].T).astype(np.float64)
        ids, labels, vectors = ids[tree.order], labels[tree.order], vectors[tree.order]
        swing = np.linalg.norm(asked.astype(np.float64), axis=1)[:, None] * np.array(tree.radii)
        for a, (anchor, label, lows, highs) in enumerate(
            zip(*(anchors[c] for c in ("id", "label", "lows", "highs")), strict=True)
        ):
            if a % TOGETHER == 0:
                leaves = {}
            low, high = (middle[a] - swing[a]).tolist(), (middle[a] + swing[a]).tolist()
            highs = [int(x) for x in highs]
            least, best = [int(x) for x in lows], [[] for _ in lows]
            heap = [(-high[0], 0)]
            while heap:
                top, node = heapq.heappop(heap)
                if not _reaches(low[node], -top, least, highs):
                    continue
                if tree.rows[node] is None:
                    for child in tree.children[node]:
                        heapq.heappush(heap, (-high[child], child))
                    continue
                span = tree.rows[node]
                if node not in leaves:
                    leaves[node] = asked[a - a % TOGETHER :][:TOGETHER] @ vectors[span].T
                got = leaves[node][a % TOGETHER]
                fits = np.flatnonzero((got >= min(least)) & (got <= max(highs)))
                rows = fits + span.start
                fits = fits[((labels[rows] == label) == same_label) & (ids[rows] != anchor)]
                if not len(fits):
                    continue
                loss, own = -got[fits].astype(np.int64), ids[fits + span.start]
                if len(fits) > MANY:  # such as copies of one vector
                    inside = [np.flatnonzero((loss <= -a) & (loss >= -b)) for a, b in zip(least, highs, strict=True)]
                    first = np.unique(np.concatenate([i[np.lexsort((own[i], loss[i]))[:k]] for i in inside]))
                    loss, own = loss[first], own[first]
                pairs = list(zip(loss.tolist(), own.tolist(), strict=True))
                for w, most in enumerate(highs):
                    best[w] = sorted(best[w] + [p for p in pairs if least[w] <= -p[0] <= most])[:k]
                    if len(best[w]) == k:
                        least[w] = max(least[w], -best[w][-1][0])
            found += [(anchor, w, i, -s) for w, rows in enumerate(best) for s, i in rows]
    return pd.DataFrame(found, columns=["anchor", "window", "id", "score"], dtype="int64")


class Candidates:
    """All rows (id, label, vector), grouped by pivot and cut into blocks, ready to be searched."""

    def __init__(self, rows: DataFrame):
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
        self.known = _matrix([r["vector"] for r in sample])
        self.known_ids = np.array([r["id"] for r in sample])
        self.known_labels = np.array([r["label"] for r in sample])
        pivots = self.pivots = self.known[:PIVOTS].astype(np.float64)

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in batches:
                if len(part) and len(pivots):
                    vectors = _matrix(part["vector"], pivots.shape[1]).astype(np.float64)
                    centres = _matrix(pivots, vectors.shape[1])
                    apart = np.stack([np.linalg.norm(vectors - c, axis=1) for c in centres], axis=1)
                    yield part.assign(group=apart.argmin(axis=1), apart=apart.min(axis=1))

        self.rows = saved(
            rows.mapInPandas(place, "id long, label long, vector array<long>, group long, apart double"), "candidates"
        )
        groups = self.rows.groupBy("group").agg(F.max("apart").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
        self.groups, at = [], 0
        for g in groups:
            blocks = -(-g["n"] // BLOCK_ROWS)
            self.groups.append((g["group"], g["radius"], at, blocks))
            at += blocks

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The k best rows for each anchor and each of its windows ``lows`` to ``highs``: (anchor, window, rank, id, score)."""
        groups, pivots = self.groups, self.pivots

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """A copy of each anchor for every block that may hold a score it looks for."""
            for part in batches:
                vectors = _matrix(part["vector"], pivots.shape[1]).astype(np.float64)
                norms = np.linalg.norm(vectors, axis=1)
                for group, radius, first, blocks in groups:
                    middle = vectors[:, : pivots.shape[1]] @ pivots[group]
                    # Components beyond the pivot's width are part of the distance, so the bound holds for them too.
                    low, high = middle - norms * radius, middle + norms * radius
                    keep = [_reaches(*row) for row in zip(low.tolist(), high.tolist(), part["lows"], part["highs"], strict=True)]
                    for block in range(first, first + blocks):
                        yield part[keep].assign(block=block)

        chunks = max(1, -(-anchors.count() // ANCHOR_ROWS))
        asked = anchors.select("id", "label", "vector", "lows", "highs").mapInPandas(send, _ANCHOR)
        asked = asked.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))
        firsts = F.create_map(*[F.lit(x) for g in groups for x in (g[0], g[2])] or [F.lit(0), F.lit(0)])
        counts = F.create_map(*[F.lit(x) for g in groups for x in (g[0], g[3])] or [F.lit(0), F.lit(1)])
        block = firsts[F.col("group")] + F.pmod(F.xxhash64("id"), counts[F.col("group")])
        placed = self.rows.select(
            "id", "label", "vector", block.cast("long").alias("block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"),
        )
        found = (
            asked.groupBy("block", "chunk")
            .cogroup(placed.groupBy("block", "chunk"))
            .applyInPandas(
                lambda a, c: search_block(a, c, k, same_label), "anchor long, window int, id long, score long"
            )
        )
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def reached(self, k: int):
        """A score that k other rows of the anchor's label reach, from the sample; the least possible if it has fewer."""
        known, ids, labels = self.known, self.known_ids, self.known_labels

        @F.pandas_udf("long")
        def least(own: pd.Series, label: pd.Series, vector: pd.Series) -> pd.Series:
            out = []
            for at in range(0, len(own), 1024):
                part = slice(at, at + 1024)
                got = scores(_matrix(vector[part]), known)
                for i, y, s in zip(own[part], label[part], got, strict=True):
                    s = s[(labels == y) & (ids != i)]
                    out.append(int(np.partition(s, len(s) - k)[len(s) - k]) if len(s) >= k else LEAST)
            return pd.Series(out, dtype="int64")

        return least("id", "label", "vector")


def mine_hard_negatives(
    rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """Hard negatives of each anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has (id, label, vector) with integer components and no nulls;
    ``anchors`` is the condition that marks anchors among them.  A negative
    scores from ``low`` to ``high`` per cent of the positive's score, so a
    negative positive score leaves none.  Higher scores come first, equal ones
    by id.  Rows with the anchor's own id take no part.
    """
    rows = rows.selectExpr("cast(id as long) id", "cast(label as long) label", "vector")
    candidates = Candidates(rows)
    asking = candidates.rows.where(anchors).select("id", "label", "vector")
    first = asking.withColumn("lows", F.array(candidates.reached(positives))).withColumn("highs", F.array(F.lit(MOST)))
    near = saved(candidates.best(first, positives, same_label=True).select("anchor", "rank", "id", "score"), "positives")
    wanted = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    windows = asking.join(wanted, asking["id"] == wanted["anchor"]).select(
        asking["id"], "label", "vector",
        F.transform("near", lambda p: (-F.floor(-low * p["score"] / 100)).cast("long")).alias("lows"),
        F.transform("near", lambda p: F.floor(high * p["score"] / 100).cast("long")).alias("highs"),
    )
    hard = candidates.best(windows, negatives, same_label=False).withColumnRenamed("id", "negative_id")
    ranked = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(ranked, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score",
        F.col("score").alias("negative_score"),
    )
