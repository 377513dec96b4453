"""Exact nearest neighbours by inner product, as a Voronoi join.

Queries and data are grouped by the nearest of a few pivots.  Each data group
is summed up by its radius, each query group by its radius and by the score
that its queries are sure to reach, known from a sample of the data.  From
these follows which data groups, and which of their vectors, can matter to a
query group; only those are copied to it.  Crowded groups are split, so every
task compares a bounded number of queries with a bounded number of vectors.
The best results of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.corpus import saved

#: Data vectors that the pivots and the least score of each query come from.
SAMPLE = 2_048
#: Pivots at least and at most; between these, one for so many data vectors.
LEAST_PIVOTS, MOST_PIVOTS, PIVOT_ROWS = 8, 256, 65_536
#: Queries and data vectors that one task compares, on average at most.
PART_QUERIES, BLOCK_ROWS = 4_096, 16_384


def _matrix(rows, width: int | None = None) -> np.ndarray:
    """Integer vectors as rows of one matrix; shorter ones are filled up with zeros."""
    rows = [np.asarray(r, np.int64) for r in rows]
    out = np.zeros((len(rows), max([width or 0, *map(len, rows)])), np.int64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of a with those of b."""
    width = max(a.shape[1], b.shape[1])
    a, b = _matrix(a, width), _matrix(b, width)
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if most < 2.0**53:  # every partial sum is exact in floating point, which is faster
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _pad(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, width - a.shape[1])))


def _apart(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector from each pivot; the narrower side counts as filled up with zeros."""
    width = max(vectors.shape[1], pivots.shape[1])
    vectors, pivots = _pad(vectors, width), _pad(pivots, width)
    return np.stack([np.linalg.norm(vectors - p, axis=1) for p in pivots], axis=1)


def _can_reach(bound: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Whether an upper bound allows the least score; it is widened by far more than rounding can take away."""
    return bound + 1e-9 * np.abs(bound) + 1e-6 >= least


def nearest(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The k data rows with the highest score for each query: (query_id, rank, id, score).

    Both tables have (id, vector) with vectors of integers; a shorter vector
    counts as filled up with zeros.  Equal scores go by id; a row with the
    query's own id takes no part.
    """
    known = _matrix([r["vector"] for r in data.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()])
    pivots = known[: min(MOST_PIVOTS, max(LEAST_PIVOTS, data.count() // PIVOT_ROWS))].astype(np.float64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each row's nearest pivot and its distance from it."""
        for rows in batches:
            if len(rows) and len(pivots):
                apart = _apart(_matrix(rows["vector"]).astype(np.float64), pivots)
                yield rows.assign(cell=apart.argmin(axis=1), apart=apart.min(axis=1))

    def place_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """As ``place``, with a score that k other rows are sure to reach."""
        for q in place(batches):
            least = np.full(len(q), np.iinfo(np.int64).min)
            if len(known) > k:
                least = -np.partition(-scores(_matrix(q["vector"]), known), k, axis=1)[:, k]
            yield q.assign(least=least)

    placed = "id long, vector array<long>, cell int, apart double"
    asked = saved(queries.mapInPandas(place_queries, f"{placed}, least long"), "queries")
    held = saved(data.mapInPandas(place, placed), "vectors")
    # One row per pivot each, so both summaries are small.
    groups = asked.groupBy("cell").agg(F.max("apart").alias("radius"), F.min("least").alias("least"), F.count("*").alias("n")).toPandas()
    cells = held.groupBy("cell").agg(F.max("apart").alias("radius"), F.count("*").alias("n")).toPandas()
    parts = -(-groups["n"].to_numpy(np.int64) // PART_QUERIES)
    blocks = -(-cells["n"].to_numpy(np.int64) // BLOCK_ROWS)
    centre, radius = pivots[groups["cell"].to_numpy(int)], groups["radius"].to_numpy(float)
    least = groups["least"].to_numpy(float)

    # For q = centre + u and x = pivot + v, the product is at most centre.pivot + |u||pivot| + |q||v|.
    around, spread = pivots[cells["cell"].to_numpy(int)], cells["radius"].to_numpy(float)
    bound = centre @ around.T + np.outer(radius, np.linalg.norm(around, axis=1))
    bound += np.outer(np.linalg.norm(centre, axis=1) + radius, spread)
    matters = _can_reach(bound, least[:, None])
    pairs = [
        (int(groups["cell"][g]), int(cells["cell"][c]), int(parts[g]), int(blocks[c])) for g, c in np.argwhere(matters)
    ]
    group_at = {int(c): i for i, c in enumerate(groups["cell"])}

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rows, each with a query group, that can matter to it."""
        for rows in batches:
            if len(rows):
                vectors = _matrix(rows["vector"], pivots.shape[1]).astype(np.float64)
                g = rows["group"].map(group_at).to_numpy()
                width = vectors.shape[1]
                reach = np.einsum("ij,ij->i", vectors, _pad(centre, width)[g]) + radius[g] * np.linalg.norm(vectors, axis=1)
                yield rows[_can_reach(reach, least[g])]

    plan = F.broadcast(asked.sparkSession.createDataFrame(pairs, "group int, cell int, parts int, blocks int"))
    part, block = (F.pmod(F.xxhash64("id"), F.col(n)).cast("int") for n in ("parts", "blocks"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sent = (
        held.join(plan, "cell").select("id", "vector", "group", "cell", block.alias("block"), "parts")
        .mapInPandas(needed, "id long, vector array<long>, group int, cell int, block int, parts int")
        .withColumn("part", every("parts"))
    )
    asking = asked.withColumnRenamed("cell", "group").join(plan, "group").select(
        "id", "vector", "least", "group", "cell", part.alias("part"), every("blocks").alias("block")
    )

    def search(q: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(rows):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        rows = rows.sort_values("id", ignore_index=True)
        ids, data_vectors, out = rows["id"].to_numpy(), _matrix(rows["vector"]), []
        for at in range(0, len(q), 256):
            some = q.iloc[at : at + 256]
            found = scores(_matrix(some["vector"]), data_vectors)
            # Stable, so that equal scores stay in order of id; one more than k, as the query itself may be among them.
            best = np.argsort(-found, axis=1, kind="stable")[:, : k + 1]
            top = np.take_along_axis(found, best, axis=1)
            asker = np.broadcast_to(some["id"].to_numpy()[:, None], best.shape)
            keep = (top >= some["least"].to_numpy()[:, None]) & (asker != ids[best])
            out.append(pd.DataFrame({"query_id": asker[keep], "id": ids[best][keep], "score": top[keep]}))
        return pd.concat(out)

    task = ["group", "part", "cell", "block"]
    found = asking.groupBy(*task).cogroup(sent.groupBy(*task)).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
