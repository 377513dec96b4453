"""Near-duplicate texts by SimHash fingerprints and a Gray-order index.

Two fingerprints of 64 bits that differ in at most three agree in one of four
blocks of 16 bits.  Fingerprints are dealt out by each of their blocks.  Where
they arrive they are sorted by block and Gray rank, which puts alike ones side
by side, and an index is built on top: each node keeps the bits that all
fingerprints below it share.  A search adds up the bits in which it differs
from a node and leaves the node's whole group once they are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.components import connected_components
from zonecast.llm.corpus import saved

#: Words in a shingle, and the seed of its hash.
WORDS = 3
SEED = 42
#: Fingerprints link at this many differing bits or fewer.
MAX_BITS = 3
#: Children of an index node.
FANOUT = 8
#: Candidates that one step of a search may hold.
FRONTIER = 2_000_000
#: A block value shared by more fingerprints than this is split further, see ``_dealt``.
LEAST_GROUP = 1_000


def fingerprint(text: str, words: int = WORDS) -> int:
    """Signed 64-bit fingerprint of a text: bit i is set if over half its shingles' hashes have it set.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    starts = [0]
    for token in tokens:
        starts.append(starts[-1] + len(token) + 1)
    k = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    votes, n = np.zeros(64, np.int64), len(tokens) - k + 1
    for at in range(0, n, 1 << 18):
        ends = starts[at + k : min(n, at + (1 << 18)) + k]
        hashes = np.array([digest(line[a : b - 1], SEED) for a, b in zip(starts[at:], ends, strict=False)], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, words: int = WORDS) -> Column:
    """Fingerprint of each whole text; null counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the Gray code sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Groups of fingerprints, each under a tree of nodes that hold the bits shared below them."""

    def __init__(self, groups: np.ndarray, values: np.ndarray):
        """``groups`` and ``values`` are sorted by group, then Gray rank."""
        n = len(values)
        self.values = values
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else np.zeros(0, np.int64)
        self.group_of = np.repeat(np.arange(len(first)), np.diff(np.r_[first, n]))
        self.sizes = np.diff(np.r_[first, n])
        # Level 0 holds the fingerprints; each further level joins up to FANOUT neighbours of one group.
        self.levels = [(values, np.full(n, ~np.uint64(0)), None)]
        owner = self.group_of
        while n and len(owner) > len(first):
            shared, mask, _ = self.levels[-1]
            start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            within = np.arange(len(owner)) - np.repeat(start, np.diff(np.r_[start, len(owner)]))
            cut = np.flatnonzero(within % FANOUT == 0)
            both = np.bitwise_and.reduceat(shared & mask, cut)
            unlike = np.bitwise_or.reduceat(shared & mask, cut) ^ both
            common = np.bitwise_and.reduceat(mask, cut) & ~unlike
            self.levels.append((both & common, common, np.r_[cut, len(owner)]))
            owner = owner[cut]

    def links(self, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places (i, j), i < j, in one group whose values differ in at most ``bits`` bits."""
        cost = np.cumsum(self.sizes[self.group_of]) if len(self.values) else np.zeros(0, np.int64)
        at = 0
        while at < len(self.values):
            done = cost[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(cost, done + FRONTIER, side="right")))
            who = np.arange(at, end)
            node, differ = self.group_of[who], np.zeros(len(who), np.uint8)
            above = np.zeros(len(who), np.uint64)
            for level in range(len(self.levels) - 1, -1, -1):
                if level < len(self.levels) - 1:
                    bounds = self.levels[level + 1][2]
                    above = self.levels[level + 1][1][node]
                    many = bounds[node + 1] - bounds[node]
                    first = np.repeat(bounds[node] - np.cumsum(many) + many, many)
                    who, differ, above = np.repeat(who, many), np.repeat(differ, many), np.repeat(above, many)
                    node = first + np.arange(len(first))
                shared, mask, _ = self.levels[level]
                differ = differ + np.bitwise_count((self.values[who] ^ shared[node]) & mask[node] & ~above)
                stay = differ <= bits
                who, node, differ = who[stay], node[stay], differ[stay]
            pair = who < node
            yield who[pair], node[pair]
            at = end


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def _stars(bits: int):
    """For sorted rows (key, value): a link from each linked value to its group's least-placed one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not any(r.num_rows for r in rows):
            return
        table = pa.Table.from_batches(rows)
        keys = table.column("key").to_numpy()
        values = table.column("value").to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(values), keys))
        keys, values = keys[order], values[order]
        parent = np.arange(len(values))
        for i, j in GrayIndex(keys, values).links(bits):
            while len(i):
                a, b = parent[i], parent[j]
                apart = a != b
                i, j, a, b = i[apart], j[apart], a[apart], b[apart]
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                parent = _roots(parent)
        linked = np.flatnonzero(parent != np.arange(len(parent)))
        signed = values.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[parent[linked]])], names=["u", "v"])

    return find


def _dealt(distinct: DataFrame) -> DataFrame:
    """(key, value): each fingerprint once for each of its blocks.

    A block value that very many fingerprints share is split in parts, and
    every two parts meet under a key of their own, so that none is searched by
    one task alone.  There are 4 x 65,536 block values at most, which bounds
    the table of those to split.
    """
    blocks = distinct.selectExpr("value", "explode(array(0, 1, 2, 3)) as block").selectExpr(
        "value", "block * 65536L + (shiftrightunsigned(value, block * 16) & 65535L) as `group`"
    )
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = max(LEAST_GROUP, distinct.count() // partitions)
    large = blocks.groupBy("group").count().where(F.col("count") > most).selectExpr("`group`", f"int(ceil(count / {most})) as parts")
    return (
        blocks.join(F.broadcast(large), "group", "left")
        .selectExpr("value", "`group`", "coalesce(parts, 1) as parts", "int(pmod(xxhash64(value), coalesce(parts, 1))) as part")
        .selectExpr("value", "`group`", "part", "explode(sequence(0, parts - 1)) as other")
        .selectExpr("value", "xxhash64(`group`, least(part, other), greatest(part, other)) as key")
    )


def near_duplicate_groups(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """(doc, fingerprint, component) for rows (doc, fingerprint).

    component is the smallest doc that can be reached over links between
    fingerprints with at most ``bits`` (up to 3) differing bits.  Equal
    fingerprints are searched once.
    """
    if not 0 <= bits <= 3:
        raise ValueError("four blocks find fingerprints with up to three differing bits")
    prints = saved(prints, "fingerprints")
    distinct = saved(prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc").alias("least")), "distinct-fingerprints")
    links = _dealt(distinct).repartition("key").mapInArrow(_stars(bits), "u long, v long")
    roots = connected_components(links)
    named = distinct.join(roots, distinct["value"] == roots["node"], "left").select("value", "least", F.coalesce("root", "value").alias("root"))
    smallest = named.groupBy("root").agg(F.min("least").alias("component"))
    component = named.join(smallest, "root").select(F.col("value").alias("fingerprint"), "component")
    return prints.join(component, "fingerprint").select("doc", "fingerprint", "component")
