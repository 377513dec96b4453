"""Packing texts into training sequences of several permitted lengths.

Texts are cut where they exceed the longest sequence, dealt into shards of
bounded size and packed there, longest piece first.  A piece goes to the open
sequence with the least room that still holds it.  If there is none, a new
sequence opens, of the length that costs least per token it can expect to hold.
In the end every sequence is shortened to the least permitted length for what
it contains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces that one shard packs together, on average.
SHARD_PIECES = 4_096


@dataclass(frozen=True)
class SequenceCosts:
    """Cost of a sequence of n tokens: a fixed part, n, and n squared over ``attention``."""

    lengths: tuple[int, ...] = (1_024, 2_048, 4_096, 8_192, 16_384, 32_768)
    fixed: float = 64.0
    attention: float = 65_536.0

    def of(self, n: int) -> float:
        return self.fixed + n + n * n / self.attention


def pack(pieces: list[int], costs: SequenceCosts = SequenceCosts()) -> tuple[list[int], list[int], list[int]]:
    """For each piece its sequence's number and its offset there, then the lengths of all sequences.

    Pieces are at most as long as the longest permitted sequence; pieces of
    length 0 take no room.
    """
    lengths = sorted(costs.lengths)
    price = {n: costs.of(n) for n in lengths}
    rest = sum(pieces)
    home, offset = [0] * len(pieces), [0] * len(pieces)
    used: list[int] = []
    size: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence with room r is open
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i], i)):
        need = pieces[i]
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((n for n in lengths if n >= need), key=lambda n: (price[n] / max(1, min(n, rest)), n))
            k = len(used)
            used.append(0)
            size.append(room)
        home[i], offset[i] = k, used[k]
        used[k] += need
        rest -= need
        room -= need
        by_room.setdefault(room, []).append(k)
        rooms |= 1 << room
    return home, offset, [next(n for n in lengths if n >= u) for u in used]


def pack_sequences(docs: DataFrame, doc_id: str, length: Column, costs: SequenceCosts = SequenceCosts()) -> DataFrame:
    """Where each part of each text goes.

    One row per piece: doc_id, start and length of the piece in its text;
    sequence, sequence_length and offset of the piece there.  ``length`` is the
    text's number of tokens; null counts as 0, and such a text gets one piece
    of length 0, so that every row of ``docs`` is placed.
    """
    longest = max(costs.lengths)
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(length.cast("long"), F.lit(0)).alias("tokens"))
    pieces = sized.select(
        "doc_id", "tokens", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), (F.col("tokens") - 1).cast("long")), F.lit(longest))).alias("start")
    ).select("doc_id", "tokens", "start", F.least(F.lit(longest), F.col("tokens") - F.col("start")).alias("length"))
    total = sized.agg(F.sum(F.greatest(F.lit(1), F.ceil(F.col("tokens") / longest)))).first()[0] or 0
    shards = max(1, -(-total // SHARD_PIECES))

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        home, offset, size = pack(rows["length"].to_pylist(), costs)
        home = np.array(home, np.int64)
        return pa.table({
            "doc_id": rows["doc_id"], "start": rows["start"].cast("int64"), "length": rows["length"].cast("int64"),
            "sequence": rows["shard"][0].as_py() + shards * home,
            "sequence_length": np.array(size, np.int64)[home], "offset": np.array(offset, np.int64),
        })

    kind = docs.schema[doc_id].dataType.simpleString()
    # Texts without an id are dealt out by their length, or they would all share a shard.
    unnamed = F.when(F.col("doc_id").isNull(), F.col("tokens"))
    return (
        pieces.select("doc_id", "start", "length", F.pmod(F.xxhash64("doc_id", "start", unnamed), F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(pack_shard, f"doc_id {kind}, start long, length long, sequence long, sequence_length long, offset long")
    )
