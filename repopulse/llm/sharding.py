"""Deal rows to shards on a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring. A row goes to the next point
clockwise from the hash of its key; if that shard is full, it goes on to the
next point whose shard has room. The shards' loads are bounded so tightly that
their row counts differ by one at most, yet only the rows that overflow leave
the shard that their key names.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm import words
from repopulse.llm.offsets import CELL_ROWS, running_total

#: Points of each shard on the ring.
POINTS = 64


@dataclass(frozen=True)
class Piece:
    """Rows ``first`` to ``end`` of an arc, by rank, go to ``shard`` from ``slot`` on."""

    arc: int
    first: int
    end: int
    shard: int
    slot: int


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions of all points and the shard at each; more shards add points and move none."""
    shard = np.repeat(np.arange(shards, dtype=np.uint64), points)
    at = words.mix(words.mix(shard + np.uint64(1)) + np.tile(np.arange(points, dtype=np.uint64), shards))
    order = np.argsort(at, kind="stable")
    return at[order], shard[order].astype(np.int64)


def deal(counts: list[int], owner: list[int], room: list[int]) -> list[Piece]:
    """Place the rows of every arc: at home while there is room, else clockwise at the next shard with room."""
    left, placed, over = list(room), [], []
    for arc, (n, shard) in enumerate(zip(counts, owner, strict=True)):
        home = min(n, left[shard])
        left[shard] -= home
        placed.append((arc, 0, home, shard))
        over.append((arc, home, n))
    for arc, first, end in over:
        step = arc
        while first < end:
            step = (step + 1) % len(owner)
            n = min(end - first, left[owner[step]])
            left[owner[step]] -= n
            placed.append((arc, first, first + n, owner[step]))
            first += n
    filled, pieces = [0] * len(room), []
    for arc, first, end, shard in placed:
        if end > first:
            pieces.append(Piece(arc, first, end, shard, filled[shard]))
            filled[shard] += end - first
    return pieces


def ring_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """All columns of ``docs`` plus ``shard``, 0 to ``shards`` - 1, and ``slot``, gapless from 0 in each shard.

    The key is doc_id; a null is a key like any other, and rows that repeat a
    key lie side by side on the ring. Shards' row counts differ by one at most.
    Columns of ``docs`` named shard or slot are replaced.

    Per point of the ring one count reaches the driver and at most a few pieces
    go back, whatever the number of rows.
    """
    at, owner = ring(shards)
    docs = docs.drop("shard", "slot")

    @F.arrow_udf(T.LongType())
    def arc_of(hashes: pa.Array) -> pa.Array:
        place = words.mix(hashes.to_numpy(zero_copy_only=False).view(np.uint64))
        return pa.array(np.searchsorted(at, place) % len(at))

    key = F.xxhash64("doc_id")
    found = dict(docs.select(arc_of(key).alias("arc")).groupBy("arc").count().collect())
    counts = [found.get(arc, 0) for arc in range(len(at))]
    total = sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    pieces = docs.sparkSession.createDataFrame(
        [(p.arc, p.first, p.end, p.shard, p.slot) for p in deal(counts, owner.tolist(), room)],
        "_arc long, _first long, _end long, shard int, _slot long",
    )
    cells = math.ceil(total / len(at) / CELL_ROWS) or 1
    ranked = running_total(
        docs.select(F.struct("*").alias("_doc"), arc_of(key).alias("_arc"), F.pmod(key, F.lit(cells)).alias("_cell")),
        "_arc",
        "_cell",
        [F.xxhash64("_doc.doc_id"), F.xxhash64("_doc")],
        F.lit(1),
    )
    return ranked.join(pieces, "_arc").filter("before >= _first AND before < _end").select(
        "_doc.*", "shard", (F.col("_slot") + F.col("before") - F.col("_first")).alias("slot")
    )
