"""Find the passages of benchmark items that occur in documents.

Both sides are fingerprinted by winnowing: of every few consecutive k-word runs
the one with the smallest hash is kept. A shared passage as long as a window of
an item holds such a run at the same place on both sides, so matching
fingerprints find every shared window, while most runs of a document are never
looked up. Hits are then extended to whole windows.

Document fingerprints are first looked up in a bitmap of the benchmark's, whose
size is fixed, so only probable hits are joined with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm import words
from repopulse.session import materialized

#: Words of a fingerprinted run, at most.
RUN = 9
#: Bits of the lookup table, 8 MB. A benchmark too large for it only sends more rows to the join.
BITS = 1 << 26


def winnowed(hashes: np.ndarray, starts: np.ndarray, among: int) -> np.ndarray:
    """Which runs have the smallest hash of some ``among`` consecutive runs of one text.

    ``starts`` are the runs' first words; consecutive runs of a text differ by one.
    """
    n = len(hashes) - among + 1
    chosen = np.zeros(len(hashes), bool)
    if n <= 0:
        return chosen
    whole = starts[among - 1 :] - starts[:n] == among - 1
    least = hashes[:n].copy()
    for i in range(1, among):
        np.minimum(least, hashes[i : i + n], out=least)
    for i in range(among):
        chosen[i : i + n] |= whole & (hashes[i : i + n] == least)
    return chosen


def fingerprints(block: words.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the winnowed runs that stand for every ``window`` consecutive words."""
    length = min(RUN, window)
    at, hashes = words.runs(block, length)
    chosen = winnowed(hashes, at, window - length + 1)
    return at[chosen], hashes[chosen]


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(item_id, length, hash, whole): every window of every item, and the fingerprints, which are not whole."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.split(batch.column("text"), words.ALPHANUMERIC):
                sizes = np.minimum(np.diff(block.bounds), window)
                for length in np.unique(sizes[sizes > 0]).tolist():
                    for whole, (at, hashes) in ((True, words.runs(block, length)), (False, fingerprints(block, length))):
                        text = block.text_of[at]
                        own = sizes[text] == length
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("item_id").take(pa.array(block.first + text[own])),
                                pa.array(np.full(own.sum(), length), pa.int32()),
                                pa.array(hashes[own].view(np.int64)),
                                pa.array(np.full(own.sum(), whole)),
                            ],
                            names=["item_id", "length", "hash", "whole"],
                        )

    return benchmark.mapInArrow(cut, "item_id long, length int, hash long, whole boolean")


def _bitmap(windows: DataFrame) -> np.ndarray:
    """Bits set at the fingerprints and window hashes; at most BITS / 64 values reach the driver."""
    bit = F.col("hash").bitwiseAND(F.lit(BITS - 1))
    cells = (
        windows.select(F.shiftright(bit, 6).alias("cell"), F.expr("shiftleft(1L, cast(hash & 63 AS int))").alias("bit"))
        .groupBy("cell")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    table = np.zeros(BITS >> 6, np.int64)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return table.view(np.uint64)


def _known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(BITS - 1)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _hits(block: words.Words, lengths: list[int], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, length, hash) of the windows around fingerprints that the benchmark may have."""
    found = []
    text = block.text_of
    for length in lengths:
        run = min(RUN, length)
        places, prints = fingerprints(block, length)
        places = places[_known(table, prints)]
        starts = np.unique((places[:, None] - np.arange(length - run + 1)).ravel())
        starts = starts[(starts >= 0) & (starts + length <= len(text))]
        starts = starts[text[starts] == text[starts + length - 1]]
        value = np.full(len(starts), length, np.uint64)
        for i in range(length):
            value = value * np.uint64(words.BASE) + block.hash[starts + i]
        value = words.mix(value)
        known = _known(table, value)
        found.append((starts[known], np.full(known.sum(), length), value[known]))
    starts, sizes, hashes = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    order = np.argsort(starts, kind="stable")
    return starts[order], sizes[order], hashes[order].astype(np.uint64)


@F.arrow_udf(T.ArrayType(T.StructType().add("first", T.IntegerType()).add("end", T.IntegerType())))
def _merged(windows: pa.Array) -> pa.Array:
    """Spans of words, first to end, covered by each row's sorted windows of (first, length)."""
    sizes = pa.compute.list_value_length(windows).to_numpy(zero_copy_only=False)
    first, length = (x.to_numpy().astype(np.int64) for x in windows.flatten().flatten())
    # Each row's words are numbered far beyond the row before, so that one pass serves all rows.
    row = np.repeat(np.arange(len(windows)) << 32, sizes)
    reach = np.maximum.accumulate(row + first + length)
    opens = np.ones(len(row), bool)
    opens[1:] = (row + first)[1:] > reach[:-1]
    closes = np.append(opens[1:], True)[: len(row)]
    counts = np.bincount(row[opens] >> 32, minlength=len(windows))
    spans = [pa.array(first[opens], pa.int32()), pa.array((reach - row)[closes], pa.int32())]
    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(spans, names=["first", "end"]))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, spans, item_ids.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. ``spans`` are the parts of the document, as first and end word, that
    lie in an occurrence of ``window`` consecutive words of an item; an item of
    fewer words must occur whole. ``item_ids`` are the items found, sorted.

    A null or empty text has no words and no spans; an item without words
    occurs nowhere. Repeated rows each get their own result. Items without an
    item_id count for spans but are not listed. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    windows = materialized(_windows(items, window))
    # At most as many lengths as a window has words.
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    table = docs.sparkSession.sparkContext.broadcast(_bitmap(windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.split(batch.column("text"), words.ALPHANUMERIC):
                starts, sizes, hashes = _hits(block, lengths, table.value)
                cuts = np.searchsorted(starts, block.bounds).astype(np.int32)
                first = starts - block.bounds[block.text_of[starts]] if len(starts) else starts
                window_of = pa.StructArray.from_arrays(
                    [pa.array(first, pa.int32()), pa.array(sizes, pa.int32()), pa.array(hashes.view(np.int64))],
                    names=["first", "length", "hash"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.n_texts),
                        pa.array(np.diff(block.bounds), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(cuts), window_of),
                    ],
                    names=["doc_id", "n_words", "windows"],
                )

    scanned = materialized(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(scan, "doc_id long, n_words long, windows array<struct<first:int,length:int,hash:long>>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    found = (
        scanned.select("row", F.inline("windows"))
        .join(windows.filter("whole").select("item_id", "length", "hash").distinct(), ["length", "hash"])
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set(F.struct("first", "length"))).alias("hits"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
        .select("row", _merged("hits").alias("spans"), "item_ids")
    )
    return scanned.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.expr("cast(array() AS array<struct<first:int,end:int>>)")).alias("spans"),
        F.coalesce("item_ids", F.expr("cast(array() AS array<bigint>)")).alias("item_ids"),
    )


def contaminated(n_words: Column, spans: Column, percent: int = 5) -> Column:
    """Whether at least ``percent`` per cent of a document's words, and one at least, lie in its spans."""
    hit = n_hit(spans)
    return (hit > 0) & (100 * hit >= percent * n_words)


def n_hit(spans: Column) -> Column:
    """Number of words in the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
