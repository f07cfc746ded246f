"""Group documents whose 64-bit text fingerprints differ in a few bits.

A fingerprint holds, per bit, what most of a text's word shingles hash to, so
similar texts get similar fingerprints. Those within a small radius are found
with covering masks: each mask hides some of the bits, and for any few bits
there is a mask that hides them all. Two fingerprints that differ in no more
bits therefore agree under some mask, so no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repopulse.llm import words
from repopulse.operators.components import components
from repopulse.session import materialized

BITS, SEED = 64, 42
#: Fingerprints that agree under one mask and are compared at once; more are told apart by further masks.
CROWD = 1_024

_LOWER = words.LOWER.tobytes()


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The bits that are set in more than half of the hashes of a text's shingles.

    Words are runs of characters other than white space, A-Z in lower case.
    Repeated shingles count each time. A text of fewer words is one shingle;
    one without words has fingerprint zero.
    """
    parts = (text or "").encode().translate(_LOWER).split()
    if not parts:
        return 0
    runs = zip(*(parts[i:] for i in range(min(shingle_words, len(parts)))), strict=False)
    hashes = np.fromiter((xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), words.BLOCK_BYTES // BITS):
        block = hashes[at : at + words.BLOCK_BYTES // BITS].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return docs.mapInArrow(sign, "doc_id long, print long")


def covering_masks(places: Sequence[int], radius: int) -> list[int]:
    """Masks over the bits at ``places``; any ``radius`` of them are absent from one mask at least.

    Each place gets a non-zero vector of ``radius + 1`` bits, and each such
    vector gives a mask: the places whose vectors have an odd number of bits in
    common with it. For ``radius`` places there is always a vector that shares
    an even number with all of them.
    """
    vectors = range(1, 1 << (radius + 1))
    return [sum(1 << p for i, p in enumerate(places) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def finer_masks(mask: int, radius: int) -> list[int]:
    """``mask`` extended by covering masks over the bits that it hides."""
    hidden = [p for p in range(BITS) if not mask >> p & 1]
    return [mask | more for more in covering_masks(hidden, radius)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _seen_under(masks: list[int]) -> Column:
    """What each mask leaves of a fingerprint, as an array."""
    return F.array(*(F.col("print").bitwiseAND(F.lit(_signed(m))) for m in masks))


def close_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """Per fingerprint, the position of the first one that a chain of links reaches."""
    group = np.full(len(prints), -1)
    for first in range(len(prints)):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        while queue:
            open_ = np.flatnonzero(group < 0)
            found = open_[np.bitwise_count(prints[open_] ^ prints[queue.pop()]) <= radius]
            group[found] = first
            queue.extend(found.tolist())
    return group


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``radius`` of each other.

    Groups of up to CROWD fingerprints under a mask are compared at once. The
    members of a larger group are told apart by finer masks. What these still
    leave together differs in so few bits (16 for a radius of three) that its
    size has a fixed bound, so the work grows with the number of fingerprints.
    """
    masks = covering_masks(range(BITS), radius)
    under = prints.select("print", F.posexplode(_seen_under(masks)).alias("mask", "value"))
    sizes = under.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    finer = F.array(*(_seen_under(finer_masks(m, radius)) for m in masks))
    groups = (
        under.join(materialized(sizes), ["mask", "value"])
        .select("print", "mask", F.posexplode(F.when(F.col("n") > CROWD, F.get(finer, F.col("mask"))).otherwise(F.array("value"))).alias("finer", "value"))
        .groupBy("mask", "finer", "value")
        .agg(F.collect_list("print").alias("prints"))
        .filter("size(prints) > 1")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for together in batch.column("prints"):
                own = together.values.to_numpy()
                group = close_groups(own.view(np.uint64), radius)
                linked = np.flatnonzero(group != np.arange(len(group)))
                yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[group[linked]])], names=["a", "b"])

    return groups.select("prints").mapInArrow(link, "a long, b long")


def similar_fingerprints(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id.

    ``fingerprint`` is written as 16 hexadecimal digits. Documents are linked
    if their fingerprints differ in at most ``radius`` bits; ``component_id`` is
    the smallest doc_id that a chain of links reaches, the document's own included.

    Null texts and texts without words have fingerprint zero and are linked
    like others. Each row is judged by its own text, also where a doc_id is
    missing or repeated; a missing one is never a component_id, which is null
    if the whole group has none. Other columns are ignored.
    """
    signed = materialized(_fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle_words))
    prints = materialized(signed.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(_links(prints.select("print"), radius)).withColumnRenamed("node", "print")
    rooted = materialized(prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(smallest, "root").select("print", "component_id")
    return signed.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
