"""Group documents whose word shingles are nearly the same.

Every document keeps a sketch: the smallest hashes of its distinct shingles,
all from one hash function. Documents with equal sets are merged first. Among
the rest, inverted lists of the sketch values bring together documents that
share enough of them, an estimate from the joint sketch of two documents drops
unlike pairs, and the full sets decide.

Two similar documents share many sketch values, so each document enters only
the lists of its rarest ones: as many as make sure that two documents with
enough values in common meet. Common lines and passages, whose values are
frequent, thereby bring nobody together. Lists that mostly hold the same
documents are read as one group, and a large group is compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm import words
from repopulse.operators.components import components
from repopulse.session import materialized

SKETCH = 32
#: Chance that a pair just at the threshold shares too few sketch values to meet.
MISS = 1e-7
#: Largest group of documents compared at once: so many shingles, so many documents.
BLOCK_SHINGLES, BLOCK_DOCS = 1_000_000, 4_096

_SIGNATURE = "doc_id long, n_shingles long, sum_a long, sum_b long, sketch array<long>"
_END = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``length`` words.

    A text of fewer words has its whole sequence as one; one without words has none.
    """
    for block in words.split(texts, words.NOT_SPACE):
        at, hashes = words.runs(block, length)
        cuts = np.searchsorted(at, block.bounds)
        for i in range(block.n_texts):
            first, last = block.bounds[i], block.bounds[i + 1]
            if last - first >= length:
                yield np.unique(hashes[cuts[i] : cuts[i + 1]])
            elif last > first:
                whole = np.full(1, last - first, np.uint64)
                for h in block.hash[first:last]:
                    whole = words.mix(whole + h)
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def least_shared(similarity: float, size: int = SKETCH, miss: float = MISS) -> int:
    """Sketch values that two documents at ``similarity`` share at least, but for a chance of ``miss``."""
    total = 0.0
    for shared in range(size + 1):
        total += math.comb(size, shared) * similarity**shared * (1 - similarity) ** (size - shared)
        if total > miss:
            return max(1, shared)
    return size


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, twins, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), length):
                sizes.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                twins.append(np.bitwise_xor.reduce(words.mix(shingles)))
                sketches.append(shingles[:SKETCH])
            ends = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
            values = np.concatenate(sketches or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(twins, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "sketch"],
            )

    return docs.mapInArrow(sign, _SIGNATURE)


def _estimates(sketch: np.ndarray, others: np.ndarray, n: int, sizes: np.ndarray) -> np.ndarray:
    """Similarity of one document to others: the shared part of their joint sketch."""
    place = np.searchsorted(sketch, others)
    shared = (sketch[np.minimum(place, SKETCH - 1)] == others) & (others != _END)
    earlier = np.cumsum(shared, axis=1) - shared
    kept = shared & (place + np.arange(SKETCH) - earlier < SKETCH)
    union = n + sizes - shared.sum(axis=1)
    return kept.sum(axis=1) / np.clip(union, 1, SKETCH)


def similar_groups(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Per set, the first set that a chain of links reaches; a link is a Jaccard similarity of at least ``similarity``."""
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    sketches = np.full((len(sets), SKETCH), _END, np.uint64)
    for i, s in enumerate(sets):
        sketches[i, : min(SKETCH, len(s))] = s[:SKETCH]
    lowest = least_shared(similarity) / SKETCH
    percent = round(100 * similarity)
    group = np.full(len(sets), -1)
    marked = np.zeros(len(ids) + 1, bool)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        while queue:
            i = queue.pop()
            open_ = np.flatnonzero((group < 0) & (sizes >= similarity * sizes[i] - 1) & (sizes[i] >= similarity * sizes - 1))
            if not len(open_):
                continue
            open_ = open_[_estimates(sketches[i], sketches[open_], sizes[i], sizes[open_]) >= lowest]
            if not len(open_):
                continue
            own = ids[bounds[i] : bounds[i + 1]]
            marked[own] = True
            starts = np.concatenate([[0], np.cumsum(sizes[open_])])
            at = np.arange(starts[-1]) + np.repeat(bounds[open_] - starts[:-1], sizes[open_])
            both = np.add.reduceat(marked[ids[at]].astype(np.int64), starts[:-1])
            marked[own] = False
            found = open_[100 * both >= percent * (sizes[i] + sizes[open_] - both)]
            group[found] = first
            queue.extend(found.tolist())
    return group


def _links(candidates: DataFrame, length: int, similarity: float) -> DataFrame:
    """Compare the full sets of each block of candidates; each found group hangs on its first document."""

    def compare(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table.column("text"), length))
        ids = table.column("doc_id").to_numpy()
        group = similar_groups(sets, similarity)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": pa.array(ids[linked]), "b": pa.array(ids[group[linked]])})

    return candidates.groupBy("list", "low", "high").applyInArrow(compare, "a long, b long")


def _candidates(sketches: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, list, low, high): which blocks of which groups each document is compared in."""
    enough = least_shared(similarity)
    values = sketches.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    needed = F.least(F.lit(enough), F.ceil(F.round(F.lit(similarity) * F.col("n_shingles"), 6))).cast("int")
    rarest = (
        values.join(counts, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared"))
        .filter(F.size("shared") >= needed)
        .select("doc_id", "n_shingles", F.slice("shared", F.lit(1), F.size("shared") - needed + 1).alias("shared"))
    )
    entries = materialized(
        rarest.select(
            "doc_id", "n_shingles", F.element_at("shared", -1)["value"].alias("lead"), F.explode("shared.value").alias("value")
        )
    )
    leads = (
        entries.groupBy("value", "lead")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value")
        .agg(F.max(F.struct("n", "lead"))["lead"].alias("list"), F.sum("n").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    members = materialized(entries.join(leads, "value").select("doc_id", "n_shingles", "list").distinct())
    blocks = F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCS))
    lists = members.groupBy("list").agg(F.count(F.lit(1)).alias("n"), blocks.cast("int").alias("blocks")).filter("n > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Two blocks are compared together; a group of several has no need of a block by itself.
    return (
        members.join(lists, "list")
        .select("doc_id", "list", "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .filter("blocks = 1 OR own != other")
        .select("doc_id", "list", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of distinct ``shingle_words``-word
    shingles (A-Z in lower case) have a Jaccard similarity of at least
    ``similarity``, a whole number of hundredths. ``component_id`` is the
    smallest doc_id that a chain of links reaches and ``kept`` marks it.

    A text of fewer words counts as one shingle. A null text or one without
    words has none and is linked with nothing. A row without doc_id is linked
    with nothing, has a null component_id and is kept. Rows that repeat a
    doc_id count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = materialized(_signatures(docs, shingle_words))
    same = ["n_shingles", "sum_a", "sum_b"]
    copies = materialized(
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    classes = signatures.join(copies, same, "left")
    sketches = classes.filter("n_shingles > 0 AND doc_id IS NOT NULL AND (first IS NULL OR first = doc_id)")
    candidates = _candidates(sketches.select("doc_id", "n_shingles", "sketch"), similarity)
    links = _links(candidates.join(docs, "doc_id"), shingle_words, similarity)
    roots = components(links)
    first = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return (
        classes.select("doc_id", "n_shingles", first.alias("node"))
        .join(roots, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
