"""Mix sources of text to target weights, in blocks of a fixed number of words.

The texts of a source form one long sequence of words, cut into blocks of equal
length. Each output shard draws how many blocks it takes of each source from a
multinomial distribution over what the sources still have to give, so that the
totals meet the targets. A source's n-th slot is mapped to a block by a
pseudorandom permutation of its blocks, one permutation per pass, and the
blocks are joined by number. The order of texts is never shuffled as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm import words
from repopulse.llm.offsets import CELL_ROWS, running_total
from repopulse.llm.repeats import without_repeats
from repopulse.session import materialized

#: Blocks in an output shard.
SHARD_BLOCKS = 4_096

_SLOTS = "source_no int, block long, pass int, shard int, turn long, up_to long"


@dataclass(frozen=True)
class Mix:
    """``documents``: per input row its doc_id, text_hash, size, source_size, target and ``row``.

    ``spans``: per piece of a document in the mix: row, doc_id, text_hash, shard,
    turn, pass, first_word and n_words. A shard's pieces are read by turn, then first_word.
    """

    documents: DataFrame
    spans: DataFrame


def targets(sizes: list[int], weights: tuple[float, ...], share: float, limit: float) -> list[float]:
    """Words to take of each source: ``share`` of all words by weight, at most ``limit`` times its size.

    Weights repeat over the sources. What a source can't give goes to the others by weight.
    """
    weight = np.resize(np.array(weights, float), len(sizes))
    most = limit * np.array(sizes, float)
    out, open_, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), share * float(sum(sizes))
    while open_.any():
        part = left * weight / weight[open_].sum()
        full = open_ & (part > most)
        if not full.any():
            out[open_] = part[open_]
            break
        out[full] = most[full]
        left -= most[full].sum()
        open_ &= ~full
    return out.tolist()


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to n - 1, chosen by ``key``, sends each index."""
    half = np.uint64(max(1, math.ceil(math.log2(max(n, 2)) / 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & low
        for turn in range(4):
            left, right = right, left ^ (words.mix(right + np.uint64((key * 4 + turn) % (1 << 62))) & low)
        out[todo] = (left << half) | right
        todo &= out >= n
    return out.astype(np.int64)


def drawn(left: np.ndarray, room: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``room`` blocks come from each source, by what the sources have ``left`` and never more than that."""
    taken = np.zeros_like(left)
    while short := room - int(taken.sum()):
        open_ = left - taken
        taken += np.minimum(rng.multinomial(short, open_ / open_.sum()), open_)
    return taken


def shard_draw(shard: int, slots: list[int], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first slot, number of slots) of each source in a shard; all shards together use up every source's ``slots``.

    The blocks are drawn for half of the shards, then for half of these, down to
    the one asked for. Any shard can thus be drawn by itself.
    """
    first, left = np.zeros(len(slots), np.int64), np.array(slots, np.int64)
    low, high = 0, math.ceil(sum(slots) / SHARD_BLOCKS)
    while high - low > 1:
        middle = (low + high) // 2
        part = drawn(left, (middle - low) * SHARD_BLOCKS, np.random.default_rng([seed, low, high]))
        if shard < middle:
            left, high = part, middle
        else:
            first, left, low = first + part, left - part, middle
    return first, left


def _slots(sizes: list[int], wanted: list[int], block: int, seed: int, spark) -> DataFrame:
    """One row per block in the mix; ``up_to`` is how many of its words are taken."""
    blocks = [math.ceil(size / block) for size in sizes]
    # A pass takes each block once, the short last one at its end.
    counts = [w // s * b + math.ceil(w % s / block) if s else 0 for s, w, b in zip(sizes, wanted, blocks, strict=True)]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (s for batch in batches for s in batch.column("id").to_pylist()):
            first, taken = shard_draw(shard, counts, seed)
            for source in np.flatnonzero(taken).tolist():
                n, size = blocks[source], sizes[source]
                slot = np.arange(first[source], first[source] + taken[source])
                turn, index = slot // n, slot % n
                at = index.copy()
                whole = size // block
                for one in np.unique(turn).tolist():
                    here = (turn == one) & (index < whole)
                    at[here] = permuted(index[here], whole, hash((seed, source, one)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(slot), source), pa.int32()),
                        pa.array(at),
                        pa.array(turn, pa.int32()),
                        pa.array(np.full(len(slot), shard), pa.int32()),
                        pa.array(words.mix(slot.astype(np.uint64) + np.uint64(source << 40)).view(np.int64)),
                        pa.array(np.minimum(block, wanted[source] - turn * size - index * block)),
                    ],
                    names=["source_no", "block", "pass", "shard", "turn", "up_to"],
                )

    return spark.range(math.ceil(sum(counts) / SHARD_BLOCKS)).mapInArrow(fill, _SLOTS)


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    limit: float = 2,
    block: int = 2_048,
    seed: int = 0,
) -> Mix:
    """Take words of ``docs`` (doc_id, source, text) so that each source meets its target.

    Sources in code point order, null last, have ``weights`` in turn. Together
    they give ``share`` times all words, and none more than ``limit`` times its
    own. Each source gives its target to the word; a document is used again
    only after all of its source has been used. The same input and seed give
    the same mix.

    A null text has no words; documents without words take no part but are
    listed. Repeated rows take part like any others. An empty table gives an
    empty mix. Sources are listed on the driver: a mix has a bounded number.
    """
    spark = docs.sparkSession
    sized = materialized(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.xxhash64("text").alias("text_hash"),
            words.word_count("text").alias("size"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in found]
    goal = targets(sizes, weights, share, limit)
    sources = spark.createDataFrame(
        [(i, r.source, r["size"], g) for i, (r, g) in enumerate(zip(found, goal, strict=True))],
        "source_no int, name string, source_size long, target double",
    )
    cells = math.ceil(sum(r.n for r in found) / CELL_ROWS) or 1
    documents = sized.join(sources, sized.source.eqNullSafe(sources.name)).drop("name")
    placed = running_total(
        documents.filter("size > 0").withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(cells))),
        "source_no",
        "cell",
        [F.col("doc_id"), F.col("text_hash"), F.col("row")],
        F.col("size"),
    )
    blocks = placed.select(
        "row", "doc_id", "text_hash", "source_no", "size", "before",
        F.explode(F.expr(f"sequence(before div {block}, (before + size - 1) div {block})")).alias("block"),
    )
    start = F.greatest("before", F.col("block") * block)
    end = F.least(F.col("before") + F.col("size"), F.col("block") * block + F.col("up_to"))
    # Merged, since Spark can't know how many slots each shard will have, and would send all of them to every task.
    slots = _slots(sizes, [round(g) for g in goal], block, seed, spark).hint("merge")
    spans = (
        blocks.join(slots, ["source_no", "block"])
        .withColumn("first_word", start - F.col("before"))
        .withColumn("n_words", end - start)
        .filter("n_words > 0")
        .select("row", "doc_id", "text_hash", "shard", "turn", "pass", "first_word", "n_words")
    )
    return Mix(documents, spans)


def taken(mixed: Mix) -> DataFrame:
    """Per document of the mix: doc_id, size, source_size, target and the words ``taken``, repeats counted."""
    used = mixed.spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return mixed.documents.join(used, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The pieces of text in the mix, one row each with all columns of ``docs``.

    ``text`` is cut to the piece and ``n_chars``, where there is one, counts its
    characters. Of rows equal in doc_id and text, one gives the pieces of all.
    """
    columns = docs.columns
    docs = without_repeats(docs)
    cuts = spans.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.collect_list(F.struct("first_word", "n_words")).alias("cuts")
    )
    joined = docs.join(cuts, docs["doc_id"].eqNullSafe(cuts["id"]) & (F.xxhash64(docs["text"]) == cuts["hash"]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("cuts").to_pylist()
            held = dict(zip(columns, batch.column("doc").flatten(), strict=True))
            for block in words.split(held["text"], words.NOT_SPACE):
                rows, texts = [], []
                for i in range(block.n_texts):
                    for piece in pieces[block.first + i]:
                        first = block.bounds[i] + piece["first_word"]
                        last = first + piece["n_words"] - 1
                        rows.append(block.first + i)
                        texts.append(block.data[block.start[first] : block.end[last]].tobytes().decode())
                text = pa.array(texts, pa.string())
                new = {"text": text, "n_chars": pa.compute.utf8_length(text).cast(pa.int64())}
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays([new[c] if c in new else held[c].take(at) for c in columns], names=columns)

    doc = F.struct(*(docs[c].alias(c) for c in columns)).alias("doc")
    return joined.select(doc, cuts["cuts"]).mapInArrow(cut, docs.schema)
