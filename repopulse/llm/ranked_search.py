"""The highest-scoring documents for each text of a query set, without scoring every document.

Documents are searched in blocks. In a block every term has a list of its
documents by falling impact. A query reads its terms' lists from the top, and
looks up each document that it meets in all of them. The best position of a
list is the last one before which everything has been met, by reading or by
looking up. No document that was never met can score more than the impacts at
the best positions together; the search ends when that is less than the k-th
best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm import words
from repopulse.session import materialized

#: Documents searched together, and the entries that their lists may hold in all before a new block begins.
BLOCK_DOCS, BLOCK_ENTRIES = 8_192, 4_000_000
#: Query terms that are sent to all tasks at once, 16 bytes each. More are searched for in turns.
QUERY_TERMS = 1_000_000
#: Positions read from each list before the first check; each further reading is twice as long.
FIRST_READING = 64


class Impacts:
    """The impact lists of one block of documents.

    ``bounds[i]:bounds[i + 1]`` are the entries of document ``i``: ``term``,
    ``impact``, and ``place``, where the entry stands in the lists. The lists
    of all terms lie one after another: ``starts[t]:starts[t + 1]`` is that of
    term ``t``, with ``doc`` and ``falling`` impacts.
    """

    def __init__(self, bounds: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.bounds, self.term, self.impact = bounds, term, impact
        docs = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.lexsort((-impact, term))
        self.doc, self.falling = docs[order], impact[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All entries of ``docs``, and where those of each begin."""
        sizes = self.bounds[docs + 1] - self.bounds[docs]
        first = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.bounds[docs] - first, sizes), first


def best_documents(lists: Impacts, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, score) of the documents met; the ``k`` best of the block and all that tie with them are among them.

    ``weights`` has a weight for every term, and ``terms`` are those of the query.
    """
    own = np.zeros_like(weights)
    own[terms] = weights[terms]
    terms = terms[(own[terms] > 0) & (lists.starts[terms + 1] > lists.starts[terms])]
    first, end = lists.starts[terms], lists.starts[terms + 1]
    best, seen, met = first.copy(), np.zeros(len(lists.place), bool), np.zeros(len(lists.bounds), bool)
    docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    read, step = 0, FIRST_READING
    while len(terms):
        rows = np.concatenate([lists.doc[min(a + read, b) : min(a + read + step, b)] for a, b in zip(first, end, strict=True)])
        new = np.unique(rows[~met[rows]])
        if len(new):
            met[new] = True
            entries, begins = lists.entries(new)
            docs.append(new)
            scores.append(np.add.reduceat(own[lists.term[entries]] * lists.impact[entries], begins))
            seen[lists.place[entries]] = True
        for i, stop in enumerate(end):
            unseen = np.flatnonzero(~seen[best[i] : stop])
            best[i] = best[i] + unseen[0] if len(unseen) else stop
        left = best < end
        # best is the first position not met, so the one before it is the best position.
        bound = (own[terms[left]] * lists.falling[np.maximum(best[left] - 1, first[left])]).sum()
        found = np.concatenate(scores)
        if not left.any() or (len(found) >= k and bound < np.partition(found, len(found) - k)[len(found) - k]):
            break
        read, step = read + step, 2 * step
    return np.concatenate(docs), np.concatenate(scores)


def _query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, term): the distinct terms of every item, hashed."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.split(batch.column("text"), words.ALPHANUMERIC):
                items = batch.column("item_id").take(pa.array(block.first + block.text_of))
                yield pa.RecordBatch.from_arrays([items, pa.array(block.hash.view(np.int64))], names=["item_id", "term"])

    items = queries.filter("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    return items.mapInArrow(read, "item_id long, term long").distinct()


def _counted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): length of each document, and which terms of the sorted ``vocabulary`` it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value
        for batch in batches:
            for block in words.split(batch.column("text"), words.ALPHANUMERIC):
                at = np.minimum(np.searchsorted(wanted, block.hash), len(wanted) - 1)
                hit = wanted[at] == block.hash
                keys, counts = np.unique(block.text_of[hit] * len(wanted) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(block.n_texts + 1) * len(wanted)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.n_texts),
                        pa.array(np.diff(block.bounds), pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(keys % len(wanted), pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches in tables of about BLOCK_DOCS rows, or fewer where these hold many entries."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, len(batch), BLOCK_DOCS // 8):
            part = batch.slice(at, BLOCK_DOCS // 8)
            if held and (sum(map(len, held)) + len(part) > BLOCK_DOCS or sum(len(b["terms"].flatten()) for b in held) > BLOCK_ENTRIES):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _searched(docs: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """(item_id, doc_id, score): the ``k`` best of every block of ``docs`` for the items of ``asked`` (item_id, term)."""
    vocabulary, term = np.unique(asked["term"].to_numpy().view(np.uint64), return_inverse=True)
    items, item = np.unique(asked["item_id"].to_numpy(), return_inverse=True)
    order = np.argsort(item, kind="stable")
    queries = term[order], np.searchsorted(item[order], np.arange(len(items) + 1))

    counted = materialized(_counted(docs, vocabulary))
    total = counted.filter("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[holders["term"].to_numpy()] = holders["n"].to_numpy()
    weights = np.floor(1_000 * np.log((2 * total.docs + 2) / (2 * df + 1))).astype(np.int64)
    sent = docs.sparkSession.sparkContext.broadcast((items, *queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, terms, cuts, weights = sent.value
        for block in _blocks(batches):
            held, counts = block["terms"].combine_chunks(), block["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
            length = 50 + 50 * block["n"].to_numpy() * total.docs // max(total.terms, 1)
            impact = 1_000_000_000 * counts // (1_000 * counts + 20 * np.repeat(length, np.diff(bounds)))
            lists = Impacts(bounds, held.flatten().to_numpy(), impact, len(weights))
            ids = block["doc_id"].to_numpy()
            for i, item in enumerate(items):
                found, scores = best_documents(lists, terms[cuts[i] : cuts[i + 1]], weights, k)
                best = np.lexsort((ids[found], -scores))[:k]
                best = best[scores[best] > 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best), item)), pa.array(ids[found[best]]), pa.array(scores[best])], names=["item_id", "doc_id", "score"]
                )

    # Few large blocks: each has its own k best documents for every item.
    blocks = math.ceil(total.docs / BLOCK_DOCS) or 1
    return counted.filter("size(terms) > 0").coalesce(blocks).mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` rows of ``docs`` (doc_id, text) that match each item of ``queries`` (item_id, text) best: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. A term weighs more the fewer documents hold it, and counts for more
    the more often it occurs in a document, the shorter this is. Scores are
    whole numbers; ``rank`` is 1 to ``k`` by score, then doc_id. Documents
    without any of an item's terms, or with a score of 0, are not returned.

    Null and empty texts hold no terms. Rows that share an item_id are one item
    with the terms of all of them. Rows of ``queries`` without an item_id are
    not asked, and rows of ``docs`` without a doc_id are left out altogether;
    each row that repeats a doc_id is a document. Other columns are ignored.
    """
    docs = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = materialized(_query_terms(queries))
    turns = math.ceil(asked.count() / QUERY_TERMS)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for turn in range(turns):
        part = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).toArrow()
        if len(part):
            found = found.unionByName(_searched(docs, part, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
