"""Exact nearest neighbours of binary codes by Hamming distance.

A code is cut into segments of 16 bits, each with a table of the rows that have
a value there. A query looks up its own segments, then all values that differ
in one bit, in two, and so on. Once every segment has been searched to some
radius, any row not yet met differs by more than a known distance; the search
ends when the k-th best distance found is no larger.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import materialized

SEGMENT = 16
#: Codes in one search table, and queries sent to it at once.
TABLE_ROWS, QUERY_ROWS = 65_536, 4_096
_VALUES = np.arange(1 << SEGMENT, dtype=np.uint32)
_BY_BITS = [_VALUES[np.bitwise_count(_VALUES) == n] for n in range(SEGMENT + 1)]


def segments(codes: np.ndarray) -> np.ndarray:
    """The 16-bit segments of (rows, words) 64-bit codes."""
    shifts = np.arange(0, 64, SEGMENT, dtype=np.uint64)
    return ((codes[:, :, None] >> shifts) & np.uint64((1 << SEGMENT) - 1)).reshape(len(codes), -1).astype(np.uint32)


def nearest(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, distance, id) of the ``k`` nearest codes of every query; ties go to the smaller id."""
    keys, wanted = segments(codes), segments(queries)
    n_segments = keys.shape[1]
    order = [np.argsort(keys[:, s], kind="stable") for s in range(n_segments)]
    bounds = [np.concatenate([[0], np.cumsum(np.bincount(keys[:, s], minlength=1 << SEGMENT))]) for s in range(n_segments)]
    found = [np.zeros(0, np.int64)] * 3
    done: list[tuple[np.ndarray, ...]] = []
    open_ = np.arange(len(queries))
    for radius in range(SEGMENT + 1):
        for s in range(n_segments):
            values = wanted[open_, s][:, None] ^ _BY_BITS[radius]
            first, size = bounds[s][values], np.diff(bounds[s])[values]
            query = np.repeat(open_, size.sum(axis=1))
            first, size = first.ravel(), size.ravel()
            start = np.cumsum(size) - size
            row = order[s][np.arange(size.sum()) + np.repeat(first - start, size)]
            # A row is taken where its closest segment is searched first.
            apart = np.bitwise_count(keys[row] ^ wanted[query])
            new = (apart[:, :s] > radius).all(axis=1) & (apart[:, s + 1 :] >= radius).all(axis=1)
            fresh = query[new], apart[new].sum(axis=1, dtype=np.int64), ids[row[new]]
            found = [np.concatenate(pair) for pair in zip(found, fresh, strict=True)]
            by = np.lexsort((found[2], found[1], found[0]))
            found = [x[by] for x in found]
            starts = np.searchsorted(found[0], found[0])
            best = np.arange(len(starts)) - starts < k
            found = [x[best] for x in found]
            # Every code within this distance has a segment within the searched radius.
            covered = n_segments * radius + s
            count = np.bincount(found[0], minlength=len(queries))
            last = np.full(len(queries), np.iinfo(np.int64).max)
            ends = np.cumsum(count) - 1
            last[count == k] = found[1][ends[count == k]]
            ready = last <= covered
            mine = ready[found[0]]
            done.append(tuple(x[mine] for x in found))
            found = [x[~mine] for x in found]
            open_ = open_[~ready[open_]]
            if not len(open_):
                break
        if not len(open_):
            break
    return tuple(np.concatenate(x) for x in zip(*done, found, strict=True))


def sign_codes(vectors: DataFrame, bits: int) -> DataFrame:
    """(vec_id, code): a bit per element, set where it is above 0, in 64-bit words.

    Rows with a null vec_id or vector, a null element or another length have no code.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, bits) > 0
            padded = np.zeros((len(rows), math.ceil(bits / 64) * 64), bool)
            padded[:, :bits] = rows
            packed = np.packbits(padded, axis=1, bitorder="little").view(np.int64)
            ends = pa.array(np.arange(len(rows) + 1) * packed.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.ListArray.from_arrays(ends, pa.array(packed.ravel()))], names=["vec_id", "code"]
            )

    whole = (F.size("embedding") == bits) & ~F.exists("embedding", lambda x: x.isNull())
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    return vectors.filter(F.col("vec_id").isNotNull() & whole).select(*columns).mapInArrow(code, "vec_id long, code array<long>")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, width)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, bits: int = 64) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``: query_id, rank, vec_id, distance.

    Both have vec_id and embedding, compared by the signs of their ``bits``
    elements. ``rank`` is 1 to ``k`` by distance, then vec_id; with fewer rows,
    all are returned. A query that is itself in ``vectors`` is among its
    neighbours. Rows without a code (see sign_codes) neither ask nor answer.
    A vec_id that repeats with one vector answers once.

    Of rows with equal codes only the ``k`` smallest ids can be answers, and
    queries with equal codes are asked once, so copies cost next to nothing.
    """
    width = math.ceil(bits / 64)
    same = Window.partitionBy("code").orderBy("vec_id")
    answers = materialized(
        sign_codes(vectors, bits).distinct().withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k).drop("n")
    )
    asked = materialized(sign_codes(queries, bits))
    distinct = materialized(asked.select("code").distinct())
    tables, groups = (math.ceil(t.count() / n) or 1 for t, n in ((answers, TABLE_ROWS), (distinct, QUERY_ROWS)))

    def block(among: int, salt: int):
        return F.pmod(F.xxhash64("code", F.lit(salt)), F.lit(among))

    left = answers.select("vec_id", "code", block(tables, 1).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("turn"))
    right = distinct.select("code", block(groups, 2).cast("int").alias("turn"), F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("part"))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out = {"code": [], "distance": [], "vec_id": []}
        if len(rows) and len(wanted):
            codes, ids = _matrix(rows["code"], width), rows["vec_id"].to_numpy()
            for at in range(0, len(wanted), 64):
                part = wanted["code"].slice(at, 64)
                query, distance, found = nearest(codes, ids, _matrix(part, width), k)
                out["code"].append(part.combine_chunks().take(pa.array(query)))
                out["distance"].append(pa.array(distance, pa.int32()))
                out["vec_id"].append(pa.array(found, pa.int64()))
        kinds = {"code": pa.list_(pa.int64()), "distance": pa.int32(), "vec_id": pa.int64()}
        return pa.table({c: pa.chunked_array(parts, kinds[c]) for c, parts in out.items()})

    found = (
        left.withColumn("part", F.col("part").cast("int"))
        .groupBy("part", "turn")
        .cogroup(right.groupBy("part", "turn"))
        .applyInArrow(search, "code array<long>, distance int, vec_id long")
    )
    best = Window.partitionBy("code").orderBy("distance", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return asked.withColumnRenamed("vec_id", "query_id").join(ranked, "code").select("query_id", "rank", "vec_id", "distance")
