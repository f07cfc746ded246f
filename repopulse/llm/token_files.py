"""Write a corpus as token ids in Arrow files and read them back by position.

A file is an Arrow stream of equal-length sequences: fixed-size lists of ids
with a mask of the same length, false where the last sequence is padded. A
memory-mapped file gives any sequence without a copy. Documents follow each
other across sequences; an index beside each file says where each one lies.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repopulse.llm import words

#: Sequences in a record batch.
BATCH = 256
#: Words whose ids a Python worker remembers; beyond it, it starts anew.
REMEMBERED = 2_000_000

_INDEX = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])
_FILES = "part int, path string, n_tokens long"


class WordEncoder:
    """Encode texts by their words between ASCII white space, each distinct word once.

    Right for tokenizers that never join characters across white space and
    drop it, as most word-level and CLIP-style ones do.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.dtype = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def learn(self, block: words.Words, hashes: np.ndarray, at: np.ndarray) -> None:
        """Encode the words at positions ``at`` of the block, whose hashes are new."""
        texts = [block.data[block.start[i] : block.end[i]].tobytes().decode() for i in at]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.array([len(ids) for ids in found], np.int64)
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], self.dtype)])
        order = np.argsort(merged := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes = merged[order]
        self.first = np.concatenate([self.first, first])[order]
        self.size = np.concatenate([self.size, size])[order]

    def encode(self, block: words.Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts of the block, each followed by ``end_id``; number of ids per text)."""
        distinct, at, word = np.unique(block.hash, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > REMEMBERED:
            self.clear()
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != distinct[inside]
        if new.any():
            self.learn(block, distinct[new], at[new])
            place = np.searchsorted(self.hashes, distinct)
        place = place[word]
        size = self.size[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        # Each text's ids start after one end id for every earlier text.
        shift = ends[:-1] + block.text_of
        out = np.full(ends[-1] + block.n_texts, end_id, self.dtype)
        step = np.arange(ends[-1]) - np.repeat(ends[:-1], size)
        out[np.repeat(shift, size) + step] = self.ids[np.repeat(self.first[place], size) + step]
        return out, np.diff(ends[block.bounds]) + 1


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = WordEncoder(Tokenizer.from_file(path))
    return _ENCODERS[path]


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, which Spark may know by the name of its own connector."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


class _Writer:
    """One file and its index, complete under their names only once closed."""

    def __init__(self, folder: str, part: int, dtype: np.dtype, length: int, end_id: int) -> None:
        self.files, self.folder = file_system(folder)
        self.name, self.length, self.end_id = f"{self.folder}/part-{part:06d}", length, end_id
        self.attempt = f".{TaskContext.get().taskAttemptId()}"
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self.out = self.files.open_output_stream(f"{self.name}.arrow{self.attempt}")
        self.index_out = self.files.open_output_stream(f"{self.name}.index{self.attempt}")
        self.stream = pa.ipc.new_stream(self.out, self.schema)
        self.index = pa.ipc.new_stream(self.index_out, _INDEX)
        self.waiting, self.n_waiting, self.written = [], 0, 0

    def _put(self, ids: np.ndarray, n_real: int) -> None:
        lists = pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length)
        mask = pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < n_real), self.length)
        self.stream.write_batch(pa.RecordBatch.from_arrays([lists, mask], schema=self.schema))

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        first = self.written + self.n_waiting + np.cumsum(sizes) - sizes
        self.index.write_batch(pa.RecordBatch.from_arrays([doc_ids, pa.array(first), pa.array(sizes)], schema=_INDEX))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BATCH * self.length:
            joined = np.concatenate(self.waiting)
            whole = len(joined) // self.length * self.length
            for at in range(0, whole, BATCH * self.length):
                self._put(joined[at : min(at + BATCH * self.length, whole)], BATCH * self.length)
            self.waiting, self.n_waiting, self.written = [joined[whole:]], len(joined) - whole, self.written + whole

    def close(self) -> int:
        if self.n_waiting:
            rest = np.concatenate(self.waiting)
            padded = np.full(-(-len(rest) // self.length) * self.length, self.end_id, rest.dtype)
            padded[: len(rest)] = rest
            self._put(padded, len(rest))
        for stream, out, kind in ((self.stream, self.out, "arrow"), (self.index, self.index_out, "index")):
            stream.close()
            out.close()
            self.files.move(f"{self.name}.{kind}{self.attempt}", f"{self.name}.{kind}")
        return self.written + self.n_waiting


class TokenFile:
    """A written file, memory-mapped where the file system allows."""

    def __init__(self, folder: str, name: str) -> None:
        files, path = file_system(folder)
        if isinstance(files, fs.LocalFileSystem):
            files = fs.LocalFileSystem(use_mmap=True)
        self.batches = list(pa.ipc.open_stream(files.open_input_file(f"{path}/{name}.arrow")))
        self.bounds = np.cumsum([0, *(b.num_rows for b in self.batches)])
        self.length = self.batches[0].schema.field("ids").type.list_size

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """(ids, mask) of sequence ``i``; the ids are a view of the file."""
        batch = int(np.searchsorted(self.bounds, i, side="right")) - 1
        row = i - int(self.bounds[batch])
        return self.batches[batch].column("ids")[row].values.to_numpy(), self.batches[batch].column("mask")[row].values


def stored_documents(folder: str, name: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, first position, ids) of every document of a file, in order; one document and one batch are held."""
    files, path = file_system(folder)
    with files.open_input_stream(f"{path}/{name}.arrow") as ids, files.open_input_stream(f"{path}/{name}.index") as index:
        batches, held = pa.ipc.open_stream(ids), np.zeros(0, np.uint16)
        for entries in pa.ipc.open_stream(index):
            for doc_id, first, n in zip(*(c.to_pylist() for c in entries.columns), strict=True):
                parts, missing = [held], n - len(held)
                while missing > 0:
                    parts.append(batches.read_next_batch().column("ids").flatten().to_numpy())
                    missing -= len(parts[-1])
                held = np.concatenate(parts) if len(parts) > 1 else held
                yield doc_id, first, held[:n]
                held = held[n:]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, length: int = 2_048) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files in ``folder``; one row (part, path, n_tokens) per file.

    Documents are in ascending order of doc_id, null first, within and across
    files; rows that repeat a doc_id are ordered by text. Each is followed by
    ``end_id``, and a null or empty text is that id alone. An empty table makes
    no files. ``tokenizer`` is the path of a tokenizer file that all workers
    can read, for a vocabulary that drops white space; its special tokens are
    recognised in texts. ``folder`` is one that all workers share.

    A task that is run again writes its file anew and puts it in place whole.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encoder, part = None, _encoder(tokenizer), TaskContext.get().partitionId()
        for batch in batches:
            for block in words.split(batch.column("text"), words.NOT_SPACE, words.EXACT):
                writer = writer or _Writer(folder, part, encoder.dtype, length, end_id)
                writer.add(batch.column("doc_id").slice(block.first, block.n_texts), *encoder.encode(block, end_id))
        if writer:
            n = writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [f"part-{part:06d}"], "n_tokens": [n]}
            )

    files, path = file_system(folder)
    files.create_dir(path)
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, _FILES)
    )


def read_tokens(spark, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens, ids_crc32.

    ``files`` are names in ``folder``, each with the number of ids in all files
    before it. The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows = (
                    (doc_id, file["start"] + first, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, first, ids in stored_documents(folder, file["path"])
                )
                for some in batched(rows, 10_000):
                    columns = [pa.array(c, pa.int64()) for c in zip(*some, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(files, "path string, start long").repartition(max(1, len(files)))
    return table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
