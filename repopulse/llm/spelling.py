"""Group spelling variants: words that differ from a much more frequent one by one letter.

A word's letters, without their order, are a set: its first e, its second e,
its first t and so on. One inserted or deleted letter changes the set by one
element, a replaced one by two. The elements are dealt to a few parts, so at
least some parts stay equal; a word's signatures are all combinations of as
many parts as must. Words with a common signature are joined and compared.

One changed letter also leaves the first or the second half of a word as it
was, so each signature includes a half. This keeps groups of words with the
same letters small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm import words
from repopulse.session import materialized

#: Longest runs of the letters A to Z and of the characters from U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Parts that the elements of a word's letter set are dealt to.
PARTS = 4
#: Different words that a task counts before it passes its counts on.
HELD_WORDS = 100_000

_LOWER = words.LOWER.tobytes()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): every run of letters in the texts of ``docs``, A-Z in lower case, and how often it occurs."""
    run, whole = re.compile(LETTERS), itemgetter(0)

    def counted(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(map(whole, run.finditer((text.as_py() or "").encode().translate(_LOWER).decode())))
                if len(counts) > HELD_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(texts: list[str]) -> np.ndarray:
    """A row per word with all its signatures; words that differ by one letter share one at least."""
    sizes = np.array([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(codes)) - starts[word]
    # Which e of its word each e is.
    order = np.lexsort((codes, word))
    fresh = np.ones(len(codes), bool)
    fresh[1:] = (codes[order][1:] != codes[order][:-1]) | (word[order][1:] != word[order][:-1])
    since = np.arange(len(codes)) - np.maximum.accumulate(np.where(fresh, np.arange(len(codes)), 0))
    element = words.mix(codes[order] << np.uint64(32) | since.astype(np.uint64))
    part = element % np.uint64(PARTS)
    parts = [np.add.reduceat(np.where(part == p, element, 0), starts, dtype=np.uint64) for p in range(PARTS)]

    def half(length: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The letters at the first ``length`` places, counted by ``at``."""
        letters = words.mix(codes << np.uint64(32) | at.astype(np.uint64))
        return np.add.reduceat(np.where(at < length[word], letters, 0), starts, dtype=np.uint64)

    out = []
    # A replaced letter may change two parts of words of one length; an inserted one changes one, and joins a word to the next length.
    for shorter, changed in ((sizes, 2), (sizes, 1), (sizes - 1, 1)):
        for side, at in enumerate((place, sizes[word] - 1 - place)):
            same = half(shorter // 2, at)
            for n, kept in enumerate(combinations(range(PARTS), PARTS - changed)):
                case = words.mix(shorter.astype(np.uint64) * np.uint64(64) + np.uint64(32 * (changed - 1) + 16 * side + n))
                out.append(words.mix(sum((parts[p] for p in kept), case) ^ words.mix(same)))
    return np.stack(out, axis=1).view(np.int64)


def _near_pairs(counted: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two words that differ by one letter, in both directions."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = signatures(batch.column("word").to_pylist())
                ends = pa.array(np.arange(len(batch) + 1) * keys.shape[1], pa.int32())
                columns = [batch.column("word"), batch.column("n"), pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "keys"])

    # Saved, so that both sides of the join read one shuffle.
    signed = materialized(counted.mapInArrow(sign, "word string, n long, keys array<long>")).select("word", "n", F.explode("keys").alias("key"))
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    # Merged, since each word's many keys make the tables far larger than Spark expects, too large to broadcast.
    joined = signed.join(other.hint("merge"), "key").filter("word < near AND levenshtein(word, near, 1) = 1")
    pairs = joined.select("word", "n", "near", "near_n").distinct()
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), turned)))


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form; each round doubles the steps taken.

    A form is at least twice as frequent as its word, so a chain has fewer than 64 steps.
    """
    steps = materialized(forms.select("word", F.col("form").alias("root")))
    while True:
        above = steps.select(F.col("word").alias("root"), F.col("root").alias("_root"))
        if steps.join(above, "root", "left_semi").isEmpty():
            return steps
        steps = materialized(steps.join(above, "root", "left").select("word", F.coalesce("_root", "root").alias("root")))


def spelling_variants(counts: DataFrame, least_letters: int = 5, least_n: int = 3) -> DataFrame:
    """Per word of ``counts`` (word, n): word, form, root, n, n_near, form_n.

    Only words of ``least_letters`` letters and ``least_n`` occurrences take
    part. Two are near if they differ by one inserted, deleted or replaced
    letter; ``n_near`` counts a word's near ones. Its ``form`` is the most
    frequent of them (of equals, the first by code point) if that has at least
    twice the word's occurrences, and null otherwise; ``form_n`` is the form's
    ``n``. ``root`` follows forms to the last, and is the word itself without one.

    Rows that repeat a word add up; null words are left out, and a null ``n``
    adds nothing. Other columns are ignored.
    """
    counted = materialized(
        counts.filter(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").cast("long").alias("n")).filter(F.col("n") >= least_n)
    )
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = _near_pairs(counted).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best["near"].alias("form"), F.max("near_n").alias("form_n"))
    found = materialized(near)
    forms = found.filter("form_n >= 2 * n")
    return (
        counted.join(found.select("word", "n_near"), "word", "left")
        .join(forms.select("word", "form", "form_n"), "word", "left")
        .join(_followed(forms), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
