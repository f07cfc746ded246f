"""Score the quality of texts with a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Every path from a
tree's root is a rule, such as "few distinct words and many capitals". A
logistic regression with a lasso penalty gives most rules no weight; the rest
become one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm import words
from repopulse.session import materialized

#: Per text: how long it is, what its characters are, and how much it repeats itself.
STATISTICS = (
    "n_words", "word_bytes", "capitals", "digits", "symbols", "stops", "lines",
    "distinct_words", "commonest_word", "symbol_words", "capital_words",
)
#: Labelled texts that a model is fitted on at most, chosen by a hash of doc_id.
FIT_ROWS = 20_000
#: Least score of a text that is good enough to train on.
GOOD = 0.3

_CAPITAL, _LETTER, _DIGIT, _STOP = (np.zeros(256, bool) for _ in range(4))
_CAPITAL[65:91] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT[48:58] = True
_STOP[[ord(c) for c in ".,"]] = True
_SYMBOL = words.NOT_SPACE & ~_LETTER & ~_DIGIT & ~_STOP


def statistics(block: words.Words) -> dict[str, np.ndarray]:
    """STATISTICS of every text of a block; shares are of its bytes or words, and 0 without any."""

    def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])

    n = np.diff(block.bounds)
    size = np.concatenate([block.start, [len(block.data)]])
    edges = size[block.bounds]
    edges[block.bounds == len(block.start)] = len(block.data)
    inked = np.maximum(per_text(words.NOT_SPACE[block.data], edges), 1)
    some = np.maximum(n, 1)
    text = block.text_of
    # Equal words of a text become neighbours: its number in the high bits, the word's hash below.
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (block.hash >> np.uint64(24)))
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    runs = np.diff(np.append(np.flatnonzero(new), len(keys)))
    commonest = np.zeros(len(n), np.int64)
    np.maximum.at(commonest, (keys[new] >> np.uint64(40)).astype(np.int64), runs)
    last = block.data[block.end - 1] if len(block.end) else np.zeros(0, np.uint8)
    return {
        "n_words": n.astype(float),
        "word_bytes": inked / some,
        "capitals": per_text(_CAPITAL[block.data], edges) / inked,
        "digits": per_text(_DIGIT[block.data], edges) / inked,
        "symbols": per_text(_SYMBOL[block.data], edges) / inked,
        "stops": per_text(_STOP[block.data], edges) / some,
        "lines": per_text(block.data == 10, edges) / some,
        "distinct_words": per_text(new, block.bounds) / some,
        "commonest_word": commonest / some,
        "symbol_words": per_text(_SYMBOL[last], block.bounds) / some,
        "capital_words": per_text(_CAPITAL[last], block.bounds) / some,
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of every row of ``docs`` (doc_id, text); a null text is an empty one."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.split(batch.column("text"), words.NOT_SPACE):
                found = statistics(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.n_texts), *(pa.array(found[s]) for s in STATISTICS)],
                    names=["doc_id", *STATISTICS],
                )

    schema = "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, schema)


@dataclass(frozen=True)
class Rule:
    """Holds where every (statistic, above, threshold) does: the statistic is above it, or not."""

    terms: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([(table[s] > t) == above for s, above, t in self.terms])

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, [F.col(s) > t if above else F.col(s) <= t for s, above, t in self.terms])


@dataclass(frozen=True)
class RuleModel:
    base: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """Probability of label 1, as an expression over STATISTICS."""
        total = reduce(lambda a, r: a + F.when(r.column(), r.weight).otherwise(0.0), self.rules, F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def paths(tree: str) -> Iterator[Rule]:
    """The rules of a tree as Spark prints it: one per branch, with all branches above it."""
    above: list[tuple[str, bool, float]] = []
    for line in tree.splitlines():
        if branch := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(branch[1])
            above = [(d, term) for d, term in above if d < depth]
            above.append((depth, (STATISTICS[int(branch[2])], branch[3] == ">", float(branch[4]))))
            yield Rule(tuple(term for _, term in above))


def lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an L1 penalty, by accelerated proximal steps."""
    x = np.column_stack([np.ones(len(x)), x]).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        probe = x.T @ (x @ probe)
        probe /= np.linalg.norm(probe)
    rate = 4 * len(x) / float(np.linalg.norm(x @ probe) ** 2) / 1.05
    weights = ahead = np.zeros(x.shape[1], np.float32)
    momentum = 1.0
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(x)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = (new + (momentum - 1) / after * (new - weights)).astype(np.float32)
        weights, momentum = new.astype(np.float32), after
    return float(weights[0]), weights[1:].astype(float)


def fit(labelled: DataFrame, rows: int = FIT_ROWS, penalty: float = 5e-4, seed: int = 0) -> RuleModel:
    """Fit rules to ``labelled`` (doc_id, STATISTICS, label 0 or 1), on ``rows`` of them at most.

    With no labels, or only one kind, every text scores the share of label 1,
    counted with one more text of either kind.
    """
    sample = materialized(
        labelled.select("doc_id", *STATISTICS, F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), *STATISTICS)
        .limit(rows)
    )
    table = {c: np.array(v, float) for c, v in sample.drop("doc_id").toPandas().items()}
    y = table.pop("label")
    if len(set(y)) < 2:
        return RuleModel(float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), ())
    forest = RandomForestClassifier(
        labelCol="label", numTrees=40, maxDepth=3, subsamplingRate=0.5, featureSubsetStrategy="onethird", seed=seed
    ).fit(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in paths(tree.toDebugString)))
    base, weights = lasso(np.column_stack([r.holds(table) for r in rules]), y, penalty)
    return RuleModel(base, tuple(Rule(r.terms, w) for r, w in zip(rules, weights.tolist(), strict=True) if w))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and score, 0 to 1, higher for better texts.

    Fitted to ``labels`` (doc_id, quality) of the documents outside the held-out
    fifth. A null or empty text is scored by its statistics, which are all 0.
    Labels that are null or belong to no document are ignored. Other columns
    are ignored.
    """
    measured = materialized(with_statistics(docs))
    known = labels.filter("quality IS NOT NULL").select("doc_id", F.col("quality").alias("label"))
    model = fit(measured.filter(~held_out(F.col("doc_id"))).join(known, "doc_id"), rows)
    return measured.select("doc_id", model.score().alias("score"))
