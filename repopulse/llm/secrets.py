"""Find credentials in texts: by fixed patterns, and by a small network trained on their findings.

The patterns name three kinds of secret. Every other long token with a digit is
a candidate, and so is every token after a colon or equals sign. A convolutional
network over characters reads each candidate with the text around it. It is
trained on labelled findings, calibrated on findings it has not seen, and its
threshold is set so that a stated share of true findings passes.

The patterns know their secrets by names such as "password". The network is to
find others, so it never sees the name that a token is assigned to, and learns
from secrets written in other letters and standing in other places too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm import words
from repopulse.session import materialized

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A token may end in equals signs; elsewhere they part a name from what it is given.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: What is assigned to any name.
ASSIGNED = re.compile(r"[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]{6,})")
#: The name that the token after it is assigned to.
NAME = re.compile(r"[^\W_][\w.-]*(?=[\"']?\x20*[:=]\x20*[\"']?\Z)")
#: An ordinary word, as bytes.
WORD = re.compile(rb"[A-Za-z?.,]{4,}")

#: Characters shown to the network before, in and after a candidate.
BEFORE, WITHIN, AFTER = 24, 40, 8
WIDTH = BEFORE + WITHIN + AFTER
#: Labelled findings of each label that a detector is trained on at most, and needs at least.
TRAIN_ROWS, LEAST_ROWS = 2_000, 20
OUTNUMBER = 8

#: What secrets are written in: hexadecimal digits, or digits with small letters, capitals or both.
ALPHABETS = tuple(
    np.frombuffer(a.encode(), np.uint8)
    for a in (
        digits + ascii_lowercase[:6],
        digits + ascii_lowercase,
        digits + ascii_uppercase,
        digits + ascii_letters,
    )
)
_LETTER = np.zeros(256, bool)
_LETTER[ALPHABETS[-1]] = True
_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_=-"]] = True
_SPAN = "struct<start:int,end:int,kind:int>"
_SEEN = f"doc_id long, spans array<{_SPAN}>, findings array<struct<start:int,end:int,label:int,view:binary>>"


def view(text: str, start: int, end: int) -> bytes:
    """A candidate with its surroundings as WIDTH bytes; characters beyond ASCII are one kind, and all assigned names are one."""
    before = NAME.sub("name", text[max(0, start - 2 * BEFORE) : start])[-BEFORE:].rjust(BEFORE, "\0")
    within = text[start : min(end, start + WITHIN)].ljust(WITHIN, "\0")
    after = text[end : end + AFTER].ljust(AFTER, "\0")
    return (before + within + after).encode("ascii", "replace")


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of long tokens with a digit, and of assigned tokens that lie in none of these."""
    long = [m.span() for m in CANDIDATE.finditer(text) if re.search(r"[0-9]", m[0])]
    taken, out = iter([*long, (len(text) + 1, len(text) + 1)]), long.copy()
    start, end = next(taken)
    for m in ASSIGNED.finditer(text):
        while end <= m.start(1):
            start, end = next(taken)
        if not (start <= m.start(1) and m.end(1) <= end):
            out.append(m.span(1))
    return sorted(out)


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping pieces of a candidate, each short enough to be shown whole."""
    last = max(start, end - WITHIN)
    return [(at, min(end, at + WITHIN)) for at in (*range(start, last, WITHIN // 2), last)]


def findings(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Windows of the candidates: with label 1 those on a secret of a pattern, with 0 all of the candidates without one."""
    out = []
    for start, end in candidates(text):
        inside = [(s, e) for s, e, _ in base if s < end and start < e]
        for a, b in windows(start, end):
            if not inside or any(s < b and a < e for s, e in inside):
                out.append({"start": start, "end": end, "label": int(bool(inside)), "view": view(text, a, b)})
    return out


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of everything the patterns find, in code points."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), m.end(), 2) for m in HEX.finditer(text)])


def worth_reading(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Which texts of a block may hold a pattern or a candidate, by their bytes alone."""
    token = np.concatenate([[False], _TOKEN[data], [False]])
    edges = np.flatnonzero(token[1:] != token[:-1])
    start, end = edges[::2], edges[1::2]
    long = end - start >= 16
    start, end = start[long], end[long]
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    wanted = (end - start >= 24) | (digits[end] > digits[start])
    start, end = start[wanted], end[wanted]
    keys = np.array([m.start() for m in re.finditer(rb"AKIA", data.tobytes())], np.int64)
    signs = np.flatnonzero((data == ord(":")) | (data == ord("=")))
    first = np.concatenate([start, keys, signs])
    last = np.concatenate([end - 1, keys, signs])
    # A run of such bytes may reach over several texts; all of them are read.
    steps = np.zeros(len(offsets), np.int64)
    np.add.at(steps, np.searchsorted(offsets, first, side="right") - 1, 1)
    np.add.at(steps, np.searchsorted(offsets, last, side="right"), -1)
    return np.cumsum(steps)[:-1] > 0


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: spans of the patterns, and findings with label 1 (a secret of a pattern) or 0 (another candidate)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            spans, found = [[]] * len(texts), [[]] * len(texts)
            for first, offsets, data in words.blocks(texts):
                for i in np.flatnonzero(worth_reading(offsets, data)).tolist():
                    text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                    base = base_spans(text)
                    spans[first + i] = [{"start": s, "end": e, "kind": k} for s, e, k in base]
                    found[first + i] = findings(text, base)
            columns = {"doc_id": batch.column("doc_id"), "spans": spans, "findings": found}
            yield pa.RecordBatch.from_pydict(columns, schema=schema)

    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())])
    finding = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.int32()), ("view", pa.binary())])
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(span)), ("findings", pa.list_(finding))])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, _SEEN)


@dataclass
class Detector:
    """Character embeddings, one convolution, the strongest response of each filter, and a logistic output."""

    letters: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5

    SPAN = 5

    @classmethod
    def new(cls, seed: int, size: int = 8, filters: int = 24) -> Detector:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.3, (128, size)),
            rng.normal(0, (2 / (cls.SPAN * size)) ** 0.5, (cls.SPAN * size, filters)),
            np.zeros(filters),
            np.append(rng.normal(0, 0.2, filters), 0.0),
        )

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        places = np.arange(WIDTH - self.SPAN + 1)[:, None] + np.arange(self.SPAN)
        patches = self.letters[codes[:, places]].reshape(len(codes), len(places), -1)
        response = patches @ self.filters + self.shift
        best = response.argmax(axis=1)
        top = np.take_along_axis(response, best[:, None], 1)[:, 0]
        return places, patches, best, top, np.maximum(top, 0) @ self.out[:-1] + self.out[-1]

    def fit(self, codes: np.ndarray, labels: np.ndarray, seed: int, epochs: int = 12, rate: float = 0.01) -> None:
        """Minimise the log loss with Adam on batches of 64."""
        rng = np.random.default_rng(seed)
        weights = [self.letters, self.filters, self.shift, self.out]
        means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 64)):
                places, patches, best, top, logit = self._forward(codes[rows])
                error = (1 / (1 + np.exp(-logit)) - labels[rows]) / len(rows)
                back = error[:, None] * self.out[:-1] * (top > 0)
                picked = np.take_along_axis(patches, best[:, :, None], 1)
                slopes = [np.zeros_like(self.letters), np.einsum("nfp,nf->pf", picked, back), back.sum(0)]
                slopes.append(np.append(np.maximum(top, 0).T @ error, error.sum()))
                seen = codes[rows][np.arange(len(rows))[:, None, None], places[best]]
                to_letters = np.einsum("nf,pf->nfp", back, self.filters).reshape(*seen.shape, -1)
                np.add.at(slopes[0], seen, to_letters)
                step += 1
                for w, g, m, s in zip(weights, slopes, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray) -> None:
        """Fit probabilities to unseen findings."""
        logit = self._forward(codes)[-1]
        x, weights = np.column_stack([logit, np.ones_like(logit)]), np.array([1.0, 0.0])
        # Targets short of 0 and 1 keep the fit finite where the labels are separated.
        true = labels.sum()
        goal = np.where(labels == 1, (true + 1) / (true + 2), 1 / (len(labels) - true + 2))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            bend = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
            weights = weights - np.clip(np.linalg.solve(bend, x.T @ (p - goal)), -1, 1)
        self.slope, self.offset = weights.tolist()

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Probability that each candidate is a secret."""
        parts = [self._forward(codes[i : i + 1_000])[-1] for i in range(0, len(codes), 1_000)]
        logit = np.concatenate(parts or [np.zeros(0)])
        return 1 / (1 + np.exp(-np.clip(self.slope * logit + self.offset, -30, 30)))


def as_codes(views: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(views), np.uint8).reshape(-1, WIDTH)


def moved(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The candidates of ``codes`` in the surroundings of ``others``, which are used again as often as needed."""
    out = np.resize(others, codes.shape) if len(others) else np.zeros_like(codes)
    out[:, BEFORE : BEFORE + WITHIN] = codes[:, BEFORE : BEFORE + WITHIN]
    return out


def alone(codes: np.ndarray) -> np.ndarray:
    """The candidates without their surroundings."""
    return moved(codes, np.zeros((1, WIDTH), np.uint8))


def rewritten(codes: np.ndarray, turn: int = 0) -> np.ndarray:
    """Secrets like these: letters and digits drawn anew from one of ALPHABETS, and some of them shorter.

    The same secret is rewritten alike in the same turn.
    """
    own = words.mix(codes.astype(np.uint64) + (np.arange(WIDTH, dtype=np.uint64) << np.uint64(8))).sum(axis=1, dtype=np.uint64)
    own = words.mix(own + np.uint64(turn))
    place = np.arange(WITHIN, dtype=np.uint64)
    chance = words.mix(own[:, None] + place)
    out = codes.copy()
    inside = out[:, BEFORE : BEFORE + WITHIN]
    for i, alphabet in enumerate(ALPHABETS):
        chosen = _LETTER[inside] & (own % np.uint64(len(ALPHABETS)) == i)[:, None]
        inside[chosen] = alphabet[(chance % np.uint64(len(alphabet))).astype(np.int64)][chosen]
    inside[place >= (16 + (own >> np.uint64(8)) % np.uint64(WITHIN - 15))[:, None]] = 0
    return out


def ordinary(codes: np.ndarray) -> np.ndarray:
    """The longest word before each candidate, shown as if it were one."""
    out = []
    for row in codes:
        before, rest = row[:BEFORE].tobytes(), row[BEFORE:].tobytes()
        if found := max(WORD.finditer(before), key=lambda m: len(m[0]), default=None):
            after = (before[found.end() :] + rest)[:AFTER]
            out.append(before[: found.start()].rjust(BEFORE, b"\0") + found[0].ljust(WITHIN, b"\0") + after)
    return as_codes(out)


def variants(true: np.ndarray, least: int) -> np.ndarray:
    """At least ``least`` rewritten secrets."""
    return np.concatenate([rewritten(true, turn) for turn in range(1 + least // len(true))])


def lessons(true: np.ndarray, false: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Findings with their labels, varied so that neither the surroundings nor an alphabet gives a secret away."""
    others = variants(true, 3 * max(len(true), len(false)))
    plain = np.concatenate([false, ordinary(np.concatenate([true, false]))])
    secret = np.concatenate([true, others[::3], moved(others[1::3], false), alone(others[2::3])])
    harmless = np.concatenate([plain, moved(plain[::2], true), alone(plain[1::2])])
    return np.concatenate([secret, harmless]), np.repeat([1.0, 0.0], [len(secret), len(harmless)])


def without_likely_secrets(true: np.ndarray, false: np.ndarray, seed: int) -> np.ndarray:
    """The findings in ``false`` that don't look like secrets that no pattern matched.

    A detector is trained on the first characters alone, with OUTNUMBER secrets
    for each other finding. Where unlabelled secrets are written like labelled
    ones, these then prevail, whatever the length and the place of the former.
    """

    def begins(codes: np.ndarray) -> np.ndarray:
        out = alone(codes)
        out[:, BEFORE + 16 :] = 0
        return out

    secret = begins(variants(true, OUTNUMBER * len(false)))
    detector = Detector.new(seed)
    detector.fit(np.concatenate([secret, begins(false)]), np.repeat([1.0, 0.0], [len(secret), len(false)]), seed, epochs=6)
    return false[detector.score(begins(false)) < 0.5]


def recall_threshold(detector: Detector, views: DataFrame, false: np.ndarray, recall: float) -> float:
    """The highest threshold that ``recall`` of the ``views`` pass, to a thousandth of the log odds.

    They must pass as they are, and also rewritten, alone and in the surroundings of ``false``.
    """

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = as_codes(batch.column("view").to_pylist())
            others = rewritten(codes)
            p = np.minimum.reduce([detector.score(c) for c in (codes, alone(others), moved(others, false))])
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(1_000 * np.log(p / (1 - p))).astype(np.int64))], names=["odds"])

    lowest = views.select("view").mapInArrow(odds, "odds long").agg(F.expr(f"percentile_disc({1 - recall}) WITHIN GROUP (ORDER BY odds)")).first()[0]
    return float(1 / (1 + np.exp(-lowest / 1_000)))


def train(findings: DataFrame, recall: float = 0.95, rows: int = TRAIN_ROWS, seed: int = 0) -> Detector | None:
    """A detector from labelled ``findings`` (view, label), at most ``rows`` of each label; None with under LEAST_ROWS.

    Repeated findings count once. A quarter of the candidates, wherever they
    stand, is kept out of training. All true ones among them set the threshold:
    it is met by ``recall`` of them even where nothing around them tells what
    they are.

    Label 0 only says that no pattern matched, so secrets may be among these
    findings; those that look like it are left out.
    """
    findings = materialized(findings.select("view", "label").distinct())
    late = F.pmod(F.xxhash64(F.substring("view", BEFORE + 1, WITHIN)), F.lit(4)) == 0

    def sample(part: DataFrame, label: int, size: int) -> np.ndarray:
        chosen = part.filter(F.col("label") == label).select("view").orderBy(F.xxhash64("view"), "view").limit(size)
        return as_codes([bytes(r["view"]) for r in chosen.collect()])

    true, false = (sample(findings.filter(~late), label, rows - rows // 4) for label in (1, 0))
    late_true, late_false = (sample(findings.filter(late), label, rows // 4) for label in (1, 0))
    enough = min(len(true) + len(late_true), len(false) + len(late_false)) >= LEAST_ROWS
    if not enough or not min(map(len, (true, false, late_true, late_false))):
        return None
    false, late_false = (without_likely_secrets(true, part, seed) for part in (false, late_false))
    if not len(false) or not len(late_false):
        return None
    detector = Detector.new(seed)
    detector.fit(*lessons(true, false), seed)
    detector.calibrate(*lessons(late_true, late_false))
    detector.threshold = recall_threshold(detector, findings.filter(late & (F.col("label") == 1)), late_false, recall)
    return detector


def find_secrets(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``spans``, an array of (start, end, kind) in code points.

    ``kind`` is a position in KINDS. All spans of the patterns are there, and
    the candidates that the detector adds do not overlap them. Without a
    detector, one is trained on the findings of these texts; with too few of
    them, none is used. A null or empty text has no spans. Repeated rows each
    get theirs; other columns are ignored.
    """
    seen = materialized(scan(docs))
    if detector is None:
        detector = train(seen.select(F.inline("findings")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            rest = [(i, f) for i, found in enumerate(batch.column("findings").to_pylist()) for f in found if not f["label"]]
            if detector and rest:
                scores = detector.score(as_codes([f["view"] for _, f in rest]))
                passed = {(i, f["start"], f["end"]) for (i, f), score in zip(rest, scores.tolist(), strict=True) if score >= detector.threshold}
                for i, start, end in passed:
                    spans[i].append({"start": start, "end": end, "kind": 3})
            spans = [sorted(s, key=lambda x: (x["start"], x["kind"])) for s in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, batch.schema.field("spans").type)], names=["doc_id", "spans"]
            )

    return seen.mapInArrow(add, f"doc_id long, spans array<{_SPAN}>")
