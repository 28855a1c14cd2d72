"""Document quality from a linear-chain conditional random field that labels every line good or bad."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewise.llm.common import id_and_text

# Bytes of text turned into features at a time.
CHUNK_BYTES = 4_000_000
FEATURES = ("length", "words", "word length", "capitals", "digits", "signs", "bars", "sentence ends", "distinct words",
            "repeated neighbours", "empty")
# Byte classes: 1 capital, 2 digit, 3 sign, 4 bar or other table mark, 5 sentence mark; letters and non-ASCII bytes 0.
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[65:91], _CLASSES[48:58] = 1, 2
_CLASSES[list(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{}~")] = 3
_CLASSES[list(b"|\t")] = 4
_CLASSES[list(b".,")] = 5


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``FEATURES`` for every line of the texts in turn, and the number of lines of each text.

    An empty text has one empty line.
    """
    joined = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    counts = np.fromiter((t.count(b"\n") + 1 for t in texts), np.int64, len(texts))
    length = np.maximum(ends - starts, 1)
    kinds = _CLASSES[raw]
    shares = [np.add.reduceat(kinds == kind, starts, dtype=np.int64) / length for kind in range(1, 6)]
    words, distinct, repeats = (np.empty(len(ends)) for _ in range(3))
    for i, line in enumerate(joined[:-1].split(b"\n")):
        own = line.split()
        words[i], distinct[i] = len(own), len(set(own))
        repeats[i] = sum(map(bytes.__eq__, own, own[1:])) if len(own) != distinct[i] else 0
    some = np.maximum(words, 1)
    rows = np.stack([np.log1p(ends - starts) / 5, np.log1p(words) / 5, np.minimum((ends - starts) / some, 40) / 10,
                     *shares, distinct / some, repeats / some, words == 0], axis=1)
    return rows.astype(np.float32), counts


def with_neighbours(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it in its text (0 beyond the ends), and a constant."""
    first = np.cumsum(counts) - counts
    before, after = np.roll(rows, 1, axis=0), np.roll(rows, -1, axis=0)
    before[first], after[first + counts - 1] = 0, 0
    return np.hstack([rows, before, after, np.ones((len(rows), 1), np.float32)])


def forward_backward(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and the expected number of each (label, next label).

    ``scores`` are the lines' log-odds of being good by their features alone, ``moves`` the 2x2 log-weights of
    neighbouring labels (0 bad, 1 good). All texts advance together, one line per step.
    """
    order = np.argsort(-counts, kind="stable")
    first, size = (np.cumsum(counts) - counts)[order], counts[order]
    own = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], axis=1)
    own /= own.sum(axis=1, keepdims=True)
    step = np.exp(moves)
    steps = int(size[0]) if len(size) else 0
    active = [int(np.searchsorted(-size, -t, side="left")) for t in range(steps)]  # texts with more than t lines
    ahead, behind = own.copy(), np.ones_like(own)
    for t in range(1, steps):
        at = first[:active[t]] + t
        now = (ahead[at - 1] @ step) * own[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        at = first[:active[t]] + t
        right = own[at] * behind[at]
        both = ahead[at - 1][:, :, None] * step * right[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        left = right @ step.T
        behind[at - 1] = left / left.sum(axis=1, keepdims=True)
    joint = ahead * behind
    return joint[:, 1] / joint.sum(axis=1), pairs


@dataclass
class LineField:
    """Weights of a fitted field."""

    weights: np.ndarray
    moves: np.ndarray

    def document_scores(self, texts: list[bytes]) -> np.ndarray:
        """For each text, the probability of its lines being good, weighted by their length."""
        rows, counts = line_features(texts)
        good, _ = forward_backward(with_neighbours(rows, counts) @ self.weights, counts, self.moves)
        first = np.cumsum(counts) - counts
        weight = np.expm1(rows[:, 0].astype(float) * 5) + 1
        return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)


def fit_field(rows: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1,
              decay: float = 1e-3) -> LineField:
    """Maximises the likelihood of labelled line sequences by gradient steps scaled by past gradients (Adam).

    Every line of a document has the document's label in training.
    """
    inputs = with_neighbours(rows, counts).astype(float)
    truth = np.repeat(labels, counts)
    seen = np.zeros((2, 2))
    for label in (0, 1):
        seen[label, label] = (counts[labels == label] - 1).sum()
    values = np.zeros(inputs.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        good, pairs = forward_backward(inputs @ values[:-4], counts, values[-4:].reshape(2, 2))
        slope = np.concatenate([inputs.T @ (truth - good), (seen - pairs).ravel()]) / len(labels) - decay * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return LineField(values[:-4], values[-4:].reshape(2, 2))


def train_line_field(documents: DataFrame, labels: DataFrame, sample: int = 4000) -> LineField:
    """Fits a field on labelled documents (``labels``: doc_id, quality 0 or 1).

    At most ``sample`` labelled documents are used, those whose doc_id has the
    smallest hashes; only their line features reach the driver. Rows with a
    null doc_id or quality are left out, and a doc_id counts once. Without any
    labelled row the field gives every line the probability one half.
    """
    known = (labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["quality"].cast("int").alias("quality"))
             .where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features([t.as_py()])[0].tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"),
                                              pa.array(found, pa.binary())], names=["doc_id", "quality", "rows"])

    found = (id_and_text(documents, as_bytes=True).join(chosen, "doc_id").select("doc_id", "quality", "text")
             .mapInArrow(run, "doc_id long, quality int, rows binary").dropDuplicates(["doc_id"]).orderBy("doc_id")
             .collect())
    if not found:
        return LineField(np.zeros(3 * len(FEATURES) + 1), np.zeros((2, 2)))
    rows = [np.frombuffer(r["rows"], np.float32).reshape(-1, len(FEATURES)) for r in found]
    return fit_field(np.vstack(rows), np.array([len(r) for r in rows]), np.array([r["quality"] for r in found]))


def _scores(texts: pa.Array, field: LineField) -> np.ndarray:
    scores, held, size = [np.empty(0)], [], 0
    for value in texts:
        held.append(value.as_py())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            scores.append(field.document_scores(held))
            held, size = [], 0
    return np.concatenate(scores + ([field.document_scores(held)] if held else []))


def score_documents(documents: DataFrame, field: LineField) -> DataFrame:
    """``doc_id, score`` for every row: 0 to 1, higher for better texts, from the whole text alone.

    Null texts count as empty ones, which have one empty line and are scored
    like any other; repeated rows and rows without a doc_id keep their rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(batch.column("text"), field))],
                                             names=["doc_id", "score"])

    return id_and_text(documents, as_bytes=True).mapInArrow(run, "doc_id long, score double")


def keep_scored(documents: DataFrame, field: LineField, least: float) -> DataFrame:
    """The rows of ``documents`` whose text scores ``least`` or more, all columns as they were."""
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).fill_null(b"")
            yield batch.filter(pa.array(_scores(texts, field) >= least))

    return documents.mapInArrow(run, documents.schema)
