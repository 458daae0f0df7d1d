"""Text quality by a factorisation machine.

The inputs of a text are its hashed words, statistics of its structure (letter
case, symbols, repetition, word and line lengths) and its size. Besides a weight
for each input, every input has a short vector, and each pair of inputs interacts
by the product of their vectors. The sum over all pairs is half the squared sum
less the sum of squares, so scoring takes time in proportion to the inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import WHITE_SPACE, SpanHasher, byte_set, text_runs, word_spans
from reviewlens.llm.training_sample import id_remainder, with_labels
from reviewlens.sources.tables import read_table

WORD_SLOTS = 2048
RANK = 4
MAX_TRAINING_ROWS = 8000
KEEP_AT = 0.3
_CLASSES = (
    byte_set(bytes(range(65, 91))),
    byte_set(bytes(range(97, 123))) | (np.arange(256) >= 128),
    byte_set(b"0123456789"),
    byte_set(b".,;:!?'\"()-"),
    byte_set(b"!"),
    byte_set(b"|#*$%&@<>{}[]=_~^\\/+"),
    byte_set(b"\n"),
    WHITE_SPACE,
)
STATISTICS = len(_CLASSES) + 6


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of inputs for each text of a run: structure, size, then hashed words."""
    rows = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    starts, ends, row = word_spans(data, offsets, WHITE_SPACE)
    hashes = SpanHasher(data).hashes(starts, ends)
    words = np.maximum(np.bincount(row, minlength=rows), 1)
    slots = (hashes >> np.uint64(40)).astype(np.int64) % WORD_SLOTS
    counts = np.bincount(row * WORD_SLOTS + slots, minlength=rows * WORD_SLOTS)
    counts = counts.reshape(rows, WORD_SLOTS).astype(np.float32)
    again = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    symbol_end = ~_CLASSES[0] & ~_CLASSES[1] & ~_CLASSES[2] & ~_CLASSES[3]
    statistics = [np.sqrt(total(table[data]) / size) for table in _CLASSES] + [
        np.log1p(size) / 10,
        np.log1p(words) / 10,
        np.minimum(size / words / 20, 2),
        np.bincount(row[1:], again, rows) / words,
        (counts > 0).sum(axis=1) / np.minimum(words, WORD_SLOTS),
        np.bincount(row, symbol_end[data[ends - 1]], rows) / words,
    ]
    counts /= np.maximum(np.sqrt((counts**2).sum(axis=1, keepdims=True)), 1)
    return np.hstack([np.stack(statistics, axis=1).astype(np.float32), counts])


@dataclass
class FactorisationMachine:
    """Bias, a weight for each input and its interaction vector."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of inputs."""
        pairs = ((x @ self.vectors) ** 2 - x**2 @ self.vectors**2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def fit_machine(x: np.ndarray, y: np.ndarray, rank: int = RANK, steps: int = 1500,
                rate: float = 0.02, decay: float = 1e-4, seed: int = 3) -> FactorisationMachine:
    """Fit by stochastic gradient steps with momentum scaling on the log loss."""
    rng = np.random.default_rng(seed)
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    params = [np.array([np.log(share / (1 - share))]), np.zeros(x.shape[1]),
              rng.normal(0, 0.05, (x.shape[1], rank))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1 if len(y) else 1):
        rows = rng.integers(0, len(y), 256)
        part = x[rows]
        machine = FactorisationMachine(params[0][0], params[1], params[2])
        error = (machine.score(part) - y[rows]) / len(rows)
        inner = part.T @ (error[:, None] * (part @ params[2]))
        slopes = [np.array([error.sum()]), part.T @ error + decay * params[1],
                  inner - ((part**2).T @ error)[:, None] * params[2] + decay * params[2]]
        speed = rate * (1 - step / (steps + 1))
        for p, g, m, v in zip(params, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= speed * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1].astype(np.float32), params[2].astype(np.float32))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most about ``max_rows`` documents whose ``labels`` row has quality 0 or 1.

    Inputs are computed on the executors; the bounded sample of them is fitted on
    the driver. Without any label every text scores 0.5.
    """

    def features(batches):
        for batch in batches:
            ids, labels = batch.column("doc_id"), batch.column("label")
            at = 0
            for data, offsets in text_runs(batch.column("text")):
                x = text_features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(x)), labels.slice(at, len(x)),
                     pa.array([r.tobytes() for r in x.astype(np.float16)], pa.binary())],
                    ["doc_id", "label", "inputs"])
                at += len(x)

    sample = with_labels(docs, labels, "quality", max_rows)
    rows = sample.mapInArrow(features, "doc_id long, label int, inputs binary").toPandas()
    rows = rows.sort_values(["doc_id", "inputs"])
    width = STATISTICS + WORD_SLOTS
    x = np.frombuffer(b"".join(rows["inputs"]), np.float16).reshape(-1, width).astype(np.float32)
    return fit_machine(x, rows["label"].to_numpy(np.float32))


def quality_score(text: Column, machine: FactorisationMachine) -> Column:
    """Probability that a text is good, from its whole text; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        parts = [machine.score(text_features(*run)) for run in text_runs(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.float64))

    return F.arrow_udf(score, "double")(text)


def keep_good(docs: DataFrame, labels: DataFrame, keep_at: float = KEEP_AT) -> DataFrame:
    """``docs``, all columns, that score at least ``keep_at``; trained on ``labels``.

    Empty and null texts are scored like any other; repeated rows share their
    fate; an empty table gives no rows.
    """
    return docs.filter(quality_score(docs["text"], train_quality(docs, labels)) >= keep_at)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document, learned without the held-out fifth of the ids.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3 on).
    """
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = id_remainder(5) == 0
    machine = train_quality(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_AT).cast("int"))
