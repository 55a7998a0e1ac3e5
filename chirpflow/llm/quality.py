"""Document quality from a factorisation machine.

The machine sees hashed words, structure statistics of the text and numeric
metadata, and weighs every pair of them by the product of two low-rank factors.
The sum over all pairs equals half of ``(sum v x)^2 - sum (v x)^2`` for each
factor, so a document is scored in time linear in its features.

Null and empty texts have no word features and are scored by their statistics.
Every row gets a score, repeated rows the same one; null or negative metadata
counts as 0; further columns pass through untouched. Unless there are labelled
documents of both kinds to learn from, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.llm.tables import labelled_sample
from chirpflow.llm.words import word_hashes

# Documents of each label to learn from.
SAMPLE_PER_LABEL = 4_000
# Words are hashed to this many features (a power of two).
WORD_BITS = 12
# Each statistic is cut into this many steps, and each step is one feature.
STEPS = 12
FACTORS = 8
EPOCHS = 8
_BATCH = 256
_RATE = 0.02
_DECAY = 1e-4

_SYMBOLS = np.array([chr(b) in "!\"#$%&*+/<=>@[\\]^_`{|}~" for b in range(256)])


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, one weight and one factor row per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]

    def raw_score(self, features: np.ndarray, values: np.ndarray) -> float:
        """Log-odds of label 1; the pairs' sum comes from the sums over single features."""
        scaled = self.factors[features] * values[:, None]
        pairs = np.square(scaled.sum(axis=0)).sum() - np.square(scaled).sum()
        return self.bias + float(self.weights[features] @ values) + 0.5 * float(pairs)


def _statistics(text: np.ndarray, words: np.ndarray, distinct: int) -> list[float]:
    """How the text is built, each figure between 0 and 1."""
    counts = np.bincount(text, minlength=256)
    length, number = max(1, len(text)), max(1, len(words))
    return [
        counts[65:91].sum() / length,
        min(1.0, 2 * counts[_SYMBOLS].sum() / length),
        1 - distinct / number,
        min(1.0, length / number / 20),
        min(1.0, np.log1p(len(text)) / 14),
    ]


def _features(batch: pa.RecordBatch, metadata: tuple[str, ...]) -> Iterator[tuple[np.ndarray, int]]:
    """Feature numbers of each row, word features first, and how many of them are words."""
    extra = [np.log1p(np.maximum(0, np.nan_to_num(batch[name].cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)))) / 20 for name in metadata]
    texts = batch["text"].fill_null("")
    for row, words in enumerate(word_hashes(texts)):
        distinct = np.unique(words)
        buckets = np.unique((distinct >> np.uint64(64 - WORD_BITS)).astype(np.int32))
        text = np.frombuffer(texts[row].as_buffer(), dtype=np.uint8)
        figures = np.minimum(1.0, [*_statistics(text, words, len(distinct)), *[x[row] for x in extra]])
        steps = (1 << WORD_BITS) + np.arange(len(figures)) * (STEPS + 1) + np.rint(figures * STEPS).astype(np.int32)
        yield np.concatenate((buckets, steps)).astype(np.int32), len(buckets)


def _values(features: np.ndarray, words: int) -> np.ndarray:
    """Word features share a total length of 1; each statistic has 1 of its own."""
    values = np.ones(len(features), dtype=np.float32)
    values[:words] = 1 / np.sqrt(max(1, words))
    return values


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", metadata: tuple[str, ...] = (), per_label: int = SAMPLE_PER_LABEL) -> FactorisationMachine:
    """Learn from at most ``per_label`` documents of each label 0 and 1.

    ``labels`` has ``doc_id`` and the column ``label``; ``metadata`` names
    numeric columns of ``documents`` to learn from besides the text. The sample
    is turned into feature numbers on the executors.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_features(batch, metadata))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], pa.list_(pa.int32())), pa.array([n for _, n in found], pa.int32()), batch["label"].cast(pa.int32())],
                ["features", "words", "label"],
            )

    sample = labelled_sample(documents, labels.where(F.col(label).isin(0, 1)), label, per_label, 2 * per_label, metadata)
    rows = sample.mapInArrow(encode, "features array<int>, words int, label int")
    rows = rows.orderBy(F.xxhash64("features"), "label").limit(2 * per_label).toArrow()
    features = [np.asarray(x.values) for x in rows["features"]]
    values = [_values(f, n) for f, n in zip(features, rows["words"].to_pylist())]
    size = (1 << WORD_BITS) + (5 + len(metadata)) * (STEPS + 1)
    return _learn(features, values, np.array(rows["label"].to_pylist(), dtype=np.float32), size, metadata)


def _learn(features: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, size: int, metadata: tuple[str, ...]) -> FactorisationMachine:
    """Logistic loss, minimised with Adam over shuffled batches; both labels weigh the same."""
    if len(np.unique(labels)) < 2:
        return FactorisationMachine(0.0, np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32), metadata)
    random = np.random.default_rng(1)
    # Column 0 holds the linear weights, the others the factors.
    table = np.concatenate((np.zeros((size, 1)), random.normal(0, 0.05, (size, FACTORS))), axis=1).astype(np.float32)
    bias, step = 0.0, 0
    mean, square = np.zeros_like(table), np.zeros_like(table)
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for start in range(0, len(order), _BATCH):
            rows = order[start : start + _BATCH]
            lengths = [len(features[r]) for r in rows]
            where, x = np.concatenate([features[r] for r in rows]), np.concatenate([values[r] for r in rows])[:, None]
            firsts, owner = np.cumsum([0, *lengths[:-1]]), np.repeat(np.arange(len(rows)), lengths)
            scaled = table[where] * x
            sums = np.add.reduceat(scaled, firsts, axis=0)
            squares = np.add.reduceat(np.square(scaled[:, 1:]), firsts, axis=0)
            raw = bias + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]) - squares).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) * weight[rows] / len(rows)
            slope = np.concatenate((np.ones((len(where), 1), np.float32), sums[owner, 1:] - scaled[:, 1:]), axis=1) * x * error[owner, None]
            gradient = _DECAY * table
            np.add.at(gradient, where, slope.astype(np.float32))
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (np.square(gradient) - square)
            table -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            bias -= _RATE * float(error.sum())
    return FactorisationMachine(bias, table[:, 0].copy(), table[:, 1:].copy(), metadata)


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """All columns of ``documents`` plus ``score``, the probability of label 1."""
    kept = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c != "score"])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            raw = np.array([model.raw_score(f, _values(f, n)) for f, n in _features(batch, model.metadata)], dtype=np.float64)
            scores = pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return kept.mapInArrow(score, T.StructType([*kept.schema, T.StructField("score", T.DoubleType())]))
