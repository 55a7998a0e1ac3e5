"""Language identification with string kernels.

Two texts are similar when many of the same character sequences of one to
three letters occur in both: the blended-spectrum presence kernel, normalised
to 1 for a text with itself. A bounded set of landmark texts stands for the
whole kernel matrix (the Nystroem method), and kernel ridge regression fits one
separator per language against the rest. A batch of texts is scored by two
matrix products: with the landmarks, then with the separators.

A text that is null or holds no letter gets the language ``und`` and score 0.
Rows with a null id are scored too but never learned from; further columns pass
through untouched.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.llm.tables import labelled_sample

UNDETERMINED = "und"
# Texts of each language, texts in all, and landmarks to learn from.
SAMPLE_PER_LANGUAGE = 500
SAMPLE_ROWS = 4_000
LANDMARKS = 200
RIDGE = 0.01
# Character sequences are hashed to this many presence flags.
FLAGS = 1 << 14
_BATCH = 256


@dataclass(frozen=True)
class LanguageModel:
    """Landmark flags (packed bits) and one weight per landmark and language.

    A text whose score lies below ``least`` is in none of the languages: it stands
    out from a guess less than half as much as every held-out text of the sample.
    """

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    least: float = 0.0


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a blank for anything but a letter."""
    codes = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            codes[code] = ord(char.lower()[0])
    return codes


def presence_flags(text: str | None) -> np.ndarray | None:
    """Indices of the flags that the text's letter sequences set; None without any letter."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = _letters()[points]
    if not len(letters) or not (letters != 32).any():
        return None
    letters = np.concatenate(([32], letters, [32])).astype(np.uint64)
    flags = np.zeros(FLAGS, dtype=bool)
    sequence = np.zeros(len(letters), dtype=np.uint64)
    for length in (1, 2, 3):
        sequence = sequence[: len(letters) - length + 1] * np.uint64(0x110000) + letters[length - 1 :]
        # Sequences that only hold blanks say nothing about the language.
        flags[(sequence * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 14)] = True
    return np.flatnonzero(flags)


def _pack(texts: pa.Array) -> list[bytes | None]:
    packed = []
    for text in texts:
        on = presence_flags(text.as_py())
        if on is None:
            packed.append(None)
        else:
            flags = np.zeros(FLAGS, dtype=bool)
            flags[on] = True
            packed.append(np.packbits(flags).tobytes())
    return packed


def _packed_flags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_pack(batch["text"]), pa.binary()), batch["label"]], ["flags", "label"])


def _unpacked(packed: np.ndarray) -> np.ndarray:
    """Rows of 0/1 flags, scaled to length 1."""
    flags = np.unpackbits(packed, axis=1).astype(np.float32)
    return flags / np.sqrt(np.maximum(flags.sum(axis=1, keepdims=True), 1))


def fit_language(documents: DataFrame, label: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn every language in the column ``label`` from a bounded sample.

    Only the sample's flags (two kilobytes a text) reach the driver, for at most
    ``rows`` texts. Without any labelled text the model answers ``und``.
    """
    sample = labelled_sample(documents, documents.select("doc_id", label), label, per_language, rows)
    found = sample.mapInArrow(_packed_flags, "flags binary, label string").where("flags is not null")
    found = found.orderBy(F.xxhash64("flags"), "label").limit(rows).toArrow()
    names = np.array(found["label"].to_pylist(), dtype=object)
    packed = np.array([np.frombuffer(x, np.uint8) for x in found["flags"].to_pylist()], dtype=np.uint8).reshape(len(names), FLAGS // 8)
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], packed, np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    # The same number of landmarks for each language, as far as it has texts.
    each = -(-LANDMARKS // len(languages))
    chosen = np.concatenate([np.flatnonzero(names == name)[:each] for name in languages])
    landmarks = _unpacked(packed[chosen])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6
    whitening = vectors[:, kept] / np.sqrt(values[kept])
    kernel = np.concatenate([_unpacked(packed[k : k + _BATCH]) @ landmarks.T for k in range(0, len(packed), _BATCH)])
    features = kernel @ whitening
    separators, bias = _separators(features, names, languages)
    least = 0.0
    held_out = np.arange(len(names)) % 5 == 0
    held_out[chosen] = False
    if len(languages) > 1 and held_out.any():
        tried, tried_bias = _separators(features[~held_out], names[~held_out], languages)
        guess = 1 / len(languages)
        least = guess + max(0.0, float((features[held_out] @ tried + tried_bias).max(axis=1).min()) - guess) / 2
    return LanguageModel(languages, packed[chosen], (whitening @ separators).astype(np.float32), bias.astype(np.float32), least)


def _separators(features: np.ndarray, names: np.ndarray, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ridge regression of each language against the rest: weights and bias."""
    # Rare languages weigh as much as frequent ones.
    targets = (names[:, None] == np.array(languages, dtype=object)[None, :]).astype(np.float64)
    weight = (targets / targets.sum(axis=0)).sum(axis=1, keepdims=True) * len(names) / len(languages)
    centre = (weight * features).sum(axis=0) / weight.sum()
    mean = (weight * targets).sum(axis=0) / weight.sum()
    shifted = features - centre
    ridge = shifted.T @ (weight * shifted) + RIDGE * len(names) * np.eye(features.shape[1]) / features.shape[1]
    separators = np.linalg.solve(ridge, shifted.T @ (weight * (targets - mean)))
    return separators, mean - centre @ separators


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``documents`` plus ``lang_pred`` and ``score`` (0 to 1)."""
    kept = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score")])
    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        landmarks = _unpacked(model.landmarks).T.copy() if model.languages else None
        for whole in batches:
            for start in range(0, len(whole), _BATCH):
                batch = whole.slice(start, _BATCH)
                names, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
                flags = np.zeros((len(batch), FLAGS), dtype=np.float32)
                known = []
                for row, text in enumerate(batch["text"]):
                    on = presence_flags(text.as_py())
                    if on is not None and model.languages:
                        flags[row, on] = 1 / np.sqrt(len(on))
                        known.append(row)
                if known:
                    answers = (flags @ landmarks) @ model.weights + model.bias
                    best = answers.argmax(axis=1)
                    for row in known:
                        names[row] = model.languages[best[row]]
                        scores[row] = min(1.0, max(0.0, float(answers[row, best[row]])))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    [*batch.schema.names, "lang_pred", "score"],
                )

    return kept.mapInArrow(predict, schema)
