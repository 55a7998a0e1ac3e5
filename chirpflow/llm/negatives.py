"""Hard negatives: rows of another label that score just below a row's own kind.

For every anchor the best rows of its own label are its positives. Its hard
negatives are the best rows of other labels whose score lies in a window below a
positive's score. A score is the inner product of the vectors after each
component ``x`` became ``floor(scale * x)``, so scores are whole numbers and the
results exact.

All rows are indexed in blocks of bounded size. In a block, each half of the
vectors has its own codebook, and the two nearest codewords of a row name its
cell. The inner product of half an anchor with all halves near a codeword is at
most that with the codeword plus the anchor's length times the codeword's radius.
Cells are visited by the sum of both bounds, highest first, from a heap over the
two sorted codebooks, until no further cell can change what was found.

Rows with a null id or label, an empty vector, or null or non-finite components
take no part. An id that repeats counts once, with its smallest label and vector.
Vectors only meet those of their own length. Equal scores go to the smaller id.
Components whose products pass 2^53 lose exactness.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.session import shared_dir

# Rows of an indexed block, and of a block of anchors.
BLOCK_ROWS = 16_384
ANCHOR_ROWS = 256
# Codewords for each half, and rounds of fitting them.
CODEWORDS = 16
FIT_ROUNDS = 6
# Groups that the indexed blocks are dealt into; every block of anchors goes to each.
DEALT = 64
# Rows that are looked at together at first; twice as many each further time.
_FIRST_ROWS = 256

_INDEX = "size int, ids binary, labels binary, vectors binary, starts binary, codewords binary, radii binary"


def _blocks(batches: Iterable[pa.RecordBatch], rows: int, columns: list[str]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The given columns and the vectors of up to ``rows`` rows of equal vector length at a time."""
    waiting: dict[int, list[tuple]] = {}

    def packed(size: int) -> tuple[list[np.ndarray], np.ndarray]:
        *values, vectors = zip(*waiting.pop(size))
        return [np.array(v) for v in values], np.array(vectors, dtype=np.float64)

    for batch in batches:
        for *values, vector in zip(*[batch[c].to_pylist() for c in columns], batch["vector"]):
            vector = vector.values.to_numpy(zero_copy_only=False)
            waiting.setdefault(len(vector), []).append((*values, vector))
            if len(waiting[len(vector)]) >= rows:
                yield packed(len(vector))
    for size in list(waiting):
        yield packed(size)


def _codebook(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords, each row's nearest one, and the distance to the farthest row of each."""
    words = half[np.linspace(0, len(half) - 1, min(CODEWORDS, len(half))).astype(int)]
    for _ in range(FIT_ROUNDS):
        nearest = np.argmin(np.square(words).sum(axis=1) - 2 * (half @ words.T), axis=1)
        counts = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, half)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    # The radii hold for the final codewords and this assignment.
    radii = np.zeros(len(words))
    np.maximum.at(radii, nearest, np.linalg.norm(half - words[nearest], axis=1))
    return words, nearest, radii


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (ids, labels), vectors in _blocks(batches, BLOCK_ROWS, ["vec_id", "label"]):
        middle = vectors.shape[1] // 2
        (left, left_word, left_radii), (right, right_word, right_radii) = _codebook(vectors[:, :middle]), _codebook(vectors[:, middle:])
        cell = left_word * len(right) + right_word
        order = np.lexsort((ids, cell))
        starts = np.searchsorted(cell[order], np.arange(len(left) * len(right) + 1))
        # Whole numbers below 2^24 fit into single precision.
        small = vectors.astype(np.float32)
        values = [
            ids[order].astype(np.int64), labels[order].astype(np.int64), (small if np.array_equal(small, vectors) else vectors)[order],
            starts.astype(np.int64), np.hstack([left, right]), np.stack([left_radii, right_radii]),
        ]
        yield pa.RecordBatch.from_arrays([pa.array([vectors.shape[1]], pa.int32()), *[pa.array([v.tobytes()]) for v in values]], [c.split()[0] for c in _INDEX.split(", ")])


class _Cells:
    """An indexed block; ``visit`` gives its rows to an anchor, best cells first."""

    def __init__(self, block: dict) -> None:
        size = block["size"]
        self.ids, self.labels, starts = (np.frombuffer(block[c], np.int64) for c in ("ids", "labels", "starts"))
        self.starts = starts.tolist()
        floats = np.dtype(f"f{len(block['vectors']) // (size * len(self.ids))}")
        self.vectors = np.frombuffer(block["vectors"], floats).reshape(-1, size).astype(np.float64)
        self.words = np.frombuffer(block["codewords"], np.float64).reshape(-1, size)
        self.radii = np.frombuffer(block["radii"], np.float64).reshape(2, -1)
        self.middle = size // 2

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray, np.ndarray]]:
        """``bound, ids, labels, scores`` of some cells at a time; no row scores above its own or an earlier bound."""
        halves = slice(None, self.middle), slice(self.middle, None)
        bounds = [self.words[:, half] @ anchor[half] + np.linalg.norm(anchor[half]) * radii for half, radii in zip(halves, self.radii)]
        # A little more for rounding.
        slack = 1e-9 * (1 + sum(np.abs(b).max() for b in bounds))
        orders = [np.argsort(-b, kind="stable").tolist() for b in bounds]
        left, right = (b[o].tolist() for b, o in zip(bounds, orders))
        heap, places, scores = [(-left[0] - right[0], 0, 0)], [], []
        bound, count, enough = np.inf, 0, _FIRST_ROWS
        while heap:
            negated, i, j = heapq.heappop(heap)
            if not places:
                bound = slack - negated
            # Each pair is reached once: along the second codebook, and along the first where the second starts.
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            cell = orders[0][i] * len(right) + orders[1][j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                places.append(slice(start, end))
                scores.append(self.vectors[start:end] @ anchor)
                count += end - start
            if places and (count >= enough or not heap):
                yield bound, *(np.concatenate([of[p] for p in places]) for of in (self.ids, self.labels)), np.concatenate(scores)
                places, scores, count, enough = [], [], 0, 2 * enough


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by id."""
    return np.lexsort((ids, -scores))[:k]


def _positives(k: int):
    """For an anchor and a block: its ``k`` best rows of the same label."""

    def search(cells: _Cells, anchor_id: int, label: int, anchor: np.ndarray, windows: np.ndarray) -> Iterator[tuple[int, int, float]]:
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for bound, some, labels, found in cells.visit(anchor):
            if len(ids) == k and bound < scores[-1]:
                break
            own = (labels == label) & (some != anchor_id) & (found >= (scores[-1] if len(ids) == k else -np.inf))
            ids, scores = np.concatenate([ids, some[own]]), np.concatenate([scores, found[own]])
            best = _best(scores, ids, k)
            ids, scores = ids[best], scores[best]
        yield from zip([0] * len(ids), ids.tolist(), scores.tolist())

    return search


def _negatives(k: int, low: int, high: int):
    """For an anchor and a block: the ``k`` best rows of other labels within the window of each positive score."""

    def search(cells: _Cells, anchor_id: int, label: int, anchor: np.ndarray, windows: np.ndarray) -> Iterator[tuple[int, int, float]]:
        found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in windows]
        for bound, ids, labels, scores in cells.visit(anchor):
            # A window is settled once its worst row beats the bound, or the bound lies below it.
            open_windows = [w for w, top in enumerate(windows) if 100 * bound >= low * top and not (len(found[w][0]) == k and bound < found[w][1][-1])]
            if not open_windows:
                break
            # Rows below all windows are put aside first.
            near = (labels != label) & (100 * scores >= low * windows[open_windows].min())
            ids, scores = ids[near], scores[near]
            for w in open_windows:
                least = found[w][1][-1] if len(found[w][0]) == k else -np.inf
                inside = (scores >= least) & (low * windows[w] <= 100 * scores) & (100 * scores <= high * windows[w])
                if inside.any():
                    both = np.concatenate([found[w][0], ids[inside]]), np.concatenate([found[w][1], scores[inside]])
                    best = _best(both[1], both[0], k)
                    found[w] = both[0][best], both[1][best]
        for w, (ids, scores) in enumerate(found):
            yield from zip([windows[w]] * len(ids), ids.tolist(), scores.tolist())

    return search


def _meet(anchors: DataFrame, index: DataFrame, search: Callable) -> DataFrame:
    """``anchor_id, positive_score, vec_id, score``: what ``search`` finds for each anchor in each block."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, labels, windows), vectors in _blocks(batches, ANCHOR_ROWS, ["vec_id", "label", "windows"]):
            values = [ids.astype(np.int64), labels.astype(np.int64), vectors, windows.astype(np.float64)]
            yield pa.RecordBatch.from_arrays([pa.array([vectors.shape[1]], pa.int32()), *[pa.array([v.tobytes()]) for v in values]], ["size", "anchor_ids", "anchor_labels", "anchors", "windows"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                cells = _Cells(pair)
                ids, labels = np.frombuffer(pair["anchor_ids"], np.int64), np.frombuffer(pair["anchor_labels"], np.int64)
                vectors, windows = np.frombuffer(pair["anchors"], np.float64).reshape(len(ids), -1), np.frombuffer(pair["windows"], np.float64).reshape(len(ids), -1)
                found = [
                    (anchor_id, *row)
                    for anchor_id, label, vector, own in zip(ids.tolist(), labels.tolist(), vectors, windows)
                    # Positives of equal score share a window.
                    for row in search(cells, anchor_id, label, vector, np.unique(own[~np.isnan(own)]))
                ]
                columns = list(zip(*found)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.int64(), pa.float64()))], ["anchor_id", "positive_score", "vec_id", "score"])

    packed = anchors.mapInArrow(pack, "size int, anchor_ids binary, anchor_labels binary, anchors binary, windows binary")
    # Dealt by more than the vector length, which is mostly the same for all.
    groups = packed.withColumn("dealt", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))))
    return index.withColumn("dealt", F.pmod(F.hash("ids"), F.lit(DEALT))).join(groups, ["size", "dealt"]).mapInArrow(compare, "anchor_id long, positive_score double, vec_id long, score double")


def _whole_vector(scale: int) -> Column:
    return F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``, and ``is_anchor`` marks the
    anchors. Each anchor has up to ``positives`` positives, and each of these up to
    ``negatives`` negatives that score between the two per cents of its own score
    that ``window`` names; ``rank`` counts them from 1, best first.
    """
    shared_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), _whole_vector(scale).alias("vector")).alias("row"), is_anchor.alias("is_anchor"))
    rows = usable.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select("vec_id", "row.*", "is_anchor")
    index = rows.select("vec_id", "label", "vector").mapInArrow(_index, _INDEX).checkpoint()
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector").checkpoint()

    no_window = anchors.withColumn("windows", F.array(F.lit(None).cast("double")))
    near = _meet(no_window, index, _positives(positives)).drop("positive_score")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    own = near.withColumn("place", place).where(F.col("place") <= positives)
    own = own.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    # Every anchor has the same number of windows; missing ones are null.
    windows = own.groupBy("anchor_id").agg(F.collect_list("positive_score").alias("found"))
    padded = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.get("found", k))
    asking = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).select("vec_id", "label", "vector", padded.alias("windows"))
    found = _meet(asking, index, _negatives(negatives, *window))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    scores = [F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score")]
    return own.join(ranked, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), *scores)
