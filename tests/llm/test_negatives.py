"""Hard negatives against brute force. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chirpflow.llm import negatives

VECTORS = "vec_id long, embedding array<double>, label int, score string"


def _expected(rows, is_anchor):
    known = {}
    for number, vector, label in rows:
        if None not in (number, vector, label) and len(vector) and all(x is not None and np.isfinite(x) for x in vector):
            known[number] = min(known.get(number, (label, vector)), (label, vector))
    whole = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, (label, v) in known.items()}
    found = []
    for anchor in filter(is_anchor, whole):
        label, vector = whole[anchor]
        others = sorted((-int(v @ vector), i, own) for i, (own, v) in whole.items() if i != anchor and len(v) == len(vector))
        for top, positive, _ in [o for o in others if o[2] == label][:5]:
            inside = [o for o in others if o[2] != label and 50 * -top <= 100 * -o[0] <= 95 * -top]
            found += [(anchor, positive, rank, i, -top, -s) for rank, (s, i, _) in enumerate(inside[:3], 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(4, 6))
    rows = [(k, (centres[k % 3] + random.normal(size=6) / 2).round(1).tolist(), int(random.integers(0, 3))) for k in range(400)]
    rows += [(1_000 + k, rows[k][1], rows[k][2]) for k in range(0, 100, 10)]  # ties
    rows += rows[:5] + [(7, [9.0] * 6, 2)]  # repeated rows and a repeated id
    rows += [(2_000, None, 1), (2_001, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (2_002, [float("nan")] * 6, 1), (2_003, [float("inf")] * 6, 1), (2_004, [1.0] * 6, None)]
    rows += [(None, [1.0] * 6, 1), (2_006, [], 1), (2_005, [1.0], 1), (2_010, [1.0], 1), (2_007, [0.8], 2), (2_008, [0.0] * 6, 1)]
    table = spark.createDataFrame([(*r, "old") for r in rows], VECTORS)
    found = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, lambda i: i % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_cells_are_left_out_only_where_they_cannot_matter():
    random = np.random.default_rng(3)
    vectors = np.floor(np.repeat(random.normal(size=(8, 4)), 500, axis=0) * 2_000 + random.normal(size=(4_000, 4)))
    batch = pa.RecordBatch.from_arrays([pa.array(range(4_000)), pa.array([k % 2 for k in range(4_000)]), pa.array(vectors.tolist())], ["vec_id", "label", "vector"])
    cells = negatives._Cells(next(negatives._index([batch])).to_pylist()[0])
    looked_at = []
    visit = cells.visit
    cells.visit = lambda anchor: (looked_at.append(len(part[1])) or part for part in visit(anchor))
    found = list(negatives._positives(5)(cells, 0, 0, vectors[0], np.zeros(0)))
    own = sorted((-float(vectors[k] @ vectors[0]), k) for k in range(2, 4_000, 2))[:5]
    assert [(i, s) for _, i, s in found] == [(k, -s) for s, k in own]
    assert sum(looked_at) < 3_000


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert negatives.hard_negatives(empty, F.lit(True)).collect() == []
