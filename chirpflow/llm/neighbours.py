"""Exact nearest neighbours by a join of vector blocks.

Vectors are packed into blocks of bounded size with an int8 copy of each. A block
of queries meets every block of candidates: the product of the int8 tiles gives
all distances with a bound on the quantisation error, and only pairs that may be
among the nearest are computed again in double precision on the original
vectors. Each pair of blocks returns its best ``k``; a ranking that keeps ``k`` rows
a query before and after the shuffle merges them into the final ones.

Vectors that are null, zero, or hold null or non-finite components take no part,
neither do rows with a null id; a vector only meets vectors of its own length.
Rows with a query's own id are not its candidates. Equal distances go to the
smaller id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block of candidates, and of queries.
BLOCK_ROWS = 8_192
QUERY_ROWS = 1_024

_BLOCKS = "size int, ids binary, vectors binary"


def _pack(rows: int):
    """A function that packs rows of ``id, vector`` into blocks of equal vector length."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            found = waiting.pop(size)
            ids, vectors = np.array([i for i, _ in found], dtype=np.int64), np.array([v for _, v in found], dtype=np.float64)
            return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([ids.tobytes()]), pa.array([vectors.tobytes()])], ["size", "ids", "vectors"])

        for batch in batches:
            for number, vector in zip(batch["id"].to_pylist(), batch["vector"]):
                vector = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                waiting.setdefault(len(vector), []).append((number, vector))
                if len(waiting[len(vector)]) >= rows:
                    yield block(len(vector))
        for size in list(waiting):
            yield block(size)

    return pack


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 values, each row's scale, and the length of what rounding took away."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1)


def _nearest(k: int):
    """A function that finds each query's best ``k`` in a pair of blocks."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                size = pair["size"]
                query_ids, ids = np.frombuffer(pair["query_ids"], np.int64), np.frombuffer(pair["ids"], np.int64)
                queries, vectors = np.frombuffer(pair["queries"], np.float64).reshape(-1, size), np.frombuffer(pair["vectors"], np.float64).reshape(-1, size)
                few, few_scale, few_lost = _quantised(queries)
                many, many_scale, many_lost = _quantised(vectors)
                # Sums of int8 products are whole numbers that single precision holds exactly up to 1,000 components.
                product = (few.astype(np.float32) @ many.astype(np.float32).T) * few_scale[:, None] * many_scale[None, :]
                few_square, many_square = np.square(few * few_scale[:, None]).sum(axis=1), np.square(many * many_scale[:, None]).sum(axis=1)
                rough = np.sqrt(np.maximum(0, few_square[:, None] + many_square[None, :] - 2 * product))
                # The true distance differs by no more than what rounding took from both, and a little for single precision.
                error = few_lost[:, None] + many_lost[None, :] + 1e-3 * np.sqrt(few_square[:, None] + many_square[None, :])
                rough[query_ids[:, None] == ids[None, :]] = np.inf
                found: list[tuple[int, int, float]] = []
                for row, query in enumerate(query_ids):
                    most = rough[row] + error[row]
                    limit = np.partition(most, k - 1)[k - 1] if len(ids) > k else np.inf
                    near = np.flatnonzero((rough[row] - error[row] <= limit) & np.isfinite(rough[row]))
                    exact = np.sqrt(np.square(vectors[near] - queries[row]).sum(axis=1))
                    best = np.lexsort((ids[near], exact))[:k]
                    found.extend(zip([int(query)] * len(best), ids[near][best].tolist(), exact[best].tolist()))
                columns = [list(c) for c in zip(*found)] or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    return search


def usable(vector: Column) -> Column:
    """Whether a vector is non-null, non-zero and finite throughout."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest by Euclidean distance for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries,
    which meet all usable rows, block by block.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")]
    candidates = rows.select(*columns).mapInArrow(_pack(BLOCK_ROWS), _BLOCKS)
    queries = rows.where(is_query).select(*columns).distinct().mapInArrow(_pack(QUERY_ROWS), _BLOCKS)
    queries = queries.withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
    # Few rows: one per block, not per vector.
    best = candidates.join(queries, "size").mapInArrow(_nearest(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
