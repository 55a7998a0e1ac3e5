"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.session import shared_dir

# Up to this many links are joined up by one task; rounds of jobs over so few rows would cost more than the work itself.
FEW_LINKS = 200_000


def _join_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, root`` for every node of a graph of at most ``FEW_LINKS`` links."""
    links = [np.stack((np.asarray(batch["node"]), np.asarray(batch["root"]))) for batch in batches]
    nodes, ends = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *links], axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    # Nodes are in order, so the smallest place of a group is its smallest node.
    group, before = np.arange(len(nodes)), None
    while not np.array_equal(group, before):
        before = group.copy()
        least = np.minimum(before[a], before[b])
        np.minimum.at(group, before[a], least)
        np.minimum.at(group, before[b], least)
        while not np.array_equal(group, group[group]):
            group = group[group]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[group])], ["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (long columns ``a, b``), root being the smallest node reachable.

    Each round links every node to the smallest neighbour of its neighbours and
    drops what became double, until nothing changes; the number of rounds grows
    with the logarithm of the longest path. Only minima are taken per node, which
    combine before the shuffle, so a node with very many links is no burden.
    Rounds are cut off by checkpoints in the shared folder; once few links are left,
    one task joins up the rest.
    """
    shared_dir(edges.sparkSession)
    # Every edge points from the larger to the smaller node.
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct()
    links, before = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state[0] <= FEW_LINKS:
            return links.coalesce(1).mapInArrow(_join_up, "node long, root long").checkpoint()
        if state == before:
            return links.union(links.select(F.col("root").alias("node"), "root").distinct())
        before = state
        # Larger neighbours of a node move to its smallest neighbour...
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        moved = links.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node > root").union(least.select("node", F.col("least").alias("root")))
        moved = moved.distinct()
        # ...and a root that has a smaller root itself passes its nodes on.
        above = moved.groupBy("node").agg(F.min("root").alias("least")).select(F.col("node").alias("root"), "least")
        links = moved.join(above, "root", "left").select("node", F.coalesce("least", "root").alias("root")).distinct().checkpoint()
