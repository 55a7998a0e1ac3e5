"""Exact similarity join of documents on the Jaccard measure of their word shingles.

Two documents are linked when their sets of distinct five-word shingles share at
least ``percent`` per cent of their union. The join is exact and runs in steps:

1. Every text becomes a sorted array of shingle hashes; documents with equal
   sets form one class, and only classes are compared.
2. Two linked sets must share one of the first shingles of each, in any order
   that all sets keep. The order puts shingles that recur all over the corpus
   last, so that common passages bring few documents together. Where few sets
   share such a shingle, all pairs of like size are candidates; where many do, they
   form a candidate group.
3. Bitmaps of hashed shingles meet first: the bits that one set has and the other
   lacks bound the overlap from above, and what may still reach the threshold forms
   groups. Candidate pairs are checked one by one, so that chance matches don't chain
   most of a large corpus together. Candidate groups are compared in tiles of bounded
   size, banded by set size.
4. Only the texts of these groups are fetched. In their tiles the sorted arrays of
   shingles are merged, which gives the exact overlap of every pair. Each pair is
   counted in one tile; of the links, only as many are passed on as join up the
   sets, and each set's number of links.

A document with fewer than five words has its whole word sequence as its only
shingle. One without words, or with a null text, has an empty set and is linked
with nothing. Equal ids on different texts stay different documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.llm.components import connected_components
from chirpflow.llm.words import mix, shingle_set, word_hashes
from chirpflow.session import shared_dir

PERCENT = 80
# Shingles that the common-shingle list can hold: its size as a broadcast is bounded.
COMMON_SHINGLES = 1 << 19
# A shingle in this many different documents of one batch counts as common. Two are enough to
# notice one that a few dozen documents of the corpus share.
_COMMON_IN_BATCH = 2
# A shingle held by at most one set more than this makes each pair of them a candidate.
PAIRED_HOLDERS = 16
# Hashed ids that tell which texts are worth comparing.
ID_BUCKETS = 1 << 20
# Shingles in one tile, give or take a document.
TILE_SHINGLES = 4_000_000
# Bits of the smallest and largest bitmap, as powers of two.
_LEAST_BITS, _MOST_BITS = 7, 14


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    return map(shingle_set, word_hashes(texts))


def _fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64)]).tobytes()


def _bitmap(shingles: np.ndarray) -> bytes:
    """About two bits for each shingle, set by its last bits."""
    size = 1 << int(np.clip(np.ceil(np.log2(2 * max(64, len(shingles)))), _LEAST_BITS, _MOST_BITS))
    bits = np.zeros(size, dtype=bool)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _common_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most widespread shingles, sorted, and the number of documents each was counted in."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Copies count once.
            sets = {_fingerprint(s): s for s in _sets(batch["text"])}
            found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
            common = counts >= _COMMON_IN_BATCH
            yield pa.RecordBatch.from_arrays([pa.array(found[common].view(np.int64)), pa.array(counts[common])], ["shingle", "n"])

    counts = documents.select("text").mapInArrow(tally, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow()
    shingles, numbers = np.asarray(top["shingle"]).view(np.uint64), np.asarray(top["n"])
    order = np.argsort(shingles)
    return shingles[order], numbers[order]


def _prefix(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of which a linked set must hold one as well: the rarest few."""
    length = len(shingles) - -(-percent * len(shingles) // 100) + 1
    if not len(shingles):
        return shingles
    frequency = np.zeros(len(shingles), dtype=np.int64)
    if len(common):
        place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        frequency = np.where(common[place] == shingles, counts[place], 0)
    return shingles[np.argsort(frequency, kind="stable")[:length]]


def _document_key() -> Column:
    """128 bits that tell rows apart by id and text."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit("")))))


def shingle_signatures(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, key, n_shingles, class, bitmap, prefix`` of each document; ``key`` is that of ``_document_key``."""
    shared = documents.sparkSession.sparkContext.broadcast(_common_shingles(documents))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, bitmaps, prefixes = [], [], [], []
            for shingles in _sets(batch["text"]):
                sizes.append(len(shingles))
                classes.append(_fingerprint(shingles))
                bitmaps.append(_bitmap(shingles))
                prefixes.append(_prefix(shingles, *shared.value, percent).view(np.int64))
            ends = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["key"], pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(bitmaps, pa.binary()), lists],
                ["doc_id", "key", "n_shingles", "class", "bitmap", "prefix"],
            )

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _document_key().alias("key"), "text")
    return columns.mapInArrow(sign, "doc_id long, key binary, n_shingles long, class binary, bitmap binary, prefix array<long>")


def _in_this_tile(tile: pd.DataFrame, order: np.ndarray):
    """A function that tells which of the sets ``others`` are to be compared with set ``k`` here, not in another tile.

    Sets of one band also meet in the next band's tile, and sets of one block in all
    tiles of the block.
    """
    home, band = tile["home"].to_numpy()[order], tile["band"].iloc[0]
    block, across = tile["block"].to_numpy()[order], tile["low"].iloc[0] != tile["high"].iloc[0]

    def mine(k: int, others: np.ndarray) -> np.ndarray:
        return (np.maximum(home[k], home[others]) == band) & ((block[others] != block[k]) | (not across))

    return mine


class _Forest:
    """Groups of a tile's sets, and the links that joined them."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes, self.group, self.links = nodes, np.arange(len(nodes)), []

    def join(self, k: int, others: np.ndarray) -> None:
        groups, first = np.unique(self.group[others], return_index=True)
        new = groups != self.group[k]
        if new.any():
            self.links.extend((self.nodes[k], self.nodes[other]) for other in others[first[new]])
            self.group[np.isin(self.group, groups[new])] = self.group[k]


def _like_pairs(percent: int):
    """A function that keeps the pairs of sets whose bitmaps allow a link."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, others = np.asarray(batch["size"]), np.asarray(batch["other_size"])
            bitmaps, other_bitmaps = batch["bitmap"].to_pylist(), batch["other_bitmap"].to_pylist()
            lengths = np.array([(len(x), len(y)) for x, y in zip(bitmaps, other_bitmaps)], dtype=np.int64).reshape(-1, 2)
            most = np.zeros(len(batch), dtype=np.int64)
            for pair in np.unique(lengths, axis=0):
                rows, words = np.flatnonzero((lengths == pair).all(axis=1)), pair.min() // 8
                # The larger bitmap is folded to the length of the smaller one.
                own, theirs = (
                    np.bitwise_or.reduce(np.frombuffer(b"".join(b[k] for k in rows), dtype=np.uint64).reshape(len(rows), -1, words), axis=1) for b in (bitmaps, other_bitmaps)
                )
                lacking = np.bitwise_count(own & ~theirs).sum(axis=1, dtype=np.int64)
                surplus = np.bitwise_count(~own & theirs).sum(axis=1, dtype=np.int64)
                most[rows] = np.minimum(sizes[rows] - lacking, others[rows] - surplus)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * most >= percent * (sizes + others)))

    return check


def _bitmap_links(percent: int):
    """A function that compares the bitmaps of one tile and returns links that join up all sets that may be linked."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(tile["size"].to_numpy(), kind="stable")
        sizes, forest, mine = tile["size"].to_numpy()[order], _Forest(tile["node"].to_numpy()[order]), _in_this_tile(tile, order)
        kept = [np.frombuffer(b, dtype=np.uint64) for b in tile["bitmap"].iloc[order]]
        # Larger bitmaps are folded to the length of the smallest within reach: their sets' last bits stay the same.
        ends = np.searchsorted(sizes, 100 * sizes // percent, side="right")
        lengths = np.array([len(b) for b in kept])
        for length in np.unique(lengths):
            those = np.flatnonzero(lengths == length)
            first, last = those[0], ends[those].max()
            folded = np.stack([np.bitwise_or.reduce(b.reshape(-1, length)) for b in kept[first:last]])
            for k in those:
                others = np.arange(k + 1, ends[k])
                others = others[(forest.group[others] != forest.group[k]) & mine(k, others)]
                if len(others):
                    own, theirs = folded[k - first], folded[others - first]
                    lacking = np.bitwise_count(own & ~theirs).sum(axis=1, dtype=np.int64)
                    surplus = np.bitwise_count(~own & theirs).sum(axis=1, dtype=np.int64)
                    most = np.minimum(sizes[k] - lacking, sizes[others] - surplus)
                    forest.join(k, others[(100 + percent) * most >= percent * (sizes[k] + sizes[others])])
        return pd.DataFrame(forest.links, columns=["a", "b"], dtype="int64")

    return compare


def _text_links(percent: int):
    """A function that compares the texts of one tile.

    It returns links that join up all linked sets, and with a null ``b`` the number
    of documents that each set is linked with in this tile.
    """

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        sets = list(_sets(pa.array(tile["text"], pa.large_string())))
        # An id that stands on several texts also brings in the others.
        right = [k for k, (s, kind) in enumerate(zip(sets, tile["class"])) if _fingerprint(s) == kind]
        order = np.array(sorted(dict(zip(tile["node"].iloc[right], right)).values(), key=lambda k: len(sets[k])), dtype=np.int64)
        sets = [sets[k] for k in order]
        sizes, copies = np.array([len(s) for s in sets], dtype=np.int64), tile["copies"].to_numpy()[order]
        forest, mine, linked = _Forest(tile["node"].to_numpy()[order]), _in_this_tile(tile, order), np.zeros(len(order), dtype=np.int64)
        # For each shingle, the sets that hold it, smallest first.
        _, shingle = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True)
        holders = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[np.argsort(shingle, kind="stable")]
        ends = np.cumsum(np.bincount(shingle, minlength=1))
        starts = np.concatenate(([0], ends[:-1]))
        places = np.concatenate(([0], np.cumsum(sizes)))
        for k in range(len(sets)):
            own = shingle[places[k] : places[k + 1]]
            # This set comes first among the holders that are left, and is done with.
            starts[own] += 1
            counts = ends[own] - starts[own]
            later = holders[np.repeat(starts[own] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
            both = np.bincount(later - k, minlength=1)
            others = np.flatnonzero(both) + k
            both = both[others - k]
            close = others[100 * both >= percent * (sizes[k] + sizes[others] - both)]
            close = close[mine(k, close)]
            if len(close):
                linked[k] += copies[close].sum()
                linked[close] += copies[k]
                forest.join(k, close)
        totals = pd.DataFrame({"a": forest.nodes, "b": None, "links": linked})
        joined = pd.DataFrame(forest.links, columns=["a", "b"]).assign(links=0)
        return pd.concat([totals[linked > 0], joined]).astype({"a": "int64", "b": "Int64", "links": "int64"})

    return compare


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """``a, b, chained``: pairs of sets of like size that share a shingle of their prefixes.

    Of a shingle with many holders only neighbours in size are paired, and ``chained`` is
    true: if two sets are within reach, so are all between them, and any two of the chain
    may be linked.
    """
    by_size = Window.partitionBy("shingle").orderBy("size", "node")
    held = classes.select("node", "size", F.explode("prefix").alias("shingle"))
    # Most shingles have a single holder.
    held = held.select("*", F.lag("node").over(by_size).alias("before"), F.lead("node").over(by_size).alias("after")).where("before is not null or after is not null")
    holders = F.count(F.lit(1)).over(by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    smaller = F.collect_list(F.struct("node", "size")).over(by_size.rowsBetween(-PAIRED_HOLDERS, -1))
    near = held.select("node", "size", (holders > PAIRED_HOLDERS + 1).alias("chained"), smaller.alias("smaller"))
    near = near.select("node", "size", "chained", F.explode(F.when(F.col("chained"), F.slice("smaller", -1, 1)).otherwise(F.col("smaller"))).alias("other"))
    pairs = near.where(100 * F.col("other.size") >= percent * F.col("size")).select(F.col("node").alias("a"), F.col("other.node").alias("b"), "chained")
    return pairs.groupBy("a", "b").agg(F.max("chained").alias("chained"))


def _grouped(documents: DataFrame, percent: int) -> DataFrame:
    """``doc_id, key, n_shingles, root, component_id, links``; the last three are null without words."""
    spark = documents.sparkSession
    shared_dir(spark)
    signed = shingle_signatures(documents, percent).checkpoint()
    classes = (
        signed.where("n_shingles > 0")
        .groupBy("class")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.count(F.lit(1)).alias("copies"), F.first("bitmap").alias("bitmap"), F.first("prefix").alias("prefix"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    candidates = _candidates(classes, percent).checkpoint()
    bitmaps = classes.select("node", "size", "bitmap")
    pairs = candidates.where("not chained").join(bitmaps.withColumnRenamed("node", "a"), "a").join(bitmaps.toDF("b", "other_size", "other_bitmap"), "b")
    alike = pairs.mapInArrow(_like_pairs(percent), "a long, b long")
    groups = connected_components(candidates.where("chained").select("a", "b"))
    tiles = _tiles(groups.join(bitmaps, "node"), percent)
    groups = connected_components(alike.union(tiles.groupBy("tile").applyInPandas(_bitmap_links(percent), "a long, b long")))

    members = groups.join(classes.select("node", "class", "size", "first_id", "copies"), "node")
    tiles = _tiles(members, percent).checkpoint()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Most texts are in no group. A broadcast of hashed ids, whose number is bounded, keeps them out of the shuffle.
    bucket = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(ID_BUCKETS))
    wanted = tiles.select(F.col("first_id").alias("doc_id")).select(bucket.alias("bucket")).distinct()
    texts = texts.withColumn("bucket", bucket).join(F.broadcast(wanted), "bucket", "left_semi").drop("bucket")
    pairs = texts.join(tiles, F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("doc_id", "first_id", "size")
    found = pairs.groupBy("tile").applyInPandas(_text_links(percent), "a long, b long, links long").checkpoint()

    roots = connected_components(found.where("b is not null").select("a", "b"))
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = classes.select("node", "class", "first_id", "copies").join(roots, "node", "left").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_class = placed.join(smallest, "root").select("class", "root", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.drop("prefix", "bitmap").join(of_class, "class", "left").drop("class")


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, links`` of each document.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included; ``links`` counts the documents it is linked with.
    """
    found = _grouped(documents, percent)
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("links"))


def drop_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one row of each group of linked ones: that with the smallest id.

    Documents without words are in no group; of equal ones among them one stays.
    """
    grouped = _grouped(documents, percent)
    alone = F.when(F.col("root").isNull(), F.col("key"))
    # Null ids come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("kept")
    kept = grouped.groupBy("root", alone.alias("alone")).agg(first).select("kept.key")
    # Both steps deal rows by the same key, so texts are shuffled once.
    rows = documents.select(_document_key().alias("key"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("row.*")


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Place every member of a candidate group in the tiles where it meets all members within reach.

    A small group is one tile. In a large one, sets meet by bands of size, each
    set in its own band and the next; a band that is still too large is dealt into
    blocks, and every two blocks meet in one tile.
    """
    totals = members.groupBy("root").agg(F.sum("size").alias("total"))
    members = members.join(totals, "root")
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent + 1e-9))).cast("long")
    small = F.col("total") <= TILE_SHINGLES
    members = members.withColumn("home", F.when(small, -1).otherwise(band)).drop("total")
    members = members.withColumn("band", F.explode(F.when(F.col("home") < 0, F.array("home")).otherwise(F.array("home", F.col("home") + 1))))
    weights = members.groupBy("root", "band").agg(F.sum("size").alias("weight"))
    members = members.join(weights, ["root", "band"])
    blocks = F.when(F.col("weight") <= TILE_SHINGLES, F.lit(1)).otherwise(F.ceil(2 * F.col("weight") / TILE_SHINGLES))
    members = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return members.withColumn("tile", F.struct("root", "band", "low", "high")).drop("root", "weight", "blocks", "other")
