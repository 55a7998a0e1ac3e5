"""Exact top-k search with BM25, over inverted indexes that skip what can't win.

A query is the set of all distinct words of its text. Document counts of words
and the mean length come from the whole corpus, so a score does not depend on
where a document lies. Each block of documents gets an inverted index with the
highest contribution of every word. A query skips the blocks in which the sum of
its words' highest contributions can't reach its k-th best score (block-max
pruning). The blocks' best ``k`` merge into the exact best ``k`` of the corpus.

Long texts share frequent words with most documents. Those words' contributions
are summed by a matrix product for many queries at once, and only the rarer
words go through their postings. Contributions are multiples of one small power
of two, so their sums are exact in any order and equal texts score the same.

A few documents are searched first. Their k-th best hit is a bound that later rounds
start from, so most blocks have nothing to add for a query and the hits to merge
don't grow with the number of blocks. Each document is searched in one round, and
the best hits of all rounds merge.

Queries are looked up in blocks with a bounded number of words. Null and blank
texts match nothing; a query's own id is left out of its results; equal scores
go to the smaller id.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.llm.words import word_hashes
from chirpflow.session import shared_dir

K1, B = 1.2, 0.75
# Words of queries, counted once for each query, that are broadcast at a time.
QUERY_WORDS = 5_000_000
# Documents in one block of a shard, and queries that are scored on it at a time.
_BLOCK = 2048
_QUERIES = 256
# Words in more than this share of a block's documents go through the matrix product.
_FREQUENT = 1 / 12
# Postings of rarer words are padded to one of these lengths, so that those of like words are rows of one table.
_LENGTHS = np.array([0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256])
# All rounds up to one search so many times the documents of those before.
_WIDEN = 8
# Documents with ids in one range of this length are searched in the same round, so that they fill blocks.
_RANGE = 2 * _BLOCK
_HITS = "query_id long, doc_id long, score double"


def corpus_statistics(documents: DataFrame) -> DataFrame:
    """``term, documents, words``: in how many documents each word hash occurs.

    The row with a null term holds the number of documents with words and the number of words.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [w for w in word_hashes(batch["text"]) if len(w)]
            found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, texts)]), return_counts=True)
            terms = pa.concat_arrays([pa.array(found.view(np.int64)), pa.array([None], pa.int64())])
            words = np.concatenate((np.zeros(len(found), np.int64), [sum(map(len, texts))]))
            yield pa.RecordBatch.from_arrays([terms, pa.array(np.concatenate((counts, [len(texts)]))), pa.array(words)], ["term", "documents", "words"])

    counts = documents.select("text").mapInArrow(count, "term long, documents long, words long")
    return counts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))


def query_terms(queries: DataFrame, statistics: DataFrame, total: int) -> DataFrame:
    """``query_id, term, weight``: all distinct words of each text with their rarity in the corpus.

    Words that no other document has can't find any and are left out.
    """

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(batch["doc_id"], word_hashes(batch["text"])):
                found = np.unique(text)
                numbers = pa.array(np.full(len(found), number.as_py(), dtype=np.int64))
                yield pa.RecordBatch.from_arrays([numbers, pa.array(found.view(np.int64))], ["query_id", "term"])

    rarity = F.log1p((total - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    found = queries.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(words, "query_id long, term long")
    return found.distinct().join(statistics.where("documents > 1"), "term").select("query_id", "term", rarity.alias("weight"))


@dataclass(frozen=True)
class Queries:
    """Sorted query ids, and the places of each one's words in the sorted vocabulary."""

    ids: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray
    # What contributions to a score are multiples of.
    unit: float

    @classmethod
    def of(cls, terms: pa.Table) -> Queries:
        vocabulary, first, places = np.unique(np.asarray(terms["term"]).view(np.uint64), return_index=True, return_inverse=True)
        ids, owner = np.unique(np.asarray(terms["query_id"]), return_inverse=True)
        weights = np.asarray(terms["weight"])[first]
        highest = np.bincount(owner, weights[places]).max(initial=1) * (K1 + 1)
        starts = np.append(0, np.cumsum(np.bincount(owner, minlength=len(ids))))
        return cls(ids, starts, places[np.argsort(owner, kind="stable")].astype(np.int32), vocabulary, weights, 2.0 ** (np.ceil(np.log2(highest)) - 52))


class BlockIndex:
    """What each word that some query asks for adds to the scores of a block of documents."""

    def __init__(self, texts: list[np.ndarray], ids: np.ndarray, queries: Queries, mean_length: float) -> None:
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        words, owner = np.concatenate([np.zeros(0, np.uint64), *texts]), np.repeat(np.arange(len(texts)), lengths)
        found, inverse = np.unique(words, return_inverse=True)
        place = np.minimum(np.searchsorted(queries.vocabulary, found), len(queries.vocabulary) - 1)
        place = np.where(queries.vocabulary[place] == found, place, -1)[inverse]
        asked = place >= 0
        postings, counts = np.unique(place[asked] << 32 | owner[asked], return_counts=True)
        terms, documents = postings >> 32, postings & 0xFFFFFFFF
        values = queries.weights[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[documents] / mean_length))
        self.ids, values = ids, np.rint(values / queries.unit) * queries.unit
        held = np.bincount(terms, minlength=len(queries.vocabulary))
        present = np.flatnonzero(held)
        held = held[present]
        starts = np.cumsum(held) - held
        self.highest = np.zeros(len(queries.vocabulary))
        if len(postings):
            self.highest[present] = np.maximum.reduceat(values, starts)
        frequent = held > _FREQUENT * len(ids)
        # Where each word stands: its row in the table of its kind. Kind 0 is for absent words, the last one for frequent words.
        self.kinds, self.rows = np.zeros(len(queries.vocabulary), dtype=np.uint8), np.zeros(len(queries.vocabulary), dtype=np.int64)
        kinds = np.where(frequent, len(_LENGTHS), np.searchsorted(_LENGTHS, held)).astype(np.uint8)
        self.kinds[present] = kinds
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        nth = np.arange(len(postings)) - np.repeat(starts, held)
        kind_of_posting = np.repeat(kinds, held)
        for kind in range(len(_LENGTHS) + 1):
            words = present[kinds == kind]
            self.rows[words] = np.arange(len(words))
            those = np.flatnonzero(kind_of_posting == kind)
            rows = self.rows[terms[those]]
            if kind == len(_LENGTHS):
                self.table = np.zeros((len(words), len(ids)))
                self.table[rows, documents[those]] = values[those]
            else:
                # What is left of a row adds nothing to the first document.
                table = np.zeros((len(words), _LENGTHS[kind]), dtype=np.int64), np.zeros((len(words), _LENGTHS[kind]))
                table[0][rows, nth[those]], table[1][rows, nth[those]] = documents[those], values[those]
                self.tables.append(table)

    def scores(self, owner: np.ndarray, places: np.ndarray, number: int) -> np.ndarray:
        """The scores of all documents for ``number`` queries; ``owner`` tells whose word each place is."""
        order = np.argsort(self.kinds[places], kind="stable")
        owner, rows = owner[order], self.rows[places[order]]
        counts = np.bincount(self.kinds[places], minlength=len(_LENGTHS) + 1)
        ends = np.cumsum(counts)
        asked = np.zeros((number, len(self.table)))
        asked[owner[ends[-2] :], rows[ends[-2] :]] = 1
        sizes = np.cumsum(counts[:-1] * _LENGTHS)
        cells, values = np.empty(sizes[-1], dtype=np.int64), np.empty(sizes[-1])
        for kind in np.flatnonzero(counts[1:-1]) + 1:
            those, part = slice(ends[kind - 1], ends[kind]), slice(sizes[kind - 1], sizes[kind])
            for table, found in zip(self.tables[kind], (cells, values)):
                # With this mode rows are copied straight into place.
                np.take(table, rows[those], axis=0, out=found[part].reshape(-1, _LENGTHS[kind]), mode="clip")
            cells[part].reshape(-1, _LENGTHS[kind])[:] += (owner[those] * len(self.ids))[:, None]
        return asked @ self.table + np.bincount(cells, values, number * len(self.ids)).reshape(number, -1)

    def search(self, queries: Queries, k: int, floors: np.ndarray, floor_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query ids, document ids and scores of each query's best ``k``, as far as they are no worse than its floor.

        A floor is the score and id of a k-th best hit, or 0; better ones found here replace it.
        """
        highest = np.add.reduceat(self.highest[queries.places], queries.starts[:-1])
        reachable = np.flatnonzero((highest > 0) & (highest >= floors))
        for start in range(0, len(reachable), _QUERIES):
            chunk = reachable[start : start + _QUERIES]
            lengths = queries.starts[chunk + 1] - queries.starts[chunk]
            places = queries.places[np.repeat(queries.starts[chunk] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
            scores = self.scores(np.repeat(np.arange(len(chunk)), lengths), places, len(chunk))
            own = np.flatnonzero(np.isin(self.ids, queries.ids[chunk]))
            scores[np.searchsorted(queries.ids[chunk], self.ids[own]), own] = 0
            least = floors[chunk]
            if len(self.ids) > k and not least.all():
                least[least == 0] = np.partition(scores[least == 0], -k, axis=1)[:, -k]
            query, document = np.divmod(np.flatnonzero(scores >= np.maximum(least, queries.unit)[:, None]), len(self.ids))
            score, ids, query = scores[query, document], self.ids[document], chunk[query]
            kept = (score > floors[query]) | (ids <= floor_ids[query])
            score, ids, query = score[kept], ids[kept], query[kept]
            order = np.lexsort((ids, -score, query))
            score, ids, query = score[order], ids[order], query[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            last = rank == k - 1
            floors[query[last]], floor_ids[query[last]] = score[last], ids[last]
            yield queries.ids[query[rank < k]], ids[rank < k], score[rank < k]


def search(documents: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` documents most like each query document.

    All distinct words of a query document count, and all documents are searched.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    statistics = corpus_statistics(documents).checkpoint()
    totals = statistics.where("term is null").first()
    count, words = (totals.documents, totals.words) if totals else (0, 0)
    asked = query_terms(documents.where(is_query), statistics.where("term is not null"), count).checkpoint()
    blocks = -(-asked.count() // QUERY_WORDS) or 1
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shards = (rows.select(F.spark_partition_id().alias("shard")).agg(F.max("shard")).first()[0] or 0) + 1
    found = []
    for block in range(blocks):
        queries = Queries.of(asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow())
        shared = spark.sparkContext.broadcast(queries)
        floors, floor_ids = np.zeros(len(queries.ids)), np.zeros(len(queries.ids), dtype=np.int64)

        def looked_up(part: Column) -> DataFrame:
            bounds = spark.sparkContext.broadcast((floors, floor_ids))
            return rows.where(part).mapInArrow(_look_up(shared, bounds, max(1.0, words / max(1, count)), k), _HITS)

        *first, rest = search_rounds(shards)
        best = spark.createDataFrame([], _HITS)
        for part in first:
            # Kept, as each round's hits are merged with those of the rounds before.
            best = _best(best.unionByName(looked_up(part)), k).checkpoint()
            last = best.where(F.col("rank") == k).toArrow()
            place = np.searchsorted(queries.ids, np.asarray(last["query_id"]))
            floors[place], floor_ids[place] = np.asarray(last["score"]), np.asarray(last["doc_id"])
            best = best.drop("rank")
        found.append(_best(best.unionByName(looked_up(rest)), k))
    return functools.reduce(DataFrame.unionByName, found)


def search_rounds(shards: int) -> list[Column]:
    """Conditions on ``doc_id``, one for each round; every id meets exactly one of them.

    The first round has about one shard's documents or a few more, the last one most of all.
    """
    steps = [1]
    while steps[0] * _WIDEN < shards:
        steps.insert(0, steps[0] * _WIDEN)
    place = F.floor(F.col("doc_id") / _RANGE)
    searched = [place % step == 0 for step in steps]
    return [searched[0], *[now & ~before for before, now in zip(searched, searched[1:])]]


def _best(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _look_up(shared: Broadcast, bounds: Broadcast, mean_length: float, k: int):
    """A function that searches the documents of one shard, block by block."""

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        floors, floor_ids = (x.copy() for x in bounds.value)
        for whole in batches:
            for start in range(0, len(whole) if len(queries.ids) else 0, _BLOCK):
                batch = whole.slice(start, _BLOCK)
                index = BlockIndex(list(word_hashes(batch["text"])), batch["doc_id"].to_numpy(), queries, mean_length)
                for hits in index.search(queries, k, floors, floor_ids):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in hits], ["query_id", "doc_id", "score"])

    return look_up
