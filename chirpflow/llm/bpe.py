"""Byte-level BPE encoding and decoding, the same ids as the ``tokenizers`` library gives.

A text is cut into pieces (words with their leading blank, numbers, marks,
white space). The most frequent pieces of all texts are compiled, with their ids,
into a minimal acyclic transducer that the executors memory-map; any other piece
is merged exactly by the vocabulary's merge rules. The lexicon only saves work: the
ids do not depend on it.

Null texts encode like empty ones, to no ids. A special token's string inside a
text becomes that token's id, as the library does by default.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.llm.lexicon import Lexicon, compile_words

# Pieces in the compiled lexicon.
LEXICON_PIECES = 50_000
# Units of text whose ids a worker remembers before it starts afresh.
_REMEMBERED = 400_000
# Bytes of text, or token ids, that a worker handles at a time; a longer row is handled alone.
_PART = 1 << 21

# Longer pieces merge one by one.
_LONG = 200


_BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A space beside another blank: there a piece may hold more than one of them.
_BLANK_RUN = re.compile(f" [{_BLANKS}]|[{_BLANKS}] ")


@functools.cache
def _piece_pattern() -> re.Pattern[str]:
    """The split rule of byte-level vocabularies, with letters and numbers as explicit ranges.

    ``'s|'t|'re|'ve|'m|'ll|'d| ?letters| ?numbers| ?others|blanks not before a word|blanks``
    """
    kinds = np.array([unicodedata.category(chr(code))[0] for code in range(0x110000)])

    def ranges(kind: str) -> str:
        codes = np.flatnonzero(kinds == kind)
        ends = np.flatnonzero(np.diff(codes, append=-2) != 1)
        starts = np.concatenate(([0], ends[:-1] + 1))
        return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(codes[starts], codes[ends]))

    letters, numbers = ranges("L"), ranges("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{_BLANKS}{letters}{numbers}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _parts(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Slices of the batch that hold about ``_PART`` in all of the rows' ``sizes``, so that memory doesn't grow with the batch."""
    sizes = np.asarray(sizes.fill_null(0), dtype=np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _PART, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


class Runs:
    """Runs of token ids, all in one array."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.lengths = ids.astype(np.int32, copy=False), lengths.astype(np.int64, copy=False)
        self.starts = np.cumsum(self.lengths) - self.lengths

    @classmethod
    def of(cls, runs: list[tuple[int, ...]]) -> Runs:
        return cls(np.array(list(chain.from_iterable(runs)), dtype=np.int32), np.array([len(r) for r in runs], dtype=np.int64))

    def take(self, order: np.ndarray) -> Runs:
        """The runs at the places in ``order``."""
        lengths = self.lengths[order]
        shift = self.starts[order] - (np.cumsum(lengths) - lengths)
        return Runs(self.ids[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths)

    def joined(self, counts: np.ndarray) -> Runs:
        """Each ``counts`` runs in a row as one."""
        ends = np.concatenate(([0], np.cumsum(self.lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        return Runs(self.ids, np.diff(ends))

    def __add__(self, other: Runs) -> Runs:
        return Runs(np.concatenate((self.ids, other.ids)), np.concatenate((self.lengths, other.lengths)))


class ByteBpe:
    """A vocabulary file of the ``tokenizers`` library: byte-level BPE without a normaliser."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        characters = _byte_characters()
        vocabulary = {bytes(characters[c] for c in token): number for token, number in spec["model"]["vocab"].items() if all(c in characters for c in token)}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        names = {number: token for token, number in vocabulary.items()} | {number: token.encode() for token, number in special.items()}
        self.token_bytes = pa.array([names.get(k, b"") for k in range(max(names) + 1)], pa.large_binary())
        self.special = special
        self._piece = _piece_pattern()
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.byte_ids = [vocabulary[bytes([b])] for b in range(256)]
        merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (bytes(characters[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            merges[vocabulary[left] << 32 | vocabulary[right]] = (rank, vocabulary[left + right])
        pairs = sorted((pair, *found) for pair, found in merges.items())
        # Key, rank and merged token of every merge, in order of the key.
        self._pairs = np.array(pairs, dtype=np.int64).T.copy()
        self.lexicon = Lexicon(compile_words([]))
        self.lexicon_ids = Runs.of([])
        self._prepare()

    def _prepare(self) -> None:
        # The units met so far, and their ids.
        self._known = pa.array([], pa.large_string())
        self._known_ids = Runs.of([])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_known", "_known_ids", "merges")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    @functools.cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank and merged token of each pair of tokens; only long pieces need it."""
        return {(pair >> 32, pair & 0xFFFFFFFF): (rank, merged) for pair, rank, merged in self._pairs.T.tolist()}

    def pieces(self, text: str) -> list[str]:
        """The text's pieces in order; a special token is a piece of its own."""
        if self._special is None or not self._special.search(text):
            return self._piece.findall(text)
        parts = self._special.split(text)
        return list(chain.from_iterable([p] if k % 2 else self._piece.findall(p) for k, p in enumerate(parts)))

    def units(self, texts: pa.Array) -> pa.ListArray:
        """Each text cut where a piece surely begins, which is cheaper than finding every piece.

        A single space between two words begins a piece, so most texts are just
        split at spaces. A unit without a space stands for itself after a space;
        one that ends with a space stands for what comes before that space.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        special = self._special
        odd = np.array([not t or bool(_BLANK_RUN.search(t)) or bool(special and special.search(t)) for t in texts.to_pylist()], dtype=bool)
        split = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        units, first = split.flatten(), np.zeros(len(split.flatten()), dtype=bool)
        first[np.asarray(split.offsets)[:-1]] = True
        alone = pa.array([unit + " " for unit in units.filter(pa.array(first)).to_pylist()], units.type)
        units = pc.replace_with_mask(units, pa.array(first), alone)
        cut = pa.ListArray.from_arrays(split.offsets, units)
        if odd.any():
            pieces = pa.array([[piece + " " for piece in self.pieces(t)] for t in texts.filter(pa.array(odd)).to_pylist()], cut.type)
            cut = pa.concat_arrays([cut, pieces]).take(pa.array(np.argsort(np.argsort(odd, kind="stable"))))
        return cut

    def unit_pieces(self, unit: str) -> list[str]:
        """The pieces of the text that a unit stands for."""
        if unit.isalpha() or unit.isdecimal():
            return [" " + unit]
        # Only texts that were cut into pieces can hold a special token.
        return self.pieces(unit[:-1]) if unit[-1:] == " " else self._piece.findall(" " + unit)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece: adjacent tokens merge in order of rank, then of place."""
        tokens = [self.byte_ids[b] for b in piece]
        following, previous = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merges = self.merges
        queue = [(*merges[pair], k) for k, pair in enumerate(zip(tokens, tokens[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            rank, merged, k = heapq.heappop(queue)
            after = following[k]
            # The entry is stale if either token has changed since it was queued.
            if tokens[k] < 0 or after >= len(tokens) or merges.get((tokens[k], tokens[after])) != (rank, merged):
                continue
            tokens[k], tokens[after] = merged, -1
            following[k] = beyond = following[after]
            if beyond < len(tokens):
                previous[beyond] = k
                if found := merges.get((merged, tokens[beyond])):
                    heapq.heappush(queue, (*found, k))
            before = previous[k]
            if before >= 0 and (found := merges.get((tokens[before], merged))):
                heapq.heappush(queue, (*found, before))
        return tuple(t for t in tokens if t >= 0)

    def merge_all(self, pieces: list[bytes]) -> Runs:
        """Ids of many pieces at once: each step makes the best merge of every piece."""
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        tokens = np.array(self.byte_ids, dtype=np.int64)[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        keys, ranks, merged = self._pairs
        # The merge of each token with the next one of its piece, if there is any.
        nothing = len(keys)
        ranks = np.append(ranks, np.iinfo(np.int64).max)

        def merges_at(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(tokens) - 1)
            pair = tokens[at] << 32 | tokens[after]
            place = np.minimum(np.searchsorted(keys, pair), nothing - 1)
            return np.where((keys[place] == pair) & (owner[at] == owner[after]) & (after > at), place, nothing)

        place = merges_at(np.arange(len(tokens)))
        done = []
        while len(tokens):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            rank = ranks[place]
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff(first, append=len(tokens))
            going = np.repeat(best < ranks[nothing], sizes)
            at = np.flatnonzero((rank == np.repeat(best, sizes)) & going)
            # Of overlapping places, as in "aaa", every second one from the left merges.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            tokens[at] = merged[place[at]]
            done.append((owner[~going], tokens[~going]))
            kept = going
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            tokens, owner, place = tokens[kept], owner[kept], place[kept]
            # Only pairs with a merged token have changed.
            changed = np.concatenate((at, at[at > 0] - 1))
            place[changed] = merges_at(changed)
        owners = np.concatenate([o for o, _ in done]) if done else owner
        ids = np.concatenate([t for _, t in done])[np.argsort(owners, kind="stable")] if done else tokens
        return Runs(ids, np.bincount(owners, minlength=len(pieces)))

    def with_lexicon(self, pieces: list[str]) -> ByteBpe:
        """Compile ``pieces`` and their ids; special tokens stay out."""
        words = sorted({p.encode() for p in pieces if p not in self.special})
        self.lexicon, self.lexicon_ids = Lexicon(compile_words(words)), self.merge_all(words)
        return self

    def _piece_ids(self, pieces: list[str]) -> Runs:
        """Ids of distinct pieces: from the lexicon where it has them, merged otherwise."""
        words = [p.encode() for p in pieces]
        numbers = self.lexicon.numbers(words)
        alone = {k: (self.special[p],) if p in self.special else self.merge(words[k]) for k, p in enumerate(pieces) if p in self.special or len(words[k]) > _LONG}
        numbers[list(alone)] = -2
        unseen = np.flatnonzero(numbers == -1)
        # Lexicon, merged and single ones one after the other; then every piece takes its own.
        known = self.lexicon_ids + self.merge_all([words[k] for k in unseen]) + Runs.of(list(alone.values()))
        numbers[unseen] = len(self.lexicon_ids.lengths) + np.arange(len(unseen))
        numbers[list(alone)] = len(self.lexicon_ids.lengths) + len(unseen) + np.arange(len(alone))
        return known.take(numbers)

    def encode_batch(self, texts: pa.Array) -> Runs:
        """Each text's ids."""
        cut = self.units(texts)
        # Every different unit is looked up once.
        coded = cut.flatten().dictionary_encode()
        if len(self._known) > _REMEMBERED:
            # Frequent units are met early, so the first half stays.
            half = _REMEMBERED // 2
            self._known = self._known.take(pa.array(np.arange(half)))
            self._known_ids = self._known_ids.take(np.arange(half))
        places = np.asarray(pc.index_in(coded.dictionary, value_set=self._known).fill_null(-1)).astype(np.int64)
        unmet = places < 0
        if unmet.any():
            new = coded.dictionary.filter(pa.array(unmet))
            split = list(map(self.unit_pieces, new.to_pylist()))
            numbers = {piece: k for k, piece in enumerate(dict.fromkeys(chain.from_iterable(split)))}
            order = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), dtype=np.int64)
            found = self._piece_ids(list(numbers)).take(order).joined(np.fromiter(map(len, split), dtype=np.int64))
            places[unmet] = len(self._known) + np.arange(len(new))
            self._known = pa.concat_arrays([self._known, new])
            self._known_ids += found
        return self._known_ids.take(places[np.asarray(coded.indices)]).joined(np.diff(np.asarray(cut.offsets)))

    def count_pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The different pieces of the texts and how often each occurs; very long ones stay out."""
        found = self.units(texts).flatten().value_counts()
        units, counts = found.field("values"), np.asarray(found.field("counts"))
        # Most units are a word, which is one piece with the space before it.
        word = pc.or_(pc.utf8_is_alpha(units), pc.utf8_is_decimal(units))
        blank, nothing = pa.scalar(" ", units.type), pa.scalar("", units.type)
        words = pc.binary_join_element_wise(blank, units.filter(word), nothing)
        word = np.asarray(word)
        others = list(map(self.unit_pieces, units.filter(pa.array(~word)).to_pylist()))
        counts = np.concatenate((counts[word], np.repeat(counts[~word], np.fromiter(map(len, others), dtype=np.int64))))
        coded = pa.concat_arrays([words, pa.array(list(chain.from_iterable(others)), units.type)]).dictionary_encode()
        counts = np.bincount(np.asarray(coded.indices), weights=counts, minlength=len(coded.dictionary)).astype(np.int64)
        short = pc.less(pc.utf8_length(coded.dictionary), _LONG)
        return coded.dictionary.filter(short), counts[np.asarray(short)]


def decode_batch(token_bytes: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
    """The texts of runs of ids; bytes that are no UTF-8 become U+FFFD."""
    _, offsets, data = token_bytes.take(pa.array(ids)).buffers()
    found = data.to_pybytes() if data else b""
    places = np.frombuffer(offsets, dtype=np.int64)[np.concatenate(([0], np.cumsum(lengths)))].tolist()
    return [found[a:b].decode("utf-8", "replace") for a, b in zip(places, places[1:])]


def frequent_pieces(documents: DataFrame, bpe: ByteBpe, count: int = LEXICON_PIECES) -> list[str]:
    """The ``count`` most frequent pieces of all documents; very long ones stay out."""
    shared = documents.sparkSession.sparkContext.broadcast(bpe)

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _parts(whole, pc.binary_length(whole["text"])):
                pieces, counts = shared.value.count_pieces(batch["text"])
                yield pa.RecordBatch.from_arrays([pieces.cast(pa.string()), pa.array(counts)], ["piece", "n"])

    counts = documents.select("text").mapInArrow(tally, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [row.piece for row in counts.orderBy(F.desc("n"), "piece").limit(count).select("piece").toLocalIterator()]


def encode(documents: DataFrame, bpe: ByteBpe) -> DataFrame:
    """All columns of ``documents`` plus ``ids``, the token ids of ``text``."""
    kept = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c != "ids"])
    shared = documents.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _parts(whole, pc.binary_length(whole["text"])):
                found = shared.value.encode_batch(batch["text"])
                ends = np.concatenate(([0], np.cumsum(found.lengths))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ids))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "ids"])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """All columns of ``encoded`` plus ``decoded``, the text that ``ids`` stand for."""
    kept = encoded.select(*[F.col(f"`{c}`") for c in encoded.columns if c != "decoded"])
    shared = encoded.sparkSession.sparkContext.broadcast(bpe.token_bytes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _parts(whole, pc.list_value_length(whole["ids"])):
                lengths = np.asarray(pc.fill_null(pc.list_value_length(batch["ids"]), 0))
                texts = pa.array(decode_batch(shared.value, np.asarray(batch["ids"].flatten()), lengths), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("decoded", T.StringType())]))
