"""Toxicity from a learned lexicon that also catches misspelled terms.

The lexicon holds words that labelled toxic documents use far more often than
clean ones. It forms a trie; a Levenshtein automaton for a word of the text runs
through that trie and finds the terms within one edit. What a match counts for
depends on its context: within quotation marks, or after a word of reporting, it
is cited rather than said and weighs little.

A document's score is the chance that at least one of its matches is abuse.
Null, empty and term-free texts score 0; repeated rows get equal scores; time
grows in proportion to a text's length. Further columns pass through, but for one
named ``score``, which is replaced. An empty table gives an empty one, and
without labels the lexicon is empty.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.llm.tables import labelled_sample

# Documents of each label to learn from; they also bound the lexicon.
SAMPLE_PER_LABEL = 5_000
# A term occurs before at least this many different words in toxic documents, so that copies of
# one document don't make its words terms, and this share of all the words after it is from toxic ones.
_LEAST_CONTEXTS, _LEAST_SHARE = 3, 0.9
# Longer words also count by their beginning, which inflected and compound forms share.
_STEM = 5
# Shorter terms only match exactly.
_FUZZY_LENGTH = 5
_MISSPELLED, _QUOTED = 0.7, 0.25
_WINDOW = 60
_REMEMBERED = 500_000

_WORD = re.compile(r"\w+")
_WORD_SQL = r"[^\p{L}\p{N}_]+"
_STRAIGHT = '"'
_OPENING, _CLOSING = "“„«‹‘", "”“»›’"
# Words that introduce what somebody else said.
_REPORTING = re.compile(r"\b(said|says|wrote|called|quoted|quote|the word|dit|écrit|appelé|le mot|sagte|schrieb|nannte|das wort|dijo|escribió|llamó|la palabra)\W{0,3}$", re.IGNORECASE)


class Lexicon:
    """Terms with their weights as a trie, and words that are known to be harmless."""

    def __init__(self, terms: dict[str, float], harmless: frozenset[str] = frozenset()) -> None:
        self.terms, self.harmless = terms, harmless
        self._trie: dict = {}
        for term in terms:
            if term[-1] == "*":
                continue
            node = self._trie
            for char in term:
                node = node.setdefault(char, {})
            node[""] = term
        # One edit leaves the first or the second half of a term as it is.
        fuzzy = [(t, len(t) + step) for t in terms if len(t) >= _FUZZY_LENGTH and t[-1] != "*" for step in (-1, 0, 1)]
        self._heads, self._tails = {(t[: len(t) // 2], n) for t, n in fuzzy}, {(t[len(t) // 2 :], n) for t, n in fuzzy}
        self._head_sizes, self._tail_sizes = sorted({len(h) for h, _ in self._heads}), sorted({len(t) for t, _ in self._tails})
        self._known: dict[str, float] = {}

    def near_terms(self, word: str) -> list[str]:
        """Terms of enough length within one edit of ``word``.

        The automaton's state is the set of places in ``word`` that can have been
        reached with no edit or with one; a trie branch ends when no place is left.
        """
        found = []

        def spread(states: set[tuple[int, int]]) -> set[tuple[int, int]]:
            return states | {(place + 1, 1) for place, edits in states if not edits and place < len(word)}

        def walk(node: dict, states: set[tuple[int, int]]) -> None:
            if "" in node and any(place == len(word) for place, _ in states) and len(node[""]) >= _FUZZY_LENGTH:
                found.append(node[""])
            for char, branch in node.items():
                if not char:
                    continue
                after = {(place + 1, edits) for place, edits in states if place < len(word) and word[place] == char}
                after |= {(place + step, 1) for place, edits in states if not edits for step in (0, 1) if place + step <= len(word)}
                if after:
                    walk(branch, spread(after))

        walk(self._trie, spread({(0, 0)}))
        return found

    def weight(self, word: str) -> float:
        """How surely a lower-case word is an abusive term, misspelled or not."""
        known = self._known.get(word)
        if known is None:
            known = self.terms.get(word) or (self.terms.get(word[:_STEM] + "*", 0.0) if len(word) > _STEM else 0.0)
            if not known and word not in self.harmless and len(word) >= _FUZZY_LENGTH - 1 and self._may_be_near(word):
                known = _MISSPELLED * max((self.terms[t] for t in self.near_terms(word)), default=0.0)
            if len(self._known) > _REMEMBERED:
                self._known = {}
            self._known[word] = known
        return known

    def _may_be_near(self, word: str) -> bool:
        size = len(word)
        return any((word[:n], size) in self._heads for n in self._head_sizes) or any((word[-n:], size) in self._tails for n in self._tail_sizes)

    def score(self, text: str) -> float:
        """The chance that at least one match in the text is abuse."""
        lower = text.lower()
        hits = {word: weight for word in set(_WORD.findall(lower)) if (weight := self.weight(word))}
        if not hits:
            return 0.0
        clean, cited = 1.0, 0.0
        # Straight marks between the start of the line and the place read so far.
        place, marks = 0, 0
        for match in re.finditer(r"\b(" + "|".join(map(re.escape, hits)) + r")\b", lower):
            line = lower.rfind("\n", place, match.start())
            if line >= 0:
                place, marks = line, 0
            marks += lower.count(_STRAIGHT, place, match.start())
            place = match.start()
            if is_cited(lower, match.start(), match.end(), marks % 2 == 1):
                cited = max(cited, _QUOTED * hits[match[0]])
            else:
                clean *= 1 - hits[match[0]]
                if clean < 1e-6:
                    break
        return max(1 - clean, cited)


def is_cited(text: str, start: int, end: int, after_odd_mark: bool) -> bool:
    """Whether the words around a match show that it is quoted.

    ``after_odd_mark``: an odd number of straight quotation marks stands before it in its line.
    """
    before, after = text[max(0, start - _WINDOW) : start], text[end : end + _WINDOW]
    if after_odd_mark and _STRAIGHT in after:
        return True
    if any(closing in after and before.rfind(opening) > before.rfind(closing) for opening, closing in zip(_OPENING, _CLOSING)):
        return True
    return bool(_REPORTING.search(before.rstrip(_STRAIGHT + _OPENING)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> Lexicon:
    """Learn the lexicon from at most ``per_label`` documents of each label 0 and 1.

    Terms and harmless look-alikes are all kept: both are words of the sample.
    """
    sample = labelled_sample(documents, labels.where(F.col(label).isin(0, 1)), label, per_label, 2 * per_label)
    words = sample.select("label", F.filter(F.split(F.lower("text"), _WORD_SQL), lambda w: w != "").alias("words"))
    following = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("after"))
    pairs = words.select("label", F.inline(following).alias("word", "after"))
    stems = pairs.where(F.length("word") > _STEM).withColumn("word", F.concat(F.substring("word", 1, _STEM), F.lit("*")))
    contexts = pairs.unionByName(stems).groupBy("word", "after").agg(F.max("label").alias("toxic"), F.min("label").alias("only_toxic"))
    counts = contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count_if(F.col("only_toxic") == 0).alias("clean")).persist()
    share = F.col("toxic") / (F.col("toxic") + F.col("clean") + 0.1)
    size, toxic, clean = counts.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).first()
    # So many contexts that no word of the vocabulary would have them in toxic documents alone by chance.
    least = max(_LEAST_CONTEXTS, math.log(100 * size + 1) / -math.log(toxic / (toxic + clean + 1))) if toxic else math.inf
    terms = counts.where((F.col("toxic") >= least) & (share >= _LEAST_SHARE))
    found = {r.word: r.share for r in terms.select("word", share.alias("share")).collect()}
    lexicon = Lexicon(found)
    ordinary = counts.where("clean > 0").select("word").where(F.length("word") >= _FUZZY_LENGTH - 1)
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([w for w in batch["word"].to_pylist() if shared.value.weight(w)], pa.string())], ["word"])

    # Ordinary words of clean documents that happen to look like a term.
    harmless = ordinary.mapInArrow(near, "word string")
    known = frozenset(r.word for r in harmless.collect() if r.word not in found)
    counts.unpersist()
    return Lexicon(found, known)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """All columns of ``documents`` plus ``score`` (0 to 1)."""
    kept = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c != "score"])
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(text.as_py() or "") for text in batch["text"]], dtype=np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return kept.mapInArrow(score, T.StructType([*kept.schema, T.StructField("score", T.DoubleType())]))
