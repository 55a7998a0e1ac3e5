"""The ready-made corpus jobs over a small data folder, against plain Python.

All texts, labels and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import time
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chirpflow.llm import jaccard, mixing, queries, tables, toxicity
from chirpflow.llm.quality import FactorisationMachine

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, `a.b` string, score string, row string, key string, _kept string, _mix_id string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>",
}
ENGLISH = "the river runs past old houses and people walk there with their children every morning".split()
GERMAN = "der Fluss läuft an alten Häusern vorbei und Leute gehen dort jeden Morgen mit ihren Kindern".split()
PAGES = [
    "http://a.NET/x", "http://example.net/en/1", "http://sub.example.net/en/", "http://example.net/english", "http://example.com/de/2", "http://example.com/fr/2",
    "http://other.com/fr/2", "https://x.org/fr/3", "https://x.org/de/3", "http://net?x", "http://notexample.com/de/5", "no scheme", "", None, "http://a.net/x", "HTTP://ORG/fr/#a", "http://é.org/fr/",
]


def _rows():
    draw = random.Random(5)
    documents, labels = [], []
    for k in range(400):
        lang, words = (("en", ENGLISH), ("de", GERMAN))[k % 2]
        text = " ".join(draw.choice(words) for _ in range(draw.randint(20, 60)))
        junk, toxic = k % 5 == 0, k % 7 == 0
        if junk:
            text = "$$$ BUY NOW >>> " * draw.randint(3, 9)
        if toxic:
            text += f" you {draw.choice(['vile', 'stupid'])} scumbag {draw.choice(words)}"
        documents.append((k, text, lang, f"s{k % 4}", len(text)))
        labels.append((k, int(not junk), int(toxic)))
    documents += [(900, None, None, None, None), (901, "", "en", None, 0), (902, " \n\t", "en", "s1", 3), (903, "123 !?", None, "é", 6), (None, "no id here", "en", "s2", 10)]
    documents += [documents[3], documents[8], (904, "word " * 60_000, "en", "s3", 300_000)]
    labels += [(None, 1, 1), (1, None, None), labels[4]]
    return {
        "documents": [(*row, "dot", "old", "r", "k", "kept", "mix") for row in documents], "labels": labels,
        "pages": [(k, url) for k, url in enumerate(PAGES)] + [(0, PAGES[0])], "embeddings": [(k, [float(k % 3), 1.0]) for k in range(5)] + [(7, None)],
    }


def _folder(spark, rows):
    folder = tempfile.mkdtemp(prefix="chirpflow-corpus-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def folder(spark, rows):
    return _folder(spark, rows)


@pytest.fixture(scope="module")
def empty_folder(spark):
    return _folder(spark, {name: [] for name in SCHEMAS})


def _texts(rows):
    return sorted(((r[0], r[1]) for r in rows["documents"]), key=str)


@pytest.mark.parametrize(("job", "folds", "fold", "cut", "label"), [(queries.quality_scores, 4, 2, 0.7, 1), (queries.toxicity_scores, 5, 0, 0.5, 2)])
def test_scores_of_held_out_documents(spark, folder, rows, job, folds, fold, cut, label):
    found = job(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows["documents"])
    truth = {r[0]: r[label] for r in rows["labels"] if r[0] is not None and r[label] is not None}
    right = []
    for row in found:
        assert row.held_out == (row.doc_id is not None and crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= cut)
        if row.held_out and row.doc_id in truth:
            right.append(row.predicted == truth[row.doc_id])
    assert len(right) > 50 and np.mean(right) > 0.95
    # Repeated rows are judged alike.
    assert len({r.score for r in found if r.doc_id == 8}) == 1


def test_languages_of_held_out_documents(spark, folder, rows):
    found = queries.language_predictions(spark, folder).collect()
    assert len(found) == len(rows["documents"])
    texts = {r[0]: r for r in rows["documents"]}
    for row in found:
        text, lang = texts[row.doc_id][1:3]
        assert (row.lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))
        if row.held_out and row.doc_id < 400 and row.doc_id % 5:
            assert row.lang_pred == lang


def test_verdicts_of_listed_rules(spark, folder, rows):
    listed = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    found = sorted(queries.url_verdicts(spark, folder).collect())
    assert len(found) == len(rows["pages"])
    for row in found:
        rest = (PAGES[row.page_id] or "").partition("://")[2]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fitting = [(len(h + p), h + p, verdict) for verdict, h, p in listed if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (row.host, row.path) == (host, path)
        assert row.rule == (max(fitting)[1] if fitting else None)
        assert row.verdict == max(fitting)[2] if fitting else row.verdict in ("allow", "block")
    # That all listed .com sites are blocked says nothing about others.
    assert {r.verdict for r in found if r.host == "other.com"} == {"allow"}


def test_sources_come_near_their_targets(spark, folder, rows):
    found = queries.source_mix(spark, folder).collect()
    source_of = {r[0]: r[3] for r in rows["documents"]}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for _, text, _, source, *_ in rows["documents"]:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for row in found:
        source = source_of[row.doc_id]
        taken[source] += row.taken
        target[source] = row.target
        assert row.taken <= 3 * row.size and row.source_size == sizes[source]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_, left, expected = {s: 1 + k % 3 for k, s in enumerate(order)}, sum(sizes.values()), {}
    while over := [s for s, w in open_.items() if left * w / sum(open_.values()) > 3 * sizes[s]]:
        for source in over:
            expected[source] = 3 * sizes[source]
            left -= expected[source]
            del open_[source]
    expected |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    assert target == pytest.approx(expected)
    # A document is taken whole, so a source misses its target by no more than its longest one.
    longest = {s: max(r.size for r in found if source_of[r.doc_id] == s) for s in sizes}
    assert all(abs(taken[s] - expected[s]) <= 0.1 * expected[s] + longest[s] for s in sizes)


def test_token_digests_equal_the_library(spark, folder, rows):
    library = Tokenizer.from_file(queries.vocabulary_file())
    found = sorted(map(tuple, queries.token_digests(spark, folder).collect()), key=str)
    expected = []
    for number, text in _texts(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((number, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), decoded))))
    assert found == sorted(expected, key=str)


@pytest.mark.parametrize("job", [
    queries.quality_scores, queries.url_verdicts, queries.similar_documents, queries.source_mix, queries.toxicity_scores, queries.language_predictions,
    queries.nearest_vectors, queries.near_duplicate_groups, queries.token_digests, queries.license_notices,
])
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).isEmpty()


def test_pipeline_keeps_all_columns_and_the_clean_documents(spark, folder, rows):
    found = corpus_pipeline.run(spark, folder)
    names = spark.read.parquet(f"{folder}/documents.parquet").columns
    assert found.columns == [*names, "ids"]
    kept = found.collect()
    library = Tokenizer.from_file(queries.vocabulary_file())
    whole = {tuple(r) for r in rows["documents"]}
    assert kept and {tuple(r)[:-1] for r in kept} <= whole
    assert all(r.ids == library.encode(r.text, add_special_tokens=False).ids for r in kept)
    assert not any(r.text.startswith("$$$") for r in kept)


def test_helper_columns_leave_the_documents_columns_alone(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for changed in (jaccard.drop_near_duplicates(documents), mixing.mix_documents(documents)):
        assert changed.schema == documents.schema
        assert {tuple(r) for r in changed.select("`a.b`", "row", "key", "_kept", "_mix_id").distinct().collect()} == {("dot", "r", "k", "kept", "mix")}


def test_pair_interactions_equal_an_explicit_sum():
    draw = np.random.default_rng(2)
    model = FactorisationMachine(0.3, draw.normal(size=20), draw.normal(size=(20, 4)), ())
    features, values = np.array([1, 4, 7, 19]), draw.random(4)
    pairs = sum(model.factors[a] @ model.factors[b] * x * y for i, (a, x) in enumerate(zip(features, values)) for b, y in list(zip(features, values))[i + 1 :])
    assert model.raw_score(features, values) == pytest.approx(0.3 + model.weights[features] @ values + pairs)


def test_sample_holds_the_smallest_hashes_of_each_label(spark):
    documents = spark.range(5_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = documents.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("rare"))
    found = tables.labelled_sample(documents, labels, "rare", 30, 60).collect()
    order = {r.doc_id: r.h for r in documents.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}
    expected = {(str(k), label) for label in (0, 1) for k in sorted((k for k in order if (k % 10 == 0) == label), key=order.get)[:30]}
    assert {(r.text, r.label) for r in found} == expected and len(found) == 60


def test_long_quoted_lines_take_time_in_proportion():
    lexicon = toxicity.Lexicon({"villain": 0.99})
    text = 'he read "villain" aloud, ' * 80_000
    started = time.monotonic()
    assert 0 < lexicon.score(text) < 0.5
    assert time.monotonic() - started < 10
    # The third mark opens a quotation again; a new line starts afresh.
    assert lexicon.score('a "b" and "villain" c') < 0.5 < lexicon.score('a "b" and villain "c"')
    assert lexicon.score('one " mark\nvillain " here') > 0.5
