"""Corpus operators on small tables, against brute force, exact round trips or held-out labels.

All texts, labels and conversations here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chirpflow.llm import bpe, chat, components, jaccard, language, mixing, neighbours, quality, retrieval, toxicity, urls
from chirpflow.llm.lexicon import Lexicon, compile_words
from chirpflow.llm.queries import vocabulary_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with copies, near copies, nulls, blanks, repeated ids and a column that clashes."""
    random.seed(3)
    words = ["w" + str(k) for k in range(200)]
    rows = []
    for k in range(60):
        text = " ".join(random.choice(words) for _ in range(random.randint(1, 120)))
        rows.append((k, text, "en", f"s{k % 3}", len(text)))
        if k % 4 == 0:
            rows.append((100 + k, text + " more", "en", "s0", 1))
            rows.append((200 + k, text.upper(), "en", None, 1))
    rows += [(300, None, None, None, None), (301, "", "en", "s1", 0), (302, " \n\t", "en", "s1", 3), (None, "no id at all here", None, "s1", 3), (5, "another text under a used id", "en", "s2", 1)]
    return spark.createDataFrame(rows + rows[:3], DOCUMENTS).withColumn("score", F.lit("old"))


def _shingles(text):
    words = (text or "").lower().split()
    size = min(5, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


@pytest.mark.parametrize("tile", [4_000_000, 300])
def test_similarity_join_equals_brute_force(documents, monkeypatch, tile):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile)
    rows = [(r.doc_id, _shingles(r.text)) for r in documents.where("doc_id is not null and doc_id != 5").collect()]
    group = {i: i for i, _ in rows}
    for _ in range(4):
        for a, x in rows:
            for b, y in rows:
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard.near_duplicates(documents.where("doc_id != 5")).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    # Repeated rows are documents of their own, so they link with each other too.
    links = sorted((i, sum(bool(x and y) and 100 * len(x & y) >= 80 * len(x | y) for _, y in rows) - bool(x)) for i, x in rows)
    assert sorted((r.doc_id, r.links) for r in found) == links
    kept = jaccard.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.where("doc_id != 5").collect()} == {g for g in group.values()}


def test_large_groups_are_compared_in_several_tiles(documents, monkeypatch):
    whole = {tuple(r) for r in jaccard.near_duplicates(documents).collect()}
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 60)
    assert {tuple(r) for r in jaccard.near_duplicates(documents).collect()} == whole


def test_shingles_of_few_and_of_many_holders_find_the_same_links(documents, monkeypatch):
    whole = {tuple(r) for r in jaccard.near_duplicates(documents).collect()}
    monkeypatch.setattr(jaccard, "PAIRED_HOLDERS", 1)
    assert {tuple(r) for r in jaccard.near_duplicates(documents).collect()} == whole


def test_chance_matches_form_no_groups(spark, monkeypatch):
    """Each text shares a passage with the next, but no two are alike."""
    monkeypatch.setattr(jaccard, "COMMON_SHINGLES", 0)
    members, tiles = [], jaccard._tiles
    monkeypatch.setattr(jaccard, "_tiles", lambda groups, percent: members.append(groups.count()) or tiles(groups, percent))
    texts = [(k, " ".join(f"w{n}" for n in range(10 * k, 10 * k + 18))) for k in range(200)]
    found = jaccard.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert members == [0, 0]
    assert sorted((r.doc_id, r.component_id, r.links) for r in found) == [(k, k, 0) for k in range(200)]


def test_small_graphs_are_joined_up_without_shuffles(spark, monkeypatch):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        # A chain of ten nodes, a star and a link to itself.
        edges = spark.createDataFrame([(k + 1, k) for k in range(9)] + [(20, k) for k in range(21, 40)] + [(50, 50)], "a long, b long")
        found = components.connected_components(edges)
        assert found.rdd.getNumPartitions() <= 2
        expected = [(k, 0) for k in range(10)] + [(k, 20) for k in range(20, 40)]
        assert sorted(map(tuple, found.collect())) == expected
        monkeypatch.setattr(components, "FEW_LINKS", 5)
        assert sorted(map(tuple, components.connected_components(edges).collect())) == expected
    finally:
        spark.conf.set(setting, before)


def test_long_paths_of_few_links_take_no_more_jobs_than_short_ones(spark):
    jobs = []
    for length in (10, 3_000):
        spark.sparkContext.setJobGroup(f"path of {length}", "")
        edges = spark.range(length).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
        found = components.connected_components(edges)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"path of {length}")))
        assert found.where("root = 0").count() == found.count() == length + 1
    spark.sparkContext._jsc.clearJobGroup()
    assert 0 < jobs[1] <= jobs[0]


def test_lexicon_pieces_are_counted_in_all_texts(spark):
    vocabulary = bpe.ByteBpe(vocabulary_file())
    words = ["one", "two", "three", "four", "five", "six", "seven", "eight"]
    texts = spark.range(160_000).select(F.element_at(F.lit(words), (F.col("id") % 8 + 1).cast("int")).alias("text"))
    assert sorted(bpe.frequent_pieces(texts, vocabulary)) == sorted(words)
    # A text without blanks counts as well.
    unbroken = spark.createDataFrame([("one,two,two," * 50,), (None,)], "text string")
    assert bpe.frequent_pieces(unbroken, vocabulary, 2) == [",", "two"]


def test_tokenisation_stage_counts_texts_without_blanks(spark, monkeypatch):
    pieces, compiled = [], bpe.ByteBpe.with_lexicon
    monkeypatch.setattr(bpe.ByteBpe, "with_lexicon", lambda self, found: pieces.extend(found) or compiled(self, found))
    docs = spark.createDataFrame([(1, "one,two,two," * 50)], "doc_id long, text string")
    assert len(corpus_pipeline.tokenise(spark, docs, "").first().ids) > 0
    assert sorted(pieces) == [",", "one", "two"]


def test_encoding_equals_the_tokenizers_library(spark):
    texts = ["", None, "It's  a\n\n test", "x<|endoftext|> y", " 漢字 🙂 é́", "aaaa" * 200, "\r\n \t", "don't 123 abc123!?"]
    vocabulary = bpe.ByteBpe(vocabulary_file())
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    vocabulary.with_lexicon([*bpe.frequent_pieces(frame, vocabulary), " test"])
    library = Tokenizer.from_file(vocabulary_file())
    for row in bpe.decode(bpe.encode(frame, vocabulary), vocabulary).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_long_batches_are_handled_in_parts(spark, monkeypatch):
    """Memory depends on the part, not on how many texts come in one batch."""
    vocabulary = bpe.ByteBpe(vocabulary_file())
    texts = ["one two", None, "three " * 50, "", "four"] * 20
    batch = pa.record_batch({"text": texts})
    monkeypatch.setattr(bpe, "_PART", 100)
    parts = list(bpe._parts(batch, pc.binary_length(batch["text"])))
    assert pa.Table.from_batches(parts)["text"].to_pylist() == texts
    assert max(sum(len(t or "") for t in part["text"].to_pylist()) for part in parts) <= 100 + 300
    assert list(bpe._parts(batch.slice(0, 0), pc.binary_length(batch["text"].slice(0, 0)))) == []
    runs = [vocabulary.encode_batch(part["text"]) for part in parts]
    assert np.concatenate([r.ids for r in runs]).tolist() == vocabulary.encode_batch(batch["text"]).ids.tolist()
    counts = dict(zip(*(x.tolist() for x in vocabulary.count_pieces(pa.array(["one, two,", "two,  3 " + "x" * 300])))))
    assert counts == {"one": 1, ",": 3, " two": 1, "two": 1, " ": 1, " 3": 1}


def test_merging_looks_up_changed_pairs_only(monkeypatch):
    vocabulary, looked_up, search = bpe.ByteBpe(vocabulary_file()), [], np.searchsorted
    pieces = [b" international", b" understanding", b" tokens", b"aaaaaaa", b"", b"x"]
    monkeypatch.setattr(np, "searchsorted", lambda keys, found: looked_up.append(len(found)) or search(keys, found))
    merged = vocabulary.merge_all(pieces)
    monkeypatch.undo()
    assert merged.ids.tolist() == [token for piece in pieces for token in vocabulary.merge(piece)]
    size = sum(map(len, pieces))
    assert sum(looked_up) <= size + 2 * (size - len(merged.ids))


def test_texts_are_cut_at_once_and_keep_their_order():
    vocabulary = bpe.ByteBpe(vocabulary_file())
    texts = pa.array(["", "one two", "a  b", None, "x<|endoftext|>", "one"])
    assert vocabulary.units(texts).to_pylist() == [[], ["one ", "two"], ["a ", "  ", " b "], [], ["x ", "<|endoftext|> "], ["one "]]


def test_lexicon_numbers_its_words_only():
    words = sorted([b"a", b"ab", b"b", b"walking", b"talking", b"talk"])
    lexicon = Lexicon(compile_words(words))
    assert lexicon.numbers(words).tolist() == list(range(len(words)))
    assert lexicon.numbers([b"", b"walk", b"talkingx", b"c"]).tolist() == [-1] * 4


def test_mix_reaches_targets_and_repeats(documents, spark):
    first = mixing.mix_report(mixing.plan_mix(documents))
    assert first.count() == documents.count()
    assert first.exceptAll(mixing.mix_report(mixing.plan_mix(documents.repartition(5)))).isEmpty()
    assert first.where("taken > 3 * size or taken % greatest(size, 1) != 0").isEmpty()
    total, target = first.agg(F.sum("taken"), F.sum("size")).first()
    assert abs(total - target) < 0.1 * target
    assert mixing.mix_documents(documents).columns == documents.columns
    assert mixing.mix_report(mixing.plan_mix(documents.limit(0))).isEmpty()


def test_conversations_read_back(spark):
    said = "\\### Assistant: </turn> ok ####"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 1, "assistant", None), (None, 0, "a: b", "x\n"), (2, None, None, "</turn>\n")]
    turns = chat.events_of_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    rendered = chat.render(chat.fold_events(turns))
    read = {r[0]: (sorted((t.role, t.text) for t in r[1]), r[2]) for r in rendered.select("conversation", chat.read_back(chat.formatted(F.col("pieces"))), chat.loss_text(F.col("pieces"))).collect()}
    assert read[1] == ([("assistant", ""), ("assistant", said), ("user", said)], said)
    assert read[None] == ([("a: b", "x\n")], "") and read[2] == ([("", "</turn>\n")], "")


def test_streamed_edits_and_regenerations_fold(spark):
    log = [(1, 1, 3, "piece", "c"), (1, 1, 1, "piece", "a"), (1, 1, 2, "regeneration", None), (1, 2, 1, "piece", "x"), (1, 2, 2, "edit", "y"), (1, 2, 3, "piece", "z")]
    events = spark.createDataFrame(log, "conversation int, message int, sequence int, kind string, text string").withColumn("role", F.lit("user"))
    assert {r.message: r.text for r in chat.fold_events(events).collect()} == {1: "c", 2: "yz"}


def test_longest_rule_decides_and_mined_rules_fill_in(spark):
    pages = [(1, "http://a.NET/x"), (2, "http://good.net/en/1"), (3, None), (4, "no scheme"), (5, "https://x.org/de/3"), (6, "http://net?x"), (7, "http://b.net/de/5")]
    rules = [urls.UrlRule("block", "net", "/"), urls.UrlRule("allow", "good.net", "/en/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), rules).collect()}
    assert found[1] == ("a.net", "/x", "net/", "block") and found[2][2:] == ("good.net/en/", "allow")
    assert found[3] == found[4] == ("", "", None, "allow")
    assert found[5][2:] == (None, "block") and found[6][:3] == ("net", "", None)


def test_neighbours_equal_brute_force(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.integers(-3, 4, (300, 6)).astype(float)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 6), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    usable = vectors.any(axis=1)
    for query in range(0, 300, 50):
        distance = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        others = np.flatnonzero(usable & (np.arange(300) != query))
        best = others[np.lexsort((others, distance[others]))[:10]]
        rows = found.where(F.col("query_id") == query).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in rows] == [(b, distance[b]) for b in best]


def test_classifiers_on_held_out_documents(spark, sf001):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    judged = quality.score_quality(documents, quality.fit_quality(documents, labels.where(~held_out))).where(held_out).join(labels, "doc_id")
    assert judged.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95
    model = language.fit_language(documents.where(~held_out))
    predicted = language.predict_language(documents.where(held_out), model)
    assert predicted.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, "123 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict_language(odd, model).collect()} == {"und"}


def test_misspelled_terms_and_quotations():
    lexicon = toxicity.Lexicon({"villain": 0.99, "rogue": 0.99})
    assert lexicon.near_terms("vilain") == ["villain"] and lexicon.near_terms("villein") == ["villain"]
    assert not lexicon.near_terms("vlein")
    assert lexicon.score("you villlain") > 0.5 > lexicon.score('he wrote "villain" there') > 0 == lexicon.score("")


def test_search_ranks_like_plain_bm25(documents, monkeypatch):
    # Small blocks, so that some are skipped.
    monkeypatch.setattr(retrieval, "_BLOCK", 4)
    # Few ids at a time, so that both rounds find some.
    monkeypatch.setattr(retrieval, "_RANGE", 4)
    searched = documents.where("doc_id < 300 and doc_id != 5").dropDuplicates(["doc_id"]).repartition(20)
    words = {r.doc_id: r.text.lower().split() for r in searched.collect()}
    holders = Counter(w for text in words.values() for w in set(text))
    mean = sum(map(len, words.values())) / len(words)

    def score(query, other):
        total = 0.0
        for word in set(words[query]) & set(words[other]):
            n = words[other].count(word)
            rarity = math.log(1 + (len(words) - holders[word] + 0.5) / (holders[word] + 0.5))
            total += rarity * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words[other]) / mean))
        return round(total, 9)

    found = {(r.query_id, r.rank): (r.doc_id, round(r.score, 9)) for r in retrieval.search(searched, F.col("doc_id") % 20 == 0, k=5).collect()}
    expected = {}
    for query in (q for q in words if q % 20 == 0):
        scores = sorted((-score(query, other), other) for other in words if other != query)
        expected |= {(query, rank): (other, -s) for rank, (s, other) in enumerate(scores[:5], 1) if s}
    assert found == expected


def test_each_document_is_searched_in_one_round(spark):
    ids = spark.range(-50_000, 3_000_000).withColumnRenamed("id", "doc_id")
    for shards, number in ((1, 1), (8, 1), (9, 2), (500, 3)):
        rounds = retrieval.search_rounds(shards)
        searched = ids.agg(*[F.count_if(r) for r in rounds], F.count_if(sum((r.cast("int") for r in rounds), F.lit(0)) == 1)).first()
        assert len(rounds) == number and list(searched[:-1]) == sorted(searched[:-1]) and searched[0] and searched[-1] == 3_050_000


def test_scores_add_up_words_of_any_frequency_row_by_row(monkeypatch):
    # Word k stands in 5 * (k + 1) of the documents; each query asks for every third word.
    ids, count = np.arange(300), 60
    texts = [np.arange(d % count, count, dtype=np.uint64) for d in ids]
    asked = [(q, w) for q in range(3) for w in range(q, count, 3)]
    terms = pa.table({"query_id": [q for q, _ in asked], "term": [w for _, w in asked], "weight": [1.0 + w for _, w in asked]})
    queries = retrieval.Queries.of(terms)
    index = retrieval.BlockIndex(texts, ids, queries, 30.0)
    owner, repeated, repeat = np.repeat(np.arange(3), np.diff(queries.starts)), [], np.repeat
    monkeypatch.setattr(np, "repeat", lambda values, times: repeated.append(np.sum(times)) or repeat(values, times))
    scores = index.scores(owner, queries.places, 3)
    monkeypatch.undo()
    for query in range(3):
        for document, text in enumerate(texts):
            norm = 1 + 1.2 * (0.25 + 0.75 * len(text) / 30)
            assert scores[query, document] == pytest.approx(sum((1.0 + w) * 2.2 / norm for w in text.tolist() if w % 3 == query))
    # No step handles postings one by one.
    assert sum(repeated) <= len(asked)


def test_every_word_of_a_long_query_counts(spark, monkeypatch):
    # Few words at a time, so that each query is looked up in a block of its own.
    monkeypatch.setattr(retrieval, "QUERY_WORDS", 30)
    words = [f"w{k}" for k in range(30)]
    texts = [(0, " ".join(words)), (1, " ".join(words[::-1])), *((10 + k, word) for k, word in enumerate(words))]
    found = retrieval.search(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") < 2, k=40).collect()
    assert {(r.query_id, r.doc_id) for r in found} == {(q, d) for q in (0, 1) for d in (1 - q, *range(10, 40))}


def test_language_stage_drops_noise_and_keeps_clean_texts(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    # Letter noise, made up for the test.
    noise = ["".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz     ", k=600)) for k in range(20)]
    rows = spark.createDataFrame([(-1 - k, text) for k, text in enumerate(noise)], "doc_id long, text string")
    kept = corpus_pipeline.keep_known_language(spark, documents.unionByName(rows, allowMissingColumns=True), data_root)
    noisy, clean = kept.agg(F.count_if(F.col("doc_id") < 0), F.count_if(F.col("doc_id") >= 0)).first()
    assert noisy <= 2
    assert clean >= 0.999 * documents.where(F.col("text").rlike(r"\p{L}")).count()


@pytest.mark.parametrize("labels", [[], [(-5, 1), (-6, 0)], [(1, 0)]])
def test_stages_keep_documents_when_labels_are_missing(spark, documents, scratch, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_good_quality(spark, unlabelled, scratch).count() == documents.count()
    kept = corpus_pipeline.keep_known_language(spark, unlabelled, scratch)
    assert kept.count() == documents.where(F.col("text").rlike(r"\S")).count()
