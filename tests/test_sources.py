"""Status message decoding, the split rule and the corpus CSV round trip."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from chirpflow.functions.split import split_bucket, split_name
from chirpflow.operators.corpus import MissingColumnsError, prepare_corpus
from chirpflow.sources import corpus_csv
from chirpflow.sources.status_json import parse_statuses, reject_lines, with_decoded
from chirpflow.sources.tables import LABELLED_POSTS_SCHEMA

# Made-up stream messages: three statuses, notices, a cut-off message and blanks.
MESSAGES = [
    '{"created_at": "Fri Nov 06 19:00:08 +0000 2026", "id": 11, "text":"Great MOVIE!","user":{"id":1,"screen_name":"a"}}',
    '{"id": 12, "text":"two mov…","truncated": true, "extended_tweet":{"full_text":"two movies\\ntonight"},'
    '"user":{"id":9007199254740993,"screen_name":"b"}}',
    '{"id": 13, "text":"moviegoer \\u00e9","extended_tweet":{},"user":{"id":3,"screen_name":"c"}}',
    '{"limit": {"track": 5}}',
    '{"delete": {"status": {"id": 1}}}',
    '{broken',
    "",
    "   ",
    '{"text": null}',
    "[1, 2]",
    '{"text": 5}',
    '{"text": "a"} trailing',
]


@pytest.fixture(scope="module")
def lines(spark):
    t = dt.datetime(2026, 11, 6, 19, 0, 10)
    rows = [(i, t, v) for i, v in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "line_id long, received_at timestamp, value string")


def test_statuses_are_decoded_exactly(lines):
    rows = {r.line_id: r for r in parse_statuses(lines).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert rows[1].user_id == 9007199254740993
    assert rows[1].full_text == "two movies\ntonight" and rows[1].truncated is True
    assert rows[2].full_text is None and rows[2].text == "moviegoer é"
    assert rows[0].created_at == dt.datetime(2026, 11, 6, 19, 0, 8)
    assert rows[1].created_at is None


def test_rejects_carry_a_reason(lines):
    reasons = {r.line_id: r.reason for r in reject_lines(lines).collect()}
    assert reasons == {
        3: "not_status", 4: "not_status", 5: "invalid_json", 6: "empty", 7: "empty", 8: "not_status",
        9: "not_status", 10: "not_status", 11: "invalid_json",
    }


def test_every_line_is_status_or_reject(lines):
    assert parse_statuses(lines).count() + reject_lines(lines).count() == len(MESSAGES)


def test_split_bucket_matches_md5_rule(spark):
    ids = [0, 1, 7, 999, 1560000000487815372, -5]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r.b for r in df.select("id", split_bucket("id").alias("b")).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(f"100:{i}".encode()).hexdigest()[:8], 16) % 100


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "item")
    a = df.repartition(3).select("item", split_name("item").alias("s"))
    b = df.repartition(11).select("item", split_name("item").alias("s"))
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("s") == "train").count() / 2000
    assert 0.8 < share < 0.9


def _raw_row(tweet_id, label, text):
    values = {f.name: None for f in LABELLED_POSTS_SCHEMA.fields}
    values.update(tweet_id=tweet_id, airline_sentiment=label, text=text, airline="X", name="n", retweet_count=0)
    return tuple(values[f.name] for f in LABELLED_POSTS_SCHEMA.fields)


def test_prepared_corpus_csv_round_trip(spark, scratch):
    # Made-up export rows with quotes, commas, tabs, blanks, breaks and nulls.
    texts = ['say "hi", ok', "\ttabbed\t", "  padded  ", "line\r\nbreak", None, "", "back\\slash"]
    raw = spark.createDataFrame([_raw_row(i, "neutral" if i % 2 else " Positive ", t) for i, t in enumerate(texts)], LABELLED_POSTS_SCHEMA)
    corpus = prepare_corpus(raw)
    corpus_csv.write_prepared_corpus(corpus, f"{scratch}/corpus")
    corpus_csv.write_prepared_corpus(corpus, f"{scratch}/corpus")  # overwrites
    back = {r.ItemID: (r.Sentiment, r.SentimentText) for r in corpus_csv.read_prepared_corpus(spark, f"{scratch}/corpus").collect()}
    want = {r.ItemID: (r.Sentiment, r.SentimentText) for r in corpus.collect()}
    assert back.keys() == want.keys()
    for k, (label, text) in want.items():
        assert back[k][0] == label
        assert back[k][1] == text or (text == "" and back[k][1] is None)
    assert want[3][1] == "linebreak"


def test_missing_export_column_fails(spark):
    raw = spark.createDataFrame([_raw_row(1, "neutral", "x")], LABELLED_POSTS_SCHEMA).drop("tweet_coord")
    with pytest.raises(MissingColumnsError):
        prepare_corpus(raw)


def test_inferred_schema_of_prepared_corpus(spark, scratch):
    # Post ids are 64-bit, so inference must give bigint.
    big = 1560000000000000005
    raw = spark.createDataFrame([_raw_row(big, "neutral", "a, b"), _raw_row(big + 1, None, None)], LABELLED_POSTS_SCHEMA)
    corpus_csv.write_prepared_corpus(prepare_corpus(raw), f"{scratch}/c")
    fields = corpus_csv.read_prepared_corpus(spark, f"{scratch}/c", infer_schema=True).schema.fields
    assert [(f.name, f.dataType.simpleString()) for f in fields] == [
        ("ItemID", "bigint"), ("Sentiment", "string"), ("SentimentText", "string")
    ]


def test_export_without_a_column_fails_before_writing(spark, scratch):
    from chirpflow.jobs.corpus_jobs import prepare_labelled_corpus

    data = f"{scratch}/data"
    raw = spark.createDataFrame([_raw_row(1, "neutral", "x")], LABELLED_POSTS_SCHEMA).drop("user_timezone")
    raw.write.parquet(f"{data}/labelled_posts.parquet")
    out = f"{scratch}/prepared"
    with pytest.raises(MissingColumnsError):
        prepare_labelled_corpus(spark, data, out)
    import os

    assert not os.path.exists(out)


def test_raw_csv_export_checks_its_header(spark, scratch):
    raw = spark.createDataFrame([_raw_row(1, "neutral", 'a "b", c')], LABELLED_POSTS_SCHEMA)
    raw.write.options(**corpus_csv.CSV_DIALECT).csv(f"{scratch}/full")
    back = corpus_csv.read_raw_export_csv(spark, f"{scratch}/full").first()
    assert back.text == 'a "b", c' and back.tweet_id == 1
    raw.drop("airline").write.options(**corpus_csv.CSV_DIALECT).csv(f"{scratch}/cut")
    with pytest.raises(MissingColumnsError):
        corpus_csv.read_raw_export_csv(spark, f"{scratch}/cut")


def test_status_lines_by_their_json_alone(spark):
    # Made-up messages.
    statuses = [
        '\n\t{"text": "a"}', '{"text": "a", "id": "x"}', '{"text": "a", "truncated": "maybe"}', '{"text": "5", "user": {"id": [1]}}',
        '{"text": "a", "extended_tweet": 3}', '{"text": "a", "id": 9007199254740993, "user": {"id": 1712345678901234567}} \n',
        '{"text": "a", "x": {"k": 1, "k": 2}, "id": 1.5, "user": {"id": "77"}}', '{"text": "a", "text": "5", "id": 7, "id": 8}',
    ]
    invalid = ["{'text': 'a'}", '{"text": "a"} {"text": "b"}', '{"text": "a"}, {"text": "b"}', '{"text": "a"},', '{"text": "a"}]', '{"text": "a']
    other = ['{"text": 5}', '{"text": null}', '[{"text": "a"}]', '"text"', "null", '{"limit": {"text": "a"}}', "{}"]
    expected = dict.fromkeys(statuses, "status") | dict.fromkeys(invalid, "invalid_json") | dict.fromkeys(other, "not_status") | {" \n": "empty", "": "empty", None: "empty"}
    found = with_decoded(spark.createDataFrame([(value,) for value in expected], "value string")).collect()
    assert {r.value: r.kind for r in found} == expected
    read = {r.value: r.msg for r in found}
    assert all(read[value].text in ("a", "5") for value in statuses)
    assert read[statuses[1]].id is None
    assert (read[statuses[5]].id, read[statuses[5]].user.id) == (9007199254740993, 1712345678901234567)
    assert (read[statuses[6]].id, read[statuses[6]].user.id) == (None, None)
    assert (read[statuses[7]].text, read[statuses[7]].id) == ("5", 8)
