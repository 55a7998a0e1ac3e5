"""License notices against a plain search for phrases. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from chirpflow.llm import licenses, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _starts(words, phrase):
    return [k for k in range(len(words) - len(phrase) + 1) if words[k : k + len(phrase)] == phrase]


def test_phrases_equal_a_plain_search(spark, tmp_path):
    random.seed(1)
    some = ["MIT", "License", "apache", "general", "public", "license", "é", "licenſe", "the", "K"]
    texts = [random.choice(["", " ", "(", "\x00"]) + random.choice([" ", ", ", "-", "\n"]).join(random.choice(some) for _ in range(random.randint(1, 60))) for _ in range(300)]
    texts += ["", None, " .,", "mit", "MIT license " * 30_000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "The Apache License")]
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.license_notices(spark, str(tmp_path)).collect()
    expected = []
    for number, text in rows:
        words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
        places = {n.label: _starts(words, n.text.split()) for n in licenses.PHRASES}
        starts = sorted(sum(places.values(), []))
        expected.append((number, len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None, ",".join(sorted(k for k, v in places.items() if v))))
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(expected, key=key)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)


def test_changed_notices_are_found_and_ordinary_text_is_not(spark):
    texts = {
        "bsd": "Redistribution and use in source and compiled binary forms, with or without any modification, are permitted provided the following conditions are met:",
        "cc-by-nc-4.0": "Some words. Licensed under CC-BY-NC 4.0. More words.",
        "": "The terms of the public house are under the following conditions; use in forms of the software is free.",
        "gpl": "this program is free software you can redistribute it and modify it under terms of the gnu general public licence",
    }
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts.values())], "doc_id long, text string")
    found = {r.doc_id: ",".join(sorted({s.label for s in r.spans})) for r in licenses.find_notices(table).collect()}
    assert found == dict(enumerate(texts))


def test_no_documents(spark):
    assert licenses.find_notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []
