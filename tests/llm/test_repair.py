"""Conversation repair against a search through all edits. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from chirpflow.llm import repair

TURNS = "conv_id long, turn long, role string, text string, place string"
PLACES = re.compile(r"(s?(ua)+)?\Z")


def _faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        said = (text or "").rstrip(repair.BLANKS)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def _cheapest(turns, faults):
    """Cost, letters and turns of the best of all strings of edits with at most two insertions at each place."""
    best = None
    for letters in itertools.product(*[["".join(p) for n in range(2) for p in itertools.product("I", repeat=n)], *[[i + e for i in ("", "I") for e in "DKR"] for _ in turns]]):
        cost, roles, said, rows = 0, "", [], iter(zip(turns, faults))
        for letter in "".join(letters[1:]) + letters[0]:
            if letter == "I":
                cost, role, text = cost + 5, None, ""
            else:
                (_, role, text), fault = next(rows)
                if letter == "D":
                    cost += 2
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += 5 * (fault == "truncated") + (letter == "R")
                role = (role or "none") if letter == "K" else None
            role = role or ("assistant" if roles[-1:] == "u" else "user")
            roles += role[0]
            said.append(f"{role}:{text}")
        else:
            if PLACES.match(roles):
                found = cost, "".join(letters[1:]) + letters[0], "\n".join(said)
                best = min(best or found, found)
    return best


@pytest.fixture(scope="module")
def conversations():
    random.seed(5)
    texts = ["Yes.", "No!", "cut off", "", None, "So? \n", "Why", "Hm.", "Ok."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    found = {k: [(t, random.choice(roles), random.choice(texts)) for t in range(random.randint(1, 4))] for k in range(60)}
    found[100] = [(None, "system", "Be kind."), (2, "user", "Hi."), (2**60 + 1, "assistant", "Hello.")]
    found[None] = [(0, "user", "No id.")]
    return found


def test_repair_equals_a_search_through_all_edits(spark, conversations):
    rows = [(k, *turn, "old") for k, turns in conversations.items() for turn in turns]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    report = {r.conv_id: r for r in repair.repair_report(turns).collect()}
    assert set(report) == set(conversations)
    for k, turns_of in conversations.items():
        faults = _faults(turns_of)
        cost, letters, said = _cheapest(turns_of, faults)
        found = report[k]
        assert (found.cost, found.audit, found.repaired_sha256) == (cost, letters, hashlib.sha256(said.encode()).hexdigest())
        assert [found.blank, found.duplicate, found.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    assert report[100].gaps == 2**60 - 2
    # The rows themselves tell the same as their digest.
    repaired = {}
    for r in sorted(repair.repair_conversations(turns).collect(), key=lambda r: r.place):
        repaired.setdefault(r.conv_id, []).extend([] if r.edit == "D" else [f"{r.role}:{r.text}"])
    assert {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in repaired.items()} == {k: r.repaired_sha256 for k, r in report.items()}


def test_repeated_turns_empty_tables_and_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", ""), (1, 0, "user", "Hi.", ""), (1, 1, "assistant", "Hello.", "")], TURNS)
    asked = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    report = {r.conv_id: r for r in repair.repair_report(turns, asked).collect()}
    assert (report[1].audit, report[1].duplicate, report[1].gaps, report[1].illegal) == ("KDK", 1, 0, 1)
    assert tuple(report[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair.repair_report(turns.limit(0)).collect() == []
    assert repair.repair_conversations(turns.limit(0)).collect() == []


def test_giant_conversations_keep_their_numbers_in_a_file(monkeypatch):
    monkeypatch.setattr(repair, "SPILL_TURNS", 7)
    numbers, seen = repair._Numbers(), []
    for k in range(40):
        numbers.append(k)
    numbers.replace_backwards(lambda n: seen.append(n) or 2 * n)
    assert seen == list(range(39, -1, -1))
    assert list(numbers) == [2 * k for k in range(40)]


def test_a_long_conversation_with_a_very_long_text(spark):
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.", "") for k in range(3_000)] + [(1, 3_000, "user", "word " * 200_000 + "end.", "")]
    report = repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()[0]
    assert (report.cost, report.illegal) == (2, 0)
    assert sorted(report.audit) == ["D"] + ["K"] * 3_000
