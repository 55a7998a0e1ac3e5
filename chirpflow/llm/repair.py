"""Repair of conversations whose turns are missing, doubled, blank, cut off or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The cheapest edits that make a conversation sound
are found by dynamic programming over its turns:

======  ====  =================================================================
letter  cost  edit
======  ====  =================================================================
K       0     keep a turn (5 more if its text is cut off)
R       1     give a turn the role user or assistant (5 more if it is cut off)
D       2     delete a turn; the only edit for blank and repeated ones
I       5     insert a user or assistant turn with an empty text
======  ====  =================================================================

Of equally cheap edits the alphabetically first string of letters wins.

Rows are dealt by conversation and sorted by turn, and each conversation passes
twice: first without texts, which leaves one small number per turn, then with
texts, which are edited and passed on at once. So no conversation is held in
memory, and the numbers of a giant one wait in a file of the task. Repeats are
marked before, dealt by conversation and text, which splits a giant one.

Turns with a null number come first; turns with the same number go by role and
a digest of the text. A null text is blank and a null role is none of the three.
Rows with a null ``conv_id`` form one conversation. An empty table gives none.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RETOLD, DELETED, INSERTED, CUT_OFF = 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
SOUND, BLANK, REPEATED, TRUNCATED = range(4)

# What has been said so far: nothing, only the system turn, a user turn last, an assistant turn last.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_COMPLETE = (_NOTHING, _ASSISTANT)
# A state this much dearer than another can't win: two insertions and a deletion lead from any state to any other.
_HOPELESS = 2 * INSERTED + DELETED

# Numbers kept in memory before they go to a file.
SPILL_TURNS = 1 << 20


def _insertions(state: int) -> Iterator[tuple[int, str, int]]:
    """``cost, letters, state`` after no, one or two insertions."""
    for count in range(3):
        yield count * INSERTED, "I" * count, state
        state = _NEXT[state]


def _moves(state: int, initial: str, fault: int) -> Iterator[tuple[int, str, int]]:
    """``cost, letters, state`` of every way to take in one turn."""
    for cost, letters, now in _insertions(state):
        yield cost + DELETED, letters + "D", now
        if fault in (BLANK, REPEATED):
            continue
        cost += CUT_OFF if fault == TRUNCATED else 0
        after = _SYSTEM if initial == "s" and now == _NOTHING else _NEXT[now]
        if after == _SYSTEM or initial == _ROLE[after][0]:
            yield cost, letters + "K", after
        yield cost + RETOLD, letters + "R", _NEXT[now]


class _Step(NamedTuple):
    """One turn's decisions: for each state, the state before and the letters that led here."""

    dearer: int
    after: tuple
    back: dict[int, tuple[int, str]]


class _Editor:
    """Finds the cheapest edits turn by turn.

    A situation is each state's cost above the cheapest one and the alphabetical
    place of its letters. There are few, so each step is worked out once and a
    turn only costs a look-up; its number is all that is kept of the turn.
    """

    START = ((_NOTHING, 0, 0),)

    def __init__(self) -> None:
        self.steps: list[_Step] = []
        self._numbers: dict[tuple, int] = {}

    def step(self, situation: tuple, initial: str, fault: int) -> int:
        """The number of the step that takes in a turn."""
        key = situation, initial, fault
        if key not in self._numbers:
            best: dict[int, tuple[int, int, str, int]] = {}
            for state, dearer, place in situation:
                for cost, letters, after in _moves(state, initial, fault):
                    found = dearer + cost, place, letters, state
                    best[after] = min(best.get(after, found), found)
            least = min(b[0] for b in best.values())
            alive = {state: b for state, b in best.items() if b[0] - least <= _HOPELESS}
            order = sorted(alive, key=lambda state: alive[state][1:3])
            after = tuple((state, alive[state][0] - least, order.index(state)) for state in sorted(alive))
            self._numbers[key] = len(self.steps)
            self.steps.append(_Step(least, after, {state: (b[3], b[2]) for state, b in alive.items()}))
        return self._numbers[key]

    @staticmethod
    def finish(situation: tuple) -> tuple[int, str, int]:
        """``cost, letters, state``: the cheapest end, with the insertions it needs."""
        ends = [
            (dearer + cost, place, letters, state)
            for state, dearer, place in situation
            for cost, letters, after in _insertions(state)
            if after in _COMPLETE
        ]
        cost, _, letters, state = min(ends)
        return cost, letters, state


class _Numbers:
    """A list of small numbers that goes to a file in blocks; read and replaced from the end, then read from the start."""

    def __init__(self) -> None:
        self.last, self.blocks, self.file = array("I"), 0, None

    def append(self, number: int) -> None:
        if len(self.last) == SPILL_TURNS:
            self.file = self.file or tempfile.TemporaryFile()
            self.last.tofile(self.file)
            self.last, self.blocks = array("I"), self.blocks + 1
        self.last.append(number)

    def _block(self, k: int) -> array:
        block = array("I")
        self.file.seek(k * SPILL_TURNS * block.itemsize)
        block.fromfile(self.file, SPILL_TURNS)
        return block

    def replace_backwards(self, change) -> None:
        for k in range(len(self.last) - 1, -1, -1):
            self.last[k] = change(self.last[k])
        for b in range(self.blocks - 1, -1, -1):
            block = self._block(b)
            for k in range(SPILL_TURNS - 1, -1, -1):
                block[k] = change(block[k])
            self.file.seek(b * SPILL_TURNS * block.itemsize)
            block.tofile(self.file)

    def __iter__(self) -> Iterator[int]:
        for b in range(self.blocks):
            yield from self._block(b)
        yield from self.last


class Edit(NamedTuple):
    """A turn of a conversation and what becomes of it; ``letter`` is null for the conversation's start."""

    conv_id: int | None
    letter: str | None
    cost: int = 0
    turn: int | None = None
    fault: int = SOUND
    old_role: str | None = None
    role: str | None = None
    text: str | None = None


_COLUMNS = ("conv_id", "with_text", "turn", "role", "fault", "text")


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch[c].tolist() for c in _COLUMNS])


def _edits(batches: Iterable[pd.DataFrame]) -> Iterator[Edit]:
    """All edits of all conversations; an ``Edit`` without a letter opens each conversation and holds its whole cost."""
    editor = _Editor()
    letters: list[str] = []
    places: dict[str, int] = {}

    for conv_id, conversation in groupby(_rows(batches), key=lambda row: row[0]):
        numbers, situation, cost = _Numbers(), editor.START, 0
        decisions: Iterator[int] | None = None
        state, last_letters = _NOTHING, ""
        conv_id = None if conv_id is None else int(conv_id)
        for _, with_text, turn, role, fault, text in conversation:
            if not with_text:
                initial = (role or " ")[0]
                number = editor.step(situation, initial if initial in "sua" else " ", fault)
                numbers.append(number)
                cost, situation = cost + editor.steps[number].dearer, editor.steps[number].after
                continue
            if decisions is None:
                more, last_letters, state = editor.finish(situation)

                def decide(number: int) -> int:
                    nonlocal state
                    state, chosen = editor.steps[number].back[state]
                    if chosen not in places:
                        places[chosen] = len(letters)
                        letters.append(chosen)
                    return places[chosen]

                numbers.replace_backwards(decide)
                decisions, state = iter(numbers), _NOTHING
                yield Edit(conv_id, None, cost + more)
            chosen = letters[next(decisions)]
            for _ in chosen[:-1]:
                state = _NEXT[state]
                yield Edit(conv_id, "I", role=_ROLE[state], text="")
            new_role = None
            if chosen[-1] != "D":
                kept_system = chosen[-1] == "K" and role[0] == "s"
                state = _SYSTEM if kept_system else _NEXT[state]
                new_role = role if chosen[-1] == "K" else _ROLE[state]
            yield Edit(conv_id, chosen[-1], 0, None if turn is None else int(turn), fault, role, new_role, text)
        for _ in last_letters:
            state = _NEXT[state]
            yield Edit(conv_id, "I", role=_ROLE[state], text="")


def _fault() -> Column:
    said = F.rtrim(F.col("text"), F.lit(BLANKS))
    return (
        F.when(F.coalesce(said, F.lit("")) == "", BLANK)
        .when(F.col("seen") > 1, REPEATED)
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Every turn twice, without and then with its text, dealt by conversation and sorted."""
    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), "text"]
    # A null text differs from an empty one only in its digest; both are blank.
    said = turns.select(*columns).withColumn("digest", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    marked = said.withColumn("seen", F.row_number().over(same)).withColumn("fault", _fault())
    visits = F.explode(F.array(F.struct(F.lit(False).alias("with_text"), F.lit(None).cast("string").alias("text")), F.struct(F.lit(True).alias("with_text"), "text")))
    twice = marked.select("conv_id", "turn", "role", "digest", "seen", "fault", visits.alias("visit")).select("*", "visit.*")
    dealt = twice.repartition("conv_id").sortWithinPartitions("conv_id", "with_text", "turn", "role", "digest", "seen")
    # Numbers beside nulls would become floating-point in pandas, so they travel as text.
    return dealt.withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")}).select(*_COLUMNS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, place, edit, turn, role, text``: all turns of the repaired conversations and the deleted ones.

    ``turns`` has ``conv_id, turn, role, text``. ``place`` counts from 0 along
    each conversation and ``edit`` is the edit's letter. Deleted turns have no
    role; inserted ones have no ``turn``.
    """

    def rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, found, size = 0, [], 0
        for edit in _edits(batches):
            if edit.letter is None:
                place = 0
                continue
            found.append((edit.conv_id, place, edit.letter, edit.turn, edit.role, edit.text))
            place, size = place + 1, size + len(edit.text or "")
            if len(found) >= 10_000 or size > 1 << 24:
                yield _frame(found)
                found, size = [], 0
        yield _frame(found)

    def _frame(found: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(found, columns=["conv_id", "place", "edit", "turn", "role", "text"]).astype({"conv_id": "Int64", "place": "int64", "turn": "Int64"})

    return _sorted_turns(turns).mapInPandas(rows, "conv_id long, place long, edit string, turn long, role string, text string")


class _Report:
    """One conversation's faults, edits and the digest of its repaired turns, added up turn by turn."""

    def __init__(self, start: Edit) -> None:
        self.conv_id, self.cost = start.conv_id, start.cost
        self.faults = [0, 0, 0, 0]
        self.illegal, self.before = 0, None
        self.first = self.last = None
        self.numbers = 0
        self.letters: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, edit: Edit) -> None:
        self.letters.append(edit.letter)
        if edit.letter != "I":
            self.faults[edit.fault] += 1
            initial = (edit.old_role or " ")[0]
            if self.before is not None and self.before + initial not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = initial
            if edit.turn is not None and edit.turn != self.last:
                self.first = edit.turn if self.first is None else self.first
                self.last, self.numbers = edit.turn, self.numbers + 1
        if edit.letter != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{edit.role}:{edit.text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest())


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong, the edits and a digest of the repaired turns.

    ``gaps`` counts the numbers missing between the first and the last turn;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles can't follow each other; ``audit``
    is the string of edits; ``repaired_sha256`` is over the lines ``role:text``.
    Every ``conv_id`` of ``conversations`` has a row, also without any turns.
    """
    names = [column.split()[0] for column in REPORT.split(", ")]

    def rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        report = None
        for edit in _edits(batches):
            if edit.letter is None:
                found += [report.row()] if report else []
                report = _Report(edit)
                if len(found) >= 10_000:
                    yield pd.DataFrame(found, columns=names).astype({"conv_id": "Int64"})
                    found = []
            else:
                report.add(edit)
        found += [report.row()] if report else []
        yield pd.DataFrame(found, columns=names).astype({"conv_id": "Int64"})

    report = _sorted_turns(turns).mapInPandas(rows, REPORT)
    if conversations is None:
        return report
    asked = conversations.select(F.col("conv_id").cast("long").alias("asked")).distinct()
    nothing = {**dict.fromkeys(names[1:-2], 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return asked.join(report, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(F.col("asked").alias("conv_id"), *names[1:]).fillna(nothing)
