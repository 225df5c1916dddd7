"""Repairing the order of turns in conversations by the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns
in pairs. A Viterbi search over the turns finds the cheapest way there. Its
state is the role written last, so a few candidates survive each turn. They are
the leaves of a tree of back pointers with reference counts. Once all survivors
share an ancestor, the edits up to it are settled and leave memory, so a
conversation of any length is repaired as a stream. Of equally cheap repairs the
one whose edits come first in the alphabet wins, which takes whole strings of
edits: survivors carry the rank of their unsettled strings, compared to the end.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = "\x20\t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# The role written last: none yet, system, user, assistant. A conversation may end with none or an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# More inserts in a row only lead back to a role already reached.
MOST_INSERTS = 2
# Any way to go on from one state costs at most so much more from another: two inserts, and a system turn deleted.
BRIDGE = 2 * INSERT + DELETE
REPAIRED = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired_sha256 string")


@dataclass(eq=False)
class Step:
    """One turn's edits on a surviving path: inserts before the turn, then what becomes of it."""

    before: Step | None
    state: int
    edits: str
    role: str
    text: str
    followers: int = 0


class Survivor(NamedTuple):
    cost: int
    rank: int
    step: Step


@dataclass
class Repair:
    """The cheapest repair of one conversation, fed turn by turn."""

    survivors: list[Survivor] = field(default_factory=list)
    open_steps: deque[list[Step]] = field(default_factory=deque)
    audit: list[str] = field(default_factory=list)
    digest: object = field(default_factory=hashlib.sha256)
    written: int = 0

    def __post_init__(self):
        self.survivors = [Survivor(0, 0, Step(None, NOTHING, "", "", "", 1))]

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """Extend all survivors by one turn and keep the best for each state."""
        best: dict[int, tuple] = {}
        extra = TRUNCATED if truncated else 0
        for cost, rank, step in self.survivors:
            state, inserts = step.state, ""
            while True:
                choices = [("D", state, DELETE)]
                if not must_go:
                    kept = AFTER.get(role[:1])
                    if kept == NEXT[state] or (kept == SYSTEM and state == NOTHING):
                        choices.append(("K", kept, extra))
                    choices.append(("R", NEXT[state], REROLE + extra))
                for edit, after, price in choices:
                    # Strings of edits that end at the same turn never begin one another, so ranks and new edits decide.
                    found = (cost + INSERT * len(inserts) + price, rank, inserts + edit, step)
                    if after not in best or found[:3] < best[after][:3]:
                        best[after] = found
                if len(inserts) == MOST_INSERTS:
                    break
                state, inserts = NEXT[state], inserts + "I"
        cheapest = min(found[0] for found in best.values())
        order = sorted((state for state in best if best[state][0] <= cheapest + BRIDGE), key=lambda state: best[state][1:3])
        survivors, steps = [], []
        for number, state in enumerate(order):
            cost, _, edits, before = best[state]
            step = Step(before, state, edits, role, text, 1)
            before.followers += 1
            steps.append(step)
            survivors.append(Survivor(cost, number, step))
        for old in self.survivors:
            self._release(old.step)
        self.survivors = survivors
        self.open_steps.append(steps)
        self._settle()

    def _release(self, step: Step | None) -> None:
        while step is not None:
            step.followers -= 1
            if step.followers:
                break
            step = step.before

    def _settle(self) -> None:
        """Write out the oldest turns while a single path leads through them."""
        while self.open_steps:
            alive = [step for step in self.open_steps[0] if step.followers]
            if len(alive) > 1:
                break
            self._write(alive[0])
            self.open_steps.popleft()

    def _write(self, step: Step) -> None:
        state = step.before.state
        for edit in step.edits:
            if edit == "I":
                state = NEXT[state]
                self._turn(ROLES[state], "")
            elif edit != "D":
                self._turn(step.role if edit == "K" else ROLES[step.state], step.text)
        self.audit.append(step.edits)
        # What lies before a settled turn is never asked for again.
        step.before = None

    def _turn(self, role: str, text: str) -> None:
        self.digest.update(("\n" * (self.written > 0) + f"{role}:{text}").encode())
        self.written += 1

    def finish(self) -> tuple[int, str, str]:
        """Cost, edits and digest of the whole repair."""
        ends = []
        for cost, rank, step in self.survivors:
            state, inserts = step.state, ""
            while state not in (NOTHING, ASSISTANT):
                state, inserts = NEXT[state], inserts + "I"
            ends.append((cost + INSERT * len(inserts), rank, inserts, step))
        cost, _, inserts, last = min(ends, key=lambda end: end[:3])
        path, step = [], last
        for _ in self.open_steps:
            path.append(step)
            step = step.before
        for step in reversed(path):
            before = step.before
            self._write(step)
            step.before = before
        state = last.state
        for _ in inserts:
            state = NEXT[state]
            self._turn(ROLES[state], "")
        return cost, "".join(self.audit) + inserts, self.digest.hexdigest()


@dataclass
class Conversation:
    """Faults and repair of the conversation whose turns are passing by."""

    conv_id: object
    repair: Repair = field(default_factory=Repair)
    first: int | None = None
    last: int | None = None
    turns: int = 0
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))
    illegal: int = 0
    role: str | None = None

    def add(self, turn: int | None, role: str, text: str, copy: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        solid = text.rstrip(SPACE)
        fault = "blank" if not solid else "duplicate" if copy else "truncated" if solid[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, *self.repair.finish())


def _repair(batches: Iterable) -> Iterator:
    """Task body: repair conversations whose turns come one after the other."""
    import pandas as pd

    names = [part.split()[0] for part in REPAIRED.split(", ")]
    current = None
    for batch in batches:
        done = []
        columns = (batch[name].tolist() for name in ("conv_id", "turn", "role", "text", "copy"))
        for conv_id, turn, role, text, copy in zip(*columns, strict=True):
            conv_id, turn = None if pd.isna(conv_id) else conv_id, None if pd.isna(turn) else int(turn)
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.row())
                current = Conversation(conv_id)
            current.add(turn, role, text, copy)
        yield pd.DataFrame(done, columns=names)
    if current is not None:
        yield pd.DataFrame([current.row()], columns=names)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (``turn, role, text``): its faults and its cheapest repair.

    Turns are taken in order, null ones first, equal ones by role and text.
    Each has one fault at most: ``blank`` without text, ``duplicate`` if role
    and text came before, ``truncated`` if the text does not end with ``.!?``.
    ``illegal`` counts neighbours whose roles may not follow each other, and
    ``gaps`` the turn numbers missing between the first and the last.

    Edits make the roles an optional system turn and then pairs of user and
    assistant: K keeps a turn, R gives it the role user or assistant, D deletes
    it, as blank and duplicate ones must be, and I inserts an empty turn. They
    cost 0, 3, 4 and 3, and a truncated turn that stays costs 3 more.
    ``audit`` lists them, and ``repaired_sha256`` is of the repaired turns as
    lines ``role:text``. A null role or text counts as empty, a null id as a
    conversation of its own. Other columns are ignored.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    named = turns.select(F.col(id_col).alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Copies are found apart from the search, by a key that also splits a very long conversation.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = named.withColumn("copy", F.row_number().over(earlier) > 1)
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    return ordered.mapInPandas(_repair, REPAIRED.format(id=kind))
