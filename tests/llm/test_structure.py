"""Conversation repair against a search over all edits; all conversations are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from contrail.llm import structure_repair

SOUND = re.compile("(s?(ua)+)?")


def brute_force(turns):
    """Cheapest, then alphabetically first edits, by trying every string of them."""
    seen, faults = set(), []
    for _, role, text in turns:
        solid = text.strip("\x20\t\n\x0b\x0c\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    options = [[("D", 4)] if f in ("blank", "duplicate") else
               [("D", 4), ("K", 3 * (f == "truncated")), ("R", 3 + 3 * (f == "truncated"))] for f in faults]
    best = None
    for edits in itertools.product(*options):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            cost = 3 * sum(inserts) + sum(price for _, price in edits)
            if best and cost > best[0]:
                continue
            audit = "".join("I" * n + e for n, (e, _) in zip(inserts, edits)) + "I" * inserts[-1]
            rows, written = iter(turns), []
            for edit in audit:
                row = None if edit == "I" else next(rows)
                follows = "assistant" if written and written[-1][0][:1] == "u" else "user"
                if edit != "D":
                    written.append((row[1] if edit == "K" else follows, row[2] if row else ""))
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in written)):
                lines = "\n".join(f"{role}:{text}" for role, text in written)
                best = min(best or (1 << 30, "", ""), (cost, audit, hashlib.sha256(lines.encode()).hexdigest()))
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")], best


def test_repair_equals_a_search_over_all_edits(spark):
    rng = random.Random(3)
    conversations = {}
    for number in range(150):
        turns = [(k, rng.choice(["user", "assistant", "system", "user", "assistant", "", "tool"]),
                  rng.choice(["Hi.", "Yes!", "cut off", " ", "", f"Text {rng.randrange(9)}?\n"])) for k in range(rng.randrange(1, 5))]
        conversations[number] = turns
    rows = [(n, *turn, "clash") for n, turns in conversations.items() for turn in turns]
    found = structure_repair.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, copy string").repartition(4)).collect()
    assert len(found) == len(conversations)
    for r in found:
        faults, (cost, audit, digest) = brute_force(conversations[r.conv_id])
        assert [r.blank, r.duplicate, r.truncated] == faults
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, digest)


def test_order_gaps_and_nulls(spark):
    rows = [(1, 9, "assistant", "Yes."), (1, None, "system", "Be kind."), (1, 4, "user", "Well?"), (1, 4, "user", "Well?"),
            (None, None, None, None), (None, 2, "user", "Alone.")]
    found = {r.conv_id: r for r in structure_repair.repair_conversations(
        spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    whole, rest = found[1], found[None]
    assert (whole.gaps, whole.duplicate, whole.illegal, whole.cost, whole.audit) == (4, 1, 1, 4, "KKDK")
    assert whole.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Well?\nassistant:Yes.").hexdigest()
    assert (rest.gaps, rest.blank, rest.illegal, rest.cost, rest.audit) == (0, 1, 1, 7, "DKI")
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert structure_repair.repair_conversations(empty).count() == 0


@pytest.mark.parametrize("roles", [["user", "assistant"], ["user"], [""]])
def test_settled_turns_leave_memory(roles):
    repair = structure_repair.Repair()
    longest = 0
    for number in range(3000):
        repair.add(roles[number % len(roles)], f"Text {number}.", False, False)
        longest = max(longest, len(repair.open_steps))
    cost, audit, _ = repair.finish()
    assert len([e for e in audit if e != "I"]) == 3000
    if len(roles) == 2:
        assert cost == 0 and longest < 10
