"""Cheapest repairs against a search over all edits, and what counts as a fault.

All turns are made up for the tests.
"""

from __future__ import annotations

import heapq
import random

import pytest

from scorestar.llm.turn_repair import THE_END, apply_edits, node_before, repair_conversations

STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def searched(signature):
    """Cost and edits of the cheapest repair with the least edits in byte order, found by trying all."""
    waiting, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, at, state = heapq.heappop(waiting)
        if at == len(signature) and state in (0, 3):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in "ua":
            if (state, role) in STEPS:
                heapq.heappush(waiting, (cost + 3, audit + "I", at, STEPS[state, role]))
        if at < len(signature):
            letter = signature[at]
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, state))
            if letter != "d":
                extra = 3 if letter.isupper() else 0
                if (state, letter.lower()) in STEPS:
                    heapq.heappush(waiting, (cost + extra, audit + "K", at + 1, STEPS[state, letter.lower()]))
                for role in "ua":
                    if (state, role) in STEPS and role != letter.lower():
                        heapq.heappush(waiting, (cost + extra + 3, audit + "R", at + 1, STEPS[state, role]))


def test_every_signature_gets_the_cheapest_repair():
    rng = random.Random(5)
    for _ in range(3000):
        signature = "".join(rng.choice("dsuaxSUAX") for _ in range(rng.randrange(9)))
        node = THE_END
        for letter in reversed(signature):
            node = node_before(letter, node)
        (cost, rest), audit = node[0], ""
        while rest:
            audit, rest = audit + rest[0], rest[1]
        assert (cost, audit) == searched(signature), signature


def repaired(spark, rows):
    turns = spark.createDataFrame([(*row, "extra") for row in rows],
                                  "conv_id long, turn long, role string, text string, signature string")
    return {r["conv_id"]: r for r in repair_conversations(turns).collect()}


def test_faults_and_repairs_of_odd_conversations(spark):
    found = repaired(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"),
        (2, None, None, None), (2, None, "user", " \t"),
        (None, 3, "system", "Be kind!"), (None, 5, "assistant", "Sure?")])
    one, two, lost = found[1], found[2], found[None]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 0, 1, 1, 1)
    assert (one["cost"], one["audit"]) == (8, "KKDD")
    assert [t["text"] for t in one["repaired"]] == ["Hi.", "Yes."]
    assert (two["gaps"], two["blank"], two["cost"], two["audit"], two["repaired"]) == (0, 2, 8, "DD", [])
    assert (lost["cost"], lost["audit"]) == (3, "KIK")
    assert [tuple(t) for t in lost["repaired"]] == [("system", "Be kind!"), ("user", ""), ("assistant", "Sure?")]


def test_signatures_shared_from_the_end_and_a_very_long_conversation(spark):
    rng = random.Random(6)
    rows = [(conv, turn, rng.choice(["system", "user", "assistant", "tool"]), rng.choice(["a.", "b", "", "c!", "d?"]) + str(turn)[-1:] * (turn % 2) + ".")
            for conv in range(300) for turn in range(rng.randrange(1, 7))]
    rows += [(999, turn, "user", f"{turn}." + "x" * (turn == 0) * 1_000_000) for turn in range(5_000)]
    found = repaired(spark, rows)
    assert found[999]["cost"] == 3 * 2500 + 3 and len(found[999]["repaired"]) == 5_000
    for row in found.values():
        roles = "".join(t["role"][0] for t in row["repaired"])
        assert roles.lstrip("s") == "ua" * (len(roles.lstrip("s")) // 2) and roles != "s" and roles.count("s") <= 1


def test_no_turns_give_no_conversations(spark):
    assert repaired(spark, []) == {}


@pytest.mark.parametrize("audit, said", [("KK", ["u", "v"]), ("RR", ["u", "v"]), ("DD", []), ("IKKI", ["", "u", "v", ""])])
def test_edits_are_applied_in_order(audit, said):
    turns = [{"role": "user", "text": "u"}, {"role": "assistant", "text": "v"}]
    assert [t["text"] for t in apply_edits(turns, audit)] == said
