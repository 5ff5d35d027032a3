"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty or alternates user and assistant, ends with
an assistant turn and may open with a system turn.  What an edit costs depends
only on the role and fault of each turn, so a conversation is reduced to a
signature of one letter a turn.  Signatures are read from their end: turns of
any conversations with the same rest are one node of an automaton, and the
least cost to the end and the edits that reach it are found once for each node
and each state of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.operators.joins import bounded_broadcast
from scorestar.session import checkpoint_root

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
ALLOWED_PAIRS = {"su", "ua", "au"}
#: States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, OPENED, ASKED, ANSWERED = range(4)
EXPECTED = "uuau"
NEXT = (ASKED, ASKED, ANSWERED, ASKED)
ROLES = {"u": "user", "a": "assistant"}
RETITLE, DELETE, INSERT, CONTINUE = 3, 4, 3, 3

TURNS = "array<struct<turn:long,role:string,text:string>>"
READING = "struct<signature:string,blank:long,duplicate:long,truncated:long,illegal:long>"
REPAIRS = "signature string, cost long, audit string"

#: The least cost to the end of a conversation and the edits on the way, as a chain of (letter, rest).
Way = tuple[int, tuple | None]
Node = tuple[Way, Way, Way, Way]
THE_END: Node = ((0, None), (2 * INSERT, ("I", ("I", None))), (INSERT, ("I", None)), (0, None))


def read_turns(turns: list[dict]) -> dict:
    """The signature of a conversation and how many turns have each fault.

    Letters: d for a turn that must go (blank or duplicate), else s, u, a or x
    (any other role), in upper case if the text is truncated.
    """
    letters, seen = [], set()
    found = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        said = text.rstrip(BLANKS)
        if not said:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "truncated" if said[-1] not in SENTENCE_ENDS else ""
        seen.add((role, text))
        if fault:
            found[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters.append("d" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    initials = [(turn["role"] or "")[:1] for turn in turns]
    found["illegal"] = sum(a + b not in ALLOWED_PAIRS for a, b in zip(initials, initials[1:]))
    return {"signature": "".join(letters), **found}


def node_before(letter: str, after: Node) -> Node:
    """The node of a turn from the node of the rest: for each state the cheapest way on.

    The ways on start with different letters, so among ways of equal cost the
    one with the least letter has the least edits in byte order.
    """
    role, extra = letter.lower(), CONTINUE if letter.isupper() else 0
    ways = []
    for state in range(4):
        options = [(DELETE + after[state][0], "D", after[state][1])]
        if role == EXPECTED[state]:
            options.append((extra + after[NEXT[state]][0], "K", after[NEXT[state]][1]))
        elif role != "d":
            options.append((RETITLE + extra + after[NEXT[state]][0], "R", after[NEXT[state]][1]))
            if role == "s" and state == START:
                options.append((extra + after[OPENED][0], "K", after[OPENED][1]))
        ways.append(min(options, key=lambda way: way[:2]))
    node = []
    for state, way in enumerate(ways):
        cost, letter, rest = ways[NEXT[state]]
        node.append(min(way, (INSERT + cost, "I", (letter, rest)), key=lambda way: way[:2]))
    return tuple((cost, (letter, rest)) for cost, letter, rest in node)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures that come sorted from their ends.

    Neighbours share the longest possible ends, so the nodes on the way to the
    last signature are all that has to be kept.
    """
    last, path = "", [THE_END]
    for batch in batches:
        signatures, costs, audits = batch.column(0).to_pylist(), [], []
        for signature in signatures:
            turned = signature[::-1]
            shared = next((i for i, (a, b) in enumerate(zip(last, turned)) if a != b), min(len(last), len(turned)))
            del path[shared + 1:]
            for letter in turned[shared:]:
                path.append(node_before(letter, path[-1]))
            last = turned
            cost, rest = path[-1][START]
            audit = []
            while rest:
                letter, rest = rest
                audit.append(letter)
            costs.append(cost)
            audits.append("".join(audit))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         ["signature", "cost", "audit"])


def apply_edits(turns: list[dict], audit: str) -> list[dict]:
    """The turns after the edits: K keeps a turn, R gives it the role due, D deletes it, I inserts an empty one."""
    repaired, state, rows = [], START, iter(turns)
    for edit in audit:
        turn = next(rows) if edit != "I" else {"role": "", "text": ""}
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else ROLES[EXPECTED[state]]
        repaired.append({"role": role, "text": turn["text"] or ""})
        state = OPENED if role[:1] == "s" else NEXT[state]
    return repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and the repaired turns.

    turns has columns conv_id, turn, role and text; further columns are not
    read.  Turns are taken by `turn`, nulls first, ties by role and text.  A
    null role or text counts as empty, a null conv_id is a conversation of its
    own, and no rows give no conversations.  Returns conv_id, gaps (missing
    turn numbers), blank, duplicate, truncated (turns by their first fault),
    illegal (neighbours whose roles can't follow each other), cost, audit (the
    edits: Keep, Rerole, Delete, Insert) and repaired (array of role, text).
    A conversation is held as one row, so it has to fit in a task's memory.
    """
    checkpoint_root(turns.sparkSession)
    read = F.arrow_udf(lambda rows: pa.array([read_turns(r) for r in rows.to_pylist()], pa.struct(
        [("signature", pa.string()), *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal"))])), READING)
    numbers = F.filter(F.transform("turns", lambda t: t["turn"]), lambda n: n.isNotNull())
    missing = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    told = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")) \
        .select("conv_id", F.col("turns").cast(TURNS).alias("turns"), F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
                read("turns").alias("read")) \
        .select("conv_id", "turns", "gaps", "read.*").checkpoint()
    ends_first = F.reverse("signature")
    repairs = told.select("signature").distinct().repartitionByRange(ends_first).sortWithinPartitions(ends_first) \
        .mapInArrow(_repairs, REPAIRS).checkpoint()
    edited = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    repaired = F.arrow_udf(lambda rows, audits: pa.array(
        [apply_edits(r, a) for r, a in zip(rows.to_pylist(), audits.to_pylist())], edited), "array<struct<role:string,text:string>>")
    return told.join(bounded_broadcast(repairs), "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        repaired("turns", "audit").alias("repaired"))
