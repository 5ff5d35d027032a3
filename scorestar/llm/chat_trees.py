"""Format conversations for training, with turns that several conversations share written once.

Conversations with the same first turns are branches of one tree.  A packed
sequence holds whole branches depth first: every turn comes once, whatever
number of conversations it belongs to.  Two things keep the branches apart in
training: the position ids of a turn go on from its parent, and its tokens see
only the turns above it, given as intervals of the sequence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
FOOTER = "</turn>\n"
HEADER = re.compile(r"<turn ([^>]*)>")
CONTROL = re.compile(r"<(\\*)(?=/?turn)")
ESCAPED = re.compile(r"<\\(\\*)(?=/?turn)")
#: Turns of the path by which conversations are dealt out; the whole path orders them within a task.
DEALT_BY = 16

PACKS = ("tokens array<int>, "
         "turns array<struct<parent:int,start:int,end:int,position:int,loss_start:int,loss_end:int,"
         "sees:array<struct<start:int,end:int>>>>, "
         "conversations array<struct<conv_id:long,last:int>>")
INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
TURN = pa.struct([*((c, pa.int32()) for c in ("parent", "start", "end", "position", "loss_start", "loss_end")),
                  ("sees", pa.list_(INTERVAL))])
MEMBER = pa.struct([("conv_id", pa.int64()), ("last", pa.int32())])
SAID = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escape(text: str) -> str:
    """A text in which no control string of the template is left: `<turn` becomes `<\\turn`, `<\\turn` `<\\\\turn`."""
    return CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1", text)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _encoder(tokenizer: str | None) -> Callable[[str], np.ndarray]:
    if tokenizer is None:
        return code_points
    from tokenizers import Tokenizer
    known = Tokenizer.from_str(tokenizer)
    known.encode_special_tokens = True  # in a text, the strings of special tokens are ordinary text
    return lambda text: np.array(known.encode(text, add_special_tokens=False).ids, dtype=np.int32)


class _Pack:
    """One sequence while it is filled."""

    def __init__(self) -> None:
        self.tokens, self.turns, self.members, self.size = [], [], [], 0

    def add(self, role: str, text: str, parent: int, encode: Callable[[str], np.ndarray]) -> int:
        """Write a turn below its parent (-1: none); returns its number."""
        parts = [encode(f"<turn {quote(role)}>"), encode(escape(text)), encode(FOOTER)]
        head, body, foot = (len(part) for part in parts)
        start, sees, position = self.size, [], 0
        if parent >= 0:
            above = self.turns[parent]
            position = above["position"] + above["end"] - above["start"]
            sees = list(above["sees"])
            if sees and sees[-1]["end"] == above["start"]:
                sees[-1] = {"start": sees[-1]["start"], "end": above["end"]}
            else:
                sees.append({"start": above["start"], "end": above["end"]})
        trained = body if role == TRAINED_ROLE else 0
        self.turns.append({"parent": parent, "start": start, "end": start + head + body + foot, "position": position,
                           "loss_start": start + head, "loss_end": start + head + trained, "sees": sees})
        self.tokens += parts
        self.size += head + body + foot
        return len(self.turns) - 1

    def row(self) -> pa.RecordBatch:
        tokens = np.concatenate([*self.tokens, np.zeros(0, np.int32)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(tokens)], pa.int32()), pa.array(tokens)),
            pa.array([self.turns], pa.list_(TURN)), pa.array([self.members], pa.list_(MEMBER))],
            ["tokens", "turns", "conversations"])


def _packer(length: int, members: int, tokenizer: str | None):
    """Turns conversations (conv_id, turns), sorted by their turns, into packed sequences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pack, before, path = _encoder(tokenizer), _Pack(), [], []
        for batch in batches:
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if pack.size >= length or len(pack.members) >= members:
                    yield pack.row()
                    pack, before, path = _Pack(), [], []
                shared = next((i for i, (a, b) in enumerate(zip(before, turns)) if a != b), min(len(before), len(turns)))
                del path[shared:]
                for turn in turns[shared:]:
                    path.append(pack.add(turn["role"], turn["text"], path[-1] if path else -1, encode))
                pack.members.append({"conv_id": conv_id, "last": path[-1]})
                before = turns
        if pack.members:
            yield pack.row()

    return run


def pack_conversations(turns: DataFrame, length: int = 32_768, members: int = 4_096,
                       tokenizer: str | None = None) -> DataFrame:
    """All conversations as packed sequences: tokens, turns and conversations.

    turns has columns conv_id, turn, role and text; further columns are not
    read.  Turns are taken by `turn`, nulls first, ties by role and text.  A
    null role or text counts as empty, a null conv_id is a conversation of its
    own, repeated rows are repeated turns, and no rows give no sequences.

    Each element of `turns` covers the tokens from start to end.  Its first
    token has the position id `position`; it sees the intervals `sees` besides
    itself; loss_start to loss_end is the text to learn, empty unless an
    assistant speaks.  `conversations` names the last turn of each
    conversation, from which `parent` leads to its first.

    A sequence is closed once it has `length` tokens or `members`
    conversations, so it can be longer by one conversation; the next sequence
    repeats the turns it shares with the one before.  Tokens are code points,
    or the ids of a tokenizer given as the JSON text of its file.
    """
    said = F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(said.alias("turns")) \
        .withColumn("_path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    # A hundred thousand copies of one conversation still spread over tasks, as conv_id is part of the range.
    return whole.repartitionByRange(F.slice("_path", 1, DEALT_BY), "conv_id").sortWithinPartitions("_path", "conv_id") \
        .select("conv_id", "turns").mapInArrow(_packer(length, members, tokenizer), PACKS)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            tokens = batch.column(0).slice(row, 1).flatten().to_numpy().astype("<i4")
            text = tokens.tobytes().decode("utf-32-le")
            turns = batch.column(1)[row].as_py()
            found = []
            for turn in turns:
                head = HEADER.match(text, turn["start"])
                found.append(({"role": unquote(head[1]), "text": unescape(text[head.end():turn["end"] - len(FOOTER)])},
                              unescape(text[turn["loss_start"]:turn["loss_end"]]), turn["end"] - turn["start"]))
            ids, said, learned, size = [], [], [], []
            for member in batch.column(2)[row].as_py():
                path, at = [], member["last"]
                while at >= 0:
                    path.append(found[at])
                    at = turns[at]["parent"]
                path.reverse()
                ids.append(member["conv_id"])
                said.append([turn for turn, _, _ in path])
                learned.append("".join(loss for _, loss, _ in path))
                size.append(sum(n for _, _, n in path))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(said, SAID), pa.array(learned, pa.string()),
                                              pa.array(size, pa.int64())], ["conv_id", "turns", "learned", "formatted_chars"])


def read_conversations(packs: DataFrame) -> DataFrame:
    """The conversations of packed sequences of code points: conv_id, turns (role, text), learned, formatted_chars.

    `learned` is all text under the loss mask, and formatted_chars the length
    of the conversation as formatted, shared turns included.
    """
    return packs.select("tokens", "turns", "conversations").mapInArrow(
        _read, "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")
