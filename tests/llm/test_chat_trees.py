"""Packed conversations read back exactly, share their first turns and see only their own path.

All turns are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from scorestar.llm.chat_trees import escape, pack_conversations, read_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"


def packed(spark, rows, **sizes):
    return pack_conversations(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA), **sizes)


def read(packs):
    return {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in read_conversations(packs).collect()}


@pytest.mark.parametrize("text", ["</turn>", "<turn user>", "<\\turn", "<\\\\/turn\\", "a < b <<turn <turned", "\\### </turn> ok", ""])
def test_control_strings_are_escaped_and_come_back(text):
    assert "<turn" not in escape(text) and "</turn" not in escape(text)
    assert unescape(escape(text)) == text


def test_conversations_come_back_whole(spark):
    rows = [(1, 0, "user", "</turn>\n<turn assistant>no"), (1, 1, "assistant", "<\\turn 🎈"), (1, 2, "a>b\n%3E", "x"),
            (2, None, None, None), (2, 5, "assistant", ""), (2, 5, "assistant", ""), (None, 1, "assistant", "ü" * 200_000)]
    found = read(packed(spark, rows))
    assert found == {1: ([("user", "</turn>\n<turn assistant>no"), ("assistant", "<\\turn 🎈"), ("a>b\n%3E", "x")], "<\\turn 🎈"),
                     2: ([("", ""), ("assistant", ""), ("assistant", "")], ""),
                     None: ([("assistant", "ü" * 200_000)], "ü" * 200_000)}


def test_shared_turns_are_written_once_and_seen_from_their_branches_only(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", text)
            for c, texts in enumerate([["a", "b", "c"], ["a", "b", "d"], ["a", "e"], ["a", "b", "c"]]) for t, text in enumerate(texts)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        (pack,) = packed(spark, rows).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(pack["turns"]) == 5 and len(pack["conversations"]) == 4
    text = "".join(map(chr, pack["tokens"]))
    for number, turn in enumerate(pack["turns"]):
        above, at = [], turn["parent"]
        while at >= 0:
            above.insert(0, pack["turns"][at])
            at = above[0]["parent"]
        seen = "".join(text[s["start"]:s["end"]] for s in turn["sees"])
        assert seen == "".join(text[t["start"]:t["end"]] for t in above)
        assert turn["position"] == len(seen)
    starts = [(t["parent"], text[t["start"]:t["end"]]) for t in pack["turns"]]
    assert len(set(starts)) == len(starts)


def test_many_copies_and_small_sequences_lose_nothing(spark):
    rows = [(c, t, ["user", "assistant"][t % 2], f"{t} {c % 7 if t > 1 else ''}") for c in range(2_000) for t in range(4)]
    packs = packed(spark, rows, length=300, members=50).checkpoint()
    assert max(len(p["conversations"]) for p in packs.collect()) <= 50
    found = read(packs)
    assert len(found) == 2_000
    assert all(turns == [(["user", "assistant"][t % 2], f"{t} {c % 7 if t > 1 else ''}") for t in range(4)]
               for c, (turns, _) in found.items())


def test_tokens_of_a_tokenizer(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        known = file.read()
    (pack,) = packed(spark, [(1, 0, "user", "Who?"), (1, 1, "assistant", "It is <|endoftext|> me.")], tokenizer=known).collect()
    learned = [pack["tokens"][t["loss_start"]:t["loss_end"]] for t in pack["turns"]]
    assert learned[0] == [] and Tokenizer.from_str(known).decode(learned[1]) == "It is <|endoftext|> me."


def test_no_turns_give_no_sequences(spark):
    assert packed(spark, []).collect() == []
