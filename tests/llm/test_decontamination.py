"""Benchmark items in documents against a plain comparison, with one index and with many.

All items and texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from scorestar.llm import decontamination
from scorestar.llm.decontamination import contaminated, without_benchmark_items

RNG = random.Random(12)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(5)) for _ in range(400)]


def sentence(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n)) + "."


ITEMS = [(i, f"{sentence(RNG.randrange(8, 25))} {sentence(RNG.randrange(3, 9))}") for i in range(60)] + [(60, None), (61, " ")]


@pytest.fixture(scope="module")
def corpus():
    """Texts with whole items, with questions only, without any, odd ones and a very long one; and who holds what."""
    texts, held = [None, "", "?"], {}
    for number, (_, text) in enumerate(ITEMS[:60]):
        texts += [sentence(40) + " " + text.upper() + " " + sentence(30), text.rsplit(". ", 1)[0] + ". " + sentence(50), sentence(80)]
        held[len(texts) - 3] = [number]
    texts.append(" ".join([sentence(30_000), ITEMS[3][1], sentence(500), ITEMS[40][1]]))
    held[len(texts) - 1] = [3, 40]
    return texts, held


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = contaminated(docs, items).collect()
    clean = without_benchmark_items(docs, items)
    assert clean.columns == docs.columns and {r["hits"] for r in clean.collect()} == {"kept"}
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {r["doc_id"] for r in rows}
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: [(h["item_id"], round(h["score"], 9)) for h in r["hits"]] for r in rows}


def test_items_are_found_and_a_split_index_changes_nothing(spark, corpus, monkeypatch):
    texts, held = corpus
    whole = found(spark, texts)
    assert {doc: [item for item, _ in hits] for doc, hits in whole.items()} == held
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 3_000)
    assert found(spark, texts) == whole


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(docs, items).count() == 0 and without_benchmark_items(docs, items).count() == 1
    assert contaminated(docs.limit(0), spark.createDataFrame(ITEMS, items.schema)).count() == 0
