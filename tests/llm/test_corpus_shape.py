"""URL verdicts, benchmark items, source mix and shards on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorestar.llm.decontamination import contaminated, without_benchmark_items
from scorestar.llm.mixing import leaf_budgets, mix_sources
from scorestar.llm.sharding import assign_shards, number_slots
from scorestar.llm.url_filter import judge_urls, labelled_urls, train_url_model


def test_url_rules_and_model(spark):
    rules = {"org/": "allow", "a.org/x/": "block", "a.org/x/y": "allow"}
    # Made-up pages: url, host, path, rule, verdict (None: the model's, not compared).
    pages = [("https://A.org/x/1?q", "a.org", "/x/1", "a.org/x/", "block"), ("http://m.a.org/x/y#t", "m.a.org", "/x/y", "a.org/x/y", "allow"),
             ("http://ba.org/x/", "ba.org", "/x/", "org/", "allow"), ("http://a.org?x", "a.org", "", None, None),
             ("no url", "", "", None, None), (None, "", "", None, None), ("x://h/p://q/#", "h", "/p://q/", None, None),
             ("https://casino-slots-bonus.com/win", "casino-slots-bonus.com", "/win", None, "block"),
             ("https://www.village-library.net/books", "www.village-library.net", "/books", None, "allow")]
    table = spark.createDataFrame([(i, p[0], "x") for i, p in enumerate(pages)], "page_id long, url string, host string")
    for r in judge_urls(table, rules, train_url_model(labelled_urls())).collect():
        _, host, path, rule, verdict = pages[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_documents_with_benchmark_items_are_found(spark):
    rng = random.Random(6)
    words = ["w%d" % int(rng.paretovariate(0.3) % 4000) for _ in range(60000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, f"{prose(rng.randrange(12, 60))}. {prose(rng.randrange(3, 12))}.") for i in range(60)] + [(99, None), (98, "")]
    docs, want = [], set()
    for i in range(240):
        held = items[i % 60][1] if i % 4 == 0 else ""
        docs.append((i, f"{prose(rng.randrange(0, 400))} {held.upper() if i % 8 else held} {prose(rng.randrange(0, 300))}"))
        want |= {(i, i % 60)} if held else set()
    docs += [(500, None), (501, ""), (502, items[5][1].split(".")[0])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, hits int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, h.item_id) for r in contaminated(table, bench).collect() for h in r.hits}
    assert got == want
    assert without_benchmark_items(table, bench).count() == len(docs) - len({d for d, _ in want})
    assert contaminated(table, bench.limit(0)).count() == 0


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000)], "top string, leaf string, tokens long")
    out = {(r.top, r.leaf): r.budget for r in leaf_budgets(leaves, ["top", "leaf"], 400, smoothing=0, max_epochs=2).collect()}
    assert out == pytest.approx({("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 200})


def test_targets_belong_to_paths(spark):
    leaves = spark.createDataFrame(
        [(t, x, 1000) for t in ("a", "b") for x in ("x", "y", None)] + [("c", "x", 1000)], "top string, leaf string, tokens long")
    targets = {("a",): 0.75, ("a", "x"): 0.5, ("b", "x"): 0, ("b", None): 0.2, ("c",): 0}
    out = {(r.top, r.leaf): r.budget for r in leaf_budgets(leaves, ["top", "leaf"], 1000, targets).collect()}
    assert out == pytest.approx({("a", "x"): 375, ("a", "y"): 187.5, ("a", None): 187.5, ("b", "x"): 0, ("b", "y"): 200,
                                 ("b", None): 50, ("c", "x"): 0})


def test_unspent_budget_is_handed_on(spark):
    rows = [(i, "w " * (90 if i % 3 else 40), f"s{i % 8}", "ab"[i % 2], i) for i in range(400)] + [(900, "", "s1", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kind string, leaf int")
    levels = {"kind": F.col("kind"), "source": F.col("source")}
    got = mix_sources(docs, levels, {("a",): 0.3, ("b", "s1"): 0}).collect()
    total, spent = sum(len(r[1].split()) for r in rows), Counter()
    for r in got:
        assert r.leaf == rows[min(r.doc_id, 400)][4]
        spent[r.kind] += r.copies * len(r.text.split())
    assert total - 90 < spent.total() <= total
    assert abs(spent["a"] - 0.3 * total) <= 180
    assert not any(r.copies for r in got if r.source == "s1")


def test_mix_keeps_budgets_and_order_free(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), ("big", "small", None)[0 if i < 300 else 1 + i % 2]) for i in range(360)]
    docs = spark.createDataFrame(rows + [(900, None, "big"), (901, "", "tiny")], "doc_id long, text string, source string")
    levels = {"source": F.col("source")}
    got = {r.doc_id: r for r in mix_sources(docs, levels, smoothing=0).collect()}
    assert len(got) == 362
    tokens = Counter()
    for r in got.values():
        tokens[r.source] += r.copies * len((r.text or "").split())
    total = sum(len(t.split()) for _, t, _ in rows)
    supply = {s: sum(len(t.split()) for _, t, q in rows if q == s) for s in ("big", "small", None)}
    assert 4 * supply["small"] - 7 <= tokens["small"] <= 4 * supply["small"]
    assert total - 21 <= sum(tokens.values()) <= total
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(5), levels, smoothing=0).collect()}
    assert again == {i: r.copies for i, r in got.items()}
    assert mix_sources(docs.limit(0), levels).count() == 0


def test_shards_balance_and_slots_have_no_gaps(spark):
    rng = random.Random(8)
    rows = [(i, "hot text " * 20 if i % 3 == 0 else "t" * rng.randrange(400)) for i in range(6000)] + [(1, None), (1, None)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, size int")
    got = number_slots(assign_shards(docs, 8)).collect()
    size, slots = Counter(), {}
    for r in got:
        assert r.size == len(r.text or "") + 8
        size[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(rows) and set(size) == set(range(8))
    assert max(size.values()) <= 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert number_slots(assign_shards(docs.limit(0), 8)).count() == 0
