"""SimHash grouping against brute force over all pairs of small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from scorestar.llm.simhash import SegmentKeys, fingerprint, simhash_groups, without_near_copies


def plain_fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    spans = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (f"{prints[i]:016x}", label[i]) for i in prints}


def made_up_texts():
    rng = random.Random(5)
    words = ["w%d" % i for i in range(300)]
    rows = []
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 400]))]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "Ünï code ÀB", "one", "ONE", "a b c d", "a  B\nc\x0bd", "x " * 5000]
    return list(enumerate(rows, start=100))


def test_fingerprint_matches_its_definition():
    for _, text in made_up_texts():
        got = fingerprint(None if text is None else text.encode())
        assert got % (1 << 64) == plain_fingerprint(text)


def test_every_close_pair_shares_a_key():
    rng = np.random.default_rng(1)
    for distance in (1, 2, 3, 4, 5):
        search = SegmentKeys(distance)
        for _ in range(300):
            flips = rng.choice(64, size=distance, replace=False)
            differing = sum(1 << int(b) for b in flips)
            equal = [k for k in search.keys
                     if all(not differing >> at & ((1 << width) - 1) for at, width in (search.parts[p] for p in k))]
            assert equal


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert got == plain_groups(rows)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e"), (1, "a b c d e"), (3, "f g h i j"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in without_near_copies(docs).collect()) == [1, 3, 4]
    assert simhash_groups(docs.limit(0)).count() == 0
