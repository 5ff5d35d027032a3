"""Removal of repeated byte strings against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa

from scorestar.llm import repeated_text
from scorestar.llm.repeated_text import LENGTH, remove_repeated


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    shared = [noise(n) for n in (150, 188, 199, 200, 201, 260, 900)]
    texts = [noise(rng.randrange(50)) + s + noise(rng.randrange(300)) for s in shared for _ in range(3)]
    base = noise(3000)
    near = [base[:k] + "X" + base[k + 1:] for k in (0, 199, 200, 1500, 1700, 2999)]
    return [*texts, *near, None, "", "short", noise(500) * 2, "ab" * 400, "z" * 205, shared[5] + shared[6],
            noise(400), shared[6], shared[6], None]


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_spans int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in remove_repeated(docs, digest=True).collect()}
    for i, want in enumerate(plain(texts)):
        assert got[i] == want, (i, texts[i] and texts[i][:40])
    assert len(got) == len(texts)


def test_a_passage_in_many_texts_is_dealt_out(spark, monkeypatch):
    largest, dealt = [], repeated_text.common_spans

    def watched(suffixes):
        largest.append(suffixes.groupBy("part").count().agg({"count": "max"}).first()[0])
        return dealt(suffixes)

    monkeypatch.setattr(repeated_text, "PART_ROWS", 20)
    monkeypatch.setattr(repeated_text, "CROWD", 20)
    monkeypatch.setattr(repeated_text, "common_spans", watched)
    rng = random.Random(11)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = noise(420)
    texts = [noise(rng.randrange(260)) + passage + noise(rng.randrange(260)) for _ in range(300)] + made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in remove_repeated(docs, digest=True).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)
    assert len(largest) == 1 and 1 < largest[0] < 60


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "q" * 100), (1, "q" * 100), (None, "r" * 300)], "doc_id long, text string")
    assert remove_repeated(docs.limit(0)).count() == 0
    assert sorted(r.n_removed for r in remove_repeated(docs).collect()) == [0, 0, 300]


def test_few_places_at_a_time_and_few_known_looks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PLACES_AT_ONCE", 7)
    monkeypatch.setattr(repeated_text, "KNOWN_LOOKS", 5)
    texts = made_up_texts()
    rows = [(f"{i}:{at}", t, at) for i, t in enumerate(texts) if t for at in [repeated_text.chosen_leads(t.encode())[0].tolist()]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int64()), pa.array([t for _, t, _ in rows]),
                                        pa.array([at for _, _, at in rows], pa.list_(pa.int32()))], ["text_id", "text", "own"])
    suffixes = pa.Table.from_batches(repeated_text._suffixes(thin=True)(iter([batch]))).sort_by("lead")
    few = pa.Table.from_batches(repeated_text._spans(iter(suffixes.to_batches(max_chunksize=3))))
    whole = repeated_text._look_spans(suffixes)
    key = [("text_id", "ascending"), ("start", "ascending"), ("end", "ascending")]
    assert len(whole) and few.sort_by(key).equals(whole.sort_by(key))


def test_long_runs_of_one_byte_cost_few_suffixes(spark):
    long = "start" + "-" * 3_000_000 + "end"
    assert len(repeated_text.chosen_leads(long.encode())[0]) < 400
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    for size in (199, 200, 201, 369, 370, 1000):
        texts = [noise(150) + "-" * size + noise(150), "-" * 200, noise(90) + "-" * 200 + noise(3), noise(250) + "-" * 150]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated(docs, digest=True).collect()}
        assert [got[i] for i in range(len(texts))] == plain(texts), size
    docs = spark.createDataFrame([(1, long), (2, "-" * 300)], "doc_id long, text string")
    assert sorted((r.n_bytes, bytes(r.kept)) for r in remove_repeated(docs).collect()) == [(300, b""), (3_000_008, b"startend")]
