"""Phrases against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from scorestar.llm import collocations as c

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def counted(rows, least, subsumed, top):
    texts = {}
    for lang, text in rows:
        texts.setdefault(lang or "und", []).append(text or "")
    out = []
    for lang, own in texts.items():
        f = Counter()
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "\n".join(own).translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            f.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n = sum(a for p, a in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= subsumed * a for q, b in often.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], start=1)]
    return sorted(out)


def mined(spark, rows, least=3, subsumed=50, top=20):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int")
    return sorted(tuple(r) for r in c.collocations(docs, least, subsumed, top).collect())


def made_up(seed, texts=120):
    rng = random.Random(seed)
    words = ["New", "york", "city", "the", "THE", "à", "été", "a-b", " ", "x" * 300]
    return [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", ", ", ".\n", "\v"])
                                                          for _ in range(rng.randrange(40)))) for _ in range(texts)]


@pytest.mark.parametrize("seed, subsumed", [(1, 50), (2, 5), (3, 101)])
def test_phrases_match_a_plain_count(spark, seed, subsumed):
    rows = made_up(seed) + [(None, None), ("en", ""), ("en", " . ")]
    assert mined(spark, rows, subsumed=subsumed) == counted(rows, 3, subsumed, 20)


def test_stripes_cut_into_windows_and_buckets_count_alike(spark, monkeypatch):
    rows = made_up(4, 300)
    for name, size in (("WINDOW", 7), ("AT_ONCE", 500), ("BUCKET_BYTES", 1000)):
        monkeypatch.setattr(c, name, size)
    texts = [text.encode() for _, text in rows]
    small = Counter()
    for _, elements, n in c.stripe_elements(texts):
        small.update(dict(zip(elements.to_pylist(), n.tolist())) if len(set(elements.to_pylist())) == len(elements) else {})
    monkeypatch.setattr(c, "WINDOW", 1 << 20)
    whole = Counter()
    for _, elements, n in c.stripe_elements(texts):
        whole.update(dict(zip(elements.to_pylist(), n.tolist())))
    assert small == whole
    assert mined(spark, rows) == counted(rows, 3, 50, 20)


def test_a_very_long_text_and_a_very_common_pair(spark):
    rows = [("en", "of the " * 50_000 + "rare pair. " * 5), *[("en", "of the")] * 500]
    assert mined(spark, rows) == counted(rows, 3, 50, 20)


def test_no_rows_give_no_phrases(spark):
    assert mined(spark, []) == [] and mined(spark, [(None, None)]) == []
