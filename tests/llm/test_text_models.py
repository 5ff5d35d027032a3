"""Language and quality models on held-out texts made up from a few words per class."""

from __future__ import annotations

import random

from scorestar.llm.language_id import identify_language, train_language_model
from scorestar.llm.quality import accepted, isotonic, quality_scores, train_quality_model, with_statistics

# Made-up texts from common words of each language.
WORDS = {"en": "the and with of that from this river house window people were", "de":
         "der und mit von dass aus dieser fluss haus fenster menschen waren", "fr":
         "le et avec de que depuis cette riviere maison fenetre gens etaient", "es":
         "el y con de que desde esta rio casa ventana gente estaban"}


def made_up(lang, rng, n=30):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_language_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    train = [(made_up(lang, rng), lang) for lang in WORDS for _ in range(40)] + [(None, "en"), ("12 34", "de"), ("x", None)]
    model = train_language_model(spark.createDataFrame(train, "text string, lang string"))
    assert set(model.languages) == {"germanic", "romance"}
    held = [(made_up(lang, rng), lang) for lang in WORDS for _ in range(20)]
    odd = [(None, "und"), ("", "und"), ("12 %% 3", "und"), (" ".join([WORDS["fr"]] * 20000), "fr")]
    docs = spark.createDataFrame(held + odd, "text string, score string")
    got = identify_language(docs.withColumnRenamed("score", "want"), model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got) and len(got) == len(held) + len(odd)


def test_language_without_labels(spark):
    docs = spark.createDataFrame([("a text", None), (None, None)], "text string, lang string")
    rows = identify_language(docs, train_language_model(docs)).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)] * 2


def test_quality_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    good = [made_up("en", rng, 80).capitalize() + "." for _ in range(150)]
    bad = [made_up("en", rng, 80).upper().replace(" ", "!! ") for _ in range(75)] + ["click " * 90] * 75
    rows = [(i, t, int(t in good)) for i, t in enumerate(rng.sample(good + bad, 300))]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q if i % 9 else None) for i, _, q in rows if i < 200], "doc_id long, quality int")
    stats = with_statistics(docs)
    model = train_quality_model(stats, labels)
    got = quality_scores(stats, model).collect()
    want = {i: q for i, _, q in rows if i >= 200}
    assert len(got) == 303 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == want[r.doc_id] for r in got if r.doc_id in want) >= 0.97 * len(want)
    kept = {r.doc_id for r in accepted(docs, model).collect()}
    assert kept == {r.doc_id for r in got if r.predicted}


def test_quality_without_labels_is_undecided(spark):
    stats = with_statistics(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    model = train_quality_model(stats, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality_scores(stats, model).collect()] == [0.5]


def test_isotonic_pools_violators():
    at, value = isotonic([0.0, 1.0, 2.0, 3.0], [0.1, 0.6, 0.4, 0.9], [1.0, 1.0, 1.0, 2.0])
    assert [round(v, 6) for v in value] == [0.1, 0.5, 0.9] and list(at) == [0.0, 1.5, 3.0]
