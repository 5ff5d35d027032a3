"""Columns that an operator doesn't use keep their values, whatever their names."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorestar.llm.language_id import identify_language, train_language_model
from scorestar.llm.mixing import mix_sources
from scorestar.llm.sharding import assign_shards, number_slots
from scorestar.llm.simhash import without_near_copies

NAMES = ["_cell", "_part", "_text", "_row", "_cut", "_id", "_rows", "_found", "_key", "_range", "doc", "leaf", "row",
         "found", "epochs", "cut", "a.b"]


def test_clashing_names(spark):
    texts = ["the cat sat on the mat and slept", "le chat dort sur le tapis rouge", None, "", "der Hund schläft im Garten"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string") \
        .select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in NAMES])
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") == 1, "fr").otherwise("en"))
    results = {
        "shards": number_slots(assign_shards(docs, 2).withColumn("slot", F.lit("old"))),
        "mix": mix_sources(docs, {"source": F.col("source")}),
        "copies": without_near_copies(docs),
        "languages": identify_language(docs, train_language_model(labelled)),
    }
    for name, result in results.items():
        assert len(set(result.columns)) == len(result.columns), name
        rows = result.collect()
        assert len(rows) == (4 if name == "copies" else 5), name
        assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES), name


def test_copies_neither_fill_the_language_sample_nor_hide_a_language(spark):
    # Made-up texts: a third of all rows is one English text, and French has little else than copies.
    words = {"en": "the house and that river with this tree", "fr": "la maison et cette rivière avec des arbres"}
    rows = [(f"{words[lang]} {i}", lang) for lang, n in (("en", 400), ("fr", 5)) for i in range(n)]
    rows += [(words["en"], "en")] * 600 + [(words["fr"], "fr")] * 600
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), sample=40)
    asked = spark.createDataFrame([("cette maison avec la rivière",), ("that tree with the house",)], "text string")
    assert [r.lang_pred for r in identify_language(asked, model).collect()] == ["fr", "en"]
