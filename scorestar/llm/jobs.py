"""One job per operator: each reads its table from source_dir whole and returns the full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestar.llm.collocations import collocations
from scorestar.llm.decontamination import contaminated
from scorestar.llm.language_id import identify_language, train_language_model
from scorestar.llm.mixing import mix_sources
from scorestar.llm.personal_data import EXACT, find_personal_data, spans_text
from scorestar.llm.quality import quality_scores, train_quality_model, with_statistics
from scorestar.llm.repeated_text import remove_repeated
from scorestar.llm.sharding import assign_shards, number_slots
from scorestar.llm.simhash import simhash_groups
from scorestar.llm.url_filter import judge_urls, labelled_urls, train_url_model
from scorestar.llm.vector_dedup import vector_groups

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}

#: Shares of the mix: tables of all text, English of all prose.  Other branches share the rest by size.
MIX_TARGETS = {("tables",): 0.05, ("prose", "en"): 0.55}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of a row, from the checksum of its key."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near copies among all documents: 4-word shingles, at most 4 differing bits."""
    return simhash_groups(_table(spark, source_dir, "documents"), shingle=4, distance=4)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from training."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", _fold("doc_id", 3) == 1)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out from training."""
    stats = with_statistics(_table(spark, source_dir, "documents"))
    labels = _table(spark, source_dir, "labels").where(_fold("doc_id", 5) != 0)
    scored = quality_scores(stats, train_quality_model(stats, labels))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    judged = judge_urls(_table(spark, source_dir, "pages"), URL_RULES, train_url_model(labelled_urls()))
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked")


def source_tree() -> dict[str, Column]:
    """The levels by which documents are mixed: kind of content, language, source."""
    table = F.coalesce(F.contains("text", F.lit(" | ")), F.lit(False))
    return {"domain": F.when(table, "tables").otherwise("prose"), "lang": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document enters a mix as large as the corpus, by the weights of MIX_TARGETS."""
    mixed = mix_sources(_table(spark, source_dir, "documents"), source_tree(), MIX_TARGETS)
    return mixed.select("doc_id", "lang", "source", "copies")


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes."""
    docs = _table(spark, source_dir, "documents")
    checked = assign_shards(docs, 24).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard")
    return number_slots(checked).withColumn("grown_shard", F.lit(None).cast("int"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    found = find_personal_data(_table(spark, source_dir, "documents"))
    kinds = F.transform("exact", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in EXACT]
    return found.select("doc_id", *counts, F.sha2(spans_text("exact"), 256).alias("base_sha256"),
                        spans_text("spans").alias("spans"))


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all vectors with a cosine of 0.9 or more."""
    return vector_groups(_table(spark, source_dir, "embeddings"), least=0.9)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items' ids and the best score."""
    found = contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.col("hits.item_id").alias("item_ids"), F.array_max("hits.score").alias("score"))


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from every document what repeats for 200 bytes or more anywhere in the corpus."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated(docs, digest=True).drop("text")


def common_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most often for how common they are."""
    return collocations(_table(spark, source_dir, "documents"), least=10, subsumed=50, top=2000)
