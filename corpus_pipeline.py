"""Prepare a document corpus for training a language model, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; `run`
writes it as Parquet and reads it back for the next stage, so a lost executor
or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestar.llm.decontamination import without_benchmark_items
from scorestar.llm.jobs import MIX_TARGETS, source_tree
from scorestar.llm.mixing import mix_sources
from scorestar.llm.quality import accepted, train_quality_model, with_statistics
from scorestar.llm.sharding import assign_shards
from scorestar.llm.simhash import without_near_copies
from scorestar.session import work_dir


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return accepted(docs, train_quality_model(with_statistics(docs), labels))


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs, shingle=4, distance=4)


def benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return without_benchmark_items(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def source_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mix kinds, languages and sources to their target weights: a document is repeated as often as the mix has it."""
    mixed = mix_sources(docs, source_tree(), MIX_TARGETS).where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give each document one of 24 shards, equal in bytes, tokens and rows."""
    return assign_shards(docs, 24)


STAGES = [
    ("quality", quality),
    ("near copies", near_copies),
    ("benchmark items", benchmark_items),
    ("source weights", source_weights),
    ("shards", shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of source_dir; returns the sharded corpus."""
    docs, base = spark.read.parquet(f"{source_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
