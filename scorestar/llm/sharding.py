"""Shards balanced in bytes, tokens and rows at once, by vector bin packing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestar.llm.mixing import word_count
from scorestar.session import checkpoint_root

CELLS = 8192
PARTS_PER_SHARD = 64
ROWS_PER_SLOT_RANGE = 100_000
#: How much bytes, tokens and rows count in the placement: readers wait for bytes.
IMPORTANCE = np.array([4.0, 1.0, 1.0])


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each item (rows of bytes, tokens, rows), largest items first.

    Each goes where the dot product of its sizes with the residual capacity is highest.
    """
    capacity = np.maximum(sizes.sum(axis=0) / shards, 1e-9)
    items = sizes / capacity * np.sqrt(IMPORTANCE)
    left = np.tile(np.sqrt(IMPORTANCE), (shards, 1))
    chosen = np.zeros(len(items), dtype=int)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        chosen[i] = best = int(np.argmax(left @ items[i]))
        left[best] -= items[i]
    return chosen


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The documents with size (UTF-8 bytes of the text plus 8) and shard (0 to shards - 1).

    Equal texts form a group and share a shard.  A group too large for that
    (over 1/64 of a shard's bytes) is split by doc_id into parts that are placed
    one by one; all others are first gathered by a hash of the text into 8192
    cells.  So the packing step sees a bounded number of items, whatever the
    number of documents.  Null texts count as empty.  Columns named size or
    shard are replaced.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "shard")]
    text_hash, row_hash = F.xxhash64("text"), F.xxhash64(F.lit(3), "doc_id")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    rows = docs.select(text_hash.alias("_text"), F.pmod(row_hash, F.lit(1 << 20)).alias("_row"),
                       size.alias("size"), word_count().alias("tokens")).checkpoint()
    limit = (rows.agg(F.sum("size")).first()[0] or 0) / (shards * PARTS_PER_SHARD)
    # Groups above the limit: at most shards x 64 of them, as their bytes add up to the total at most.
    split = rows.groupBy("_text").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_n")) \
        .where((F.col("_bytes") > limit) & (F.col("_n") > 1)) \
        .select(F.col("_text").alias("_split"), F.ceil(F.col("_bytes") / F.lit(limit or 1.0)).alias("_parts")) \
        .checkpoint()

    def item(frame: DataFrame) -> DataFrame:
        part = F.when(F.col("_parts").isNotNull(), F.pmod("_row", "_parts")).otherwise(F.lit(-1))
        cell = F.when(F.col("_parts").isNull(), F.pmod("_text", F.lit(CELLS))).otherwise(F.col("_text"))
        return frame.join(F.broadcast(split), F.col("_text") == F.col("_split"), "left") \
            .withColumns({"_cell": cell, "_part": part}).drop("_split", "_parts")

    items = item(rows).groupBy("_cell", "_part").agg(
        F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).orderBy("_cell", "_part").collect()
    chosen = pack(np.array([r[2:] for r in items], dtype=float).reshape(-1, 3), shards)
    placed = spark.createDataFrame([(r[0], r[1], int(s)) for r, s in zip(items, chosen)],
                                   "_at long, _of long, shard int")
    marked = item(docs.select(F.struct("*").alias("doc"), size.alias("size"), text_hash.alias("_text"),
                              F.pmod(row_hash, F.lit(1 << 20)).alias("_row")))
    return marked.join(F.broadcast(placed), (F.col("_cell") == F.col("_at")) & (F.col("_part") == F.col("_of"))) \
        .select(*kept, "size", "shard")


def number_slots(sharded: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows with slot: their place in their shard, from 0 without gaps.

    Each shard is cut into ranges of about 100,000 rows by a hash of the key;
    places are counted within a range and start where the ranges before end.
    A column named slot is replaced.
    """
    checkpoint_root(sharded.sparkSession)
    kept = [F.col("doc")[c].alias(c) for c in sharded.columns if c != "slot"]
    rows = sharded.select(F.struct("*").alias("doc"), "shard", F.col(key).alias("_key")).checkpoint()
    ranges = rows.count() // ROWS_PER_SLOT_RANGE + 1
    rows = rows.withColumn("_range", F.pmod(F.xxhash64(F.lit(5), "_key"), F.lit(ranges)))
    starts = rows.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_n")) \
        .select(F.col("shard").alias("_shard"), F.col("_range").alias("_of"),
                F.coalesce(F.sum("_n").over(Window.partitionBy("shard").orderBy("_range")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_key")) - 1
    return rows.withColumn("_place", place) \
        .join(starts, (F.col("shard") == F.col("_shard")) & (F.col("_range") == F.col("_of"))) \
        .select(*kept, (F.col("_start") + F.col("_place")).cast("long").alias("slot"))
