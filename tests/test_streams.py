"""Streaming jobs: results equal the batch definitions, also across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from scorestar.plans import incremental
from scorestar.sources import Extracts
from tests.helpers import assert_same_rows, spark_rows


def _split(spark, df, column, out_dir, parts=3):
    """Write df as `parts` files ordered by column (a delivery folder)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(column)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(out_dir, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, folder, upto):
    """Expose the first `upto` parts in the folder a stream reads."""
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_incremental_merge_restarts(spark, sf001, tmp_dir):
    x = Extracts(spark, sf001)
    state = os.path.join(tmp_dir, "state")
    days = sorted(r[0] for r in x.assessment_results.select(incremental.load_day()).distinct().collect())
    first = incremental.merge_batches(x.assessment_results, x.students, x.benchmark_windows, state,
                                      until_day=days[len(days) // 3])
    assert incremental.compact_fact(spark, state).endswith(f"through={incremental.last_merged(spark, state)}")
    rest = incremental.merge_batches(x.assessment_results, x.students, x.benchmark_windows, state)
    again = incremental.merge_batches(x.assessment_results, x.students, x.benchmark_windows, state)
    assert first and rest and not again and first[-1] < rest[0]
    merged = incremental.current_fact(spark, state)
    one_shot = incremental.enrich(x.assessment_results, x.students, x.benchmark_windows)
    assert_same_rows(spark_rows(merged), spark_rows(one_shot), "merge")
    assert merged.select("result_id").distinct().count() == merged.count()
