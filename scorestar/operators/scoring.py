"""Scoring rules applied to results: benchmark bands and norm-table percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.config import DEFAULT_RULES, Rules
from scorestar.functions import benchmark_band, norm_percentile
from scorestar.operators.joins import spread_null_key


def benchmark_bands(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each result's band from its percentile rank (the stored category is ignored)."""
    return results.select("result_id", "percentile_rank",
                          benchmark_band("percentile_rank", rules.band_cuts).alias("band"))


def norm_percentiles(results: DataFrame, students: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each result's score as a percentile against its grade and subject norms.

    The grade comes from the roster: one row per distinct grade listed for the
    student (a student listed with two grades gets two rows), or one row with
    a null grade when the student is not on the roster.
    """
    grades = students.select(F.col("student_id").alias("_sid"), "grade_level").distinct()
    keyed = results.withColumn("_key", spread_null_key(F.col("student_id"), F.col("result_id")))
    joined = keyed.join(grades, keyed["_key"] == grades["_sid"], "left")
    return joined.select(
        "result_id", "subject_id", "grade_level", "scaled_score",
        norm_percentile("scaled_score", "grade_level", "subject_id", rules).alias("norm_percentile"))


def norm_deviation(results: DataFrame, students: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean absolute gap between reported and norm-table percentiles per subject and grade.

    Each norm-percentile row is compared with the percentile reported on the
    same result row; rows where either is null are left out.
    """
    grades = students.select(F.col("student_id").alias("_sid"), "grade_level").distinct()
    keyed = results.withColumn("_key", spread_null_key(F.col("student_id"), F.col("result_id")))
    rows = keyed.join(grades, keyed["_key"] == grades["_sid"], "left").select(
        "subject_id", "grade_level", "percentile_rank",
        norm_percentile("scaled_score", "grade_level", "subject_id", rules).alias("_norm"))
    rows = rows.where(F.col("_norm").isNotNull() & F.col("percentile_rank").isNotNull())
    gap = F.abs(F.col("percentile_rank") - F.col("_norm"))
    agg = rows.groupBy("subject_id", "grade_level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(gap).alias("_gap"), F.count_if(gap > 10).alias("_over"))
    return agg.select("subject_id", "grade_level", "n",
                      (F.col("_gap") / F.col("n")).alias("mean_abs_dev"),
                      (F.col("_over") * F.lit(100.0) / F.col("n")).alias("pct_over_10"))
