"""Row-level validation of the raw result extract, routing rows to clean or quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.config import CATEGORIES, DEFAULT_RULES, Rules
from scorestar.operators.joins import bounded_broadcast, spread_null_key
from scorestar.operators.lookups import lookup_values
from scorestar.schemas import ASSESSMENT_RESULTS
from scorestar.session import checkpoint_root

REASONS = ("unknown_student", "unknown_subject", "unknown_window", "wrong_year", "bad_score",
           "bad_percentile", "bad_category")


def classify_results(results: DataFrame, students: DataFrame, subjects: DataFrame,
                     windows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every raw result row with the list of rules it breaks, in a fixed order.

    The ids that the roster lacks are found first and stored: they are few as a
    rule, so the results meet them without being shuffled.  Subjects and
    windows are fixed lookups checked as literal lists.
    """
    checkpoint_root(results.sparkSession)
    unlisted = results.select("student_id").where(F.col("student_id").isNotNull()).distinct() \
        .join(students, "student_id", "left_anti").select(F.col("student_id").alias("_sid")).checkpoint()
    keyed = results.withColumn("_key", spread_null_key(F.col("student_id"), F.col("result_id"),
                                                       F.col("loaded_at")))
    flagged = keyed.join(bounded_broadcast(unlisted), F.col("_key") == F.col("_sid"), "left")
    score, pr, cat = F.col("scaled_score"), F.col("percentile_rank"), F.col("benchmark_category")
    tests = [
        F.col("student_id").isNull() | F.col("_sid").isNotNull(),
        ~F.array_contains(lookup_values(subjects, "subject_id"), F.col("subject_id")) | F.col("subject_id").isNull(),
        ~F.array_contains(lookup_values(windows, "window_id"), F.col("window_id")) | F.col("window_id").isNull(),
        (F.col("school_year") != F.lit(rules.school_year)) | F.col("school_year").isNull(),
        score.isNull() | (score < F.lit(rules.score_min)) | (score > F.lit(rules.score_max)),
        pr.isNull() | (pr < 1) | (pr > 99),
        cat.isNull() | ~cat.isin(*CATEGORIES),
    ]
    reasons = F.array_compact(F.array(*[F.when(t, F.lit(r)) for t, r in zip(tests, REASONS)]))
    return flagged.select(*[f.name for f in ASSESSMENT_RESULTS.fields],
                          reasons.alias("reasons")).withColumn("is_valid", F.size("reasons") == 0)


def route_results(classified: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid rows (raw columns) to `clean` and invalid rows with reasons to `quarantine`.

    The rows per reason are written to `reason_counts` beside them.
    """
    raw = [f.name for f in ASSESSMENT_RESULTS.fields]
    clean, quarantine = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")
    classified.where(F.col("is_valid")).select(*raw).write.mode("overwrite").parquet(clean)
    classified.where(~F.col("is_valid")).select(*raw, "reasons").write.mode("overwrite") \
        .parquet(quarantine)
    reason_counts(classified.sparkSession.read.parquet(quarantine)).write.mode("overwrite") \
        .parquet(os.path.join(out_dir, "reason_counts"))
    return clean, quarantine


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per broken rule (a row breaking two rules counts under both)."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"))


def routed_view(spark, clean: str, quarantine: str) -> DataFrame:
    """The classification as read back from the two written tables."""
    c = spark.read.parquet(clean).select(
        "result_id", "loaded_at", F.array().cast("array<string>").alias("reasons"),
        F.lit(True).alias("is_valid"))
    q = spark.read.parquet(quarantine).select("result_id", "loaded_at", "reasons",
                                              F.lit(False).alias("is_valid"))
    return c.unionByName(q)
