"""Result versions in the vendor extract: current versions, corrections, retests, lags.

The extract repeats rows and re-delivers a result_id with a later loaded_at
when the vendor rescored it.  Reducing to the current version is a
`max(struct(loaded_at, ...))` aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorestar.config import DEFAULT_RULES, Rules, FALL, WINTER, SPRING
from scorestar.functions import benchmark_band, round_difference
from scorestar.operators.joins import parts_for, spread_null_key
from scorestar.schemas import ASSESSMENT_RESULTS

RESULT_COLUMNS = [f.name for f in ASSESSMENT_RESULTS.fields]
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def latest_versions(results: DataFrame, key: str = "result_id", order: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest `order` value, all columns unchanged.

    The aggregation sorts whole rows.  As a key has few versions, combining
    them before the shuffle saves next to nothing but sorts all that a task
    reads; so the rows are dealt out by key first, and sorted in small parts.
    The number of parts follows the number of rows, which are counted first.
    """
    rest = [c for c in results.columns if c not in (key, order)]
    latest = results.repartition(parts_for(results), key).groupBy(key).agg(F.max(F.struct(order, *rest)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in [order] + rest]) \
        .select(*results.columns)


def latest_result_versions(results: DataFrame) -> DataFrame:
    """The current version of every result: greatest loaded_at per result_id."""
    return latest_versions(results.select(*RESULT_COLUMNS))


def _year_students(latest: DataFrame, school_year: str) -> DataFrame:
    return latest.where((F.col("school_year") == F.lit(school_year)) & F.col("student_id").isNotNull())


def retest_summary(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Students tested more than once in a subject and window: first and last attempt."""
    attempt = F.struct("completed_at", "result_id", "scaled_score")
    agg = _year_students(latest, rules.school_year).groupBy("student_id", "subject_id", "window_id") \
        .agg(F.count(F.lit(1)).alias("n_attempts"), F.min(attempt).alias("_first"),
             F.max(attempt).alias("_last"))
    return agg.where(F.col("n_attempts") >= 2).select(
        "student_id", "subject_id", "window_id", "n_attempts",
        F.col("_first.scaled_score").alias("first_score"),
        F.col("_last.scaled_score").alias("last_score"),
        round_difference("_last.scaled_score", "_first.scaled_score", 1, rules.rounding)
        .alias("score_change"))


def score_pivot_wide(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per student and subject with the last-attempt score of each window side by side."""
    def last_in(window_id: str) -> Column:
        attempt = F.struct("completed_at", "result_id", "scaled_score")
        return F.max(F.when(F.col("window_id") == F.lit(window_id), attempt))
    agg = _year_students(latest, rules.school_year).groupBy("student_id", "subject_id").agg(
        last_in(FALL).alias("_w1"), last_in(WINTER).alias("_w2"), last_in(SPRING).alias("_w3"))
    return agg.select("student_id", "subject_id", F.col("_w1.scaled_score").alias("w1_score"),
                      F.col("_w2.scaled_score").alias("w2_score"),
                      F.col("_w3.scaled_score").alias("w3_score"))


def _micros_between(later: str, earlier: str) -> Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def load_lag_report(results: DataFrame) -> DataFrame:
    """Results per window and delivery-delay bucket (whole days, exact repeats once)."""
    rows = results.select("result_id", "loaded_at", "completed_at", "window_id").distinct()
    lag_days = F.floor(_micros_between("loaded_at", "completed_at") / F.lit(MICROS_PER_DAY))
    bucket = (F.when(lag_days <= 1, F.lit("0-1")).when(lag_days <= 7, F.lit("2-7"))
              .when(lag_days <= 30, F.lit("8-30")).otherwise(F.lit("31+")))
    return rows.groupBy("window_id", bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("n"))


def testing_incident_report(latest: DataFrame) -> DataFrame:
    """Proctor remarks with their number of results and schools, and how many tests were taken again.

    Remarks that differ only in case or white space are one; blank ones are
    left out.  A test counts as taken again if the same student has a later
    attempt in the same subject, window and year, whatever its remark.
    """
    remark = F.lower(F.trim(F.regexp_replace("session_note", r"(?U)\s+", " ")))
    attempts = Window.partitionBy(spread_null_key(F.col("student_id"), F.col("result_id")),
                                  "subject_id", "window_id", "school_year")
    again = F.col("student_id").isNotNull() & (F.max("completed_at").over(attempts) > F.col("completed_at"))
    noted = latest.select("school_id", remark.alias("remark"), again.alias("_again")).where("remark <> ''")
    # Counting by school first keeps a remark that most results share out of one task.
    by_school = noted.groupBy("remark", "school_id").agg(F.count(F.lit(1)).alias("_n"),
                                                         F.count_if("_again").alias("_retaken"))
    return by_school.groupBy("remark").agg(F.sum("_n").alias("n_results"), F.count("school_id").alias("n_schools"),
                                           F.sum("_retaken").alias("n_retaken"))


def band_mismatch(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Result rows whose stored category disagrees with the band of their percentile.

    Format-only differences (case, surrounding blanks) are not mismatches.
    """
    rows = results.where(F.col("percentile_rank").isNotNull() & F.col("benchmark_category").isNotNull()) \
        .select("result_id", "loaded_at", "percentile_rank", "benchmark_category").distinct()
    expected = benchmark_band("percentile_rank", rules.band_cuts)
    return rows.withColumn("expected_category", expected).where(
        F.lower(F.trim(F.col("benchmark_category"))) != F.lower(F.col("expected_category")))


def correction_audit(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every result delivered in more than one version, with first and current score."""
    version = F.struct("loaded_at", "scaled_score", "benchmark_category")
    agg = results.groupBy("result_id").agg(
        F.count_distinct("loaded_at").alias("n_versions"), F.min(version).alias("_first"),
        F.max(version).alias("_current"))
    first_cat, cur_cat = F.col("_first.benchmark_category"), F.col("_current.benchmark_category")
    return agg.where(F.col("n_versions") >= 2).select(
        "result_id", "n_versions",
        F.col("_first.scaled_score").alias("first_score"),
        F.col("_current.scaled_score").alias("current_score"),
        round_difference("_current.scaled_score", "_first.scaled_score", 1, rules.rounding)
        .alias("score_change"),
        first_cat.alias("first_category"), cur_cat.alias("current_category"),
        (first_cat != cur_cat).alias("category_changed"))


def data_freshness(results: DataFrame, days: int = 7) -> DataFrame:
    """Latest delivery and test per tested school, and deliveries in the last `days` days.

    The extract's latest loaded_at is a scalar subquery: Spark computes it
    once and hands the value to every task.
    """
    newest = results.select(F.max(F.unix_micros("loaded_at"))).scalar()
    recent = F.unix_micros(F.col("loaded_at")) > newest - F.lit(days * MICROS_PER_DAY)
    return results.groupBy("school_id").agg(
        F.max("loaded_at").alias("last_loaded_at"), F.max("completed_at").alias("last_completed_at"),
        F.count_if(recent).alias("n_last_7_days"))


def stratified_audit_sample(latest: DataFrame, m: int = 20, seed: int = 42,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """min(m, p) distinct results drawn uniformly without replacement from each school.

    Every result gets a pseudo-random sort key from a seeded hash of its id,
    and each school keeps its m smallest keys.  The hash makes the draw
    repeatable when a lost task is recomputed, and the row-number filter lets
    every task keep only m rows per school before the shuffle, so a school
    holding a large share of results costs m rows per task.
    """
    population = latest.where((F.col("school_year") == F.lit(rules.school_year))
                              & F.col("school_id").isNotNull())
    key = F.xxhash64(F.lit(seed), F.col("result_id"))
    w = Window.partitionBy("school_id").orderBy(key, F.col("result_id"))
    return population.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= m) \
        .select("school_id", "result_id")
