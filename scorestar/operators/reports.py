"""The three published reports: proficiency trends, student growth, at-risk roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.config import AT_RISK_CATEGORIES, FALL, SPRING, DEFAULT_RULES, Rules
from scorestar.functions import (
    exact_units, round_ratio, round_difference, growth_flag, priority_score,
)

TREND_KEYS = ["district_name", "school_id", "school_name", "grade_label", "subject_id",
              "window_label", "window_sort"]


def proficiency_measures(rules: Rules = DEFAULT_RULES):
    """Aggregates behind the count / mean / rate measures, all exact integers.

    Sums are kept in whole score units so that partial aggregates merged in
    any order give the same total.
    """
    scale = rules.score_scale
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(exact_units("scaled_score", scale)).alias("_score_units"),
        F.count("scaled_score").alias("_n_score"),
        F.sum(F.col("percentile_rank").cast("long")).alias("_pr_sum"),
        F.count("percentile_rank").alias("_n_pr"),
        F.count_if(F.col("is_proficient")).alias("_n_prof"),
        F.count_if(F.col("is_at_risk")).alias("_n_risk"),
    ]


def rpt_proficiency_trends(detail: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count, mean score, mean percentile, % proficient and % at risk per cell.

    Cells are district, school, grade, subject and window; null keys form
    their own cells.  One hash aggregation with map-side partial aggregation,
    so a school holding a large share of results is combined before the shuffle.
    """
    mode, scale = rules.rounding, rules.score_scale
    agg = detail.groupBy(*TREND_KEYS).agg(*proficiency_measures(rules))
    return agg.select(
        *TREND_KEYS,
        F.col("_n").alias("n_assessments"),
        round_ratio("_score_units", F.col("_n_score") * scale, 1, mode).alias("avg_scaled_score"),
        round_ratio("_pr_sum", "_n_pr", 1, mode).alias("avg_percentile"),
        round_ratio(F.col("_n_prof") * 100, "_n", 1, mode).alias("pct_proficient"),
        round_ratio(F.col("_n_risk") * 100, "_n", 1, mode).alias("pct_at_risk"),
    )


def _join_results(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on student_id and subject_id, dealt out by student alone.

    The subject is compared as a range: as a second join key it would make
    Spark shuffle rows again that the roster join has just dealt out by student.
    """
    other = right.withColumnsRenamed({"student_id": "_student", "subject_id": "_subject"})
    same = (F.col("student_id") == F.col("_student")) & F.col("subject_id").between(F.col("_subject"), F.col("_subject"))
    return left.join(other, same, how).drop("_student", "_subject")


def _window_rows(fct: DataFrame, window_id: str, prefix: str) -> DataFrame:
    return fct.where((F.col("window_id") == F.lit(window_id)) & F.col("student_id").isNotNull()) \
        .select("student_id", "subject_id",
                F.col("scaled_score").alias(f"{prefix}_score"),
                F.col("percentile_rank").alias(f"{prefix}_pr"),
                F.col("benchmark_category").alias(f"{prefix}_band"))


def rpt_student_growth(fct: DataFrame, dim_student: DataFrame, dim_school: DataFrame,
                       rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fall-to-Spring growth per student and subject, with its growth class.

    Every Fall fact row pairs with every Spring fact row of the same student
    and subject (so retests and repeated roster rows multiply, as the star
    join defines), then takes the student's names and school.  Growth is
    classed on the rounded value by default, so the class agrees with the
    number shown; Rules(growth_input="raw") classes the raw difference.
    keep names further columns to carry from the roster row used, such as
    school_id or the support flags.
    """
    fall = _window_rows(fct, FALL, "fall")
    spring = _window_rows(fct, SPRING, "spring")
    student = dim_student.select("student_id", "student_name", "grade_label", "school_id",
                                 *[c for c in keep if c != "school_id"])
    school = dim_school.select("school_id", "district_name", "school_name")
    pairs = (_join_results(fall, spring, "inner")
             .join(student, "student_id", "inner")
             .join(school, "school_id", "inner"))
    growth = round_difference("spring_score", "fall_score", 1, rules.rounding)
    raw = F.col("spring_score") - F.col("fall_score")
    flag_input = F.col("scaled_growth") if rules.growth_input == "rounded" else raw
    return (pairs
            .withColumn("scaled_growth", growth)
            .select("student_id", "student_name", "grade_label", "district_name", "school_name",
                    "subject_id", "fall_score", "spring_score", "scaled_growth",
                    (F.col("spring_pr") - F.col("fall_pr")).cast("int").alias("percentile_change"),
                    "fall_band", "spring_band",
                    growth_flag(flag_input, rules.growth_cuts).alias("growth_flag"), *keep))


def rpt_at_risk_cohorts(fct: DataFrame, growth: DataFrame, dim_student: DataFrame,
                        dim_school: DataFrame, rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Spring results in an intervention band, with growth and a priority score.

    Priority = (cap - min(percentile, cap)) + points for negative growth +
    points for any support need; a missing Fall result leaves growth null.
    keep names further columns to carry from the roster row used, such as school_id.
    """
    spring = fct.where((F.col("window_id") == F.lit(SPRING))
                       & F.col("benchmark_category").isin(*AT_RISK_CATEGORIES)) \
        .select("student_id", "subject_id", F.col("scaled_score").alias("spring_score"),
                F.col("percentile_rank").alias("spring_pr"), "benchmark_category")
    student = dim_student.select("student_id", "student_name", "grade_label", "school_id",
                                 "is_ell", "has_iep", "is_frl", "has_support_need",
                                 *[c for c in keep if c != "school_id"])
    school = dim_school.select("school_id", "district_name", "school_name")
    g = growth.select("student_id", "subject_id", "scaled_growth", "growth_flag")
    rows = _join_results(spring.join(student, "student_id", "inner").join(school, "school_id", "inner"), g, "left")
    return rows.select(
        "student_id", "student_name", "grade_label", "district_name", "school_name",
        "subject_id", "spring_score", "spring_pr", "benchmark_category", "scaled_growth",
        "growth_flag", "is_ell", "has_iep", "is_frl",
        priority_score("spring_pr", "scaled_growth", "has_support_need", rules).alias("priority_score"), *keep)
