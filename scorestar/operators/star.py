"""Star schema: student, school, subject and window dimensions and the result fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.config import AT_ABOVE, AT_RISK_CATEGORIES
from scorestar.functions import grade_label, support_need
from scorestar.operators.joins import spread_null_key

FACT_COLUMNS = [
    "result_id", "student_id", "school_id", "subject_id", "window_id", "window_sort",
    "school_year", "scaled_score", "percentile_rank", "benchmark_category",
    "is_proficient", "is_at_risk",
]


def dim_student(stg_students: DataFrame) -> DataFrame:
    """Staged roster plus full name, grade label and any-support-need flag."""
    return stg_students.select(
        "student_id", "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("student_name"),
        "grade_level",
        grade_label("grade_level").alias("grade_label"),
        "school_id", "gender", "is_ell", "has_iep", "is_frl",
        support_need("is_ell", "has_iep", "is_frl").alias("has_support_need"),
    )


def dim_school(stg_schools: DataFrame) -> DataFrame:
    """School dimension with its district attributes."""
    return stg_schools.select("school_id", "school_name", "district_id", "district_name", "school_level")


def dim_subject(stg_assessments: DataFrame) -> DataFrame:
    """Subjects actually seen in the staged results (an unknown one with a null name)."""
    return stg_assessments.select("subject_id", "subject_name").distinct()


def dim_window(stg_assessments: DataFrame) -> DataFrame:
    """Testing windows seen in the staged results, with their school year."""
    return stg_assessments.select(
        "window_id", "window_label", "window_sort", "test_date", "school_year").distinct()


def proficiency_flags(category_col: str = "benchmark_category"):
    """is_proficient and is_at_risk from the stored category, compared exactly."""
    c = F.col(category_col)
    return [
        (c == F.lit(AT_ABOVE)).alias("is_proficient"),
        c.isin(*AT_RISK_CATEGORIES).alias("is_at_risk"),
    ]


def fct_assessment_results(stg_assessments: DataFrame, dim_student: DataFrame,
                           spread_nulls: bool = True) -> DataFrame:
    """One row per staged result and matching roster row; orphans kept once.

    The school is the student's roster school.  A student listed twice in the
    roster doubles its results, as a plain left join does.  Results without a
    student id are spread over the shuffle instead of piling onto one task;
    spread_nulls=False suits results that all have one.
    """
    roster = dim_student.select(F.col("student_id").alias("_roster_id"),
                                F.col("school_id").alias("_roster_school"))
    key, keyed = "student_id", stg_assessments
    if spread_nulls:
        key = "_key"
        keyed = keyed.withColumn(key, spread_null_key(F.col("student_id"), F.col("result_id"), F.col("subject_id")))
    return _fact_rows(keyed.join(roster, keyed[key] == roster["_roster_id"], "left"))


def results_without_student(stg_assessments: DataFrame) -> DataFrame:
    """The fact's rows for staged results that lack a student id: no roster row matches them."""
    return _fact_rows(stg_assessments.where(F.col("student_id").isNull())
                      .withColumn("_roster_school", F.lit(None).cast("string")))


def _fact_rows(joined: DataFrame) -> DataFrame:
    return joined.select(
        "result_id", "student_id", F.col("_roster_school").alias("school_id"),
        "subject_id", "window_id", "window_sort", "school_year", "scaled_score",
        "percentile_rank", "benchmark_category", *proficiency_flags(),
    )


def assessment_detail(fct: DataFrame, dim_school: DataFrame, dim_student: DataFrame,
                      dim_window: DataFrame, window_how: str = "inner") -> DataFrame:
    """The fact widened with school, student and window attributes (inner joins).

    window_how="left" suits a window frame known to hold every window_id of
    the fact exactly once (such as the window lookup for one school year).
    """
    school = dim_school.select("school_id", "school_name", "district_id", "district_name",
                               "school_level")
    student = dim_student.select("student_id", "grade_label", "student_name", "has_support_need",
                                 "is_ell", "has_iep", "is_frl")
    window = dim_window.select("window_id", "window_label")
    return (fct.join(school, "school_id", "inner")
            .join(student, "student_id", "inner")
            .join(window, "window_id", window_how)
            .select(*FACT_COLUMNS, "school_name", "district_id", "district_name", "school_level",
                    "grade_label", "student_name", "has_support_need", "is_ell", "has_iep",
                    "is_frl", "window_label"))
