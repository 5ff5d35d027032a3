"""Staging models: rename, normalise case and attach labels, row for row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestar.config import DEFAULT_RULES, Rules


def name_case(name: str) -> Column:
    """Each word with its first letter in upper case and the others in lower case, letter by letter.

    Whole-word case rules would lengthen a name ('ß' to 'Ss') or pick another
    letter by its place (a final 'Σ'), so names outside ASCII are mapped
    letter by letter; a letter without a single upper-case one stays.
    """
    def word(w: Column) -> Column:
        first, upper = F.substring(w, 1, 1), F.upper(F.substring(w, 1, 1))
        rest = F.lower(F.translate(F.substr(w, F.lit(2)), "Σİ", "σi"))
        return F.concat(F.when(F.length(upper) == 1, upper).otherwise(first), rest)
    by_letter = F.array_join(F.transform(F.split(name, " "), word), " ")
    return F.when(F.col(name).rlike(r"[^\x00-\x7F]"), by_letter).otherwise(F.initcap(name))


def stg_students(students: DataFrame) -> DataFrame:
    """Student roster with names in word-initial capitals and gender upper-cased.

    One row per roster row, repeats kept.  Words are split on spaces only, so
    apostrophes, hyphens, blanks and combining marks stay where they are
    (' zoë-ann ' becomes ' Zoë-ann ').  The flags get their analytic names.
    """
    return students.select(
        "student_id",
        name_case("first_name").alias("first_name"),
        name_case("last_name").alias("last_name"),
        F.col("grade_level").cast("int").alias("grade_level"),
        "school_id",
        F.upper("gender").alias("gender"),
        F.col("ell_flag").cast("boolean").alias("is_ell"),
        F.col("iep_flag").cast("boolean").alias("has_iep"),
        F.col("frl_flag").cast("boolean").alias("is_frl"),
    )


def stg_schools(schools: DataFrame) -> DataFrame:
    """School master as delivered: five columns, no trimming or case change."""
    return schools.select("school_id", "school_name", "district_id", "district_name", "school_level")


def stg_assessments(results: DataFrame, windows: DataFrame, subjects: DataFrame,
                    rules: Rules = DEFAULT_RULES, every_year: bool = False) -> DataFrame:
    """Results of one school year, or of every year, with window and subject labels attached.

    Results whose window or subject is unknown are kept with null labels.
    Both lookups are fixed and tiny; the caller passes them pre-marked for
    broadcast so the results never shuffle here.
    """
    res = results if every_year else results.where(F.col("school_year") == F.lit(rules.school_year))
    win = windows.select("window_id", "window_label", "window_sort", "test_date")
    sub = subjects.select("subject_id", "subject_name")
    joined = res.join(win, "window_id", "left").join(sub, "subject_id", "left")
    return joined.select(
        "result_id", "student_id", "subject_id", "subject_name", "window_id",
        "window_label", F.col("window_sort").cast("int").alias("window_sort"),
        F.col("test_date").cast("date").alias("test_date"), "school_year",
        F.col("scaled_score").cast("double").alias("scaled_score"),
        F.col("percentile_rank").cast("int").alias("percentile_rank"),
        "benchmark_category",
    )
