"""Declared schemas of the five source extracts and the enrolment change feed.

Every field is nullable: the quality checks, not the reader, report missing
values.  Readers bind columns by name, never by position.
"""

from pyspark.sql import types as T

STUDENTS = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("grade_level", T.IntegerType()),
    T.StructField("school_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("ell_flag", T.BooleanType()),
    T.StructField("iep_flag", T.BooleanType()),
    T.StructField("frl_flag", T.BooleanType()),
])

SCHOOLS = T.StructType([
    T.StructField("school_id", T.StringType()),
    T.StructField("school_name", T.StringType()),
    T.StructField("district_id", T.StringType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("school_level", T.StringType()),
])

SUBJECTS = T.StructType([
    T.StructField("subject_id", T.StringType()),
    T.StructField("subject_name", T.StringType()),
])

BENCHMARK_WINDOWS = T.StructType([
    T.StructField("window_id", T.StringType()),
    T.StructField("window_label", T.StringType()),
    T.StructField("window_sort", T.IntegerType()),
    T.StructField("test_date", T.DateType()),
])

ASSESSMENT_RESULTS = T.StructType([
    T.StructField("result_id", T.StringType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("subject_id", T.StringType()),
    T.StructField("window_id", T.StringType()),
    T.StructField("school_year", T.StringType()),
    T.StructField("scaled_score", T.DoubleType()),
    T.StructField("percentile_rank", T.IntegerType()),
    T.StructField("benchmark_category", T.StringType()),
    T.StructField("school_id", T.StringType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("session_note", T.StringType()),
])

ENROLLMENT_CHANGES = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("effective_at", T.TimestampType()),
    T.StructField("school_id", T.StringType()),
    T.StructField("grade_level", T.IntegerType()),
    T.StructField("ell_flag", T.BooleanType()),
    T.StructField("iep_flag", T.BooleanType()),
    T.StructField("frl_flag", T.BooleanType()),
    T.StructField("change_reason", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

STUDENT_REGISTRY = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("state_number", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("grade_level", T.IntegerType()),
    T.StructField("school_id", T.StringType()),
    T.StructField("registered_on", T.DateType()),
])

SOURCES = {
    "students": STUDENTS,
    "schools": SCHOOLS,
    "subjects": SUBJECTS,
    "benchmark_windows": BENCHMARK_WINDOWS,
    "assessment_results": ASSESSMENT_RESULTS,
    "enrollment_changes": ENROLLMENT_CHANGES,
    "student_registry": STUDENT_REGISTRY,
}
