"""Quality checks find each planted defect and pass clean rows."""

from __future__ import annotations

import pytest

from scorestar import jobs
from scorestar.operators.quality import DataQualityError, QualitySuite, require_passed
from scorestar.plans import AssessmentModels
from scorestar.plans.warehouse import quality_suite
from tests.fixtures import STUDENTS, hand_extracts, result_rows


@pytest.fixture()
def dirty(spark):
    # Made-up defects: a repeated result id, a null score, out-of-range scores,
    # an unknown category, an unknown student and a grade out of range.
    rows = result_rows()
    rows.append(rows[0])
    base = list(rows[1])
    rows.append(tuple(["R9001", "P1", "SUBJ_R", "W2", "2024-2025", None, 50, "On Watch"] + base[8:]))
    rows.append(tuple(["R9002", "P1", "SUBJ_R", "W2", "2024-2025", -0.1, 50, "on watch"] + base[8:]))
    rows.append(tuple(["R9003", "P2", "SUBJ_R", "W2", "2024-2025", 1500.1, 50, "On Watch"] + base[8:]))
    rows.append(tuple(["R9004", "P2", "SUBJ_R", "W2", "2024-2025", 0.0, 50, "On Watch"] + base[8:]))
    rows.append(tuple(["R9005", "P3", "SUBJ_R", "W2", "2024-2025", 1500.0, 50, "On Watch"] + base[8:]))
    students = STUDENTS + [("P7", "fay", "roe", 9, "A", "F", False, False, False)]
    return quality_suite(AssessmentModels(hand_extracts(spark, rows, students)))


def _suite(dirty):
    return {(r.table_name, r.column_name, r.check_type): r.failures for r in dirty.suite().collect()}


def test_suite_has_all_38_checks(dirty):
    assert len(_suite(dirty)) == 38


def test_planted_defects_are_found(dirty):
    s = _suite(dirty)
    assert s[("assessment_results", "result_id", "unique")] == 1
    assert s[("fct_assessment_results", "result_id", "unique")] == 1
    assert s[("stg_assessments", "scaled_score", "not_null")] == 1
    assert s[("fct_assessment_results", "scaled_score", "accepted_range")] == 2
    assert s[("stg_assessments", "benchmark_category", "accepted_values")] == 1
    assert s[("stg_students", "grade_level", "accepted_values")] == 1
    assert s[("assessment_results", "student_id", "relationships")] == 2
    assert s[("fct_assessment_results", "student_id", "relationships")] == 2
    assert s[("fct_assessment_results", "school_id", "relationships")] == 0
    assert s[("dim_subject", "subject_id", "unique")] == 0


def test_orphans_are_listed_with_their_row_counts(spark, monkeypatch):
    # Made up: a student listed twice at an unknown school, one result without a
    # student, one of another year, and two results of unknown student P6.
    rows = result_rows()
    rows.append(("R9001", None, *rows[0][2:]))
    rows.append(("R9002", "P8", "SUBJ_R", "W1", "2023-2024", *rows[0][5:]))
    rows.append(("R9003", "P7", *rows[0][2:]))
    students = STUDENTS + 2 * [("P7", "fay", "roe", 4, "Z", "F", False, False, False)]
    monkeypatch.setattr(jobs, "_models", lambda *_: AssessmentModels(hand_extracts(spark, rows, students)))
    assert sorted(tuple(r) for r in jobs.dq_relationships(spark, "").collect()) == [
        ("assessment_results", "student_id", "P6", 2), ("assessment_results", "student_id", "P8", 1),
        ("fct_assessment_results", "school_id", "Z", 2), ("fct_assessment_results", "student_id", "P6", 2)]


def test_range_bounds_are_inclusive(dirty):
    rows = {(r.result_id, r.scaled_score) for r in dirty.accepted_range().collect()}
    assert rows == {("R9002", -0.1), ("R9003", 1500.1)}


def test_not_null_reports_zero_rows_too(dirty):
    rows = dirty.not_null().collect()
    assert len(rows) == 18
    assert {(r.table_name, r.column_name): r.null_rows for r in rows}[("students", "student_id")] == 0


def test_failures_stop_the_run_unless_warn(dirty):
    rows = dirty.suite().collect()
    with pytest.raises(DataQualityError):
        require_passed(rows)
    assert require_passed(rows, warn=True) is False


def test_clean_data_passes(spark):
    s = quality_suite(AssessmentModels(hand_extracts(spark))).suite().collect()
    failing = {(r.table_name, r.column_name, r.check_type) for r in s if not r.passed}
    # The only defect of the hand-built extract is the result of unknown student P6.
    assert failing == {("assessment_results", "student_id", "relationships"),
                       ("fct_assessment_results", "student_id", "relationships")}


def test_tables_checked_together_or_one_by_one_give_the_same_suite(dirty):
    alone = QualitySuite(dirty.tables, dirty.rules)
    assert sorted(alone.suite().collect()) == sorted(dirty.suite().collect())


def test_suite_reads_each_table_twice_at_most(spark, sf001):
    suite = jobs.dq_suite(spark, sf001)
    plan = suite._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [line for line in plan if "FileScan parquet" in line]
    for table, most in (("assessment_results", 2), ("students", 2), ("schools", 1)):
        assert 0 < sum(f"/{table}.parquet" in line for line in scans) <= most, table


def test_suite_job_fails_the_run_unless_warn(spark, sf001):
    assert jobs.dq_suite(spark, sf001).where("NOT passed").count() > 0
    with pytest.raises(DataQualityError):
        jobs.dq_suite(spark, sf001, warn=False)
