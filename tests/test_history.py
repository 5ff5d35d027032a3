"""Enrolment history: versions, as-of reads, transfers, networks and roster de-duplication."""

from __future__ import annotations

import os

from scorestar import jobs, schemas
from scorestar.operators import linkage
from scorestar.plans import incremental
from scorestar.sources import Extracts
from tests.fixtures import ts
from tests.helpers import assert_same_rows, spark_rows


def _changes(spark, rows):
    return spark.createDataFrame(rows, schemas.ENROLLMENT_CHANGES)


def _feed(spark):
    return _changes(spark, [
        # student, effective, school, grade, ell, iep, frl, reason, recorded
        ("S1", ts("2024-08-20"), "A", 3, False, False, True, "enroll", ts("2024-08-20", 10)),
        ("S1", ts("2024-08-20"), "A", 3, False, False, True, "enroll", ts("2024-08-20", 10)),
        ("S1", ts("2024-10-01"), "A", 3, False, False, True, "flag_update", ts("2024-10-01", 11)),
        ("S1", ts("2024-11-15"), "B", 3, False, False, True, "transfer", ts("2025-01-20")),
        ("S1", ts("2024-11-15"), "C", 3, False, False, True, "transfer", ts("2024-11-15", 12)),
        ("S1", ts("2025-02-01"), None, 3, False, False, True, "withdraw", ts("2025-02-01", 12)),
        ("S2", ts("2024-08-21"), "C", 5, True, None, False, "enroll", ts("2024-08-21", 10)),
        ("S2", ts("2024-12-01"), "D", 5, True, None, False, "transfer", ts("2024-12-02")),
        ("S3", ts("2024-08-21"), "E", 2, False, False, False, "enroll", ts("2024-08-21", 10)),
        ("S3", ts("2024-09-01"), "F", 2, False, False, False, "transfer", ts("2024-09-01", 10)),
    ])


def test_record_linkage_groups_spelling_variants(spark):
    # Made-up roster rows: one child listed under two ids with accent and case variants.
    roster = spark.createDataFrame([
        ("S1", "Zoë", "O'Neil", 3, "A", "F", False, False, False),
        ("S2", "ZOE", "oneil", 3, "A", "F", False, False, False),
        ("S3", "Zoe", "Oneil", 4, "A", "F", False, False, False),
        ("S4", "Zoe", "Oneil", 3, "B", "F", False, False, False),
    ], schemas.STUDENTS)
    got = {r.student_id: (r.cluster_id, r.cluster_size)
           for r in linkage.student_record_linkage(roster, _changes(spark, [])).collect()}
    assert got == {"S1": ("S1", 2), "S2": ("S1", 2)}


def test_a_second_run_extends_the_stored_history(spark, sf001, tmp_dir):
    changes = Extracts(spark, sf001).enrollment_changes
    early = changes.where("recorded_at < timestamp'2024-11-15T00:00:00Z'")
    assert 0 < incremental.keep_history(early, tmp_dir).count() < incremental.keep_history(changes, tmp_dir).count()
    assert_same_rows(spark_rows(incremental.keep_history(changes, tmp_dir)), spark_rows(jobs.student_history_scd2(spark, sf001)))
    assert len([d for d in os.listdir(tmp_dir) if d.startswith("recorded_through")]) == 2


def test_jobs_take_another_school_year(spark, sf001):
    years = {r[0] for r in jobs.stg_assessments(spark, sf001, school_year="2023-2024").select("school_year").distinct().collect()}
    assert years == {"2023-2024"}
    assert jobs.dash_meta(spark, sf001, school_year="2023-2024").first()["school_year"] == "2023-2024"
