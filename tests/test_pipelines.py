"""Warehouse publish rules, exports, CSV intake and quarantine routing."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from scorestar import schemas
from scorestar.plans import AssessmentModels, quarantine, warehouse
from scorestar.sources import read_csv_extract, write_csv_tables
from scorestar.sources.drift import conform
from tests.fixtures import hand_extracts, result_rows, STUDENTS


def test_failed_checks_publish_nothing(spark, tmp_dir):
    m = AssessmentModels(hand_extracts(spark))
    out = warehouse.build_warehouse(m, tmp_dir, database="wh_fail").collect()
    assert len(out) == 8 and not any(r.published for r in out)
    assert not spark.catalog.databaseExists("wh_fail") or \
        not spark.catalog.tableExists("wh_fail.fct_assessment_results")


def test_clean_build_publishes_every_table(spark, tmp_dir):
    rows = [r for r in result_rows() if r[1] != "P6"]
    m = AssessmentModels(hand_extracts(spark, rows))
    out = {r.table_name: (r.n_rows, r.published)
           for r in warehouse.build_warehouse(m, tmp_dir, database="wh_ok").collect()}
    assert all(p for _, p in out.values())
    assert out["fct_assessment_results"][0] == 9
    assert spark.table("wh_ok.rpt_student_growth").count() == out["rpt_student_growth"][0]
    assert spark.table("wh_ok.dim_student").count() == 5
    assert spark.sql("SELECT count(*) FROM stg_students").first()[0] == 5


def test_warn_mode_publishes_despite_failures(spark, tmp_dir):
    m = AssessmentModels(hand_extracts(spark))
    out = warehouse.build_warehouse(m, tmp_dir, warn=True, database="wh_warn").collect()
    assert all(r.published for r in out)


def test_csv_round_trip_binds_by_name(spark, tmp_dir):
    students = spark.createDataFrame(STUDENTS, schemas.STUDENTS)
    reordered = students.select(*reversed(students.columns))
    path = write_csv_tables({"students": reordered}, tmp_dir)["students"]
    back = read_csv_extract(spark, path, schemas.STUDENTS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, students.collect()), key=str)


def test_drifting_headers_conform(spark):
    delivered = spark.createDataFrame(
        [("R1", "S1", 512.5, 44, "extra")],
        "`Result ID` string, StudentID string, `Scaled Score` double, Percentile int, Note string")
    with pytest.raises(ValueError, match="lacks subject_id"):
        conform(delivered, schemas.ASSESSMENT_RESULTS)
    conformed, unused = conform(delivered, schemas.ASSESSMENT_RESULTS, tuple(schemas.ASSESSMENT_RESULTS.fieldNames()))
    row = conformed.first()
    assert (row.result_id, row.student_id, row.scaled_score, row.percentile_rank) == ("R1", "S1", 512.5, 44)
    assert row.window_id is None and unused == ["Note"]
    assert conformed.columns == schemas.ASSESSMENT_RESULTS.fieldNames()


def test_quarantine_routes_every_row(spark, tmp_dir):
    x = hand_extracts(spark)
    classified = quarantine.classify_results(x.assessment_results, x.students, x.subjects,
                                             x.benchmark_windows)
    clean, held = quarantine.route_results(classified, tmp_dir)
    view = quarantine.routed_view(spark, clean, held)
    assert view.count() == x.assessment_results.count()
    bad = {r.result_id: r.reasons for r in view.where(~F.col("is_valid")).collect()}
    assert bad == {"R0010": ["unknown_student"], "R0011": ["unknown_student"]}
    counts = {r.reason: r.n for r in quarantine.reason_counts(spark.read.parquet(held)).collect()}
    assert counts == {"unknown_student": 2}


def test_quarantine_does_not_shuffle_the_results(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        x = hand_extracts(spark)
        classified = quarantine.classify_results(x.assessment_results, x.students, x.subjects, x.benchmark_windows)
        assert "Exchange hashpartitioning" not in classified._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)


def test_models_from_csv_extracts_match_parquet(spark, tmp_dir, sf001):
    from scorestar.sources import Extracts
    parquet = AssessmentModels.from_dir(spark, sf001)
    x = Extracts(spark, sf001)
    for name in ("students", "schools", "subjects", "benchmark_windows", "assessment_results"):
        df = getattr(x, name)
        # Deliveries may order their columns differently; reverse them on purpose.
        write_csv_tables({f"{name}.csv": df.select(*reversed(df.columns))}, tmp_dir)
    from_csv = AssessmentModels.from_dir(spark, tmp_dir, fmt="csv")
    a = sorted(map(tuple, from_csv.rpt_proficiency_trends.collect()), key=str)
    b = sorted(map(tuple, parquet.rpt_proficiency_trends.collect()), key=str)
    assert a == b
