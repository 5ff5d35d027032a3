"""Plan properties that matter at scale, checked on the physical plans of the jobs.

No job evaluates Python per row, pairs every row with every other, or runs a
window over the whole table in one partition; filters and column pruning
reach the Parquet scan.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from scorestar import jobs
from scorestar.operators import reports
from scorestar.operators.versions import latest_versions
from scorestar.plans.models import AssessmentModels, REPORTS
from tests.fixtures import hand_extracts, result_rows
from tests.helpers import assert_same_rows

# Jobs that write several reports over the same results.
WRITING_JOBS = ["refresh_and_export", "multi_year_reports", "csv_sink", "json_sink", "table_sink", "warehouse_build"]

PLANNED_JOBS = [
    "stg_students", "stg_assessments", "dim_student", "dim_subject", "dim_window",
    "fct_assessment_results", "assessment_detail", "rpt_proficiency_trends", "rpt_student_growth",
    "rpt_at_risk_cohorts", "dash_meta", "dash_kpis", "dash_trends", "dash_benchmark_mix",
    "dash_drill", "dash_growth_flags", "dash_at_risk_top", "dash_payload", "drill_rollup",
    "benchmark_band", "norm_percentile", "dq_unique", "dq_not_null", "dq_accepted_values",
    "dq_accepted_range", "dq_relationships", "dq_suite", "table_row_counts",
    "small_cell_suppression", "subgroup_gaps", "subgroup_growth_gaps", "band_transitions", "winter_checkpoint_growth",
    "school_rankings_in_district", "top_growth_per_school", "missing_windows", "persistent_risk",
    "proficiency_cube", "score_histogram", "cross_subject_correlation", "at_risk_per_school_topk",
    "conditional_growth_percentile", "district_kpis", "school_proficiency_change",
    "approx_distinct_students", "approx_score_quantiles", "school_anomalies",
    "window_participation_rates", "growth_by_grade", "school_growth_vs_norm",
    "roster_result_reconciliation", "school_median_growth_percentile", "latest_result_versions", "retest_summary",
    "score_pivot_wide", "load_lag_report", "band_mismatch", "correction_audit", "data_freshness",
    "stratified_audit_sample", "norm_deviation", "results_as_of_enrollment", "mobility_summary",
    "dedupe_enrollments",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_plan_is_scale_safe(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} runs Python per row: {node}"
    assert "CartesianProduct" not in plan, f"{name} pairs all rows"
    assert "BroadcastNestedLoopJoin" not in plan, f"{name} uses a nested-loop join"
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), f"{name} has an unpartitioned window"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.rpt_at_risk_cohorts(spark, sf001))
    results_scans = [line for line in plan.splitlines()
                     if "FileScan parquet" in line and "assessment_results" in line]
    assert results_scans
    for line in results_scans:
        pushed = line[line.index("PushedFilters"):]
        assert "EqualTo(school_year,2024-2025)" in pushed and "EqualTo(window_id," in pushed
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "session_note" in line]
    assert not scan, "the unused session_note column is read"


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.stratified_audit_sample(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stored_fact_is_pruned_by_window(spark, sf001, tmp_dir):
    from scorestar.plans import AssessmentModels
    m = AssessmentModels.from_dir(spark, sf001)
    m.materialize(["dim_student", "dim_school", "fct_assessment_results"], tmp_dir)
    plan = _plan(m.rpt_at_risk_cohorts)
    fact_scans = [line for line in plan.splitlines()
                  if "FileScan parquet" in line and "fct_assessment_results" in line]
    assert fact_scans and all("PartitionFilters: [isnotnull(window_id" in line
                              and "(window_id" in line.split("PartitionFilters")[1] for line in fact_scans)


def test_broadcast_only_after_the_size_check(spark):
    from scorestar.operators.joins import bounded_broadcast, bounded_broadcasts
    small = spark.range(3)
    assert bounded_broadcast(small, max_rows=2) is small
    marked = bounded_broadcast(small, max_rows=3)
    assert marked is not small and "broadcast" in marked._jdf.queryExecution().analyzed().toString().lower()
    both = bounded_broadcasts({"a": small, "b": spark.range(10)}, max_rows=5)
    assert both["b"] is not small and both["a"] is not small
    assert "broadcast" not in both["b"]._jdf.queryExecution().analyzed().toString().lower()


@pytest.mark.parametrize("name, most", [("assessment_detail", 3), ("rpt_student_growth", 4), ("rpt_at_risk_cohorts", 6)])
def test_reports_shuffle_little_without_broadcasts(spark, sf001, name, most):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = getattr(jobs, name)(spark, sf001)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0].splitlines()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    shuffles = [line for line in final if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert 0 < len(shuffles) <= most, "\n".join(shuffles)


@pytest.mark.parametrize("name, most", [("rpt_student_growth", 4), ("rpt_at_risk_cohorts", 6)])
def test_reports_shuffle_each_input_once_by_student(spark, sf001, name, most):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, name)(spark, sf001)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0].splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in final if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert 0 < len(shuffles) <= most, "\n".join(shuffles)


def test_current_versions_sort_no_rows_before_the_shuffle(spark, sf001):
    above, exchange, below = _plan(jobs.latest_result_versions(spark, sf001)).partition("Exchange hashpartitioning(result_id")
    assert exchange and "Sort" in above
    assert "Sort" not in below and "Aggregate" not in below


def test_upserted_results_sort_no_rows_before_the_shuffle(spark, sf001):
    _, exchange, below = _plan(jobs.stream_results_upsert(spark, sf001)).partition("Exchange hashpartitioning(result_id")
    assert exchange and "Sort" not in below and "Aggregate" not in below


def test_current_versions_are_sorted_in_more_parts_when_there_are_more_rows(spark):
    for millions in (3, 6):
        rows = spark.range(millions * 1_000_000).selectExpr("string(id) AS result_id", "id AS loaded_at", "'' AS session_note")
        assert re.search(rf"hashpartitioning\(result_id#\d+, {4 * millions}\)", _plan(latest_versions(rows)))


def test_relationship_checks_deal_students_out_in_more_parts_when_there_are_more_results(spark, monkeypatch):
    x = hand_extracts(spark)
    columns = [F.col("id").cast("string").alias(f.name) if f.name == "student_id" else F.lit(None).cast(f.dataType).alias(f.name)
               for f in x.assessment_results.schema]
    monkeypatch.setattr(jobs, "_models", lambda *_: AssessmentModels(x))
    for millions in (3, 6):
        x.assessment_results = spark.range(millions * 1_000_000).select(*columns)
        plan = _plan(jobs.dq_relationships(spark, ""))
        parts = re.findall(r"hashpartitioning\((?:student_id|_key|_roster_id|_p|value)#\d+, (\d+)\)", plan)
        assert parts and set(parts) == {str(4 * millions)}


def _steps(node) -> list[str]:
    """The names of a plan's steps; how a stored frame was built is not among them."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    children = node.children()
    return [node.nodeName(), *(step for i in range(children.size()) for step in _steps(children.apply(i)))]


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_written_reports_share_one_join_with_the_roster(spark, sf001, monkeypatch, name):
    plans, build = [], reports.rpt_student_growth

    def record(*args, **kwargs):
        growth = build(*args, **kwargs)
        for frame in args[:2]:
            frame.count()  # How a stored frame is dealt out is known once it is stored.
        plans.append(_steps(growth._jdf.queryExecution().executedPlan()))
        return growth
    monkeypatch.setattr(reports, "rpt_student_growth", record)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        getattr(jobs, name)(spark, sf001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans
    for steps in plans:
        assert "SortMergeJoin" in steps and not {"Exchange", "Sort"} & set(steps), steps


def test_shared_results_give_the_same_models(spark):
    # Made up: a student listed twice, and a result without a student id.
    rows = result_rows()
    rows.append(("R0099", None, *rows[0][2:]))
    x = hand_extracts(spark, rows)
    x.students = x.students.unionByName(x.students.limit(1))
    names = ["fct_assessment_results", "assessment_detail", *REPORTS]
    apart, together = AssessmentModels(x), AssessmentModels(x)
    with together.shared_results():
        found = {name: getattr(together, name).collect() for name in names}
    for name in names:
        assert_same_rows(found[name], getattr(apart, name).collect(), name)
        assert_same_rows(getattr(together, name).collect(), found[name], name)
    assert any(r.student_id is None for r in found["fct_assessment_results"])


def test_forecast_reads_stored_units(spark, sf001):
    steps = _steps(jobs.spring_score_forecast(spark, sf001)._jdf.queryExecution().executedPlan())
    assert not [step for step in steps if "Join" in step or "Aggregate" in step or step == "Exchange"], steps
