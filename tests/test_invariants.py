"""Invariants between tables, and results independent of the shuffle partition count."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorestar.operators import dashboard
from scorestar.plans import AssessmentModels
from tests.helpers import assert_same_rows, spark_rows


def test_report_counts_add_up(spark, sf01):
    m = AssessmentModels.from_dir(spark, sf01)
    detail_rows = m.assessment_detail.count()
    assert m.rpt_proficiency_trends.agg(F.sum("n_assessments")).first()[0] == detail_rows
    mix = dashboard.dash_benchmark_mix(m.assessment_detail).agg(F.sum("n")).first()[0]
    assert mix == m.assessment_detail.where(F.col("window_id").isin("W1", "W2", "W3")).count()
    flags = dashboard.dash_growth_flags(m.rpt_student_growth).agg(F.sum("n")).first()[0]
    assert flags == m.rpt_student_growth.count()
    staged = m.stg_assessments.count()
    # The fact keeps every staged result at least once (orphans included).
    assert m.fct_assessment_results.select("result_id", "window_id").count() >= staged


def test_results_do_not_depend_on_partition_count(spark, sf01):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    outputs = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            m = AssessmentModels.from_dir(spark, sf01)
            outputs.append([spark_rows(m.rpt_proficiency_trends), spark_rows(m.rpt_at_risk_cohorts),
                            spark_rows(dashboard.dash_kpis(m.fct_assessment_results,
                                                           m.rpt_student_growth))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    for a, b in zip(*outputs):
        assert_same_rows(a, b, "partition count")
