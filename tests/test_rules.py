"""Hand-worked cases: thresholds, rounding, missing windows, orphans and nulls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorestar import Rules
from scorestar.functions import round_ratio, norm_percentile, benchmark_band, round_difference
from scorestar.operators import dashboard
from scorestar.plans import AssessmentModels
from tests.fixtures import hand_extracts


@pytest.fixture()
def models(spark):
    return AssessmentModels(hand_extracts(spark))


def test_proficiency_trends_hand_worked(models):
    rows = {(r.school_id, r.grade_label, r.window_label): tuple(r)[7:]
            for r in models.rpt_proficiency_trends.collect()}
    assert rows == {
        ("A", "K", "Fall"): (2, 149.1, 37.5, 50.0, 0.0),
        ("A", "K", "Spring"): (2, 161.6, 29.5, 50.0, 50.0),
        ("B", "6", "Fall"): (2, 750.0, 32.5, 0.0, 0.0),
        ("B", "6", "Spring"): (3, 718.3, 19.7, 0.0, 66.7),
    }


def test_growth_classes_use_rounded_growth(models, spark):
    rows = {r.student_id: (r.scaled_growth, r.growth_flag) for r in models.rpt_student_growth.collect()}
    assert rows == {"P1": (30.0, "Strong Growth"), "P2": (-5.1, "Declining"),
                    "P3": (-5.0, "Flat"), "P5": (10.0, "On Track")}
    raw = AssessmentModels(hand_extracts(spark), Rules(growth_input="raw"))
    flags = {r.student_id: r.growth_flag for r in raw.rpt_student_growth.collect()}
    assert flags["P1"] == "On Track"


def test_at_risk_roster_priorities(models):
    rows = {r.student_id: (r.priority_score, r.scaled_growth) for r in models.rpt_at_risk_cohorts.collect()}
    assert rows == {"P2": (66, -5.1), "P3": (41, -5.0), "P4": (40, None)}


def test_dashboard_kpis_count_orphans(models):
    k = dashboard.dash_kpis(models.fct_assessment_results, models.rpt_student_growth).first()
    assert tuple(k) == (16.7, 66.7, 7.5, 25.0)


def test_support_need_is_three_valued(models):
    need = {r.student_id: r.has_support_need for r in models.dim_student.collect()}
    assert need == {"P1": False, "P2": True, "P3": False, "P4": True, "P5": None}


def test_orphan_kept_in_fact_but_not_in_detail(models):
    fact = models.fct_assessment_results.where("student_id = 'P6'").collect()
    assert len(fact) == 2 and all(r.school_id is None for r in fact)
    assert models.assessment_detail.where("student_id = 'P6'").count() == 0


def test_rounding_modes(spark):
    df = spark.createDataFrame([(5, 80), (-5, 80), (1, 3), (0, 0)], "num long, den long")
    up = [r[0] for r in df.select(round_ratio(F.col("num") * 100, "den", 1)).collect()]
    even = [r[0] for r in df.select(round_ratio(F.col("num") * 100, "den", 1, "half_even")).collect()]
    assert up == [6.3, -6.3, 33.3, None]
    assert even == [6.2, -6.2, 33.3, None]
    d = spark.createDataFrame([(128.2, 98.2), (0.15, 0.1), (None, 1.0)], "a double, b double")
    assert [r[0] for r in d.select(round_difference("a", "b", 1)).collect()] == [30.0, 0.1, None]


def test_band_cut_points(spark):
    df = spark.createDataFrame([(p,) for p in (9, 10, 24, 25, 39, 40, None)], "p int")
    got = [r[0] for r in df.select(benchmark_band("p")).collect()]
    assert got == ["Urgent Intervention", "Intervention", "Intervention", "On Watch", "On Watch",
                   "At/Above Benchmark", None]


def test_norm_percentile_rule(spark):
    # grade 3 Reading: expected = 250 + 285 + 30 = 565
    df = spark.createDataFrame([(565.0, 3, "SUBJ_R"), (10.0, 0, "SUBJ_M"), (2000.0, 8, "SUBJ_M"),
                                (None, 3, "SUBJ_R"), (600.0, None, "SUBJ_R"),
                                (585.0, 3, "SUBJ_R"), (580.0, 3, "SUBJ_R")],
                               "s double, g int, subj string")
    got = [r[0] for r in df.select(norm_percentile("s", "g", "subj")).collect()]
    # 10 clamps to 50 against 240: 50 - 22*190/160 = 23.875 -> 24; 2000 clamps to 99;
    # 585 -> 50 + 22*20/160 = 52.75 -> 53; 580 -> 52.0625 -> 52.
    assert got == [50, 24, 99, None, None, 53, 52]


def test_half_even_on_exact_ties(spark):
    df = spark.createDataFrame([(101, 2), (103, 2)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 0, "half_even")).collect()]
    assert got == [50.0, 52.0]


def test_drill_rollup_levels(models):
    rows = dashboard.drill_rollup(models.assessment_detail).collect()
    by_level = {(r.level, r.district_name, r.school_name, r.grade_label): r.n for r in rows}
    assert by_level == {
        ("district", "District A", None, None): 2, ("district", "District B", None, None): 3,
        ("school", "District A", "Alder School", None): 2,
        ("school", "District B", "Birch School", None): 3,
        ("grade", "District A", "Alder School", "K"): 2,
        ("grade", "District B", "Birch School", "6"): 3,
    }
    only_a = dashboard.drill_rollup(models.assessment_detail, district="District A").collect()
    assert {r.district_name for r in only_a} == {"District A"}


def test_top_k_tie_break(models):
    top = dashboard.dash_at_risk_top(models.rpt_at_risk_cohorts, 2).collect()
    assert [r.student_id for r in top] == ["P2", "P3"]


def test_half_even_rule_reaches_the_reports(spark):
    from tests.fixtures import result_rows
    # Two made-up Fall results of one cell averaging exactly 100.05.
    rows = result_rows([("P1", "W1", 100.0, 45), ("P2", "W1", 100.1, 45)])
    up = AssessmentModels(hand_extracts(spark, rows)).rpt_proficiency_trends.first()
    even = AssessmentModels(hand_extracts(spark, rows), Rules(rounding="half_even")) \
        .rpt_proficiency_trends.first()
    assert (up.avg_scaled_score, even.avg_scaled_score) == (100.1, 100.0)
