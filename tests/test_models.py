"""Predictive models meet their held-out accuracy bars; approximations stay in bounds."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from scorestar.operators import analytics, models_ml
from scorestar.plans import AssessmentModels


def _split_students(units, seed=11):
    students = units.select("student_id").distinct()
    held = students.sample(fraction=0.2, seed=seed)
    train = units.join(held, "student_id", "left_anti")
    test = units.join(held, "student_id", "left_semi")
    return train, test


def test_at_risk_classifier_auc_on_held_out_students(spark, sf01):
    m = AssessmentModels.from_dir(spark, sf01)
    units = models_ml.unit_features(m.fct_assessment_results, m.dim_student)
    labels = models_ml.spring_labels(m.fct_assessment_results).select("student_id", "subject_id", "label")
    train, test = _split_students(units)
    model = models_ml.fit_at_risk_model(train.join(labels, ["student_id", "subject_id"]))
    scored = models_ml.score_at_risk(model, test).join(labels, ["student_id", "subject_id"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_at_risk", labelCol="label") \
        .evaluate(scored)
    assert auc >= 0.80


def test_spring_forecast_beats_shift_baseline(spark, sf01):
    m = AssessmentModels.from_dir(spark, sf01)
    units = models_ml.unit_features(m.fct_assessment_results, m.dim_student) \
        .where(F.col("fall_score").isNotNull())
    targets = models_ml.spring_labels(m.fct_assessment_results).where(
        F.col("spring_score").isNotNull()).select("student_id", "subject_id", "spring_score")
    train, test = _split_students(units)
    train_t = train.join(targets, ["student_id", "subject_id"])
    model = models_ml.fit_spring_model(train_t)
    shift = train_t.groupBy("subject_id").agg(
        F.avg(F.col("spring_score") - F.col("fall_score")).alias("shift"))
    test_t = test.join(targets, ["student_id", "subject_id"])
    pred = models_ml.score_spring(model, test_t).join(test_t, ["student_id", "subject_id"]) \
        .join(shift, "subject_id", "left")
    row = pred.agg(
        F.avg(F.abs(F.col("predicted_spring_score") - F.col("spring_score"))).alias("model"),
        F.avg(F.abs(F.col("fall_score") + F.coalesce("shift", F.lit(0.0)) - F.col("spring_score")))
        .alias("baseline")).first()
    assert row["model"] <= row["baseline"]


def test_approx_distinct_within_five_percent(spark, sf01):
    m = AssessmentModels.from_dir(spark, sf01)
    approx = analytics.approx_distinct_students(m.assessment_detail)
    exact = m.assessment_detail.groupBy("district_name").agg(
        F.count_distinct("student_id").alias("exact"))
    rows = approx.join(exact, ["district_name"]).collect()
    assert rows and all(abs(r.n_students_approx - r.exact) <= 0.05 * r.exact for r in rows)


def test_approx_quantiles_rank_tolerance(spark, sf01):
    m = AssessmentModels.from_dir(spark, sf01)
    q = analytics.approx_score_quantiles(m.assessment_detail).collect()
    d = m.assessment_detail.where(F.col("scaled_score").isNotNull())
    groups = {}
    for r in d.select("subject_id", "grade_label", "window_label", "scaled_score").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in q:
        scores = sorted(groups[(r.subject_id, r.grade_label, r.window_label)])
        n = len(scores)
        assert r.n == n
        for frac, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert any(abs(k - frac * n) <= 0.01 * n + 1 for k in ranks)


def test_school_clusters_cover_every_school(spark, sf01):
    m = AssessmentModels.from_dir(spark, sf01)
    profiles = models_ml.school_profiles(m.assessment_detail, m.growth_with("school_id"))
    clusters = models_ml.school_clusters(profiles, k=4)
    assert clusters.count() == profiles.count()
    assert clusters.select("cluster").distinct().count() <= 4


def test_school_clusters_train_on_stored_profiles(spark, sf001):
    m = AssessmentModels.from_dir(spark, sf001)
    clusters = models_ml.school_clusters(models_ml.school_profiles(m.assessment_detail, m.growth_with("school_id")))
    plan = clusters._jdf.queryExecution().toString()
    assert "FileScan" not in plan and "Join" not in plan
