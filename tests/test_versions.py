"""Result versions, corrections, retests, lags and the audit sample."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorestar import schemas
from scorestar.operators import versions
from tests.fixtures import ts


def _rows(spark, rows):
    full = [(rid, sid, subj, win, "2024-2025", score, pr, cat, school, done, loaded, None)
            for rid, sid, subj, win, score, pr, cat, school, done, loaded in rows]
    return spark.createDataFrame(full, schemas.ASSESSMENT_RESULTS)


def _sample(spark):
    return _rows(spark, [
        ("R1", "S1", "SUBJ_R", "W1", 500.0, 45, "At/Above Benchmark", "A", ts("2024-09-20"), ts("2024-09-21")),
        ("R1", "S1", "SUBJ_R", "W1", 500.0, 45, "At/Above Benchmark", "A", ts("2024-09-20"), ts("2024-09-21")),
        ("R1", "S1", "SUBJ_R", "W1", 520.5, 35, "On Watch", "A", ts("2024-09-20"), ts("2024-11-01")),
        ("R2", "S1", "SUBJ_R", "W1", 510.0, 20, "intervention ", "A", ts("2024-09-25"), ts("2024-09-25", 23)),
        ("R3", "S2", "SUBJ_M", "W3", 700.0, 50, "On Watch", "B", ts("2025-05-09"), ts("2025-06-20")),
        ("R4", None, "SUBJ_M", "W3", None, None, None, None, ts("2025-05-09"), ts("2025-05-10")),
    ])


def test_latest_versions_keep_newest(spark):
    got = {r.result_id: r.scaled_score for r in versions.latest_result_versions(_sample(spark)).collect()}
    assert got == {"R1": 520.5, "R2": 510.0, "R3": 700.0, "R4": None}


def test_correction_audit(spark):
    rows = versions.correction_audit(_sample(spark)).collect()
    assert [tuple(r) for r in rows] == [("R1", 2, 500.0, 520.5, 20.5, "At/Above Benchmark",
                                         "On Watch", True)]


def test_retest_summary_orders_by_completion(spark):
    latest = versions.latest_result_versions(_sample(spark))
    rows = [tuple(r) for r in versions.retest_summary(latest).collect()]
    assert rows == [("S1", "SUBJ_R", "W1", 2, 520.5, 510.0, -10.5)]


def test_score_pivot_uses_last_attempt(spark):
    latest = versions.latest_result_versions(_sample(spark))
    rows = {(r.student_id, r.subject_id): (r.w1_score, r.w2_score, r.w3_score)
            for r in versions.score_pivot_wide(latest).collect()}
    assert rows == {("S1", "SUBJ_R"): (510.0, None, None), ("S2", "SUBJ_M"): (None, None, 700.0)}


def test_load_lag_buckets(spark):
    rows = {(r.window_id, r.lag_bucket): r.n for r in versions.load_lag_report(_sample(spark)).collect()}
    assert rows == {("W1", "0-1"): 2, ("W1", "31+"): 1, ("W3", "31+"): 1, ("W3", "0-1"): 1}


def test_band_mismatch_ignores_format(spark):
    rows = [(r.result_id, r.expected_category) for r in versions.band_mismatch(_sample(spark)).collect()]
    assert rows == [("R3", "At/Above Benchmark")]


def test_data_freshness_window(spark):
    rows = {r.school_id: r.n_last_7_days for r in versions.data_freshness(_sample(spark)).collect()}
    assert rows == {"A": 0, "B": 1, None: 0}


def test_stratified_sample_sizes_and_membership(spark, sf01):
    from scorestar.sources import Extracts
    latest = versions.latest_result_versions(Extracts(spark, sf01).assessment_results)
    population = latest.where((F.col("school_year") == "2024-2025") & F.col("school_id").isNotNull())
    sample = versions.stratified_audit_sample(latest, m=20, seed=3)
    sizes = {r.school_id: r.n for r in sample.groupBy("school_id").agg(F.count("*").alias("n")).collect()}
    expected = {r.school_id: min(20, r.n) for r in
                population.groupBy("school_id").agg(F.count("*").alias("n")).collect()}
    assert sizes == expected
    assert sample.select("result_id").distinct().count() == sample.count()
    assert sample.join(population, ["school_id", "result_id"], "left_anti").count() == 0
    other = versions.stratified_audit_sample(latest, m=20, seed=4)
    assert other.join(sample, "result_id", "left_anti").count() > 0
