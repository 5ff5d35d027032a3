"""Jobs without a SQL statement, checked against plain-Python computations on collected rows."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scorestar import jobs
from scorestar.operators import analytics, scoring
from scorestar.plans import AssessmentModels
from scorestar.sources import Extracts


@pytest.fixture(scope="module")
def models(spark, sf01):
    return AssessmentModels.from_dir(spark, sf01)


def test_school_anomalies_brute_force(spark, models):
    rows = models.assessment_detail.where((F.col("window_id") == "W3") & F.col("scaled_score").isNotNull()) \
        .select("school_id", "grade_label", "subject_id", "scaled_score").collect()
    cells = defaultdict(list)
    for r in rows:
        cells[(r.school_id, r.grade_label, r.subject_id)].append(r.scaled_score)
    kept = {k: (len(v), sum(v) / len(v)) for k, v in cells.items() if len(v) >= 5}
    peers = defaultdict(list)
    for (s, g, subj), (_, mean) in kept.items():
        peers[(g, subj)].append(mean)
    expected = {}
    for (s, g, subj), (n, mean) in kept.items():
        group = peers[(g, subj)]
        mu = sum(group) / len(group)
        sd = math.sqrt(sum((x - mu) ** 2 for x in group) / len(group))
        if sd > 0 and abs((mean - mu) / sd) > 1.5:
            expected[(s, g, subj)] = (n, (mean - mu) / sd)
    got = {(r.school_id, r.grade_label, r.subject_id): (r.n, r.z)
           for r in analytics.school_anomalies(models.assessment_detail, min_n=5, threshold=1.5).collect()}
    assert got.keys() == expected.keys() and got
    for k, (n, z) in got.items():
        assert n == expected[k][0] and abs(z - expected[k][1]) < 1e-6


def test_cross_subject_correlation_brute_force(models):
    rows = models.assessment_detail.where(F.col("scaled_score").isNotNull()).select(
        "student_id", "grade_label", "window_label", "subject_id", "scaled_score").collect()
    per = defaultdict(lambda: defaultdict(list))
    for r in rows:
        per[(r.student_id, r.grade_label, r.window_label)][r.subject_id].append(r.scaled_score)
    pairs = defaultdict(list)
    for (sid, g, w), subj in per.items():
        if subj.get("SUBJ_R") and subj.get("SUBJ_M"):
            pairs[(g, w)].append((sum(subj["SUBJ_R"]) / len(subj["SUBJ_R"]),
                                  sum(subj["SUBJ_M"]) / len(subj["SUBJ_M"])))
    got = {(r.grade_label, r.window_label): (r.n_students, r.correlation)
           for r in analytics.cross_subject_correlation(models.assessment_detail).collect()}
    assert got.keys() == pairs.keys()
    for k, xy in pairs.items():
        n = len(xy)
        mx, my = sum(x for x, _ in xy) / n, sum(y for _, y in xy) / n
        sxy = sum((x - mx) * (y - my) for x, y in xy)
        sxx, syy = sum((x - mx) ** 2 for x, _ in xy), sum((y - my) ** 2 for _, y in xy)
        want = sxy / math.sqrt(sxx * syy) if n >= 2 and sxx > 0 and syy > 0 else None
        assert got[k][0] == n
        assert (got[k][1] is None and want is None) or abs(got[k][1] - want) < 1e-9


def _norm(score, grade, subject):
    s = Fraction(str(min(max(score, 50.0), 1400.0)))
    expected = 250 + 95 * grade + (30 if subject == "SUBJ_R" else -10)
    return min(99, max(1, round(50 + Fraction(22) * (s - expected) / 160)))


def test_norm_deviation_brute_force(spark, sf01):
    x = Extracts(spark, sf01)
    grades = defaultdict(set)
    for r in x.students.select("student_id", "grade_level").collect():
        grades[r.student_id].add(r.grade_level)
    acc = defaultdict(lambda: [0, 0, 0])
    for r in x.assessment_results.select("student_id", "subject_id", "scaled_score",
                                         "percentile_rank").collect():
        for g in (grades.get(r.student_id) or {None}):
            if r.scaled_score is None or g is None or r.percentile_rank is None:
                continue
            d = abs(r.percentile_rank - _norm(r.scaled_score, g, r.subject_id))
            a = acc[(r.subject_id, g)]
            a[0], a[1], a[2] = a[0] + 1, a[1] + d, a[2] + (d > 10)
    got = {(r.subject_id, r.grade_level): (r.n, r.mean_abs_dev, r.pct_over_10)
           for r in scoring.norm_deviation(x.assessment_results, x.students).collect()}
    assert got.keys() == acc.keys()
    for k, (n, total, over) in acc.items():
        assert got[k][0] == n
        assert abs(got[k][1] - total / n) < 1e-9 and abs(got[k][2] - 100.0 * over / n) < 1e-9


def test_dedupe_enrollments_brute_force(spark, sf01):
    out = {r.student_id: r.school_id for r in jobs.dedupe_enrollments(spark, sf01).collect()}
    x = Extracts(spark, sf01)
    latest = {}
    for r in x.enrollment_changes.select("student_id", "effective_at", "recorded_at", "school_id").collect():
        key = (r.effective_at, r.recorded_at, r.school_id or "")
        if r.student_id not in latest or key > latest[r.student_id][0]:
            latest[r.student_id] = (key, r.school_id)
    roster = defaultdict(list)
    for r in x.students.select("student_id", "school_id").collect():
        if r.student_id is not None:
            roster[r.student_id].append(r.school_id)
    assert out.keys() == roster.keys()
    for sid, schools in roster.items():
        want_school = latest.get(sid, (None, None))[1]
        preferred = [s for s in schools if s is not None and s == want_school]
        candidates = preferred or schools
        known = [s for s in candidates if s is not None]
        assert out[sid] == (max(known) if known else None)
