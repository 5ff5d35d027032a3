"""District packages hold every report row once, and each run replaces them whole."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from scorestar.plans import AssessmentModels, packages
from tests.fixtures import STUDENTS, hand_extracts, result_rows


def test_packages_share_out_the_reports(spark, sf001, tmp_dir):
    m = AssessmentModels.from_dir(spark, sf001)
    packages.write_packages(m, tmp_dir)
    sizes = packages.package_sizes(spark, tmp_dir)
    whole = {"n_trends": m.rpt_proficiency_trends, "n_growth": m.rpt_student_growth, "n_at_risk": m.rpt_at_risk_cohorts}
    assert sizes.select(*[F.sum(n) for n in whole]).first() == tuple(df.count() for df in whole.values())
    district = sizes.orderBy("n_at_risk").tail(1)[0]
    schools = [r[0] for r in m.dim_school.where(F.col("district_id") == district["district_id"]).select("school_id").collect()]
    package = packages.read_package(spark, tmp_dir, district["district_id"], "trends")
    expected = m.rpt_proficiency_trends.where(F.col("school_id").isin(schools))
    assert package.select(*expected.columns).exceptAll(expected).count() == 0 and package.count() == expected.count()


def test_a_later_run_empties_the_package_of_a_district_without_rows(spark, tmp_dir):
    packages.write_packages(AssessmentModels(hand_extracts(spark)), tmp_dir)
    first = {r["district_id"]: tuple(r)[1:] for r in packages.package_sizes(spark, tmp_dir).collect()}
    assert first.keys() == {"DA", "DB"} and all(first["DB"])
    only_a = [s for s in STUDENTS if s[4] == "A"]
    packages.write_packages(AssessmentModels(hand_extracts(spark, students=only_a)), tmp_dir)
    second = {r["district_id"]: tuple(r)[1:] for r in packages.package_sizes(spark, tmp_dir).collect()}
    assert second == {"DA": first["DA"], "DB": (0, 0, 0)}
    assert packages.read_package(spark, tmp_dir, "DB", "growth") is None


def test_each_report_of_a_district_is_one_file_however_many_tasks_build_it(spark, tmp_dir):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    # Many small tasks stand for those of a large delivery.
    spark.conf.set(setting, "false")
    try:
        students = [(f"S{i}", *STUDENTS[i % 5][1:]) for i in range(40)]
        results = result_rows([(s[0], window, 500.0, 20) for s in students for window in ("W1", "W3")])
        packages.write_packages(AssessmentModels(hand_extracts(spark, results, students)), tmp_dir)
    finally:
        spark.conf.set(setting, before)
    places = [p.parent for p in Path(tmp_dir, "packages").rglob("*.parquet")]
    assert places and len(places) == len(set(places))
