"""Review queue, research release, reports over years and declared checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scorestar import jobs, schemas
from scorestar.operators import declared_checks, linkage
from scorestar.operators.staging import name_case
from scorestar.plans import warehouse, years
from scorestar.plans.models import AssessmentModels
from scorestar.sources import Extracts
from tests.fixtures import hand_extracts, result_rows, ts
from tests.helpers import assert_same_rows, spark_rows


def test_review_queue_pairs_and_ranks(spark):
    born = dt.date(2016, 3, 1)
    # Made-up children: id, state number, names, birth date, grade, school.
    listed = [("S1", "N1", "Zoë", "Lee", born, 3, "A"), ("S2", "N1", " ZOE ", "lee", born, 3, "B"),
              ("S3", None, "zoe", "Lee", dt.date(2016, 1, 3), 3, "C"), ("S4", "N1", "Zoe", "Lee", born, 4, "D"),
              ("S5", "N5", "zoe", "lee", None, 3, "A"), ("S6", "N6", " ", "Lee", born, 3, "E"),
              ("S7", "N7", " ", "Lee", born, 3, "F"), ("S2", "N1", " ZOE ", "lee", born, 3, "B")]
    registry = spark.createDataFrame([(*r, born) for r in listed], schemas.STUDENT_REGISTRY)
    students = spark.createDataFrame([], schemas.STUDENTS)
    moved = spark.createDataFrame([("S3", "A"), ("S3", None)], "student_id string, school_id string")
    got = linkage.linkage_review_queue(students, registry, moved)
    # S1, S3 and S5 share school A; S4 is in another grade; blank names match nothing.
    assert_same_rows(spark_rows(got), [("S1", "S2", True, True, 2, 1), ("S2", "S3", None, False, -1, 2),
                                       ("S2", "S5", False, None, -1, 2)])


def test_years_stay_apart(spark, sf001, tmp_dir):
    x = Extracts(spark, sf001)
    built = years.build_years(x, tmp_dir)
    assert len(built) > 1 and "2024-2025" in built
    stored = years.read_years(spark, tmp_dir, built)
    single = jobs.rpt_proficiency_trends(spark, sf001)
    assert_same_rows(spark_rows(stored.where("school_year = '2024-2025'").drop("school_year")), spark_rows(single))
    files = lambda year: {f for _, _, names in os.walk(years.year_dir(tmp_dir, year)) for f in names}
    before = {year: files(year) for year in built}
    years.build_years(x, tmp_dir, ["2024-2025"])
    assert {year for year in built if files(year) != before[year]} == {"2024-2025"}


def test_restatement_shows_late_corrections(spark):
    rows = result_rows()
    late = list(rows[0])
    late[6], late[7], late[10] = 5, "Urgent Intervention", ts("2025-07-01")
    x = hand_extracts(spark, results=[*rows, tuple(late)])
    cells = lambda day: {(r.school_id, r.grade_label, r.window_label): (r.n_then, r.n_now, r.pct_then, r.pct_now,
                         r.change_points) for r in years.report_restatement(x, ts(day)).collect()}
    # School A, Fall: two results, one at benchmark until its correction in July.
    assert cells("2025-06-15")["A", "K", "Fall"] == (2, 2, 50.0, 0.0, -50.0)
    assert cells("2025-01-01")["A", "K", "Spring"][::2] == (0, None, None)
    assert all(n == m and p == q for n, m, p, q, _ in cells("2025-07-02").values())


@pytest.mark.parametrize("wrong", [
    {"check": "unique", "table": "nowhere", "columns": ["student_id"]},
    {"check": "unique", "table": "dim_school", "columns": ["nothing"]},
    {"check": "guess", "table": "dim_school", "columns": ["school_id"]},
    {"check": "accepted_range", "table": "dim_student", "columns": ["grade_level"], "low": 1}])
def test_wrong_declarations_are_rejected(spark, wrong):
    tables = AssessmentModels(hand_extracts(spark)).by_name()
    with pytest.raises(ValueError):
        declared_checks.run_declared_checks(tables, [*declared_checks.DISTRICT_CHECKS, wrong])


def test_failed_declared_check_fails_the_run(spark, sf001):
    with pytest.raises(jobs.quality.DataQualityError):
        jobs.custom_checks(spark, sf001, warn=False)


def test_schools_without_district_keep_their_growth(spark):
    m = AssessmentModels(hand_extracts(spark))
    means = m.growth_with("school_id").groupBy("school_id").agg(F.avg("scaled_growth").alias("g")).collect()
    assert {r.school_id: round(r.g, 2) for r in means} == {"A": 12.45, "B": 2.5}


def test_names_are_cased_letter_by_letter(spark):
    names = {"ßen ANNA": "ßen Anna", "ΝΙΚΟΣ": "Νικοσ", " zoë-ann ": " Zoë-ann ", "O'NEIL  lee": "O'neil  Lee",
             "İPEK": "İpek", "ALİ": "Ali", "": "", None: None}
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r.name: r.cased for r in rows.withColumn("cased", name_case("name")).collect()} == names


def test_failed_publish_restores_every_table(spark, tmp_dir):
    def write(run, names):
        paths = {n: os.path.join(tmp_dir, run, n) for n in names}
        for path in paths.values():
            spark.range(1).select(F.lit(run).alias("run")).write.parquet(path)
        return paths
    warehouse.publish_tables(spark, write("first", ["one", "two"]), "restored")
    broken = write("second", ["one", "new"]) | {"two": os.path.join(tmp_dir, "not-there")}
    with pytest.raises(Exception):
        warehouse.publish_tables(spark, broken, "restored")
    assert [spark.table(f"restored.{n}").first().run for n in ("one", "two")] == ["first", "first"]
    assert not spark.catalog.tableExists("restored.new")
