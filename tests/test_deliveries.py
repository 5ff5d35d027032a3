"""Deliveries: standard CSV both ways, several loads on one day, constant scores."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from scorestar import schemas
from scorestar.operators.analytics import cross_subject_correlation
from scorestar.plans import incremental
from scorestar.sources import read_extract, write_csv_tables

# Made-up values with everything that CSV must quote.
NAMES = ['plain', 'comma, inside', 'a "quoted" word', 'two\nlines', ' blanks ', 'back\\slash', '"', None]


def test_csv_round_trip_and_standard_reader(spark, tmp_dir):
    rows = [(f"SCH{i}", name, "D1", "North", "K-8") for i, name in enumerate(NAMES)]
    schools = spark.createDataFrame(rows, "school_id string, school_name string, district_id string, "
                                          "district_name string, school_level string")
    write_csv_tables({"schools.csv": schools}, tmp_dir)
    back = read_extract(spark, tmp_dir, "schools", fmt="csv")
    assert {r.school_id: r.school_name for r in back.collect()} == {r[0]: r[1] for r in rows}
    plain = {}
    for part in glob.glob(os.path.join(tmp_dir, "schools.csv", "part-*.csv")):
        with open(part, newline="") as lines:
            plain |= {r["school_id"]: r["school_name"] for r in csv.DictReader(lines)}
    assert plain == {r[0]: r[1] or "" for r in rows}


def test_csv_without_a_declared_column_is_an_error(spark, tmp_dir):
    write_csv_tables({"schools.csv": spark.createDataFrame([("S1", "D1")], "school_id string, district_id string")}, tmp_dir)
    with pytest.raises(ValueError, match="lacks school_name, district_name, school_level"):
        read_extract(spark, tmp_dir, "schools", fmt="csv")


@pytest.mark.parametrize("name, tasks", [('a "quoted", long name', 4), ("two\nlines", 1)])
def test_a_large_csv_file_is_split_unless_fields_hold_line_breaks(spark, tmp_dir, name, tasks):
    schools = spark.range(4_000).select(F.col("id").cast("string").alias("school_id"), F.lit(name).alias("school_name"),
                                        *[F.lit("x").alias(c) for c in ("district_id", "district_name", "school_level")])
    write_csv_tables({"schools.csv": schools.coalesce(1)}, tmp_dir)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        back = read_extract(spark, tmp_dir, "schools", fmt="csv")
        assert back.where(F.col("school_name") == name).count() == back.count() == 4_000
        assert (back.select(F.spark_partition_id()).distinct().count() >= tasks) and (tasks > 1 or back.rdd.getNumPartitions() == 1)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _results(spark, hours):
    day = dt.datetime(2024, 9, 10, tzinfo=dt.timezone.utc)
    blank = {f.name: None for f in schemas.ASSESSMENT_RESULTS.fields}
    rows = [blank | {"result_id": f"R{h}", "student_id": "S1", "subject_id": "SUBJ_R", "window_id": "W1",
                     "school_year": "2024-2025", "completed_at": day, "loaded_at": day + dt.timedelta(hours=h)}
            for h in hours]
    return spark.createDataFrame([tuple(r.values()) for r in rows], schemas.ASSESSMENT_RESULTS)


def test_second_delivery_of_a_day_is_merged(spark, tmp_dir):
    students = spark.createDataFrame([], schemas.STUDENTS)
    windows = spark.createDataFrame([], schemas.SOURCES["benchmark_windows"])
    for hours in ((9, 12), (9, 12, 15)):
        assert len(incremental.merge_batches(_results(spark, hours), students, windows, tmp_dir)) == 1
    assert not incremental.merge_batches(_results(spark, (9, 15)), students, windows, tmp_dir)
    assert {r.result_id for r in incremental.current_fact(spark, tmp_dir).collect()} == {"R9", "R12", "R15"}


def test_merge_filter_reaches_the_scan(spark, sf001):
    results = read_extract(spark, sf001, "assessment_results")
    pending = incremental.loaded_between(results, 1_730_000_000_000_000)
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(loaded_at" in plan


def test_correlation_of_constant_scores_is_null(spark):
    detail = spark.range(6).select(
        F.concat(F.lit("S"), (F.col("id") % 3).cast("string")).alias("student_id"), F.lit("3").alias("grade_label"),
        F.lit("Fall").alias("window_label"), F.lit(500.0).alias("scaled_score"),
        F.when(F.col("id") < 3, "SUBJ_R").otherwise("SUBJ_M").alias("subject_id"))
    assert [(r.n_students, r.correlation) for r in cross_subject_correlation(detail).collect()] == [(3, None)]
