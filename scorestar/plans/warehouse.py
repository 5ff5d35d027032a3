"""Warehouse build: models, the 38 standard checks, then an all-or-nothing publish.

The star tables are written once to a run folder.  The reports are built from
the same joined results and the checks read the written copy, so the star join
runs once per build.  Tables become
visible under their names only after every table of the run is written and
the checks have passed (or warn mode is on); a failed build leaves the
published tables untouched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestar.operators import quality, staging
from scorestar.plans.models import AssessmentModels, PARTITIONS, PUBLISHED_TABLES, REPORTS
from scorestar.sources.sinks import register_views

STAR_TABLES = ("dim_student", "dim_school", "dim_subject", "dim_window", "fct_assessment_results")


def quality_suite(m: AssessmentModels) -> quality.QualitySuite:
    """The standard checks over the extracts and models of one delivery.

    The whole suite reads the results twice (staged, and joined into the fact),
    the roster twice and the schools once: staging and dimension tables are
    checked on the rows of the extract that they come from.
    """
    tables = {
        "students": m.extracts.students, "schools": m.extracts.schools,
        "assessment_results": m.extracts.assessment_results,
        "stg_students": m.stg_students, "stg_schools": m.stg_schools,
        "stg_assessments": m.stg_assessments, "dim_student": m.dim_student,
        "dim_school": m.dim_school, "dim_subject": m.dim_subject, "dim_window": m.dim_window,
        "fct_assessment_results": m.fct_assessment_results,
    }
    results = staging.stg_assessments(m.extracts.assessment_results, m.windows_lookup, m.subjects_lookup, m.rules,
                                      every_year=True)
    this_year = f"school_year = '{m.rules.school_year}'"
    scans = [
        quality.Scan(results, {"assessment_results": "true", "stg_assessments": this_year, "dim_subject": this_year,
                               "dim_window": this_year},
                     {"dim_subject": m.dim_subject.columns, "dim_window": m.dim_window.columns}),
        quality.Scan(m.dim_student, dict.fromkeys(["students", "stg_students", "dim_student"], "true")),
        quality.Scan(m.dim_school, dict.fromkeys(["schools", "stg_schools", "dim_school"], "true")),
        quality.Scan(m.fct_assessment_results, {"fct_assessment_results": "true"}),
    ]
    return quality.QualitySuite(tables, m.rules, quality.STANDARD_SAME_KEYS, scans)


def _stored_at(spark: SparkSession, table: str) -> str | None:
    """The folder that a published table reads, or None if there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def _point(spark: SparkSession, database: str, name: str, path: str | None) -> None:
    """Let a table name read the files of a folder; without a folder, the name goes."""
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    if path:
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{path}'")
        if PARTITIONS.get(name):
            spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")


def publish_tables(spark: SparkSession, paths: dict[str, str], database: str) -> None:
    """Point each table name of the database at its newly written folder: all of them or none.

    If one fails, every name reads its earlier files again.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    before = {name: _stored_at(spark, f"{database}.{name}") for name in paths}
    try:
        for name, path in paths.items():
            _point(spark, database, name, path)
    except Exception:
        for name, path in before.items():
            _point(spark, database, name, path)
        raise


def build_warehouse(models: AssessmentModels, out_dir: str, warn: bool = False,
                    database: str = "assessment") -> DataFrame:
    """Build, check and (if allowed) publish the eight tables; one row per table.

    Returns table_name, n_rows and published.  The staging models are
    exposed as SQL views under their names for the duration of the session.
    """
    spark = models.spark
    register_views(spark, models.staging_views())
    run_dir = os.path.join(out_dir, "runs", uuid.uuid4().hex[:12])
    with models.shared_results():
        paths = models.materialize(STAR_TABLES, run_dir)
        suite_rows = quality_suite(models).suite().collect()
        # Written even if they are not published: their rows are counted in any case.
        paths.update(models.materialize(REPORTS, run_dir))
    publish = warn or all(r["passed"] for r in suite_rows)
    if publish:
        publish_tables(spark, paths, database)
    counts = quality.row_counts({name: getattr(models, name) for name in PUBLISHED_TABLES})
    return counts.select("table_name", "n_rows", F.lit(publish).alias("published"))
