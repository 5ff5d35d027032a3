"""Reports for each district in a folder of its own, so that access can be granted district by district.

A package lies in `packages/district_id=<id>/run=<run>/report=<name>`.  A list of
current runs says which run a district reads; it gains all districts in one
write after the packages are complete, so a district's package is replaced
whole or not at all.  A district without rows gets a run without files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestar.plans.models import AssessmentModels

REPORTS = {"trends": "n_trends", "growth": "n_growth", "at_risk": "n_at_risk"}


def write_packages(m: AssessmentModels, out_dir: str) -> str:
    """Write the three reports of every district and make them current; returns the run."""
    run = uuid.uuid4().hex
    districts = m.dim_school.select("school_id", "district_id")
    # The school decides the district; names can be missing or shared.
    reports = {"trends": m.rpt_proficiency_trends, "growth": m.growth_with("school_id"), "at_risk": m.at_risk_with("school_id")}
    for name, report in reports.items():
        # A district's rows meet first, so its package is a few files, not one from every task.
        (report.join(districts, "school_id").withColumns({"run": F.lit(run), "report": F.lit(name)})
         .hint("rebalance", "district_id").write.mode("append").partitionBy("district_id", "run", "report").parquet(f"{out_dir}/packages"))
    made_at = F.lit(run).alias("run"), F.current_timestamp().alias("made_at")
    districts.select("district_id").distinct().select("district_id", *made_at).coalesce(1) \
        .write.mode("append").parquet(f"{out_dir}/current")
    return run


def current_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The run that each district reads."""
    return spark.read.parquet(f"{out_dir}/current").groupBy("district_id").agg(F.max_by("run", "made_at").alias("run"))


def read_package(spark: SparkSession, out_dir: str, district_id: str, report: str) -> DataFrame | None:
    """One report of a district's current package, or None if it has no rows."""
    run = current_runs(spark, out_dir).where(F.col("district_id") == district_id).first()
    held = _places(spark, out_dir).where((F.col("district_id") == district_id) & (F.col("report") == report)
                                         & (F.col("run") == (run["run"] if run else None)))
    if held.isEmpty():
        return None
    return spark.read.parquet(f"{out_dir}/packages/district_id={district_id}/run={run['run']}/report={report}")


def _places(spark: SparkSession, out_dir: str) -> DataFrame:
    """A row for each row of any package, with its place alone."""
    return spark.read.schema("district_id string, run string, report string").parquet(f"{out_dir}/packages")


def package_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of each report in each district's current package."""
    runs = current_runs(spark, out_dir)
    counts = _places(spark, out_dir).groupBy("district_id", "run").agg(
        *[F.count_if(F.col("report") == name).alias(column) for name, column in REPORTS.items()])
    return runs.join(counts, ["district_id", "run"], "left").select(
        "district_id", *[F.coalesce(column, F.lit(0)).cast("long").alias(column) for column in REPORTS.values()])
