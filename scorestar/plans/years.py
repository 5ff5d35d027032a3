"""Reports over several school years, and reports as they stood on an earlier day."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar import schemas
from scorestar.config import DEFAULT_RULES, Rules
from scorestar.functions import round_difference
from scorestar.operators.reports import TREND_KEYS
from scorestar.operators.versions import latest_result_versions
from scorestar.plans.models import AssessmentModels, REPORTS
from scorestar.sources import Extracts, FrameExtracts


def year_dir(out_dir: str, year: str) -> str:
    """The folder of one school year's reports; the year is quoted, as dirty ones may hold any character."""
    return f"{out_dir}/school_year={quote(year, safe='')}"


def build_years(extracts: Extracts, out_dir: str, years: list[str] | None = None,
                rules: Rules = DEFAULT_RULES) -> list[str]:
    """Build and store the three reports of each school year, by default of every year in the results.

    Each year is built on its own and has its own folder, so building a chosen
    year again leaves the others as they are.  Returns the years built.
    """
    if years is None:
        found = extracts.assessment_results.select("school_year").where("school_year IS NOT NULL").distinct()
        years = sorted(r.school_year for r in found.collect())
    for year in years:
        models = AssessmentModels(extracts, rules.with_(school_year=year))
        with models.shared_results():
            models.materialize(REPORTS, year_dir(out_dir, year))
    return years


def read_years(spark, out_dir: str, years: list[str], report: str = "rpt_proficiency_trends") -> DataFrame:
    """A stored report of several years side by side, with its school_year in front."""
    stored = [spark.read.parquet(f"{year_dir(out_dir, y)}/{report}") for y in years]
    return reduce(DataFrame.unionByName, [df.select(F.lit(y).alias("school_year"), "*") for y, df in zip(years, stored)])


def report_restatement(extracts: Extracts, as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The proficiency report from the results known at as_of beside the report from today's.

    Both sides use the current version of every result.  Cells that only one
    report has count 0 results on the other side and have no percentage there.
    """
    def report(results: DataFrame, side: str) -> DataFrame:
        frames = {name: getattr(extracts, name) for name in schemas.SOURCES if name in (
            "students", "schools", "subjects", "benchmark_windows")}
        models = AssessmentModels(FrameExtracts(
            extracts.spark, assessment_results=latest_result_versions(results), **frames), rules)
        return models.rpt_proficiency_trends.select(
            *TREND_KEYS, F.col("n_assessments").alias(f"n_{side}"), F.col("pct_proficient").alias(f"pct_{side}"))

    results = extracts.assessment_results
    both = report(results.where(F.col("loaded_at") <= F.lit(as_of)), "then") \
        .unionByName(report(results, "now"), allowMissingColumns=True)
    # Grouping matches null keys with null keys, as the reports do.
    return both.groupBy(*TREND_KEYS).agg(
        *[F.coalesce(F.max(f"n_{s}"), F.lit(0)).alias(f"n_{s}") for s in ("then", "now")],
        *[F.max(f"pct_{s}").alias(f"pct_{s}") for s in ("then", "now")]
    ).withColumn("change_points", round_difference("pct_now", "pct_then", 1, rules.rounding))
