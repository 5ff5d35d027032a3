"""Runnable jobs: each takes a SparkSession and the folder holding the extracts.

A job reads the extracts it needs (`<source_dir>/<name>.parquet`), builds its
result lazily and returns the DataFrame; the caller decides whether to show,
write or collect it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestar import schemas, streaming
from scorestar.config import DEFAULT_RULES
from scorestar.operators import (
    analytics, dashboard, declared_checks, disclosure, history, linkage, models_ml, name_match, periods,
    quality, release, scoring, versions,
)
from scorestar.plans import export, incremental, packages, private_counts, quarantine, summaries, warehouse, years
from scorestar.plans.models import AssessmentModels, PUBLISHED_TABLES
from scorestar.plans.warehouse import quality_suite
from scorestar.session import checkpoint_root, work_dir
from scorestar.sources import Extracts, register_views, write_csv_tables, write_json_document
from scorestar.sources.extracts import read_csv_any
from scorestar.streaming.log import run_until_caught_up

LOG = logging.getLogger(__name__)


def _models(spark: SparkSession, source_dir: str, school_year: str = DEFAULT_RULES.school_year) -> AssessmentModels:
    return AssessmentModels.from_dir(spark, source_dir, DEFAULT_RULES.with_(school_year=school_year))


# Staging and star schema ---------------------------------------------------

def stg_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Student roster with normalised name and gender case."""
    return _models(spark, source_dir).stg_students


def stg_schools(spark: SparkSession, source_dir: str) -> DataFrame:
    """School master, projected unchanged."""
    return _models(spark, source_dir).stg_schools


def stg_assessments(spark: SparkSession, source_dir: str, school_year: str = DEFAULT_RULES.school_year) -> DataFrame:
    """One school year of results with window and subject labels."""
    return _models(spark, source_dir, school_year).stg_assessments


def dim_student(spark: SparkSession, source_dir: str) -> DataFrame:
    """Student dimension with full name, grade label and support-need flag."""
    return _models(spark, source_dir).dim_student


def dim_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """School dimension."""
    return _models(spark, source_dir).dim_school


def dim_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subjects seen in the staged results."""
    return _models(spark, source_dir).dim_subject


def dim_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Testing windows seen in the staged results."""
    return _models(spark, source_dir).dim_window


def fct_assessment_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result fact with roster school and proficiency flags."""
    return _models(spark, source_dir).fct_assessment_results


def assessment_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact widened with school, student and window attributes."""
    return _models(spark, source_dir).assessment_detail


# Reports -------------------------------------------------------------------

def rpt_proficiency_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proficiency measures per district, school, grade, subject and window."""
    return _models(spark, source_dir).rpt_proficiency_trends


def rpt_student_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fall-to-Spring growth per student and subject."""
    return _models(spark, source_dir).rpt_student_growth


def rpt_at_risk_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spring intervention roster with priority scores."""
    return _models(spark, source_dir).rpt_at_risk_cohorts


# Dashboard -----------------------------------------------------------------

def dash_meta(spark: SparkSession, source_dir: str, school_year: str = DEFAULT_RULES.school_year) -> DataFrame:
    """Dashboard header row."""
    m = _models(spark, source_dir, school_year)
    return dashboard.dash_meta(m.dim_student, m.dim_school, m.fct_assessment_results,
                               m.extracts.subjects, m.rules)


def dash_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline Spring and growth figures."""
    m = _models(spark, source_dir)
    return dashboard.dash_kpis(m.fct_assessment_results, m.rpt_student_growth, m.rules)


def dash_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend lines per district, subject and window."""
    m = _models(spark, source_dir)
    return dashboard.dash_trends(m.rpt_proficiency_trends, m.rules)


def dash_benchmark_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark category counts for stacked bars."""
    return dashboard.dash_benchmark_mix(_models(spark, source_dir).assessment_detail)


def dash_drill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spring drill-down table."""
    m = _models(spark, source_dir)
    return dashboard.dash_drill(m.assessment_detail, m.rules)


def dash_growth_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth class counts per district and subject."""
    return dashboard.dash_growth_flags(_models(spark, source_dir).rpt_student_growth)


def dash_at_risk_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest-priority rows of the at-risk roster."""
    m = _models(spark, source_dir)
    return dashboard.dash_at_risk_top(m.rpt_at_risk_cohorts, m.rules.top_k)


def dash_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """All dashboard sections nested into one row, as written to the dashboard document."""
    return export.dashboard_document(_models(spark, source_dir))


def drill_rollup(spark: SparkSession, source_dir: str, district: str | None = None,
                 subject: str | None = None) -> DataFrame:
    """Spring drill-down at district, school and grade level."""
    m = _models(spark, source_dir)
    return dashboard.drill_rollup(m.assessment_detail, district, subject, m.rules)


# Scoring rules -------------------------------------------------------------

def benchmark_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark band of every result from its percentile rank."""
    m = _models(spark, source_dir)
    return scoring.benchmark_bands(m.extracts.assessment_results, m.rules)


def norm_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Norm-table percentile of every result's score."""
    m = _models(spark, source_dir)
    return scoring.norm_percentiles(m.extracts.assessment_results, m.extracts.students, m.rules)


# Data quality --------------------------------------------------------------

def _judged(checks: DataFrame, warn: bool) -> DataFrame:
    """The checks' rows; unless warn, a failed check ends the run."""
    if not warn:
        quality.require_passed(checks.collect())
    return checks


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated key values of the eleven uniqueness checks."""
    return quality_suite(_models(spark, source_dir)).unique()


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the eighteen not-null checks."""
    return quality_suite(_models(spark, source_dir)).not_null()


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the accepted lists."""
    return quality_suite(_models(spark, source_dir)).accepted_values()


def dq_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a scaled score outside the accepted range."""
    return quality_suite(_models(spark, source_dir)).accepted_range()


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign keys without a parent."""
    models = _models(spark, source_dir)
    models.deal_out_results()
    return quality_suite(models).relationships()


def dq_suite(spark: SparkSession, source_dir: str, warn: bool = True) -> DataFrame:
    """Pass or fail of all 38 standard checks; warn=False raises DataQualityError when one fails."""
    return _judged(quality_suite(_models(spark, source_dir)).suite(), warn)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each published table."""
    return quality.row_counts(_models(spark, source_dir).published())


# Analyses over the star and reports ----------------------------------------

def small_cell_suppression(spark: SparkSession, source_dir: str, min_n: int = 10) -> DataFrame:
    """Proficiency report with measures hidden in cells under min_n results."""
    return analytics.small_cell_suppression(_models(spark, source_dir).rpt_proficiency_trends, min_n)


def subgroup_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proficiency gap by support flag per district, subject and window."""
    m = _models(spark, source_dir)
    return analytics.subgroup_gaps(m.assessment_detail, m.rules)


def band_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fall-to-Spring benchmark category moves per subject."""
    m = _models(spark, source_dir)
    return analytics.band_transitions(m.rpt_student_growth, m.rules)


def winter_checkpoint_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fall-to-Winter growth per student and subject."""
    m = _models(spark, source_dir)
    return analytics.winter_checkpoint_growth(m.fct_assessment_results, m.rules)


def school_rankings_in_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools ranked in their district by Spring proficiency."""
    m = _models(spark, source_dir)
    return analytics.school_rankings_in_district(m.assessment_detail, m.rules)


def top_growth_per_school(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Largest Fall-to-Spring gains per school and subject."""
    return analytics.top_growth_per_school(_models(spark, source_dir).rpt_student_growth, k)


def missing_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster students missing a result in a subject and window."""
    m = _models(spark, source_dir)
    return analytics.missing_windows(m.dim_student, m.extracts.subjects,
                                     m.extracts.benchmark_windows, m.fct_assessment_results)


def persistent_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students at risk in every window of the year."""
    return analytics.persistent_risk(_models(spark, source_dir).fct_assessment_results)


def proficiency_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and % proficient over all subsets of district, subject and window."""
    m = _models(spark, source_dir)
    return analytics.proficiency_cube(m.assessment_detail, m.rules)


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled score distribution in 50-point buckets."""
    m = _models(spark, source_dir)
    return analytics.score_histogram(m.assessment_detail, 50, m.rules)


def cross_subject_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading-Math score correlation per grade and window."""
    return analytics.cross_subject_correlation(_models(spark, source_dir).assessment_detail)


def at_risk_per_school_topk(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each school's highest-priority at-risk rows."""
    return analytics.at_risk_per_school_topk(_models(spark, source_dir).rpt_at_risk_cohorts, k)


def conditional_growth_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spring score percentile among peers with the same Fall band, grade and subject."""
    m = _models(spark, source_dir)
    return analytics.conditional_growth_percentile(m.rpt_student_growth, m.rules).select(
        "student_id", "subject_id", "grade_label", "fall_band", "spring_score", "growth_percentile")


def school_median_growth_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median conditional growth percentile per school, grade and subject."""
    m = _models(spark, source_dir)
    return analytics.school_median_growth_percentile(
        analytics.conditional_growth_percentile(m.rpt_student_growth, m.rules))


def district_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline Spring and growth figures per district and subject."""
    m = _models(spark, source_dir)
    return analytics.district_kpis(m.assessment_detail, m.rpt_student_growth, m.rules)


def school_proficiency_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fall-to-Spring change in % proficient per school and subject."""
    m = _models(spark, source_dir)
    return analytics.school_proficiency_change(m.assessment_detail, m.rules)


def approx_distinct_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct students tested per district."""
    return analytics.approx_distinct_students(_models(spark, source_dir).assessment_detail)


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate score quartiles per subject, grade and window."""
    return analytics.approx_score_quantiles(_models(spark, source_dir).assessment_detail)


def school_anomalies(spark: SparkSession, source_dir: str, min_n: int = 10,
                     threshold: float = 3.0) -> DataFrame:
    """School cells whose Spring mean is far from comparable cells."""
    m = _models(spark, source_dir)
    return analytics.school_anomalies(m.assessment_detail, min_n, threshold, m.rules)


def window_participation_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of roster students tested per school and window."""
    m = _models(spark, source_dir)
    return analytics.window_participation_rates(m.dim_school, m.dim_student,
                                                m.extracts.benchmark_windows,
                                                m.fct_assessment_results, m.rules)


def growth_by_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statewide growth norms per grade and subject."""
    m = _models(spark, source_dir)
    return analytics.growth_by_grade(m.rpt_student_growth, m.rules)


# Result versions -------------------------------------------------------------

def latest_result_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every result in the extract."""
    return versions.latest_result_versions(Extracts(spark, source_dir).assessment_results)


def retest_summary(spark: SparkSession, source_dir: str, school_year: str = DEFAULT_RULES.school_year) -> DataFrame:
    """Students tested more than once in a subject and window."""
    latest = latest_result_versions(spark, source_dir)
    return versions.retest_summary(latest, DEFAULT_RULES.with_(school_year=school_year))


def score_pivot_wide(spark: SparkSession, source_dir: str, school_year: str = DEFAULT_RULES.school_year) -> DataFrame:
    """Last-attempt score of each window side by side per student and subject."""
    return versions.score_pivot_wide(latest_result_versions(spark, source_dir), DEFAULT_RULES.with_(school_year=school_year))


def load_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery delay buckets per testing window."""
    return versions.load_lag_report(Extracts(spark, source_dir).assessment_results)


def band_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results whose stored category disagrees with their percentile's band."""
    return versions.band_mismatch(Extracts(spark, source_dir).assessment_results, DEFAULT_RULES)


def correction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results delivered in more than one version."""
    return versions.correction_audit(Extracts(spark, source_dir).assessment_results, DEFAULT_RULES)


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest delivery and test per tested school."""
    return versions.data_freshness(Extracts(spark, source_dir).assessment_results)


def stratified_audit_sample(spark: SparkSession, source_dir: str, m: int = 20, seed: int = 42,
                            school_year: str = DEFAULT_RULES.school_year) -> DataFrame:
    """Fixed-size random sample of current results per school."""
    return versions.stratified_audit_sample(latest_result_versions(spark, source_dir), m, seed,
                                            DEFAULT_RULES.with_(school_year=school_year))


def norm_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far reported percentiles stray from the norm-table percentile."""
    x = Extracts(spark, source_dir)
    return scoring.norm_deviation(x.assessment_results, x.students, DEFAULT_RULES)


# Enrolment history -----------------------------------------------------------

def student_history_scd2(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Versions of each student's enrolment state, stored as a table.

    With the same state_dir, a later run extends the stored history by the
    changes recorded since.
    """
    return incremental.keep_history(Extracts(spark, source_dir).enrollment_changes,
                                    state_dir or work_dir(spark, "student_history"))


def results_as_of_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current results against the enrolment in force when taken."""
    x = Extracts(spark, source_dir)
    return history.results_as_of_enrollment(versions.latest_result_versions(x.assessment_results),
                                            history.student_history_scd2(x.enrollment_changes))


def mobility_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers into and out of each school."""
    changes = Extracts(spark, source_dir).enrollment_changes
    return history.mobility_summary(history.student_history_scd2(changes))


def transfer_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Networks of schools connected by transfers."""
    checkpoint_root(spark)
    changes = Extracts(spark, source_dir).enrollment_changes
    return history.transfer_components(history.student_history_scd2(changes))


def dedupe_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One staged roster row per student."""
    m = _models(spark, source_dir)
    return history.dedupe_enrollments(m.stg_students, m.extracts.enrollment_changes)


# Pipelines -------------------------------------------------------------------

def warehouse_build(spark: SparkSession, source_dir: str, warn: bool = False,
                    school_year: str = DEFAULT_RULES.school_year) -> DataFrame:
    """Build, check and publish the warehouse; one row per published table."""
    return warehouse.build_warehouse(_models(spark, source_dir, school_year), work_dir(spark, "warehouse"), warn)


def refresh_and_export(spark: SparkSession, source_dir: str, out_dir: str | None = None, warn: bool = True) -> DataFrame:
    """Nightly export of tables and dashboard document; the runner checks.

    The row count of each written table is logged and stored as `row_counts`
    beside the tables.  warn=False raises DataQualityError when a check fails,
    after everything is written.
    """
    out_dir = out_dir or work_dir(spark, "export")
    checks, counts = export.refresh_and_export(_models(spark, source_dir), out_dir)
    path = os.path.join(out_dir, "row_counts")
    counts.coalesce(1).write.mode("overwrite").parquet(path)
    for row in spark.read.parquet(path).orderBy("table_name").collect():
        LOG.info("%s: %d rows", row["table_name"], row["n_rows"])
    return _judged(checks, warn)


def quarantine_results(spark: SparkSession, source_dir: str, school_year: str = DEFAULT_RULES.school_year) -> DataFrame:
    """Every raw result routed to clean or quarantine, as read back from the two tables."""
    x = Extracts(spark, source_dir)
    classified = quarantine.classify_results(x.assessment_results, x.students, x.subjects,
                                             x.benchmark_windows, DEFAULT_RULES.with_(school_year=school_year))
    clean, held = quarantine.route_results(classified, work_dir(spark, "quarantine"))
    return quarantine.routed_view(spark, clean, held)


def incremental_fact_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact kept current by merging daily batches.

    Runs as two merge runs with a compaction between them, the way a nightly
    schedule would after a stop: the second run merges only the days the
    first did not.
    """
    x = Extracts(spark, source_dir)
    state = work_dir(spark, "fact_merge")
    days = x.assessment_results.select(incremental.load_day().alias("d")).distinct()
    halfway = days.select(F.percentile_approx("d", 0.5)).first()[0]
    incremental.merge_batches(x.assessment_results, x.students, x.benchmark_windows, state,
                              until_day=halfway)
    incremental.compact_fact(spark, state)
    incremental.merge_batches(x.assessment_results, x.students, x.benchmark_windows, state)
    return incremental.current_fact(spark, state)


# Streams ---------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_results_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current result versions upserted from the extract read as a stream."""
    target, cp = _stream_dirs(spark, "results_upsert")
    src = streaming.stream_source(spark, os.path.join(source_dir, "assessment_results.parquet"),
                                  schemas.ASSESSMENT_RESULTS)
    run_until_caught_up(streaming.upsert_results(src, target, cp))
    return streaming.current_results(spark, target)


def stream_live_proficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live proficiency counts per tested school, subject and window."""
    target, cp = _stream_dirs(spark, "live_proficiency")
    src = streaming.stream_source(spark, os.path.join(source_dir, "assessment_results.parquet"),
                                  schemas.ASSESSMENT_RESULTS)
    run_until_caught_up(streaming.live_proficiency(src, target, cp))
    return streaming.current_proficiency(spark, target)


def stream_late_result_alerts(spark: SparkSession, source_dir: str,
                              max_delay_days: int = 14) -> DataFrame:
    """Alerts for results first delivered more than max_delay_days after the test."""
    target, cp = _stream_dirs(spark, "late_alerts")
    src = streaming.stream_source(spark, os.path.join(source_dir, "assessment_results.parquet"),
                                  schemas.ASSESSMENT_RESULTS)
    run_until_caught_up(streaming.late_result_alerts(src, target, cp, max_delay_days))
    return streaming.read_alerts(spark, target)


def stream_roster_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current enrolment state per student from the change feed read as a stream."""
    target, cp = _stream_dirs(spark, "roster_current")
    src = streaming.stream_source(spark, os.path.join(source_dir, "enrollment_changes.parquet"),
                                  schemas.ENROLLMENT_CHANGES)
    run_until_caught_up(streaming.roster_current(src, target, cp))
    return streaming.current_roster(spark, target)


def stream_transfer_scores(spark: SparkSession, source_dir: str, days_back: int = 90, max_delay: int = 180) -> DataFrame:
    """Recent results of transferred students, sent to their new schools as both feeds arrive."""
    target, cp = _stream_dirs(spark, "transfer_scores")
    results, changes = (streaming.stream_source(spark, os.path.join(source_dir, f"{name}.parquet"), schemas.SOURCES[name])
                        for name in ("assessment_results", "enrollment_changes"))
    run_until_caught_up(streaming.transfer_scores(results, changes, target, cp, days_back, max_delay))
    return streaming.sent_scores(spark, target)


def stream_missing_result_alerts(spark: SparkSession, source_dir: str, school_year: str = DEFAULT_RULES.school_year,
                                 days_open: int = 21) -> DataFrame:
    """Students without a result when a testing window closed, and when a late result settled it."""
    x, (target, cp) = Extracts(spark, source_dir), _stream_dirs(spark, "missing_results")
    src = streaming.stream_source(spark, os.path.join(source_dir, "assessment_results.parquet"), schemas.ASSESSMENT_RESULTS)
    run_until_caught_up(streaming.missing_result_alerts(src, x.students, x.subjects, x.benchmark_windows, target, cp,
                                                        school_year, days_open))
    return streaming.missing_results(spark, target)


# Models and linkage ----------------------------------------------------------

def at_risk_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of Spring risk per Fall-tested student and subject."""
    m = _models(spark, source_dir)
    return models_ml.at_risk_classifier(m.fct_assessment_results, m.dim_student, m.rules)


def spring_score_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast Spring score per Fall-tested student and subject."""
    with _models(spark, source_dir).shared_results() as m:
        return models_ml.spring_score_forecast(m.fct_assessment_results, m.dim_student, m.rules)


def school_clusters(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Peer groups of schools by proficiency, growth and support need."""
    m = _models(spark, source_dir)
    profiles = models_ml.school_profiles(m.assessment_detail, m.growth_with("school_id"), m.rules)
    return models_ml.school_clusters(profiles, k)


def student_record_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster records linked as the same child under different ids."""
    checkpoint_root(spark)
    x = Extracts(spark, source_dir)
    return linkage.student_record_linkage(x.students, x.enrollment_changes)


def school_growth_vs_norm(spark: SparkSession, source_dir: str) -> DataFrame:
    """School growth per grade and subject against the statewide norm."""
    m = _models(spark, source_dir)
    return analytics.school_growth_vs_norm(m.rpt_student_growth, m.rules)


def roster_result_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school: students tested but not on the roster, and roster students tested elsewhere."""
    m = _models(spark, source_dir)
    return analytics.roster_result_reconciliation(m.dim_student, m.extracts.assessment_results, m.rules)


# Sinks and views ---------------------------------------------------------------

def csv_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the eight published tables as headered CSV; row counts read back from the files."""
    m = _models(spark, source_dir)
    with m.shared_results():
        paths = write_csv_tables(m.published(), work_dir(spark, "csv_export"))
    frames = [read_csv_any(spark, path).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows") for name, path in paths.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def json_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the dashboard document as compact JSON and read it back."""
    path = os.path.join(work_dir(spark, "json_export"), "dashboard_data")
    with _models(spark, source_dir).shared_results() as m:
        doc = export.dashboard_document(m)
        write_json_document(doc, path)
    return spark.read.schema(doc.schema).json(path)


def table_sink(spark: SparkSession, source_dir: str, database: str = "assessment_store") -> DataFrame:
    """Store the eight published tables under their names and count them by name."""
    m = _models(spark, source_dir)
    with m.shared_results():
        paths = m.materialize(list(PUBLISHED_TABLES), work_dir(spark, "tables"))
    warehouse.publish_tables(spark, paths, database)
    frames = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows") for name in PUBLISHED_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def sql_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose the staging models as SQL views and query them by name."""
    m = _models(spark, source_dir)
    names = register_views(spark, m.staging_views())
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM {n}" for n in names))


def subgroup_growth_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean growth with and without each support flag per district and subject."""
    m = _models(spark, source_dir)
    return analytics.subgroup_growth_gaps(m.growth_with("is_ell", "has_iep", "is_frl"), m.rules)


# Reviews and releases ------------------------------------------------------------

def testing_incident_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What proctors remark about test sessions, how widely, and how often the test was retaken."""
    return versions.testing_incident_report(latest_result_versions(spark, source_dir))


def school_value_added(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each school's Spring scores against what its students' Fall scores predict."""
    m = _models(spark, source_dir)
    return analytics.school_value_added(m.growth_with("school_id"), m.rules)


def custom_checks(spark: SparkSession, source_dir: str, checks: list[dict] = declared_checks.DISTRICT_CHECKS,
                  warn: bool = True) -> DataFrame:
    """Checks declared by the district; warn=False raises DataQualityError when one fails."""
    return _judged(declared_checks.run_declared_checks(_models(spark, source_dir).by_name(), checks), warn)


def linkage_review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of student ids that may be one child, ranked for manual review."""
    x = Extracts(spark, source_dir)
    return linkage.linkage_review_queue(x.students, x.student_registry, x.enrollment_changes)


def report_restatement(spark: SparkSession, source_dir: str,
                       as_of: dt.datetime = dt.datetime(2025, 6, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """How late results and corrections moved the proficiency report since as_of."""
    return years.report_restatement(Extracts(spark, source_dir), as_of)


def multi_year_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three reports of every school year, stored by year; the proficiency report of all years."""
    out_dir = work_dir(spark, "school_years")
    built = years.build_years(Extracts(spark, source_dir), out_dir)
    return years.read_years(spark, out_dir, built)


def research_extract(spark: SparkSession, source_dir: str, k: int = 10, secret: str | None = None) -> DataFrame:
    """Results for researchers under pseudonyms, each student alike k - 1 others.

    The number of students per level is stored as `levels` beside the extract.
    Without a secret, each release gets a new random one.
    """
    x, out_dir = Extracts(spark, source_dir), work_dir(spark, "research")
    latest = versions.latest_result_versions(x.assessment_results)
    students = release.student_attributes(latest, history.student_history_scd2(x.enrollment_changes), x.schools) \
        .checkpoint()
    cells = release.release_levels(students, k)
    release.level_counts(cells).write.parquet(os.path.join(out_dir, "levels"))
    extract = release.research_extract(latest, students, cells, secret or secrets.token_hex(32))
    extract.write.parquet(os.path.join(out_dir, "extract"))
    return spark.read.parquet(os.path.join(out_dir, "extract"))


def public_release(spark: SparkSession, source_dir: str, min_n: int = 10) -> DataFrame:
    """Spring benchmark counts per school for the public; no table is published before all are found safe."""
    path = os.path.join(work_dir(spark, "public_release"), "tables")
    disclosure.public_release(_models(spark, source_dir).assessment_detail, min_n).write.parquet(path)
    tables = spark.read.parquet(path)
    unsafe = tables.where("NOT protected").select("district_id", "subject_id").first()
    if unsafe:
        raise RuntimeError(f"a hidden count can be worked out in the table of {unsafe['district_id']}, {unsafe['subject_id']}")
    return tables.drop("protected")


def _state_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where runs over the same source folder keep what they share, for as long as the session's checkpoint folder lasts."""
    source = hashlib.sha256(source_dir.encode()).hexdigest()[:12]
    return work_dir(spark, f"{name}-{source}", fresh=False)


def private_district_counts(spark: SparkSession, source_dir: str, release: str = "spring", epsilon: float = 1,
                            budget: float = 5, state_dir: str | None = None) -> DataFrame:
    """Students at risk per district, with noise that protects each single student.

    state_dir keeps the releases and what they cost; pass a lasting folder, as
    the budget only holds for releases that are remembered.
    """
    m = _models(spark, source_dir)
    exact = private_counts.at_risk_counts(latest_result_versions(spark, source_dir), dedupe_enrollments(spark, source_dir),
                                          m.extracts.schools, m.rules)
    return private_counts.release_counts(exact, state_dir or _state_dir(spark, source_dir, "private_counts"), release,
                                         epsilon, budget)


def registry_name_match(spark: SparkSession, source_dir: str, max_edits: int = 2) -> DataFrame:
    """Roster students behind registry ids that the roster doesn't list, found by mistyped names."""
    x = Extracts(spark, source_dir)
    return name_match.registry_name_match(x.students, x.student_registry, max_edits)


def delivery_score_drift(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """How far each delivery's scores lie from all earlier ones; state_dir keeps the summaries of deliveries."""
    path = os.path.join(state_dir or work_dir(spark, "deliveries"), "scores")
    summaries.add_deliveries(Extracts(spark, source_dir).assessment_results, path, summaries.score_counts)
    return summaries.delivery_score_drift(spark, path)


def cohort_overlap(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Students tested in both of two windows or years per district; state_dir keeps the summaries of deliveries."""
    x, path = Extracts(spark, source_dir), os.path.join(state_dir or work_dir(spark, "deliveries"), "students")
    summaries.add_deliveries(x.assessment_results, path, summaries.student_sketches(x.schools))
    return summaries.cohort_overlap(spark, path)


def school_level_periods(spark: SparkSession, source_dir: str, min_n: int = 10, penalty: float = 2) -> DataFrame:
    """Periods of one level in each school's results, to find the days on which the level changed."""
    return periods.school_level_periods(latest_result_versions(spark, source_dir), min_n, penalty)


def district_packages(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each district its own package of reports; the number of rows in each package."""
    out_dir = out_dir or work_dir(spark, "district_packages")
    packages.write_packages(_models(spark, source_dir), out_dir)
    return packages.package_sizes(spark, out_dir)
