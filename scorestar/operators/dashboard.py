"""Dashboard datasets: header, KPIs, trends, benchmark mix, drill-down, top at-risk.

Each dataset is a bounded aggregate of the star or a report.  One-row
summaries are assembled by aggregating a tagged union of their inputs, so no
dataset ever pairs rows from two sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.config import SPRING, STRONG_GROWTH, WINDOWS, DEFAULT_RULES, Rules
from scorestar.functions import exact_units, round_ratio, round_value


def dash_meta(dim_student: DataFrame, dim_school: DataFrame, fct: DataFrame,
              subjects: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Header: school year, distinct students, schools and district names, fact rows, subject map."""
    parts = [
        dim_student.select(F.col("student_id").alias("_student")),
        dim_school.select(F.col("school_id").alias("_school"), F.col("district_name").alias("_district")),
        fct.select(F.lit(1).alias("_fact")),
        subjects.select(F.struct("subject_id", "subject_name").alias("_subject")),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p, allowMissingColumns=True)
    return tagged.agg(
        F.lit(rules.school_year).alias("school_year"),
        F.count_distinct("_student").alias("n_students"),
        F.count_distinct("_school").alias("n_schools"),
        F.count_distinct("_district").alias("n_districts"),
        F.count("_fact").alias("n_assessments"),
        F.map_from_entries(F.collect_list("_subject")).alias("subjects"),
    )


def dash_kpis(fct: DataFrame, growth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Spring % proficient and % at risk (orphans included), mean growth, % strong growth."""
    mode = rules.rounding
    spring = fct.where(F.col("window_id") == F.lit(SPRING)).select(
        F.lit(True).alias("_spring"), "is_proficient", "is_at_risk")
    grow = growth.select(F.lit(True).alias("_growth"), "scaled_growth", "growth_flag")
    tagged = spring.unionByName(grow, allowMissingColumns=True)
    agg = tagged.agg(
        F.count("_spring").alias("_n_spring"),
        F.count_if(F.col("_spring") & F.col("is_proficient")).alias("_prof"),
        F.count_if(F.col("_spring") & F.col("is_at_risk")).alias("_risk"),
        F.count("_growth").alias("_n_growth"),
        F.sum(exact_units("scaled_growth", rules.score_scale)).alias("_growth_units"),
        F.count("scaled_growth").alias("_n_growth_values"),
        F.count_if(F.col("growth_flag") == F.lit(STRONG_GROWTH)).alias("_strong"),
    )
    return agg.select(
        round_ratio(F.col("_prof") * 100, "_n_spring", 1, mode).alias("pct_proficient_spring"),
        round_ratio(F.col("_risk") * 100, "_n_spring", 1, mode).alias("pct_at_risk_spring"),
        round_ratio("_growth_units", F.col("_n_growth_values") * rules.score_scale, 1, mode)
        .alias("avg_growth"),
        round_ratio(F.col("_strong") * 100, "_n_growth", 1, mode).alias("pct_strong_growth"),
    )


def dash_trends(trends: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per district, subject and window: mean of the report's rounded cell measures.

    Each report cell weighs the same whatever its size (the dashboard's
    definition); per-result rates at this grain are in `proficiency_cube`.
    """
    keys = ["district_name", "subject_id", "window_label", "window_sort"]
    measures = ("pct_proficient", "avg_scaled_score", "pct_at_risk")
    agg = trends.groupBy(*keys).agg(
        *[F.sum(exact_units(m, 10)).alias(f"_{m}") for m in measures],
        *[F.count(m).alias(f"_n_{m}") for m in measures])
    return agg.select(
        *keys,
        *[round_ratio(f"_{m}", F.col(f"_n_{m}") * 10, 1, rules.rounding).alias(m) for m in measures],
    )


def dash_benchmark_mix(detail: DataFrame) -> DataFrame:
    """Result counts per district, subject, window and stored category (Fall to Spring)."""
    keys = ["district_name", "subject_id", "window_label", "window_sort", "benchmark_category"]
    return (detail.where(F.col("window_id").isin(*WINDOWS))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))


def _spring_measures(rules: Rules):
    scale = rules.score_scale
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_proficient")).alias("_prof"),
        F.count_if(F.col("is_at_risk")).alias("_risk"),
        F.sum(exact_units("scaled_score", scale)).alias("_score_units"),
        F.count("scaled_score").alias("_n_score"),
    ]


def _spring_outputs(rules: Rules):
    mode = rules.rounding
    return [
        "n",
        round_ratio(F.col("_prof") * 100, "n", 1, mode).alias("pct_proficient"),
        round_ratio(F.col("_risk") * 100, "n", 1, mode).alias("pct_at_risk"),
        round_ratio("_score_units", F.col("_n_score") * rules.score_scale, 0, mode).alias("avg_scaled"),
    ]


def dash_drill(detail: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Spring drill-down per district, school name, grade and subject."""
    keys = ["district_name", "school_name", "grade_label", "subject_id"]
    agg = (detail.where(F.col("window_id") == F.lit(SPRING))
           .groupBy(*keys).agg(*_spring_measures(rules)))
    return agg.select(*keys, *_spring_outputs(rules))


def drill_rollup(detail: DataFrame, district: str | None = None, subject: str | None = None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Spring measures at district, school and grade level in one pass.

    One grouping-sets aggregation computes the three levels from the same
    scan; every result weighs equally at every level.  Optional filters on
    district and subject are pushed to the scan.
    """
    rows = detail.where(F.col("window_id") == F.lit(SPRING))
    if district is not None:
        rows = rows.where(F.col("district_name") == F.lit(district))
    if subject is not None:
        rows = rows.where(F.col("subject_id") == F.lit(subject))
    d, s, g, sub = (F.col("district_name"), F.col("school_name"), F.col("grade_label"),
                    F.col("subject_id"))
    agg = rows.groupingSets(
        [[sub, d], [sub, d, s], [sub, d, s, g]], d, s, g, sub
    ).agg(F.grouping(s).alias("_no_school"), F.grouping(g).alias("_no_grade"),
          *_spring_measures(rules))
    level = (F.when(F.col("_no_school") == 1, F.lit("district"))
             .when(F.col("_no_grade") == 1, F.lit("school"))
             .otherwise(F.lit("grade")))
    return agg.select(level.alias("level"), "district_name", "school_name", "grade_label",
                      "subject_id", *_spring_outputs(rules))


def dash_growth_flags(growth: DataFrame) -> DataFrame:
    """Growth-report rows per district, subject and growth class."""
    return growth.groupBy("district_name", "subject_id", "growth_flag").agg(
        F.count(F.lit(1)).alias("n"))


def dash_at_risk_top(at_risk: DataFrame, k: int = DEFAULT_RULES.top_k) -> DataFrame:
    """The k highest-priority roster rows, ties broken by student, subject, scores.

    Planned as a bounded top-k: each task keeps only its k best rows.
    """
    ordered = at_risk.orderBy(
        F.col("priority_score").desc(), F.col("student_id").asc(), F.col("subject_id").asc(),
        F.col("spring_score").asc(), F.col("scaled_growth").asc_nulls_last()).limit(k)
    return ordered.select(
        "student_id", "student_name", "grade_label", "district_name", "school_name", "subject_id",
        round_value("spring_score", 1).alias("spring_score"), "spring_pr", "benchmark_category",
        round_value("scaled_growth", 1).alias("scaled_growth"), "growth_flag", "is_ell",
        "has_iep", "is_frl", "priority_score")


def dash_payload(meta: DataFrame, kpis: DataFrame, trends: DataFrame, mix: DataFrame,
                 drill: DataFrame, growth_flags: DataFrame, top: DataFrame) -> DataFrame:
    """All dashboard sections nested into one row (for the JSON document).

    Sections are sorted by their keys.  The row's size grows with schools x
    grades x subjects, never with students; each section is a global
    aggregate and the row is assembled from their tagged union.
    """
    sections = [
        meta.select(F.struct(*meta.columns).alias("meta")),
        kpis.select(F.struct(*kpis.columns).alias("kpis")),
        trends.agg(F.sort_array(F.collect_list(F.struct(*trends.columns))).alias("trends")),
        mix.agg(F.sort_array(F.collect_list(F.struct(*mix.columns))).alias("benchmark_mix")),
        drill.agg(F.sort_array(F.collect_list(F.struct(*drill.columns))).alias("drill")),
        growth_flags.agg(F.sort_array(F.collect_list(F.struct(*growth_flags.columns)))
                         .alias("growth_flags")),
        top.agg(F.sort_array(F.collect_list(F.struct(
            F.struct(-F.col("priority_score"), "student_id", "subject_id", "spring_score",
                     F.col("scaled_growth").isNull(), "scaled_growth").alias("k"),
            F.struct(*top.columns).alias("r")))).alias("_top")),
    ]
    union = sections[0]
    for s in sections[1:]:
        union = union.unionByName(s, allowMissingColumns=True)
    names = ["meta", "kpis", "trends", "benchmark_mix", "drill", "growth_flags", "_top"]
    row = union.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return row.select("meta", "kpis", "trends", "benchmark_mix", "drill", "growth_flags",
                      F.transform("_top", lambda x: x["r"]).alias("at_risk_top"))
