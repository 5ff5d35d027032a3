"""Analyses over the star and the reports: gaps, transitions, rankings, distributions.

All of them are aggregations or bounded windows.  Where a window would
partition by a low-cardinality key (a grade, a band), the rows are first
aggregated to one row per distinct value, so no task ever holds a whole
group of results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestar.config import (
    DECLINING, FALL, MATH, READING, SPRING, STRONG_GROWTH, WINTER, WINDOWS, DEFAULT_RULES, Rules,
)
from scorestar.functions import exact_units, round_difference, round_ratio, round_value
from scorestar.operators.lookups import lookup_values


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where null matches null (a null group key is a value)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def small_cell_suppression(trends: DataFrame, min_n: int = 10) -> DataFrame:
    """The proficiency report with measures hidden where a cell has fewer than min_n results."""
    small = F.col("n_assessments") < F.lit(min_n)
    measures = ["avg_scaled_score", "avg_percentile", "pct_proficient", "pct_at_risk"]
    return trends.select(
        "district_name", "school_id", "school_name", "grade_label", "subject_id", "window_label",
        "window_sort", "n_assessments",
        *[F.when(small, F.lit(None).cast("double")).otherwise(F.col(m)).alias(m) for m in measures],
        small.alias("suppressed"))


def subgroup_gaps(detail: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Proficiency with and without each support flag, and the gap in points.

    One aggregation per district, subject and window counts all three
    subgroups at once; the result is then unpivoted, so the detail rows are
    never tripled before the shuffle.
    """
    mode = rules.rounding
    flags = {"ell": "is_ell", "iep": "has_iep", "frl": "is_frl"}
    prof = F.col("is_proficient")
    aggs = []
    for name, col in flags.items():
        f = F.col(col)
        aggs += [F.count_if(f).alias(f"{name}_with"), F.count_if(~f).alias(f"{name}_without"),
                 F.count_if(f & prof).alias(f"{name}_pw"), F.count_if(~f & prof).alias(f"{name}_pwo")]
    keys = ["district_name", "subject_id", "window_label"]
    agg = detail.groupBy(*keys).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("subgroup"), F.col(f"{name}_with").alias("n_with"),
                 F.col(f"{name}_without").alias("n_without"), F.col(f"{name}_pw").alias("pw"),
                 F.col(f"{name}_pwo").alias("pwo"))
        for name in flags]))
    long = agg.select(*keys, rows.alias("_g")).select(*keys, "_g.*")
    pct_with = round_ratio(F.col("pw") * 100, "n_with", 1, mode)
    pct_without = round_ratio(F.col("pwo") * 100, "n_without", 1, mode)
    return long.select(*keys, "subgroup", "n_with", "n_without",
                       pct_with.alias("pct_with"), pct_without.alias("pct_without")) \
        .withColumn("gap_points", round_difference("pct_with", "pct_without", 1, mode))


def band_transitions(growth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fall-to-Spring benchmark category moves per subject, as counts and share of the Fall band."""
    counts = growth.groupBy("subject_id", "fall_band", "spring_band").agg(F.count(F.lit(1)).alias("n"))
    per_fall = Window.partitionBy("subject_id", "fall_band")
    return counts.select("subject_id", "fall_band", "spring_band", "n",
                         round_ratio(F.col("n") * 100, F.sum("n").over(per_fall), 1, rules.rounding)
                         .alias("pct_of_fall"))


def _window_scores(fct: DataFrame, window_id: str, prefix: str) -> DataFrame:
    return fct.where((F.col("window_id") == F.lit(window_id)) & F.col("student_id").isNotNull()) \
        .select("student_id", "subject_id", F.col("scaled_score").alias(f"{prefix}_score"),
                F.col("percentile_rank").alias(f"{prefix}_pr"))


def winter_checkpoint_growth(fct: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fall-to-Winter growth for every Fall and Winter result pair of a student and subject."""
    pairs = _window_scores(fct, FALL, "fall").join(_window_scores(fct, WINTER, "winter"),
                                                   ["student_id", "subject_id"], "inner")
    return pairs.select(
        "student_id", "subject_id", "fall_score", "winter_score",
        round_difference("winter_score", "fall_score", 1, rules.rounding).alias("winter_growth"),
        (F.col("winter_pr") - F.col("fall_pr")).cast("int").alias("percentile_change"))


def school_rankings_in_district(detail: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Schools ranked within their district by Spring share of proficient results (1, 1, 3)."""
    per_school = (detail.where(F.col("window_id") == F.lit(SPRING))
                  .groupBy("school_id", "district_name", "school_name")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_proficient")).alias("_p")))
    rate = F.col("_p") / F.col("n")
    in_district = Window.partitionBy("district_name").orderBy(rate.desc())
    return per_school.select(
        "district_name", "school_id", "school_name", "n",
        round_ratio(F.col("_p") * 100, "n", 1, rules.rounding).alias("pct_proficient"),
        F.rank().over(in_district).cast("int").alias("district_rank"))


def top_growth_per_school(growth: DataFrame, k: int = 5) -> DataFrame:
    """The k largest Fall-to-Spring gains per school and subject.

    A row-number filter over the window lets Spark keep only the best k rows
    per group in each task before the shuffle, so a large school costs k rows.
    """
    w = Window.partitionBy("district_name", "school_name", "subject_id") \
        .orderBy(F.col("scaled_growth").desc(), F.col("student_id").asc())
    ranked = growth.where(F.col("scaled_growth").isNotNull()) \
        .withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "district_name", "school_name", "subject_id", F.col("rank").cast("int").alias("rank"),
        "student_id", "student_name", "scaled_growth")


def missing_windows(dim_student: DataFrame, subjects: DataFrame, windows: DataFrame,
                    fct: DataFrame) -> DataFrame:
    """Roster students without a result in a subject and testing window.

    Each student expands to its expected subject-window slots from the fixed
    lookups, and an anti join against the fact's slots keeps the missing ones.
    """
    students = dim_student.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    wanted = students.select("student_id", F.explode(lookup_values(subjects, "subject_id")).alias("subject_id")) \
        .select("student_id", "subject_id", F.explode(lookup_values(windows, "window_id")).alias("window_id"))
    taken = fct.select("student_id", "subject_id", "window_id").where(
        F.col("student_id").isNotNull() & F.col("subject_id").isNotNull()
        & F.col("window_id").isNotNull())
    return wanted.join(taken, ["student_id", "subject_id", "window_id"], "left_anti")


def persistent_risk(fct: DataFrame) -> DataFrame:
    """Students at risk in a subject in each of the Fall, Winter and Spring windows."""
    risky = fct.where(F.col("is_at_risk") & F.col("student_id").isNotNull()
                      & F.col("window_id").isin(*WINDOWS))
    agg = risky.groupBy("student_id", "subject_id").agg(
        *[F.max(F.when(F.col("window_id") == F.lit(w), 1).otherwise(0)).alias(f"_in_{w}")
          for w in WINDOWS],
        F.min("percentile_rank").cast("int").alias("min_percentile"))
    every = None
    for w in WINDOWS:
        cond = F.col(f"_in_{w}") == 1
        every = cond if every is None else every & cond
    return agg.where(every).select("student_id", "subject_id", "min_percentile")


def proficiency_cube(detail: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counts and % proficient for all subsets of district, subject and window, totals included."""
    agg = detail.cube("district_name", "subject_id", "window_label").agg(
        F.grouping_id().alias("grouping_level"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_proficient")).alias("_p"))
    return agg.select(F.col("grouping_level").cast("int").alias("grouping_level"),
                      "district_name", "subject_id", "window_label", "n",
                      round_ratio(F.col("_p") * 100, "n", 1, rules.rounding).alias("pct_proficient"))


def score_histogram(detail: DataFrame, width: int = 50, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Results per subject, window and score bucket of `width` points (exact bucket edges)."""
    units = exact_units("scaled_score", rules.score_scale)
    step = width * rules.score_scale
    bucket = F.floor(units / F.lit(step)) * F.lit(width)
    return (detail.where(F.col("scaled_score").isNotNull())
            .groupBy("subject_id", "window_label", bucket.cast("double").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def cross_subject_correlation(detail: DataFrame) -> DataFrame:
    """Pearson correlation of each student's Reading and Math mean scores, per grade and window."""
    scored = detail.where(F.col("scaled_score").isNotNull())
    per_student = scored.groupBy("student_id", "grade_label", "window_label").agg(
        F.avg(F.when(F.col("subject_id") == F.lit(READING), F.col("scaled_score"))).alias("_r"),
        F.avg(F.when(F.col("subject_id") == F.lit(MATH), F.col("scaled_score"))).alias("_m"))
    pairs = per_student.where(F.col("_r").isNotNull() & F.col("_m").isNotNull())
    agg = pairs.groupBy("grade_label", "window_label").agg(
        F.count(F.lit(1)).alias("n_students"), 
        F.try_divide(F.covar_pop("_r", "_m"), F.stddev_pop("_r") * F.stddev_pop("_m")).alias("_c"))
    corr = F.when((F.col("n_students") < 2) | F.col("_c").isNull() | F.isnan("_c"),
                  F.lit(None).cast("double")).otherwise(F.col("_c"))
    return agg.select("grade_label", "window_label", "n_students", corr.alias("correlation"))


def at_risk_per_school_topk(at_risk: DataFrame, k: int = 10) -> DataFrame:
    """Each school's k highest-priority roster rows (bounded top-k per group)."""
    w = Window.partitionBy("district_name", "school_name").orderBy(
        F.col("priority_score").desc(), F.col("student_id").asc(), F.col("subject_id").asc())
    ranked = at_risk.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "district_name", "school_name", F.col("rank").cast("int").alias("rank"), "student_id",
        "subject_id", "priority_score")


def conditional_growth_percentile(growth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each Spring score's percentile among peers with the same Fall band, grade and subject.

    Peers are counted per distinct score first (scores have one decimal, so
    a group has a bounded number of distinct values); the running count over
    those distinct scores gives every row its number of lower and equal
    peers, which joins back on the group and score.
    """
    keys = ["grade_label", "subject_id", "fall_band"]
    rows = growth.where(F.col("spring_score").isNotNull())
    per_score = rows.groupBy(*keys, "spring_score").agg(F.count(F.lit(1)).alias("_equal"))
    group = Window.partitionBy(*keys)
    below = group.orderBy("spring_score").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select(
        *keys, "spring_score", "_equal",
        F.coalesce(F.sum("_equal").over(below), F.lit(0)).alias("_lower"),
        F.sum("_equal").over(group).alias("_n"))
    pct = round_ratio(F.col("_lower") * 200 + F.col("_equal") * 100, F.col("_n") * 2, 0,
                      rules.rounding).cast("int")
    ranks = ranks.select(*keys, "spring_score",
                         F.greatest(F.lit(1), F.least(F.lit(99), pct)).alias("growth_percentile"))
    joined = _null_safe_join(rows.select("student_id", "district_name", "school_name", *keys,
                                         "spring_score"),
                             ranks, keys + ["spring_score"])
    return joined.select("student_id", "subject_id", "grade_label", "fall_band", "spring_score",
                         "growth_percentile", "district_name", "school_name")


def school_median_growth_percentile(percentiles: DataFrame) -> DataFrame:
    """Median conditional growth percentile per school, grade and subject.

    The exact median of whole percentiles keeps one count per distinct value
    (at most 99) per group, so the aggregation stays small for any school.
    """
    return percentiles.groupBy("district_name", "school_name", "grade_label", "subject_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("growth_percentile", 0.5).alias("median_growth_percentile"))


def district_kpis(detail: DataFrame, growth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The dashboard's Spring and growth headline figures per district and subject.

    Spring results and growth rows are tagged and aggregated together, so a
    district with only one kind still appears, without joining two sides.
    """
    mode, scale = rules.rounding, rules.score_scale
    spring = detail.where(F.col("window_id") == F.lit(SPRING)).select(
        "district_name", "subject_id", F.lit(True).alias("_spring"), "is_proficient", "is_at_risk")
    grow = growth.select("district_name", "subject_id", F.lit(True).alias("_growth"),
                         "scaled_growth", "growth_flag")
    tagged = spring.unionByName(grow, allowMissingColumns=True)
    agg = tagged.groupBy("district_name", "subject_id").agg(
        F.count("_spring").alias("n_spring"),
        F.count_if(F.col("_spring") & F.col("is_proficient")).alias("_prof"),
        F.count_if(F.col("_spring") & F.col("is_at_risk")).alias("_risk"),
        F.count("_growth").alias("n_growth"),
        F.sum(exact_units("scaled_growth", scale)).alias("_g"),
        F.count("scaled_growth").alias("_ng"),
        F.count_if(F.col("growth_flag") == F.lit(STRONG_GROWTH)).alias("_strong"))
    return agg.select(
        "district_name", "subject_id", "n_spring",
        round_ratio(F.col("_prof") * 100, "n_spring", 1, mode).alias("pct_proficient_spring"),
        round_ratio(F.col("_risk") * 100, "n_spring", 1, mode).alias("pct_at_risk_spring"),
        "n_growth",
        round_ratio("_g", F.col("_ng") * scale, 1, mode).alias("avg_growth"),
        round_ratio(F.col("_strong") * 100, "n_growth", 1, mode).alias("pct_strong_growth"))


def school_proficiency_change(detail: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fall and Spring % proficient per school and subject, and the change in points."""
    mode = rules.rounding
    rows = detail.where(F.col("window_id").isin(FALL, SPRING))
    fall, spring = F.col("window_id") == F.lit(FALL), F.col("window_id") == F.lit(SPRING)
    agg = rows.groupBy("school_id", "school_name", "subject_id").agg(
        F.count_if(fall).alias("n_fall"), F.count_if(spring).alias("n_spring"),
        F.count_if(fall & F.col("is_proficient")).alias("_pf"),
        F.count_if(spring & F.col("is_proficient")).alias("_ps"))
    out = agg.select("school_id", "school_name", "subject_id", "n_fall", "n_spring",
                     round_ratio(F.col("_pf") * 100, "n_fall", 1, mode).alias("pct_fall"),
                     round_ratio(F.col("_ps") * 100, "n_spring", 1, mode).alias("pct_spring"))
    return out.withColumn("change_points", round_difference("pct_spring", "pct_fall", 1, mode))


def approx_distinct_students(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct students tested per district (mergeable sketches)."""
    return detail.groupBy("district_name").agg(
        F.approx_count_distinct("student_id", rsd).cast("double").alias("n_students_approx"))


def approx_score_quantiles(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of scaled scores per subject, grade and window.

    percentile_approx keeps a bounded mergeable summary per group; its rank
    error is at most n / accuracy.
    """
    q = F.percentile_approx("scaled_score", [0.25, 0.5, 0.75], accuracy)
    agg = detail.where(F.col("scaled_score").isNotNull()).groupBy(
        "subject_id", "grade_label", "window_label").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("subject_id", "grade_label", "window_label", "n",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))


def school_anomalies(detail: DataFrame, min_n: int = 10, threshold: float = 3.0,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """School-grade-subject cells whose Spring mean is more than `threshold` SDs from peers.

    Cells are aggregated first; the comparison window then runs over at most
    one row per school for each grade and subject.
    """
    scale = rules.score_scale
    cells = (detail.where((F.col("window_id") == F.lit(SPRING)) & F.col("scaled_score").isNotNull())
             .groupBy("school_id", "grade_label", "subject_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(exact_units("scaled_score", scale)).alias("_u")))
    cells = cells.where(F.col("n") >= F.lit(min_n)).withColumn(
        "mean_score", F.col("_u") / (F.col("n") * F.lit(float(scale))))
    peers = Window.partitionBy("grade_label", "subject_id")
    mu, sd = F.avg("mean_score").over(peers), F.stddev_pop("mean_score").over(peers)
    scored = cells.withColumn("z", F.when(sd == 0, F.lit(None).cast("double"))
                              .otherwise((F.col("mean_score") - mu) / sd))
    return scored.where(F.abs(F.col("z")) > F.lit(threshold)).select(
        "school_id", "grade_label", "subject_id", "n", "mean_score", "z")


def window_participation_rates(dim_school: DataFrame, dim_student: DataFrame,
                               windows: DataFrame, fct: DataFrame,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of each school's roster students with any result in each testing window."""
    grid = dim_school.select("school_id").where(F.col("school_id").isNotNull()).distinct() \
        .select("school_id", F.explode(lookup_values(windows, "window_id")).alias("window_id"))
    enrolled = dim_student.select("school_id", "student_id").where(
        F.col("school_id").isNotNull() & F.col("student_id").isNotNull()).distinct()
    tested = fct.select("student_id", "window_id").where(F.col("student_id").isNotNull()).distinct()
    n_enrolled = enrolled.groupBy("school_id").agg(F.count(F.lit(1)).alias("n_enrolled"))
    n_tested = enrolled.join(tested, "student_id", "inner").groupBy("school_id", "window_id") \
        .agg(F.count(F.lit(1)).alias("n_tested"))
    out = grid.join(n_enrolled, "school_id", "left").join(n_tested, ["school_id", "window_id"], "left")
    ne = F.coalesce(F.col("n_enrolled"), F.lit(0)).cast("long")
    nt = F.coalesce(F.col("n_tested"), F.lit(0)).cast("long")
    return out.select("school_id", "window_id", ne.alias("n_enrolled"), nt.alias("n_tested"),
                      round_ratio(nt * 100, ne, 1, rules.rounding).alias("pct_tested"))


def growth_by_grade(growth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Statewide growth norms per grade and subject."""
    mode, scale = rules.rounding, rules.score_scale
    agg = growth.groupBy("grade_label", "subject_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact_units("scaled_growth", scale)).alias("_g"),
        F.count("scaled_growth").alias("_ng"),
        F.count_if(F.col("growth_flag") == F.lit(STRONG_GROWTH)).alias("_s"),
        F.count_if(F.col("growth_flag") == F.lit(DECLINING)).alias("_d"))
    return agg.select("grade_label", "subject_id", "n",
                      round_ratio("_g", F.col("_ng") * scale, 1, mode).alias("avg_growth"),
                      round_ratio(F.col("_s") * 100, "n", 1, mode).alias("pct_strong_growth"),
                      round_ratio(F.col("_d") * 100, "n", 1, mode).alias("pct_declining"))


def school_growth_vs_norm(growth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each school's mean Fall-to-Spring growth per grade and subject against the statewide norm.

    The norm is the statewide mean growth of the same grade and subject
    (as in growth_by_grade); points_vs_norm is the school mean minus the
    norm, both rounded to one decimal first.  Both means come from one
    aggregation each; the norm table is one row per grade and subject.
    """
    mode, scale = rules.rounding, rules.score_scale
    units = exact_units("scaled_growth", scale)
    school = growth.groupBy("district_name", "school_name", "grade_label", "subject_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(units).alias("_g"), F.count("scaled_growth").alias("_ng"))
    norm = growth.groupBy("grade_label", "subject_id").agg(
        F.sum(units).alias("_sg"), F.count("scaled_growth").alias("_sn"))
    joined = _null_safe_join(school, norm, ["grade_label", "subject_id"], "left")
    out = joined.select(
        "district_name", "school_name", "grade_label", "subject_id", "n",
        round_ratio("_g", F.col("_ng") * scale, 1, mode).alias("school_avg_growth"),
        round_ratio("_sg", F.col("_sn") * scale, 1, mode).alias("norm_avg_growth"))
    return out.withColumn("points_vs_norm",
                          round_difference("school_avg_growth", "norm_avg_growth", 1, mode))


def roster_result_reconciliation(dim_student: DataFrame, results: DataFrame,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per school: roster students, tested students, and the two kinds of mismatch.

    Tested students are those with a result of the school year taken at the
    school (the school recorded on the result).  n_tested_not_on_roster
    counts tested students the school's roster does not list;
    n_roster_tested_elsewhere counts roster students with a result of the
    year taken only at other schools.  All counts are of distinct students.
    """
    roster = dim_student.select("school_id", "student_id").where(
        F.col("school_id").isNotNull() & F.col("student_id").isNotNull()).distinct()
    tested = results.where((F.col("school_year") == F.lit(rules.school_year))
                           & F.col("school_id").isNotNull() & F.col("student_id").isNotNull()) \
        .select("school_id", "student_id").distinct()
    anywhere = tested.select("student_id").distinct()
    not_on_roster = tested.join(roster, ["school_id", "student_id"], "left_anti") \
        .select("school_id", F.lit(1).alias("_x"))
    elsewhere = roster.join(tested, ["school_id", "student_id"], "left_anti") \
        .join(anywhere, "student_id", "left_semi").select("school_id", F.lit(1).alias("_e"))
    tagged = (roster.select("school_id", F.lit(1).alias("_r"))
              .unionByName(tested.select("school_id", F.lit(1).alias("_t")), allowMissingColumns=True)
              .unionByName(not_on_roster, allowMissingColumns=True)
              .unionByName(elsewhere, allowMissingColumns=True))
    return tagged.groupBy("school_id").agg(
        F.count("_r").alias("n_roster"), F.count("_t").alias("n_tested"),
        F.count("_x").alias("n_tested_not_on_roster"), F.count("_e").alias("n_roster_tested_elsewhere"))


def subgroup_growth_gaps(growth_with_flags: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean Fall-to-Spring growth with and without each support flag, per district and subject.

    Input: growth rows carrying the support flags of their roster row.  One
    aggregation counts all three subgroups; null flags are in neither side.
    Means are of non-null growth, rounded to one decimal from exact tenths;
    gap_points is the difference of the rounded means.
    """
    mode, scale = rules.rounding, rules.score_scale
    units = exact_units("scaled_growth", scale)
    has_growth = F.col("scaled_growth").isNotNull()
    flags = {"ell": "is_ell", "iep": "has_iep", "frl": "is_frl"}
    aggs = []
    for name, col in flags.items():
        f = F.col(col)
        aggs += [F.count_if(f).alias(f"{name}_with"), F.count_if(~f).alias(f"{name}_without"),
                 F.sum(F.when(f, units)).alias(f"{name}_gw"),
                 F.sum(F.when(~f, units)).alias(f"{name}_gwo"),
                 F.count_if(f & has_growth).alias(f"{name}_nw"),
                 F.count_if(~f & has_growth).alias(f"{name}_nwo")]
    keys = ["district_name", "subject_id"]
    agg = growth_with_flags.groupBy(*keys).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("subgroup"), F.col(f"{name}_with").alias("n_with"),
                 F.col(f"{name}_without").alias("n_without"),
                 round_ratio(f"{name}_gw", F.col(f"{name}_nw") * scale, 1, mode).alias("avg_growth_with"),
                 round_ratio(f"{name}_gwo", F.col(f"{name}_nwo") * scale, 1, mode)
                 .alias("avg_growth_without"))
        for name in flags]))
    long = agg.select(*keys, rows.alias("_g")).select(*keys, "_g.*")
    return long.withColumn("gap_points",
                           round_difference("avg_growth_with", "avg_growth_without", 1, mode))


def school_value_added(growth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each school's mean Spring score against what its students' Fall scores predict.

    growth carries school_id.  The prediction is the least-squares line of
    Spring on Fall scores over all pairs of a grade and subject; pairs with a
    missing or impossible score are left out.  All sums are exact: pairs are
    summed once per school, grade and subject in whole score units, and the
    lines and school means follow from those few rows.
    """
    scale, wide = rules.score_scale, "decimal(38,0)"
    possible = [F.col(c).between(rules.score_min, rules.score_max) for c in ("fall_score", "spring_score")]
    x, y = (exact_units(c, scale) for c in ("fall_score", "spring_score"))
    cells = growth.where(possible[0] & possible[1]).groupBy("school_id", "subject_id", "grade_label").agg(
        F.min("school_name").alias("school_name"), F.count(F.lit(1)).cast(wide).alias("n"),
        *[F.sum(v.cast("decimal(20,0)")).cast(wide).alias(c)
          for c, v in {"x": x, "y": y, "xx": x * x, "xy": x * y}.items()])
    peers = Window.partitionBy("subject_id", "grade_label")
    n, sx, sy, sxx, sxy = (F.sum(c).over(peers).cast(wide) for c in ("n", "x", "y", "xx", "xy"))
    slope = F.coalesce(F.try_divide((n * sxy - sx * sy).cast("double"), (n * sxx - sx * sx).cast("double")), F.lit(0.0))
    lines = cells.withColumns({"_slope": slope, "_mean_x": sx.cast("double") / n.cast("double"),
                               "_mean_y": sy.cast("double") / n.cast("double")})
    expected = F.col("n").cast("double") * F.col("_mean_y") \
        + F.col("_slope") * (F.col("x").cast("double") - F.col("n").cast("double") * F.col("_mean_x"))
    schools = lines.groupBy("school_id", "subject_id").agg(
        F.min("school_name").alias("school_name"), F.sum("n").cast("long").alias("n"),
        F.sum("y").cast("double").alias("_y"), F.sum(expected).alias("_expected"))
    means = schools.select("school_id", "subject_id", "school_name", "n",
                           (F.col("_y") / F.col("n") / scale).alias("mean_spring_score"),
                           (F.col("_expected") / F.col("n") / scale).alias("expected_spring_score"))
    return means.withColumn("value_added", round_value(
        F.col("mean_spring_score") - F.col("expected_spring_score"), 1, rules.rounding))
