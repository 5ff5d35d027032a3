"""Predictive models on Fall results: Spring risk, Spring score, and school peer groups.

Features are built with DataFrame aggregations (one row per student and
subject), and the models are Spark ML estimators, so training and scoring
run distributed over the units, never on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestar.config import FALL, SPRING, READING, DEFAULT_RULES, Rules
from scorestar.session import checkpoint_root, work_dir

FEATURES = [
    "fall_score_clamped", "fall_score_missing", "fall_pr", "fall_pr_missing", "fall_min_pr",
    "fall_at_risk", "fall_urgent", "fall_attempts", "is_reading", "grade", "grade_missing",
    "ell", "iep", "frl", "flags_missing", "other_pr", "other_pr_missing",
]


def unit_features(fct: DataFrame, dim_student: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One feature row per (student_id, subject_id) with a Fall fact row.

    Only Fall results and the roster are used.  Scores are clamped to the
    norm range so impossible values do not dominate; missing values get an
    indicator and a neutral fill.  Results without a student id form a unit per
    subject, scored on what their Fall rows tell.
    """
    fall = fct.where(F.col("window_id") == F.lit(FALL))
    lo, hi = rules.norm_score_lo, rules.norm_score_hi
    valid_score = F.when(F.col("scaled_score").between(lo, hi), F.col("scaled_score"))
    units = fall.groupBy("student_id", "subject_id").agg(
        F.avg("scaled_score").alias("fall_score"),
        F.avg(valid_score).alias("_valid_score"),
        F.avg("percentile_rank").alias("_pr"),
        F.sum("percentile_rank").alias("_pr_sum"),
        F.count("percentile_rank").alias("_pr_n"),
        F.min("percentile_rank").alias("_min_pr"),
        F.max(F.col("is_at_risk").cast("int")).alias("_risk"),
        F.max((F.col("benchmark_category") == F.lit("Urgent Intervention")).cast("int")).alias("_urgent"),
        F.count(F.lit(1)).alias("fall_attempts"))
    roster = dim_student.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.avg(F.when(F.col("grade_level").between(rules.grade_min, rules.grade_max),
                     F.col("grade_level"))).alias("_grade"),
        F.max(F.col("is_ell").cast("int")).alias("_ell"),
        F.max(F.col("has_iep").cast("int")).alias("_iep"),
        F.max(F.col("is_frl").cast("int")).alias("_frl"))
    # The student's Fall percentile in the other subjects: a second, independent
    # reading of the same child's standing.
    student = units.groupBy("student_id").agg(F.sum("_pr_sum").alias("_all_sum"),
                                              F.sum("_pr_n").alias("_all_n"))
    other = (F.col("_all_sum") - F.coalesce("_pr_sum", F.lit(0))) / \
        (F.col("_all_n") - F.col("_pr_n"))
    rows = units.join(student, "student_id", "left").join(roster, "student_id", "left") \
        .withColumn("_other", F.when(F.col("_all_n") > F.col("_pr_n"), other))
    return rows.select(
        "student_id", "subject_id", "fall_score",
        F.coalesce("_valid_score", F.lit((lo + hi) / 2)).alias("fall_score_clamped"),
        F.col("_valid_score").isNull().cast("double").alias("fall_score_missing"),
        F.coalesce("_pr", F.lit(50.0)).alias("fall_pr"),
        F.col("_pr").isNull().cast("double").alias("fall_pr_missing"),
        F.coalesce(F.col("_min_pr").cast("double"), F.lit(50.0)).alias("fall_min_pr"),
        F.coalesce(F.col("_risk").cast("double"), F.lit(0.0)).alias("fall_at_risk"),
        F.coalesce(F.col("_urgent").cast("double"), F.lit(0.0)).alias("fall_urgent"),
        F.col("fall_attempts").cast("double").alias("fall_attempts"),
        (F.col("subject_id") == F.lit(READING)).cast("double").alias("is_reading"),
        F.coalesce("_grade", F.lit(4.0)).alias("grade"),
        F.col("_grade").isNull().cast("double").alias("grade_missing"),
        F.coalesce(F.col("_ell").cast("double"), F.lit(0.0)).alias("ell"),
        F.coalesce(F.col("_iep").cast("double"), F.lit(0.0)).alias("iep"),
        F.coalesce(F.col("_frl").cast("double"), F.lit(0.0)).alias("frl"),
        (F.col("_ell").isNull() | F.col("_iep").isNull() | F.col("_frl").isNull())
        .cast("double").alias("flags_missing"),
        F.coalesce(F.col("_other").cast("double"), F.lit(50.0)).alias("other_pr"),
        F.col("_other").isNull().cast("double").alias("other_pr_missing"))


def spring_labels(fct: DataFrame) -> DataFrame:
    """Per unit: at risk in Spring (any Spring row at risk) and mean Spring score."""
    spring = fct.where((F.col("window_id") == F.lit(SPRING)) & F.col("student_id").isNotNull())
    return spring.groupBy("student_id", "subject_id").agg(
        F.max(F.coalesce(F.col("is_at_risk"), F.lit(False)).cast("double")).alias("label"),
        F.avg("scaled_score").alias("spring_score"))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="_raw")


def fit_at_risk_model(train: DataFrame) -> PipelineModel:
    """Logistic regression of Spring risk on the Fall features (rows need a label)."""
    pipe = Pipeline(stages=[
        _assembler(), StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)])
    return pipe.fit(train)


def score_at_risk(model: PipelineModel, units: DataFrame) -> DataFrame:
    scored = model.transform(units)
    return scored.select("student_id", "subject_id",
                         vector_to_array("probability")[1].alias("p_at_risk"))


def at_risk_classifier(fct: DataFrame, dim_student: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Probability that each Fall-tested student and subject is at risk in Spring.

    Trained on every unit whose Spring outcome is known, and applied to all.
    """
    units = unit_features(fct, dim_student, rules).persist()
    labelled = units.join(spring_labels(fct).select("student_id", "subject_id", "label"),
                          ["student_id", "subject_id"], "inner")
    model = fit_at_risk_model(labelled)
    units.unpersist()
    return score_at_risk(model, units)


def fit_spring_model(train: DataFrame) -> PipelineModel:
    """Robust (Huber) linear model of the Fall-to-Spring change; rows need spring_score."""
    rows = train.withColumn("_delta", F.col("spring_score") - F.col("fall_score_clamped"))
    pipe = Pipeline(stages=[
        _assembler(), StandardScaler(inputCol="_raw", outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="_delta", predictionCol="_pred_delta",
                         loss="huber", maxIter=200, regParam=0.0)])
    return pipe.fit(rows)


def score_spring(model: PipelineModel, units: DataFrame) -> DataFrame:
    scored = model.transform(units)
    return scored.select("student_id", "subject_id",
                         (F.col("fall_score_clamped") + F.col("_pred_delta"))
                         .alias("predicted_spring_score"))


def spring_score_forecast(fct: DataFrame, dim_student: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Forecast Spring scaled score per student and subject from Fall results and roster.

    The units are stored first, each with its Spring score where there is one:
    every step of the training and the forecast read them again.
    """
    units = unit_features(fct, dim_student, rules).where(F.col("fall_score").isNotNull())
    targets = spring_labels(fct).where(F.col("spring_score").isNotNull()) \
        .select("student_id", "subject_id", "spring_score")
    path = work_dir(fct.sparkSession, "spring_forecast")
    units.join(targets, ["student_id", "subject_id"], "left").write.parquet(path)
    stored = fct.sparkSession.read.parquet(path)
    model = fit_spring_model(stored.where(F.col("spring_score").isNotNull()))
    return score_spring(model, stored)


def school_profiles(detail: DataFrame, growth: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per school: Spring % proficient, mean growth, share of results with a support need.

    growth carries the school_id of each row, so schools of one name stay apart.
    """
    spring = F.col("window_id") == F.lit(SPRING)
    # One pass over the results counts per name of a school; a school's few names then share its totals.
    counts = detail.groupBy("school_id", "school_name", "district_name").agg(
        F.count_if(spring).alias("_n"), F.count_if(spring & F.col("is_proficient")).alias("_proficient"),
        F.count_if(spring & F.col("has_support_need")).alias("_support"))
    school = Window.partitionBy("school_id")
    n, proficient, support = (F.sum(c).over(school) for c in ("_n", "_proficient", "_support"))
    schools = counts.select("school_id", "school_name", "district_name", n.alias("n_spring"),
                            proficient.alias("_proficient"), support.alias("_support")).where("n_spring > 0")
    g = growth.groupBy("school_id").agg(F.avg("scaled_growth").alias("avg_growth"))
    return schools.join(g, "school_id", "left").select(
        "school_id", "school_name", "district_name", "n_spring",
        (F.col("_proficient") * 100 / F.col("n_spring")).alias("pct_proficient"),
        F.coalesce("avg_growth", F.lit(0.0)).alias("avg_growth"),
        (F.col("_support") * 100 / F.col("n_spring")).alias("pct_support_need"))


def school_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Peer groups of schools by k-means on standardised profile measures.

    The profiles, one row per school, are stored first: each step of the
    training reads them again.
    """
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.checkpoint()
    cols = ["pct_proficient", "avg_growth", "pct_support_need"]
    n = profiles.limit(k).count()
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=max(1, min(k, n)), seed=seed)])
    model = pipe.fit(profiles)
    return model.transform(profiles).select(
        "school_id", "school_name", "district_name", F.col("cluster").cast("int").alias("cluster"),
        *cols, "n_spring")
