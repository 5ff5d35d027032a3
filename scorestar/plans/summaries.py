"""Small summaries of each delivery of results, stored once and answered from ever after.

Score summaries count every score of a delivery.  Scores have one decimal and a
fixed range, so a summary stays small however many students are tested, and
summaries add up.  Student summaries are theta sketches of the students tested
in a district and round, which can be united and intersected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestar.plans.incremental import load_day
from scorestar.streaming.log import try_read_log

DELIVERY = ["school_year", "subject_id", "window_id"]
ROUND = ["school_year", "window_id"]
#: Base-2 logarithm of the students that a sketch keeps; the estimates are off by about 1/sqrt(2^n).
SKETCH_SIZE = 12


def add_deliveries(results: DataFrame, path: str, summarise) -> None:
    """Store the summaries of all days after the last one stored; earlier results are not read again.

    summarise turns results with a column delivery_date into summary rows.  A
    day is delivered whole, so it is summarised once.
    """
    stored = try_read_log(results.sparkSession, path)
    last = stored.agg(F.max("delivery_date")).first()[0] if stored is not None else None
    day = load_day("loaded_at")
    new = results if last is None else results.where(day > F.lit(last))
    summarise(new.withColumn("delivery_date", day)).write.mode("append").parquet(path)


def score_counts(results: DataFrame) -> DataFrame:
    """How often each score occurs in each delivery."""
    scored = results.where(F.col("scaled_score").isNotNull())
    return scored.groupBy("delivery_date", *DELIVERY, "scaled_score").agg(F.count(F.lit(1)).alias("n"))


def _drifts(counts: pd.DataFrame) -> pd.DataFrame:
    scores, place = np.unique(counts["scaled_score"], return_inverse=True)
    counts, before, rows = counts.assign(place=place), np.zeros(len(scores), np.int64), []
    for day, own in counts.groupby("delivery_date", sort=True):
        now = np.bincount(own["place"], own["n"], len(scores)).astype(np.int64)
        shares, n = now.cumsum() / now.sum(), int(now.sum())
        drift = np.abs(shares - before.cumsum() / before.sum()).max() if before.any() else None
        rows.append((day, *own[DELIVERY].iloc[0], n, scores[np.searchsorted(now.cumsum(), (n + 1) // 2)], drift))
        before += now
    return pd.DataFrame(rows, columns=["delivery_date", *DELIVERY, "n", "median_score", "drift"])


def delivery_score_drift(spark: SparkSession, path: str) -> DataFrame:
    """Each delivery's scores against all earlier ones of its year, subject and window, from the stored summaries.

    drift is the greatest difference between the shares of scores up to any
    point, null for a first delivery.
    """
    return spark.read.parquet(path).groupBy(*DELIVERY).applyInPandas(
        _drifts, "delivery_date date, school_year string, subject_id string, window_id string, n long, "
                 "median_score double, drift double")


def student_sketches(schools: DataFrame):
    """Summarises results as one sketch of the students tested per day, district and round."""
    districts = schools.select("school_id", "district_id")

    def run(results: DataFrame) -> DataFrame:
        tested = results.where(F.col("student_id").isNotNull()).join(districts, "school_id")
        return tested.groupBy("delivery_date", "district_id", *ROUND).agg(
            F.theta_sketch_agg("student_id", SKETCH_SIZE).alias("students"))

    return run


def cohort_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Students of each district tested in both of two rounds, and in either, estimated from the stored sketches."""
    rounds = spark.read.parquet(path).groupBy("district_id", *ROUND).agg(
        F.theta_union_agg("students", SKETCH_SIZE).alias("students"))
    a, b = (rounds.withColumnsRenamed({c: f"{c}_{side}" for c in [*ROUND, "students"]}) for side in "ab")
    pairs = a.join(b, "district_id").where(F.struct("school_year_a", "window_id_a") < F.struct("school_year_b", "window_id_b"))
    size = F.theta_sketch_estimate
    estimates = {"n_a": size("students_a"), "n_b": size("students_b"),
                 "n_both": size(F.theta_intersection("students_a", "students_b")),
                 "n_either": size(F.theta_union("students_a", "students_b", SKETCH_SIZE))}
    return pairs.select("district_id", *[f"{c}_{side}" for side in "ab" for c in ROUND],
                        *[n.cast("double").alias(name) for name, n in estimates.items()])
