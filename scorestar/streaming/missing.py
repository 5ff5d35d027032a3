"""Alert on students without a result when a testing window closes, and settle alerts when results arrive late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorestar.config import DEFAULT_RULES
from scorestar.streaming.log import read_log, start_with_disk_state, write_batch

TESTED_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()), T.StructField("subject_id", T.StringType()),
    T.StructField("window_id", T.StringType()), T.StructField("in_time", T.BooleanType()),
    T.StructField("late_at", T.TimestampType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("loaded_at", T.TimestampType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()), T.StructField("subject_id", T.StringType()),
    T.StructField("window_id", T.StringType()), T.StructField("closed_at", T.TimestampType()),
])
KEY = ["student_id", "subject_id", "window_id"]


def closing_times(windows: DataFrame, days_open: int) -> dict[str, dt.datetime]:
    """When each testing window closes: 00:00 UTC, days_open days after its test date.  Windows are a fixed lookup."""
    return {r["window_id"]: dt.datetime.combine(r["test_date"], dt.time(), dt.timezone.utc) + dt.timedelta(days=days_open)
            for r in windows.select("window_id", "test_date").dropna().distinct().collect()}


def missing_result_alerts(results: DataFrame, students: DataFrame, subjects: DataFrame, windows: DataFrame, target_dir: str,
                          checkpoint_dir: str, school_year: str = DEFAULT_RULES.school_year, days_open: int = 21, trigger=None):
    """Start alerting on roster students without a result in a subject when a window closes.

    results is a stream in the order of loaded_at; a window closes with the
    first batch that reaches its closing time.  Every batch stores who was
    tested.  Only a batch that closes a window compares the roster with what is
    stored, so the others cost no more than their own rows, and no student
    needs a row of their own to be noticed.
    """
    closing = closing_times(windows, days_open)
    times = F.create_map(*[F.lit(x) for pair in closing.items() for x in pair]) if closing else None
    tested_dir, progress_dir, alerts_dir = (f"{target_dir}/{name}" for name in ("tested", "progress", "alerts"))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = batch.where(F.col("school_year") == school_year).withColumn("_closed", times[F.col("window_id")]) \
            .where(F.col("_closed").isNotNull() & F.col("student_id").isNotNull())
        in_time = F.col("loaded_at") < F.col("_closed")
        write_batch(own.groupBy(*KEY).agg(F.max(in_time).alias("in_time"),
                                          F.min(F.when(~in_time, F.col("loaded_at"))).alias("late_at")), tested_dir, batch_id)
        # A replayed batch starts from the progress of the batches before it, and so closes the same windows again.
        before = read_log(spark, progress_dir, PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id)
        write_batch(batch.agg(F.max("loaded_at").alias("loaded_at")), progress_dir, batch_id)
        now = read_log(spark, progress_dir, PROGRESS_SCHEMA).where(F.col("batch_id") <= batch_id)
        reached = [df.select(F.unix_micros(F.max("loaded_at"))).first()[0] for df in (before, now)]
        closed = {window: at for window, at in closing.items()
                  if reached[1] is not None and (reached[0] or 0) < at.timestamp() * 1e6 <= reached[1]}
        write_batch(_without_result(spark, closed), alerts_dir, batch_id)

    def _without_result(spark: SparkSession, closed: dict[str, dt.datetime]) -> DataFrame:
        known = [r[0] for r in subjects.select("subject_id").dropna().distinct().collect()]
        if not closed or not known:
            return spark.createDataFrame([], ALERT_SCHEMA)
        due = F.explode(F.array(*[F.struct(F.lit(s).alias("subject_id"), F.lit(w).alias("window_id"), F.lit(at).alias("closed_at"))
                                  for s in known for w, at in closed.items()]))
        expected = students.where(F.col("student_id").isNotNull()).select("student_id").distinct() \
            .select("student_id", due.alias("due")).select("student_id", "due.*")
        tested = read_log(spark, tested_dir, TESTED_SCHEMA).where(F.col("in_time") & F.col("window_id").isin(*closed))
        return expected.join(tested, KEY, "left_anti")

    return start_with_disk_state(results.sparkSession, results.writeStream.foreachBatch(run)
                                 .option("checkpointLocation", checkpoint_dir)
                                 .trigger(**(trigger or {"availableNow": True})))


def missing_results(spark: SparkSession, target_dir: str) -> DataFrame:
    """All alerts so far, with the time at which a late result settled them (null while open)."""
    alerts = read_log(spark, f"{target_dir}/alerts", ALERT_SCHEMA).drop("batch_id")
    late = read_log(spark, f"{target_dir}/tested", TESTED_SCHEMA).where("late_at IS NOT NULL") \
        .groupBy(*KEY).agg(F.min("late_at").alias("resolved_at"))
    return alerts.join(late, KEY, "left").select(*KEY, "closed_at", "resolved_at")
