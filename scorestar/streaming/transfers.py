"""Send a transferred student's recent results to the new school while both feeds arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorestar.streaming.log import batch_log_writer, read_log, start_with_disk_state

SENT_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()), T.StructField("effective_at", T.TimestampType()),
    T.StructField("new_school_id", T.StringType()), T.StructField("result_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("subject_id", T.StringType()),
    T.StructField("window_id", T.StringType()), T.StructField("scaled_score", T.DoubleType()),
    T.StructField("percentile_rank", T.IntegerType()), T.StructField("known_at", T.TimestampType()),
])


def _days(n: int) -> Column:
    """A span of n times 24 hours; a span in days would shift with daylight saving time."""
    return F.make_dt_interval(hours=F.lit(24 * n))


def transfer_scores(results: DataFrame, changes: DataFrame, target_dir: str, checkpoint_dir: str, days_back: int = 90,
                    max_delay: int = 180, trigger=None):
    """Start pairing transfers with the results of the days_back days before them.

    results and changes are streams; either may run ahead.  Rows that reach
    their feed more than max_delay days after the event are left out.  That
    bounds how long a partner can still arrive, so the state forgets rows once
    both feeds have passed that time.  Copies of a row count once.
    """
    delay = f"{24 * max_delay} hours"
    versions = results.where(F.col("student_id").isNotNull() & (F.col("loaded_at") - F.col("completed_at") <= _days(max_delay))) \
        .select("student_id", "result_id", "loaded_at", "completed_at", "subject_id", "window_id", "scaled_score", "percentile_rank") \
        .withWatermark("completed_at", delay).dropDuplicates(["result_id", "loaded_at", "completed_at"])
    transfers = changes.where((F.col("change_reason") == "transfer")
                              & (F.col("recorded_at") - F.col("effective_at") <= _days(max_delay))) \
        .select(F.col("student_id").alias("_student"), "effective_at", F.col("school_id").alias("new_school_id"), "recorded_at") \
        .withWatermark("effective_at", delay).dropDuplicates(["_student", "effective_at"])
    sent = versions.join(transfers, (F.col("student_id") == F.col("_student")) & (F.col("completed_at") < F.col("effective_at"))
                         & (F.col("completed_at") >= F.col("effective_at") - _days(days_back))) \
        .withColumn("known_at", F.greatest("recorded_at", "loaded_at")).select(*SENT_SCHEMA.fieldNames())
    return start_with_disk_state(results.sparkSession, sent.writeStream.outputMode("append")
                                 .foreachBatch(batch_log_writer(target_dir))
                                 .option("checkpointLocation", checkpoint_dir)
                                 .trigger(**(trigger or {"availableNow": True})))


def sent_scores(spark: SparkSession, target_dir: str) -> DataFrame:
    """All results sent to new schools so far."""
    return read_log(spark, target_dir, SENT_SCHEMA).select(*SENT_SCHEMA.fieldNames())
