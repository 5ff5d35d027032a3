"""Streaming upkeep of every student's current enrolment state from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorestar.operators.versions import latest_versions
from scorestar.streaming.log import read_current, start_with_disk_state, write_batch, write_snapshot

ROSTER_COLUMNS = ["student_id", "school_id", "grade_level", "ell_flag", "iep_flag", "frl_flag",
                  "change_reason", "effective_at"]
ROSTER_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()), T.StructField("school_id", T.StringType()),
    T.StructField("grade_level", T.IntegerType()), T.StructField("ell_flag", T.BooleanType()),
    T.StructField("iep_flag", T.BooleanType()), T.StructField("frl_flag", T.BooleanType()),
    T.StructField("change_reason", T.StringType()), T.StructField("effective_at", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
])


def _newest_states(rows: DataFrame) -> DataFrame:
    keyed = rows.withColumn("_order", F.struct("effective_at", "recorded_at"))
    return latest_versions(keyed, key="student_id", order="_order").drop("_order")


def roster_current(feed_stream: DataFrame, target_dir: str, checkpoint_dir: str, trigger=None,
                   compact_every: int = 50):
    """Start keeping the current enrolment state per student.

    A streaming aggregation holds, per student, the change with the greatest
    (effective_at, recorded_at) in its checkpointed state; every micro-batch
    emits the students it touched (update mode) into the roster's log.  A
    late change with an older effective time never wins the max.
    """
    state = F.struct("effective_at", "recorded_at", "school_id", "grade_level", "ell_flag",
                     "iep_flag", "frl_flag", "change_reason")
    current = feed_stream.groupBy("student_id").agg(F.max(state).alias("_s")).select(
        "student_id", "_s.*")

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target_dir, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            write_snapshot(batch.sparkSession, target_dir, _newest_states, ROSTER_SCHEMA, batch_id)

    return start_with_disk_state(feed_stream.sparkSession, current.writeStream.outputMode("update")
                                 .foreachBatch(run)
                                 .option("checkpointLocation", checkpoint_dir)
                                 .trigger(**(trigger or {"availableNow": True})))


def current_roster(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row per student: the latest state upserted so far."""
    return read_current(spark, target_dir, _newest_states, ROSTER_SCHEMA).select(*ROSTER_COLUMNS)
