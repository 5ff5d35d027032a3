"""Streaming jobs over the result extract: current versions, live counts, late alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorestar.config import AT_ABOVE, AT_RISK_CATEGORIES, DEFAULT_RULES
from scorestar.operators.versions import RESULT_COLUMNS, latest_versions, MICROS_PER_HOUR, MICROS_PER_DAY
from scorestar.schemas import ASSESSMENT_RESULTS
from scorestar.streaming.log import (
    read_current, read_log, start_with_disk_state, try_read_log, write_batch, write_snapshot,
)


# Current version of every result ------------------------------------------

def _newest_results(rows: DataFrame) -> DataFrame:
    return latest_versions(rows.select(*RESULT_COLUMNS))


def upsert_results(results_stream: DataFrame, target_dir: str, checkpoint_dir: str, trigger=None,
                   compact_every: int = 50):
    """Start the upsert of the result stream into the current-version table.

    Each micro-batch is reduced to its newest version per result_id and
    written as one partition of the target's log; the current table is the
    newest version per result_id over the log (see current_results), so an
    older version arriving late never replaces a newer one and repeats add
    nothing.  Every `compact_every` batches the log is compacted into a
    snapshot, so reading the table costs the snapshot plus the recent log.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(_newest_results(batch), target_dir, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            write_snapshot(batch.sparkSession, target_dir, _newest_results, ASSESSMENT_RESULTS,
                           batch_id)

    return (results_stream.writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_results(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current version of every result upserted so far."""
    return read_current(spark, target_dir, _newest_results, ASSESSMENT_RESULTS)


# Live proficiency counts ----------------------------------------------------

COUNT_KEYS = ["school_id", "subject_id", "window_id"]
COUNTS_SCHEMA = T.StructType([
    T.StructField("school_id", T.StringType()), T.StructField("subject_id", T.StringType()),
    T.StructField("window_id", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("n_proficient", T.LongType()), T.StructField("n_at_risk", T.LongType()),
])
VERSION_COLUMNS = ["result_id", "loaded_at", "school_year", *COUNT_KEYS, "benchmark_category"]
VERSION_SCHEMA = T.StructType([f for f in ASSESSMENT_RESULTS.fields if f.name in VERSION_COLUMNS])


def _newest_counted_versions(rows: DataFrame) -> DataFrame:
    return latest_versions(rows.select(*VERSION_COLUMNS))


def _signed_counts(rows: DataFrame, school_year: str, sign: int) -> DataFrame:
    cat = F.col("benchmark_category")
    counted = rows.where(F.col("school_year") == F.lit(school_year))
    return counted.select(*COUNT_KEYS, F.lit(sign).cast("long").alias("n"),
                          F.when(cat == F.lit(AT_ABOVE), sign).otherwise(0).cast("long")
                          .alias("n_proficient"),
                          F.when(cat.isin(*AT_RISK_CATEGORIES), sign).otherwise(0).cast("long")
                          .alias("n_at_risk"))


def live_proficiency(results_stream: DataFrame, target_dir: str, checkpoint_dir: str,
                     school_year: str = DEFAULT_RULES.school_year, trigger=None,
                     compact_every: int = 50):
    """Start the live proficiency counts per tested school, subject and window.

    Each micro-batch is reduced to its newest version per result and compared
    with the version each of those results is currently counted under (from
    the versions log of earlier batches).  Where the batch brings a newer
    version, the old version's counts are retracted and the new one's added;
    the batch's count changes are folded into the previous count snapshot
    (a table of schools x subjects x windows, small) and published under the
    batch id.  Only earlier batches are read, so a replayed batch rewrites
    the same rows.
    """
    versions_dir = f"{target_dir}/versions"
    counts_dir = f"{target_dir}/counts"

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch's newest versions feed two writes; keep them for the batch's duration.
        new = latest_versions(batch.select(*VERSION_COLUMNS)).persist()
        changed = new.select(*[F.col(c) for c in VERSION_COLUMNS if c != "result_id"])
        change = _signed_counts(changed, school_year, 1)
        if try_read_log(spark, versions_dir) is not None:
            counted = read_current(spark, versions_dir, _newest_counted_versions, VERSION_SCHEMA,
                                   before=batch_id)
            prev = counted.join(new.select("result_id"), "result_id", "left_semi")
            pair = new.alias("n").join(prev.alias("p"), "result_id", "left")
            newer = F.col("p.loaded_at").isNull() | (F.col("n.loaded_at") > F.col("p.loaded_at"))
            moved = pair.where(newer)
            retract = moved.where(F.col("p.loaded_at").isNotNull()).select(
                *[F.col(f"p.{c}").alias(c) for c in VERSION_COLUMNS if c != "result_id"])
            add = moved.select(*[F.col(f"n.{c}").alias(c) for c in VERSION_COLUMNS if c != "result_id"])
            change = _signed_counts(retract, school_year, -1).unionByName(
                _signed_counts(add, school_year, 1))
        counts = try_read_log(spark, counts_dir)
        if counts is not None:
            last = counts.where(F.col("batch_id") < batch_id).select(F.max("batch_id")).first()[0]
            if last is not None:
                previous = counts.where(F.col("batch_id") == last).select(*COUNTS_SCHEMA.fieldNames())
                change = previous.unionByName(change)
        folded = change.groupBy(*COUNT_KEYS).agg(
            *[F.sum(c).cast("long").alias(c) for c in ("n", "n_proficient", "n_at_risk")])
        write_batch(new, versions_dir, batch_id)
        write_batch(folded.where(F.col("n") != 0), counts_dir, batch_id)
        new.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            write_snapshot(spark, versions_dir, _newest_counted_versions, VERSION_SCHEMA, batch_id)

    return (results_stream.writeStream.foreachBatch(fold)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_proficiency(spark: SparkSession, target_dir: str) -> DataFrame:
    """The latest published count snapshot."""
    log = read_log(spark, f"{target_dir}/counts", COUNTS_SCHEMA)
    last = log.select(F.max("batch_id")).scalar()
    return log.where(F.col("batch_id") == last).select(*COUNTS_SCHEMA.fieldNames())


# Late result alerts ---------------------------------------------------------

ALERT_COLUMNS = ["result_id", "school_id", "window_id", "completed_at", "loaded_at", "delay_hours"]
ALERT_SCHEMA = T.StructType([
    T.StructField("result_id", T.StringType()), T.StructField("school_id", T.StringType()),
    T.StructField("window_id", T.StringType()), T.StructField("completed_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("delay_hours", T.LongType()),
])


def late_result_alerts(results_stream: DataFrame, target_dir: str, checkpoint_dir: str,
                       max_delay_days: int = 14, trigger=None):
    """Start alerting on results whose first delivery came more than max_delay after the test.

    A streaming aggregation keyed by result_id keeps, in the checkpointed
    state store, the earliest-loaded row of every result and the first and
    latest micro-batch that touched it (the batch timestamp, which a replayed
    batch reuses).  Each batch emits the results it touched; those first seen
    in this very batch and delivered too late become alerts.  Later versions
    of a result only touch an existing key, so they never alert again, and a
    batch costs only its own keys' state lookups.
    """
    max_delay = max_delay_days * MICROS_PER_DAY
    stamped = results_stream.withColumn("_batch_ts", F.current_timestamp())
    state = stamped.groupBy("result_id").agg(
        F.min(F.struct("loaded_at", "completed_at", "school_id", "window_id")).alias("_first"),
        F.min("_batch_ts").alias("_first_batch"), F.max("_batch_ts").alias("_last_batch"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        first = batch.where(F.col("_first_batch") == F.col("_last_batch")).select(
            "result_id", "_first.*")
        delay = F.unix_micros("loaded_at") - F.unix_micros("completed_at")
        late = first.where(delay > F.lit(max_delay)).select(
            "result_id", "school_id", "window_id", "completed_at", "loaded_at",
            F.floor(delay / F.lit(MICROS_PER_HOUR)).cast("long").alias("delay_hours"))
        write_batch(late, f"{target_dir}/alerts", batch_id)

    return start_with_disk_state(results_stream.sparkSession, state.writeStream.outputMode("update")
                                 .foreachBatch(alert)
                                 .option("checkpointLocation", checkpoint_dir)
                                 .trigger(**(trigger or {"availableNow": True})))


def read_alerts(spark: SparkSession, target_dir: str) -> DataFrame:
    """All alerts raised so far, one per result."""
    return read_log(spark, f"{target_dir}/alerts", ALERT_SCHEMA).select(*ALERT_COLUMNS)
