"""Incremental upkeep of the assessment fact from daily extract batches.

Each run merges only the rows loaded after the last merged one, to the
microsecond, so several deliveries on one day all arrive: the new rows are
reduced to the newest version per result, enriched like the fact, and written
into the fact's change log as one partition per merge run (a re-run of the same
rows overwrites its own partition, so it is harmless).  The last merged load
time is then recorded.  The current fact is the newest version per result_id over the
log; `compact_fact` writes it as a snapshot, and later reads combine the
newest snapshot with only the log written after it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestar.operators import history
from scorestar.operators.joins import bounded_broadcast, spread_null_key
from scorestar.operators.star import proficiency_flags
from scorestar.operators.versions import latest_versions
from scorestar.streaming.log import try_read_log

FACT_COLUMNS = ["result_id", "student_id", "school_id", "subject_id", "window_id", "window_sort",
                "school_year", "scaled_score", "percentile_rank", "benchmark_category",
                "is_proficient", "is_at_risk", "loaded_at"]
SECONDS_PER_DAY = 86_400


def load_day(col: str = "loaded_at"):
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / F.lit(SECONDS_PER_DAY))
                                 .cast("int"))


def _paths(state_dir: str) -> tuple[str, str]:
    return os.path.join(state_dir, "log"), os.path.join(state_dir, "progress")


def last_merged(spark: SparkSession, state_dir: str):
    """The last load time merged into the fact (microseconds since 1970), or None before the first run."""
    _, progress = _paths(state_dir)
    try:
        rows = spark.read.parquet(progress).select(F.max("last_loaded").alias("last_loaded")).collect()
    except Exception as err:  # no progress written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return rows[0]["last_loaded"]


def enrich(batch: DataFrame, students: DataFrame, windows: DataFrame) -> DataFrame:
    """Newest version per result in the batch, with roster school, window order and flags."""
    latest = latest_versions(batch)
    roster = students.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.max("school_id").alias("_roster_school")).withColumnRenamed("student_id", "_sid")
    win = bounded_broadcast(windows.select("window_id", "window_sort"))
    keyed = latest.withColumn("_key", spread_null_key(F.col("student_id"), F.col("result_id")))
    rows = keyed.join(roster, keyed["_key"] == roster["_sid"], "left").join(win, "window_id", "left")
    return rows.select("result_id", "student_id", F.col("_roster_school").alias("school_id"),
                       "subject_id", "window_id", F.col("window_sort").cast("int").alias("window_sort"),
                       "school_year", "scaled_score", "percentile_rank", "benchmark_category",
                       *proficiency_flags(), "loaded_at")


def loaded_between(results: DataFrame, after: int | None, until_day=None) -> DataFrame:
    """Rows loaded after a time (microseconds) and up to the end of a UTC day, filtered at the scan."""
    if after is not None:
        results = results.where(F.col("loaded_at") > F.timestamp_micros(F.lit(after)))
    if until_day is not None:
        end = (until_day - dt.date(1970, 1, 1)).days + 1
        results = results.where(F.col("loaded_at") < F.timestamp_seconds(F.lit(end * SECONDS_PER_DAY)))
    return results


def merge_batches(results: DataFrame, students: DataFrame, windows: DataFrame, state_dir: str,
                  until_day=None) -> list:
    """Merge every row loaded after the last merged one (up to the end of until_day) into the fact log.

    Returns the load days that had new rows.  They are merged in one pass:
    newest-version merging is order independent, so several pending deliveries
    give the same state as one at a time.  Only pending rows leave the scan.
    """
    spark = results.sparkSession
    log, progress = _paths(state_dir)
    pending = loaded_between(results, last_merged(spark, state_dir), until_day)
    seen = pending.groupBy(load_day().alias("day")).agg(F.max(F.unix_micros("loaded_at")).alias("last")).collect()
    days = sorted(r["day"] for r in seen if r["day"] is not None)
    if not days:
        return []
    through = max(r["last"] for r in seen if r["day"] is not None)
    # One log partition per merge run, named by the last load time it covers: a
    # daily run writes one partition, a catch-up over many days still one,
    # and a re-run of the same pending rows overwrites its own partition.
    rows = enrich(pending, students, windows) \
        .withColumn("merged_through", F.lit(through))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("merged_through").parquet(log))
    # Progress is appended, one marker per run; the last merged load time is the greatest.
    spark.createDataFrame([(through,)], "last_loaded long").coalesce(1).write.mode("append") \
        .parquet(progress)
    return days


def _latest_snapshot(spark: SparkSession, state_dir: str):
    """(day, rows) of the newest compacted snapshot, or (None, None) before the first."""
    try:
        snaps = spark.read.parquet(os.path.join(state_dir, "snapshots"))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None, None
        raise
    through = snaps.select(F.max("through")).first()[0]
    return through, snaps.where(F.col("through") == F.lit(through)).select(*FACT_COLUMNS)


def current_fact(spark: SparkSession, state_dir: str) -> DataFrame:
    """The fact as of the last merge: newest version per result_id.

    Reads the newest compacted snapshot (if any) and only the log partitions
    merged after it, so the cost of a read stays bounded by the snapshot plus
    the recent log, however long the history.
    """
    log, _ = _paths(state_dir)
    through, snapshot = _latest_snapshot(spark, state_dir)
    rows = spark.read.parquet(log)
    if through is not None:
        rows = rows.where(F.col("merged_through") > F.lit(through))
    rows = rows.select(*FACT_COLUMNS)
    if snapshot is not None:
        rows = snapshot.unionByName(rows)
    return latest_versions(rows)


def compact_fact(spark: SparkSession, state_dir: str) -> str | None:
    """Write the current fact as a snapshot through the last merged load time; return its path.

    Later reads start from this snapshot.  The snapshot goes to a new folder
    named by that time; nothing already written is changed.
    """
    last = last_merged(spark, state_dir)
    if last is None:
        return None
    path = os.path.join(state_dir, "snapshots", f"through={last}")
    current_fact(spark, state_dir).write.mode("overwrite").parquet(path)
    return path


def keep_history(changes: DataFrame, state_dir: str) -> DataFrame:
    """The history of all changes, kept under state_dir; each run extends the last one by what was recorded since.

    Every run writes a history of its own, named by the latest record that it
    covers, so a stopped run leaves the one before in place.
    """
    spark = changes.sparkSession
    recorded = F.unix_micros("recorded_at")
    through = changes.select(F.max(recorded)).first()[0] or 0
    stored = try_read_log(spark, state_dir)
    last = stored.select(F.max("recorded_through")).first()[0] if stored is not None else None
    if last is None or last < through:
        if last is None:
            current = history.student_history_scd2(changes)
        else:
            current = history.extend_history(stored.where(F.col("recorded_through") == last), changes.where(recorded <= last),
                                     changes.where(recorded > last))
        current.select(*history.HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{state_dir}/recorded_through={through}")
        last = through
    return spark.read.parquet(f"{state_dir}/recorded_through={last}").select(*history.HISTORY_COLUMNS)
