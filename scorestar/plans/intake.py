"""Scheduled intake of daily CSV result extracts: each delivery is loaded once.

Deliveries lie in folders named delivery_date=<day>.  A run loads those that
the ledger lacks.  It first writes their results, then their ledger rows in
one file; results whose load is not in the ledger don't count, so a run that
stopped anywhere is repeated by the next one and leaves no trace.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorestar.operators.versions import RESULT_COLUMNS, latest_versions
from scorestar.schemas import ASSESSMENT_RESULTS
from scorestar.sources.extracts import read_csv_any, typed_column
from scorestar.streaming.log import try_read_log

DAY = "delivery_date"
COUNTS = ("n_rows", "n_new", "n_corrections", "n_copies")


def _ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    found = try_read_log(spark, f"{state_dir}/ledger")
    empty = ", ".join([f"{DAY} date", *(f"{c} long" for c in COUNTS), "load int"])
    return spark.createDataFrame([], empty) if found is None else found


def delivery_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per loaded delivery: its day, rows, new results, corrections and copies."""
    return _ledger(spark, state_dir).select(DAY, *COUNTS)


def _versions(spark: SparkSession, state_dir: str) -> DataFrame:
    """All versions of results from loads that the ledger confirms."""
    loads = [r.load for r in _ledger(spark, state_dir).select("load").distinct().collect()]
    if not loads:
        return spark.createDataFrame([], ASSESSMENT_RESULTS)
    return spark.read.parquet(*[f"{state_dir}/results/load={n}" for n in sorted(loads)])


def current_results(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current version of every result loaded so far."""
    return latest_versions(_versions(spark, state_dir).select(*RESULT_COLUMNS))


def read_deliveries(spark: SparkSession, folder: str, days: list[dt.date]) -> DataFrame:
    """The rows of several deliveries with their day; columns are found by name in each.

    Deliveries with the same header are read together.  One that lacks a
    declared column is an error.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    paths = [f"{folder}/{DAY}={day}" for day in days]
    with ThreadPoolExecutor(16) as pool:  # each header is a small Spark job of its own
        headers = list(pool.map(lambda path: tuple(read_csv_any(spark, path).columns), paths))
    for day, path, header in zip(days, paths, headers):
        missing = [c for c in RESULT_COLUMNS if c not in header]
        if missing:
            raise ValueError(f"delivery {day} lacks {', '.join(missing)}")
        layouts.setdefault(header, []).append(path)
    columns = [typed_column(field) for field in ASSESSMENT_RESULTS.fields]
    return reduce(DataFrame.unionByName, [
        read_csv_any(spark, paths, base=folder).select(F.col(DAY).cast("date").alias(DAY), *columns)
        for paths in layouts.values()])


def load_deliveries(spark: SparkSession, folder: str, state_dir: str, most: int | None = None) -> list[dt.date]:
    """Load the deliveries that the ledger lacks, in day order; `most` limits how many. Returns their days."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", False).load(folder)
    loaded = {r[DAY] for r in _ledger(spark, state_dir).select(DAY).collect()}
    present = {r[DAY] for r in files.select(F.col(DAY).cast("date").alias(DAY)).distinct().collect()}
    days = sorted(present - loaded)[:most]
    if not days:
        return []
    load = (_ledger(spark, state_dir).agg(F.max("load")).first()[0] or 0) + 1
    rest = [c for c in RESULT_COLUMNS if c not in ("result_id", "loaded_at")]
    versions = read_deliveries(spark, folder, days).groupBy("result_id", "loaded_at", DAY).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.struct(*rest)).alias("_v"))
    path = f"{state_dir}/results/load={load}"
    versions.select("result_id", "loaded_at", DAY, "_rows", "_v.*").write.mode("overwrite").parquet(path)

    known = _versions(spark, state_dir).select(F.col("result_id").alias("_id")).distinct()
    earliest = F.min("loaded_at").over(Window.partitionBy("result_id"))
    stored = spark.read.parquet(path).select("result_id", DAY, "_rows", (F.col("loaded_at") == earliest).alias("_first"))
    new = F.col("_first") & F.col("_id").isNull()
    stored.join(known, F.col("result_id") == F.col("_id"), "left").groupBy(DAY).agg(
        F.sum("_rows").alias("n_rows"), F.count_if(new).alias("n_new"), F.count_if(~new).alias("n_corrections"),
        F.sum(F.col("_rows") - 1).alias("n_copies")
    ).coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/ledger/load={load}")
    return days
