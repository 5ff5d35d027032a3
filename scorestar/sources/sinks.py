"""Publishing: headered CSV, one compact JSON document, stored tables, SQL views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_csv_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Overwrite each table as a headered CSV directory `<out_dir>/<name>`.

    Spark writes a directory of part files, one per partition; each task
    writes its own part, so the export scales with the cluster.  Values are
    written as they are: surrounding blanks are kept, quotes are doubled, nulls
    are empty fields.
    """
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        (df.write.mode("overwrite")
           .option("header", True)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("escape", '"')
           .csv(path))
        paths[name] = path
    return paths


def write_json_document(document: DataFrame, path: str) -> str:
    """Write a one-row DataFrame as one compact JSON document (nulls kept).

    The document is a single row by construction (its sections are bounded
    aggregates), so it is written from one partition.
    """
    (document.coalesce(1).write.mode("overwrite")
        .option("ignoreNullFields", False)
        .json(path))
    return path


def write_tables(tables: dict[str, DataFrame], out_dir: str,
                 partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Overwrite each table as Parquet under `<out_dir>/<name>`, optionally partitioned."""
    partition_by = partition_by or {}
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        writer = df.write.mode("overwrite")
        if partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(path)
        paths[name] = path
    return paths


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames to SQL under their names (session-scoped temp views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
