"""Readers for the source extracts, binding columns by name to declared schemas.

Parquet extracts are read with the declared schema, so Spark binds by name,
prunes unread columns at the scan and pushes filters into the row groups.
Headered CSV extracts are read as text and then selected and cast by name:
Spark's CSV reader binds a supplied schema by position, which would silently
shift columns when a delivery reorders them.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorestar import schemas


def _path(base_dir: str, name: str, fmt: str) -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_extract(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source extract (`<base_dir>/<name>.<fmt>`) with its declared schema."""
    schema = schemas.SOURCES[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(_path(base_dir, name, fmt))
    if fmt == "csv":
        return read_csv_extract(spark, _path(base_dir, name, fmt), schema)
    raise ValueError(f"unsupported extract format {fmt!r}")


def has_line_breaks(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether a quoted field goes on in the next line: then its first line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_any(spark: SparkSession, path: str | list[str], base: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Headered CSV folders read as text columns, blanks kept (for exports without a schema).

    Quoted fields may hold commas, doubled quotes and line breaks, as in
    standard CSV.  With line_breaks, each file is read whole, by one task;
    without them, a large file is split over tasks.  An empty field is null, a
    quoted empty one is empty text.  base is the folder from which folder names
    like day=2024-09-01 count as columns.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", "\u0000").option("escape", '"').option("multiLine", line_breaks))
    return (reader.option("basePath", base) if base else reader).csv(path)


def typed_column(field: T.StructField) -> Column:
    """A text column cast to its declared type; empty text is null for all types but strings."""
    text = F.col(f"`{field.name}`")
    value = text if isinstance(field.dataType, T.StringType) else F.nullif(text, F.lit("")).cast(field.dataType)
    return value.alias(field.name)


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV extract by column name and cast to the declared types.

    Columns are matched by header name, in any order; a missing one is an
    error, extra columns are dropped.  ANSI casts raise on malformed values
    instead of turning them into nulls silently.  A look at the quotes first
    tells whether large files can be split over tasks.
    """
    raw = read_csv_any(spark, path, line_breaks=has_line_breaks(spark, path))
    missing = [name for name in schema.fieldNames() if name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks {', '.join(missing)}")
    return raw.select(*[typed_column(field) for field in schema.fields])


class Extracts:
    """The raw extracts of one delivery, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.base_dir, name, self.fmt)

    @cached_property
    def students(self) -> DataFrame:
        return self.read("students")

    @cached_property
    def schools(self) -> DataFrame:
        return self.read("schools")

    @cached_property
    def subjects(self) -> DataFrame:
        return self.read("subjects")

    @cached_property
    def benchmark_windows(self) -> DataFrame:
        return self.read("benchmark_windows")

    @cached_property
    def assessment_results(self) -> DataFrame:
        return self.read("assessment_results")

    @cached_property
    def enrollment_changes(self) -> DataFrame:
        return self.read("enrollment_changes")

    @cached_property
    def student_registry(self) -> DataFrame:
        return self.read("student_registry")


class FrameExtracts:
    """Extracts already in hand as DataFrames (tests, or data read by other means)."""

    def __init__(self, spark: SparkSession, **frames: DataFrame):
        self.spark = spark
        for name, schema in schemas.SOURCES.items():
            df = frames.get(name)
            if df is None:
                df = spark.createDataFrame([], schema)
            setattr(self, name, df)
