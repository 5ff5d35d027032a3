"""Lookups (subjects, testing windows) as an array column, without a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_values(df: DataFrame, column: str) -> Column:
    """The distinct non-null values of a lookup column, sorted, as a scalar subquery.

    Spark computes the array once and hands it to every task, so expanding
    students into their expected slots is a per-row `explode`.
    """
    return df.agg(F.sort_array(F.collect_set(column))).scalar()
