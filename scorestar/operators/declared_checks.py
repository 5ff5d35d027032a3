"""Data-quality checks that a district declares as data, beside the standard ones.

A declaration is a dict, as read from a JSON file:

    {"check": "unique", "table": "fct_assessment_results", "columns": ["student_id", "subject_id"]}
    {"check": "not_null", "table": "dim_school", "columns": ["district_name"]}
    {"check": "accepted_values", "table": "stg_students", "columns": ["gender"], "values": ["F", "M", "X"]}
    {"check": "accepted_range", "table": "stg_assessments", "columns": ["percentile_rank"], "low": 1, "high": 99}
    {"check": "relationships", "table": "stg_students", "columns": ["school_id"],
     "to_table": "dim_school", "to_column": "school_id"}
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestar.operators.quality import relationship_violations

#: The arguments that each kind of check needs.
ARGUMENTS = {"unique": (), "not_null": (), "accepted_values": ("values",), "accepted_range": ("low", "high"),
             "relationships": ("to_table", "to_column")}
MANY_COLUMNS = ("unique", "not_null")

DISTRICT_CHECKS = [
    {"check": "unique", "table": "fct_assessment_results", "columns": ["student_id", "subject_id", "window_id"]},
    {"check": "accepted_range", "table": "fct_assessment_results", "columns": ["percentile_rank"],
     "low": 1, "high": 99},
    {"check": "accepted_values", "table": "stg_students", "columns": ["gender"], "values": ["F", "M", "X"]},
    {"check": "not_null", "table": "dim_school", "columns": ["district_name"]},
    {"check": "relationships", "table": "stg_students", "columns": ["school_id"],
     "to_table": "dim_school", "to_column": "school_id"},
]


def _require_column(tables: dict[str, DataFrame], table: str, column: str) -> None:
    if table not in tables:
        raise ValueError(f"unknown table {table!r}")
    if column not in tables[table].columns:
        raise ValueError(f"table {table} has no column {column!r}")


def validate(tables: dict[str, DataFrame], declarations: list[dict]) -> None:
    """Raise ValueError for a declaration with an unknown check, table or column, or without an argument."""
    for d in declarations:
        kind, columns = d.get("check"), d.get("columns") or []
        if kind not in ARGUMENTS:
            raise ValueError(f"unknown check {kind!r}")
        missing = [a for a in ARGUMENTS[kind] if a not in d]
        if missing or not columns or (len(columns) > 1 and kind not in MANY_COLUMNS):
            raise ValueError(f"{kind} on {d.get('table')}: wrong number of columns or no {missing}")
        for column in columns:
            _require_column(tables, d.get("table"), column)
        if kind == "relationships":
            _require_column(tables, d["to_table"], d["to_column"])


def _offends(d: dict) -> Column:
    """Whether a row breaks a check that looks at single rows; nulls break only not_null."""
    column = F.col(d["columns"][0])
    if d["check"] == "not_null":
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in d["columns"]])
    if d["check"] == "accepted_values":
        return ~column.isin(*d["values"])
    return (column < F.lit(d["low"])) | (column > F.lit(d["high"]))


def run_declared_checks(tables: dict[str, DataFrame], declarations: list[dict]) -> DataFrame:
    """One row per declaration: table_name, column_name, check_type, failures and passed.

    All declarations are validated before anything runs.  failures counts
    repeated combinations for unique (those with a null left out) and
    offending rows for the others.  Checks of single rows share one pass over
    their table.
    """
    validate(tables, declarations)
    found, by_table = [], {}
    for i, d in enumerate(declarations):
        table = tables[d["table"]]
        if d["check"] == "unique":
            groups = table.dropna(subset=d["columns"]).groupBy(*d["columns"]).agg(F.count(F.lit(1)).alias("_rows"))
            found.append(groups.agg(F.count_if(F.col("_rows") > 1).alias("failures")).withColumn("_i", F.lit(i)))
        elif d["check"] == "relationships":
            orphans = relationship_violations(table, d["table"], d["columns"][0], tables[d["to_table"]], d["to_column"])
            found.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures")).withColumn("_i", F.lit(i)))
        else:
            by_table.setdefault(d["table"], []).append(i)
    for name, numbers in by_table.items():
        counts = tables[name].agg(*[F.count_if(_offends(declarations[i])).alias(f"_{i}") for i in numbers])
        rows = F.array(*[F.struct(F.col(f"_{i}").alias("failures"), F.lit(i).alias("_i")) for i in numbers])
        found.append(counts.select(F.inline(rows)))
    spark = next(iter(tables.values())).sparkSession
    declared = spark.createDataFrame(
        [(i, d["table"], ",".join(d["columns"]), d["check"]) for i, d in enumerate(declarations)],
        "_i int, table_name string, column_name string, check_type string")
    if not found:
        return declared.select("table_name", "column_name", "check_type", F.lit(0).cast("long").alias("failures"),
                               F.lit(True).alias("passed"))
    # One row per declaration on either side.
    return declared.join(F.broadcast(reduce(DataFrame.unionByName, found)), "_i").select(
        "table_name", "column_name", "check_type", "failures", (F.col("failures") == 0).alias("passed"))
