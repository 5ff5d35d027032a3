"""Declarative data-quality checks: unique, not null, accepted values, range, relationships.

A check names a table and column; its violations are a DataFrame, so a
failing check can be inspected row by row.  Not-null checks of one table run
as one aggregation pass; uniqueness and relationship checks pre-aggregate the
key before the shuffle, so a hot key costs one row per task, not all its rows.
The standard relationship checks of student ids deal rows out by student instead,
so that no task holds the ids of a whole file.
Nulls count only under not-null checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorestar.operators.joins import parts_for

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("n", T.LongType()),
])


class DataQualityError(RuntimeError):
    """Raised when checks fail and the run is not in warn mode."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values occurring in more than one row, with their row count."""
    return (df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
            .groupBy("_v").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col("_v").cast("string").alias("value"), "n"))


def accepted_values_violations(df: DataFrame, table: str, column: str, values) -> DataFrame:
    """Non-null values outside the accepted list, compared exactly, with row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*values))
            .groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col("_v").cast("string").alias("value"), "n"))


def accepted_range_violations(df: DataFrame, column: str, low, high,
                              keep=("result_id",)) -> DataFrame:
    """Rows whose non-null value lies outside [low, high]; repeated rows each appear."""
    c = F.col(column)
    return df.where(c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))).select(*keep, column)


def relationship_violations(child: DataFrame, table: str, column: str,
                            parent: DataFrame, parent_field: str) -> DataFrame:
    """Non-null child keys with no parent row, with their child row counts.

    Child keys are counted first (partial aggregation before the shuffle),
    parent keys de-duplicated, then an anti join keeps the orphans.
    """
    keys = (child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
            .groupBy("_v").agg(F.count(F.lit(1)).alias("n")))
    parents = parent.select(F.col(parent_field).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    orphans = keys.join(parents, keys["_v"] == parents["_p"], "left_anti")
    return orphans.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                          F.col("_v").cast("string").alias("value"), "n")


# Staging and dimension tables that carry an extract's key column unchanged, row for row.
STANDARD_SAME_KEYS = {"stg_students": "students", "dim_student": "students",
                      "stg_schools": "schools", "dim_school": "schools"}

# The 38 standard checks of the warehouse, grouped by kind.
STANDARD_UNIQUE = [
    ("students", "student_id"), ("schools", "school_id"), ("assessment_results", "result_id"),
    ("stg_students", "student_id"), ("stg_schools", "school_id"), ("stg_assessments", "result_id"),
    ("dim_student", "student_id"), ("dim_school", "school_id"), ("dim_subject", "subject_id"),
    ("dim_window", "window_id"), ("fct_assessment_results", "result_id"),
]
STANDARD_NOT_NULL = [
    ("students", "student_id"), ("schools", "school_id"), ("assessment_results", "result_id"),
    ("assessment_results", "student_id"), ("stg_students", "student_id"),
    ("stg_students", "grade_level"), ("stg_schools", "school_id"),
    ("stg_assessments", "result_id"), ("stg_assessments", "percentile_rank"),
    ("stg_assessments", "scaled_score"), ("dim_student", "student_id"),
    ("dim_student", "grade_label"), ("dim_school", "school_id"), ("dim_subject", "subject_id"),
    ("dim_window", "window_id"), ("fct_assessment_results", "result_id"),
    ("fct_assessment_results", "student_id"), ("fct_assessment_results", "scaled_score"),
]
STANDARD_RELATIONSHIPS = [
    ("assessment_results", "student_id", "students", "student_id"),
    ("fct_assessment_results", "student_id", "dim_student", "student_id"),
    ("fct_assessment_results", "school_id", "dim_school", "school_id"),
    ("fct_assessment_results", "subject_id", "dim_subject", "subject_id"),
    ("fct_assessment_results", "window_id", "dim_window", "window_id"),
]

# Keys of which there are more the more rows a table has.  Counting them before
# the shuffle would hold all keys that a task reads in its memory.
RARE_KEYS = {"student_id"}


def standard_accepted_values(rules) -> list[tuple[str, str, tuple]]:
    from scorestar.config import CATEGORIES
    return [
        ("stg_students", "grade_level", tuple(range(rules.grade_min, rules.grade_max + 1))),
        ("stg_schools", "school_level", tuple(rules.school_levels)),
        ("stg_assessments", "benchmark_category", CATEGORIES),
    ]


@dataclass(frozen=True)
class Scan:
    """Rows that are read once to check several tables.

    tables names for each table the rows it has, as a SQL condition on the
    columns of rows ("true" for all of them).  A table in distinct has each
    combination of the given columns once; the first of them is its key.
    """

    rows: DataFrame
    tables: dict[str, str]
    distinct: dict[str, list[str]] = field(default_factory=dict)


class QualitySuite:
    """The standard checks over a set of named tables (raw extracts and models).

    The whole suite is one count: every row yields its key values and the
    names of the checks it fails, all of these are counted by value across
    tables in one shuffle, and each check is read off the counts.  A key that
    occurs twice in a table fails a uniqueness check, one that a child table
    has and its parent table lacks fails a relationship check.

    The methods for single kinds of checks list the offending values.
    """

    def __init__(self, tables: dict[str, DataFrame], rules,
                 same_keys: dict[str, str] | None = None, scans: list[Scan] | None = None):
        """same_keys maps a table to another whose key columns hold the very same
        values row for row (a staging projection of an extract, say); its key
        counts are then read from that table instead of being recounted.

        scans says how to read the tables together for the whole suite;
        without it each table is read on its own."""
        self.tables = tables
        self.rules = rules
        self.same_keys = same_keys or {}
        self.scans = scans or [Scan(df, {name: "true"}) for name, df in tables.items()]
        self._keys: dict[str, DataFrame] = {}
        self._stats: dict[str, DataFrame] = {}

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession

    def _value_lists(self) -> dict[tuple[str, str], tuple]:
        return {(t, c): vals for t, c, vals in standard_accepted_values(self.rules)}

    def _key_columns(self, table: str) -> set[str]:
        return ({c for t, c in STANDARD_UNIQUE if t == table}
                | {c for t, c, _, _ in STANDARD_RELATIONSHIPS if t == table}
                | {f for _, _, p, f in STANDARD_RELATIONSHIPS if p == table})

    def key_counts(self, table: str) -> DataFrame:
        """Rows per non-null value of every key column of the table, in one aggregation."""
        source = self.same_keys.get(table)
        if source is not None and self._key_columns(table) <= self._key_columns(source):
            return self.key_counts(source)
        if table not in self._keys:
            cols = sorted(self._key_columns(table))
            pairs = F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in cols]))
            self._keys[table] = (self.tables[table].select(pairs.alias("_k")).select("_k.*")
                                 .where(F.col("value").isNotNull())
                                 .groupBy("column_name", "value")
                                 .agg(F.count(F.lit(1)).alias("n")))
        return self._keys[table]

    def row_stats(self, table: str) -> DataFrame:
        """One row per checked column of the table: null, unaccepted and out-of-range rows."""
        if table not in self._stats:
            nulls = [c for t, c in STANDARD_NOT_NULL if t == table]
            values = {c: v for (t, c), v in self._value_lists().items() if t == table}
            ranged = ["scaled_score"] if table == "fct_assessment_results" else []
            cols = sorted(set(nulls) | set(values) | set(ranged))
            aggs = []
            for i, c in enumerate(cols):
                col = F.col(c)
                aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
                bad = col.isNotNull() & ~col.isin(*values[c]) if c in values else F.lit(False)
                aggs.append(F.count_if(bad).alias(f"_v{i}"))
                out = (col.isNotNull() & ((col < F.lit(self.rules.score_min))
                                         | (col > F.lit(self.rules.score_max)))
                       if c in ranged else F.lit(False))
                aggs.append(F.count_if(out).alias(f"_r{i}"))
            agg = self.tables[table].agg(*aggs)
            rows = F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"),
                         F.col(f"_v{i}").alias("unaccepted_rows"),
                         F.col(f"_r{i}").alias("out_of_range_rows"))
                for i, c in enumerate(cols)]))
            self._stats[table] = agg.select(rows.alias("_s")).select(
                F.lit(table).alias("table_name"), "_s.*")
        return self._stats[table]

    def _tables_of(self, pairs) -> list[str]:
        return list(dict.fromkeys(t for t, *_ in pairs))

    def unique(self) -> DataFrame:
        frames = []
        for table in self._tables_of(STANDARD_UNIQUE):
            cols = [c for t, c in STANDARD_UNIQUE if t == table]
            frames.append(self.key_counts(table)
                          .where(F.col("column_name").isin(*cols) & (F.col("n") > 1))
                          .select(F.lit(table).alias("table_name"), "column_name", "value", "n"))
        return _union(frames)

    def not_null(self) -> DataFrame:
        frames = []
        for table in self._tables_of(STANDARD_NOT_NULL):
            cols = [c for t, c in STANDARD_NOT_NULL if t == table]
            frames.append(self.row_stats(table).where(F.col("column_name").isin(*cols))
                          .select("table_name", "column_name", "null_rows"))
        return _union(frames)

    def accepted_values(self) -> DataFrame:
        return _union([accepted_values_violations(self.tables[t], t, c, vals)
                       for t, c, vals in standard_accepted_values(self.rules)])

    def accepted_range(self) -> DataFrame:
        return accepted_range_violations(self.tables["fct_assessment_results"], "scaled_score",
                                         self.rules.score_min, self.rules.score_max)

    def _rare_orphans(self, table: str, column: str, parent: str, parent_field: str, parts: int) -> DataFrame:
        """Orphans among keys that few rows share: looked up first, in small parts, then counted.

        The parent keys are never broadcast: there can be millions in a small file.
        """
        def keys(name: str, key: str) -> DataFrame:
            return self.tables[name].select(key).where(F.col(key).isNotNull()).repartition(parts, key)
        parents = keys(parent, parent_field).select(F.col(parent_field).alias("_p"))
        orphans = keys(table, column).join(parents.hint("merge"), F.col(column) == F.col("_p"), "left_anti")
        return orphans.groupBy(column).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"), "n")

    def _common_orphans(self, table: str, parents: dict[str, tuple[str, str]]) -> DataFrame:
        """Orphans among keys that many rows share: counted in one pass over the table, then looked up."""
        def entry(column: str, key: str) -> Column:
            return F.struct(F.lit(column).alias("column_name"), F.col(key).cast("string").alias("value"))
        keys = self.tables[table].select(F.inline(F.array(*[entry(c, c) for c in parents])))
        counts = keys.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        known = _union([self.tables[parent].select(entry(c, key).alias("_k")).select("_k.*")
                        for c, (parent, key) in parents.items()])
        return counts.join(known, ["column_name", "value"], "left_anti").select(
            F.lit(table).alias("table_name"), "column_name", "value", "n")

    def relationships(self) -> DataFrame:
        """Non-null keys that their parent table lacks, with their row counts."""
        parts = parts_for(self.tables["assessment_results"])
        common: dict[str, dict[str, tuple[str, str]]] = {}
        frames = []
        for table, column, parent, key in STANDARD_RELATIONSHIPS:
            if column in RARE_KEYS:
                frames.append(self._rare_orphans(table, column, parent, key, parts))
            else:
                common.setdefault(table, {})[column] = parent, key
        return _union(frames + [self._common_orphans(table, parents) for table, parents in common.items()])

    def _row_checks(self) -> dict[tuple[str, str, str], Column]:
        """The checks that a single row can fail: (table, column, kind) and when it does."""
        low, high = F.lit(self.rules.score_min), F.lit(self.rules.score_max)
        score = F.col("scaled_score")
        return ({(t, c, "not_null"): F.col(c).isNull() for t, c in STANDARD_NOT_NULL}
                | {(t, c, "accepted_values"): ~F.col(c).isin(*values) for (t, c), values in self._value_lists().items()}
                | {("fct_assessment_results", "scaled_score", "accepted_range"): (score < low) | (score > high)})

    def _census(self) -> tuple[DataFrame, dict[tuple[str, str], int]]:
        """How often each key value occurs in each table, and how many rows fail each row check.

        Rows: name and value; n0, n1, ... count the value by table, in the
        places given by the second result; least and most differ if a table of
        distinct rows has the value twice.  A failed check is counted under the
        name `failed`.
        """
        places: dict[tuple[str, str], int] = {}
        taken: dict[str, int] = {}
        parts, row_checks = [], self._row_checks()
        for scan in self.scans:
            marks, seen = {}, {}
            for table, condition in scan.tables.items():
                columns = scan.distinct.get(table)
                rows = F.coalesce(F.expr(condition), F.lit(False))
                for key in sorted(self._key_columns(table)):
                    group = (key, condition, table if columns else "")
                    if group not in seen:
                        seen[group] = taken[key] = taken.get(key, -1) + 1
                        bit = F.when(rows, 1 << seen[group]).otherwise(0)
                        whole = F.xxhash64(*columns) if columns else F.lit(None).cast("long")
                        marks.setdefault((key, group[2]), []).append((bit, whole))
                    places[table, key] = seen[group]
            entries = [F.struct(F.lit(key).alias("name"), F.col(key).cast("string").alias("value"),
                                reduce(Column.__add__, [bit for bit, _ in own]).alias("tables"), own[0][1].alias("whole"))
                       for (key, _), own in marks.items()]
            entries += [F.struct(F.lit("failed").alias("name"), F.when(F.expr(scan.tables[check[0]]) & fails, ".".join(check))
                                 .alias("value"), F.lit(1).alias("tables"), F.lit(None).cast("long").alias("whole"))
                        for check, fails in row_checks.items() if check[0] in scan.tables]
            parts.append(scan.rows.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
                         .where("value IS NOT NULL AND tables > 0"))
        counts = [F.sum(F.getbit("tables", F.lit(i)).cast("long")).alias(f"n{i}") for i in range(max(taken.values()) + 1)]
        return _union(parts).groupBy("name", "value").agg(
            *counts, F.min("whole").alias("least"), F.max("whole").alias("most")), places

    def suite(self) -> DataFrame:
        """Failures and pass/fail for all 38 checks, one row per check.

        unique counts distinct repeated values, not_null null rows, the other
        kinds offending rows.  Every check has a row, also with no failures.
        """
        census, places = self._census()
        distinct = {table for scan in self.scans for table in scan.distinct}

        def count(table: str, key: str) -> Column:
            return F.col(f"n{places[table, key]}")

        found = {}
        for table, key in STANDARD_UNIQUE:
            again = F.col("least") != F.col("most") if table in distinct else count(table, key) > 1
            found[table, key, "unique"] = F.count_if((F.col("name") == key) & again)
        for check in self._row_checks():
            failed = F.sum(F.when((F.col("name") == "failed") & (F.col("value") == ".".join(check)), F.col("n0")))
            # The labels of an unknown key are null, so a table of distinct rows has one row without a key at most.
            found[check] = F.when(failed > 0, 1) if check[0] in distinct else failed
        for table, key, parent, parent_key in STANDARD_RELATIONSHIPS:
            orphan = (F.col("name") == key) & (count(parent, parent_key) == 0)
            found[table, key, "relationships"] = F.sum(F.when(orphan, count(table, key)))
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("check_type"),
                         F.coalesce(failures, F.lit(0)).cast("long").alias("failures"))
                for (table, column, kind), failures in found.items()]
        return census.agg(F.array(*rows).alias("checks")).select(F.inline("checks")) \
            .withColumn("passed", F.col("failures") == 0)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeats included; one row per table."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("table_name"), "n_rows")
                   for name, df in tables.items()])


def require_passed(suite_rows: list, warn: bool = False) -> bool:
    """True when every check passed; raise DataQualityError otherwise unless warn."""
    failed = [r for r in suite_rows if not r["passed"]]
    if failed and not warn:
        names = ", ".join(f"{r['check_type']}: {r['table_name']}.{r['column_name']}" for r in failed)
        raise DataQualityError(f"{len(failed)} data-quality check(s) failed: {names}")
    return not failed
