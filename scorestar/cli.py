"""Command-line entry points for scheduled runs.

    python -m scorestar.cli refresh  <source_dir> <out_dir>
    python -m scorestar.cli build    <source_dir> <out_dir> [--warn]
    python -m scorestar.cli check    <source_dir> [--warn] [--checks checks.json]

`--checks` names a JSON list of further checks to run beside the standard ones
(see `scorestar.operators.declared_checks`).  `--school-year` picks the year to build, `--format csv` reads headered CSV extracts.
Each exits with status 1 when a data-quality check fails (after writing its
outputs, for `refresh`), so a scheduler marks the run as failed.
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import replace

from pyspark.sql import SparkSession

from scorestar.config import DEFAULT_RULES
from scorestar.plans.warehouse import quality_suite
from scorestar.operators.declared_checks import run_declared_checks
from scorestar.plans import export, warehouse
from scorestar.plans.models import AssessmentModels


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scorestar")
    parser.add_argument("command", choices=["refresh", "build", "check"])
    parser.add_argument("source_dir")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--warn", action="store_true", help="report failed checks but succeed")
    parser.add_argument("--school-year", default=DEFAULT_RULES.school_year)
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="of the extracts")
    parser.add_argument("--checks", help="JSON file with a list of further checks for the check command")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"scorestar-{args.command}")
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
             # Joins on student and subject reuse rows already partitioned by student.
             .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
             .getOrCreate())
    models = AssessmentModels.from_dir(
        spark, args.source_dir, replace(DEFAULT_RULES, school_year=args.school_year), args.format)
    if args.command == "refresh":
        checks, counts = export.refresh_and_export(models, args.out_dir)
        for row in counts.collect():
            print(f"  {row['table_name']:<28} {row['n_rows']:>10} rows")
        rows = checks.collect()
        for row in rows:
            print(f"  [{'PASS' if row['passed'] else 'FAIL'}] {row['check']} ({row['failures']})")
        failed = [r for r in rows if not r["passed"]]
    elif args.command == "build":
        result = warehouse.build_warehouse(models, args.out_dir, warn=args.warn).collect()
        for row in result:
            print(f"  {row['table_name']:<28} {row['n_rows']:>10} rows published={row['published']}")
        failed = [r for r in result if not r["published"]]
    else:
        further = []
        if args.checks:
            with open(args.checks) as declared:
                further = run_declared_checks(models.by_name(), json.load(declared)).collect()
        rows = quality_suite(models).suite().collect() + further
        failed = [r for r in rows if not r["passed"]]
        for row in failed:
            print(f"  [FAIL] {row['check_type']}: {row['table_name']}.{row['column_name']} "
                  f"({row['failures']})")
    if failed and not args.warn:
        print(f"{len(failed)} check(s) failed", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
