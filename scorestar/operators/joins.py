"""Join helpers that keep hot keys and small lookups from becoming bottlenecks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task; beyond it the
# join falls back to a shuffle join that adaptive execution can still convert.
MAX_BROADCAST_ROWS = 1_000_000

# Rows that one task sorts or joins, where the number of tasks is chosen by the number of rows.
ROWS_PER_TASK = 250_000


def parts_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many parts to deal the rows out to, so that none grows with the table.

    Counting the rows of Parquet files reads their footers only.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup for broadcast only after checking that it is small.

    The check reads at most max_rows + 1 rows, so it is cheap even when the
    lookup turns out to be large; a large lookup is returned unmarked and
    joins by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_broadcasts(frames: dict[str, DataFrame],
                       max_rows: int = MAX_BROADCAST_ROWS) -> dict[str, DataFrame]:
    """bounded_broadcast for several lookups, checked together in one small job."""
    from functools import reduce
    probes = [df.limit(max_rows + 1).select(F.lit(name).alias("_t")) for name, df in frames.items()]
    counts = {r["_t"]: r["n"] for r in reduce(lambda a, b: a.unionByName(b), probes)
              .groupBy("_t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: F.broadcast(df) if counts.get(name, 0) <= max_rows else df
            for name, df in frames.items()}


def spread_null_key(key: Column, *salt: Column, buckets: int = 1024) -> Column:
    """A join key whose nulls are spread over many distinct never-matching values.

    In an outer join every null key hashes to the same shuffle partition; if
    many rows lack the key (a dirty extract), one task gets them all.  Null is
    replaced by a value that starts with a control character, which no real
    key does, salted by the other columns so the rows spread evenly.
    """
    salt_value = F.pmod(F.xxhash64(*salt), F.lit(buckets)).cast("string")
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt_value))
