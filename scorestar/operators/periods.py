"""Cut a school's results into periods of one level each."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = ("school_id string, subject_id string, first_day date, last_day date, n long, mean_percentile double, "
           "change double")


def best_division(n: np.ndarray, total: np.ndarray, squares: np.ndarray, min_n: int, penalty: float) -> list[int]:
    """First days (as positions) of the periods of least cost.

    n, total and squares are the number, sum and sum of squares of each day's
    results.  The cost of a division is the squared distance of all results
    from their period's mean, plus penalty * ln(N) * variance for each period
    after the first.  Of equal costs the one with fewest periods counts, then
    the one that starts its periods earliest.
    """
    days = len(n)
    count, sums, square = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (n, total, squares))
    whole = int(count[-1])
    spread = square[-1] - sums[-1] ** 2 / whole
    each = penalty * math.log(whole) * spread / whole
    # Costs that differ by less are equal but for rounding.
    close = 1e-9 * max(1.0, float(square[-1]))
    cost, periods, following = np.full(days + 1, np.inf), np.zeros(days + 1, np.int64), np.full(days + 1, days)
    cost[days] = 0
    for start in range(days - 1, -1, -1):
        ends = np.arange(start + 1, days + 1)
        size = count[ends] - count[start]
        own = square[ends] - square[start] - (sums[ends] - sums[start]) ** 2 / size
        ways = np.where((size >= min_n) | ((ends == days) & (start == 0)), own + cost[ends] + each * (ends < days), np.inf)
        if not np.isfinite(ways.min()):
            continue
        equal = np.flatnonzero(ways <= ways.min() + close)
        end = ends[equal[np.argmin(periods[ends[equal]])]]
        cost[start], periods[start], following[start] = ways[end - start - 1], periods[end] + 1, end
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def _periods(min_n: int, penalty: float):
    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = best_division(*(days[c].to_numpy() for c in ("n", "total", "squares")), min_n, penalty)
        ends = [*starts[1:], len(days)]
        n = np.add.reduceat(days["n"].to_numpy(), starts)
        means = np.add.reduceat(days["total"].to_numpy(), starts) / n
        return pd.DataFrame({
            "school_id": days["school_id"].iloc[0], "subject_id": days["subject_id"].iloc[0],
            "first_day": days["day"].to_numpy()[starts], "last_day": days["day"].to_numpy()[np.array(ends) - 1], "n": n,
            "mean_percentile": means, "change": [None, *np.diff(means)]})

    return run


def school_level_periods(latest: DataFrame, min_n: int = 10, penalty: float = 2) -> DataFrame:
    """Periods in which a school's percentiles in a subject kept one level, of at least min_n results each.

    Results are added up by day first, so a task holds three numbers a day,
    however large the school is.
    """
    value = F.col("percentile_rank").cast("long")
    known = latest.where(F.col("school_id").isNotNull() & F.col("percentile_rank").isNotNull())
    # Days since 1970 in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("completed_at") / 86_400).cast("int"))
    days = known.groupBy("school_id", "subject_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"), F.sum(value * value).alias("squares"))
    return days.groupBy("school_id", "subject_id").applyInPandas(_periods(min_n, penalty), PERIODS)
