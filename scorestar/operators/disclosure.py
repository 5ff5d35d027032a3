"""Publish tables of counts with totals so that small counts stay hidden and can't be worked out.

A table with its totals is a network: the overall total flows into the row
totals, these into the cells, the cells into the column totals and back.  In
and out agree at every point, whatever the counts are.  A hidden count can
have another value exactly if it lies on a closed way along hidden counts on
which some can go up by one and the others, none of them zero, down by one.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.config import CATEGORIES, SPRING

TOP, BOTTOM = 0, 1
RELEASED = "district_id string, subject_id string, school_id string, benchmark_category string, n long, protected boolean"


@dataclass(frozen=True)
class Count:
    """One count of a table as a pipe of the network; row or column is None in totals."""

    row: int | None
    column: int | None
    n: int
    start: int
    end: int


def with_totals(cells: list[list[int]]) -> list[Count]:
    """All counts of a table: its cells, the totals of rows and columns, and the overall total."""
    rows, columns = len(cells), len(cells[0])
    row_at, column_at = range(2, 2 + rows), range(2 + rows, 2 + rows + columns)
    counts = [Count(i, j, cells[i][j], row_at[i], column_at[j]) for i in range(rows) for j in range(columns)]
    counts += [Count(i, None, sum(cells[i]), TOP, row_at[i]) for i in range(rows)]
    counts += [Count(None, j, sum(row[j] for row in cells), column_at[j], BOTTOM) for j in range(columns)]
    return [*counts, Count(None, None, sum(map(sum, cells)), BOTTOM, TOP)]


class Table:
    """The counts of one table and which of them are hidden."""

    def __init__(self, counts: list[Count]):
        self.counts = counts
        self.ways: dict[int, list[tuple[int, int, bool]]] = {}
        for i, c in enumerate(counts):
            self.ways.setdefault(c.start, []).append((i, c.end, True))
            self.ways.setdefault(c.end, []).append((i, c.start, False))

    def _path(self, start: int, end: int, without: int, hidden: set[int], more: bool) -> list[int] | None:
        """The way from start to end with the fewest counts still to hide (none, unless more)."""
        best, came, queue = {start: 0}, {}, deque([start])
        while queue:
            at = queue.popleft()
            if at == end:
                break
            for i, there, up in self.ways[at]:
                step = 0 if i in hidden else 1
                if i == without or (step and not more) or not (up or self.counts[i].n):
                    continue
                if best[at] + step < best.get(there, len(self.counts) + 1):
                    best[there], came[there] = best[at] + step, (at, i)
                    queue.append(there) if step else queue.appendleft(there)
        if end not in best:
            return None
        path = []
        while end != start:
            end, i = came[end]
            path.append(i)
        return path

    def escape(self, i: int, hidden: set[int], more: bool = False) -> set[int] | None:
        """Counts that change with count i when it takes another value, all of them hidden (or to hide, if more)."""
        count = self.counts[i]
        found = [self._path(count.end, count.start, i, hidden, more)]
        if count.n:
            found.append(self._path(count.start, count.end, i, hidden, more))
        found = [set(path) for path in found if path is not None]
        return min(found, key=lambda path: len(path - hidden)) if found else None


def hidden_counts(counts: list[Count], min_n: int) -> set[int]:
    """The counts to hide: those from 1 to min_n - 1, and no more others than keep each of them open.

    First each small count gets the way that hides fewest others.  Then these
    others are published again, one by one, wherever every small count has
    another way; as hiding less never opens a way, one round leaves none
    that could still be published, alone or together.
    """
    table = Table(counts)
    small = [i for i, c in enumerate(counts) if 0 < c.n < min_n]
    hidden, escapes = set(small), {}
    for i in small:
        escapes[i] = table.escape(i, hidden, more=True)
        hidden |= escapes[i]
    for other in sorted(hidden - set(small), key=lambda i: (-counts[i].n, i)):
        without, moved = hidden - {other}, {}
        for i in small:
            if other in escapes[i]:
                moved[i] = table.escape(i, without)
                if moved[i] is None:
                    break
        else:
            hidden = without
            escapes |= moved
    return hidden


def is_protected(counts: list[Count], hidden: set[int], min_n: int) -> bool:
    """Whether all small counts are hidden and no hidden count can be worked out."""
    table = Table(counts)
    return all(i in hidden for i, c in enumerate(counts) if 0 < c.n < min_n) \
        and all(table.escape(i, hidden) is not None for i in hidden)


def _release(min_n: int):
    def run(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("school_id")
        counts = with_totals(table[[f"n{j}" for j in range(len(CATEGORIES))]].to_numpy().tolist())
        hidden, schools = hidden_counts(counts, min_n), table["school_id"].tolist()
        return pd.DataFrame({
            "district_id": table["district_id"].iloc[0], "subject_id": table["subject_id"].iloc[0],
            "school_id": [None if c.row is None else schools[c.row] for c in counts],
            "benchmark_category": [None if c.column is None else CATEGORIES[c.column] for c in counts],
            "n": pd.array([None if i in hidden else c.n for i, c in enumerate(counts)], dtype="Int64"),
            "protected": is_protected(counts, hidden, min_n)})

    return run


def public_release(detail: DataFrame, min_n: int = 10) -> DataFrame:
    """Spring results per school and benchmark category with totals, one table per district and subject.

    school_id or benchmark_category is null in totals, n is null where the
    count is hidden.  `protected` says whether the check of the finished table
    found no hidden count that could be worked out.  Results are counted
    before the tables are put together, so a task holds a few numbers for each
    school of a district.
    """
    spring = detail.where((F.col("window_id") == SPRING) & F.col("benchmark_category").isin(*CATEGORIES))
    per_school = spring.groupBy("district_id", "subject_id", "school_id").agg(
        *[F.count_if(F.col("benchmark_category") == c).alias(f"n{j}") for j, c in enumerate(CATEGORIES)])
    return per_school.groupBy("district_id", "subject_id").applyInPandas(_release(min_n), RELEASED)
