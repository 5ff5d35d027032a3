"""Hidden counts against a list of all tables that agree with what is published."""

from __future__ import annotations

import itertools
import random

import pytest

from scorestar import jobs
from scorestar.operators.disclosure import hidden_counts, is_protected, with_totals


def can_be_worked_out(cells, hidden, most):
    """The hidden counts that are the same in every table with the published counts, by trying all tables up to `most`."""
    rows, columns = len(cells), len(cells[0])
    own = [c.n for c in with_totals(cells)]
    values = {i: set() for i in hidden}
    for numbers in itertools.product(range(most + 1), repeat=rows * columns):
        other = [c.n for c in with_totals([numbers[i * columns:(i + 1) * columns] for i in range(rows)])]
        if all(other[i] == own[i] for i in range(len(own)) if i not in hidden):
            for i in hidden:
                values[i].add(other[i])
    return {i for i, seen in values.items() if len(seen) == 1}


@pytest.mark.parametrize("rows, columns", [(1, 2), (2, 2), (1, 3), (3, 2)])
def test_hidden_counts_stay_hidden_and_no_more_than_needed(rows, columns):
    rng = random.Random(rows * 10 + columns)
    for _ in range(12 if rows * columns < 6 else 4):
        cells = [[rng.choice([0, 0, 1, 2, 3, 4]) for _ in range(columns)] for _ in range(rows)]
        counts, most = with_totals(cells), 5
        hidden = hidden_counts(counts, 3)
        small = {i for i, c in enumerate(counts) if 0 < c.n < 3}
        assert small <= hidden and not can_be_worked_out(cells, hidden, most), cells
        assert is_protected(counts, hidden, 3)
        others = sorted(hidden - small)
        for size in range(1, min(len(others), 3) + 1):
            for published in itertools.combinations(others, size):
                left = hidden - set(published)
                assert can_be_worked_out(cells, left, most), (cells, published)
                assert not is_protected(counts, left, 3)


def test_a_table_without_small_counts_is_published_whole():
    assert hidden_counts(with_totals([[10, 0, 12], [0, 30, 11]]), 10) == set()


def test_release_of_a_delivery(spark, sf01):
    release = jobs.public_release(spark, sf01)
    rows = release.collect()
    assert release.columns == ["district_id", "subject_id", "school_id", "benchmark_category", "n"]
    assert any(r["n"] is None for r in rows) and not any(r["n"] is not None and 0 < r["n"] < 10 for r in rows)
    assert len({tuple(r)[:4] for r in rows}) == len(rows)
