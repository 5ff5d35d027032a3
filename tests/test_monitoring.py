"""Summaries of deliveries, private counts, name matches and level periods against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from scorestar import jobs
from scorestar.operators.linkage import plain_name
from scorestar.operators.name_match import names_that_meet, similar_names
from scorestar.operators.periods import best_division
from scorestar.plans import summaries


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_are_all_found(spark):
    rng = random.Random(3)
    names = sorted({"".join(rng.choice("ab é") for _ in range(rng.randrange(1, 9))) for _ in range(150)})
    others = sorted({"".join(rng.choice("ab é") for _ in range(rng.randrange(1, 9))) for _ in range(150)})
    for most in (0, 1, 2, 3):
        found = similar_names(*(spark.createDataFrame([(n,) for n in part], "name string") for part in (names, others)), most)
        assert sorted(map(tuple, found.collect())) == sorted(
            (a, b, edits(a, b)) for a in names for b in others if edits(a, b) <= most)


def test_a_common_first_name_does_not_make_names_meet(spark):
    rng = random.Random(5)
    people = spark.createDataFrame([("".join(["maria ", *rng.choices("abcdefghijklmnop", k=9)]),) for _ in range(400)], "name string")
    assert people.count() <= names_that_meet(people, people, 2).distinct().count() < 2 * people.count()


def test_registry_match_of_a_delivery(spark, sf001):
    students, registry = ([r.asDict() for r in spark.read.parquet(f"{sf001}/{t}.parquet").collect()]
                          for t in ("students", "student_registry"))

    def full(r):
        first, last = plain_name(r["first_name"]), plain_name(r["last_name"])
        return first and last and f"{first} {last}"

    roster, born = defaultdict(set), {r["student_id"]: r["birth_date"] for r in registry}
    for s in students:
        roster[full(s)].add(s["student_id"])
    listed, expected = {s["student_id"] for s in students}, set()
    for r in registry:
        if r["student_id"] in listed or not full(r):
            continue
        apart = {name: edits(full(r), name) for name in roster if name and abs(len(name) - len(full(r))) <= 2}
        least = min(apart.values(), default=9)
        if least <= 2:
            for other in {s for name, n in apart.items() if n == least for s in roster[name]}:
                known = r["birth_date"] and born.get(other)
                expected.add((r["student_id"], other, least, r["birth_date"] == born[other] if known else None))
    found = [tuple(r) for r in jobs.registry_name_match(spark, sf001).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def all_divisions(days, min_n):
    total = sum(map(len, days))
    for cuts in itertools.product([0, 1], repeat=len(days) - 1):
        starts = [0, *[i + 1 for i, cut in enumerate(cuts) if cut]]
        periods = [sum(days[a:b], []) for a, b in zip(starts, [*starts[1:], len(days)])]
        if len(periods) == 1 or all(len(p) >= min_n for p in periods):
            yield starts, periods, total


@pytest.mark.parametrize("seed", range(25))
def test_periods_have_the_least_cost(seed):
    rng = random.Random(seed)
    days = [[rng.choice([20, 21, 60]) if seed % 2 else rng.randrange(1, 99) for _ in range(rng.randrange(1, 5))]
            for _ in range(rng.randrange(1, 9))]
    everything = sum(days, [])
    each = 0.5 * math.log(len(everything)) * np.var(everything)
    best = min((round(sum(len(p) * np.var(p) for p in periods) + each * (len(periods) - 1), 6), len(periods), starts)
               for starts, periods, _ in all_divisions(days, 4))
    sums = [np.array([f(d) for d in days]) for f in (len, sum, lambda d: sum(x * x for x in d))]
    assert best_division(*sums, 4, 0.5) == best[2]


def test_drift_and_overlap_from_summaries_of_separate_deliveries(spark, sf001, tmp_dir):
    results = spark.read.parquet(f"{sf001}/assessment_results.parquet")
    schools = spark.read.parquet(f"{sf001}/schools.parquet")
    rows = [r.asDict() for r in results.collect()]
    days = sorted({r["loaded_at"].astimezone(dt.timezone.utc).date() for r in rows})
    scores, students = os.path.join(tmp_dir, "scores"), os.path.join(tmp_dir, "students")
    for part in (results.where(f"loaded_at < timestamp'{days[len(days) // 2]}T00:00:00Z'"), results, results):
        summaries.add_deliveries(part, scores, summaries.score_counts)
        summaries.add_deliveries(part, students, summaries.student_sketches(schools))

    deliveries = defaultdict(Counter)
    for r in rows:
        if r["scaled_score"] is not None:
            key = (r["school_year"], r["subject_id"], r["window_id"])
            deliveries[key, r["loaded_at"].astimezone(dt.timezone.utc).date()][r["scaled_score"]] += 1
    found = {(tuple(r)[1:4], r["delivery_date"]): r for r in summaries.delivery_score_drift(spark, scores).collect()}
    assert found.keys() == deliveries.keys()
    for (key, day), own in deliveries.items():
        row, before = found[key, day], sum((c for (k, d), c in deliveries.items() if k == key and d < day), Counter())
        assert row["n"] == own.total()
        assert abs(sum(n for x, n in own.items() if x <= row["median_score"]) - own.total() / 2) <= own[row["median_score"]]
        points = sorted({*own, *before})
        shares = [[sum(n for x, n in c.items() if x <= at) / c.total() for at in points] for c in (own, before) if c]
        assert row["drift"] == (pytest.approx(max(abs(a - b) for a, b in zip(*shares))) if before else None)

    district, tested = {r["school_id"]: r["district_id"] for r in schools.collect()}, defaultdict(set)
    for r in rows:
        if r["student_id"] is not None and r["school_id"] in district:
            tested[district[r["school_id"]], r["school_year"], r["window_id"]].add(r["student_id"])
    expected = {(*a, *b[1:]): (tested[a], tested[b]) for a in tested for b in tested if a[0] == b[0] and a < b}
    overlaps = {tuple(r)[:5]: tuple(r)[5:] for r in summaries.cohort_overlap(spark, students).collect()}
    assert overlaps.keys() == expected.keys()
    for key, (a, b) in expected.items():
        for estimate, exact in zip(overlaps[key], (a, b, a & b, a | b)):
            assert abs(estimate - len(exact)) <= 0.05 * len(a | b) + 1
