"""Small hand-built extracts with known answers (all names and ids are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from scorestar import schemas
from scorestar.sources import FrameExtracts

UTC = dt.timezone.utc


def ts(day: str, hour: int = 9) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


def band(p):
    if p is None:
        return None
    return ("At/Above Benchmark" if p >= 40 else "On Watch" if p >= 25
            else "Intervention" if p >= 10 else "Urgent Intervention")


SCHOOLS = [
    ("A", "Alder School", "DA", "District A", "Elementary"),
    ("B", "Birch School", "DB", "District B", "Middle"),
]
STUDENTS = [
    ("P1", "ann", "lee", 0, "A", "f", False, False, False),
    ("P2", "bo", "kim", 0, "A", "m", True, False, False),
    ("P3", "cy", "ng", 6, "B", "x", False, False, False),
    ("P4", "di", "oh", 6, "B", "f", False, False, True),
    ("P5", "ed", "wu", 6, "B", "m", None, False, False),
]
SUBJECTS = [("SUBJ_R", "Reading"), ("SUBJ_M", "Math")]
WINDOWS = [("W1", "Fall", 1, dt.date(2024, 9, 20)), ("W2", "Winter", 2, dt.date(2025, 1, 17)),
           ("W3", "Spring", 3, dt.date(2025, 5, 9))]

# student, window, score, percentile
SCORES = [
    ("P1", "W1", 98.2, 45), ("P1", "W3", 128.2, 50),
    ("P2", "W1", 200.0, 30), ("P2", "W3", 194.9, 9),
    ("P3", "W1", 700.0, 26), ("P3", "W3", 695.0, 24),
    ("P4", "W3", 650.0, 10),
    ("P5", "W1", 800.0, 39), ("P5", "W3", 810.0, 25),
    ("P6", "W1", 600.0, 5), ("P6", "W3", 600.0, 5),
]


def result_rows(scores=SCORES, school_year="2024-2025"):
    rows = []
    for i, (sid, win, score, pr) in enumerate(scores, start=1):
        day = {"W1": "2024-09-20", "W2": "2025-01-17", "W3": "2025-05-09"}[win]
        rows.append((f"R{i:04d}", sid, "SUBJ_R", win, school_year, score, pr, band(pr), "A",
                     ts(day), ts(day, 23), None))
    return rows


def hand_extracts(spark, results=None, students=None):
    return FrameExtracts(
        spark,
        schools=spark.createDataFrame(SCHOOLS, schemas.SCHOOLS),
        students=spark.createDataFrame(students if students is not None else STUDENTS,
                                       schemas.STUDENTS),
        subjects=spark.createDataFrame(SUBJECTS, schemas.SUBJECTS),
        benchmark_windows=spark.createDataFrame(WINDOWS, schemas.BENCHMARK_WINDOWS),
        assessment_results=spark.createDataFrame(results if results is not None else result_rows(),
                                                 schemas.ASSESSMENT_RESULTS),
    )
