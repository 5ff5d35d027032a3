"""Intake of extracts whose column names or order drift between deliveries.

A delivery's header is matched to the declared schema by a normalised name
(lower case, letters and digits only), so 'Student ID', 'student_id' and
'STUDENTID' all bind to student_id; known synonyms bind too.  Columns are
then selected and cast by name; unknown ones are reported and dropped, and a
missing one is an error unless the caller allows it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header spellings seen for the declared columns, beyond case and punctuation.
SYNONYMS = {
    "student_id": ["stu_id", "studentnumber", "pupil_id"],
    "result_id": ["assessment_id", "test_result_id"],
    "scaled_score": ["score", "ss"],
    "percentile_rank": ["percentile", "pr", "national_percentile"],
    "benchmark_category": ["benchmark", "category", "performance_band"],
    "grade_level": ["grade"],
    "subject_id": ["subject"],
    "window_id": ["window", "test_window"],
    "school_id": ["school", "building_id"],
    "completed_at": ["completed", "test_date_time"],
    "loaded_at": ["loaded", "load_time"],
    "ell_flag": ["ell", "el_flag"],
    "iep_flag": ["iep", "sped_flag"],
    "frl_flag": ["frl", "free_reduced_lunch"],
}


def normalise_name(name: str) -> str:
    return re.sub(r"[^0-9a-z]", "", name.lower())


def column_mapping(columns: list[str], schema: T.StructType) -> dict[str, str]:
    """Declared column -> delivered column, for every declared column found."""
    by_norm = {}
    for c in columns:
        by_norm.setdefault(normalise_name(c), c)
    mapping = {}
    for field in schema.fields:
        for candidate in [field.name, *SYNONYMS.get(field.name, [])]:
            hit = by_norm.get(normalise_name(candidate))
            if hit is not None:
                mapping[field.name] = hit
                break
    return mapping


def conform(delivery: DataFrame, schema: T.StructType, optional: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """The delivery bound to the declared schema by name, and its unmapped columns; missing optional ones are null."""
    mapping = column_mapping(delivery.columns, schema)
    missing = [name for name in schema.fieldNames() if name not in mapping and name not in optional]
    if missing:
        raise ValueError(f"the delivery lacks {', '.join(missing)}; it has {', '.join(delivery.columns)}")
    cols = [(F.col(f"`{mapping[f.name]}`").cast(f.dataType) if f.name in mapping
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    unused = [c for c in delivery.columns if c not in set(mapping.values())]
    return delivery.select(*cols), unused
