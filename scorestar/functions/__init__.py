"""Column expressions shared by the operators: exact rounding and rule labels.

Everything here returns a pyspark Column built from built-in functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from scorestar.functions.rounding import (
    exact_units,
    round_ratio,
    round_difference,
    round_value,
)
from scorestar.functions.labels import (
    benchmark_band,
    growth_flag,
    grade_label,
    support_need,
    norm_percentile,
    priority_score,
)

__all__ = [
    "exact_units",
    "round_ratio",
    "round_difference",
    "round_value",
    "benchmark_band",
    "growth_flag",
    "grade_label",
    "support_need",
    "norm_percentile",
    "priority_score",
]
