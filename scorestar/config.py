"""Business rules of the assessment program, gathered in one frozen object.

Every threshold a report depends on is a field here, so a district with other
cut points or another school year changes one object, not the code.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# The four benchmark categories, best to worst, as the test vendor spells them.
AT_ABOVE = "At/Above Benchmark"
ON_WATCH = "On Watch"
INTERVENTION = "Intervention"
URGENT = "Urgent Intervention"
CATEGORIES = (AT_ABOVE, ON_WATCH, INTERVENTION, URGENT)
AT_RISK_CATEGORIES = (INTERVENTION, URGENT)

# Growth classes, best to worst.
STRONG_GROWTH = "Strong Growth"
ON_TRACK = "On Track"
FLAT = "Flat"
DECLINING = "Declining"

# Testing windows of the year as the extracts name them.
FALL = "W1"
WINTER = "W2"
SPRING = "W3"
WINDOWS = (FALL, WINTER, SPRING)

READING = "SUBJ_R"
MATH = "SUBJ_M"


@dataclass(frozen=True)
class Rules:
    """Parameters of the assessment rules.

    Defaults are the program's published rules: percentile cut points 40/25/10
    for the benchmark bands, growth classes at 30/10/-5 scaled points, a
    priority score of (40 - min(percentile, 40)) + 25 for negative growth + 10
    for any support need, and norm-table constants for the percentile model.
    """

    school_year: str = "2024-2025"
    # Benchmark band cut points on percentile rank (>= each cut).
    band_cuts: tuple[int, int, int] = (40, 25, 10)
    # Growth class thresholds on rounded Fall-to-Spring growth (>= each cut).
    growth_cuts: tuple[float, float, float] = (30.0, 10.0, -5.0)
    # Classify growth on the rounded value ("rounded") or the raw difference ("raw").
    growth_input: str = "rounded"
    # Rounding of reported measures: "half_up" (away from zero) or "half_even".
    rounding: str = "half_up"
    # Priority score terms.
    priority_cap: int = 40
    priority_decline_points: int = 25
    priority_support_points: int = 10
    # Quality rule: accepted scaled score range (inclusive).
    score_min: float = 0.0
    score_max: float = 1500.0
    # Accepted values.
    grade_min: int = 0
    grade_max: int = 8
    school_levels: tuple[str, ...] = ("Elementary", "Middle")
    # Norm table: expected = base + per_grade * grade + subject offset;
    # percentile = 50 + slope * (clamped score - expected) / spread.
    norm_base: int = 250
    norm_per_grade: int = 95
    norm_reading_offset: int = 30
    norm_other_offset: int = -10
    norm_slope: int = 22
    norm_spread: int = 160
    norm_score_lo: float = 50.0
    norm_score_hi: float = 1400.0
    # Decimal places carried by scaled scores; sums are exact in these units.
    score_scale: int = 10
    # Dashboard top-k.
    top_k: int = 40

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


DEFAULT_RULES = Rules()
