"""Rule-based labels: benchmark bands, growth classes, grade labels, priority."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorestar.config import (
    AT_ABOVE, ON_WATCH, INTERVENTION, URGENT,
    STRONG_GROWTH, ON_TRACK, FLAT, DECLINING,
    READING, DEFAULT_RULES, Rules,
)
from scorestar.functions.rounding import exact_units, round_ratio


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def benchmark_band(percentile, cuts=DEFAULT_RULES.band_cuts) -> Column:
    """Benchmark category implied by a percentile rank; null for a null rank."""
    p = _col(percentile)
    hi, mid, lo = cuts
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p >= hi, F.lit(AT_ABOVE))
            .when(p >= mid, F.lit(ON_WATCH))
            .when(p >= lo, F.lit(INTERVENTION))
            .otherwise(F.lit(URGENT)))


def growth_flag(growth, cuts=DEFAULT_RULES.growth_cuts) -> Column:
    """Growth class of a Fall-to-Spring difference; a null difference is Declining."""
    g = _col(growth)
    strong, on_track, flat = cuts
    return (F.when(g >= strong, F.lit(STRONG_GROWTH))
            .when(g >= on_track, F.lit(ON_TRACK))
            .when(g >= flat, F.lit(FLAT))
            .otherwise(F.lit(DECLINING)))


def grade_label(grade) -> Column:
    """'K' for kindergarten (grade 0), otherwise the grade as decimal text."""
    g = _col(grade)
    return F.when(g == 0, F.lit("K")).otherwise(g.cast("string"))


def support_need(ell, iep, frl) -> Column:
    """Any support flag set, in three-valued logic (null when unknown and none true)."""
    return _col(ell) | _col(iep) | _col(frl)


def norm_percentile(score, grade, subject_id, rules: Rules = DEFAULT_RULES) -> Column:
    """Percentile of a scaled score against the grade and subject norm table.

    The score is clamped to the norm range; the expected score is
    base + per_grade x grade + a subject offset; the percentile is
    50 + slope x (score - expected) / spread, rounded half to even from the
    exact value, then clamped to 1..99.  Null when score or grade is null.
    """
    s, g = _col(score), _col(grade)
    scale = rules.score_scale
    clamped = F.greatest(F.lit(rules.norm_score_lo), F.least(F.lit(rules.norm_score_hi), s))
    offset = F.when(_col(subject_id) == F.lit(READING), F.lit(rules.norm_reading_offset)) \
        .otherwise(F.lit(rules.norm_other_offset))
    expected = F.lit(rules.norm_base) + F.lit(rules.norm_per_grade) * g.cast("long") + offset
    # 50 + slope * (u / scale - expected) / spread, as one fraction over spread * scale.
    den = rules.norm_spread * scale
    num = (F.lit(50 * den)
           + F.lit(rules.norm_slope) * (exact_units(clamped, scale) - expected * F.lit(scale)))
    pct = round_ratio(num, F.lit(den), digits=0, mode="half_even").cast("int")
    return (F.when(s.isNull() | g.isNull(), F.lit(None).cast("int"))
            .otherwise(F.greatest(F.lit(1), F.least(F.lit(99), pct))))


def priority_score(percentile, growth, needs_support, rules: Rules = DEFAULT_RULES) -> Column:
    """Intervention priority: lower percentile, falling scores and support need rank first."""
    p = _col(percentile)
    cap = F.lit(rules.priority_cap)
    base = F.coalesce(cap - F.least(p, cap), F.lit(0))
    decline = F.when(_col(growth) < 0, F.lit(rules.priority_decline_points)).otherwise(F.lit(0))
    support = F.when(_col(needs_support), F.lit(rules.priority_support_points)).otherwise(F.lit(0))
    return (base + decline + support).cast("int")
