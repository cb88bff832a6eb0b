"""Column expressions shared by the operators.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from parcelwise.functions.columns import (
    bucket_ordinal,
    clip,
    days_between,
    delay_bucket,
    is_late,
    month_start,
    months_between_starts,
    parse_wall_clock,
    risk_level,
    round_half_even,
    safe_ratio,
    spaces_trimmed,
    title_case,
    weekday_sunday_zero,
)

__all__ = [
    "bucket_ordinal",
    "clip",
    "days_between",
    "delay_bucket",
    "is_late",
    "month_start",
    "months_between_starts",
    "parse_wall_clock",
    "risk_level",
    "round_half_even",
    "safe_ratio",
    "spaces_trimmed",
    "title_case",
    "weekday_sunday_zero",
]
