"""Column expressions shared by the warehouse jobs (all JVM-side, no UDFs)."""

from carelake.functions.clinical import (
    AGE_BANDS,
    CHRONIC_CONDITIONS,
    age_group,
    cohort_label,
    denial_flag,
    high_los,
    is_chronic,
    month_key,
)
from carelake.functions.exact import (
    as_int,
    exact_mean,
    exact_ratio,
    mean_double,
    sum_or_zero,
)

__all__ = [
    "AGE_BANDS",
    "CHRONIC_CONDITIONS",
    "age_group",
    "as_int",
    "cohort_label",
    "denial_flag",
    "exact_mean",
    "exact_ratio",
    "high_los",
    "is_chronic",
    "mean_double",
    "month_key",
    "sum_or_zero",
]
