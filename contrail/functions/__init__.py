"""Column expressions shared by the operators."""

from contrail.functions.columns import (
    count_when,
    half_up,
    month_start,
    mean_when,
    pct,
    signed_pct,
    sum_when,
    ym_label,
)

__all__ = [
    "count_when",
    "half_up",
    "mean_when",
    "month_start",
    "pct",
    "signed_pct",
    "sum_when",
    "ym_label",
]
