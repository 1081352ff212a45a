"""Column expressions and small DataFrame helpers shared by the operators."""

from tillroll.functions.money import half_even, half_up, line_revenue, ratio
from tillroll.functions.ranking import global_row_number, quantile_bucket, top_k
from tillroll.functions.timeparts import elapsed_micros, fractional_days, whole_days

__all__ = [
    "elapsed_micros",
    "fractional_days",
    "global_row_number",
    "half_even",
    "half_up",
    "line_revenue",
    "quantile_bucket",
    "ratio",
    "top_k",
    "whole_days",
]
