"""Column expressions shared by the operators (all built-in, JVM-side)."""

from cadence.functions.columns import SEASONS, half_even, money_sum, pearson_r, safe_ratio, season_of_month

__all__ = ["SEASONS", "season_of_month", "safe_ratio", "pearson_r", "half_even", "money_sum"]
