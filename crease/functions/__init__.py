"""Column expressions shared by the analyses (all JVM-side built-ins)."""

from crease.functions.columns import (
    completed_years,
    innings_phase,
    name_key,
    ratio,
    rounded_ratio,
    top_k,
)

__all__ = ["completed_years", "innings_phase", "name_key", "ratio", "rounded_ratio", "top_k"]
