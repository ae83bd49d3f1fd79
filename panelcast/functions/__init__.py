"""Column expressions shared by the operators."""

from panelcast.functions.expr import (
    direction_label,
    nan_to_null,
    ratio3,
    round3,
    safe_pct_change,
    weekday_monday0,
)

__all__ = [
    "direction_label",
    "nan_to_null",
    "ratio3",
    "round3",
    "safe_pct_change",
    "weekday_monday0",
]
