"""Column expressions shared by the models (JVM-side built-ins only)."""

from forgepulse.functions.columns import (
    bot_flag,
    iso_utc,
    json_leaf,
    normalized_label,
    period_start,
    utc_instant,
    whole_days,
    whole_hours,
)

__all__ = [
    "bot_flag", "iso_utc", "json_leaf", "normalized_label", "period_start", "utc_instant",
    "whole_days", "whole_hours",
]
