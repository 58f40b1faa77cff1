"""Column expressions shared by the operators: classification, ratios, calendar."""

from wattline.functions.columns import (
    energy_class,
    epoch_ms_to_ntz,
    epoch_seconds,
    generation_load_delta,
    grid_status,
    is_whole_hour,
    month_start,
    renewable_share,
    week_start,
)

__all__ = [
    "energy_class",
    "epoch_ms_to_ntz",
    "epoch_seconds",
    "generation_load_delta",
    "grid_status",
    "is_whole_hour",
    "month_start",
    "renewable_share",
    "week_start",
]
