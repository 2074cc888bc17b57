"""Column expressions shared by every job."""

from shelfwise.functions.columns import (
    code,
    half_up_ratio,
    half_up_whole,
    local_time,
    money,
    month_key,
    month_label,
    percent_text,
    whole_number,
)

__all__ = [
    "code",
    "half_up_ratio",
    "half_up_whole",
    "local_time",
    "money",
    "month_key",
    "month_label",
    "percent_text",
    "whole_number",
]
