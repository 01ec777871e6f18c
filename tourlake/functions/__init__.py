"""Column expressions shared by the models: text clean-up, time zones and ages."""

from tourlake.functions.columns import (
    age_years,
    date_parts,
    fallback_label,
    has_text,
    json_fields,
    local_date,
    local_month,
    mask_prefix,
    month_floor,
    months_to_years,
    normalize_case,
    ntz_literal,
    ratio_pct,
    utc_instant,
    utc_wall_clock,
    weighted_sort_key,
)

__all__ = [
    "age_years",
    "date_parts",
    "fallback_label",
    "has_text",
    "json_fields",
    "local_date",
    "local_month",
    "mask_prefix",
    "month_floor",
    "months_to_years",
    "normalize_case",
    "ntz_literal",
    "ratio_pct",
    "utc_instant",
    "utc_wall_clock",
    "weighted_sort_key",
]
