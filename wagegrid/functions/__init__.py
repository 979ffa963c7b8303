"""Column expressions used across the jobs."""

from wagegrid.functions.columns import (
    DECIMAL_PATTERN,
    PAY_PERIOD_FACTORS,
    TIER_BOUNDS,
    UNKNOWN,
    annual_factor,
    clean_experience,
    default_if_blank,
    double_or_zero,
    epoch_ms_to_timestamp,
    epoch_ms_to_utc_date,
    extract_state,
    format_amount,
    jvm_trim,
    month_key,
    parse_decimal,
    parse_integer,
    percent_of,
    preview_list,
    round_money,
    salary_tier,
    split_tokens,
    strip_quotes,
    work_type_twin,
)

__all__ = [
    "DECIMAL_PATTERN",
    "PAY_PERIOD_FACTORS",
    "TIER_BOUNDS",
    "UNKNOWN",
    "annual_factor",
    "clean_experience",
    "default_if_blank",
    "double_or_zero",
    "epoch_ms_to_timestamp",
    "epoch_ms_to_utc_date",
    "extract_state",
    "format_amount",
    "jvm_trim",
    "month_key",
    "parse_decimal",
    "parse_integer",
    "percent_of",
    "preview_list",
    "round_money",
    "salary_tier",
    "split_tokens",
    "strip_quotes",
    "work_type_twin",
]
