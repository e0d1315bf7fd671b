"""Column expressions shared by the operators. All run inside Spark's generated code."""

from candlewick.functions.columns import (
    calendar_parts,
    decimal_text_to_double,
    digits_to_long,
    epoch_ms_to_ts,
    finite_number,
    percent_change,
    safe_ratio,
    utc_timestamp,
)

__all__ = [
    "calendar_parts",
    "decimal_text_to_double",
    "digits_to_long",
    "epoch_ms_to_ts",
    "finite_number",
    "percent_change",
    "safe_ratio",
    "utc_timestamp",
]
