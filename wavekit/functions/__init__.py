"""Column-level helpers; all are built-in Spark expressions (no Python UDFs)."""

from wavekit.functions.scalars import (
    WHITESPACE,
    cell_key,
    col_of,
    comparison_label,
    decimal_text,
    growth_ratio,
    nan_to_null,
    relative_label,
    relative_difference,
    round_half_even,
    share_percent,
    strip_whitespace,
    stratum_prefix,
)

__all__ = [
    "WHITESPACE", "cell_key", "col_of", "comparison_label", "decimal_text", "growth_ratio",
    "nan_to_null", "relative_label", "relative_difference", "round_half_even", "share_percent",
    "strip_whitespace", "stratum_prefix",
]
