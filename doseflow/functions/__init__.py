"""Scalar column expressions: rounding, safe casts, finiteness, tallies and hashes."""

from doseflow.functions.columns import (
    count_true,
    is_finite,
    match_key,
    name_key,
    nan_to_null,
    parse_double,
    round_half_away,
    row_jitter,
    safe_bigint_id,
    safe_float32,
    safe_int32,
    split_bucket,
    split_digits,
    strip_spaces,
    tally,
)

__all__ = [
    "count_true",
    "is_finite",
    "match_key",
    "name_key",
    "nan_to_null",
    "parse_double",
    "round_half_away",
    "row_jitter",
    "safe_bigint_id",
    "safe_float32",
    "safe_int32",
    "split_bucket",
    "split_digits",
    "strip_spaces",
    "tally",
]
