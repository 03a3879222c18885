"""Column expressions: built-in Spark functions only, so they stay in whole-stage codegen."""

from tapline.functions.columns import (
    day_to_timestamp,
    item_from_payload,
    nan_to_null,
    payload_shape,
    safe_ratio,
    shift_days,
    timestamp_literal,
)

__all__ = [
    "day_to_timestamp",
    "item_from_payload",
    "nan_to_null",
    "payload_shape",
    "safe_ratio",
    "shift_days",
    "timestamp_literal",
]
