"""Column expressions: slicing, zone-less literals, key lists and text forms."""

from landfall.functions.expressions import (
    error_type,
    key_parts,
    mark_as_text,
    null_safe_equal_all,
    ntz,
)

__all__ = [
    "error_type",
    "key_parts",
    "mark_as_text",
    "ntz",
    "null_safe_equal_all",
]
