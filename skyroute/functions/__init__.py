"""Column-level building blocks: null tokens, code normalisation and strict text parsing."""

from .parse import (
    NULL_TOKENS,
    WHITE_SPACE_CLASS,
    clamp_flag,
    null_tokens,
    strip_edges,
    to_code,
    to_double,
    to_timestamp_iso,
    to_whole,
    truncate_flag,
)

__all__ = [
    "NULL_TOKENS",
    "WHITE_SPACE_CLASS",
    "clamp_flag",
    "null_tokens",
    "strip_edges",
    "to_code",
    "to_double",
    "to_timestamp_iso",
    "to_whole",
    "truncate_flag",
]
