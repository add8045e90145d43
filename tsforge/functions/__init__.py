"""Column-level functions: time keys, regex matching, rounding, scaling, arrays."""

from tsforge.functions.scalar import (
    argmax,
    first_match,
    hour_key,
    hour_key_to_ts,
    log2_offset,
    round_even,
)
