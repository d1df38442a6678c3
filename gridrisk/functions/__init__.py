"""Column expressions. Each takes and returns a ``Column`` and runs JVM-side."""

from gridrisk.functions.numbers import (
    NUMBER_PATTERN,
    amount_or_null,
    parse_amount,
    prefer_non_null,
    prefer_non_zero,
    to_number,
)
from gridrisk.functions.states import (
    SHORT_STATE_NAMES,
    STORM_STATE_NAMES,
    state_code_from_map,
    state_code_or_original,
)
from gridrisk.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    clean_key,
    entity_key,
    null_missing_tokens,
    strip,
)

__all__ = [
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "SHORT_STATE_NAMES",
    "STORM_STATE_NAMES",
    "WHITESPACE",
    "amount_or_null",
    "clean_key",
    "entity_key",
    "null_missing_tokens",
    "parse_amount",
    "prefer_non_null",
    "prefer_non_zero",
    "state_code_from_map",
    "state_code_or_original",
    "strip",
    "to_number",
]
