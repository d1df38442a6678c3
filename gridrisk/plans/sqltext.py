"""SQL text fragments for DuckDB statements that restate the jobs.

The statements are independent checks of the Spark jobs: each fragment
spells out one rule (whitespace stripping, number and amount parsing) in
plain SQL over the raw tables.
"""

from __future__ import annotations

from gridrisk.functions.numbers import NUMBER_PATTERN
from gridrisk.functions.text import WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(x: str) -> str:
    """Remove surrounding Unicode whitespace."""
    return f"trim({x}, {_WS})"


def number(x: str) -> str:
    """Stripped text as a double when it is a signed decimal, else null."""
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) END)"


def amount(x: str) -> str:
    """Damage text with an optional K/M/B suffix in dollars; junk is 0."""
    u = f"upper({strip(x)})"
    factor = f"(CASE right({u}, 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 END)"
    body = f"(CASE WHEN {factor} IS NOT NULL THEN left({u}, length({u}) - 1) ELSE {u} END)"
    return f"coalesce({number(body)} * coalesce({factor}, 1.0), 0.0)"


def present(x: str) -> str:
    """Stripped non-empty text, else null."""
    return f"nullif({strip(x)}, '')"
