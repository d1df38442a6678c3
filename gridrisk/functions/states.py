"""State-name to postal-code lookups.

The full lookup (50 states, DC and Puerto Rico) is data: the ``state_codes``
table, joined in by :func:`gridrisk.operators.states.add_state_code`. The two
short lists below are fixed name maps some jobs use on purpose.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridrisk.functions.text import _col

# The thirteen storm-state names the wide utility profile maps; storms in
# any other state are left out of that profile.
STORM_STATE_NAMES = {
    "ALABAMA": "AL",
    "ALASKA": "AK",
    "ARIZONA": "AZ",
    "ARKANSAS": "AR",
    "CALIFORNIA": "CA",
    "COLORADO": "CO",
    "CONNECTICUT": "CT",
    "DELAWARE": "DE",
    "FLORIDA": "FL",
    "GEORGIA": "GA",
    "ILLINOIS": "IL",
    "NEW YORK": "NY",
    "TEXAS": "TX",
}

# The six full names a loaded training source may carry in ``STATE``.
SHORT_STATE_NAMES = {
    "ALABAMA": "AL",
    "CALIFORNIA": "CA",
    "FLORIDA": "FL",
    "ILLINOIS": "IL",
    "NEW YORK": "NY",
    "TEXAS": "TX",
}


def state_code_from_map(c: Column | str, names: dict[str, str]) -> Column:
    """Postal code of the upper-cased, untrimmed name, or null when unknown.

    ``names`` is a small fixed map, so it becomes a literal map expression.
    """
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    return F.try_element_at(lookup, F.upper(_col(c)))


def state_code_or_original(c: Column | str, names: dict[str, str] = SHORT_STATE_NAMES) -> Column:
    """Postal code for a known name; any other value passes through unchanged."""
    c = _col(c)
    return F.coalesce(state_code_from_map(c, names), c)
