"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Unicode treats as whitespace: tab to carriage return,
# the four information separators, space, next line, no-break space, the
# Ogham space mark, the en quad to hair space block, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-cell texts that a CSV reader treats as missing.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_key(c: Column | str) -> Column:
    """Identifier text with surrounding whitespace removed.

    Case and leading zeros are kept, so ``0123`` and ``123`` stay different
    utilities, and a missing key stays null rather than becoming text.
    """
    return strip(c)


def entity_key() -> Column:
    """The clean utility number and state of a row as one column ``key``.

    Two keys with the same parts are equal, nulls included, in groups and in joins, so a
    grouped table can be joined where it lies.
    """
    return F.struct(clean_key("utility_number").alias("utility_number"), clean_key("state").alias("state")).alias("key")


def null_missing_tokens(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null a cell whose whole text is one of ``tokens``; other text is kept exactly."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)
